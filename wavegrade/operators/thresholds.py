"""Grading thresholds: per-channel overrides, what-if sweeps, and evaluation against operator-assigned tags."""

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.functions.clock import HOUR, duration_micros, to_micros
from wavegrade.functions.grading import label_counts, quality_label
from wavegrade.functions.numeric import ceil_to, clamp, finite_or_default
from wavegrade.operators.metrics import (
    merge_summaries,
    grade_summaries,
    assign_windows,
    summarise_samples,
)
from wavegrade.operators.timelines import asof_join_max
from wavegrade.schemas import SERIES_KEY, WINDOW_KEY
from wavegrade.settings import DEFAULT_GRADING, Grading

SWEEP_SNR_DB = tuple(range(31))
SWEEP_SWING_MV = (20, 50, 100, 200, 500)

# Learned thresholds are multiples of the step size, up to the maximum.
_LEARNED_STEP_DB = 0.25
_LEARNED_MAX_DB = 40


def apply_threshold_overrides(
    metrics: DataFrame, overrides: DataFrame, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Relabel each window using its series' override in effect at the window start, alongside its default label.

    An override applies until the series' next one, with ties going to the highest ``limit_id``. A threshold
    that an override leaves unset falls back to the default, not to an earlier override.
    """
    override_timeline = overrides.select(
        *SERIES_KEY,
        ceil_to(to_micros("valid_from"), duration_micros(grading.window)).alias("tick"),
        F.struct("valid_from", "limit_id", "min_snr_db", "min_peak_to_peak").alias(
            "entry"
        ),
    )
    windows = metrics.withColumn("tick", to_micros("window_start"))
    override_label = quality_label(
        finite_or_default("entry.min_snr_db", grading.min_snr_db),
        finite_or_default("entry.min_peak_to_peak", grading.min_peak_to_peak),
    )
    return asof_join_max(
        windows,
        override_timeline,
        SERIES_KEY,
        "tick",
        "entry",
        block_size=duration_micros(HOUR),
    ).select(
        *WINDOW_KEY,
        "entry.limit_id",
        F.col("quality_label").alias("default_label"),
        override_label.alias("quality_label"),
    )


def _bucketize_by_thresholds(name: str, thresholds: Iterable[float]) -> Column:
    """Round a metric down to the highest threshold it meets, or -inf, preserving every pass/fail result."""
    buckets = [
        F.when(F.col(name) >= threshold, float(threshold))
        for threshold in sorted(set(thresholds), reverse=True)
    ]
    return F.coalesce(*buckets, F.lit(-math.inf)).alias(name)


def sweep_thresholds(
    metrics: DataFrame,
    snr_thresholds_db: Sequence[int] = SWEEP_SNR_DB,
    swing_thresholds_mv: Sequence[int] = SWEEP_SWING_MV,
    grading: Grading = DEFAULT_GRADING,
) -> DataFrame:
    """For each threshold pair, count the windows per label and the windows whose label would change.

    Windows that grade identically under every pair are pre-aggregated into buckets, so each pair regrades
    a few hundred buckets instead of every window.
    """
    buckets = metrics.groupBy(
        F.least("clipping_count", F.lit(1)).alias("clipping_count"),
        _bucketize_by_thresholds("snr_db", [*snr_thresholds_db, grading.min_snr_db]),
        _bucketize_by_thresholds(
            "peak_to_peak",
            [*(mv / 1000 for mv in swing_thresholds_mv), grading.min_peak_to_peak],
        ),
    ).agg(F.count("*").alias("windows"))
    empty_bucket = metrics.sparkSession.range(1).select(F.col("id").alias("windows"))
    pairs_sql = ", ".join(
        f"struct({snr:d}, {swing:d})"
        for snr, swing in product(snr_thresholds_db, swing_thresholds_mv)
    )
    label = quality_label(F.col("min_snr_db"), F.col("min_swing_mv") / 1000)
    is_changed = label != quality_label(grading.min_snr_db, grading.min_peak_to_peak)
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .select(
            "*",
            F.inline(F.expr(f"array({pairs_sql})")).alias("min_snr_db", "min_swing_mv"),
        )
        .groupBy("min_snr_db", "min_swing_mv")
        .agg(
            *label_counts(label, "windows"),
            F.sum(is_changed.cast("int") * F.col("windows")).alias("changed_windows"),
        )
    )


def has_only_tag(mode: str) -> Column:
    """Return an aggregate that checks whether all samples in the group are tagged ``mode``."""
    return F.bool_and(F.col("signal_mode") == mode)


def build_mode_confusion_matrix(
    samples: DataFrame, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Cross-tabulate each window's most frequent tag against its computed label. Tag ties break alphabetically."""
    tag_summaries = summarise_samples(
        assign_windows(samples, grading.window),
        [*WINDOW_KEY, "signal_mode"],
        grading=grading,
    )
    dominant_tag = F.min_by(
        "signal_mode", F.struct(-F.col("samples_count"), "signal_mode")
    ).alias("signal_mode")
    windows = grade_summaries(
        merge_summaries(tag_summaries, WINDOW_KEY, dominant_tag), grading
    )
    matrix = windows.groupBy("signal_mode", "quality_label").agg(
        F.count("*").alias("window_count"), F.avg("snr_db").alias("mean_snr_db")
    )
    share = F.col("window_count") / F.sum("window_count").over(
        Window.partitionBy("signal_mode")
    )
    return matrix.select(
        "signal_mode",
        "quality_label",
        "window_count",
        share.alias("mode_share"),
        "mean_snr_db",
    )


def learn_snr_thresholds(
    samples: DataFrame,
    min_samples: int = 20,
    min_windows: int = 2,
    grading: Grading = DEFAULT_GRADING,
) -> DataFrame:
    """Find the SNR threshold per series that best separates windows tagged ``noisy`` from those tagged ``normal``.

    Windows are binned by the lowest candidate that would classify them as noisy, giving a small histogram per
    series. The error count changes only at those bins, so the best candidate is adjacent to one or is the default.
    Ties go to the candidate nearest the default, then to the lower one.
    """
    max_step = round(_LEARNED_MAX_DB / _LEARNED_STEP_DB)
    default_step = F.lit(round(grading.min_snr_db / _LEARNED_STEP_DB)).cast("long")
    tag_flags = [has_only_tag(mode).alias(mode) for mode in ("normal", "noisy")]
    windows = grade_summaries(
        summarise_samples(
            assign_windows(samples, grading.window), WINDOW_KEY, *tag_flags
        )
    )
    first_noisy_step = (
        F.floor(clamp(F.col("snr_db") / _LEARNED_STEP_DB, -1, max_step)) + 1
    )
    histograms = (
        windows.filter(
            (F.col("samples_count") >= min_samples) & (F.col("normal") | F.col("noisy"))
        )
        .groupBy(*SERIES_KEY, first_noisy_step.alias("step"))
        .agg(F.count_if("normal").alias("normal"), F.count_if("noisy").alias("noisy"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(F.struct("step", "normal", "noisy")).alias("bins"),
            F.sum("normal").alias("normal"),
            F.sum("noisy").alias("noisy"),
        )
        .filter(F.least("normal", "noisy") >= min_windows)
    )

    def count_errors(candidate: Column) -> Column:
        bin_errors = F.transform(
            "bins",
            lambda bin_: F.when(bin_.step <= candidate, bin_.normal).otherwise(
                bin_.noisy
            ),
        )
        return F.aggregate(
            bin_errors, F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            count_errors(candidate).alias("errors"),
            F.abs(candidate - default_step),
            candidate.alias("step"),
        )

    steps = F.col("bins.step")
    candidates = F.concat(
        F.array(default_step), steps, F.transform(steps, lambda step: step - 1)
    )
    best = F.array_min(
        F.transform(
            F.filter(candidates, lambda step: step.between(0, max_step)),
            score_candidate,
        )
    )
    return histograms.withColumn("best", best).select(
        *SERIES_KEY,
        (F.col("normal") + F.col("noisy")).alias("window_count"),
        (F.col("best.step") * _LEARNED_STEP_DB).alias("threshold_db"),
        F.col("best.errors").alias("error_count"),
        count_errors(default_step).alias("default_error_count"),
    )
