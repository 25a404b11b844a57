"""Signal-quality metrics per series and period.

Metrics are computed in three stages: ``summarise_samples`` aggregates samples into per-group statistics,
``merge_summaries`` rolls those up into larger groups, and ``grade_summaries`` derives the SNR and quality label.
Both aggregations use map-side partial aggregation, so only one small row per group and task is shuffled,
and skew towards a single series or second adds no extra cost.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    from_micros,
    duration_micros,
    period_start,
    to_micros,
)
from wavegrade.functions.grading import (
    is_clipped_sample,
    quality_label,
    snr_db,
    stddev_or_zero,
)
from wavegrade.functions.numeric import floor_to, is_finite, root_mean_square
from wavegrade.schemas import METRICS_SCHEMA, SERIES_KEY, WINDOW_KEY
from wavegrade.settings import ALL_TIME, DEFAULT_GRADING, Grading, TimeRange

MEASURES = tuple(name for name in METRICS_SCHEMA.names if name not in WINDOW_KEY)
ROLLUP_GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a finite voltage, since a single NaN would invalidate every statistic of its window."""
    return samples.filter(is_finite("voltage"))


def assign_windows(
    samples: DataFrame, window_duration: timedelta = DEFAULT_GRADING.window
) -> DataFrame:
    """Keep samples with a finite voltage and add the ``window_start`` of their tumbling window."""
    return filter_finite_samples(samples).withColumn(
        "window_start", period_start("event_time", window_duration)
    )


def summarise_samples(
    samples: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    grading: Grading = DEFAULT_GRADING,
) -> DataFrame:
    """Compute voltage statistics and any ``extra_aggs`` for each group of samples in a single pass."""
    min_voltage = F.min("voltage")
    max_voltage = F.max("voltage")
    return samples.groupBy(*keys).agg(
        F.count("*").alias("samples_count"),
        F.avg("voltage").alias("mean_voltage"),
        root_mean_square("voltage").alias("rms_voltage"),
        min_voltage.alias("min_voltage"),
        max_voltage.alias("max_voltage"),
        stddev_or_zero(F.stddev_samp("voltage"), min_voltage, max_voltage).alias(
            "noise_level"
        ),
        F.count_if(is_clipped_sample(grading)).alias("clipping_count"),
        *extra_aggs,
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge summaries or graded metrics by ``keys`` into statistics over all their underlying samples.

    The total sum of squares is the within-group plus the between-group sum of squares. The latter needs a
    weighted variance, which Spark does not provide. The covariance form takes a single pass and, unlike a
    difference of squares, stays numerically stable when the noise is tiny relative to the DC level.
    """
    count, mean, rms, noise = map(
        F.col, ("samples_count", "mean_voltage", "rms_voltage", "noise_level")
    )
    total_count = F.sum(count)
    overall_mean = F.sum(count * mean) / total_count
    ss_within = F.sum((count - 1) * noise * noise)
    ss_between = F.count("*") * (
        F.covar_pop(count * mean, mean) - overall_mean * F.covar_pop(count, mean)
    )
    stddev = F.sqrt(
        F.try_divide(ss_within + F.greatest(ss_between, F.lit(0.0)), total_count - 1)
    )
    min_voltage = F.min("min_voltage")
    max_voltage = F.max("max_voltage")
    return summaries.groupBy(*keys).agg(
        total_count.alias("samples_count"),
        overall_mean.alias("mean_voltage"),
        F.sqrt(F.sum(count * rms * rms) / total_count).alias("rms_voltage"),
        min_voltage.alias("min_voltage"),
        max_voltage.alias("max_voltage"),
        stddev_or_zero(stddev, min_voltage, max_voltage).alias("noise_level"),
        F.sum("clipping_count").alias("clipping_count"),
        *extra_aggs,
    )


def grade_summaries(
    summaries: DataFrame, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Add ``peak_to_peak``, ``snr_db`` and ``quality_label``, placing the measure columns last in schema order."""
    non_measure_cols = [name for name in summaries.columns if name not in MEASURES]
    derived_cols = {
        "peak_to_peak": F.col("max_voltage") - F.col("min_voltage"),
        "snr_db": snr_db("rms_voltage", "noise_level"),
    }
    label = quality_label(grading.min_snr_db, grading.min_peak_to_peak)
    return (
        summaries.withColumns(derived_cols)
        .withColumn("quality_label", label)
        .select(*non_measure_cols, *MEASURES)
    )


def window_metrics(
    samples: DataFrame, grading: Grading = DEFAULT_GRADING, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Build the metrics table, with one graded row per series and window that starts within ``during``.

    ``noise_level`` is the standard deviation of the whole waveform and ``rms_voltage`` includes the DC
    level, so ``snr_db`` counts the tone itself as noise. ``spectral.tone_snr`` separates the two.
    """
    in_range = samples.filter(
        during.of_whole_windows(grading.window).contains("event_time")
    )
    return grade_summaries(
        summarise_samples(
            assign_windows(in_range, grading.window), WINDOW_KEY, grading=grading
        ),
        grading,
    )


def compute_sliding_metrics(
    metrics: DataFrame, span: int = 5, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Compute graded metrics over sliding windows that cover ``span`` tumbling windows and slide by one.

    The tumbling-window summaries are merged, so each summary rather than each sample is replicated ``span`` times.
    """
    slide = F.lit(grading.window)
    window_starts = F.array(
        *(F.col("window_start") - lag * slide for lag in range(span))
    )
    return grade_summaries(
        merge_summaries(
            metrics.withColumn("window_start", F.explode(window_starts)), WINDOW_KEY
        ),
        grading,
    )


def compute_rollup_metrics(
    samples: DataFrame,
    grains: Mapping[str, timedelta] = ROLLUP_GRAINS,
    grading: Grading = DEFAULT_GRADING,
) -> DataFrame:
    """Compute metrics per ``grain``, ``period_start`` and series over all samples in each period.

    Samples are scanned once and aggregated at the finest grain. Every other grain must be a multiple of it.
    """
    finest_grain = min(grains.values())
    if any(duration % finest_grain for duration in grains.values()):
        raise ValueError(
            f"every grain must be a multiple of the finest, {finest_grain}"
        )
    periods = [
        F.struct(
            F.lit(name).alias("grain"),
            from_micros(
                floor_to(to_micros("window_start"), duration_micros(duration))
            ).alias("period_start"),
        )
        for name, duration in grains.items()
    ]
    summaries = summarise_samples(
        assign_windows(samples, finest_grain), WINDOW_KEY, grading=grading
    )
    by_period = summaries.select("*", F.inline(F.array(*periods)))
    return grade_summaries(
        merge_summaries(by_period, ("grain", "period_start", *SERIES_KEY)), grading
    )
