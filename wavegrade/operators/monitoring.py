"""Dashboard panels and alerts over graded windows."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    duration_micros,
    period_start,
    to_micros,
)
from wavegrade.functions.numeric import ceil_to, is_finite, root_mean_square
from wavegrade.operators.anomalies import (
    FINDING_COLUMNS,
    filter_anomalous_windows,
    build_window_anomalies,
)
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.metrics import assign_windows
from wavegrade.operators.ordering import with_global_row_number
from wavegrade.operators.timelines import asof_join_max
from wavegrade.schemas import SERIES_KEY, WINDOW_KEY
from wavegrade.session import materialize
from wavegrade.settings import ALL_TIME, DEFAULT_GRADING, TimeRange

log = logging.getLogger(__name__)

ALERT_METRICS = (
    "rms_voltage",
    "peak_to_peak",
    "noise_level",
    "snr_db",
    "clipping_count",
)
_MAX_LONG = 2**63 - 1


def build_snr_panel(metrics: DataFrame, during: TimeRange = ALL_TIME) -> DataFrame:
    """Return the signal-to-noise ratio of every window in the time range, sorted by time and series."""
    return (
        metrics.filter(during.contains("window_start"))
        .select(*WINDOW_KEY, "snr_db")
        .orderBy(*WINDOW_KEY)
    )


def build_rms_panel(
    samples: DataFrame, during: TimeRange = ALL_TIME, step: timedelta = 10 * SECOND
) -> DataFrame:
    """Compute the RMS voltage per series and display step, weighting by sample rather than by second."""
    windowed = assign_windows(samples.filter(during.contains("event_time")), step)
    return windowed.groupBy(F.col("window_start").alias("step_start"), *SERIES_KEY).agg(
        F.count("*").alias("samples_count"),
        root_mean_square("voltage").alias("rms_voltage"),
    )


def build_noise_panel(metrics: DataFrame, during: TimeRange = ALL_TIME) -> DataFrame:
    """Compute the mean and maximum window noise level per series and minute."""
    in_range = metrics.filter(during.contains("window_start"))
    return in_range.groupBy(
        period_start("window_start", MINUTE).alias("minute_start"), *SERIES_KEY
    ).agg(
        F.count("*").alias("window_count"),
        F.avg("noise_level").alias("mean_noise_level"),
        F.max("noise_level").alias("max_noise_level"),
    )


def build_anomaly_panel(metrics: DataFrame, during: TimeRange = ALL_TIME) -> DataFrame:
    """Return the anomalies in the time range with their supporting evidence, numbered newest first."""
    findings = build_window_anomalies(
        metrics.filter(during.contains("window_start"))
    ).select(*WINDOW_KEY, *FINDING_COLUMNS)
    return with_global_row_number(findings, [F.desc("window_start"), *SERIES_KEY])


def filter_low_snr_windows(
    metrics: DataFrame, min_snr_db: float = DEFAULT_GRADING.min_snr_db
) -> DataFrame:
    """Return windows with an SNR below ``min_snr_db``. Unlike the ``noisy`` label, this includes clipped windows."""
    return metrics.filter(F.col("snr_db") < min_snr_db).select(
        *WINDOW_KEY, "samples_count", "snr_db", "quality_label"
    )


class Alert(NamedTuple):
    """The result of evaluating an alert. It is firing if and only if ``breaches`` is non-empty."""

    is_firing: bool
    breaches: DataFrame


def evaluate_low_snr_alert(
    metrics: DataFrame, min_snr_db: float = DEFAULT_GRADING.min_snr_db
) -> Alert:
    """Evaluate the low-SNR alert and log its state. Breaches are materialised so they are computed only once."""
    breaches = materialize(filter_low_snr_windows(metrics, min_snr_db))
    is_firing = not breaches.isEmpty()
    log.info(
        "the alert for a ratio below %s dB is %s",
        min_snr_db,
        "firing" if is_firing else "quiet",
    )
    return Alert(is_firing, breaches)


def summarise_rule_breaches(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the breach count, first and last breaching window, and worst value per alert rule and series.

    Rules that are disabled, incomplete, or use an unknown metric or comparison are ignored. Metrics are
    unpivoted and joined to the rules on metric name, without a shuffle if the rules are small enough to broadcast.
    """
    active_rules = rules.filter(
        F.col("enabled") & F.col("comparison").isin("<", ">") & is_finite("threshold")
    )
    conditions = active_rules.select(
        "rule_id",
        "metric_name",
        "threshold",
        (F.col("comparison") == "<").alias("is_floor"),
    )
    wide_metrics = metrics.select(
        *WINDOW_KEY, *(F.col(name).cast("double") for name in ALERT_METRICS)
    )
    long_metrics = wide_metrics.unpivot(
        list(WINDOW_KEY), list(ALERT_METRICS), "metric_name", "value"
    )
    value = F.col("value")
    threshold = F.col("threshold")
    is_floor = F.col("is_floor")
    return (
        long_metrics.join(broadcast_if_small(conditions), "metric_name")
        .filter(F.when(is_floor, value < threshold).otherwise(value > threshold))
        .groupBy("rule_id", *SERIES_KEY, "is_floor")
        .agg(
            F.count("*").alias("breach_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.when(is_floor, F.min(value)).otherwise(F.max(value)).alias("worst_value"),
        )
        .drop("is_floor")
    )


def filter_unmuted_anomalies(
    metrics: DataFrame, maintenance: DataFrame, window: timedelta = SECOND
) -> DataFrame:
    """Return anomalous windows that start outside their device's maintenance periods.

    A window is muted if it starts before the latest end time of the periods that have already begun. This takes
    one as-of lookup per window, so open-ended, long or overlapping periods cause no join fan-out.
    """
    periods = maintenance.select(
        "device_id",
        ceil_to(to_micros("starts_at"), duration_micros(window)).alias("tick"),
        F.coalesce(to_micros("ends_at"), F.lit(_MAX_LONG)).alias("muted_until"),
    )
    anomalies = filter_anomalous_windows(metrics).select(
        *WINDOW_KEY,
        F.col("quality_label").alias("anomaly_type"),
        "snr_db",
        to_micros("window_start").alias("tick")
    )
    joined = asof_join_max(
        anomalies,
        periods,
        ["device_id"],
        "tick",
        "muted_until",
        block_size=duration_micros(HOUR),
    )
    is_muted = F.coalesce(F.col("muted_until") > F.col("tick"), F.lit(False))
    return joined.filter(~is_muted).drop("tick", "muted_until")
