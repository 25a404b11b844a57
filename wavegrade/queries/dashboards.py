"""Queries for dashboard panels, alerts and fleet reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wavegrade.functions.clock import SECOND
from wavegrade.operators import fleet, history, monitoring, selection, sessions
from wavegrade.operators.ordering import with_global_row_number
from wavegrade.queries.common import (
    DASHBOARD_RANGE,
    SEED,
    compute_window_metrics,
    read_samples,
)
from wavegrade.schemas import WINDOW_KEY
from wavegrade.session import materialize
from wavegrade.settings import DEFAULT_GRADING, TimeRange
from wavegrade.sources.dataset import Dataset


def snr_series(
    spark: SparkSession, folder: str, during: TimeRange = DASHBOARD_RANGE
) -> DataFrame:
    """Return the per-second signal-to-noise ratio (SNR) of each channel."""
    return monitoring.build_snr_panel(compute_window_metrics(spark, folder, during))


def rms_by_channel(
    spark: SparkSession,
    folder: str,
    during: TimeRange = DASHBOARD_RANGE,
    step: timedelta = 10 * SECOND,
) -> DataFrame:
    """Return the RMS voltage of each channel in time buckets of size ``step``."""
    return monitoring.build_rms_panel(read_samples(spark, folder), during, step)


def noise_by_channel(
    spark: SparkSession, folder: str, during: TimeRange = DASHBOARD_RANGE
) -> DataFrame:
    """Return the mean and maximum noise level of each channel per minute."""
    return monitoring.build_noise_panel(compute_window_metrics(spark, folder, during))


def detected_anomalies(
    spark: SparkSession, folder: str, during: TimeRange = DASHBOARD_RANGE
) -> DataFrame:
    """Return the anomalies in the time range, newest first, each with its window and triggering metric."""
    return monitoring.build_anomaly_panel(compute_window_metrics(spark, folder, during))


def low_snr_alert(
    spark: SparkSession, folder: str, min_snr_db: float = DEFAULT_GRADING.min_snr_db
) -> DataFrame:
    """Return the windows that breach the low-SNR threshold, and log whether the alert fires."""
    return monitoring.evaluate_low_snr_alert(
        compute_window_metrics(spark, folder), min_snr_db
    ).breaches


def low_snr_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the firing and resolved transitions of each channel's low-SNR alert."""
    return history.find_alert_transitions(compute_window_metrics(spark, folder))


def alert_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return a summary of breaching windows per alert rule and channel."""
    return monitoring.summarise_rule_breaches(
        compute_window_metrics(spark, folder), Dataset(spark, folder).alert_rules()
    )


def anomalies_outside_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomalies that need attention because they fall outside their device's maintenance periods."""
    metrics = materialize(
        compute_window_metrics(spark, folder).select(
            *WINDOW_KEY, "snr_db", "quality_label"
        )
    )
    return monitoring.filter_unmuted_anomalies(
        metrics, Dataset(spark, folder).maintenance_periods()
    )


def ordered_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all graded windows with a global row number, ordered by time and series, for export and pagination."""
    return with_global_row_number(
        compute_window_metrics(spark, folder).select(
            *WINDOW_KEY, "snr_db", "quality_label"
        ),
        WINDOW_KEY,
    )


def stratified_window_sample(
    spark: SparkSession, folder: str, per_stratum: int = 20, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of windows, stratified by day and quality label, for manual review."""
    metrics = materialize(
        compute_window_metrics(spark, folder).select(
            *WINDOW_KEY, "quality_label", "snr_db"
        )
    )
    return selection.stratified_sample(metrics, per_stratum, seed)


def channel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each channel as reporting, stale, silent (never reported) or unlisted (not registered)."""
    dataset = Dataset(spark, folder)
    return fleet.channel_coverage(dataset.samples(), dataset.register())


def recording_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's recording sessions with their sample and clipping counts."""
    return sessions.sessionize_samples(read_samples(spark, folder))


def site_quality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return window counts by quality label and the share of normal windows at device, site and fleet level."""
    return fleet.compute_site_rollup(
        compute_window_metrics(spark, folder), Dataset(spark, folder).register()
    )


def worst_channels_per_site(
    spark: SparkSession, folder: str, limit: int = 5
) -> DataFrame:
    """Return the channels with the most anomalous windows at each site, for repair planning."""
    return fleet.rank_worst_channels(
        compute_window_metrics(spark, folder), Dataset(spark, folder).register(), limit
    )


def site_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-simultaneous anomalies on multiple devices at the same site into incidents."""
    return fleet.detect_site_incidents(
        compute_window_metrics(spark, folder), Dataset(spark, folder).register()
    )


def approx_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily distinct counts of active and clipping channels, plus a rolling three-day active count."""
    return fleet.estimate_active_series(read_samples(spark, folder))
