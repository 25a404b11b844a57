"""Queries for grading with alternative windows and thresholds, and for tracking channel quality over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wavegrade.functions.clock import MILLISECOND
from wavegrade.operators import history, metrics, thresholds
from wavegrade.operators.change_points import detect_noise_segments
from wavegrade.queries.common import compute_window_metrics, read_samples
from wavegrade.schemas import WINDOW_KEY
from wavegrade.session import materialize, new_temp_path
from wavegrade.settings import Grading
from wavegrade.sources.dataset import Dataset
from wavegrade.sources.exports import export_rows


def short_window_metrics(
    spark: SparkSession, folder: str, window: timedelta = 100 * MILLISECOND
) -> DataFrame:
    """Compute metrics over sub-second windows to locate a fault within a capture."""
    return metrics.window_metrics(read_samples(spark, folder), Grading(window=window))


def own_rail_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics with clipping limits based on each ADC's resolution, for fleets that are not all 12-bit."""
    return metrics.window_metrics(read_samples(spark, folder), Grading(max_code=None))


def sliding_window_metrics(
    spark: SparkSession, folder: str, seconds: int = 5
) -> DataFrame:
    """Compute metrics over sliding windows with a one-second slide, for more stable alerts."""
    return metrics.compute_sliding_metrics(
        compute_window_metrics(spark, folder), seconds
    )


def metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return metrics rolled up by minute, hour and day, for charting long time ranges."""
    return export_rows(
        metrics.compute_rollup_metrics(read_samples(spark, folder)),
        new_temp_path(spark, "rollup"),
        "grain",
    )


def labels_with_channel_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Label each window using the thresholds in effect for its channel at that time."""
    metric_cols = ("clipping_count", "snr_db", "peak_to_peak", "quality_label")
    graded_windows = materialize(
        compute_window_metrics(spark, folder).select(*WINDOW_KEY, *metric_cols)
    )
    return thresholds.apply_threshold_overrides(
        graded_windows, Dataset(spark, folder).quality_limits()
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count windows per label under alternative SNR and peak-to-peak thresholds."""
    return thresholds.sweep_thresholds(compute_window_metrics(spark, folder))


def mode_label_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Build a confusion matrix of operator-tagged signal modes and computed labels to show faults the rules miss."""
    return thresholds.build_mode_confusion_matrix(read_samples(spark, folder))


def learned_snr_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the SNR threshold that best separates noisy from normal captures for each channel."""
    return thresholds.learn_snr_thresholds(read_samples(spark, folder))


def latest_channel_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's latest quality label, when that label began, and when the channel was last healthy."""
    return history.get_latest_status(compute_window_metrics(spark, folder))


def label_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count label transitions between consecutive seconds to identify flapping devices."""
    return history.count_label_transitions(compute_window_metrics(spark, folder))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each channel's consecutive windows of the same anomaly type into episodes with start, end and severity."""
    return history.find_anomaly_episodes(compute_window_metrics(spark, folder))


def noise_baseline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows whose noise level spikes above the channel's recent baseline."""
    return history.detect_noise_jumps(compute_window_metrics(spark, folder))


def smoothed_snr(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each channel's SNR over time so that a single bad window does not trigger the alert."""
    return history.compute_smoothed_snr(compute_window_metrics(spark, folder))


def noise_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split each channel's history into segments of stable noise level to locate change points."""
    return detect_noise_segments(compute_window_metrics(spark, folder))
