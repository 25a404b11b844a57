"""Individual grading and sample generation steps, for inspecting a step or extracting a single metric.

These use the same operators as the jobs. Spark prunes unused columns, so a query for one
metric reads and aggregates only what that metric needs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade import schemas
from wavegrade.functions.grading import is_clipped_sample
from wavegrade.functions.waveform import (
    NORMAL_WAVEFORM,
    SAMPLE_RATE_HZ,
    SAMPLES_PER_BATCH,
    nominal_voltage,
)
from wavegrade.operators import (
    anomalies,
    gates,
    metrics,
    selection,
    synthesis,
    validation,
)
from wavegrade.queries.common import (
    RUN_TIME,
    SEED,
    compute_window_metrics,
    read_samples,
)
from wavegrade.schemas import SAMPLE_KEY, SAMPLES_SCHEMA, SERIES_KEY, WINDOW_KEY
from wavegrade.settings import DEFAULT_GRADING
from wavegrade.sources.dataset import Dataset


def scan_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read all nine columns of the stored samples."""
    return read_samples(spark, folder)


def typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows of the incoming delivery, cast to the sample schema."""
    return validation.filter_valid_rows(Dataset(spark, folder).delivery()).select(
        *SAMPLES_SCHEMA.names
    )


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored samples."""
    return gates.row_counts({schemas.SAMPLES_TABLE: read_samples(spark, folder)})


def non_empty_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored samples, raising an error if none can be graded."""
    return gates.require_gradable_samples(read_samples(spark, folder))


def latest_samples(
    spark: SparkSession, folder: str, limit: int = selection.LATEST_BATCH_ROWS
) -> DataFrame:
    """Return the latest ``limit`` rows across the whole table."""
    return selection.get_latest_samples(read_samples(spark, folder), limit)


def clipping_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each sample with 1 if its ADC code is at a rail, otherwise 0."""
    return read_samples(spark, folder).select(
        *SAMPLE_KEY, "adc_value", is_clipped_sample().cast("int").alias("clipped")
    )


def window_start(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a window start to each sample with a finite voltage."""
    return metrics.assign_windows(read_samples(spark, folder)).select(
        *SAMPLE_KEY, "window_start"
    )


def tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty tumbling windows with their end times."""
    window_end = F.col("window_start") + DEFAULT_GRADING.window
    return _select_window_metrics(spark, folder).withColumn("window_end", window_end)


def _select_window_metrics(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    return compute_window_metrics(spark, folder).select(*WINDOW_KEY, *names)


def samples_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the samples with a finite voltage in each window, including duplicates."""
    return _select_window_metrics(spark, folder, "samples_count")


def mean_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean voltage (DC offset) of each window."""
    return _select_window_metrics(spark, folder, "mean_voltage")


def rms_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMS voltage of each window, including the DC offset."""
    return _select_window_metrics(spark, folder, "rms_voltage")


def min_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum voltage of each window, which can be below the lower rail."""
    return _select_window_metrics(spark, folder, "min_voltage")


def max_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum voltage of each window, which can exceed full scale."""
    return _select_window_metrics(spark, folder, "max_voltage")


def peak_to_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak-to-peak voltage of each window."""
    return _select_window_metrics(spark, folder, "peak_to_peak")


def noise_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample standard deviation of each window's voltage, or 0 if it is constant."""
    return _select_window_metrics(spark, folder, "noise_level")


def snr_db(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of each window's RMS voltage to its noise level, in decibels."""
    return _select_window_metrics(spark, folder, "snr_db")


def clipping_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clipped samples in each window."""
    return _select_window_metrics(spark, folder, "clipping_count")


def quality_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality label of each window."""
    return _select_window_metrics(spark, folder, "quality_label")


def window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics and the quality label per device, channel and second."""
    return compute_window_metrics(spark, folder)


def anomaly_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics of windows not labelled normal."""
    return anomalies.filter_anomalous_windows(compute_window_metrics(spark, folder))


def anomaly_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each anomalous window with its triggering metric and a description."""
    return anomalies.build_window_anomalies(compute_window_metrics(spark, folder))


def anomaly_records(
    spark: SparkSession, folder: str, detected_at: datetime = RUN_TIME
) -> DataFrame:
    """Return the rows that a run would write to the anomaly table."""
    return anomalies.anomaly_records(compute_window_metrics(spark, folder), detected_at)


def _read_registered_series(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).register().select(*SERIES_KEY).distinct()


def assign_signal_mode(
    spark: SparkSession, folder: str, start: datetime = RUN_TIME, seed: int = SEED
) -> DataFrame:
    """Assign each registered channel a random signal mode for a synthetic batch."""
    return synthesis.with_signal_mode(
        _read_registered_series(spark, folder), start, seed
    )


def sample_clock(
    spark: SparkSession, folder: str, start: datetime = RUN_TIME
) -> DataFrame:
    """Generate the time offsets and timestamps of a standard synthetic batch for each registered channel."""
    slots_df = synthesis.with_sample_slots(
        _read_registered_series(spark, folder), SAMPLES_PER_BATCH
    )
    return synthesis.with_sample_clock(slots_df, start)


def waveform_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored sample with the noise-free nominal voltage for its signal mode."""
    nominal = nominal_voltage("signal_mode", F.col("sample_index") / SAMPLE_RATE_HZ)
    return read_samples(spark, folder).select(
        *SAMPLE_KEY, "signal_mode", "voltage", nominal.alias("nominal_voltage")
    )


def gaussian_noise(
    spark: SparkSession,
    folder: str,
    sigma: float = NORMAL_WAVEFORM.noise_sigma,
    seed: int = SEED,
) -> DataFrame:
    """Add Gaussian noise to each stored sample; duplicates get identical noise."""
    voltages_df = read_samples(spark, folder).select(*SAMPLE_KEY, "voltage")
    return synthesis.with_gaussian_noise(voltages_df, SAMPLE_KEY, seed, sigma)


def generate_samples(
    spark: SparkSession, folder: str, start: datetime = RUN_TIME, seed: int = SEED
) -> DataFrame:
    """Generate one second of labelled synthetic samples per registered channel, without storing them."""
    return synthesis.generate_samples(Dataset(spark, folder).register(), start, seed)
