"""Queries for validating, ingesting, partitioning, selecting and generating samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.operators import captures, selection, synthesis, validation
from wavegrade.plans import intake
from wavegrade.queries.common import (
    RUN_TIME,
    SEED,
    create_loaded_store,
    create_empty_store,
    read_samples,
)
from wavegrade.session import new_temp_path
from wavegrade.sources import exports
from wavegrade.sources.dataset import Dataset


def validate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and invalid values in each sample column of the incoming delivery."""
    return validation.build_validation_report(Dataset(spark, folder).delivery())


def quarantine_bad_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the incoming delivery and return the quarantined rows with the columns that failed validation."""
    store = create_empty_store(spark)
    intake.take_in(store, Dataset(spark, folder).delivery())
    return store.quarantine.read().drop("received_at")


def append_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incoming delivery's valid rows and return per-device row counts before and after."""
    store = create_loaded_store(spark, folder)
    delivery_id = intake.new_delivery_id()
    intake.take_in(store, Dataset(spark, folder).delivery(), delivery_id)
    is_new = F.col("delivery_id") == delivery_id
    by_device = store.samples.scan().groupBy("device_id")
    return by_device.agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("rows_appended"),
        F.count("*").alias("rows_after"),
        F.max("event_time").alias("last_event_time"),
    )


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute arrival delay statistics per device to help choose how long to wait for late data."""
    return captures.compute_arrival_delays(
        validation.conform_delivery_schema(Dataset(spark, folder).delivery())
    )


def write_time_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Export samples partitioned by day and sorted by time, and return an audit of each day's files."""
    return exports.audit_daily_export(
        exports.export_by_day(
            read_samples(spark, folder), new_temp_path(spark, "by-day")
        )
    )


def partition_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Export samples without splitting any series across files, and return an audit of each series."""
    return exports.audit_series_export(
        exports.export_by_series(
            read_samples(spark, folder), new_temp_path(spark, "by-series")
        )
    )


def deduplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return deduplicated samples, each with its copy count and a flag for conflicting values."""
    return exports.export_rows(
        selection.deduplicate(read_samples(spark, folder)),
        new_temp_path(spark, "deduplicated"),
    )


def latest_samples_per_channel(
    spark: SparkSession, folder: str, limit: int = 1000
) -> DataFrame:
    """Return the latest ``limit`` samples per channel, so high-volume devices cannot displace low-volume ones."""
    return selection.get_latest_per_series(read_samples(spark, folder), limit)


def sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing samples within each capture."""
    return captures.find_sample_gaps(read_samples(spark, folder))


def capture_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count expected, received and surplus samples per channel and day."""
    dataset = Dataset(spark, folder)
    return captures.compute_capture_completeness(dataset.samples(), dataset.register())


def sample_grid(
    spark: SparkSession, folder: str, start: datetime = RUN_TIME
) -> DataFrame:
    """Generate the expected sample indices and timestamps for one batch of every registered channel."""
    return synthesis.sample_grid(Dataset(spark, folder).register(), start)


def generate_sample_batch(
    spark: SparkSession, folder: str, start: datetime = RUN_TIME, seed: int = SEED
) -> DataFrame:
    """Append one second of labelled synthetic samples per registered channel and return the sample table."""
    store = create_empty_store(spark)
    intake.append_generated_samples(
        store, Dataset(spark, folder).register(), start, seed
    )
    return store.samples.read()


def add_gaussian_noise(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Deduplicate analog readings by ``reading_id`` and add reproducible Gaussian noise."""
    readings = (
        Dataset(spark, folder)
        .readings()
        .select("reading_id", "voltage")
        .dropDuplicates(["reading_id"])
    )
    return synthesis.with_gaussian_noise(readings, ["reading_id"], seed)


def quantize_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each analog reading to its ADC code and flag codes at either rail."""
    return synthesis.with_codes(Dataset(spark, folder).readings()).select(
        "reading_id", "adc_value", "at_rail"
    )


def clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's clock skew from how far its event times are ahead of their arrival times."""
    return captures.estimate_clock_skews(Dataset(spark, folder).delivery())
