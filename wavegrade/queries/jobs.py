"""Queries that run the grading job and its variants, each against an isolated store."""

import uuid
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade import schemas
from wavegrade.errors import EmptyInputError
from wavegrade.functions.clock import HOUR, to_calendar_date, period_start
from wavegrade.operators import gates
from wavegrade.operators.metrics import window_metrics
from wavegrade.operators.selection import LATEST_BATCH_ROWS
from wavegrade.plans import intake, publishing, relayout, retention, updates
from wavegrade.plans.runs import Run
from wavegrade.queries.common import (
    LIVE_LAYOUT,
    RUN_TIME,
    SEED,
    create_loaded_store,
    create_empty_store,
    create_published_store,
    read_samples,
)
from wavegrade.schemas import SAMPLE_KEY, SERIES_KEY, WINDOW_KEY
from wavegrade.settings import Grading, TimeRange
from wavegrade.sources.dataset import Dataset
from wavegrade.sources.store import Layout, SignalStore


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun table creation, which must be idempotent, on a loaded store and return its catalog listing."""
    return (
        create_loaded_store(spark, folder, database=f"signals_{uuid.uuid4().hex}")
        .create()
        .listing()
    )


def signal_quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the incoming delivery against a loaded store and return row counts per table."""
    store = create_loaded_store(spark, folder)
    Run.new(store).of_delivery(Dataset(spark, folder).delivery(), RUN_TIME)
    return store.row_counts()


def generated_batch_run(
    spark: SparkSession, folder: str, start: datetime = RUN_TIME, seed: int = SEED
) -> DataFrame:
    """Grade a synthetic batch for every registered channel and return each label with the generated signal mode."""
    store = create_empty_store(spark)
    Run.new(store).of_generated_batch(
        Dataset(spark, folder).register(), start, seed, start
    )
    modes = store.samples.read().select(*SERIES_KEY, "signal_mode").distinct()
    metrics_with_modes = store.metrics.read().join(modes, list(SERIES_KEY))
    return metrics_with_modes.select(
        *WINDOW_KEY, "signal_mode", "samples_count", "snr_db", "quality_label"
    )


def publish_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish metrics per device, channel and one-second window, and return the metrics table."""
    store = create_empty_store(spark)
    publishing.publish_metrics(store, read_samples(spark, folder))
    return store.metrics.read()


def publish_anomalies(
    spark: SparkSession, folder: str, detected_at: datetime = RUN_TIME
) -> DataFrame:
    """Publish an anomaly record for every window not labelled normal and return the anomaly table."""
    store = create_empty_store(spark)
    publishing.publish_anomalies(
        store,
        window_metrics(gates.require_gradable_samples(read_samples(spark, folder))),
        detected_at,
    )
    return store.anomalies.read()


def process_latest_batch(
    spark: SparkSession, folder: str, limit: int = LATEST_BATCH_ROWS
) -> DataFrame:
    """Grade the latest ``limit`` samples, overwrite both result tables and return the metrics table."""
    store = create_empty_store(spark)
    publishing.process_samples(
        store, read_samples(spark, folder), latest=limit, detected_at=RUN_TIME
    )
    return store.metrics.read()


def process_latest_fleet_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``process_latest_batch`` with the limit sized to one full capture per registered channel."""
    channels = (
        Dataset(spark, folder)
        .register()
        .groupBy(*SERIES_KEY)
        .agg(F.max("samples_per_batch").alias("samples"))
    )
    return process_latest_batch(
        spark, folder, channels.agg(F.sum("samples")).first()[0] or LATEST_BATCH_ROWS
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of rows written to each result table, as reported by the write operations."""
    write_counts = publishing.process_samples(
        create_empty_store(spark), read_samples(spark, folder), detected_at=RUN_TIME
    )
    counts_by_table = F.create_map(
        *map(
            F.lit,
            (
                schemas.METRICS_TABLE,
                write_counts.metrics_rows,
                schemas.ANOMALIES_TABLE,
                write_counts.anomaly_rows,
            ),
        )
    )
    return spark.range(1).select(
        F.explode(counts_by_table.cast("map<string,bigint>")).alias(
            "table_name", "rows_written"
        )
    )


def row_count_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Check the samples, delivery and channel registry against minimum row counts of one row and one full batch."""
    dataset = Dataset(spark, folder)
    tables = {
        "raw_adc_samples": dataset.samples(),
        "incoming_samples": dataset.delivery(),
        "adc_channels": dataset.register(),
    }
    return gates.build_row_count_report(tables, (1, LATEST_BATCH_ROWS))


def merge_late_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving samples and return the inserted or updated windows with their previous labels."""
    store = create_published_store(spark, folder)
    affected_windows = updates.merge_late_samples(
        store, Dataset(spark, folder).delivery(), detected_at=RUN_TIME
    )
    return affected_windows.select(
        *WINDOW_KEY, "samples_count", "snr_db", "quality_label", "previous_label"
    )


def backfill_days(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2025, 3, 5),
    end_date: date = date(2025, 3, 7),
    min_snr_db: float = 7.5,
) -> DataFrame:
    """Backfill a date range with a new SNR threshold and return window and sample counts per day and label."""
    store = create_published_store(spark, folder)
    updates.backfill(
        store, start_date, end_date, Grading(min_snr_db=min_snr_db), RUN_TIME
    )
    by_day = store.metrics.read().groupBy(
        to_calendar_date("window_start").alias("window_date"), "quality_label"
    )
    return by_day.agg(
        F.count("*").alias("window_count"),
        F.sum("samples_count").alias("samples_count"),
    )


def regrade_time_range(
    spark: SparkSession,
    folder: str,
    during: TimeRange = TimeRange(
        datetime(2025, 3, 5, 9, 30), datetime(2025, 3, 6, 16, 15)
    ),
    min_snr_db: float = 7.5,
) -> DataFrame:
    """Regrade a time range in an hourly store with a new SNR threshold and return counts per hour and label."""
    store = create_published_store(spark, folder, Layout(updatable=True, hours=1))
    with suppress(EmptyInputError):
        updates.process_range(
            store, during, grading=Grading(min_snr_db=min_snr_db), detected_at=RUN_TIME
        )
    by_hour = store.metrics.read().groupBy(
        period_start("window_start", HOUR).alias("hour_start"), "quality_label"
    )
    return by_hour.agg(
        F.count("*").alias("window_count"),
        F.sum("samples_count").alias("samples_count"),
    )


def catch_up_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the incoming delivery, incrementally grade the windows with new samples and return the metrics table."""
    store = create_published_store(spark, folder)
    Run.new(store, only_new=True).of_delivery(
        Dataset(spark, folder).delivery(), RUN_TIME
    )
    return store.metrics.read()


def upsert_corrected_samples(
    spark: SparkSession, folder: str, layout: Layout = LIVE_LAYOUT
) -> DataFrame:
    """Upsert the incoming delivery and return each inserted or updated sample with the number of rows it replaced."""
    store = create_loaded_store(spark, folder, layout=layout)
    upserted = updates.apply_corrections(
        store, Dataset(spark, folder).delivery(), detected_at=RUN_TIME
    )
    return upserted.select(
        *SAMPLE_KEY, "adc_value", "voltage", "replaced_rows", "action"
    )


def expire_old_samples(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 6)
) -> DataFrame:
    """Expire samples before ``cutoff``, publish the incoming delivery and return a per-device retention report."""
    store = create_published_store(spark, folder)
    retention.expire_samples(store, cutoff, detected_at=RUN_TIME)
    intake.take_in(store, Dataset(spark, folder).delivery())
    with suppress(EmptyInputError):
        publishing.process_samples(store, detected_at=RUN_TIME)
    return retention.build_retention_report(store)


def change_store_layout(
    spark: SparkSession, folder: str, hours: int = 1, num_buckets: int = 4
) -> DataFrame:
    """Migrate a store from daily to finer partitions and return each series' hourly totals and bucket.

    The incoming delivery is ingested both before and after the migration, and must be stored exactly once.
    """
    store = create_loaded_store(spark, folder)
    delivery = Dataset(spark, folder).delivery()
    delivery_id = "next"
    intake.take_in(store, delivery, delivery_id)
    relayout.change_layout(
        store, Layout(updatable=True, hours=hours, buckets=num_buckets)
    )
    reopened_store = SignalStore(spark, store.location)
    intake.take_in(reopened_store, delivery, delivery_id)
    hour = period_start("event_time", HOUR).alias("hour_start")
    bucket = F.col("bucket").alias("series_group")
    aggregates = F.count("*").alias("row_count"), F.sum("adc_value").alias("code_sum")
    hourly_totals = (
        reopened_store.samples.scan()
        .groupBy(hour, *SERIES_KEY, bucket)
        .agg(*aggregates)
    )
    return hourly_totals.select(
        "hour_start", *SERIES_KEY, "row_count", "code_sum", "series_group"
    )
