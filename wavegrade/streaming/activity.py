"""Streaming jobs that track fleet activity: recording sessions per device and the latest reading per channel."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavegrade.functions.grading import is_clipped_sample
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.sessions import (
    MAX_SESSION_GAP,
    SESSION_SCHEMA,
    merge_sessions,
    sessionize_samples,
)
from wavegrade.operators.validation import filter_valid_rows
from wavegrade.schemas import BIGINT, DOUBLE, SERIES_KEY, STRING, TIMESTAMP, columns
from wavegrade.session import cached
from wavegrade.sources.filing import DayPartitioning, PartitionSpec
from wavegrade.sources.store import SignalStore
from wavegrade.sources.table import Table
from wavegrade.streaming.runner import start_job

STATUS_SCHEMA = columns(
    device_id=STRING,
    channel_id=STRING,
    samples_count=BIGINT,
    clipping_count=BIGINT,
    last_time=TIMESTAMP,
    last_voltage=DOUBLE,
)


def get_session_table(store: SignalStore) -> Table:
    """Return the table of recording sessions, partitioned by end date so that open sessions are in the latest partition."""
    partition_spec = PartitionSpec(
        (DayPartitioning("last_date", "last_time"),), ("device_id", "first_time")
    )
    return store.table("recording_sessions", SESSION_SCHEMA, partition_spec)


def status_table(store: SignalStore) -> Table:
    """Return the table of running totals and the latest reading per channel, bucketed by the store's layout."""
    return store.table(
        "channel_status",
        STATUS_SCHEMA,
        PartitionSpec(store.layout.of_state(SERIES_KEY), SERIES_KEY),
    )


def live_sessions(
    samples: DataFrame,
    store: SignalStore,
    every: timedelta | None = None,
    max_gap: timedelta = MAX_SESSION_GAP,
) -> StreamingQuery:
    """Start a query that updates the session table. Late samples may extend a session at either end, or merge two."""
    table = get_session_table(store)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(sessionize_samples(batch_df, max_gap)) as new_sessions_df:
            bounds_df = new_sessions_df.groupBy("device_id").agg(
                (F.min("first_time") - max_gap).alias("reach_from"),
                (F.max("last_time") + max_gap).alias("reach_to"),
            )
            min_date = bounds_df.agg(
                F.min("reach_from").cast("date").cast(STRING)
            ).first()[0]
            bounds_lookup_df = broadcast_if_small(bounds_df)
            overlaps_batch = (F.col("last_time") >= F.col("reach_from")) & (
                F.col("first_time") <= F.col("reach_to")
            )

            def merge_new_sessions(existing_df: DataFrame) -> DataFrame:
                flagged_df = existing_df.join(
                    bounds_lookup_df, "device_id", "left"
                ).withColumn("in_reach", overlaps_batch.eqNullSafe(True))
                affected_df, unaffected_df = (
                    flagged_df.filter(F.col("in_reach") == flag).select(
                        *SESSION_SCHEMA.names
                    )
                    for flag in (True, False)
                )
                return unaffected_df.unionByName(
                    merge_sessions(affected_df.unionByName(new_sessions_df), max_gap)
                )

            affected_df = (
                table.scan()
                .filter(F.col("last_date") >= min_date)
                .join(bounds_lookup_df, "device_id")
                .filter(overlaps_batch)
            )
            partitions = table.filing.folders_of(
                affected_df.select(*SESSION_SCHEMA.names).unionByName(new_sessions_df)
            )
            table.update_once(batch_id, partitions, merge_new_sessions)

    return start_job("live_sessions", samples, store, upsert_batch, every)


def live_status(
    deliveries_df: DataFrame, store: SignalStore, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that updates the ``status_table`` from valid rows.

    A late row counts toward the totals but never overwrites a newer reading. Spark keeps one state row per channel
    and emits the channels that each batch changed, which are upserted into the table.
    """
    status_df = (
        filter_valid_rows(deliveries_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("samples_count"),
            F.count_if(is_clipped_sample()).alias("clipping_count"),
            F.max(F.struct("event_time", "received_at", "voltage")).alias("latest"),
        )
        .withColumns(
            {
                "last_time": F.col("latest.event_time"),
                "last_voltage": F.col("latest.voltage"),
            }
        )
        .select(*STATUS_SCHEMA.names)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        table = status_table(store)
        # Repartition first: Spark cannot cache the batch while it has the aggregation's output ordering.
        with cached(batch_df.repartition(*SERIES_KEY)) as updates_df:
            table.update_once(
                batch_id,
                table.filing.folders_of(updates_df),
                lambda existing_df: existing_df.drop("bucket")
                .join(updates_df, list(SERIES_KEY), "left_anti")
                .unionByName(updates_df),
            )

    return start_job(
        "live_status", status_df, store, upsert_batch, every, output_mode="update"
    )
