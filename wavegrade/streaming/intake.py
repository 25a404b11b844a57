"""Streaming ingestion of deliveries into the samples table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.metrics import assign_windows
from wavegrade.operators.validation import filter_valid_rows
from wavegrade.plans.intake import append_samples, quarantine
from wavegrade.schemas import SAMPLES_SCHEMA, WINDOW_KEY
from wavegrade.session import cached
from wavegrade.sources.store import SignalStore
from wavegrade.streaming.runner import start_job


def ingest(
    deliveries: DataFrame, store: SignalStore, every: timedelta | None = None
) -> StreamingQuery:
    """Append every valid row exactly once, without deduplication, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        quarantine(store, batch_df, batch_id)
        append_samples(store, filter_valid_rows(batch_df), batch_id)

    return start_job("ingest", deliveries, store, process_batch, every)


def build_transmission_report(store: SignalStore) -> DataFrame:
    """Return accepted and rejected row counts and the sum of stored ADC codes per transmission processed by ``ingest``."""
    store = store.snapshot()
    accepted_df = store.samples.scan().select(
        "batch_id", F.col("adc_value").alias("stored_code")
    )
    combined_df = accepted_df.unionByName(
        store.quarantine.read().select("batch_id"), allowMissingColumns=True
    )
    return combined_df.groupBy("batch_id").agg(
        F.count("stored_code").alias("accepted_count"),
        F.count_if(F.col("stored_code").isNull()).alias("rejected_count"),
        F.coalesce(F.sum("stored_code"), F.lit(0)).alias("code_sum"),
    )


def ingest_distinct(
    deliveries: DataFrame, store: SignalStore, every: timedelta | None = None
) -> StreamingQuery:
    """Append valid samples, deduplicating against the samples table with no time limit.

    The table itself is the deduplication state. Reads are pruned to the partitions a batch touches and the pages within
    its time range. Of those rows, only the ones matching the batch's series and one-second windows are shuffled.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df.select(*SAMPLES_SCHEMA.names).distinct()) as incoming_df:
            window_keys_df = broadcast_if_small(
                assign_windows(incoming_df).select(*WINDOW_KEY).distinct()
            )
            stored_df = store.samples.scan_near(incoming_df)
            candidates_df = (
                assign_windows(stored_df)
                .join(window_keys_df, list(WINDOW_KEY), "left_semi")
                .select(*SAMPLES_SCHEMA.names)
                .distinct()
            )
            append_samples(
                store,
                incoming_df.join(candidates_df, SAMPLES_SCHEMA.names, "left_anti"),
                batch_id,
            )

    return start_job(
        "ingest_distinct", filter_valid_rows(deliveries), store, process_batch, every
    )
