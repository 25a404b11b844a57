"""Streaming window metrics whose processing cost is independent of the size of the stored history.

Use this job for short trigger intervals on a large fleet. A window stays open until its device sends a sample
a configured delay past the window end, and is then appended to the table once. Watermarks are per device, so clock
skew on one device cannot close another device's windows. No samples are dropped: those that arrive after their
window has closed are saved for backfill, as are future-dated samples, which do not advance the watermark. An idle
device's latest windows remain in ``still_open`` until it sends more data.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavegrade.functions.clock import DAY, MINUTE
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.metrics import (
    merge_summaries,
    grade_summaries,
    assign_windows,
    window_metrics,
)
from wavegrade.schemas import (
    METRICS_SCHEMA,
    SAMPLE_KEY,
    SAMPLES_SCHEMA,
    STRING,
    WINDOW_KEY,
    columns,
)
from wavegrade.session import cached
from wavegrade.settings import DEFAULT_GRADING, Grading
from wavegrade.sources.filing import PartitionSpec
from wavegrade.sources.store import (
    EVENT_DATE_PARTITIONING,
    WINDOW_DATE_PARTITIONING,
    SignalStore,
)
from wavegrade.sources.table import Table
from wavegrade.streaming.runner import start_job


def closed(store: SignalStore) -> Table:
    """Return the metrics table for closed windows."""
    return store.table(
        "closed_window_metrics",
        METRICS_SCHEMA,
        PartitionSpec((WINDOW_DATE_PARTITIONING,), WINDOW_KEY),
        "window_start",
    )


def still_open(store: SignalStore) -> Table:
    """Return the state table of running metrics for open windows. Each device's latest window defines its watermark."""
    return store.table(
        "open_window_metrics",
        METRICS_SCHEMA,
        PartitionSpec(store.layout.of_state(("device_id",)), WINDOW_KEY),
    )


def set_aside(store: SignalStore) -> Table:
    """Return the table of samples excluded from both open and closed windows.

    ``reason`` is ``behind`` for samples behind their device's watermark and ``ahead`` for future-dated samples.
    """
    partition_spec = PartitionSpec((EVENT_DATE_PARTITIONING,), SAMPLE_KEY)
    return store.table(
        "set_aside_samples",
        columns(SAMPLES_SCHEMA, reason=STRING),
        partition_spec,
        "event_time",
    )


def reconcile_window_metrics(
    store: SignalStore, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Return metrics per window and state (``closed``, ``open``, ``set_aside``), counting each measurable sample once."""
    metrics_by_state = {
        "closed": closed(store).read(),
        "open": still_open(store).read(),
        "set_aside": window_metrics(set_aside(store).read(), grading),
    }
    return reduce(
        DataFrame.unionByName,
        (
            df.withColumn("state", F.lit(state))
            for state, df in metrics_by_state.items()
        ),
    )


def start(
    samples: DataFrame,
    store: SignalStore,
    every: timedelta | None = None,
    grading: Grading = DEFAULT_GRADING,
    delay: timedelta = MINUTE,
    max_clock_skew: timedelta = DAY,
) -> StreamingQuery:
    """Start a query that appends each window's metrics once its device's event time is ``delay`` past the window end.

    A sample is future-dated if it is more than ``max_clock_skew`` ahead of the session's wall clock.
    """
    is_closed = (
        F.col("window_start") + (grading.window + delay) <= F.col("newest")
    ).eqNullSafe(True)

    def with_watermarks(df: DataFrame, windows_df: DataFrame) -> DataFrame:
        watermarks_df = windows_df.groupBy("device_id").agg(
            F.max("window_start").alias("newest")
        )
        return df.join(broadcast_if_small(watermarks_df), "device_id", "left")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        state_table = still_open(store)
        if state_table.has_completed(batch_id):
            return
        buckets = state_table.filing.folders_of(batch_df.select("device_id"))
        open_windows_df = state_table.read(buckets)
        reason = F.when(F.col("is_ahead"), "ahead").when(is_closed, "behind")
        classified_df = with_watermarks(
            assign_windows(batch_df, grading.window), open_windows_df
        ).withColumn("reason", reason)
        set_aside(store).append(
            classified_df.filter(F.col("reason").isNotNull()).hint("rebalance"),
            batch_id,
        )
        batch_metrics_df = window_metrics(
            classified_df.filter(F.col("reason").isNull()).select(
                *SAMPLES_SCHEMA.names
            ),
            grading,
        )
        with cached(
            grade_summaries(
                merge_summaries(
                    open_windows_df.unionByName(batch_metrics_df), WINDOW_KEY
                ),
                grading,
            )
        ) as merged_df:
            watermarked_df = with_watermarks(merged_df, merged_df)
            closed(store).append(
                watermarked_df.filter(is_closed).hint("rebalance"), batch_id
            )
            state_table.update_once(
                batch_id, buckets, lambda _: watermarked_df.filter(~is_closed)
            )

    # Spark fixes the current timestamp when it first plans a batch, so a replay classifies samples the same way.
    flagged_df = samples.withColumn(
        "is_ahead", F.col("event_time") > F.localtimestamp() + max_clock_skew
    )
    return start_job("closed_windows", flagged_df, store, process_batch, every)
