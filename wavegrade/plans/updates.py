"""Incremental store updates that avoid a full regrade: late samples, backfills and corrections.

Each job commits its sample, metric and anomaly changes atomically, and leaves results for expired windows unchanged.
"""

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import HOUR, MICROSECOND, SECOND, now, period_start
from wavegrade.operators.anomalies import (
    filter_anomalous_windows,
    refresh_anomaly_records,
)
from wavegrade.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    build_bloom_splitter,
)
from wavegrade.operators.metrics import (
    merge_summaries,
    grade_summaries,
    assign_windows,
    window_metrics,
)
from wavegrade.operators.selection import get_latest_versions
from wavegrade.operators.validation import filter_valid_rows
from wavegrade.plans.intake import (
    new_delivery_id,
    quarantine,
    take_in,
    quarantine_expired_samples,
)
from wavegrade.plans.ledger import CORRECTED, record_removal
from wavegrade.plans.publishing import (
    PublishResult,
    grade_samples,
    get_graded_version,
    record_graded_version,
    process_samples,
)
from wavegrade.schemas import (
    ADDED_IN,
    DELIVERY_ID,
    METRICS_SCHEMA,
    SAMPLE_KEY,
    SAMPLES_SCHEMA,
    SERIES_KEY,
    WINDOW_KEY,
)
from wavegrade.session import materialize, small_tasks
from wavegrade.settings import DEFAULT_GRADING, Grading, TimeRange
from wavegrade.sources.store import SignalStore
from wavegrade.sources.table import Table
from wavegrade.sources.versions import WRITE_ID, version_of


def _split_by_windows(
    metrics: Table, existing: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that match ``windows`` and unmatched rows, partitioned to avoid small files."""
    join_keys = list(WINDOW_KEY)
    can_broadcast = fits_broadcast(windows := windows.select(*join_keys))
    windows = F.broadcast(windows) if can_broadcast else windows
    unmatched = existing.join(windows, join_keys, "left_anti")
    # A shuffle join spreads each table partition across all tasks, so every task would write a file per partition.
    return existing.join(windows, join_keys, "left_semi"), (
        unmatched if can_broadcast else metrics.filing.gathered(unmatched)
    )


def merge_into_metrics(
    metrics: Table,
    new_metrics: DataFrame,
    change_id: str,
    grading: Grading = DEFAULT_GRADING,
) -> list[str]:
    """Idempotently merge the window metrics of new samples into a metrics table. Return the affected partitions.

    Each metrics row is a complete summary of its window, so stored samples are not read. Other windows in the affected
    partitions are copied unchanged, and other partitions are not rewritten. ``new_metrics`` is used multiple times.
    """
    partitions = metrics.filing.folders_of(new_metrics)

    def merge_metrics(existing: DataFrame) -> DataFrame:
        matched, unmatched = _split_by_windows(metrics, existing, new_metrics)
        merged = grade_summaries(
            merge_summaries(
                matched.select(*METRICS_SCHEMA.names).unionByName(new_metrics),
                WINDOW_KEY,
            ),
            grading,
        )
        return unmatched.unionByName(metrics.filing.gathered(merged))

    metrics.update_once(change_id, partitions, merge_metrics)
    return partitions


def replace_windows(
    metrics: Table, windows: DataFrame, regraded: DataFrame
) -> list[str]:
    """Replace the metrics for ``windows`` with ``regraded`` and return the affected partitions.

    Windows missing from ``regraded`` are deleted.
    """

    def replace_rows(existing: DataFrame) -> DataFrame:
        _, unmatched = _split_by_windows(metrics, existing, windows)
        return unmatched.unionByName(metrics.filing.gathered(regraded))

    if partitions := metrics.filing.folders_of(windows):
        metrics.rewrite(metrics.parts(partitions), replace_rows)
    return partitions


def refresh_anomalies(
    store: SignalStore, partitions: list[str], detected_at: datetime
) -> None:
    """Recompute anomalies for the given metrics ``partitions``. Those that still apply keep their detection time."""
    if not partitions:
        return
    anomalies = store.anomalies
    metrics = store.metrics.read(partitions)
    partitioning = store.metrics.filing
    if store.layout.updatable:
        anomalies.replace_folders(
            refresh_anomaly_records(metrics, anomalies.scan(partitions), detected_at),
            partitions,
        )
        return
    existing = partitioning.placed(anomalies.scan())
    is_affected = partitioning.folder().isin(partitions)
    refreshed = refresh_anomaly_records(
        metrics, existing.filter(is_affected), detected_at
    )
    anomalies.replace(
        existing.filter(~is_affected).select(*refreshed.columns).unionByName(refreshed)
    )


def merge_late_samples(
    store: SignalStore,
    delivery: DataFrame,
    delivery_id: str | None = None,
    *,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Ingest a delivery and update only the affected windows, with the same results as a full regrade.

    The store's results must be up to date with its existing samples. Returns the affected metrics rows after the merge,
    each with its ``previous_label`` (null for a new window). Replaying a completed delivery is a no-op.
    """
    delivery_id = delivery_id or new_delivery_id()
    with store.change():
        new_metrics = materialize(
            window_metrics(filter_valid_rows(delivery), grading, store.retained)
        )
        partitions = store.metrics.filing.folders_of(new_metrics)
        before = store.metrics.read(partitions)
        if not store.samples.has_completed(delivery_id):
            take_in(store, delivery, delivery_id)
            refresh_anomalies(
                store,
                merge_into_metrics(store.metrics, new_metrics, delivery_id, grading),
                detected_at or now(),
            )
        after = store.metrics.read(partitions)
    affected_windows = broadcast_if_small(new_metrics.select(*WINDOW_KEY))
    before, after = (
        metrics.join(affected_windows, list(WINDOW_KEY), "left_semi")
        for metrics in (before, after)
    )
    previous_labels = before.select(
        *WINDOW_KEY, F.col("quality_label").alias("previous_label")
    )
    return after.join(previous_labels, list(WINDOW_KEY), "left")


def backfill(
    store: SignalStore,
    first_day: date,
    end_day: date,
    grading: Grading,
    detected_at: datetime | None = None,
) -> PublishResult:
    """Regrade from ``first_day`` (inclusive) to ``end_day`` (exclusive), overwriting only the results in that range."""
    with store.change():
        during = store.retained & TimeRange(
            datetime.combine(first_day, time()), datetime.combine(end_day, time())
        )
        samples = store.samples.read_between(during.of_whole_windows(grading.window))
        return _replace_range(
            store, during, window_metrics(samples, grading), detected_at
        )


def process_range(
    store: SignalStore,
    during: TimeRange,
    *,
    latest: int | None = None,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> PublishResult:
    """Like ``process_samples``, but only for windows that start within ``during``. Other results are unchanged.

    With ``latest``, results for older windows in the range are deleted, so the next ``process_incremental`` call
    does a full regrade.
    """
    with store.change():
        if latest is not None:
            record_graded_version(store, None)
        during &= store.retained
        samples = store.samples.read_between(during.of_whole_windows(grading.window))
        return _replace_range(
            store, during, grade_samples(samples, grading, latest), detected_at
        )


def _replace_range(
    store: SignalStore,
    during: TimeRange,
    metrics: DataFrame,
    detected_at: datetime | None,
) -> PublishResult:
    table, metrics, is_outside_range = (
        store.metrics,
        materialize(metrics),
        ~during.contains("window_start"),
    )
    existing_keys = [
        result_table.scan_between(during).select(*WINDOW_KEY)
        for result_table in (table, store.anomalies)
    ]
    partitions = table.filing.folders_of(
        reduce(DataFrame.union, existing_keys, metrics.select(*WINDOW_KEY))
    )
    table.rewrite(
        table.parts(partitions),
        lambda existing: existing.filter(is_outside_range).unionByName(
            table.filing.gathered(metrics)
        ),
    )
    refresh_anomalies(store, partitions, detected_at or now())
    return PublishResult(metrics.count(), filter_anomalous_windows(metrics).count())


def regrade_affected_windows(
    store: SignalStore, samples: DataFrame, grading: Grading, detected_at: datetime
) -> DataFrame:
    """Regrade the windows that contain ``samples`` from the stored samples, and return their metrics.

    The sample scan is pruned to the partitions and time ranges of those windows.
    """
    first_ts = F.col("window_start")
    last_ts = F.col("window_start") + (grading.window - MICROSECOND)
    timestamps = F.explode(
        F.array_append(F.sequence(first_ts, last_ts, F.lit(HOUR)), last_ts)
    ).alias("event_time")
    with store.change():
        windows = assign_windows(samples, grading.window).filter(
            store.retained.contains("window_start")
        )
        windows = materialize(windows.select(*WINDOW_KEY).distinct())
        candidates = store.samples.scan_near(
            windows.select(*SERIES_KEY, timestamps), reach=grading.window
        )
        regraded = window_metrics(candidates, grading).join(
            broadcast_if_small(windows), list(WINDOW_KEY), "left_semi"
        )
        regraded = materialize(regraded)
        refresh_anomalies(
            store, replace_windows(store.metrics, windows, regraded), detected_at
        )
    return regraded


def process_incremental(
    store: SignalStore,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> PublishResult:
    """Regrade the windows with samples added since the last graded version. Return their metric and anomaly counts.

    The results match a full regrade, except that windows without new samples keep any backfilled values, and anomalies
    that still apply keep their detection time. Falls back to a full refresh if the results have never covered all
    samples under this ``grading``.
    """
    with store.change():
        graded_version = get_graded_version(store, grading)
        if graded_version is None:
            return process_samples(store, grading=grading, detected_at=detected_at)
        new_parts = [
            part for part in store.samples.parts() if version_of(part) > graded_version
        ]
        if not new_parts:
            return PublishResult(0, 0)
        new_samples = store.samples.scan_parts(new_parts).filter(
            F.col(ADDED_IN) > graded_version
        )
        regraded = regrade_affected_windows(
            store, new_samples, grading, detected_at or now()
        )
        record_graded_version(store, grading)
    return PublishResult(regraded.count(), filter_anomalous_windows(regraded).count())


def _delete_superseded_rows(
    store: SignalStore, corrections: DataFrame, delivery_id: str
) -> DataFrame:
    """Delete stored rows whose keys appear in ``corrections`` and return the deleted ``count`` per key.

    If the keys are too large to broadcast, a Bloom filter on event second and series limits which stored rows are
    shuffled.
    """
    table, join_keys = store.samples, list(SAMPLE_KEY)
    corrected_keys, candidates, bloom_splitter = (
        corrections.select(*join_keys),
        table.scan_near(corrections),
        None,
    )
    if fits_broadcast(corrected_keys):
        corrected_keys = F.broadcast(corrected_keys)
    else:
        bloom_splitter = build_bloom_splitter(
            corrected_keys, [period_start("event_time", SECOND), *SERIES_KEY]
        )
        candidates, _ = bloom_splitter(candidates)
    # Aggregate first so duplicates are combined before any shuffle. Spark pushes a broadcast join below the aggregate.
    row_counts = candidates.groupBy(
        *join_keys, DELIVERY_ID, WRITE_ID, *table.filing.columns
    ).count()
    with small_tasks(store.spark):
        superseded = materialize(
            row_counts.join(corrected_keys, join_keys, "left_semi")
        )

    def drop_superseded(existing: DataFrame) -> DataFrame:
        if bloom_splitter is None:
            return existing.join(corrected_keys, join_keys, "left_anti")
        possible_matches, unmatched = bloom_splitter(existing)
        return unmatched.unionByName(
            table.filing.gathered(
                possible_matches.join(
                    superseded.select(*join_keys), join_keys, "left_anti"
                )
            )
        )

    if parts := table.parts_holding(superseded):
        table.rewrite(parts, drop_superseded)
        record_removal(store, superseded, F.col("count"), CORRECTED, delivery_id)
    return superseded.groupBy(*join_keys).agg(F.sum("count").alias("count"))


def apply_corrections(
    store: SignalStore,
    delivery: DataFrame,
    delivery_id: str | None = None,
    *,
    grading: Grading | None = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Upsert a delivery by event time, series and sample index.

    The delivery's latest version of each sample replaces all stored rows with the same key. Only table parts that
    contain a superseded row are rewritten, and their other rows keep their delivery and transmission metadata.
    Affected windows are regraded unless ``grading`` is ``None``.

    Returns each upserted sample as stored, with its ``replaced_rows`` and ``action``. Replaying a completed delivery
    is a no-op and returns no rows.
    """
    delivery_id = delivery_id or new_delivery_id()
    with store.change():
        table = store.samples
        if table.has_completed(delivery_id):
            empty_samples = table.read([])
            return empty_samples.withColumns(
                {"replaced_rows": F.lit(0).cast("long"), "action": F.lit("insert")}
            )
        quarantine(store, delivery, delivery_id)
        with small_tasks(delivery.sparkSession):
            corrections = materialize(
                get_latest_versions(
                    quarantine_expired_samples(
                        store, filter_valid_rows(delivery), delivery_id
                    )
                )
            )
        deleted_counts = _delete_superseded_rows(store, corrections, delivery_id)
        existing_parts = table.parts()
        table.append(corrections, delivery_id)
        upserted = table.scan_parts(
            sorted(set(table.parts()).difference(existing_parts))
        )
        if grading:
            regrade_affected_windows(store, corrections, grading, detected_at or now())
    return upserted.join(deleted_counts, list(SAMPLE_KEY), "left").select(
        *SAMPLES_SCHEMA.names,
        F.coalesce("count", F.lit(0)).alias("replaced_rows"),
        F.when(F.col("count").isNull(), "insert").otherwise("update").alias("action"),
    )
