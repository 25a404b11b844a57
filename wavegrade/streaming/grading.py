"""Streaming jobs that maintain window metrics and their derived tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavegrade import schemas
from wavegrade.functions.clock import MINUTE, duration_micros, micros_between
from wavegrade.operators.anomalies import build_window_anomalies
from wavegrade.operators.history import find_alert_transitions
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.metrics import assign_windows, window_metrics
from wavegrade.operators.validation import filter_valid_rows
from wavegrade.plans.intake import quarantine_expired_samples
from wavegrade.plans.updates import merge_into_metrics
from wavegrade.schemas import DOUBLE, SERIES_KEY, STRING, TIMESTAMP, WINDOW_KEY, columns
from wavegrade.session import cached, materialize
from wavegrade.settings import DEFAULT_GRADING, Grading
from wavegrade.sources.filing import PartitionSpec
from wavegrade.sources.store import EVENT_DATE_PARTITIONING, SignalStore
from wavegrade.sources.table import Table
from wavegrade.streaming.runner import start_job

_WINDOW_KEY_SCHEMA = columns(
    window_start=TIMESTAMP, device_id=STRING, channel_id=STRING
)


def current_anomalies(store: SignalStore) -> Table:
    """Return the table with one row per anomalous window, based on all samples received so far."""
    schema = columns(
        _WINDOW_KEY_SCHEMA, anomaly_type=STRING, metric_name=STRING, metric_value=DOUBLE
    )
    return store.result_table("current_anomalies", schema)


def alert_log(store: SignalStore) -> Table:
    """Return the table with one row per window in which a series' low-SNR alert starts or stops firing."""
    return store.result_table(
        "low_snr_alert_log", columns(_WINDOW_KEY_SCHEMA, state=STRING, snr_db=DOUBLE)
    )


def get_late_samples_table(store: SignalStore) -> Table:
    """Return the table of late-arriving rows, excluded from the live metrics and retained for backfill."""
    return store.table(
        "late_samples",
        schemas.DELIVERY_SCHEMA,
        PartitionSpec((EVENT_DATE_PARTITIONING,), schemas.SAMPLE_KEY),
        "event_time",
    )


def closing_windows(store: SignalStore) -> Table:
    """Return the table of ``compute_latest_windows`` results, the only history needed to compute later partitions' alerts."""
    return store.result_table(
        "closing_windows", columns(_WINDOW_KEY_SCHEMA, snr_db=DOUBLE), SERIES_KEY
    )


def compute_latest_windows(
    store: SignalStore, partitions: list[str] | None = None
) -> DataFrame:
    """Return the latest window per series in each of the given metrics ``partitions`` (all by default)."""
    grouped = store.metrics.scan(partitions).groupBy(
        *store.metrics.filing.columns, *SERIES_KEY
    )
    return grouped.agg(F.max(F.struct("window_start", "snr_db")).alias("last")).select(
        *SERIES_KEY, "last.*"
    )


def _update_metrics(
    store: SignalStore, samples: DataFrame, batch_id: str, grading: Grading
) -> list[str]:
    with cached(
        window_metrics(quarantine_expired_samples(store, samples, batch_id), grading)
    ) as batch_metrics_df:
        return merge_into_metrics(store.metrics, batch_metrics_df, batch_id, grading)


def live_metrics(
    samples: DataFrame,
    store: SignalStore,
    every: timedelta | None = None,
    grading: Grading = DEFAULT_GRADING,
) -> StreamingQuery:
    """Incrementally update the metrics table to reflect all samples so far, including late data and open windows."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _update_metrics(store, batch_df, batch_id, grading)

    return start_job("live_metrics", samples, store, process_batch, every)


def live_anomalies(
    samples: DataFrame,
    store: SignalStore,
    every: timedelta | None = None,
    grading: Grading = DEFAULT_GRADING,
) -> StreamingQuery:
    """Maintain the metrics and ``current_anomalies``, updating or deleting anomalies when late samples change a grade."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if partitions := _update_metrics(store, batch_df, batch_id, grading):
            current_anomalies(store).replace_folders(
                build_window_anomalies(store.metrics.read(partitions)), partitions
            )

    return start_job("live_anomalies", samples, store, process_batch, every)


def live_alerts(
    samples: DataFrame,
    store: SignalStore,
    every: timedelta | None = None,
    grading: Grading = DEFAULT_GRADING,
) -> StreamingQuery:
    """Maintain the metrics and ``alert_log``, evaluating alerts in event-time order regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if partitions := _update_metrics(store, batch_df, batch_id, grading):
            _update_alert_log(store, partitions, grading.min_snr_db)

    return start_job("live_alerts", samples, store, process_batch, every)


class _LatestWindowHistory:
    """Reader for the latest-windows table that prunes scans to the given partitions' buckets and surrounding days."""

    def __init__(self, store: SignalStore, partitions: list[str]) -> None:
        self._table = closing_windows(store)
        buckets = {name.partition("bucket=")[2] for name in partitions}
        bucket_partitions = (
            name
            for name in self._table.folders()
            if name.partition("bucket=")[2] in buckets
        )
        self._day_of = {name: name.partition("/")[0] for name in bucket_partitions}
        days = sorted(set(self._day_of.values()))
        target_days = [name.partition("/")[0] for name in partitions]
        self._days = [
            day for day in days if min(target_days) <= day <= max(target_days)
        ]
        self.earlier = [day for day in reversed(days) if day < min(target_days)]
        self.later = [day for day in days if day > max(target_days)]

    def _read(self, days: list[str]) -> DataFrame:
        df = self._table.scan(name for name, day in self._day_of.items() if day in days)
        return df.select(
            *self._table.schema.names, self._table.filing.folder().alias("folder")
        )

    def linked(self, partitions: list[str], search_days: list[str]) -> DataFrame:
        """Return the latest windows of the series in ``partitions``, each with its series' next partition as ``next_folder``.

        The scan expands through ``search_days``, nearest first, until every series is found or no days remain.
        """
        target_df = self._read(self._days).filter(F.col("folder").isin(partitions))
        series_df = materialize(target_df.select(*SERIES_KEY).distinct())
        n_days = 1
        while (
            n_days < len(search_days)
            and not series_df.join(
                self._read(search_days[:n_days]), list(SERIES_KEY), "left_anti"
            ).isEmpty()
        ):
            n_days *= 8
        self._days += search_days[:n_days]
        windows_df = self._read(self._days).join(
            broadcast_if_small(series_df), list(SERIES_KEY), "left_semi"
        )
        return windows_df.withColumn(
            "next_folder",
            F.lead("folder").over(
                Window.partitionBy(*SERIES_KEY).orderBy("window_start")
            ),
        )


def _update_alert_log(
    store: SignalStore, updated_partitions: list[str], min_snr_db: float
) -> None:
    """Recompute the alert log for ``updated_partitions`` and the next partition of each series they contain.

    The latest windows of preceding partitions are included so that each window is compared with its actual predecessor.
    """
    latest_table = closing_windows(store)
    log_table = alert_log(store)
    latest_table.replace_folders(
        compute_latest_windows(store, updated_partitions), updated_partitions
    )
    history = _LatestWindowHistory(store, updated_partitions)
    partition = F.col("folder")
    next_partition = F.col("next_folder")
    successors_df = (
        history.linked(updated_partitions, history.later)
        .filter(partition.isin(updated_partitions))
        .select(next_partition)
    )
    stale_partitions = sorted(
        {
            *updated_partitions,
            *(row.next_folder for row in successors_df.dropna().distinct().collect()),
        }
    )
    lookback_df = history.linked(stale_partitions, history.earlier).filter(
        next_partition.isin(stale_partitions) & ~partition.isin(stale_partitions)
    )
    windows_df = (
        store.metrics.read(stale_partitions)
        .select(*latest_table.schema.names)
        .union(lookback_df.select(*latest_table.schema.names))
    )
    transitions_df = log_table.filing.placed(
        find_alert_transitions(windows_df, min_snr_db)
    )
    log_table.replace_folders(
        transitions_df.filter(log_table.filing.folder().isin(stale_partitions)),
        stale_partitions,
    )


def punctual_metrics(
    deliveries: DataFrame,
    store: SignalStore,
    every: timedelta | None = None,
    grading: Grading = DEFAULT_GRADING,
    allowed_lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Maintain metrics for valid rows received within ``allowed_lateness``, routing late rows to the ``late_samples`` table.

    Lateness is computed from each row's timestamps rather than a watermark, so it is independent of batch boundaries.
    """
    is_late = F.coalesce(
        micros_between("event_time", "received_at") > duration_micros(allowed_lateness),
        F.lit(False),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        get_late_samples_table(store).append(batch_df.filter(is_late), batch_id)
        _update_metrics(store, batch_df.filter(~is_late), batch_id, grading)

    return start_job(
        "punctual_metrics", filter_valid_rows(deliveries), store, process_batch, every
    )


def build_lateness_report(store: SignalStore) -> DataFrame:
    """Return each window's on-time row count and RMS voltage, and its count of late rows awaiting backfill."""
    on_time_df = store.metrics.read().select(
        *WINDOW_KEY, F.col("samples_count").alias("on_time_count"), "rms_voltage"
    )
    late_df = (
        assign_windows(get_late_samples_table(store).read())
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("late_count"))
    )
    joined_df = on_time_df.join(late_df, list(WINDOW_KEY), "full").fillna(
        {"on_time_count": 0, "late_count": 0}
    )
    return joined_df.select(*WINDOW_KEY, "on_time_count", "late_count", "rms_voltage")
