"""Grade samples and replace the published results."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from wavegrade import schemas
from wavegrade.functions.clock import now
from wavegrade.operators.anomalies import anomaly_records
from wavegrade.operators.gates import require_gradable_samples
from wavegrade.operators.metrics import window_metrics
from wavegrade.operators.selection import get_latest_samples
from wavegrade.session import materialize
from wavegrade.settings import DEFAULT_GRADING, Grading
from wavegrade.sources.database import Database
from wavegrade.sources.store import SignalStore
from wavegrade.sources.table import StagedWrite

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """Number of rows written to each result table."""

    metrics_rows: int
    anomaly_rows: int


def read_stored_samples(store: SignalStore, latest: int | None = None) -> DataFrame:
    """Read all stored samples, or only the partitions that can contain the ``latest`` N samples."""
    return store.samples.read() if latest is None else store.samples.read_newest(latest)


def grade_samples(
    samples: DataFrame, grading: Grading, latest: int | None
) -> DataFrame:
    """Compute window metrics for all ``samples`` or only the ``latest`` N. Fail if there is no window to grade."""
    if latest is not None:
        samples = materialize(get_latest_samples(samples, latest))
    return window_metrics(require_gradable_samples(samples), grading)


def write_metrics(
    store: SignalStore,
    samples: DataFrame,
    grading: Grading = DEFAULT_GRADING,
    latest: int | None = None,
) -> StagedWrite:
    """Stage the next metrics table from all ``samples`` or the ``latest`` N, without making it visible to readers.

    Results for expired windows are preserved. Fails if the input has no window within the retention period.
    """
    retained_samples = samples.filter(
        store.retained.of_whole_windows(grading.window).contains("event_time")
    )
    return store.metrics.prepare(
        grade_samples(retained_samples, grading, latest), store.retained
    )


def write_anomalies(
    store: SignalStore, metrics: DataFrame, detected_at: datetime
) -> StagedWrite:
    """Stage the next anomaly table from ``metrics``, even if empty. Results for expired windows are preserved."""
    retained_metrics = metrics.filter(store.retained.contains("window_start"))
    return store.anomalies.prepare(
        anomaly_records(retained_metrics, detected_at, keep=["window_start"]),
        store.retained,
    )


def record_graded_version(store: SignalStore, grading: Grading | None) -> None:
    """Record that the results cover all stored samples under ``grading``. Pass ``None`` to clear the marker."""
    with store.change():
        # More samples may still be added to the uncommitted version, so only the previous one is marked as graded.
        marker = grading and {
            "grading": repr(grading),
            "version": store.versions.current().number - 1,
        }
        store.versions.amend(settings={"graded": marker})


def get_graded_version(store: SignalStore, grading: Grading) -> int | None:
    """Return the latest store version known to be fully graded under ``grading``, or ``None``."""
    marker = store.versions.current().settings.get("graded")
    return marker["version"] if marker and marker["grading"] == repr(grading) else None


def commit_results(
    store: SignalStore,
    metrics: StagedWrite,
    anomalies: StagedWrite,
    all_graded_by: Grading | None,
) -> PublishResult:
    """Commit both staged tables atomically and record whether they cover all stored samples."""
    with store.change():
        published = PublishResult(
            store.metrics.switch(metrics), store.anomalies.switch(anomalies)
        )
        record_graded_version(store, all_graded_by)
    log.info("published %d windows and %d anomalies in %s", *published, store.location)
    return published


def publish_metrics(
    store: SignalStore,
    samples: DataFrame,
    grading: Grading = DEFAULT_GRADING,
    latest: int | None = None,
) -> int:
    """Replace only the metrics table. Return the number of rows written."""
    with store.change():
        row_count = store.metrics.switch(write_metrics(store, samples, grading, latest))
        record_graded_version(store, None)
    log.info("published %d windows in %s", row_count, store.location)
    return row_count


def publish_anomalies(
    store: SignalStore, metrics: DataFrame, detected_at: datetime
) -> int:
    """Replace only the anomaly table. Return the number of rows written."""
    with store.change():
        row_count = store.anomalies.switch(write_anomalies(store, metrics, detected_at))
        record_graded_version(store, None)
    log.info("published %d anomalies in %s", row_count, store.location)
    return row_count


def process_samples(
    store: SignalStore,
    samples: DataFrame | None = None,
    *,
    latest: int | None = None,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> PublishResult:
    """Grade ``samples`` (the stored samples by default), or only the ``latest`` N, and replace both result tables.

    Anomalies are derived from the staged metrics, so the samples are read once and the two tables are consistent.
    A failure at any point leaves both tables unchanged.
    """
    with store.change():
        metrics = write_metrics(
            store,
            read_stored_samples(store, latest) if samples is None else samples,
            grading,
            latest,
        )
        anomalies = write_anomalies(
            store, store.metrics.scan_parts(metrics.new), detected_at or now()
        )
        return commit_results(
            store,
            metrics,
            anomalies,
            grading if samples is None and latest is None else None,
        )


def process_database(
    database: Database,
    *,
    latest: int | None = None,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> PublishResult:
    """Grade the samples in an SQL database, then truncate and reload its result tables. No other table is created.

    Selecting the ``latest`` rows is pushed down to the database, and the metrics are materialised in the shared
    directory before either table is truncated. Use ``DatabaseRun`` for a resumable run that swaps both atomically.
    """
    samples = database.read(
        schemas.SAMPLES_TABLE, schemas.SAMPLES_SCHEMA, "event_time", newest=latest
    )
    metrics = materialize(grade_samples(samples, grading, latest))
    published = PublishResult(
        database.replace(schemas.METRICS_TABLE, metrics),
        database.replace(
            schemas.ANOMALIES_TABLE, anomaly_records(metrics, detected_at or now())
        ),
    )
    log.info("published %d windows and %d anomalies to the database", *published)
    return published
