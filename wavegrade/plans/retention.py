"""Sample retention: expire old samples while keeping their computed results indefinitely."""

import logging
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import next_boundary, now
from wavegrade.plans.audits import SAMPLE_MEASURES, audit, repair_results
from wavegrade.plans.ledger import EXPIRED, record_removal
from wavegrade.session import materialize
from wavegrade.settings import DEFAULT_GRADING, Grading, TimeRange
from wavegrade.sources.store import SignalStore

log = logging.getLogger(__name__)


class ExpiryResult(NamedTuple):
    """The number of expired samples, and the unused sample directories the store's owner still needs to delete."""

    expired_rows: int
    to_remove: list[str]


def expire_samples(
    store: SignalStore,
    cutoff: datetime,
    *,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
    grace: timedelta = timedelta(0),
) -> ExpiryResult:
    """Delete all samples before ``cutoff``, which must fall on a window boundary.

    Windows whose results are missing or inconsistent with their samples are graded first. Other windows keep their
    results, regardless of the thresholds used to grade them. The results, the deletion and the cutoff are committed
    atomically. Later jobs leave results before the cutoff unchanged and quarantine late samples for that period
    in ``too_old``.

    Only partitions that span the cutoff are rewritten. Fully expired ones are cleaned up by ``free_storage``, so
    directories written by an earlier process are returned instead of deleted. A cutoff at or before the previous one
    expires nothing and only cleans up leftover storage.
    """
    if cutoff.microsecond or next_boundary(cutoff, grading.window) != cutoff:
        raise ValueError(
            f"{cutoff} is not a whole second at which a window of {grading.window} starts"
        )
    with store.lock():
        expiry_range = store.retained & TimeRange(end=cutoff)
        expired_rows = (
            0
            if expiry_range.is_empty
            else _expire_range(store, expiry_range, grading, detected_at or now())
        )
        log.info("expired %d samples before %s", expired_rows, cutoff)
        return ExpiryResult(expired_rows, store.free_storage(grace, store.samples))


def _expire_range(
    store: SignalStore, expiry_range: TimeRange, grading: Grading, detected_at: datetime
) -> int:
    with store.change():
        findings = audit(
            store, grading, during=expiry_range, measures=SAMPLE_MEASURES
        ).filter("finding != 'orphaned'")
        repair_results(store, materialize(findings), detected_at, expiry_range)
        expired_samples = store.samples.scan_between(expiry_range)
        store.samples.replace(None, TimeRange(end=expiry_range.end))
        store.versions.amend(settings={"expired_before": expiry_range.end.isoformat()})
        return record_removal(
            store,
            expired_samples,
            F.lit(1),
            EXPIRED,
            f"expiry-{expiry_range.end:%Y%m%dT%H%M%S}",
        )


def build_retention_report(store: SignalStore) -> DataFrame:
    """Return per-device counts of expired, too-old and stored samples, and of published results."""
    store, one = store.snapshot(), F.lit(1)
    count_specs = [
        (
            store.removals.read().filter(F.col("reason") == EXPIRED),
            {"expired_rows": F.col("removed_rows")},
        ),
        (store.too_old.read(), {"too_old_rows": one}),
        (store.samples.read(), {"sample_rows": one}),
        (
            store.metrics.read(),
            {"metrics_rows": one, "graded_samples": F.col("samples_count")},
        ),
        (store.anomalies.read(), {"anomaly_rows": one}),
    ]
    count_dfs = (
        df.withColumns(count_cols).select("device_id", *count_cols)
        for df, count_cols in count_specs
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined.columns[1:]
    )
    return combined.groupBy("device_id").agg(*totals)
