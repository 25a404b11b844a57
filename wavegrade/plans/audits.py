"""Audit a store's published results against its samples and repair any drift."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import now
from wavegrade.operators.anomalies import FINDING_COLUMNS, build_window_anomalies
from wavegrade.operators.metrics import MEASURES, window_metrics
from wavegrade.plans.updates import refresh_anomalies, replace_windows
from wavegrade.schemas import DOUBLE, METRICS_SCHEMA, WINDOW_KEY
from wavegrade.session import materialize
from wavegrade.settings import ALL_TIME, DEFAULT_GRADING, Grading, TimeRange
from wavegrade.sources.store import SignalStore

# Measures that depend only on a window's samples, not on the grading thresholds.
SAMPLE_MEASURES = tuple(
    name for name in MEASURES if name not in ("clipping_count", "quality_label")
)


def _is_mismatch(name: str, tolerance: float) -> Column:
    published = F.col(f"published.{name}")
    actual = F.col(f"actual.{name}")
    if METRICS_SCHEMA[name].dataType != DOUBLE:
        return ~published.eqNullSafe(actual)
    max_diff = tolerance * F.greatest(F.abs(published), F.abs(actual), F.lit(1.0))
    return ~published.eqNullSafe(actual) & ~(
        F.abs(published - actual) <= max_diff
    ).eqNullSafe(True)


def audit(
    store: SignalStore,
    grading: Grading = DEFAULT_GRADING,
    tolerance: float = 1e-6,
    during: TimeRange = ALL_TIME,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return windows whose published ``measures`` differ from those recomputed from the stored samples.

    The comparison uses only table contents. A ``finding`` is ``missing``, ``orphaned`` or ``stale``; the
    ``published`` and ``actual`` structs hold both sides. Floating-point measures may differ by an absolute or
    relative ``tolerance``; counts and labels must match exactly. Only windows starting within ``during`` are
    checked, excluding those whose samples have expired.
    """
    store = store.snapshot()
    during &= store.retained
    samples = store.samples.read_between(during.of_whole_windows(grading.window))
    published = store.metrics.read_between(during).select(
        *WINDOW_KEY, F.struct(*MEASURES).alias("published")
    )
    actual = window_metrics(samples, grading).select(
        *WINDOW_KEY, F.struct(*MEASURES).alias("actual")
    )
    finding = (
        F.when(F.col("published").isNull(), "missing")
        .when(F.col("actual").isNull(), "orphaned")
        .when(
            reduce(or_, (_is_mismatch(name, tolerance) for name in measures)), "stale"
        )
    )
    compared = published.join(actual, list(WINDOW_KEY), "full").withColumn(
        "finding", finding
    )
    return compared.filter(F.col("finding").isNotNull())


def repair_results(
    store: SignalStore,
    findings: DataFrame,
    detected_at: datetime,
    during: TimeRange = ALL_TIME,
) -> None:
    """Publish the recomputed metrics in materialised ``findings``, then sync anomalies with metrics in ``during``."""
    anomaly_cols = [*WINDOW_KEY, *FINDING_COLUMNS]
    regraded = findings.filter("actual IS NOT NULL").select(*WINDOW_KEY, "actual.*")
    with store.change():
        replace_windows(store.metrics, findings, regraded)
        expected = build_window_anomalies(store.metrics.read_between(during)).select(
            *anomaly_cols, F.lit(1).alias("copies")
        )
        stored = store.anomalies.scan_between(during).select(
            *anomaly_cols, F.lit(-1).alias("copies")
        )
        mismatches = (
            expected.union(stored)
            .groupBy(*anomaly_cols)
            .agg(F.sum("copies").alias("lacking"))
            .filter("lacking != 0")
        )
        refresh_anomalies(
            store, store.metrics.filing.folders_of(mismatches), detected_at
        )


def reconcile(
    store: SignalStore,
    grading: Grading = DEFAULT_GRADING,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Repair the windows flagged by ``audit`` and return its findings. Results for other windows are unchanged."""
    with store.change():
        findings = materialize(audit(store, grading))
        repair_results(store, findings, detected_at or now())
    return findings
