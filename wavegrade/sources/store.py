"""The signal store: the sample table, the two result tables and the auxiliary tables, under one root directory."""

import copy
import math
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavegrade import schemas
from wavegrade.functions.clock import HOUR
from wavegrade.operators.gates import row_counts
from wavegrade.settings import TimeRange
from wavegrade.sources import files
from wavegrade.sources.catalog import CatalogViews
from wavegrade.sources.filing import (
    BucketPartitioning,
    DayPartitioning,
    HourPartitioning,
    PartitionSpec,
    PartitionLevel,
)
from wavegrade.sources.lock import WriterLock
from wavegrade.sources.table import Table
from wavegrade.sources.versions import Versions

EVENT_DATE_PARTITIONING = DayPartitioning("event_date", "event_time")
WINDOW_DATE_PARTITIONING = DayPartitioning("window_date", "window_start")
SERIES_PER_BUCKET = 256
# How long files superseded by a new version are retained, so that in-flight queries can finish.
READERS_GRACE = HOUR
_STATE_BUCKETS = 8
_HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Layout:
    """The partition granularity of a store's tables. An update's cost scales with the size of the partitions it touches.

    A samples or metrics partition spans ``hours`` (one day by default) and, if ``buckets`` is set, one hash bucket of
    the series. The anomaly table is unpartitioned and sorted by its own key, so an update rewrites all of it, unless
    ``updatable`` is set to partition it like the metrics.
    """

    updatable: bool = False
    hours: int = _HOURS_PER_DAY
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.hours < 1 or _HOURS_PER_DAY % self.hours:
            raise ValueError(f"a day cannot be cut into folders of {self.hours} hours")
        if self.buckets is not None and self.buckets < 1:
            raise ValueError(f"there must be at least one bucket, not {self.buckets}")

    @classmethod
    def live(cls, series_count: int) -> "Layout":
        """Return a layout for streaming and corrections: hourly partitions of a few hundred series, at any fleet size."""
        return cls(
            updatable=True,
            hours=1,
            buckets=max(1, math.ceil(series_count / SERIES_PER_BUCKET)),
        )

    def of_state(self, keys: tuple[str, ...]) -> tuple[PartitionLevel, ...]:
        """Return the partition levels for streaming state tables, which are always bucketed."""
        return (BucketPartitioning(keys, self.buckets or _STATE_BUCKETS),)

    @property
    def of_samples(self) -> tuple[PartitionLevel, ...]:
        return self._levels(EVENT_DATE_PARTITIONING, "event_hour")

    @property
    def of_windows(self) -> tuple[PartitionLevel, ...]:
        return self._levels(WINDOW_DATE_PARTITIONING, "window_hour")

    def _levels(
        self, day_level: DayPartitioning, hour_col: str
    ) -> tuple[PartitionLevel, ...]:
        hour_levels = (
            (HourPartitioning(hour_col, day_level.time, self.hours),)
            if self.hours < _HOURS_PER_DAY
            else ()
        )
        return (
            day_level,
            *hour_levels,
            *(
                (BucketPartitioning(schemas.SERIES_KEY, self.buckets),)
                if self.buckets
                else ()
            ),
        )


class SignalStore:
    """The tables at ``location``, a local path or any URI that Spark can write to.

    ``layout`` applies to a new store; an existing store keeps its own, which ``change_layout`` can migrate. Given a
    ``database`` name, ``create`` also registers the three main tables in the session catalog, and from then on every
    writer that uses this catalog keeps them up to date.

    A store supports one writer and any number of concurrent readers. Each table is read at its latest committed
    version; use ``snapshot`` for a consistent view across tables. A writer waits up to ``lock_timeout`` for the lock.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        layout: Layout | None = None,
        lock_timeout: timedelta = timedelta(0),
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database, self._views = database, (
            None if database is None else self._views_in(database)
        )
        lock = WriterLock(spark, f"{self.location}/writers", lock_timeout)
        self.versions = Versions(
            spark,
            self.location,
            lock,
            {"layout": asdict(layout or Layout())},
            self._tell_catalog,
        )
        if files.exists(spark, f"{self.location}/layout.json"):
            raise ValueError(
                f"{location} was written by wavegrade 0.1; append its sample table to a new store"
            )
        if layout is not None and layout != self.layout:
            raise ValueError(
                f"the store at {location} has another layout, {self.layout}"
            )

    @property
    def layout(self) -> Layout:
        return Layout(**self.versions.current().settings["layout"])

    @property
    def retained(self) -> TimeRange:
        """The time range of retained samples. Earlier samples have expired, and their results are final."""
        start = self.versions.current().settings.get("expired_before")
        return TimeRange(start and datetime.fromisoformat(start))

    @property
    def samples(self) -> Table:
        """The sample table. Lineage columns record each row's delivery, ingestion version and transmission, if any."""
        partition_spec = PartitionSpec(self.layout.of_samples, schemas.SAMPLE_KEY)
        lineage_schema = schemas.columns(
            schemas.DELIVERY_LINEAGE_SCHEMA, schemas.TRANSMISSION_SCHEMA
        )
        return self.table(
            schemas.SAMPLES_TABLE,
            schemas.SAMPLES_SCHEMA,
            partition_spec,
            "event_time",
            lineage_schema,
        )

    @property
    def metrics(self) -> Table:
        return self.result_table(schemas.METRICS_TABLE, schemas.METRICS_SCHEMA)

    @property
    def anomalies(self) -> Table:
        layout = self.layout
        window_schema = schemas.columns(window_start=schemas.TIMESTAMP)
        partition_spec = PartitionSpec(
            layout.of_windows if layout.updatable else (),
            ("detected_at", *schemas.SERIES_KEY, "window_start"),
        )
        return self.table(
            schemas.ANOMALIES_TABLE,
            schemas.ANOMALIES_SCHEMA,
            partition_spec,
            "window_start",
            window_schema,
        )

    @property
    def quarantine(self) -> Table:
        return self.table(
            "quarantined_samples",
            schemas.QUARANTINE_SCHEMA,
            bookkeeping=schemas.DELIVERY_LINEAGE_SCHEMA,
        )

    @property
    def refused_lines(self) -> Table:
        return self.table(
            "refused_lines",
            schemas.REJECTED_LINES_SCHEMA,
            bookkeeping=schemas.DELIVERY_LINEAGE_SCHEMA,
        )

    @property
    def too_old(self) -> Table:
        """Valid samples that were already outside the retention period when they arrived."""
        return self.table(
            "too_old_samples",
            schemas.SAMPLES_SCHEMA,
            bookkeeping=self.samples.bookkeeping,
        )

    @property
    def removals(self) -> Table:
        """The number of sample rows deleted by each correction or expiry, per delivery and device."""
        return self.table("removed_samples", schemas.DELETIONS_SCHEMA)

    @property
    def main_tables(self) -> dict[str, Table]:
        return {
            table.name: table for table in (self.samples, self.metrics, self.anomalies)
        }

    def result_table(
        self,
        name: str,
        schema: StructType,
        order_by: tuple[str, ...] = schemas.WINDOW_KEY,
    ) -> Table:
        """Return a table of per-window results. All such tables share one partitioning and are updated together."""
        return self.table(
            name,
            schema,
            PartitionSpec(self.layout.of_windows, order_by),
            "window_start",
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partition_spec: PartitionSpec = PartitionSpec(),
        time_col: str | None = None,
        bookkeeping: StructType | None = None,
    ) -> Table:
        """Return the table called ``name`` in this store."""
        return Table(
            self.versions,
            asdict(self.layout),
            name,
            schema,
            partition_spec,
            time_col,
            bookkeeping or StructType(),
        )

    def create(self) -> "SignalStore":
        """Create the store and its database if they do not exist. Existing rows are preserved."""
        if self.versions.current().number and not self._views:
            return self
        with self.lock():
            registered_databases = self.versions.current().settings.get("databases", ())
            self.versions.amend(
                settings={
                    "databases": sorted({self.database, *registered_databases} - {None})
                }
            )
            if self._views:
                self._views.create(*self._published())
                self._forget_retired(READERS_GRACE)
        return self

    def lock(self, timeout: timedelta | None = None) -> AbstractContextManager[None]:
        """Hold the writer lock for the block. Raise ``StoreBusyError`` if another writer holds it past the timeout."""
        return self.versions.lock.held(timeout)

    def change(self) -> AbstractContextManager[None]:
        """Lock the store and atomically commit the block's writes to all tables. Nothing is committed if it fails."""
        return self.versions.change()

    def snapshot(self) -> "SignalStore":
        """Return the store pinned to its current version, for consistent reads across tables."""
        pinned_store = copy.copy(self)
        pinned_store.versions = self.versions.pinned()
        return pinned_store

    def free_storage(
        self, grace_period: timedelta = READERS_GRACE, table: Table | None = None
    ) -> list[str]:
        """Vacuum one ``table`` or all: delete files this process wrote that no version used within ``grace_period``.

        Return the unreferenced directories and files written by other processes, which the store's owner must delete.
        """
        path_prefix = f"{(table or self).location}/"
        with self.lock():
            self._forget_retired(grace_period, table)
        unused_paths = [
            path
            for path in self.versions.unused(grace_period)
            if path.startswith(path_prefix)
        ]
        return [
            path for path in unused_paths if not files.remove_if_owned(self.spark, path)
        ]

    def row_counts(self) -> DataFrame:
        """Return the row count of each main table."""
        return row_counts(
            {name: table.read() for name, table in self.snapshot().main_tables.items()}
        )

    def rows_per_device(self) -> DataFrame:
        """Return per-device row counts for the three main tables, for reconciliation."""
        tables = dict(
            zip(
                ("sample_rows", "metrics_rows", "anomaly_rows"),
                self.snapshot().main_tables.values(),
            )
        )
        tagged_dfs = (
            table.read().select("device_id", F.lit(name).alias("counted_as"))
            for name, table in tables.items()
        )
        count_exprs = (
            F.count_if(F.col("counted_as") == name).alias(name) for name in tables
        )
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy("device_id")
            .agg(*count_exprs)
        )

    def listing(self) -> DataFrame:
        """List this store's catalog entries: one row per table and column, with the table's row count."""
        if not self._views:
            raise ValueError(
                "only a store with a database name is listed in the catalog"
            )
        return self._views.listing()

    def _published(self) -> tuple[list[Table], str]:
        snapshot = self.snapshot()
        return list(snapshot.main_tables.values()), snapshot.versions.note_of(
            snapshot.versions.current().number
        )

    def _views_in(self, database: str) -> CatalogViews:
        return CatalogViews(self.spark, database, f"{self.location}/catalog")

    def _all_views(self) -> list[CatalogViews]:
        registered_views = map(
            self._views_in, self.versions.current().settings.get("databases", ())
        )
        return [views for views in registered_views if views.exist()]

    def _tell_catalog(self) -> None:
        for views in self._all_views():
            views.show(*self._published())

    def _forget_retired(
        self, grace_period: timedelta, target_table: Table | None = None
    ) -> None:
        for views in self._all_views():
            recent_versions = self.versions.recent(grace_period)
            for name, table in self.main_tables.items():
                if target_table is None or target_table.name == name:
                    views.forget(
                        table,
                        (
                            part
                            for version in recent_versions
                            for part in version.parts.get(name, ())
                        ),
                    )
