"""A store table, with partition-pruned reads and writes that are staged and then committed atomically."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavegrade.functions.clock import EPOCH, SECOND, duration_micros, to_micros
from wavegrade.functions.numeric import floor_div
from wavegrade.schemas import ADDED_IN, BIGINT, DELIVERY_ID, STRING, columns
from wavegrade.session import (
    create_empty_df,
    read_partition_dirs,
    get_shuffle_partitions,
)
from wavegrade.settings import ALL_TIME, TimeRange
from wavegrade.sources import files
from wavegrade.sources.filing import ROWS_PER_FILE, PartitionSpec
from wavegrade.sources.versions import WRITE_ID, Versions, checked_name

# Spark uses Parquet statistics to skip row groups and pages for integers, but not for TIMESTAMP_NTZ.
# The files therefore also store each row's time in whole epoch seconds, for predicate pushdown.
_EPOCH_SECOND_COL = "epoch_second"
_MAX_PUSHDOWN_RANGES = 32


class StagedWrite(NamedTuple):
    """A finished but uncommitted write: the ``new`` parts, with row count ``rows``, will replace the ``retired`` ones.

    The ``carried`` parts hold the rows carried over unchanged from the retired parts.
    """

    rows: int
    new: Sequence[str]
    carried: Sequence[str] = ()
    retired: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A named store table with a fixed schema and a partition spec (``filing``) derived from the store's ``layout``.

    Time ranges apply to the ``time`` column. The files also store the ``bookkeeping`` metadata columns, which are used
    by jobs and hidden from readers. A DataFrame read from the table is a snapshot, unaffected by later changes.
    """

    versions: Versions
    layout: Mapping[str, Any]
    name: str
    schema: StructType
    filing: PartitionSpec = PartitionSpec()
    time: str | None = None
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def spark(self) -> SparkSession:
        return self.versions.spark

    @property
    def location(self) -> str:
        return f"{self.versions.location}/{self.name}"

    @property
    def stored_schema(self) -> StructType:
        return columns(self.schema, self.bookkeeping, self.filing.schema)

    def parts(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the whole table or of ``partitions``, relative to the table's location."""
        version = self.versions.current()
        selected = None if partitions is None else set(partitions)
        if version.settings["layout"] != self.layout:
            raise RuntimeError(
                f"the layout of {self.location} has changed; ask the store for the table again"
            )
        return [
            part
            for part in version.parts.get(self.name, ())
            if selected is None or _folder(part) in selected
        ]

    def folders(self, time_range: TimeRange = ALL_TIME) -> list[str]:
        """Return the non-empty partitions, pruning those whose partition values fall outside ``time_range``."""
        return sorted(
            path
            for path in set(map(_folder, self.parts()))
            if time_range.meets(self.filing.period_of(path))
        )

    def scan_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read ``parts``, committed or not, with all stored columns. No other directories are listed."""
        return self._files(parts).drop(_EPOCH_SECOND_COL, WRITE_ID)

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``, with all stored columns."""
        return self.scan_parts(self.parts(partitions))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Like ``scan``, with only the columns in ``schema``. A table that was never written reads as empty."""
        return self._files(self.parts(partitions)).selectExpr(self.schema.names)

    def scan_between(self, time_range: TimeRange) -> DataFrame:
        """Scan a time range. Partitions outside it are not listed, and Parquet pages outside it are skipped."""
        first, last = (
            _to_epoch_seconds(bound)
            for bound in (
                time_range.start or datetime.min,
                time_range.end or datetime.max,
            )
        )
        parts = [
            part
            for part in self.parts()
            if time_range.meets(self.filing.period_of(_folder(part)))
        ]
        df = (
            self._files(parts)
            if time_range == ALL_TIME
            else self._files(parts).filter(_build_range_predicate([(first, last)]))
        )
        return df.filter(time_range.contains(self.time)).select(
            self.stored_schema.names
        )

    def read_between(self, time_range: TimeRange) -> DataFrame:
        """Like ``scan_between``, with only the columns in ``schema``."""
        return self.scan_between(time_range).select(self.schema.names)

    def scan_near(self, df: DataFrame, reach: timedelta = timedelta(0)) -> DataFrame:
        """Scan the partitions that ``df`` maps to, from its earliest time in each to ``reach`` after its latest.

        The result may include other rows too. Each row has the ``write_id`` that ``parts_holding`` requires.
        """
        bound_exprs = F.min(self.time).alias("first"), F.max(self.time).alias("last")
        bounds_df = (
            self.filing.placed(df)
            .groupBy(self.filing.columns)
            .agg(*bound_exprs)
            .dropna(subset="first")
        )
        bounds = bounds_df.select(
            self.filing.folder(),
            _epoch_seconds_expr("first"),
            _epoch_seconds_expr("last"),
        ).collect()
        lookahead_seconds = math.ceil(reach / SECOND)
        candidates_df = self._files(self.parts(partition for partition, _, _ in bounds))
        return candidates_df.filter(
            _build_range_predicate(
                [(first, last + lookahead_seconds) for _, first, last in bounds]
            )
        ).drop(_EPOCH_SECOND_COL)

    def parts_holding(self, df: DataFrame) -> list[str]:
        """Return the parts that contain the rows of ``df``, which must come from ``scan_near``."""
        parts_df = (
            df.select(WRITE_ID, *self.filing.columns)
            .distinct()
            .select(WRITE_ID, self.filing.folder())
        )
        return sorted(
            f"{WRITE_ID}={write_id}/{partition}".rstrip("/")
            for write_id, partition in parts_df.collect()
        )

    def read_newest(self, min_rows: int) -> DataFrame:
        """Read as many of the latest day or hour partitions as needed to reach ``min_rows``, skipping older ones."""
        parts_by_start = defaultdict(list)
        latest_parts = []
        row_count = 0
        for part in self.parts():
            parts_by_start[self.filing.period_of(_folder(part)).start].append(part)
        undated_parts = parts_by_start.pop(None, [])
        for start in sorted(parts_by_start, reverse=True):
            if row_count >= min_rows:
                break
            latest_parts += parts_by_start[start]
            row_count += self._files(parts_by_start[start]).count()
        return self._files(latest_parts + undated_parts).select(self.schema.names)

    def folder_sizes(self) -> DataFrame:
        """Return each partition's path (``folder``), partition columns, and counts of ``rows`` and ``files``."""
        per_file_df = (
            self._files(self.parts())
            .groupBy(*self.filing.columns, F.input_file_name().alias("path"))
            .count()
        )
        sizes_df = per_file_df.groupBy(self.filing.columns).agg(
            F.sum("count").alias("rows"), F.count("*").alias("files")
        )
        return sizes_df.withColumn("folder", self.filing.folder())

    def prepare(
        self, df: DataFrame | None, time_range: TimeRange = ALL_TIME
    ) -> StagedWrite:
        """Stage an overwrite of ``time_range`` with ``df``, or a delete if it is ``None``, for ``switch`` to commit.

        Partitions fully inside the range are not read. The caller must hold the lock from this call until the commit.
        """
        retired_parts = self.parts(self.folders(time_range))
        boundary_parts = [
            part
            for part in retired_parts
            if not time_range.covers(self.filing.period_of(_folder(part)))
        ]
        is_outside_range = ~time_range.contains(self.time).eqNullSafe(True)
        carried_parts = (
            self._write(self.scan_parts(boundary_parts).filter(is_outside_range)).new
            if boundary_parts
            else []
        )
        staged = (
            StagedWrite(0, [])
            if df is None
            else self._write(self.filing.in_ranges(self._as_stored(df)))
        )
        return staged._replace(carried=carried_parts, retired=retired_parts)

    def switch(self, staged: StagedWrite, change_id: str | None = None) -> int:
        """Commit a staged write and mark ``change_id`` as completed. Return the number of new rows."""
        with self.versions.change():
            retained_parts = set(self.parts()).difference(staged.retired)
            completed = {self._work(change_id): staged.rows} if change_id else {}
            parts = {
                self.name: sorted(retained_parts.union(staged.new, staged.carried))
            }
            self.versions.amend(parts=parts, completed=completed)
        return staged.rows

    def replace(self, df: DataFrame | None, time_range: TimeRange = ALL_TIME) -> int:
        """Overwrite the table or ``time_range`` with ``df``, or clear it if ``None``. Return the number of rows written."""
        with self.versions.change():
            return self.switch(self.prepare(df, time_range))

    def replace_folders(self, df: DataFrame, partitions: Sequence[str]) -> int:
        """Overwrite ``partitions`` with ``df``, whose rows must all belong to them. Any that get no rows are emptied."""
        # With many small partitions, per-partition overhead dominates, so tasks must not be coalesced by size.
        num_tasks = get_shuffle_partitions(self.spark)
        with self.versions.change():
            staged = self._write(
                self.filing.in_ranges(
                    self._as_stored(df),
                    num_tasks if len(partitions) > num_tasks else None,
                )
            )
            return self.switch(staged._replace(retired=self.parts(partitions)))

    def append(self, df: DataFrame, delivery_id: str) -> int:
        """Append ``df`` idempotently by ``delivery_id``. Return the number of rows the delivery added, even on a replay.

        A delivery stays completed even if its rows are later changed or deleted. A table partitioned only by day is
        written without a shuffle; with finer partitioning, rows are rebalanced first to avoid many small files.
        """
        with self.versions.change():
            if (
                row_count := self.versions.completed_rows(self._work(delivery_id))
            ) is not None:
                return row_count
            lineage_cols = {
                DELIVERY_ID: F.lit(delivery_id),
                ADDED_IN: F.lit(self.versions.current().number).cast(BIGINT),
            }
            output_df = self._as_stored(df.withColumns(lineage_cols))
            staged = self._write(
                self.filing.gathered(output_df)
                if len(self.filing.levels) > 1
                else output_df
            )
            return self.switch(staged, delivery_id)

    def has_completed(self, change_id: str) -> bool:
        """Return whether a delivery or update with this ID has been applied."""
        return self.versions.completed_rows(self._work(change_id)) is not None

    def rewrite(
        self,
        parts: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite ``parts`` by applying ``transform`` to their rows. Unchanged rows are copied without a shuffle."""
        with self.versions.change():
            staged = self._write(self._as_stored(transform(self.scan_parts(parts))))
            self.switch(staged._replace(retired=parts), change_id)

    def update_once(
        self,
        change_id: str,
        partitions: Sequence[str] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions``, or all, at most once per ``change_id``, so that a replay does not double-count."""
        with self.versions.change():
            if (partitions is None or partitions) and not self.has_completed(change_id):
                self.rewrite(self.parts(partitions), transform, change_id)

    def refile(
        self, df: DataFrame, parts: Sequence[str], rows_per_file: int = ROWS_PER_FILE
    ) -> int:
        """Replace ``parts`` with ``df``, writing as few sorted files as each partition needs."""
        with self.versions.change():
            staged = self._write(
                self.filing.in_files(self._as_stored(df), rows_per_file)
            )
            return self.switch(staged._replace(retired=parts))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Compact every partition that has more files than it needs, in a single write. Return those partitions."""
        with self.versions.change():
            fragmented_df = self.folder_sizes().filter(
                (F.col("files") - 1) * rows_per_file >= F.col("rows")
            )
            partitions = sorted(
                row.folder for row in fragmented_df.select("folder").collect()
            )
            if partitions:
                self.refile(
                    self.scan(partitions), self.parts(partitions), rows_per_file
                )
        return partitions

    def _work(self, change_id: str) -> str:
        return f"{self.name}/{checked_name(change_id)}"

    def _files(self, parts: Sequence[str]) -> DataFrame:
        schema = columns(
            self.stored_schema, **{_EPOCH_SECOND_COL: BIGINT, WRITE_ID: STRING}
        )
        return (
            read_partition_dirs(self.spark, self.location, parts, schema)
            if parts
            else create_empty_df(self.spark, schema)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Select the stored columns. Metadata columns missing from ``df`` are omitted, so they read back as null."""
        missing_cols = set(self.bookkeeping.names).difference(df.columns)
        return self.filing.placed(df).selectExpr(
            [name for name in self.stored_schema.names if name not in missing_cols]
        )

    def _write(self, df: DataFrame) -> StagedWrite:
        write_dir = self.versions.new_write(self.name)
        depth = len(self.filing.levels)
        output_df = (
            df.withColumn(_EPOCH_SECOND_COL, _epoch_seconds_expr(self.time))
            if self.time
            else df
        )
        row_count = self.filing.write(output_df, f"{self.location}/{write_dir}")
        if not row_count:
            files.remove_if_owned(self.spark, f"{self.location}/{write_dir}")
            return StagedWrite(0, [])
        if not depth:
            return StagedWrite(row_count, [write_dir])
        paths = files.list_paths_at_depth(
            self.spark, f"{self.location}/{write_dir}", depth
        )
        return StagedWrite(
            row_count, [f"{write_dir}/{path}" for path in paths if "=" in path]
        )


def _folder(part: str) -> str:
    return part.partition("/")[2]


def _epoch_seconds_expr(time_col: str) -> Column:
    return floor_div(to_micros(time_col), duration_micros(SECOND))


def _to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // SECOND


def _build_range_predicate(ranges: Iterable[tuple[int, int]]) -> Column:
    """Build an epoch-second predicate covering ``ranges``, merged across all but the widest gaps to limit its size."""
    if not (ranges := sorted(ranges)):
        return F.lit(False)
    max_ends = list(accumulate((last for _, last in ranges), max))
    gaps = sorted(
        (
            (ranges[index][0] - max_ends[index - 1], index)
            for index in range(1, len(ranges))
        ),
        reverse=True,
    )
    split_indices = sorted(
        index for width, index in gaps[: _MAX_PUSHDOWN_RANGES - 1] if width > 1
    )
    merged_ranges = (
        (ranges[start][0], max_ends[end - 1])
        for start, end in pairwise([0, *split_indices, len(ranges)])
    )
    return reduce(
        or_,
        (
            F.col(_EPOCH_SECOND_COL).between(first, last)
            for first, last in merged_ranges
        ),
    )
