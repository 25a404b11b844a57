"""Table partitioning: how rows map to partition directories and files, and how they are distributed to write tasks.

A partition path is built from its partition values, such as ``event_date=2025-03-04/event_hour=7/bucket=2``.
"""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from wavegrade.functions.clock import DAY, HOUR, to_calendar_date
from wavegrade.operators.joins import fits_broadcast
from wavegrade.schemas import INT, STRING, columns
from wavegrade.session import (
    SPLIT_BYTES,
    materialize,
    get_shuffle_partitions,
    small_tasks,
)
from wavegrade.settings import ALL_TIME, TimeRange

ROWS_PER_FILE = 250_000
# Keys sampled per file to estimate a partition's file boundaries. This gives file sizes within about 10% of the target.
_SAMPLED_KEYS_PER_FILE = 100
# Spark's placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayPartitioning:
    """One partition per calendar day of the ``time`` column."""

    name: str
    time: str
    data_type: ClassVar[DataType] = DateType()

    def derive(self) -> Column:
        return to_calendar_date(self.time)

    def narrow(self, time_range: TimeRange, value: str) -> TimeRange:
        start = datetime.fromisoformat(value)
        return TimeRange(start, start + DAY)


@dataclass(frozen=True)
class HourPartitioning:
    """One partition per interval of ``hours``, named by its first hour. Must be nested under ``DayPartitioning``."""

    name: str
    time: str
    hours: int
    data_type: ClassVar[DataType] = INT

    def derive(self) -> Column:
        return F.hour(self.time) - F.hour(self.time) % self.hours

    def narrow(self, time_range: TimeRange, value: str) -> TimeRange:
        start = time_range.start + int(value) * HOUR
        return TimeRange(start, start + self.hours * HOUR)


@dataclass(frozen=True)
class BucketPartitioning:
    """Hash partitioning on ``keys`` into a fixed number of buckets."""

    keys: tuple[str, ...]
    buckets: int
    name: ClassVar[str] = "bucket"
    data_type: ClassVar[DataType] = INT

    def derive(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast(INT)

    def narrow(self, time_range: TimeRange, value: str) -> TimeRange:
        return time_range


PartitionLevel = DayPartitioning | HourPartitioning | BucketPartitioning


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition ``levels``, with every file sorted by ``order_by``."""

    levels: tuple[PartitionLevel, ...] = ()
    order_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [level.name for level in self.levels]

    @property
    def schema(self) -> StructType:
        return columns(**{level.name: level.data_type for level in self.levels})

    def placed(self, df: DataFrame) -> DataFrame:
        """Add any missing partition columns to ``df``."""
        missing_cols = {
            level.name: level.derive()
            for level in self.levels
            if level.name not in df.columns
        }
        return df.withColumns(missing_cols) if missing_cols else df

    def folder(self) -> Column:
        """Return an expression for a row's partition path. Requires the partition columns added by ``placed``."""
        values = {
            name: F.coalesce(F.col(name).cast(STRING), F.lit(_NULL_PARTITION_VALUE))
            for name in self.columns
        }
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths of the rows in ``df``."""
        partitions_df = (
            self.placed(df).select(self.columns).distinct().select(self.folder())
        )
        return sorted(path for (path,) in partitions_df.collect())

    def period_of(self, partition: str) -> TimeRange:
        """Return the time range that ``partition`` covers, or ``ALL_TIME`` if its date is null or out of range."""
        time_range = ALL_TIME
        try:
            for level, segment in zip(self.levels, partition.split("/")):
                time_range = level.narrow(time_range, segment.partition("=")[2])
        except (ValueError, OverflowError):
            return ALL_TIME
        return time_range

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance on them, to avoid every task writing a file to every partition.

        A large partition is still split across tasks.
        """
        return self.placed(df).hint("rebalance", *self.columns)

    def in_ranges(self, df: DataFrame, num_ranges: int | None = None) -> DataFrame:
        """Add the partition columns and range-partition on them and the sort key. For tables with few duplicate keys."""
        return self.placed(df).repartitionByRange(
            *([num_ranges] if num_ranges else []), *self.columns, *self.order_by
        )

    def in_files(self, df: DataFrame, rows_per_file: int) -> DataFrame:
        """Add the partition columns and repartition into the fewest files per partition, each covering one key range.

        Spark's range partitioning uses one count for the whole table and ignores table partition boundaries. Here each
        partition has its own file count and boundaries, yet the rows are shuffled once and the number of jobs does not
        depend on the number of partitions. A key spans two files only if it has roughly a file's worth of rows or more.
        """
        if rows_per_file < 1:
            raise ValueError(f"a file must hold at least one row, not {rows_per_file}")
        # Salt the sort key with the input partition ID so that a heavily duplicated row can be split across files.
        helper_cols = {
            "_folder": F.xxhash64(F.lit(0), *self.columns),
            "_source": F.spark_partition_id(),
        }
        tagged_df = self.placed(df).withColumns(helper_cols | {"_file": F.lit(0)})
        sort_key = [*self.order_by, "_source"]
        sizes_df = (
            tagged_df.groupBy("_folder")
            .count()
            .withColumn("_files", F.ceil(F.col("count") / rows_per_file))
        )
        sizes_df = materialize(sizes_df)
        stats = sizes_df.agg(F.sum("count"), F.sum("_files"), F.max("_files")).first()
        row_count, file_count, max_files = (stat or 1 for stat in stats)
        if max_files > 1:
            sampled_df = tagged_df.select("_folder", *sort_key).sample(
                min(1.0, _SAMPLED_KEYS_PER_FILE / rows_per_file), seed=0
            )
            # Sampling must use the same input splits as ``write``, so that the partition IDs match.
            with small_tasks(df.sparkSession):
                tagged_df = tagged_df.join(
                    _compute_file_boundaries(sampled_df, sizes_df, sort_key),
                    "_folder",
                    "left",
                )
            # Binary search over the partition's file boundaries, one bit of the file index at a time.
            for step in (
                1 << bit for bit in reversed(range((max_files - 1).bit_length()))
            ):
                is_past_boundary = F.get(
                    "_cuts", F.col("_file") + (step - 1)
                ) <= F.struct(*sort_key)
                tagged_df = tagged_df.withColumn(
                    "_file",
                    F.col("_file") + F.when(is_past_boundary, step).otherwise(0),
                )
        num_tasks = max(
            max_files,
            math.ceil(row_count / rows_per_file),
            min(file_count, get_shuffle_partitions(df.sparkSession)),
        )
        # Assign a partition's files to consecutive tasks, so that no task gets two of them.
        task_id = (
            (F.pmod("_folder", F.lit(num_tasks)) + F.col("_file")) % num_tasks
        ).cast(INT)
        assigned_df = tagged_df.select(*self.placed(df).columns, task_id.alias("_task"))
        return assigned_df.repartitionById(num_tasks, "_task").drop("_task")

    def write(self, df: DataFrame, location: str) -> int:
        """Write ``df``, which must have the partition columns, to a new directory without a shuffle. Return the row count.

        Tasks are kept small because each one sorts its rows. Row groups are kept small for later rewrites too.
        """
        observation = Observation()
        sort_key = [*self.columns, *self.order_by]
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        writer = (
            observed_df.sortWithinPartitions(sort_key) if sort_key else observed_df
        ).write.partitionBy(self.columns)
        with small_tasks(df.sparkSession):
            writer.option("parquet.block.size", SPLIT_BYTES).parquet(location)
        return observation.get["rows"]


def _compute_file_boundaries(
    sampled_df: DataFrame, sizes_df: DataFrame, sort_key: list[str]
) -> DataFrame:
    """For each partition that needs multiple files, return the sorted lower-bound keys of all files after the first.

    A task processes one partition's keys from ``sampled_df``, which has a fixed number of keys per file.
    """
    partition_window = Window.partitionBy("_folder")
    quantile = (F.row_number().over(partition_window.orderBy(sort_key)) - 1) / F.count(
        "*"
    ).over(partition_window)
    file_index = F.floor(quantile * F.col("_files"))
    assigned_df = sampled_df.join(sizes_df.filter("_files > 1"), "_folder").withColumn(
        "_file", file_index
    )
    min_keys_df = (
        assigned_df.groupBy("_folder", "_file")
        .agg(F.min(F.struct(sort_key)).alias("first"))
        .select("*", "first.*")
    )
    # Move each boundary before all duplicates of its key, unless the previous file already starts with that key.
    is_repeated_key = (
        F.row_number().over(
            Window.partitionBy("_folder", *sort_key[:-1]).orderBy("_file")
        )
        > 1
    )
    adjusted_df = min_keys_df.withColumn(
        "_source", F.when(is_repeated_key, F.col("_source")).otherwise(-1)
    )
    min_keys_df = materialize(
        adjusted_df.filter("_file > 0").select("_folder", *sort_key)
    )
    boundaries_df = min_keys_df.groupBy("_folder").agg(
        F.sort_array(F.collect_list(F.struct(sort_key))).alias("_cuts")
    )
    return F.broadcast(boundaries_df) if fits_broadcast(min_keys_df) else boundaries_df
