"""Row numbering and top-N selection that avoid moving a whole table or large group into a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.session import materialize

_RANK_SHARDS = 64
_ROWS_FOR_ONE_TASK = 100_000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and prepend a 1-based row number column named ``output_col``.

    The sort is range partitioned and rows are numbered within each partition. Only each partition's first ID and
    row count are collected, to compute its offset. The sorted rows are materialised first, because Spark resamples
    the range boundaries on every run. The result preserves the sort order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((stats[0] for stats in partition_stats), default=0))
    next_position = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_range")
    )
    return sorted_df.select((F.col("_row") + offset).alias(output_col), *df.columns)


def select_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, row_count: int
) -> DataFrame:
    """Return the first ``limit`` rows of ``df`` by ``order_by``, given its total ``row_count``.

    Inputs too large for one task are numbered per range partition. The source partition ID is the final
    tiebreaker, so that even exact duplicates of a single row are spread across partitions.
    """
    if row_count <= _ROWS_FOR_ONE_TASK:
        return df.orderBy(*order_by).limit(limit)
    numbered = with_global_row_number(
        df.withColumn("_source", F.spark_partition_id()),
        [*order_by, "_source"],
        "_position",
    )
    return numbered.filter(F.col("_position") <= limit).drop("_position", "_source")


def select_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a 1-based ``position`` column.

    Up to ``windowGroupLimitThreshold``, Spark applies the per-group limit map-side, before the shuffle.
    For larger limits, each group is first ranked in shards to get the same effect.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = input_df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col("position") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sharded = df.withColumn("_shard", F.spark_partition_id() % _RANK_SHARDS)
        df = rank_and_limit(sharded, *keys, "_shard").drop("_shard", "position")
    return rank_and_limit(df, *keys)
