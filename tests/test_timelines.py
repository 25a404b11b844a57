"""Compare the block-partitioned operators with plain Python, using small blocks to exercise block boundaries."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.ordering import select_top_n_per_group, with_global_row_number
from wavegrade.operators.timelines import (
    merge_spans_by_block,
    with_bounded_window_columns,
    asof_join_max,
    with_previous_row,
)

BLOCK_SIZES = [1, 7, 1000]


def _make_timeline(seed: int, num_keys: int = 12) -> list[tuple[int, int, int]]:
    """Generate (key, tick, value) rows with ticks from -60 to 60. Keys range from a single row to a gapless series."""
    rng = np.random.default_rng(seed)
    return [
        (key, int(tick), int(rng.integers(100)))
        for key in range(num_keys)
        for tick in np.sort(
            rng.choice(
                np.arange(-60, 61),
                1 + 120 * key**2 // (num_keys - 1) ** 2,
                replace=False,
            )
        )
    ]


@pytest.fixture(scope="module")
def rows():
    return _make_timeline(0)


@pytest.fixture(scope="module")
def table(spark, rows):
    return (
        spark.createDataFrame(rows, "key long, tick long, value long")
        .repartition(3)
        .cache()
    )


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_bounded_window_includes_rows_across_blocks(rows, table, block_size):
    def build_rolling_sum(window_spec):
        return {"total": F.sum("value").over(window_spec.rangeBetween(-9, 3))}

    result_df = with_bounded_window_columns(
        table,
        ["key"],
        "tick",
        build_rolling_sum,
        block_size=block_size,
        before=9,
        after=3,
    )
    assert collect_sorted(result_df) == [
        (
            key,
            tick,
            value,
            sum(v for k, t, v in rows if k == key and -9 <= t - tick <= 3),
        )
        for key, tick, value in rows
    ]


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_previous_row_is_found_across_any_gap(rows, table, block_size):
    result_df = with_previous_row(
        table, ["key"], "tick", ["tick"], block_size=block_size
    )
    expected = [
        (*row, prev_row[1] if prev_row[0] == row[0] else None)
        for prev_row, row in zip([(None,), *rows], rows)
    ]
    assert (
        collect_sorted(
            result_df.select(
                "key", "tick", "value", F.col("previous.tick").alias("before")
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
@pytest.mark.parametrize(("max_gap", "least"), [(1, 1), (1, 4), (10, 2)])
def test_spans_are_merged_across_blocks(rows, table, block_size, max_gap, least):
    expected = []
    for key, tick, _ in rows:
        if expected and expected[-1][0] == key and tick - expected[-1][2] <= max_gap:
            expected[-1] = (key, expected[-1][1], tick, expected[-1][3] + 1)
        else:
            expected.append((key, tick, tick, 1))
    spans_df = table.select(
        "key",
        F.col("tick").alias("first"),
        F.col("tick").alias("last"),
        F.lit(1).alias("size"),
    )
    merged_df = merge_spans_by_block(
        spans_df,
        ["key"],
        max_gap,
        {"size": F.sum},
        block_size=block_size,
        keep=F.col("size") >= least,
    )
    assert collect_sorted(merged_df) == [span for span in expected if span[3] >= least]


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_asof_join_propagates_max_across_blocks(spark, rows, table, block_size):
    timeline_rows = [
        (11 - key, tick, value + tick)
        for key, tick, value in _make_timeline(1)[::3] + _make_timeline(2)[::5]
    ]
    timeline_df = spark.createDataFrame(
        timeline_rows, "key long, tick long, level long"
    )
    result_df = asof_join_max(
        table, timeline_df, ["key"], "tick", "level", block_size=block_size
    )
    assert collect_sorted(result_df) == [
        (
            key,
            tick,
            value,
            max(
                (v for k, t, v in timeline_rows if k == key and t <= tick), default=None
            ),
        )
        for key, tick, value in rows
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_global_row_number(
            spark.range(5000).repartition(4), [F.desc("id")]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (position, 5000 - position) for position in range(1, 5001)
    ]
    assert with_global_row_number(spark.range(0), ["id"]).isEmpty()


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_below_and_above_limit_pushdown_threshold(spark, limit):
    numbers_df = spark.range(0, 6000, numPartitions=5).withColumn(
        "key", (F.col("id") < 10).cast("int")
    )
    top_rows = collect_sorted(
        select_top_n_per_group(numbers_df, ["key"], [F.desc("id")], limit),
        "key",
        "position",
        "id",
    )
    assert {
        key: [row[2] for row in group]
        for key, group in groupby(top_rows, lambda row: row[0])
    } == {
        0: list(range(5999, 9, -1))[:limit],
        1: list(range(9, -1, -1))[:limit],
    }


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    text_df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert broadcast_if_small(text_df, limit_bytes=100_000) is text_df
    assert broadcast_if_small(text_df, limit_bytes=110_000) is not text_df
