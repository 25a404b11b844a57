"""Tests that selecting the latest rows matches a full sort without collapsing to a single partition."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, NAN, T0, time_at, make_df, sample
from tests.comparison import assert_same_rows
from wavegrade.functions.clock import MILLISECOND, timestamp_ntz_literal
from wavegrade.operators import ordering
from wavegrade.operators.selection import get_latest_samples
from wavegrade.schemas import SAMPLES_SCHEMA


def _latest_by_full_sort(samples_df, limit: int):
    return samples_df.orderBy(F.desc("event_time"), *SAMPLES_SCHEMA.names[1:]).limit(
        limit
    )


def _generate_samples(spark, num_rows: int, offset_ms, sample_index):
    columns = {
        name: F.lit(value).cast(SAMPLES_SCHEMA[name].dataType)
        for name, value in sample().items()
    }
    columns |= {
        "event_time": timestamp_ntz_literal(T0) + offset_ms * F.lit(MILLISECOND),
        "sample_index": sample_index.cast("long"),
    }
    return spark.range(0, num_rows, 1, 16).withColumns(columns).drop("id")


def _count_rows_per_partition(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "rows_for_one_task", [0, 1000], ids=["ties in ranges", "ties in one task"]
)
def test_latest_samples_match_full_sort_for_each_limit(
    spark, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(ordering, "_ROWS_FOR_ONE_TASK", rows_for_one_task)
    rng = random.Random(2)
    event_times = (
        [datetime.max] * 4
        + [time_at(1.5), time_at(1.5), time_at(1)] * 6
        + [T0, time_at(-60 * 365 * DAY - 0.5), None] * 4
    )
    rows = [
        sample(
            event_time,
            rng.choice([1.0, 2.0, NAN]),
            device_id=rng.choice(["a", "B", "é"]),
        )
        for event_time in event_times
    ]
    samples_df = make_df(spark, rows).withColumn("position", F.lit(0))
    for limit in (0, 1, 4, 5, 17, 22, 28, 30, 32, 99):
        assert_same_rows(
            get_latest_samples(samples_df, limit),
            _latest_by_full_sort(samples_df, limit),
        )


def test_large_limit_keeps_rows_in_input_partitions(spark):
    latest_df = get_latest_samples(
        _generate_samples(spark, 4_000_000, F.floor(F.col("id") / 7), F.col("id")),
        3_000_001,
    )
    partition_sizes = _count_rows_per_partition(latest_df)
    assert sum(partition_sizes) == 3_000_001 and max(partition_sizes) <= 250_000
    # IDs 999,999 to 1,000,005 share the cutoff timestamp, and all of them are needed to reach the limit.
    assert latest_df.agg(F.min("sample_index")).first()[0] == 999_999


@pytest.mark.parametrize(
    "index", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_large_tie_at_cutoff_is_ranked_across_partitions(spark, several_tasks, index):
    latest_df = get_latest_samples(
        _generate_samples(spark, 400_000, F.lit(0), F.expr(index)), 300_000
    )
    partition_sizes = _count_rows_per_partition(latest_df)
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 100_000
    assert latest_df.agg(F.max("sample_index")).first()[0] == (
        299_999 if index == "id" else 0
    )
