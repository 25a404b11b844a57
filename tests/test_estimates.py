"""Tests that sketches and random samples stay within their documented error bounds."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import T0, time_at, make_df, collect_sorted
from tests.comparison import run_sql
from wavegrade import schemas
from wavegrade.functions.clock import DAY, timestamp_ntz_literal
from wavegrade.functions.numeric import has_distinct_values
from wavegrade.operators.fleet import estimate_active_series
from wavegrade.operators.selection import stratified_sample
from wavegrade.operators.waveforms import compute_voltage_quantiles
from wavegrade.queries import dashboards, signals
from wavegrade.queries.common import compute_window_metrics
from wavegrade.queries.dashboards_sql import EXACT_ACTIVE_SERIES


def _assert_quantiles(samples, estimates) -> None:
    samples_pdf = samples.toArrow().to_pandas()
    voltages_by_series = (
        samples_pdf[np.isfinite(samples_pdf.voltage)]
        .groupby(list(schemas.SERIES_KEY))
        .voltage
    )
    rows = estimates.collect()
    assert len(rows) == voltages_by_series.ngroups
    for row in rows:
        voltages = voltages_by_series.get_group(row[:2]).to_numpy()
        assert row.samples_count == len(voltages) and row.p01 <= row.p50 <= row.p99
        for quantile, value in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert value in voltages
            assert (voltages < value).sum() <= (quantile + 0.001) * len(voltages) + 1
            assert (voltages <= value).sum() >= (quantile - 0.001) * len(voltages) - 1


def test_fleet_quantiles_are_within_rank_error(spark, fleet_folder, awkward_folder):
    for folder in (fleet_folder, awkward_folder):
        samples = spark.read.parquet(f"{folder}/raw_adc_samples.parquet")
        _assert_quantiles(samples, signals.approx_voltage_quantiles(spark, folder))


def test_quantiles_merged_across_partitions_are_within_rank_error(spark):
    samples = spark.range(0, 300_000, numPartitions=40).select(
        F.lit("dev").alias("device_id"),
        F.lit("ch").alias("channel_id"),
        F.tan("id").alias("voltage"),
    )
    _assert_quantiles(samples, compute_voltage_quantiles(samples))


def test_active_series_estimate_is_close_to_exact_count(
    spark, fleet_folder, awkward_folder
):
    for folder in (fleet_folder, awkward_folder):
        exact_rows = zip(
            *(
                column.to_pylist()
                for column in run_sql(EXACT_ACTIVE_SERIES, folder).columns
            )
        )
        expected = [
            (day, row_count, *(pytest.approx(count, abs=1) for count in counts))
            for day, row_count, *counts in exact_rows
        ]
        assert (
            collect_sorted(dashboards.approx_active_series(spark, folder)) == expected
        )


def test_active_series_estimate_ignores_duplicates_at_high_cardinality(spark):
    day_offset = F.col("id") % 2 * 2
    samples = spark.range(400_000).select(
        (timestamp_ntz_literal(T0) + day_offset * F.lit(DAY)).alias("event_time"),
        F.col("id").cast("string").alias("device_id"),
        F.lit("ch").alias("channel_id"),
        F.when(F.col("id") < 100_000, 0).otherwise(7).alias("adc_value"),
    )
    day1, day3 = collect_sorted(estimate_active_series(samples))
    assert (day1[:2], day3[:2]) == (
        (date(2025, 3, 5), 200_000),
        (date(2025, 3, 7), 200_000),
    )
    assert day1[2:] + day3[2:] == pytest.approx(
        (200_000, 50_000, 200_000, 200_000, 50_000, 400_000), rel=0.025
    )
    assert [
        row[2:]
        for row in collect_sorted(
            estimate_active_series(samples.union(samples).repartition(3))
        )
    ] == [day1[2:], day3[2:]]


@pytest.mark.parametrize("at_least", [3, 16, 40])
def test_has_distinct_values_is_exact_at_threshold(spark, at_least):
    sizes = [1, at_least - 1, at_least, at_least + 1, 2 * at_least, 5000]
    groups_df = spark.range(0, 20_000, numPartitions=7).select(
        "id", F.explode(F.lit(sizes)).alias("size")
    )
    result_df = groups_df.groupBy("size").agg(
        has_distinct_values(F.col("id") % F.col("size") / 7, at_least)
    )
    assert collect_sorted(result_df) == [(size, size >= at_least) for size in sizes]


def test_stratified_sample_draws_quota_from_each_stratum(
    spark, fleet_folder, awkward_folder
):
    for folder in (fleet_folder, awkward_folder):
        windows = collect_sorted(
            compute_window_metrics(spark, folder), *schemas.WINDOW_KEY, "quality_label"
        )
        stratum_sizes = Counter((row[0].date(), row[3]) for row in windows)
        sampled = collect_sorted(dashboards.stratified_window_sample(spark, folder))
        assert len({row[:4] for row in sampled} & set(windows)) == len(sampled)
        assert Counter((row[0].date(), row[3]) for row in sampled) == {
            key: min(size, 20) for key, size in stratum_sizes.items()
        }
        assert all(row[5] == stratum_sizes[row[0].date(), row[3]] for row in sampled)


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [
        {
            "window_start": time_at(86400 * day),
            "device_id": f"d{device}",
            "channel_id": "ch",
            "quality_label": "noisy",
        }
        for day in range(400)
        for device in range(10)
    ]
    metrics = make_df(spark, rows, schemas.METRICS_SCHEMA).select(
        *schemas.WINDOW_KEY, "quality_label"
    )
    sampled = collect_sorted(stratified_sample(metrics, 3, seed=1))
    assert sampled == collect_sorted(
        stratified_sample(metrics.repartition(7), 3, seed=1)
    )
    assert sampled != collect_sorted(stratified_sample(metrics, 3, seed=2))
    assert list(Counter(row[1] for row in sampled).values()) == pytest.approx(
        [120] * 10, abs=35
    )
