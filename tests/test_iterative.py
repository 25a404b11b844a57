"""Tests for change point detection, sigma clipping and smoothing against in-memory reference implementations."""

from itertools import accumulate

import numpy as np
import pytest

from tests.builders import time_at, make_df, collect_sorted, sample
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.operators.change_points import detect_noise_segments
from wavegrade.operators.history import compute_smoothed_snr
from wavegrade.operators.noise_floor import estimate_noise_floor
from wavegrade.queries import grades, signals
from wavegrade.queries.common import compute_window_metrics

PENALTY = 0.05


def _make_metrics_df(spark, column: str, series: dict):
    rows = [
        {
            "window_start": time_at(977 * index),
            "device_id": device_id,
            "channel_id": "ch",
            column: float(value),
        }
        for device_id, values in series.items()
        for index, value in enumerate(values)
    ]
    return make_df(spark, rows, schemas.METRICS_SCHEMA)


def _optimal_partition_cost(levels: np.ndarray) -> float:
    """Return the minimum penalized segmentation cost, using optimal partitioning without pruning."""
    prefix_sums = np.r_[0, np.cumsum(levels)]
    prefix_squares = np.r_[0, np.cumsum(levels**2)]
    min_costs = np.zeros(len(levels) + 1)
    for end in range(1, len(levels) + 1):
        sse = (
            prefix_squares[end]
            - prefix_squares[:end]
            - (prefix_sums[end] - prefix_sums[:end]) ** 2 / (end - np.arange(end))
        )
        min_costs[end] = (min_costs[:end] + sse).min() + PENALTY
    return min_costs[-1]


def _assert_optimal_segments(metrics, segments) -> None:
    metrics_pdf = (
        metrics.select(*schemas.WINDOW_KEY, "noise_level")
        .toArrow()
        .to_pandas()
        .sort_values("window_start")
    )
    segments_by_series = (
        segments.toArrow()
        .to_pandas()
        .sort_values("first_window")
        .groupby(list(schemas.SERIES_KEY))
    )
    assert (
        segments_by_series.ngroups
        == metrics_pdf.groupby(list(schemas.SERIES_KEY)).ngroups
    )
    for key, series in metrics_pdf.groupby(list(schemas.SERIES_KEY)):
        actual = segments_by_series.get_group(key)
        assert actual.window_count.sum() == len(series)
        segment_pdfs = [
            series.iloc[end - size : end]
            for end, size in zip(actual.window_count.cumsum(), actual.window_count)
        ]
        assert [segment.window_start.min() for segment in segment_pdfs] == list(
            actual.first_window
        )
        assert [segment.window_start.max() for segment in segment_pdfs] == list(
            actual.last_window
        )
        assert [
            segment.noise_level.mean() for segment in segment_pdfs
        ] == pytest.approx(list(actual.mean_noise_level))
        cost = sum(
            PENALTY + segment.noise_level.var(ddof=0) * len(segment)
            for segment in segment_pdfs
        )
        assert cost == pytest.approx(
            _optimal_partition_cost(series.noise_level.to_numpy()), abs=1e-9
        ), key


@pytest.mark.parametrize("chunk_size", [130, 200_000])
def test_segmentation_is_optimal_for_any_chunk_size(spark, chunk_size):
    rng = np.random.default_rng(0)
    series = {
        "one window": [0.3],
        "constant": [0.7] * 260,
        "steady": rng.normal(0.5, 0.02, 600),
        "steps": np.repeat(rng.uniform(0, 1, 15), 33) + rng.normal(0, 0.05, 495),
        "faint steps": np.repeat([0.5, 0.53, 0.5, 0.54], 130)
        + rng.normal(0, 0.01, 520),
        "drift": np.linspace(0, 0.4, 500),
        "wild": rng.uniform(0, 1, 300),
        "ties": [0.0, np.sqrt(0.1)] * 70,
    }
    metrics = _make_metrics_df(spark, "noise_level", series)
    _assert_optimal_segments(
        metrics, detect_noise_segments(metrics, chunk_size=chunk_size)
    )


def test_fleet_segmentation_is_optimal(spark, fleet_folder, awkward_folder):
    for folder in (fleet_folder, awkward_folder):
        _assert_optimal_segments(
            compute_window_metrics(spark, folder),
            grades.noise_change_points(spark, folder),
        )


def test_extreme_outlier_is_isolated_without_masking_small_change_point(spark):
    base_levels = np.repeat([0.5, 0.6], [120, 100])
    outliers = {
        f"{level} at {index}": (level, index)
        for level in (1e12, 1e200, np.inf, np.nan)
        for index in (30, 88, 89)
    }
    series = {
        name: np.where(np.arange(len(base_levels)) == index, level, base_levels)
        for name, (level, index) in outliers.items()
    }
    segments = detect_noise_segments(
        _make_metrics_df(spark, "noise_level", series), chunk_size=50
    )
    actual = collect_sorted(segments, "device_id", "first_window", "window_count")
    for name, (_, index) in outliers.items():
        assert [count for device_id, _, count in actual if device_id == name] == [
            index,
            1,
            119 - index,
            100,
        ], name


def _reference_sigma_clip(errors: list[float]) -> tuple:
    inliers, iterations = np.array(errors), 0
    while np.ptp(inliers) > 0 and (
        mask := np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
    ).sum() < len(inliers):
        inliers = inliers[mask]
        iterations = iterations + 1
    return (
        len(inliers),
        len(errors) - len(inliers),
        iterations,
        inliers.mean(),
        inliers.std(ddof=1) if np.ptp(inliers) > 0 else 0.0,
    )


def test_fleet_noise_floor_matches_reference_sigma_clipping(
    spark, fleet_folder, awkward_folder
):
    for folder in (fleet_folder, awkward_folder):
        pdf = (
            spark.read.parquet(f"{folder}/raw_adc_samples.parquet")
            .toArrow()
            .to_pandas()
        )
        pdf = pdf[
            np.isfinite(pdf.voltage + pdf.reference_voltage)
            & pdf.adc_resolution.between(1, 16)
        ]
        errors = (
            pdf.adc_value * pdf.reference_voltage / (2.0**pdf.adc_resolution - 1)
            - pdf.voltage
        )
        errors_by_series = errors.groupby([pdf.device_id, pdf.channel_id])
        expected = {
            key: pytest.approx(_reference_sigma_clip(list(values)), abs=1e-12)
            for key, values in errors_by_series
            if len(values) >= 20
        }
        assert {
            row[:2]: row[2:]
            for row in collect_sorted(signals.robust_noise_floor(spark, folder))
        } == expected


def test_distributed_sigma_clipping_matches_single_task_result(spark):
    rng = np.random.default_rng(1)
    errors = {
        "tails": np.r_[rng.uniform(-4e-4, 4e-4, 900), 0.01, -0.02, 0.3, 0.31, -1.2],
        "ends flat": np.r_[np.full(400, 0.125), 0.5],
        "nothing to drop": rng.uniform(-1, 1, 300),
        "short": np.r_[rng.normal(0, 1e-3, 60), 0.2],
        "too short": rng.normal(0, 1e-3, 19),
    }
    rows = [
        sample(voltage=-float(error), adc_value=0, device_id=name)
        for name, values in errors.items()
        for error in values
    ]
    samples = make_df(spark, rows).repartition(4)
    distributed_df = estimate_noise_floor(samples, max_rows_in_task=100)
    assert_same_rows(distributed_df, estimate_noise_floor(samples), tolerance=1e-12)
    expected = {
        name: pytest.approx(_reference_sigma_clip(list(values)))
        for name, values in errors.items()
        if len(values) >= 20
    }
    assert {row[0]: row[2:] for row in collect_sorted(distributed_df)} == expected


@pytest.mark.parametrize("weight", [0.02, 0.2, 0.9])
def test_smoothed_snr_matches_recursive_ewma_across_blocks(spark, weight):
    rng = np.random.default_rng(2)
    series = {
        "a": rng.uniform(-5, 300, 4000),
        "b": [12.5],
        "c": rng.uniform(0, 30, 1700),
    }
    metrics = _make_metrics_df(spark, "snr_db", series)
    smoothed = collect_sorted(
        compute_smoothed_snr(metrics, weight),
        "device_id",
        "window_start",
        "smoothed_db",
    )
    ewmas = (
        accumulate(values, lambda acc, x: weight * x + (1 - weight) * acc)
        for values in series.values()
    )
    expected = [value for ewma in ewmas for value in ewma]
    assert [row[2] for row in smoothed] == pytest.approx(expected, rel=1e-12)
