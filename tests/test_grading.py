"""Tests for window metrics, quality labels and anomaly records against hand-computed values."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    T0,
    time_at,
    make_samples,
    make_df,
    collect_sorted,
    sample,
    window,
)
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.functions.grading import quality_label
from wavegrade.operators.anomalies import anomaly_records
from wavegrade.operators.metrics import (
    merge_summaries,
    grade_summaries,
    compute_rollup_metrics,
    window_metrics,
)
from wavegrade.operators.monitoring import evaluate_low_snr_alert
from wavegrade.schemas import SERIES_KEY
from wavegrade.settings import Grading, TimeRange

# Input voltages, followed by the expected RMS, peak-to-peak, noise level, SNR, clipping count and quality label.
EXAMPLE_WINDOWS = {
    "healthy": ((1.5, 1.75), 1.629801, 0.25, 0.176777, 19.294189, 0, "normal"),
    "wide swing": ((1.0, 2.0), 1.581139, 1.0, 0.707107, 6.989700, 0, "noisy"),
    "tiny swing": (
        (1.625, 1.6875),
        1.656545,
        0.0625,
        0.044194,
        31.476763,
        0,
        "signal_loss",
    ),
    "clipping beats noisy": (
        (-0.25, 3.5),
        2.481179,
        3.75,
        2.651650,
        -0.577163,
        2,
        "clipping",
    ),
    "clipping beats loss": (
        (3.5, 3.5625),
        3.531388,
        0.0625,
        0.044194,
        38.051609,
        2,
        "clipping",
    ),
    "noisy beats loss": (
        (0.03125, 0.0625),
        0.049411,
        0.03125,
        0.022097,
        6.989700,
        0,
        "noisy",
    ),
    "flat": ((1.5, 1.5), 1.5, 0, 0, 0, 0, "noisy"),
    "flat at zero": ((0, 0), 0, 0, 0, 0, 2, "clipping"),
    "one sample": ((1.5,), 1.5, 0, 0, 0, 0, "noisy"),
}


def test_window_metrics_match_hand_computed_values(spark):
    rows = [
        row
        for name, (voltages, *_) in EXAMPLE_WINDOWS.items()
        for row in make_samples(voltages, device_id=name)
    ]
    metrics = window_metrics(make_df(spark, rows))
    assert metrics.dtypes == make_df(spark, [], schemas.METRICS_SCHEMA).dtypes
    actual = collect_sorted(
        metrics,
        "device_id",
        "rms_voltage",
        "peak_to_peak",
        "noise_level",
        "snr_db",
        "clipping_count",
        "quality_label",
    )
    assert len(actual) == len(EXAMPLE_WINDOWS)
    for name, *values in actual:
        assert values == pytest.approx(list(EXAMPLE_WINDOWS[name][1:]), abs=1e-6), name


def test_value_at_threshold_is_labeled_normal(spark):
    boundary_df = spark.createDataFrame(
        [(0, 15.0, 0.1), (0, 14.999, 0.1), (0, 15.0, 0.0999)],
        "clipping_count long, snr_db double, peak_to_peak double",
    )
    assert [row[0] for row in boundary_df.select(quality_label()).collect()] == [
        "normal",
        "noisy",
        "signal_loss",
    ]


def test_window_end_is_exclusive_and_empty_windows_are_omitted(spark):
    metrics = window_metrics(
        make_df(spark, [sample(time_at(seconds)) for seconds in (0, 0.999, 1, 3)])
    )
    assert collect_sorted(metrics, "window_start", "samples_count") == [
        (time_at(0), 2),
        (time_at(1), 1),
        (time_at(3), 1),
    ]


def test_samples_with_non_finite_voltage_are_excluded(spark):
    rows = [
        *window("normal"),
        *(sample(voltage=voltage, adc_value=0) for voltage in (NAN, INF, -INF)),
        sample(time_at(1), NAN),
    ]
    assert collect_sorted(
        window_metrics(make_df(spark, rows)), "samples_count", "quality_label"
    ) == [(2, "normal")]


def test_constant_signal_has_zero_noise_across_partitions(spark):
    series_id = F.col("id") % 300
    constant_df = spark.range(0, 30_000, numPartitions=7).select(
        timestamp_ntz_literal(T0).alias("event_time"),
        series_id.cast("string").alias("device_id"),
        F.lit("ch").alias("channel_id"),
        (0.01 * (series_id + 1)).alias("voltage"),
        F.lit(100).alias("adc_value"),
    )
    assert (
        collect_sorted(
            window_metrics(constant_df), "noise_level", "snr_db", "quality_label"
        )
        == [(0.0, 0.0, "noisy")] * 300
    )


def test_clipping_limit_uses_adc_resolution_when_max_code_is_none(spark):
    rows = [sample(adc_resolution=10, adc_value=1023, device_id="10")]
    rows += [sample(adc_resolution=16, adc_value=5000, device_id="16")]
    metrics_dfs = (
        window_metrics(make_df(spark, rows), Grading(max_code=max_code))
        for max_code in (4095, None)
    )
    counts = [
        collect_sorted(metrics, "device_id", "clipping_count")
        for metrics in metrics_dfs
    ]
    assert counts == [[("10", 0), ("16", 1)], [("10", 1), ("16", 0)]]


def test_time_range_selects_whole_windows_by_start_time(spark):
    samples = make_df(
        spark, [sample(time_at(seconds)) for seconds in (0.2, 0.8, 1.2, 2.1, 2.9, 3.0)]
    )
    metrics = window_metrics(samples, during=TimeRange(time_at(0.5), time_at(2.5)))
    assert collect_sorted(metrics, "window_start", "samples_count") == [
        (time_at(1), 1),
        (time_at(2), 2),
    ]


@pytest.mark.parametrize("noise", [0.5, 1e-4, 1e-8])
def test_merged_summaries_match_single_pass_precision(spark, noise):
    rng = np.random.default_rng(0)
    chunks = [
        1.65 + rng.normal(0, noise, size) for size in (1, 2, 700, 1, 40, 3, 300, 1)
    ]
    samples = make_df(
        spark,
        [
            row
            for second, chunk in enumerate(chunks)
            for row in make_samples(chunk, time_at(second))
        ],
    )
    merged = grade_summaries(
        merge_summaries(window_metrics(samples).repartition(3), SERIES_KEY)
    ).first()
    voltages = np.concatenate(chunks)
    assert merged.samples_count == len(voltages)
    assert merged.rms_voltage == pytest.approx(np.sqrt(np.mean(voltages**2)), rel=1e-12)
    assert merged.noise_level == pytest.approx(voltages.std(ddof=1), rel=1e-6)


def test_fleet_metrics_are_internally_consistent(spark, fleet_folder):
    samples = spark.read.parquet(f"{fleet_folder}/raw_adc_samples.parquet")
    metrics_pdf = window_metrics(samples).toArrow().to_pandas()
    count = metrics_pdf.samples_count
    mean = metrics_pdf.mean_voltage
    noise = metrics_pdf.noise_level
    assert count.sum() == np.isfinite(samples.toArrow()["voltage"]).sum()
    assert mean.between(
        metrics_pdf.min_voltage - 1e-12, metrics_pdf.max_voltage + 1e-12
    ).all()
    assert np.allclose(
        metrics_pdf.rms_voltage**2, mean**2 + noise**2 * (count - 1) / count, rtol=1e-12
    )
    assert (
        anomaly_records(window_metrics(samples), T0).count()
        == (metrics_pdf.quality_label != "normal").sum()
    )


def test_metrics_are_independent_of_row_order_and_partitioning(spark, awkward_folder):
    samples = spark.read.parquet(f"{awkward_folder}/raw_adc_samples.parquet")
    assert_same_rows(
        window_metrics(samples.repartition(13)),
        window_metrics(samples.orderBy("voltage").coalesce(1)),
    )


def test_anomaly_records_describe_each_label_and_are_not_deduplicated(spark):
    labels = ["normal", "clipping", "clipping", "noisy", "signal_loss"]
    rows = [
        row
        for second, label in enumerate(labels)
        for row in window(label, time_at(second))
    ]
    metrics = window_metrics(make_df(spark, rows))
    records = anomaly_records(metrics, time_at(60))
    assert records.columns == schemas.ANOMALIES_SCHEMA.names
    assert [row[3:] for row in collect_sorted(records)] == [
        (
            "clipping",
            "clipping_count",
            2.0,
            "ADC clipping was detected in the signal window",
        ),
        (
            "clipping",
            "clipping_count",
            2.0,
            "ADC clipping was detected in the signal window",
        ),
        (
            "noisy",
            "snr_db",
            pytest.approx(6.9897),
            "Signal-to-noise ratio is below the threshold",
        ),
        (
            "signal_loss",
            "peak_to_peak",
            0.0625,
            "Signal amplitude is too low, possible signal loss",
        ),
    ]
    assert set(collect_sorted(records, "detected_at")) == {(time_at(60),)}


def test_low_snr_alert_fires_only_below_threshold(spark):
    metrics = window_metrics(
        make_df(spark, window("normal") + window("clipping", time_at(1)))
    )
    firing_alert = evaluate_low_snr_alert(metrics)
    inactive_alert = evaluate_low_snr_alert(metrics, min_snr_db=-1)
    assert firing_alert.is_firing and collect_sorted(
        firing_alert.breaches, "quality_label"
    ) == [("clipping",)]
    assert not inactive_alert.is_firing and inactive_alert.breaches.isEmpty()


def test_rejects_invalid_window_durations(spark):
    with pytest.raises(ValueError, match="longer than zero"):
        Grading(window=timedelta(0))
    with pytest.raises(ValueError, match="multiple"):
        compute_rollup_metrics(
            make_df(spark, []),
            {"minute": timedelta(minutes=1), "odd": timedelta(seconds=90)},
        )
