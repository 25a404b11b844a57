"""Tests that ADC faults injected into synthetic channels are detected and healthy channels are not flagged."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    time_at,
    make_samples,
    make_df,
    ideal_code,
    collect_sorted,
    sine_wave,
)
from wavegrade.models.novelty import (
    MEASURES,
    extract_shape_features,
    detect_novel_captures,
)
from wavegrade.operators.converters import detect_stuck_bits
from wavegrade.operators.harmonics import compute_harmonic_distortion
from wavegrade.operators.spectral import estimate_noise_growth

SECONDS_PER_DAY = 86400


def make_adc_samples(
    device_id: str, voltages: np.ndarray, transform_code=lambda code: code, **overrides
) -> list[dict]:
    rows = make_samples(voltages, device_id=device_id, **overrides)
    return [
        row | {"adc_value": int(transform_code(ideal_code(row["voltage"])))}
        for row in rows
    ]


def test_detects_stuck_bits_without_flagging_offset_gain_quiet_or_frozen_channels(
    spark,
):
    active_signal = sine_wave(600, noise=0.03)
    quiet_signal = sine_wave(600, amplitude=0, noise=0.01)
    stepped_codes = iter(np.repeat([700, 1900, 3100], 200))
    channels = [
        make_adc_samples("low bit at 0", active_signal, lambda code: code & ~1),
        make_adc_samples("bit at 1", active_signal, lambda code: code | 32),
        make_adc_samples("top bit at 0", active_signal, lambda code: code & ~2048),
        make_adc_samples(
            "quiet with offset and bit at 0",
            quiet_signal,
            lambda code: (code + 60) & ~4,
        ),
        make_adc_samples("healthy", active_signal),
        make_adc_samples("quiet", quiet_signal),
        make_adc_samples("quiet with offset", quiet_signal, lambda code: code + 60),
        make_adc_samples("quiet with gain", quiet_signal, lambda code: code * 1.08),
        make_adc_samples(
            "small swing with gain",
            sine_wave(600, amplitude=0.3, noise=0.01),
            lambda code: code * 1.2 + 90,
        ),
        make_adc_samples("frozen", active_signal, lambda code: 1234),
        make_adc_samples(
            "frozen in turn", active_signal, lambda code: next(stepped_codes)
        ),
    ]
    assert collect_sorted(
        detect_stuck_bits(make_df(spark, sum(channels, []))),
        "device_id",
        "bit",
        "stuck_at",
    ) == [
        ("bit at 1", 5, 1),
        ("low bit at 0", 0, 0),
        ("quiet with offset and bit at 0", 2, 0),
        ("top bit at 0", 11, 0),
    ]


def test_estimates_injected_noise_growth(spark):
    rows = [
        row
        for device_id, factor in (("ageing", 1.3), ("steady", 1.0))
        for day in range(5)
        for row in make_samples(
            sine_wave(1000, noise=0.02 * factor**day, seed=day),
            time_at(day * SECONDS_PER_DAY),
            device_id=device_id,
        )
    ]
    actual = collect_sorted(
        estimate_noise_growth(make_df(spark, rows)), "device_id", "daily_factor"
    )
    assert actual == [
        ("ageing", pytest.approx(1.3, rel=0.02)),
        ("steady", pytest.approx(1.0, rel=0.02)),
    ]


def test_shape_features_are_unaffected_by_duplicate_rows(spark):
    rows = make_adc_samples("dev", sine_wave(1000, noise=0.03))
    rows += make_adc_samples(
        "dev", sine_wave(1000, noise=0.03, seed=1), lambda code: code + 80
    )
    features = [
        collect_sorted(
            extract_shape_features(make_df(spark, rows * copies)), *MEASURES
        )[0]
        for copies in (1, 2, 3)
    ]
    assert features[0][MEASURES.index("code_scatter")] == pytest.approx(40 / 4095)
    assert features[1] == pytest.approx(features[0]) and features[2] == pytest.approx(
        features[0]
    )


def test_capture_too_short_to_fit_is_scored_on_adc_code_features(spark):
    baseline_rows = [
        row
        for n in range(30)
        for row in make_adc_samples(f"usual-{n}", sine_wave(100, noise=0.03, seed=n))
    ]
    short_rows = make_adc_samples("short", sine_wave(3)) + make_adc_samples(
        "short with offset", sine_wave(1), lambda code: code + 200
    )
    novel_df = detect_novel_captures(make_df(spark, baseline_rows + short_rows))
    assert collect_sorted(novel_df, "device_id", "departure") == [
        ("short with offset", "high code_offset")
    ]


def test_harmonic_distortion_matches_reference_least_squares_fit(spark):
    nonlinear_rows = make_adc_samples(
        "bent",
        sine_wave(300, noise=0.002),
        lambda code: code + (code - 2048) ** 2 / 20000,
    )
    del nonlinear_rows[100:130]
    channels = {
        "bent": nonlinear_rows + nonlinear_rows[:50],
        "crowded": make_adc_samples("crowded", sine_wave(50, 120, noise=0.03)) * 60
        + make_adc_samples("crowded", sine_wave(45, 120)) * 40,
        "ideal": make_adc_samples("ideal", sine_wave(40, 120, noise=0.0005)),
    }
    excluded_rows = make_adc_samples("short", sine_wave(39)) + make_adc_samples(
        "faint", sine_wave(99, 50, 0.04)
    )
    excluded_rows += make_adc_samples("frozen", sine_wave(99), lambda _: 7)
    samples = make_df(spark, sum(channels.values(), excluded_rows))

    def fit_reference(rows: list[dict], tone_hz: int) -> tuple:
        codes = np.array([row["adc_value"] for row in rows])
        angles = (
            2e-3 * np.pi * tone_hz * np.array([row["sample_index"] for row in rows])
        )
        basis = [
            trig_fn(order * angles)
            for order in range(1, 5)
            for trig_fn in (np.sin, np.cos)
        ]
        design_matrix = np.column_stack([np.ones(len(rows)), *basis])
        coeffs = np.linalg.lstsq(design_matrix, codes)[0]
        amplitudes = np.hypot(coeffs[1::2], coeffs[2::2])
        residuals = codes - design_matrix[:, :3] @ coeffs[:3]
        effective_bits = 12 - np.log2(np.sqrt(12 * np.mean(residuals**2)))
        return (
            amplitudes[0],
            tone_hz,
            np.linalg.norm(amplitudes[1:]) / amplitudes[0],
            effective_bits,
        )

    fits = {
        device_id: max(fit_reference(rows, 50), fit_reference(rows, 120))
        for device_id, rows in channels.items()
    }
    expected = [pytest.approx((device_id, *fit[1:])) for device_id, fit in fits.items()]
    for input_df in (
        samples,
        samples.withColumn("adc_value", F.col("adc_value") + 500),
    ):
        assert (
            collect_sorted(
                compute_harmonic_distortion(input_df),
                "device_id",
                "tone_hz",
                "thd",
                "effective_bits",
            )
            == expected
        )
