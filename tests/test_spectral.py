"""Tests for frequency analysis, sine fitting and correlation against brute-force references."""

from datetime import timedelta

import numpy as np
import pytest

from tests.builders import (
    T0,
    time_at,
    make_samples,
    make_df,
    collect_sorted,
    sample,
    sine_wave,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from wavegrade.operators.correlation import compute_channel_correlation
from wavegrade.operators.sine_fit import fit_sines
from wavegrade.operators.spectral import dominant_frequency, tone_snr
from wavegrade.queries import signals
from wavegrade.queries.signals_sql import CHANNEL_CORRELATION


def _grid_search_residual(
    seconds: np.ndarray, voltages: np.ndarray, step_hz: float
) -> float:
    """Return the minimum RMS residual of linear least-squares sine fits over a dense frequency grid."""
    angles = 2 * np.pi * np.arange(40, 130 + step_hz / 2, step_hz)[:, None] * seconds
    design = np.stack([np.sin(angles), np.cos(angles), np.ones_like(angles)], axis=2)
    fitted = design @ (np.linalg.pinv(design, rcond=1e-7) @ voltages[:, None])
    return float(np.sqrt(np.mean((fitted[..., 0] - voltages) ** 2, axis=1)).min())


def _assert_best_fit(
    fit, seconds: np.ndarray, voltages: np.ndarray, step_hz: float
) -> None:
    fitted = fit.dc_level + fit.amplitude * np.sin(
        2 * np.pi * fit.frequency_hz * seconds + fit.phase
    )
    assert (
        40 <= fit.frequency_hz <= 130 and fit.amplitude >= 0 and abs(fit.phase) <= np.pi
    )
    assert fit.residual_rms == pytest.approx(
        np.sqrt(np.mean((voltages - fitted) ** 2)), abs=1e-7
    )
    assert (
        fit.residual_rms
        <= _grid_search_residual(seconds, voltages, step_hz) * (1 + 1e-5) + 5e-7
    ), fit.device_id


def _edge_case_windows() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)

    def make_tone(seconds, hz, amplitude=1.0):
        return amplitude * np.sin(2 * np.pi * hz * seconds + rng.uniform(-3, 3))

    full = np.arange(1000) / 1000
    short = np.arange(900, 940) / 1000
    coarse = np.arange(100) / 100
    clustered = np.r_[np.arange(20), np.arange(979, 1000)] / 1000
    irregular = np.sort(rng.choice(1_000_000, 45, replace=False)) / 1e6
    duplicated = np.r_[short, short[:15], short[:15]]
    return {
        "noiseless": (full, 1.65 + make_tone(full, 77.7731)),
        "two rival tones": (
            full,
            make_tone(full, 60.0625) + make_tone(full, 100, 0.996),
        ),
        "below the range": (full, make_tone(full, 39.2)),
        "above the range": (short, make_tone(short, 170)),
        "only noise": (full[:300], rng.normal(0, 0.3, 300)),
        "short and late": (short, make_tone(short, 50.4) + rng.normal(0, 0.03, 40)),
        "two clusters": (
            clustered,
            make_tone(clustered, 91.3) + rng.normal(0, 0.05, 41),
        ),
        "off the grid": (
            irregular,
            make_tone(irregular, 123.4) + rng.normal(0, 0.2, 45),
        ),
        "too coarse for its tone": (
            coarse,
            make_tone(coarse, 50) + rng.normal(0, 0.05, 100),
        ),
        "crowded": (
            np.tile(short, 101),
            np.tile(make_tone(short, 64.2), 101) + rng.normal(0, 0.2, 4040),
        ),
        "retaken": (duplicated, make_tone(duplicated, 120) + rng.normal(0, 0.2, 70)),
    }


def test_sine_fit_finds_global_optimum(spark):
    windows = _edge_case_windows()
    rows = [
        sample(
            T0 + timedelta(microseconds=round(second * 1e6)),
            float(voltage),
            device_id=name,
        )
        for name, points in windows.items()
        for second, voltage in zip(*points)
    ]
    fits = {fit.device_id: fit for fit in fit_sines(make_df(spark, rows)).collect()}
    assert fits.keys() == windows.keys()
    assert (
        fits["noiseless"].frequency_hz == pytest.approx(77.7731, abs=1e-5)
        and fits["noiseless"].residual_rms < 5e-7
    )
    for name, (seconds, voltages) in windows.items():
        _assert_best_fit(fits[name], seconds, voltages, step_hz=0.02)


def test_sine_fit_is_optimal_for_every_fleet_window(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    samples_pdf = (
        spark.read.parquet(f"{data_dir}/raw_adc_samples.parquet").toArrow().to_pandas()
    )
    samples_pdf = samples_pdf[np.isfinite(samples_pdf.voltage)]
    windows = {
        key: window_pdf
        for key, window_pdf in samples_pdf.groupby(
            [samples_pdf.event_time.dt.floor("s"), "device_id", "channel_id"]
        )
        if window_pdf.event_time.nunique() >= 40 and np.ptp(window_pdf.voltage) >= 0.1
    }
    fits = signals.sine_fit(spark, data_dir).collect()
    assert len(fits) == len(windows) > 100
    for fit in fits:
        window_pdf = windows[fit[:3]]
        seconds = (window_pdf.event_time - fit.window_start).dt.total_seconds()
        _assert_best_fit(
            fit, seconds.to_numpy(), window_pdf.voltage.to_numpy(), step_hz=0.2
        )


def test_dominant_frequency_picks_lowest_on_tie_and_ignores_dc_offset(spark):
    two_tone_signal = sine_wave(1000, 200, 0.5) + sine_wave(1000, 30, 0.5)
    rows = make_samples(two_tone_signal, device_id="plain") + make_samples(
        two_tone_signal + 100, device_id="lifted"
    )
    peaks = collect_sorted(
        dominant_frequency(make_df(spark, rows)), "frequency_hz", "amplitude"
    )
    assert peaks == [(30, pytest.approx(0.5))] * 2


def test_excludes_windows_with_too_few_distinct_timestamps_or_low_peak_to_peak(spark):
    rows = (
        make_samples(sine_wave(39)) * 3
        + make_samples(sine_wave(200, amplitude=0.04), time_at(1))
        + make_samples(sine_wave(40), time_at(2))
    )
    for operator in (dominant_frequency, tone_snr, fit_sines):
        assert collect_sorted(operator(make_df(spark, rows)), "window_start") == [
            (time_at(2),)
        ]


def test_tone_snr_separates_tone_from_noise(spark):
    rows = make_samples(
        sine_wave(1000, 120, noise=0.03), device_id="noisy"
    ) + make_samples(sine_wave(1000), device_id="pure")
    rows += [
        sample(time_at(step / 50), 1.0 + step % 2, device_id="unresolvable")
        for step in range(50)
    ]
    noisy, pure, _ = collect_sorted(
        tone_snr(make_df(spark, rows)),
        "device_id",
        "tone_hz",
        "amplitude",
        "true_snr_db",
    )
    assert noisy == (
        "noisy",
        120,
        pytest.approx(1, abs=0.01),
        pytest.approx(27.4, abs=0.5),
    )
    assert pure == ("pure", 50, pytest.approx(1), None)


def test_correlation_emits_each_pair_once_when_channels_span_multiple_tiles(
    spark, tmp_path
):
    rows = [
        row
        for channel in range(11)
        for row in make_samples(
            sine_wave(30, 50 + 7 * channel, noise=0.1, seed=channel),
            time_at(channel / 500),
            channel_id=f"c{channel}",
        )
    ]
    samples_df = make_df(
        spark,
        rows
        + make_samples([0.1] * 50, channel_id="flat")
        + make_samples(sine_wave(19), channel_id="brief"),
    )
    samples_df.write.parquet(str(tmp_path / "raw_adc_samples.parquet"))
    assert_matches_sql(
        compute_channel_correlation(samples_df, tile_size=3),
        CHANNEL_CORRELATION,
        tmp_path,
    )
    assert_same_rows(
        compute_channel_correlation(samples_df, tile_size=1),
        compute_channel_correlation(samples_df),
    )
