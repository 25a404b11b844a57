"""Fit a sine of unknown frequency to each one-second window by least squares.

For a fixed frequency, the amplitude, phase and DC level follow from linear least squares, which leaves a
one-dimensional search with many local optima. A grid search with several points per peak width finds every
candidate for the global maximum, and a golden-section search then refines each candidate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavegrade.operators.arrays import map_arrays
from wavegrade.operators.packed import Waveforms, safe_divide
from wavegrade.operators.spectral import build_window_waveforms
from wavegrade.schemas import DOUBLE, columns

FIT_SCHEMA = columns(
    frequency_hz=DOUBLE,
    amplitude=DOUBLE,
    phase=DOUBLE,
    dc_level=DOUBLE,
    residual_rms=DOUBLE,
)

# With eight grid points per peak width, the nearest grid point is within 4% of the peak's height.
_GRID_POINTS_PER_PEAK = 8
_CANDIDATE_PEAK_RATIO = 0.8
_INVERSE_GOLDEN_RATIO = (np.sqrt(5) - 1) / 2
_GOLDEN_SECTION_ITERATIONS = 34


def fit_sines(
    samples: DataFrame, lowest_hz: int = 40, highest_hz: int = 130
) -> DataFrame:
    """Fit ``dc_level + amplitude * sin(2 pi frequency_hz t + phase)``, with ``t`` relative to the window start."""
    if not 0 < lowest_hz < highest_hz <= 250:
        raise ValueError(
            "the frequencies must lie between 0 and a quarter of the sample rate"
        )
    kernel = partial(_fit_windows, lowest_hz=lowest_hz, highest_hz=highest_hz)
    return map_arrays(
        build_window_waveforms(samples), kernel, ["points", "scatter"], FIT_SCHEMA
    )


def _find_candidate_peaks(
    waveforms: Waveforms, steps_per_hz: int, lowest_hz: int, highest_hz: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices and grid frequencies of explained-variance peaks close to their window's maximum."""
    grid = np.arange(lowest_hz * steps_per_hz, highest_hz * steps_per_hz + 1)
    norm_factor = waveforms.per_point(1 / waveforms.total(1))
    signal_spectrum = waveforms.fourier_sums(
        waveforms.centred(waveforms.voltage) * norm_factor, highest_hz, steps_per_hz
    )[:, grid]
    sampling_spectrum = waveforms.fourier_sums(
        norm_factor, 2 * highest_hz, steps_per_hz
    )
    basis_variance = 1 - np.abs(sampling_spectrum[:, grid]) ** 2
    basis_pseudo_variance = (
        sampling_spectrum[:, 2 * grid] - sampling_spectrum[:, grid] ** 2
    )
    # Solve the sine and cosine normal equations in complex form, vectorised over the whole grid.
    determinant = basis_variance**2 - np.abs(basis_pseudo_variance) ** 2
    explained = safe_divide(
        basis_variance * np.abs(signal_spectrum) ** 2
        - (basis_pseudo_variance.conj() * signal_spectrum**2).real,
        determinant,
        1e-9,
    )
    padded = np.pad(explained, ((0, 0), (1, 1)), constant_values=-np.inf)
    is_peak = (explained > padded[:, :-2]) & (explained >= padded[:, 2:])
    is_peak &= explained >= _CANDIDATE_PEAK_RATIO * explained.max(axis=1, keepdims=True)
    is_peak[np.arange(len(explained)), explained.argmax(axis=1)] = True
    window_idx, grid_idx = np.nonzero(is_peak)
    return window_idx, grid[grid_idx] / steps_per_hz


def _golden_section_search(
    waveforms: Waveforms, signal: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the frequency between ``low`` and ``high`` that maximises explained variance, vectorised over windows."""
    best_hz = low + _INVERSE_GOLDEN_RATIO * (high - low)
    best_score = waveforms.fit_sine(signal, best_hz)[2]
    for _ in range(_GOLDEN_SECTION_ITERATIONS):
        probe_hz = np.where(
            best_hz - low > high - best_hz,
            high - _INVERSE_GOLDEN_RATIO * (high - low),
            low + _INVERSE_GOLDEN_RATIO * (high - low),
        )
        probe_score = waveforms.fit_sine(signal, probe_hz)[2]
        is_better = probe_score > best_score
        best_hz, rejected_hz = np.where(is_better, probe_hz, best_hz), np.where(
            is_better, best_hz, probe_hz
        )
        best_score = np.maximum(best_score, probe_score)
        low = np.where(rejected_hz < best_hz, rejected_hz, low)
        high = np.where(rejected_hz > best_hz, rejected_hz, high)
    return best_hz


def _fit_windows(
    point_lists: pa.ListArray, scatter: pa.Array, lowest_hz: int, highest_hz: int
) -> list[np.ndarray]:
    waveforms = Waveforms.of(point_lists)
    duration = np.maximum.reduceat(
        waveforms.seconds, waveforms.starts
    ) - np.minimum.reduceat(waveforms.seconds, waveforms.starts)
    steps_per_hz = np.ceil(_GRID_POINTS_PER_PEAK * duration).astype(int)
    candidate_peaks = []
    for steps in np.unique(steps_per_hz):
        same_grid_idx = np.flatnonzero(steps_per_hz == steps)
        window_idx, frequency = _find_candidate_peaks(
            waveforms.take(same_grid_idx), steps, lowest_hz, highest_hz
        )
        candidate_peaks.append((same_grid_idx[window_idx], frequency))
    window_idx, initial_hz = map(np.concatenate, zip(*candidate_peaks))

    candidates = waveforms.take(window_idx)
    signal = candidates.centred(candidates.voltage)
    step_hz = 1 / steps_per_hz[window_idx]
    frequency = _golden_section_search(
        candidates,
        signal,
        np.maximum(initial_hz - step_hz, lowest_hz),
        np.minimum(initial_hz + step_hz, highest_hz),
    )
    a, b, _ = candidates.fit_sine(signal, frequency)
    residuals = candidates.without_sine(frequency, a, b)
    dc_level = candidates.total(residuals) / candidates.total(1)
    residual_rms = np.sqrt(
        (
            candidates.total(candidates.centred(residuals) ** 2)
            + scatter.to_numpy()[window_idx]
        )
        / candidates.total(1)
    )
    sort_idx = np.lexsort((residual_rms, window_idx))
    best_fit_idx = sort_idx[np.unique(window_idx[sort_idx], return_index=True)[1]]
    return [
        values[best_fit_idx]
        for values in (
            frequency,
            np.hypot(a, b),
            np.arctan2(b, a),
            dc_level,
            residual_rms,
        )
    ]
