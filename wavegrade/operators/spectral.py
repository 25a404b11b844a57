"""Per-second spectral analysis of waveforms, covering tones that the grading rules do not detect.

A one-second window is analysed only if it has enough distinct timestamps and peak-to-peak voltage to
resolve a tone. Missing samples are not padded or interpolated.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import to_calendar_date
from wavegrade.functions.numeric import has_distinct_values
from wavegrade.functions.waveform import TONES_HZ
from wavegrade.operators.arrays import map_arrays
from wavegrade.operators.history import with_previous_window
from wavegrade.operators.packed import (
    MICROS_PER_SECOND,
    STEPS_PER_SECOND,
    Waveforms,
    to_weighted_points,
    count_distinct_instants,
    packed_point_aggs,
    with_offsets,
)
from wavegrade.schemas import DOUBLE, INT, SERIES_KEY, WINDOW_KEY, columns

MIN_INSTANTS = 40
MIN_SWING_VOLTS = 0.1

_MAX_FREQUENCY_HZ = STEPS_PER_SECOND // 2 - 1
_TIE_TOLERANCE = 1e-9
_MIN_LEVEL_VOLTS = 1e-6
_RIDGE = 1e-15


def build_window_waveforms(samples: DataFrame) -> DataFrame:
    """Return one row per analysable one-second window, with its packed ``points`` and their ``scatter``."""
    voltage = F.col("voltage")
    offset_samples = with_offsets(samples).withColumns(
        {"lowest": voltage, "highest": voltage}
    )
    windows = (
        to_weighted_points(
            offset_samples, WINDOW_KEY, lowest=F.min("lowest"), highest=F.max("highest")
        )
        .groupBy(*WINDOW_KEY)
        .agg(*packed_point_aggs(), (F.max("highest") - F.min("lowest")).alias("swing"))
    )
    return windows.filter(
        (F.col("swing") >= MIN_SWING_VOLTS)
        & (count_distinct_instants() >= MIN_INSTANTS)
    ).drop("swing")


def _strongest_frequency(packed_points: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    waveforms = Waveforms.of(packed_points)
    magnitudes = np.abs(
        waveforms.fourier_sums(waveforms.centred(waveforms.voltage), _MAX_FREQUENCY_HZ)
    )[:, 1:]
    peak_bins = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE),
        axis=1,
    )
    return peak_bins + 1, 2 * magnitudes[
        np.arange(len(peak_bins)), peak_bins
    ] / waveforms.total(1)


def dominant_frequency(samples: DataFrame) -> DataFrame:
    """Return each second's dominant integer frequency below Nyquist and its amplitude. Ties go to the lowest."""
    waveforms = build_window_waveforms(samples).drop("scatter")
    return map_arrays(
        waveforms,
        _strongest_frequency,
        ["points"],
        columns(frequency_hz=INT, amplitude=DOUBLE),
    )


def detect_frequency_shifts(frequencies: DataFrame, min_jump_hz: int = 20) -> DataFrame:
    """Return windows whose frequency differs from the series' previous window by more than ``min_jump_hz``."""
    lagged = with_previous_window(
        frequencies.select(*WINDOW_KEY, "frequency_hz"), "window_start", "frequency_hz"
    )
    return lagged.filter(
        F.abs(F.col("frequency_hz") - F.col("previous.frequency_hz")) > min_jump_hz
    ).select(
        *WINDOW_KEY,
        "frequency_hz",
        F.col("previous.window_start").alias("previous_start"),
        F.col("previous.frequency_hz").alias("previous_hz"),
    )


def with_tone_basis(df: DataFrame) -> DataFrame:
    """Add the sine and cosine of each standard tone at the row's ``offset``, as the basis for ``fit_best_tone``."""
    seconds = F.col("offset") / MICROS_PER_SECOND
    return df.withColumns(
        {
            f"{func.__name__}_{tone}": func(2 * math.pi * tone * seconds)
            for tone in TONES_HZ
            for func in (F.sin, F.cos)
        }
    )


def fit_best_tone(signal_col: str = "voltage") -> Column:
    """Return an aggregate for the best least-squares fit among the standard tones. Ties go to the lower tone.

    The result is a struct of ``error`` (the mean squared residual), ``tone_hz`` and ``amplitude``. The normal
    equations need only covariances, so the fit supports map-side partial aggregation. A small ridge term keeps
    them solvable when sine and cosine are collinear at the sampled timestamps.
    """

    def fit_tone(tone: int) -> Column:
        sine = F.col(f"sin_{tone}")
        cosine = F.col(f"cos_{tone}")
        ss = F.avg(sine * sine) - F.avg(sine) ** 2 + _RIDGE
        cc = F.avg(cosine * cosine) - F.avg(cosine) ** 2 + _RIDGE
        sc = F.avg(sine * cosine) - F.avg(sine) * F.avg(cosine)
        vs = F.covar_pop(signal_col, sine)
        vc = F.covar_pop(signal_col, cosine)
        a, b = (
            F.coalesce(F.try_divide(numerator, ss * cc - sc * sc), F.lit(0.0))
            for numerator in (vs * cc - vc * sc, vc * ss - vs * sc)
        )
        error = F.greatest(F.var_pop(signal_col) - a * vs - b * vc, F.lit(0.0))
        return F.struct(
            error.alias("error"),
            F.lit(tone).alias("tone_hz"),
            F.hypot(a, b).alias("amplitude"),
        )

    # Differences below this tolerance are floating-point noise caused by summation order.
    tolerance = 1e-13 * F.var_pop(signal_col) + 1e-24
    return reduce(
        lambda best, fit: F.when(fit.error < best.error - tolerance, fit).otherwise(
            best
        ),
        map(fit_tone, TONES_HZ),
    )


def tone_snr(samples: DataFrame) -> DataFrame:
    """Compute the per-second SNR of the fitted tone against its residual; null if either is too small to measure.

    The graded ``snr_db`` counts the tone as noise, so a clean sine scores 8 dB there and 27 dB here.
    """
    peak_to_peak = F.max("voltage") - F.min("voltage")
    is_analysable = has_distinct_values("offset", MIN_INSTANTS) & (
        peak_to_peak >= MIN_SWING_VOLTS
    )
    amplitude = F.col("amplitude")
    noise = F.col("noise_rms")
    snr_db = 20 * F.log10(amplitude / (math.sqrt(2) * noise))
    return (
        with_tone_basis(with_offsets(samples))
        .groupBy(*WINDOW_KEY)
        .agg(fit_best_tone().alias("fit"), is_analysable.alias("analysable"))
        .filter("analysable")
        .select(
            *WINDOW_KEY,
            "fit.tone_hz",
            "fit.amplitude",
            F.sqrt("fit.error").alias("noise_rms"),
        )
        .withColumn(
            "true_snr_db", F.when(F.least(amplitude, noise) >= _MIN_LEVEL_VOLTS, snr_db)
        )
    )


def estimate_noise_growth(samples: DataFrame, min_days: int = 3) -> DataFrame:
    """Estimate each series' daily growth factor for the noise measured by ``tone_snr``.

    Uses only samples tagged ``normal`` and takes each day's median noise level, since transient faults do not
    indicate ageing. The factor comes from a log-linear least-squares regression on those daily levels.
    """
    tones = tone_snr(samples.filter(F.col("signal_mode") == "normal")).filter(
        F.col("noise_rms") >= _MIN_LEVEL_VOLTS
    )
    daily_noise = tones.groupBy(
        *SERIES_KEY, to_calendar_date("window_start").alias("day")
    ).agg(F.median("noise_rms").alias("level"))
    trends = daily_noise.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("day_count"),
        F.min_by("level", "day").alias("first_noise_rms"),
        F.max_by("level", "day").alias("last_noise_rms"),
        F.exp(F.regr_slope(F.log("level"), F.unix_date("day"))).alias("daily_factor"),
    )
    return trends.filter(F.col("day_count") >= min_days)
