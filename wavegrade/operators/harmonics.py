"""Dynamic ADC testing: total harmonic distortion (THD) and effective number of bits (ENOB)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.waveform import TONES_HZ
from wavegrade.operators.arrays import map_arrays
from wavegrade.operators.packed import (
    Waveforms,
    to_weighted_points,
    count_distinct_instants,
    packed_point_aggs,
    with_offsets,
)
from wavegrade.operators.spectral import MIN_INSTANTS, MIN_SWING_VOLTS
from wavegrade.schemas import DOUBLE, INT, WINDOW_KEY, columns

HARMONICS = 4
_TIE_TOLERANCE = 1e-9
_FIT_SCHEMA = columns(tone_hz=INT, thd=DOUBLE, error=DOUBLE)


def compute_harmonic_distortion(samples: DataFrame) -> DataFrame:
    """Compute the dominant standard tone, its ``thd`` and the ``effective_bits``, per second and resolution.

    Each tone is fitted to the codes with its first harmonics by least squares. The tone with the largest amplitude
    is selected, with ties going to the lower frequency. ``thd`` is the combined amplitude of the harmonics relative
    to the fundamental. ``effective_bits`` is the resolution of an ideal converter whose quantisation error equals the
    measured noise and distortion. Seconds with too few distinct timestamps, too little voltage swing or a constant
    code are skipped. Undefined ratios are null.
    """
    group_keys = [*WINDOW_KEY, "adc_resolution"]
    voltage = F.col("voltage")
    code = F.col("adc_value")
    range_cols = {
        "least_volts": voltage,
        "most_volts": voltage,
        "least_code": code,
        "most_code": code,
    }
    range_aggs = {
        name: (F.min if name.startswith("least") else F.max)(name)
        for name in range_cols
    }
    offset_samples = (
        with_offsets(samples, "adc_resolution", "adc_value")
        .filter(code.isNotNull())
        .withColumns(range_cols)
    )
    # Reuse the standard point packing by putting the ADC code in the voltage column.
    points = to_weighted_points(
        offset_samples.withColumn("voltage", code.cast(DOUBLE)).drop("adc_value"),
        group_keys,
        **range_aggs
    )
    windows = points.groupBy(*group_keys).agg(
        *packed_point_aggs(), *(agg.alias(name) for name, agg in range_aggs.items())
    )
    has_min_swing = F.col("most_volts") - F.col("least_volts") >= MIN_SWING_VOLTS
    has_variation = has_min_swing & (F.col("most_code") > F.col("least_code"))
    eligible_windows = windows.filter(
        has_variation & (count_distinct_instants() >= MIN_INSTANTS)
    ).drop(*range_cols)
    effective_bits = F.col("adc_resolution") - F.log2(math.sqrt(12) * F.col("error"))
    fitted = map_arrays(
        eligible_windows, _fit_tones, ["points", "scatter"], _FIT_SCHEMA
    )
    return fitted.select(
        *group_keys, "tone_hz", "thd", effective_bits.alias("effective_bits")
    )


def _fit_tone(
    waveforms: Waveforms, codes: np.ndarray, tone_hz: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fundamental amplitude, the combined harmonic amplitude and the residual sum of squares.

    The residual subtracts only the DC offset and the fundamental. The model is a linear combination of powers
    of one phasor, so its normal equations are built from the sums of those powers.
    """
    phasor = np.exp(2j * np.pi * tone_hz * waveforms.seconds)
    power = np.ones_like(phasor)
    power_sums = []
    moments = []
    for order in range(2 * HARMONICS + 1):
        power_sums.append(waveforms.total(power))
        if order <= HARMONICS:
            moments.append(waveforms.total(codes * power))
        power = power * phasor

    def mirror_conjugates(one_sided: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([*map(np.conj, one_sided[:0:-1]), *one_sided])

    term_indices = np.arange(2 * HARMONICS + 1)
    normal_matrix = mirror_conjugates(power_sums)[
        :, term_indices - term_indices[:, None] + 2 * HARMONICS
    ]
    coeffs = (
        np.linalg.pinv(normal_matrix, 1e-13, hermitian=True)
        @ mirror_conjugates(moments).conj()[:, :, None]
    )[:, HARMONICS:, 0]
    residuals = (
        codes
        - waveforms.per_point(coeffs[:, 0].real)
        - 2 * (waveforms.per_point(coeffs[:, 1]) * phasor).real
    )
    return (
        2 * np.abs(coeffs[:, 1]),
        2 * np.linalg.norm(coeffs[:, 2:], axis=1),
        waveforms.total(residuals**2),
    )


def _fit_tones(points: pa.ListArray, scatter: pa.Array) -> list[np.ndarray]:
    waveforms = Waveforms.of(points)
    codes = waveforms.centred(waveforms.voltage)
    fits = np.array([_fit_tone(waveforms, codes, tone) for tone in TONES_HZ])
    best = np.argmax(
        fits[:, 0] >= fits[:, 0].max(axis=0) * (1 - _TIE_TOLERANCE), axis=0
    )
    amplitude, harmonic_amplitude, residual_ss = fits[best, :, np.arange(len(best))].T
    thd = np.divide(
        harmonic_amplitude,
        amplitude,
        out=np.full(len(best), np.nan),
        where=amplitude > 0,
    )
    return [
        np.array(TONES_HZ)[best],
        thd,
        np.sqrt((residual_ss + scatter.to_numpy()) / waveforms.total(1)),
    ]
