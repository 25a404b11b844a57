"""Novelty detection for fault types that no grading rule or operator tag covers.

Each capture is described by a few shape features. For every known mode, the median and spread of each
feature are estimated from the captures tagged with it, using quantiles for robustness to rare faults.
A capture is novel if it matches none of the modes, regardless of its tag. Novel captures are grouped by
the feature and direction of their largest deviation from the nearest mode.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.converter import is_valid_converter, quantize, max_adc_code
from wavegrade.functions.numeric import floor_div
from wavegrade.functions.waveform import MODES, TONES_HZ
from wavegrade.operators.arrays import map_arrays
from wavegrade.operators.captures import CAPTURE_KEY, capture_start
from wavegrade.operators.metrics import filter_finite_samples
from wavegrade.operators.packed import (
    STEPS_PER_SECOND,
    Waveforms,
    to_weighted_points,
    count_distinct_instants,
    packed_point_aggs,
    safe_divide,
)
from wavegrade.operators.points import STEP_MICROS
from wavegrade.schemas import DOUBLE, SERIES_KEY, columns
from wavegrade.session import materialize

# Lower bound on each feature's spread. Many features are constant in healthy captures, and smaller
# deviations are not meaningful. Voltages and codes are fractions of full scale.
MIN_SPREADS = {
    "level": 0.01,
    "amplitude": 0.01,
    "upper_tone_share": 0.05,
    "log_noise": 0.05,
    "spikiness": 0.3,
    "distortion": 1.0,
    "retake_difference": 0.0005,
    "code_offset": 0.0002,
    "code_scatter": 0.0002,
    "stuck_bits": 0.1,
}
MEASURES = tuple(MIN_SPREADS)
MIN_POINTS = 20

_SHAPE_SCHEMA = columns(
    level=DOUBLE,
    amplitude=DOUBLE,
    upper_tone_share=DOUBLE,
    log_noise=DOUBLE,
    spikiness=DOUBLE,
    distortion=DOUBLE,
    retake_difference=DOUBLE,
)
_COMPARISONS_TYPE = (
    "array<struct<misfit:double,largest:struct<size:double,way:string>,mode:string>>"
)
_NOISE_FLOOR = 1e-6
_INTERDECILE_RANGE_SIGMAS = 2.563

Profile = Mapping[str, tuple[float, float]]


def extract_shape_features(samples: DataFrame) -> DataFrame:
    """Return the shape features and ``tag`` of each capture, with one row per second for longer captures.

    Features that depend on the tone fit are null for captures with too few distinct sample times.
    """
    valid_samples = filter_finite_samples(samples).filter(
        is_valid_converter("adc_resolution", "reference_voltage")
    )
    normalised_voltage = F.col("voltage") / F.col("reference_voltage")
    ideal_code = quantize("voltage", "adc_resolution", "reference_voltage")
    code_error = (F.col("adc_value").cast("double") - ideal_code) / max_adc_code(
        "adc_resolution"
    )
    capture_samples = valid_samples.select(
        *SERIES_KEY,
        capture_start().alias("capture_start"),
        floor_div("sample_index", STEPS_PER_SECOND).alias("second"),
        (F.pmod("sample_index", F.lit(STEPS_PER_SECOND)) * STEP_MICROS)
        .cast("int")
        .alias("offset"),
        normalised_voltage.alias("voltage"),
        code_error.alias("code_error"),
        F.col("adc_value").alias("code"),
        ideal_code.alias("ideal"),
        F.col("signal_mode").alias("tag"),
    ).filter(F.col("capture_start").isNotNull())
    waveform_key = [*CAPTURE_KEY, "second"]
    # ADC code features are aggregated over all rows, so merging the points of an oversized capture cannot affect them.
    code_features = capture_samples.groupBy(*waveform_key).agg(
        F.avg("code_error").alias("code_offset"),
        F.stddev_pop("code_error").alias("code_scatter"),
        _stuck_bits_agg().alias("stuck_bits"),
        F.min("tag").alias("tag"),
    )
    grouped_points = to_weighted_points(
        capture_samples.select(*waveform_key, "offset", "voltage"), waveform_key
    ).groupBy(*waveform_key)
    captures = grouped_points.agg(*packed_point_aggs()).withColumn(
        "can_fit", count_distinct_instants() >= MIN_POINTS
    )
    features = map_arrays(
        captures.join(code_features, waveform_key),
        _compute_shape_features,
        ["points", "scatter"],
        _SHAPE_SCHEMA,
    )
    fit_columns = {
        name: F.when(F.col("can_fit"), F.col(name))
        for name in _SHAPE_SCHEMA.names
        if name != "retake_difference"
    }
    return features.withColumns(fit_columns).drop("can_fit")


def _stuck_bits_agg() -> Column:
    """Count the bits that never toggle in the stored codes although the ideal codes span a much wider range."""
    toggled_bits = F.bit_or("code").bitwiseXOR(F.bit_and("code"))
    num_exercised_bits = F.greatest(
        F.floor(F.log2(F.max("ideal") - F.min("ideal"))) - 2, F.lit(0)
    )
    exercised_mask = (F.pow(F.lit(2), num_exercised_bits) - 1).cast("int")
    expected_toggles = (
        F.bit_or("ideal").bitwiseXOR(F.bit_and("ideal")).bitwiseAND(exercised_mask)
    )
    return F.bit_count(expected_toggles.bitwiseAND(F.bitwise_not(toggled_bits))).cast(
        "double"
    )


def _compute_shape_features(
    points: pa.ListArray, scatter: pa.Array
) -> list[np.ndarray]:
    """Fit the best standard tone and compute shape features, including the residual's size, peak and autocorrelation."""
    raw_waves = Waveforms.of(points)
    waves = raw_waves.by_instant()
    signal = waves.centred(waves.voltage)
    count = waves.total(1)
    within_instant_sum_sq = (
        scatter.to_numpy()
        + raw_waves.total(raw_waves.centred(raw_waves.voltage) ** 2)
        - waves.total(signal**2)
    )
    fits = np.array(
        [waves.fit_sine(signal, np.full(len(count), tone)) for tone in TONES_HZ]
    )
    best_tone_index = fits[:, 2].argmax(axis=0)
    a, b, _ = fits[best_tone_index, :, np.arange(len(count))].T
    uncentred_residual = waves.without_sine(np.array(TONES_HZ)[best_tone_index], a, b)
    residual = waves.centred(uncentred_residual)
    noise = np.maximum(waves.median(np.abs(residual)), _NOISE_FLOOR)
    lagged_residual = np.roll(residual, 1)
    lagged_residual[waves.starts] = 0
    autocorrelation = safe_divide(
        waves.total(residual * lagged_residual),
        waves.total(residual**2),
        count * _NOISE_FLOOR**2,
    )
    peak = np.maximum.reduceat(np.abs(residual), waves.starts)
    return [
        waves.total(uncentred_residual) / count,
        np.hypot(a, b),
        safe_divide(fits[-1, 2], waves.total(signal**2), count * _NOISE_FLOOR**2),
        np.log10(noise),
        peak / noise,
        autocorrelation * np.sqrt(waves.sizes),
        np.sqrt(np.maximum(within_instant_sum_sq, 0) / count),
    ]


def fit_profiles(features: DataFrame) -> dict[str, Profile]:
    """Estimate each feature's median and spread per known mode, deriving the spread from the interdecile range."""
    deciles = [
        F.percentile_approx(name, [0.1, 0.5, 0.9]).alias(name) for name in MEASURES
    ]
    per_mode = (
        features.filter(F.col("tag").isin(*MODES))
        .groupBy("tag")
        .agg(*deciles)
        .collect()
    )

    def median_and_spread(
        name: str, p10: float, median: float, p90: float
    ) -> tuple[float, float]:
        return median, max((p90 - p10) / _INTERDECILE_RANGE_SIGMAS, MIN_SPREADS[name])

    return {
        row.tag: {
            name: median_and_spread(name, *row[name]) for name in MEASURES if row[name]
        }
        for row in per_mode
    }


def _compare_to_profile(mode: str, profile: Profile) -> Column:
    """Return a capture's total misfit against ``profile`` and its largest deviation, as a robust z-score.

    ``misfit`` sums log-scaled z-scores, so that one large deviation does not obscure the capture's mode.
    A null feature counts as zero deviation.
    """
    z_scores = {
        name: F.zeroifnull(F.abs(F.col(name) - median) / spread)
        for name, (median, spread) in profile.items()
    }

    def build_deviation(name: str) -> Column:
        direction = F.when(F.col(name) > profile[name][0], f"high {name}").otherwise(
            f"low {name}"
        )
        return F.struct(z_scores[name].alias("size"), direction.alias("way"))

    misfit = sum(F.log1p(z_score) for z_score in z_scores.values())
    largest_deviation = F.greatest(*map(build_deviation, profile))
    return F.struct(
        misfit.alias("misfit"),
        largest_deviation.alias("largest"),
        F.lit(mode).alias("mode"),
    )


def detect_novel_captures(samples: DataFrame, min_novelty: float = 8.0) -> DataFrame:
    """Return one row per novel capture with its ``departure`` group and size, nearest mode and ``novelty`` z-score."""
    features = materialize(extract_shape_features(samples))
    profiles = fit_profiles(features)
    # A profile fitted only on short captures would match every waveform, so compare against the most complete ones only.
    max_feature_count = max(map(len, profiles.values()), default=0)
    comparisons = [
        _compare_to_profile(mode, profile)
        for mode, profile in sorted(profiles.items())
        if len(profile) == max_feature_count
    ]
    nearest = F.array_min("comparisons")
    finding = F.struct(
        nearest.largest.size.alias("novelty"),
        nearest.largest.way.alias("departure"),
        nearest.mode.alias("nearest_mode"),
    )
    novel_captures = materialize(
        features.withColumn(
            "comparisons", F.array(*comparisons).cast(_COMPARISONS_TYPE)
        )
        .filter(F.array_min("comparisons.largest.size") >= min_novelty)
        .groupBy(*CAPTURE_KEY)
        .agg(F.max(finding).alias("finding"), F.min("tag").alias("signal_mode"))
        .select(*CAPTURE_KEY, "signal_mode", "finding.*")
    )
    group_counts = novel_captures.groupBy("departure").agg(
        F.count("*").alias("group_captures"),
        F.count_distinct(*SERIES_KEY).alias("group_series"),
    )
    return novel_captures.join(group_counts, "departure").select(
        "departure",
        "group_captures",
        "group_series",
        *CAPTURE_KEY,
        "signal_mode",
        "nearest_mode",
        "novelty",
    )
