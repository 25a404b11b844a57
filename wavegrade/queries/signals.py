"""Queries for ADC diagnostics, waveform analysis and spectral analysis."""

from pyspark.sql import DataFrame, SparkSession

from wavegrade.operators import converters, correlation, harmonics, spectral, waveforms
from wavegrade.operators.noise_floor import estimate_noise_floor
from wavegrade.operators.sine_fit import fit_sines
from wavegrade.queries.common import read_samples
from wavegrade.session import new_temp_path
from wavegrade.sources.exports import export_rows


def clipping_by_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clipping counts at each ADC's actual rails with the 12-bit rule, which is wrong for other resolutions."""
    return converters.count_clipping_by_resolution(read_samples(spark, folder))


def code_voltage_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far stored ADC codes deviate from ideal quantization of their voltages, per channel and day."""
    return converters.compute_code_mismatches(read_samples(spark, folder))


def code_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of ADC codes per resolution, including unused codes, for code-density checks."""
    return converters.build_code_histogram(read_samples(spark, folder))


def converter_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ADC's gain and offset error from its voltage-code pairs."""
    return converters.fit_calibration(read_samples(spark, folder))


def robust_noise_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ADC's noise floor, excluding clipped and stuck codes."""
    return estimate_noise_floor(read_samples(spark, folder))


def clipping_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals during which a channel was saturated at a rail."""
    return converters.find_clipping_episodes(read_samples(spark, folder))


def stuck_code_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find long runs of the same non-rail code, which indicate a stuck ADC."""
    return converters.find_stuck_code_runs(read_samples(spark, folder))


def stuck_bits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stuck bits in each ADC, which reduce resolution without affecting quality labels."""
    return converters.detect_stuck_bits(read_samples(spark, folder))


def chart_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample waveforms for plotting to four points per 250 ms (M4), preserving peaks."""
    return waveforms.downsample_m4(read_samples(spark, folder))


def voltage_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect single-sample voltage spikes, which window averages hide."""
    return waveforms.detect_voltage_spikes(read_samples(spark, folder))


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate short gaps, export both measured and interpolated points, and return only the interpolated ones."""
    filled_samples = export_rows(
        waveforms.interpolate_short_gaps(read_samples(spark, folder)),
        new_temp_path(spark, "repaired"),
    )
    return filled_samples.filter("interpolated").drop("interpolated")


def moving_voltage_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling voltage statistics for each sample over one 50 Hz period."""
    return waveforms.compute_moving_stats(read_samples(spark, folder))


def waveform_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute voltage residuals against each signal mode's nominal waveform, per channel and mode."""
    return waveforms.compute_nominal_residuals(read_samples(spark, folder))


def approx_voltage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate voltage percentiles per channel, a measure of range that is robust to isolated spikes."""
    return waveforms.compute_voltage_quantiles(read_samples(spark, folder))


def channel_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-second correlation between each device's channels to detect crosstalk."""
    return correlation.compute_channel_correlation(read_samples(spark, folder))


def dominant_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dominant frequency and its amplitude for each window."""
    return spectral.dominant_frequency(read_samples(spark, folder))


def frequency_shift_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect abrupt shifts in a channel's dominant frequency, a fault that no grading rule covers."""
    return spectral.detect_frequency_shifts(dominant_frequency(spark, folder))


def true_snr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the SNR per window, treating the tone as signal rather than noise."""
    return spectral.tone_snr(read_samples(spark, folder))


def noise_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's noise growth across days, so degrading channels can be replaced before they fail."""
    return spectral.estimate_noise_growth(read_samples(spark, folder))


def sine_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a sine of unconstrained frequency to each window to measure drift and residual noise precisely."""
    return fit_sines(read_samples(spark, folder))


def harmonic_distortion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-second harmonic distortion and effective bits (ENOB) from stored codes; grading covers neither."""
    return harmonics.compute_harmonic_distortion(read_samples(spark, folder))
