"""Column expressions that model an ideal analog-to-digital converter (ADC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavegrade.functions.numeric import as_column, clamp, is_finite

# Resolution and full-scale voltage of the fleet's standard ADC.
DEFAULT_BITS = 12
DEFAULT_FULL_SCALE = 3.3

MAX_BITS = 16


def max_adc_code(bits: Column | str | int) -> Column:
    """Return the maximum ADC code for a resolution, as a double to avoid overflow for any stored resolution."""
    return F.pow(F.lit(2.0), as_column(bits)) - 1


def is_valid_converter(
    bits: Column | str | int, full_scale: Column | str | float
) -> Column:
    """Return whether ``bits`` is between 1 and ``MAX_BITS`` and ``full_scale`` is finite and positive."""
    full_scale = as_column(full_scale)
    return (
        as_column(bits).between(1, MAX_BITS) & is_finite(full_scale) & (full_scale > 0)
    )


def quantize(
    voltage: Column | str,
    bits: Column | str | int = DEFAULT_BITS,
    full_scale: Column | str | float = DEFAULT_FULL_SCALE,
) -> Column:
    """Convert ``voltage`` to an ADC code by clamping it to the rails, scaling it and rounding half to even.

    Return null if the voltage is not finite or the converter parameters are invalid.
    """
    voltage = as_column(voltage)
    full_scale = as_column(full_scale)
    normalized_voltage = clamp(voltage, 0.0, full_scale) / full_scale
    code = F.rint(normalized_voltage * max_adc_code(bits)).cast("int")
    return F.when(is_finite(voltage) & is_valid_converter(bits, full_scale), code)


def is_clipped(code: Column | str, max_code: Column | int) -> Column:
    """Return whether ``code`` is at or beyond either rail (0 or ``max_code``)."""
    code = as_column(code)
    return (code <= 0) | (code >= max_code)
