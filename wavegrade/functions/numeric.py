"""Numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str | float) -> Column:
    """Convert ``value`` to a column, treating a string as a column name and any other scalar as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite, or null if it is null. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_default(value: Column | str, default: float) -> Column:
    """Return ``value`` if it is finite, otherwise ``default``."""
    return F.when(is_finite(value), as_column(value)).otherwise(default)


def clamp(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to a range. Spark's ``greatest`` skips nulls, so null becomes ``lower``."""
    return F.least(F.greatest(as_column(value), F.lit(lower)), F.lit(upper))


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer ``value`` down to a multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer ``value`` up to a multiple of ``step``."""
    return -floor_to(-as_column(value), step)


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without an intermediate cast to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def root_mean_square(value: Column | str) -> Column:
    """Aggregate: return the root mean square, including the DC offset."""
    value = as_column(value)
    return F.sqrt(F.avg(value * value))


def has_distinct_values(value: Column | str, min_count: int) -> Column:
    """Aggregate: return whether the group has at least ``min_count`` distinct values, without shuffling them.

    A theta sketch retains every 64-bit hash until it is full and never estimates less than its capacity
    afterwards, so a sketch sized for ``min_count`` values gives an exact answer in a few hundred bytes.
    """
    log_capacity = max(4, min_count.bit_length())
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, log_capacity)) >= min_count
