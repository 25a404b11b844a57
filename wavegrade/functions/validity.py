"""Null and range checks for the columns of the sample table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavegrade.functions.numeric import is_finite
from wavegrade.schemas import SAMPLES_SCHEMA

# The integer columns are unsigned 64-, 8- and 16-bit values; the first is capped by Spark's signed bigint.
INTEGER_RANGES = {
    "sample_index": (0, 2**63 - 1),
    "adc_resolution": (0, 255),
    "adc_value": (0, 65535),
}
VOLTAGE_COLUMNS = ("reference_voltage", "voltage")


def in_range(name: str) -> Column:
    """Return whether a sample column is within its valid range. Does not check for nulls."""
    if name in INTEGER_RANGES:
        return F.col(name).between(*INTEGER_RANGES[name])
    return is_finite(name) if name in VOLTAGE_COLUMNS else F.lit(True)


def is_storable(name: str) -> Column:
    """Return whether a sample column is non-null and in range. The result is never null."""
    return F.col(name).isNotNull() & in_range(name)


def is_valid_sample() -> Column:
    """Return whether all nine sample columns are valid. The result is never null."""
    return reduce(and_, map(is_storable, SAMPLES_SCHEMA.names))


def failed_columns() -> Column:
    """Return the comma-separated names of the invalid sample columns, in schema order."""
    return F.concat_ws(
        ",", *(F.when(~is_storable(name), name) for name in SAMPLES_SCHEMA.names)
    )
