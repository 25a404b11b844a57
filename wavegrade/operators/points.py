"""Aggregate samples into points, with one row per series and timestamp.

This is the first step of the waveform operators. The aggregation collapses duplicates before the shuffle and
leaves each series at most one row per timestamp, which bounds the size of the operators' time blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import MILLISECOND, MINUTE, duration_micros, to_micros
from wavegrade.schemas import SERIES_KEY

# The sampling interval, and the duration of the per-series block sorted within one task, in microseconds.
STEP_MICROS = duration_micros(MILLISECOND)
POINT_BLOCK_MICROS = duration_micros(5 * MINUTE)


def aggregate_points(samples: DataFrame, **aggs: Column) -> DataFrame:
    """Compute ``aggs`` per series and ``event_time``, and add the event time in microseconds as ``tick``."""
    aggregated = samples.groupBy(*SERIES_KEY, "event_time").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return aggregated.withColumn("tick", to_micros("event_time"))


def grid_phase() -> Column:
    """Return a point's offset from the millisecond grid. Points with equal phase are a whole number of steps apart."""
    return F.pmod("tick", F.lit(STEP_MICROS))
