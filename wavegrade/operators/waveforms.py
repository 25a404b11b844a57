"""Sample-level waveform operations: downsampling, spike detection, interpolation, filtering and nominal residuals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wavegrade.functions.clock import MILLISECOND, from_micros, duration_micros
from wavegrade.functions.numeric import floor_div, root_mean_square
from wavegrade.functions.waveform import SAMPLE_RATE_HZ, nominal_voltage
from wavegrade.operators.metrics import assign_windows, filter_finite_samples
from wavegrade.operators.points import (
    POINT_BLOCK_MICROS,
    STEP_MICROS,
    grid_phase,
    aggregate_points,
)
from wavegrade.operators.timelines import with_bounded_window_columns
from wavegrade.schemas import SERIES_KEY

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def downsample_m4(
    samples: DataFrame, bucket_size: timedelta = 250 * MILLISECOND
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum point per bucket (M4), preserving peaks for plotting.

    Timestamp ties go to the highest voltage; ties between extremes go to the earliest timestamp.
    """
    time = F.col("event_time")
    voltage = F.col("voltage")
    buckets = assign_windows(samples, bucket_size).groupBy(
        *SERIES_KEY, F.col("window_start").alias("bucket_start")
    )
    return buckets.agg(
        F.min_by(voltage, F.struct(time, -voltage)).alias("first_voltage"),
        F.max_by(voltage, F.struct(time, voltage)).alias("last_voltage"),
        F.min(voltage).alias("min_voltage"),
        F.min_by(time, F.struct(voltage, time)).alias("min_time"),
        F.max(voltage).alias("max_voltage"),
        F.min_by(time, F.struct(-voltage, time)).alias("max_time"),
    )


def detect_voltage_spikes(
    samples: DataFrame, min_jump: float = 0.5, radius: int = 2
) -> DataFrame:
    """Return points more than ``min_jump`` volts from their centred rolling median.

    The median covers the point and ``radius`` neighbours on each side. Points with a missing neighbour are skipped.
    """
    radius_micros = radius * STEP_MICROS

    def build_median_column(window: WindowSpec) -> dict[str, Column]:
        span_micros = F.lead("tick", radius).over(window) - F.lag("tick", radius).over(
            window
        )
        neighbours = [
            F.lead("voltage", offset).over(window)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        median = F.sort_array(F.array("voltage", *neighbours))[radius]
        return {"local_median": F.when(span_micros == 2 * radius_micros, median)}

    waveform = aggregate_points(
        filter_finite_samples(samples), voltage=F.max("voltage")
    ).withColumn("phase", grid_phase())
    with_median = with_bounded_window_columns(
        waveform,
        [*SERIES_KEY, "phase"],
        "tick",
        build_median_column,
        block_size=POINT_BLOCK_MICROS,
        before=radius_micros,
        after=radius_micros,
    )
    spikes = with_median.filter(
        F.abs(F.col("voltage") - F.col("local_median")) > min_jump
    )
    return spikes.select(*SERIES_KEY, "event_time", "voltage", "local_median")


def interpolate_short_gaps(
    samples: DataFrame, max_gap: timedelta = 6 * MILLISECOND
) -> DataFrame:
    """Return all waveform points, linearly interpolating missing ones between neighbours up to ``max_gap`` apart.

    Added points are flagged as ``interpolated``, and ``gap_length`` is the number of points added in their gap.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_tick": F.lag("tick").over(window),
            "from_voltage": F.lag("voltage").over(window),
        }

    waveform = aggregate_points(
        filter_finite_samples(samples), voltage=F.avg("voltage")
    ).drop("event_time")
    lagged = with_bounded_window_columns(
        waveform,
        SERIES_KEY,
        "tick",
        build_lag_columns,
        block_size=POINT_BLOCK_MICROS,
        before=duration_micros(max_gap),
    )
    tick = F.col("tick")
    from_tick = F.col("from_tick")
    output_tick = F.col("at")
    missing_ticks = F.sequence(
        (floor_div(from_tick, STEP_MICROS) + 1) * STEP_MICROS,
        tick - 1,
        F.lit(STEP_MICROS),
    )
    is_short_gap = (tick - from_tick).between(2 * STEP_MICROS, duration_micros(max_gap))
    interpolated_voltage = F.col("from_voltage") + (
        F.col("voltage") - F.col("from_voltage")
    ) * (output_tick - from_tick) / (tick - from_tick)
    is_interpolated = output_tick != tick
    return (
        lagged.withColumn(
            "ticks",
            F.when(is_short_gap, F.array_append(missing_ticks, tick)).otherwise(
                F.array(tick)
            ),
        )
        .withColumn("at", F.explode("ticks"))
        .select(
            *SERIES_KEY,
            from_micros(output_tick).alias("event_time"),
            F.when(is_interpolated, interpolated_voltage)
            .otherwise(F.col("voltage"))
            .alias("voltage"),
            F.when(is_interpolated, F.size("ticks") - 1)
            .otherwise(0)
            .alias("gap_length"),
            is_interpolated.alias("interpolated"),
        )
    )


def compute_moving_stats(
    samples: DataFrame, span: timedelta = 20 * MILLISECOND
) -> DataFrame:
    """Compute the moving mean and RMS at each point over the trailing ``span``, by default one 50 Hz period."""
    lookback_micros = duration_micros(span) - 1

    def build_moving_columns(window: WindowSpec) -> dict[str, Column]:
        count, total, sum_squares = (
            F.sum(name).over(window.rangeBetween(-lookback_micros, 0))
            for name in ("rows", "total", "squares")
        )
        return {
            "span_count": count,
            "moving_mean": total / count,
            "moving_rms": F.sqrt(sum_squares / count),
        }

    voltage = F.col("voltage")
    sums = aggregate_points(
        filter_finite_samples(samples),
        rows=F.count("*"),
        total=F.sum(voltage),
        squares=F.sum(voltage * voltage),
    )
    moving_stats = with_bounded_window_columns(
        sums,
        SERIES_KEY,
        "tick",
        build_moving_columns,
        block_size=POINT_BLOCK_MICROS,
        before=lookback_micros,
    )
    return moving_stats.select(
        *SERIES_KEY, "event_time", "span_count", "moving_mean", "moving_rms"
    )


def compute_nominal_residuals(samples: DataFrame) -> DataFrame:
    """Compute the RMS and maximum absolute voltage residual against the nominal waveform, per series and tag."""
    residual = F.col("voltage") - nominal_voltage(
        "signal_mode", F.col("sample_index") / SAMPLE_RATE_HZ
    )
    residuals = filter_finite_samples(samples).select(
        *SERIES_KEY, "signal_mode", residual.alias("residual")
    )
    return residuals.groupBy(*SERIES_KEY, "signal_mode").agg(
        F.count("*").alias("samples_count"),
        root_mean_square("residual").alias("rms_residual"),
        F.max(F.abs("residual")).alias("max_abs_residual"),
    )


def compute_voltage_quantiles(
    samples: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate each series' 1st, 50th and 99th voltage percentiles using mergeable, bounded-size sketches.

    Each result is an observed voltage from the series, with a relative rank error of at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "voltage", list(QUANTILES.values()), round(1 / rank_error)
    )
    per_series = (
        filter_finite_samples(samples)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("samples_count"), estimates.alias("at"))
    )
    return per_series.select(
        *SERIES_KEY,
        "samples_count",
        *(F.col("at")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
