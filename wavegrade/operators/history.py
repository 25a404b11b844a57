"""Time-series analysis of each series' graded windows."""

import math
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    DAY,
    SECOND,
    from_micros,
    duration_micros,
    to_micros,
)
from wavegrade.functions.grading import is_anomalous
from wavegrade.operators.anomalies import filter_anomalous_windows
from wavegrade.operators.ordering import with_global_row_number
from wavegrade.operators.timelines import (
    merge_spans_by_block,
    with_bounded_window_columns,
    with_previous_row,
)
from wavegrade.schemas import SERIES_KEY, WINDOW_KEY
from wavegrade.settings import DEFAULT_GRADING

# The time range of one series' windows that is sorted within a single task, in microseconds.
WINDOW_BLOCK_MICROS = duration_micros(DAY)


def with_previous_window(windows: DataFrame, *lag_cols: str) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the series' preceding window, regardless of any time gap."""
    windows_with_tick = windows.withColumn("tick", to_micros("window_start"))
    return with_previous_row(
        windows_with_tick, SERIES_KEY, "tick", lag_cols, block_size=WINDOW_BLOCK_MICROS
    ).drop("tick")


def with_trailing_window_columns(
    windows: DataFrame,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block_size: int,
) -> DataFrame:
    """Add window expressions over the series' previous ``lookback`` windows, regardless of time gaps.

    Rows get a global row number, ``position``, ordered by series and time, which is used to partition them into blocks.
    """
    numbered = with_global_row_number(windows, [*SERIES_KEY, "window_start"])
    return with_bounded_window_columns(
        numbered,
        SERIES_KEY,
        "position",
        build_columns,
        block_size=block_size,
        before=lookback,
    ).drop("position")


def find_anomaly_episodes(metrics: DataFrame, window: timedelta = SECOND) -> DataFrame:
    """Merge a series' consecutive windows with the same anomaly type into episodes."""
    tick = to_micros("window_start")
    spans = filter_anomalous_windows(metrics).select(
        *SERIES_KEY,
        F.col("quality_label").alias("anomaly_type"),
        tick.alias("first"),
        tick.alias("last"),
        F.lit(1).alias("window_count"),
        "samples_count",
        F.col("snr_db").alias("min_snr_db"),
    )
    aggregations = {"window_count": F.sum, "samples_count": F.sum, "min_snr_db": F.min}
    episodes = merge_spans_by_block(
        spans,
        [*SERIES_KEY, "anomaly_type"],
        duration_micros(window),
        aggregations,
        block_size=WINDOW_BLOCK_MICROS,
    )
    return episodes.select(
        *SERIES_KEY,
        from_micros("first").alias("episode_start"),
        from_micros(F.col("last") + duration_micros(window)).alias("episode_end"),
        "anomaly_type",
        *aggregations,
    )


def with_next_label(metrics: DataFrame, window: timedelta = SECOND) -> DataFrame:
    """Add ``next_label``, the label of the series' immediately following window, or null if there is a gap."""
    step_micros = duration_micros(window)

    def build_next_label(window_spec: WindowSpec) -> dict[str, Column]:
        is_consecutive = F.lead("tick").over(window_spec) == F.col("tick") + step_micros
        return {
            "next_label": F.when(
                is_consecutive, F.lead("quality_label").over(window_spec)
            )
        }

    metrics_with_tick = metrics.withColumn("tick", to_micros("window_start"))
    return with_bounded_window_columns(
        metrics_with_tick,
        SERIES_KEY,
        "tick",
        build_next_label,
        block_size=WINDOW_BLOCK_MICROS,
        after=step_micros,
    ).drop("tick")


def count_label_transitions(
    metrics: DataFrame, window: timedelta = SECOND
) -> DataFrame:
    """Count label transitions between consecutive windows per device, with each one's share of its ``from_label`` total."""
    transitions = with_next_label(
        metrics.select(*WINDOW_KEY, "quality_label"), window
    ).filter(F.col("next_label").isNotNull())
    counts = transitions.groupBy(
        "device_id",
        F.col("quality_label").alias("from_label"),
        F.col("next_label").alias("to_label"),
    ).agg(F.count("*").alias("transition_count"))
    from_label_total = F.sum("transition_count").over(
        Window.partitionBy("device_id", "from_label")
    )
    return counts.withColumn("share", F.col("transition_count") / from_label_total)


def get_latest_status(metrics: DataFrame) -> DataFrame:
    """Return each series' latest window, the time its current label began, and its last normal window."""
    windows = with_previous_window(
        metrics.select(*WINDOW_KEY, "snr_db", "quality_label"), "quality_label"
    )
    label_changed = ~F.col("quality_label").eqNullSafe(F.col("previous.quality_label"))
    status = windows.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("window_start", "snr_db", "quality_label")).alias("latest"),
        F.max(F.when(label_changed, F.col("window_start"))).alias("label_since"),
        F.max(F.when(~is_anomalous(), F.col("window_start"))).alias("last_normal"),
    )
    return status.select(*SERIES_KEY, "latest.*", "label_since", "last_normal")


def detect_noise_jumps(
    metrics: DataFrame, lookback: int = 20, min_history: int = 5, factor: float = 1.5
) -> DataFrame:
    """Return windows whose noise exceeds ``factor`` times the median of the series' previous ``lookback`` windows."""

    def collect_previous_levels(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": F.sort_array(
                F.collect_list("noise_level").over(
                    window_spec.rowsBetween(-lookback, -1)
                )
            )
        }

    noise_levels = metrics.select(*WINDOW_KEY, "noise_level")
    windows = with_trailing_window_columns(
        noise_levels, lookback, collect_previous_levels, block_size=1000 * lookback
    )
    history_size = F.size("earlier")
    middle_values = [
        F.get("earlier", F.shiftright(index, 1))
        for index in (history_size - 1, history_size)
    ]
    noise = F.col("noise_level")
    baseline = F.col("baseline")
    return (
        windows.filter(history_size >= min_history)
        .select(*noise_levels.columns, (sum(middle_values) / 2).alias("baseline"))
        .filter((baseline > 0) & (noise > factor * baseline))
        .withColumn("ratio", noise / baseline)
    )


def compute_smoothed_snr(
    metrics: DataFrame,
    weight: float = 0.2,
    min_snr_db: float = DEFAULT_GRADING.min_snr_db,
) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of the SNR and flag windows that are ``below_limit``.

    The recurrence is unrolled into a running sum in which each window is scaled by a power of the decay. After
    ``lookback`` windows a value's weight is below 2^-64, too small to affect a double, so each block needs only
    that many preceding windows. Blocks are short enough that the powers do not underflow or overflow.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    lookback = math.ceil(-64 / math.log2(decay))

    def build_ewma(window_spec: WindowSpec) -> dict[str, Column]:
        row_index = F.row_number().over(window_spec) - 1
        scale = F.pow(F.lit(decay), row_index)
        contribution = (
            F.when(row_index == 0, 1.0).otherwise(weight) * F.col("snr_db") / scale
        )
        return {"smoothed_db": scale * F.sum(contribution).over(window_spec)}

    windows = with_trailing_window_columns(
        metrics.select(*WINDOW_KEY, "snr_db"),
        lookback,
        build_ewma,
        block_size=8 * lookback,
    )
    return windows.withColumn("below_limit", F.col("smoothed_db") < min_snr_db)


def find_alert_transitions(
    windows: DataFrame, min_snr_db: float = DEFAULT_GRADING.min_snr_db
) -> DataFrame:
    """Return the windows at which a series' low-SNR alert changes to ``firing`` or ``resolved``."""
    flagged = windows.select(
        *WINDOW_KEY, "snr_db", (F.col("snr_db") < min_snr_db).alias("is_low")
    )
    was_low = F.coalesce(F.col("previous.is_low"), F.lit(False))
    state = F.when(F.col("is_low"), "firing").otherwise("resolved")
    transitions = with_previous_window(flagged, "is_low").filter(
        F.col("is_low") != was_low
    )
    return transitions.select(*WINDOW_KEY, state.alias("state"), "snr_db")
