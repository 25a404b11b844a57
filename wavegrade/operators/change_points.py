"""Change point detection on a channel's noise level.

Each series is split into the segments that minimise total cost, where a segment's cost is a fixed penalty
plus its sum of squared deviations. The search is exact: optimal partitioning with functional pruning (Maidstone,
Hocking, Rigaill and Fearnhead, "On optimal multiple changepoint algorithms for large data", 2017).

The algorithm scans windows in time order and retains only the candidate segment starts that can still be
optimal. This state is small, so long histories are processed in chunks, with the state (``memory``) passed
from one chunk to the next. All series are processed together, one Spark job per chunk; most need only one.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wavegrade.functions.clock import from_micros, to_micros
from wavegrade.functions.numeric import floor_div
from wavegrade.operators.arrays import flatten, map_arrays
from wavegrade.operators.history import WINDOW_BLOCK_MICROS
from wavegrade.schemas import BIGINT, DOUBLE, SERIES_KEY, STRING, columns
from wavegrade.session import materialize, new_temp_path

_SEGMENT_SCHEMA = columns(
    first=BIGINT, last=BIGINT, window_count=BIGINT, mean_noise_level=DOUBLE
)
_CHUNK_RESULT_SCHEMA = columns(segments=ArrayType(_SEGMENT_SCHEMA), memory=STRING)


def detect_noise_segments(
    metrics: DataFrame, penalty: float = 0.05, chunk_size: int = 200_000
) -> DataFrame:
    """Return one row per stable-noise segment of each series, with its first and last window, count and mean level.

    Chunks consist of whole days and hold roughly ``chunk_size`` windows. A window with a non-finite noise level,
    for example when an extreme voltage overflows the variance, forms its own segment.
    """
    noise_levels = metrics.select(
        *SERIES_KEY, to_micros("window_start").alias("tick"), "noise_level"
    )
    daily_windows = materialize(
        noise_levels.groupBy(
            *SERIES_KEY, floor_div("tick", WINDOW_BLOCK_MICROS).alias("day")
        ).agg(
            F.collect_list(F.struct("tick", "noise_level")).alias("windows"),
            F.count("*").alias("size"),
        )
    )
    series_spec = Window.partitionBy(*SERIES_KEY)
    preceding_count = F.sum("size").over(series_spec.orderBy("day")) - F.col("size")
    chunk_assignments = (
        daily_windows.select(
            *SERIES_KEY, "day", floor_div(preceding_count, chunk_size).alias("share")
        )
        .withColumn("chunk", F.dense_rank().over(series_spec.orderBy("share")) - 1)
        .withColumn("is_last", F.col("share") == F.max("share").over(series_spec))
    )
    chunks = (
        daily_windows.join(chunk_assignments, [*SERIES_KEY, "day"])
        .groupBy(*SERIES_KEY, "chunk", "is_last")
        .agg(F.sort_array(F.flatten(F.collect_list("windows"))).alias("windows"))
    )
    # Partition by chunk index so that each job reads only its own partition.
    temp_path = new_temp_path(metrics.sparkSession, "noise-chunks")
    chunks.write.partitionBy("chunk").parquet(temp_path)
    chunks = metrics.sparkSession.read.schema(chunks.schema).parquet(temp_path)
    last_chunk = chunks.agg(F.max("chunk")).first()[0] or 0
    kernel = partial(_process_chunks, penalty=penalty)
    results = []
    for chunk_index in range(last_chunk + 1):
        chunk_df = chunks.filter(F.col("chunk") == chunk_index)
        if results:
            chunk_df = chunk_df.join(
                results[-1]
                .filter(F.col("memory").isNotNull())
                .select(*SERIES_KEY, "memory"),
                list(SERIES_KEY),
            )
        else:
            chunk_df = chunk_df.withColumn("memory", F.lit(None).cast(STRING))
        chunk_result = map_arrays(
            chunk_df, kernel, ["windows", "is_last", "memory"], _CHUNK_RESULT_SCHEMA
        )
        results.append(
            chunk_result if chunk_index == last_chunk else materialize(chunk_result)
        )
    return (
        reduce(DataFrame.unionByName, results)
        .select(*SERIES_KEY, F.inline("segments"))
        .select(
            *SERIES_KEY,
            from_micros("first").alias("first_window"),
            from_micros("last").alias("last_window"),
            "window_count",
            "mean_noise_level",
        )
    )


@dataclass(slots=True, eq=False)
class _StartCandidate:
    """A candidate start for the current segment. ``closed`` is a linked list of prior segments: (latest, rest)."""

    first: int
    closed: tuple | None
    cost: float
    last: int = 0
    count: int = 0
    mean: float = 0.0

    def extend(self, tick: int, level: float) -> None:
        delta = level - self.mean
        self.last, self.count = tick, self.count + 1
        self.mean += delta / self.count
        self.cost += delta * (level - self.mean)

    def ended(self) -> tuple:
        return (self.first, self.last, self.count, self.mean), self.closed


# The upper bound of an interval of segment means, and the optimal candidate on that interval.
_CandidateInterval = tuple[float, _StartCandidate]


def _update_candidates(
    intervals: list[_CandidateInterval], tick: int, level: float, penalty: float
) -> list[_CandidateInterval]:
    """Update the candidates with one window. ``intervals`` maps each range of segment means to its best candidate.

    A candidate retains only the means at which it costs less than a new change point, and is pruned if none remain.
    """
    best = min(
        (candidate for _, candidate in intervals),
        key=lambda candidate: candidate.cost,
        default=None,
    )
    new_candidate = (
        _StartCandidate(tick, best.ended(), best.cost + penalty)
        if best
        else _StartCandidate(tick, None, penalty)
    )
    if not math.isfinite(level):
        return [(math.inf, replace(new_candidate, last=tick, count=1, mean=level))]
    updated, lower = [], -math.inf
    for upper, candidate in intervals:
        radius = math.sqrt(
            max(new_candidate.cost - candidate.cost, 0.0) / candidate.count
        )
        low = max(lower, candidate.mean - radius)
        high = min(upper, candidate.mean + radius)
        if low < high and math.isfinite(candidate.mean):
            if low > (updated[-1][0] if updated else -math.inf):
                updated.append((low, new_candidate))
            updated.append((high, candidate))
        lower = upper
    updated.append((math.inf, new_candidate))
    for candidate in dict.fromkeys(candidate for _, candidate in updated):
        candidate.extend(tick, level)
    return updated


def _unwind_segments(node: tuple | None) -> list[tuple]:
    segments = []
    while node:
        segment, node = node
        segments.append(tuple(segment))
    return segments[::-1]


def _process_chunk(
    windows: Iterable[tuple[int, float]],
    is_last: bool,
    memory: str | None,
    penalty: float,
) -> tuple[list[tuple], str | None]:
    """Process one chunk. Return the segments common to all remaining candidates and the state for the next chunk."""
    intervals = []
    for upper, pending_segments, first, *running_stats in json.loads(memory or "[]"):
        closed = reduce(lambda acc, segment: (segment, acc), pending_segments, None)
        intervals.append((upper, _StartCandidate(first, closed, *running_stats)))
    for tick, level in windows:
        intervals = _update_candidates(intervals, tick, level, penalty)
    best = min(
        (candidate for _, candidate in intervals), key=lambda candidate: candidate.cost
    )
    if is_last:
        return _unwind_segments(best.ended()), None
    histories = [_unwind_segments(candidate.closed) for _, candidate in intervals]
    common_prefix_len = sum(len(set(versions)) == 1 for versions in zip(*histories))
    next_state = [
        (
            upper,
            history[common_prefix_len:],
            candidate.first,
            candidate.cost - best.cost,
            candidate.last,
            candidate.count,
            candidate.mean,
        )
        for (upper, candidate), history in zip(intervals, histories)
    ]
    return histories[0][:common_prefix_len], json.dumps(next_state)


def _process_chunks(
    windows: pa.ListArray, is_last: pa.Array, memory: pa.Array, penalty: float
) -> list[tuple]:
    sizes, *fields = flatten(windows, "tick", "noise_level")
    ticks, levels = (np.split(values, np.cumsum(sizes)[:-1]) for values in fields)
    chunks = (
        zip(chunk_ticks.tolist(), chunk_levels.tolist())
        for chunk_ticks, chunk_levels in zip(ticks, levels)
    )
    return list(
        zip(
            *map(
                partial(_process_chunk, penalty=penalty),
                chunks,
                is_last.to_pylist(),
                memory.to_pylist(),
            )
        )
    )
