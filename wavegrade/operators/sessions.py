"""Sessionization: group each device's samples into recording sessions separated by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    SECOND,
    from_micros,
    duration_micros,
    period_start,
    to_micros,
)
from wavegrade.functions.grading import is_clipped_sample
from wavegrade.operators.timelines import merge_spans_by_block, merge_spans
from wavegrade.schemas import BIGINT, STRING, TIMESTAMP, columns
from wavegrade.settings import DEFAULT_GRADING, Grading

SESSION_SCHEMA = columns(
    device_id=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    samples_count=BIGINT,
    clipping_count=BIGINT,
)
MAX_SESSION_GAP = 5 * SECOND

_SESSION_AGGS = {"samples_count": F.sum, "clipping_count": F.sum}
_CELLS_PER_BLOCK = 2**14


def sessionize_samples(
    samples: DataFrame,
    max_gap: timedelta = MAX_SESSION_GAP,
    grading: Grading = DEFAULT_GRADING,
) -> DataFrame:
    """Return one row per device session, across all channels. A gap of exactly ``max_gap`` does not end a session.

    Samples are pre-aggregated into time buckets (cells) of length ``max_gap``, since a bucket cannot span two sessions.
    """
    buckets = samples.groupBy("device_id", period_start("event_time", max_gap)).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("samples_count"),
        F.count_if(is_clipped_sample(grading)).alias("clipping_count"),
    )
    max_gap_micros = duration_micros(max_gap)
    merged_spans = merge_spans_by_block(
        _sessions_to_spans(buckets),
        ["device_id"],
        max_gap_micros,
        _SESSION_AGGS,
        block_size=max_gap_micros * _CELLS_PER_BLOCK,
    )
    return _spans_to_sessions(merged_spans)


def merge_sessions(
    sessions: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Merge sessions computed from separate batches of samples, as if the batches had been sessionized together."""
    return _spans_to_sessions(
        merge_spans(
            _sessions_to_spans(sessions),
            ["device_id"],
            duration_micros(max_gap),
            _SESSION_AGGS,
        )
    )


def _sessions_to_spans(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "device_id",
        to_micros("first_time").alias("first"),
        to_micros("last_time").alias("last"),
        *_SESSION_AGGS
    )


def _spans_to_sessions(spans: DataFrame) -> DataFrame:
    return spans.select(
        "device_id",
        from_micros("first").alias("first_time"),
        from_micros("last").alias("last_time"),
        *_SESSION_AGGS
    )
