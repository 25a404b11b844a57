"""Completeness and latency checks: missing samples, incomplete captures and delivery delays.

A capture is one burst of samples from a series. Its rows share a start time, computed as the event time minus
the sample index in milliseconds.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    MILLISECOND,
    MINUTE,
    to_calendar_date,
    duration_micros,
    micros_between,
)
from wavegrade.functions.numeric import floor_div
from wavegrade.functions.waveform import SAMPLES_PER_BATCH
from wavegrade.operators.joins import aggregate_after_skew_join
from wavegrade.operators.timelines import with_previous_row
from wavegrade.schemas import SERIES_KEY

CAPTURE_KEY = (*SERIES_KEY, "capture_start")

_WORD_BITS = 64
_WORDS_PER_BLOCK = 2**16
_DELAY_BUCKET_MS = 2**14


def capture_start() -> Column:
    """Return the start time of a sample's capture, or null if its index overflows the time arithmetic."""
    return F.try_subtract(
        "event_time", F.try_multiply(F.lit(MILLISECOND), "sample_index")
    )


def _shift_left(bits: Column | int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(bits).cast("long"), num_bits.cast("int"))


def _mask_bits_below(bits: Column, position: Column) -> Column:
    """Keep only the bits below ``position``, which may lie outside the 64-bit word."""
    masked = bits.bitwiseAND(F.bitwise_not(_shift_left(-1, position)))
    return F.when(position <= 0, 0).when(position >= _WORD_BITS, bits).otherwise(masked)


def _build_presence_bitmaps(samples: DataFrame) -> DataFrame:
    """Build a bitmap of each capture's sample indexes, as 64 ``bits`` per ``word``, with the row count in ``rows``.

    The bitmaps are aggregated map-side, so the shuffle carries up to 64 times fewer rows than a ``distinct``
    would, and duplicates add nothing to it.
    """
    index = F.col("sample_index")
    word = floor_div(index, _WORD_BITS).alias("word")
    return samples.groupBy(
        *SERIES_KEY, capture_start().alias("capture_start"), word
    ).agg(
        F.bit_or(_shift_left(1, F.pmod(index, F.lit(_WORD_BITS)))).alias("bits"),
        F.count("*").alias("rows"),
    )


def find_sample_gaps(samples: DataFrame) -> DataFrame:
    """Return the ranges of missing indexes below each capture's maximum index; trailing gaps are not detected."""
    bits = F.col("bits")
    position = F.col("place")
    word_start = F.col("word") * _WORD_BITS

    def index_after_highest_bit(bitmap: Column) -> Column:
        return word_start + F.length(F.bin(bitmap))

    bitmaps = _build_presence_bitmaps(samples.filter(F.col("sample_index") >= 0))
    with_last_index = bitmaps.select(
        *CAPTURE_KEY,
        "word",
        "bits",
        (index_after_highest_bit(bits) - F.lit(1)).alias("last_index"),
    )
    expected_index = F.coalesce(F.col("previous.last_index") + 1, F.lit(0))
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_start_positions = F.filter(
        F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
        lambda bit: F.bit_get(run_starts, bit) == 1,
    )
    lower_bits = _mask_bits_below(bits, position)
    return (
        with_previous_row(
            with_last_index,
            CAPTURE_KEY,
            "word",
            ["last_index"],
            block_size=_WORDS_PER_BLOCK,
        )
        .filter((run_starts != 1) | (word_start != expected_index))
        .withColumn("place", F.explode(run_start_positions))
        .select(
            *CAPTURE_KEY,
            F.when(lower_bits == 0, expected_index)
            .otherwise(index_after_highest_bit(lower_bits))
            .alias("first_missing"),
            (word_start + position - 1).alias("last_missing"),
        )
        .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1)
        .filter(F.col("missing_count") > 0)
    )


def compute_capture_completeness(samples: DataFrame, register: DataFrame) -> DataFrame:
    """Count expected samples, received samples and surplus (duplicate or out-of-range) rows per series and day.

    A series without a valid capture length in the register defaults to ``SAMPLES_PER_BATCH``.
    """
    capture_lengths = (
        register.filter(F.col("samples_per_batch") >= 1)
        .select(*SERIES_KEY, "samples_per_batch")
        .distinct()
    )
    expected_length = F.coalesce("samples_per_batch", F.lit(SAMPLES_PER_BATCH))
    in_range_bits = _mask_bits_below(
        F.col("bits"), expected_length - F.col("word") * _WORD_BITS
    )
    received_count = F.sum(
        F.when(F.col("word") >= 0, F.bit_count(in_range_bits)).otherwise(0)
    )
    capture_count = F.count_distinct("capture_start")
    bitmaps = _build_presence_bitmaps(samples).join(
        capture_lengths, list(SERIES_KEY), "left"
    )
    return aggregate_after_skew_join(
        bitmaps.withColumn("capture_date", to_calendar_date("capture_start")),
        [*SERIES_KEY, "capture_date"],
        capture_count.alias("capture_count"),
        (capture_count * F.max(expected_length)).alias("expected_count"),
        received_count.alias("received_count"),
        (F.sum("rows") - received_count).alias("surplus_count"),
    ).withColumn("completeness", F.try_divide("received_count", "expected_count"))


def compute_arrival_delays(
    delivery: DataFrame, late_after: timedelta = MINUTE
) -> DataFrame:
    """Compute the early and late row counts and the exact median, p95 and maximum delay per device.

    The percentiles use histogram-based selection to avoid a full sort. A coarse histogram locates the bucket
    holding each target rank, and only those buckets' per-millisecond counts are scanned in order.
    """
    delay_ms = floor_div(
        micros_between("event_time", "received_at"), duration_micros(MILLISECOND)
    )
    delays = (
        delivery.select("device_id", delay_ms.alias("delay"))
        .dropna()
        .withColumn("bucket", floor_div("delay", _DELAY_BUCKET_MS))
    )
    delay_counts = delays.groupBy("device_id", "bucket", "delay").count()
    histogram = delays.groupBy("device_id", "bucket").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.count_if(F.col("delay") > late_after // MILLISECOND).alias("late"),
        F.max("delay").alias("longest"),
    )
    device_window = Window.partitionBy("device_id")
    target_ranks = [
        F.struct(
            F.lit(percent).alias("percent"),
            floor_div(percent * F.col("row_count") + 99, 100).alias("rank"),
        )
        for percent in (50, 95)
    ]
    target_buckets = (
        histogram.withColumns(
            {
                "rows_before": F.sum("rows").over(device_window.orderBy("bucket"))
                - F.col("rows"),
                "row_count": F.sum("rows").over(device_window),
                "early_count": F.sum("early").over(device_window),
                "late_count": F.sum("late").over(device_window),
                "max_ms": F.max("longest").over(device_window),
            }
        )
        .select("*", F.inline(F.array(*target_ranks)))
        .withColumn("rank", F.col("rank") - F.col("rows_before"))
        .filter(F.col("rank").between(1, F.col("rows")))
    )
    bucket_window = Window.partitionBy("device_id", "bucket", "percent").orderBy(
        "delay"
    )
    has_reached_rank = F.sum("count").over(bucket_window) >= F.col("rank")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") & (F.col("percent") == percent), F.col("delay"))
        )

    return (
        delay_counts.join(target_buckets, ["device_id", "bucket"])
        .withColumn("reached", has_reached_rank)
        .groupBy("device_id", "row_count", "early_count", "late_count")
        .agg(
            percentile(50).alias("median_ms"),
            percentile(95).alias("p95_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )


def estimate_clock_skews(delivery: DataFrame) -> DataFrame:
    """Estimate how far each device's clock runs ahead of the receiver's, in whole milliseconds.

    A sample cannot arrive before it is taken, so a batch with an event time after its arrival gives a lower bound
    on the skew; a late batch gives no information. ``skew_ms`` is the maximum lead and ``median_ahead_ms`` the
    lower median over the batches that were ahead. Duplicate rows do not affect the result.
    """
    lead_ms = floor_div(
        micros_between("received_at", "event_time"), duration_micros(MILLISECOND)
    )
    batches = (
        delivery.dropna(subset=["device_id", "event_time"])
        .groupBy("device_id", "batch_id")
        .agg(F.max(lead_ms).alias("lead"), F.max("received_at").alias("received_at"))
    )
    is_ahead = F.col("lead") > 0
    # percentile_disc keeps a count per distinct lead, aggregated map-side, instead of collecting every batch.
    median_lead = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN lead > 0 THEN lead END)"
    )
    return batches.groupBy("device_id").agg(
        F.count("*").alias("batch_count"),
        F.count_if(is_ahead).alias("ahead_count"),
        F.greatest(F.max("lead"), F.lit(0)).alias("skew_ms"),
        median_lead.cast("long").alias("median_ahead_ms"),
        F.max(F.when(is_ahead, F.col("received_at"))).alias("last_ahead_at"),
    )
