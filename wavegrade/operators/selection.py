"""Row selection: latest samples, deduplication, latest versions of corrected rows, and stratified sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    DAY,
    SECOND,
    to_calendar_date,
    from_micros,
    duration_micros,
    period_start,
    to_micros,
)
from wavegrade.functions.draws import uniform
from wavegrade.functions.numeric import floor_to, is_finite
from wavegrade.operators.ordering import select_top_n, select_top_n_per_group
from wavegrade.schemas import (
    DELIVERY_SCHEMA,
    SAMPLE_KEY,
    SAMPLES_SCHEMA,
    SERIES_KEY,
    WINDOW_KEY,
)
from wavegrade.session import materialize

# One batch from the standard test rig: 6 channels with 1,000 samples each.
LATEST_BATCH_ROWS = 6000


def _newest_first_order(*excluded_cols: str) -> list[Column]:
    """Order by descending event time, breaking ties on the remaining columns so that limits are deterministic."""
    return [
        F.desc("event_time"),
        *(
            F.asc(name)
            for name in SAMPLES_SCHEMA.names
            if name not in ("event_time", *excluded_cols)
        ),
    ]


def _find_period_at_rank(
    period_counts: DataFrame, rank: int
) -> tuple[int | None, int, int]:
    """Find the period containing the row at ``rank``, given (start, row count) rows sorted newest first.

    Returns the period's start, the row's rank within the period, and the period's row count.
    """
    for start, row_count in period_counts.collect():
        if row_count >= rank:
            return start, rank, row_count
        rank -= row_count
    return None, rank, 0


def _find_cutoff_second(samples: DataFrame, limit: int) -> tuple[int | None, int, int]:
    """Apply ``_find_period_at_rank`` to the per-second counts of ``samples``, scanning the event times once.

    At most one day's worth of counts is collected. If ``limit`` rows could span more, the cutoff day is found first.
    """
    second_counts = samples.groupBy(
        period_start("event_time", SECOND).alias("second")
    ).count()
    second_counts = second_counts.select(to_micros("second").alias("start"), "count")
    seconds_per_day = DAY // SECOND
    if limit > seconds_per_day:
        second_counts = materialize(second_counts)
        day = floor_to("start", duration_micros(DAY))
        cutoff_day, limit, _ = _find_period_at_rank(
            second_counts.groupBy(day.alias("day")).sum("count").orderBy(F.desc("day")),
            limit,
        )
        second_counts = second_counts.filter(day.eqNullSafe(cutoff_day))
    return _find_period_at_rank(
        second_counts.orderBy(F.desc("start")).limit(min(limit + 1, seconds_per_day)),
        limit,
    )


def get_latest_samples(samples: DataFrame, limit: int = LATEST_BATCH_ROWS) -> DataFrame:
    """Return up to ``limit`` of the latest rows in the table, in no particular order.

    A plain top-k would move them all into one task. Instead, per-second counts locate the cutoff second. Newer rows
    are filtered without a shuffle, and only rows within the cutoff second are ranked. Rows with a null event time
    are treated as the oldest.
    """
    if limit < 0:
        raise ValueError(f"cannot select {limit} rows")
    event_time, (cutoff_micros, remaining_limit, cutoff_row_count) = F.col(
        "event_time"
    ), _find_cutoff_second(samples, limit)
    if cutoff_micros is None:
        is_newer = event_time.isNotNull()
        is_at_cutoff = event_time.isNull()
        cutoff_row_count = samples.filter(event_time.isNull()).count()
    else:
        cutoff_start, cutoff_end = (
            from_micros(F.lit(micros))
            for micros in (cutoff_micros, cutoff_micros + duration_micros(SECOND))
        )
        is_newer = event_time >= cutoff_end
        is_at_cutoff = (event_time >= cutoff_start) & (event_time < cutoff_end)
    if remaining_limit >= cutoff_row_count:
        return samples.filter(is_newer | is_at_cutoff)
    return samples.filter(is_newer).unionByName(
        select_top_n(
            samples.filter(is_at_cutoff),
            _newest_first_order(),
            remaining_limit,
            cutoff_row_count,
        )
    )


def get_latest_per_series(samples: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the latest ``limit`` rows of each series, with a ``position`` column that is 1 for the newest."""
    return select_top_n_per_group(
        samples, SERIES_KEY, _newest_first_order(*SERIES_KEY), limit
    )


def deduplicate(samples: DataFrame) -> DataFrame:
    """Keep one row per sample key, adding its number of ``copies`` and whether they were ``conflicting``.

    Rows with a finite voltage are preferred, then those with the smallest values. Using an aggregation rather than
    a window function collapses any number of duplicates of a sample to one row per task before the shuffle.
    """
    value_cols = (
        "voltage",
        "adc_value",
        "adc_resolution",
        "reference_voltage",
        "signal_mode",
    )
    sort_key = F.struct((~is_finite("voltage")).alias("unusable"), *value_cols)
    deduplicated = samples.groupBy(*SAMPLE_KEY).agg(
        F.min(sort_key).alias("kept"),
        F.count("*").alias("copies"),
        (F.min(sort_key) != F.max(sort_key)).alias("conflicting"),
    )
    return deduplicated.select(*SAMPLE_KEY, "kept.*", "copies", "conflicting").select(
        *SAMPLES_SCHEMA.names, "copies", "conflicting"
    )


def get_latest_versions(delivery: DataFrame) -> DataFrame:
    """Return the most recently received row per sample key, breaking ties by highest batch ID, then largest values."""
    version = F.struct(
        "received_at",
        "batch_id",
        "voltage",
        "adc_value",
        "adc_resolution",
        "reference_voltage",
        "signal_mode",
    )
    latest_versions = delivery.groupBy(*SAMPLE_KEY).agg(F.max(version).alias("version"))
    return latest_versions.select(*SAMPLE_KEY, "version.*").select(
        *DELIVERY_SCHEMA.names
    )


def stratified_sample(
    metrics: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``per_stratum`` windows for each day and quality label, and add ``stratum_size``.

    Sampling uses a hash of the window key, so it is deterministic for a given ``seed``. ``metrics`` is read twice.
    """
    stratum_key = ["window_date", "quality_label"]
    with_date = metrics.withColumn("window_date", to_calendar_date("window_start"))
    stratum_sizes = with_date.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    with_random_key = with_date.withColumn(
        "draw", uniform(seed, "inspection", *WINDOW_KEY)
    )
    sampled = select_top_n_per_group(
        with_random_key, stratum_key, ["draw", *WINDOW_KEY], per_stratum
    )
    return sampled.join(stratum_sizes, stratum_key).select(
        *metrics.columns, "stratum_size"
    )
