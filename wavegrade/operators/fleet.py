"""Device-level and site-level reports.

The channel register grows with the fleet, so it never gets a broadcast hint. Where possible, rows are
aggregated per series before being joined to it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import (
    HOUR,
    SECOND,
    to_calendar_date,
    from_micros,
    duration_micros,
    micros_between,
    to_micros,
)
from wavegrade.functions.grading import (
    LABELS,
    is_clipped_sample,
    is_anomalous,
    label_counts,
)
from wavegrade.operators.anomalies import filter_anomalous_windows
from wavegrade.operators.history import WINDOW_BLOCK_MICROS
from wavegrade.operators.ordering import select_top_n_per_group
from wavegrade.operators.timelines import merge_spans_by_block, asof_join_max
from wavegrade.schemas import SERIES_KEY
from wavegrade.session import materialize

# 2^15 buckets give a standard error of 0.6%, at 16 KB per sketch.
_SKETCH_LG_CONFIG_K = 15


def get_series_sites(register: DataFrame) -> DataFrame:
    """Return the distinct series-to-site mappings; the register export contains duplicate rows."""
    return register.select(*SERIES_KEY, "site").distinct()


def channel_coverage(
    samples: DataFrame, register: DataFrame, stale_after: timedelta = 48 * HOUR
) -> DataFrame:
    """Classify each registered or observed series as ``unlisted``, ``silent``, ``stale`` or ``reporting``."""
    observed = materialize(
        samples.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("rows"), F.max("event_time").alias("last_seen")
        )
    )
    max_event_time = observed.agg(F.max("last_seen").alias("newest")).scalar()
    registered = get_series_sites(register).withColumn("is_listed", F.lit(True))
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("rows").isNull(), "silent")
        .when(
            micros_between("last_seen", max_event_time) > duration_micros(stale_after),
            "stale",
        )
        .otherwise("reporting")
    )
    return registered.join(observed, list(SERIES_KEY), "full").select(
        *SERIES_KEY,
        "site",
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        "last_seen",
        status.alias("status"),
    )


def compute_site_rollup(metrics: DataFrame, register: DataFrame) -> DataFrame:
    """Roll up window counts by label and the share of normal windows at ``device``, ``site`` and ``fleet`` level."""
    count_cols = ["window_count", *(f"{label}_windows" for label in LABELS)]
    per_series = metrics.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("window_count"), *label_counts()
    )
    level = (
        F.when(F.grouping("site") == 1, "fleet")
        .when(F.grouping("device_id") == 1, "site")
        .otherwise("device")
    )
    # Spark's rollup emits no grand total for empty input, so add a row of zeros to guarantee the fleet row.
    zero_row = metrics.sparkSession.range(1).select(
        *(F.col("id").alias(name) for name in count_cols)
    )
    return (
        per_series.join(get_series_sites(register), list(SERIES_KEY), "left")
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup("site", "device_id")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in count_cols))
        .filter((F.col("window_count") > 0) | (F.col("level") == "fleet"))
        .select("level", "site", "device_id", *count_cols)
        .withColumn("normal_share", F.try_divide("normal_windows", "window_count"))
    )


def rank_worst_channels(
    metrics: DataFrame, register: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` series per site by anomalous window count. Series without a site are ranked together."""
    per_series = metrics.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("window_count"),
        F.count_if(is_anomalous()).alias("anomaly_count"),
    )
    series_with_site = per_series.filter(F.col("anomaly_count") > 0).join(
        get_series_sites(register), list(SERIES_KEY), "left"
    )
    ranked = select_top_n_per_group(
        series_with_site,
        ["site"],
        [F.desc("anomaly_count"), "window_count", *SERIES_KEY],
        limit,
    )
    return ranked.select(
        "site", "position", *SERIES_KEY, "window_count", "anomaly_count"
    )


def detect_site_incidents(
    metrics: DataFrame,
    register: DataFrame,
    max_gap: timedelta = 5 * SECOND,
    min_devices: int = 2,
    window: timedelta = SECOND,
) -> DataFrame:
    """Group a site's anomalies, at most ``max_gap`` apart, into incidents affecting at least ``min_devices`` devices.

    To avoid a self-join on windows, each site's distinct anomalous seconds are sessionised, and an as-of join
    then assigns each window to the most recently started session at its site.
    """
    sites = get_series_sites(register).filter(F.col("site").isNotNull())
    windows_with_site = filter_anomalous_windows(metrics).join(sites, list(SERIES_KEY))
    anomalies = materialize(
        windows_with_site.select(
            "site", *SERIES_KEY, to_micros("window_start").alias("tick")
        )
    )
    anomalous_seconds = (
        anomalies.select("site", F.col("tick").alias("first"))
        .distinct()
        .withColumn("last", F.col("first"))
    )
    sessions = merge_spans_by_block(
        anomalous_seconds,
        ["site"],
        duration_micros(max_gap),
        {},
        block_size=WINDOW_BLOCK_MICROS,
    )
    session_starts = sessions.select(
        "site", F.col("first").alias("tick"), F.col("first").alias("begun")
    )
    session_windows = asof_join_max(
        anomalies,
        session_starts,
        ["site"],
        "tick",
        "begun",
        block_size=duration_micros(HOUR),
    )
    per_series = session_windows.groupBy("site", "begun", *SERIES_KEY).agg(
        F.max("tick").alias("tick"), F.count("*").alias("windows")
    )
    incidents = per_series.groupBy(
        "site", from_micros("begun").alias("incident_start")
    ).agg(
        from_micros(F.max("tick") + duration_micros(window)).alias("incident_end"),
        F.sum("windows").alias("window_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.count("*").alias("series_count"),
    )
    return incidents.filter(F.col("device_count") >= min_devices)


def estimate_active_series(samples: DataFrame, trailing_days: int = 3) -> DataFrame:
    """Estimate daily distinct counts of active series, clipping series and series active in the last ``trailing_days``.

    Each task shuffles one HyperLogLog sketch per day and metric, regardless of fleet size. The trailing count
    comes from the union of the daily sketches, so the samples are scanned only once.
    """
    series_hash = F.xxhash64(*SERIES_KEY)
    clipped_series_hash = F.when(is_clipped_sample(), series_hash)
    daily = samples.groupBy(to_calendar_date("event_time").alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(series_hash, _SKETCH_LG_CONFIG_K).alias("active"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(clipped_series_hash, _SKETCH_LG_CONFIG_K)
        ).alias("clipping"),
    )
    report_date = F.explode(
        F.sequence("day", F.date_add("day", trailing_days - 1))
    ).alias("event_date")

    def same_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("event_date"), value))

    return (
        daily.select("*", report_date)
        .groupBy("event_date")
        .agg(
            same_day_value(F.col("rows")).alias("row_count"),
            same_day_value(F.hll_sketch_estimate("active")).alias("active_series"),
            same_day_value(F.col("clipping")).alias("clipping_series"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias(
                f"active_series_{trailing_days}d"
            ),
        )
        .filter(F.col("row_count").isNotNull())
    )
