"""Table exports for downstream consumers, some with a read-optimized layout. Exports never overwrite a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.functions.clock import MICROSECOND
from wavegrade.operators.timelines import with_bounded_window_columns
from wavegrade.schemas import SAMPLE_KEY, SAMPLES_SCHEMA, SERIES_KEY, columns
from wavegrade.settings import ALL_TIME, TimeRange
from wavegrade.sources import files
from wavegrade.sources.filing import ROWS_PER_FILE, PartitionSpec
from wavegrade.sources.store import EVENT_DATE_PARTITIONING

_DAILY_PARTITION_SPEC = PartitionSpec((EVENT_DATE_PARTITIONING,), SAMPLE_KEY)
_AUDIT_BLOCK_ROWS = 2**18


def export_rows(df: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a Parquet table without shuffling, and return the written table."""
    df.write.partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location).select(*df.columns)


def export_by_day(
    samples_df: DataFrame, location: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write samples partitioned by day, with each file holding one range of time, series and sample index.

    ``rows_per_file`` determines the number of files per day. Key ranges do not overlap between files, unless a key has
    more duplicates than fit in one file and must be split. Returns the samples as read by ``read_daily_export``.
    """
    spark = samples_df.sparkSession
    if files.exists(spark, location):
        raise FileExistsError(location)
    _DAILY_PARTITION_SPEC.write(
        _DAILY_PARTITION_SPEC.in_files(
            samples_df.select(*SAMPLES_SCHEMA.names), rows_per_file
        ),
        location,
    )
    return read_daily_export(spark, location)


def read_daily_export(
    spark: SparkSession, location: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Read a daily export's samples in ``time_range`` with their ``event_date``, pruning other partitions."""
    df = spark.read.schema(
        columns(SAMPLES_SCHEMA, _DAILY_PARTITION_SPEC.schema)
    ).parquet(location)
    event_date = F.col(EVENT_DATE_PARTITIONING.name)
    if time_range.start is not None:
        df = df.filter(event_date >= time_range.start.date())
    if time_range.end is not None:
        df = df.filter(event_date <= (time_range.end - MICROSECOND).date())
    return df.filter(time_range.contains("event_time"))


def audit_daily_export(export_df: DataFrame) -> DataFrame:
    """Return each day's row count, time span, ADC code sum and number of rows out of key order within their file."""
    sort_key = F.struct(*SAMPLE_KEY)
    row_positions_df = export_df.select(
        "event_date",
        *SAMPLE_KEY,
        "adc_value",
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    flagged_df = with_bounded_window_columns(
        row_positions_df,
        ["file"],
        "row",
        lambda file_window: {
            "out_of_order": sort_key < F.lag(sort_key).over(file_window)
        },
        block_size=_AUDIT_BLOCK_ROWS,
        before=1,
    )
    return flagged_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("adc_value").alias("code_sum"),
        F.count_if("out_of_order").alias("out_of_order_rows"),
    )


def export_by_series(samples_df: DataFrame, location: str) -> DataFrame:
    """Write samples so that each series is in a single file, sorted by time, and return the written table.

    Each file has one writer, so the largest series determines the runtime. Its rows stream through a sort that
    spills to disk, so they need not fit in memory. ``export_by_day`` does not have this bottleneck.
    """
    sorted_df = (
        samples_df.select(*SAMPLES_SCHEMA.names)
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY, "event_time")
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(location)
    return samples_df.sparkSession.read.schema(SAMPLES_SCHEMA).parquet(location)


def audit_series_export(export_df: DataFrame) -> DataFrame:
    """Return the row count, ADC code sum and file count for each exported series."""
    file_stats_df = export_df.groupBy(*SERIES_KEY, "_metadata.file_path").agg(
        F.count("*").alias("rows"), F.sum("adc_value").alias("codes")
    )
    return file_stats_df.groupBy(*SERIES_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("codes").alias("code_sum"),
        F.count("*").alias("file_count"),
    )
