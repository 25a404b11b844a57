"""Data quality checks that fail a run before insufficient data can overwrite valid results."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.errors import EmptyInputError, TooFewRowsError
from wavegrade.operators.metrics import filter_finite_samples

log = logging.getLogger(__name__)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count`` (0 if empty), without reading any columns."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def build_row_count_report(
    tables: Mapping[str, DataFrame], minimums: Sequence[int] = (1,)
) -> DataFrame:
    """Check each table's row count against each of the ``minimums``, reporting both passed and failed checks."""
    min_rows = F.explode(F.lit(list(minimums)).cast("array<bigint>")).alias("min_rows")
    checks = row_counts(tables).select("table_name", min_rows, "row_count")
    return checks.withColumn("passed", F.col("row_count") >= F.col("min_rows"))


def require_min_rows(table_name: str, df: DataFrame, min_rows: int = 1) -> int:
    """Return the row count of ``df``, raising ``TooFewRowsError`` if it is below ``min_rows``."""
    return require_row_count(table_name, df.count(), min_rows)


def require_row_count(table_name: str, row_count: int, min_rows: int = 1) -> int:
    """Like ``require_min_rows``, but for a precomputed row count, such as one from a database."""
    if row_count < min_rows:
        raise TooFewRowsError(
            f"{table_name} has {row_count} rows but needs at least {min_rows}"
        )
    log.info("%s has %d rows and needs %d: passed", table_name, row_count, min_rows)
    return row_count


def require_gradable_samples(samples: DataFrame) -> DataFrame:
    """Return ``samples`` unchanged, or raise ``EmptyInputError`` if none are gradable. Stops at the first valid row."""
    if filter_finite_samples(samples).filter(F.col("event_time").isNotNull()).isEmpty():
        raise EmptyInputError("there is no sample with a finite voltage to grade")
    return samples
