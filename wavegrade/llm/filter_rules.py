"""Heuristic document filters. Each rule is true when a document fails it; null text is treated as empty."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import named, sanitize_text
from wavegrade.llm.corpus import order_id, materialize


def split_on_whitespace(text: Column | str = "text") -> Column:
    """Split text into tokens on ASCII whitespace, preserving case."""
    return F.regexp_extract_all(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def is_short(words: Column, min_words: int = 50) -> Column:
    return F.size(words) < min_words


def is_repetitive(words: Column, min_distinct_percent: int = 65) -> Column:
    return (
        F.size(F.array_distinct(words)).cast("long") * 100
        < F.size(words).cast("long") * min_distinct_percent
    )


def has_excess_uppercase(
    text: Column | str = "text", max_capitals_percent: int = 5
) -> Column:
    """Return whether more than ``max_capitals_percent`` percent of the text's code points are A to Z."""
    sanitized = sanitize_text(text)
    num_chars = F.length(sanitized).cast("long")
    return (
        num_chars - F.length(F.regexp_replace(sanitized, "[A-Z]+", ""))
    ) * 100 > num_chars * max_capitals_percent


def has_symbols(text: Column | str = "text", symbols: str = "[#$%&*|]") -> Column:
    return sanitize_text(text).rlike(symbols)


def text_digest(text: str = "text") -> Column:
    """Return the binary SHA-256 digest of the text, for use as a deduplication key."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def flag_duplicates(df: DataFrame, key: Column, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true when a row with a smaller ``doc_id`` has the same ``key``.

    Null ids sort last, null keys compare equal, and rows with the same id are not duplicates of each other. Other
    columns pass through, and an existing ``flag_col`` is replaced. Rows are grouped and joined by key and input
    partition, so even a text that makes up a third of the corpus does not cause skew.
    """
    payload = F.struct(
        *(named(name) for name in df.columns if name.lower() != flag_col.lower())
    ).alias("row")
    keyed = df.select(
        payload,
        order_id(),
        F.struct(key).alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    keyed = materialize(keyed, "keyed-rows")
    id_ranges = keyed.groupBy("key", "origin").agg(
        F.min("order_id").alias("least"), F.max("order_id").alias("greatest")
    )
    first_ids = id_ranges.withColumn(
        "first_id", F.min("least").over(Window.partitionBy("key"))
    )
    duplicate_keys = first_ids.filter(F.col("greatest") > F.col("first_id")).select(
        "key", "origin", "first_id"
    )
    is_duplicate = (F.col("order_id") > F.col("first_id")).eqNullSafe(True)
    return keyed.join(duplicate_keys, ["key", "origin"], "left").select(
        "row.*", is_duplicate.alias(flag_col)
    )
