"""Join and split helpers for skewed data."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wavegrade.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_SLOT_BYTES = 8
_SCREEN_WORDS, _BITS_PER_KEY = 2**20, 4


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the estimated size of ``df``, which must have a flat schema, is at most ``limit_bytes``.

    This triggers an action, so ``df`` should be stored, cached or materialised.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        F.lit(_SLOT_BYTES * (len(df.columns) + 1)),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``fits_broadcast``; otherwise return it unchanged.

    Adaptive query execution also detects a small join side, but only after shuffling the large one.
    """
    return F.broadcast(df) if fits_broadcast(df, limit_bytes) else df


def build_bloom_splitter(
    lookup_df: DataFrame, keys: Sequence[Column | str], words: int = _SCREEN_WORDS
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into possible ``keys`` matches in ``lookup_df`` and definite non-matches.

    The split avoids a shuffle by broadcasting a Bloom filter of at most ``words`` 64-bit words, regardless of the size
    of ``lookup_df``. There are no false negatives. The false positive rate is about 1 in 200 at four keys per word,
    and rises with more keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in bit_positions),
    )
    bloom_filter = F.broadcast(
        materialize(
            lookup_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
    )
    might_match = (
        F.col("_bits").bitwiseAND(F.col("_own_bits")).eqNullSafe(F.col("_own_bits"))
    )

    def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        probed = rows.withColumns({"_word": word_index, "_own_bits": bitmask}).join(
            bloom_filter, "_word", "left"
        )
        return probed.filter(might_match).select(rows.columns), probed.filter(
            ~might_match
        ).select(rows.columns)

    return split_rows


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    group_sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_rows`` and larger groups; the latter is None if there are none.

    Unless ``group_sizes`` provides each ``count``, this takes an extra scan of only ``keys``, with map-side aggregation.
    """
    group_sizes = rows.groupBy(*keys).count() if group_sizes is None else group_sizes
    hot_keys = materialize(group_sizes.filter(F.col("count") > max_rows).drop("count"))
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = broadcast_if_small(hot_keys)
    return rows.join(hot_keys, list(keys), "left_anti"), rows.join(
        hot_keys, list(keys), "left_semi"
    )


def aggregate_after_skew_join(
    joined: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` after a join on some of ``keys``, without blocking skew join optimisation.

    Adaptive query execution does not split a skewed join if the next operator relies on its partitioning. Grouping
    by a single struct removes that dependency: each split is partially aggregated, and only those results are shuffled.
    """
    grouped = joined.groupBy(F.struct(*keys).alias("_key")).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])
