"""A fixed-size Bloom filter, built with Spark, that drops unmatched rows before a join's shuffle.

It has no false negatives. The false positive rate grows with the number of members; the join removes those rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words: 8 MB regardless of the member count. Each member sets three bits in a single word.
_BLOOM_WORDS = 1 << 20
_WORD_SHIFT, _BIT_SHIFTS = 32, (0, 6, 12)


def _word_index(key_hash: Column) -> Column:
    return F.shiftright(key_hash, _WORD_SHIFT).bitwiseAND(_BLOOM_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in _BIT_SHIFTS
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _aggregate_filter_words(members: DataFrame, key_hash: Column) -> DataFrame:
    return members.groupBy(_word_index(key_hash).alias("filter_word")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("filter_bits")
    )


def bloom_semi_join(df: DataFrame, members: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``members``, plus any false positives."""
    key_hash = F.xxhash64(*keys)
    might_contain = (F.col("filter_word") == _word_index(key_hash)) & (
        F.col("filter_bits").bitwiseAND(_bit_mask(key_hash)) == _bit_mask(key_hash)
    )
    return df.join(
        F.broadcast(_aggregate_filter_words(members, key_hash)),
        might_contain,
        "left_semi",
    )


def build_bloom_filter(members: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter from a column of uniformly distributed hashes, for ``probe_bloom_filter`` in Python tasks."""
    nonzero_words = _aggregate_filter_words(members, F.col(hash_col)).toArrow()
    words = np.zeros(_BLOOM_WORDS, np.int64)
    words[nonzero_words["filter_word"].to_numpy()] = nonzero_words[
        "filter_bits"
    ].to_numpy()
    return words


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit ``hashes`` that may be in the filter."""
    bits = words[(hashes >> _WORD_SHIFT) & (_BLOOM_WORDS - 1)]
    indices = np.flatnonzero(bits)
    for shift in _BIT_SHIFTS:
        indices = indices[(bits[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1]
    return indices
