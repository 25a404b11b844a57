"""Bin-packs the pieces of a corpus into as few training sequences as it can, without splitting any piece further.

Packing is global rather than per partition. Spark builds a histogram of piece lengths, with at most ``capacity`` rows,
and the minimum bin slack heuristic turns it into packing patterns. Spark then ranks the pieces of each length, and a
piece's rank determines its sequence and its slot in that sequence.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import ddl_to_arrow_schema, named
from wavegrade.llm.bin_slack import PackingPattern, minimum_slack_patterns
from wavegrade.llm.corpus import materialize
from wavegrade.llm.pieces import split_into_pieces
from wavegrade.llm.tokenizer_json import TokenizerFile
from wavegrade.session import get_shuffle_partitions

# Pieces are ranked in this many equal-sized shards per task, plus up to one per length, regardless of length skew.
_SHARDS_PER_TASK = 16
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def _iter_slot_ranges(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOTS_SCHEMA`` row for each length in each pattern, mapping a range of piece ranks to their slots."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, num_bins in patterns:
        offset = 0
        for length, per_sequence in length_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_bins, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * num_bins
            offset += per_sequence * length
        first_sequence += num_bins


def _create_broadcast_df(
    reference_df: DataFrame, rows: Sequence[tuple[int, ...]], ddl: str
) -> DataFrame:
    schema = ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return F.broadcast(reference_df.sparkSession.createDataFrame(table))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``; sequences are filled contiguously from 0.

    Only ``length`` is read; a value that is null or not between 1 and ``capacity`` raises an error. Other columns
    pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are placed
    separately. Input order determines which pieces of equal length share a sequence. Empty input returns no rows.
    """
    passthrough = F.struct(
        *(
            named(name)
            for name in pieces.columns
            if name.lower() not in _PLACEMENT_COLUMNS
        )
    ).alias("row")
    # Materialize the generated ids before using them, so that a retried task sees the same values.
    numbered = pieces.select(
        passthrough,
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = materialize(numbered, "pieces")
    histogram = dict(numbered.groupBy("length").count().collect())
    slots = _create_broadcast_df(
        pieces,
        list(_iter_slot_ranges(minimum_slack_patterns(histogram, capacity))),
        _SLOTS_SCHEMA,
    )

    num_pieces = sum(histogram.values())
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    shard_counts = [
        -(-count * _SHARDS_PER_TASK * num_partitions // num_pieces)
        for count in histogram.values()
    ]
    shard_ranges = list(
        zip(histogram, accumulate(shard_counts, initial=0), shard_counts)
    )
    sharded = numbered.join(
        _create_broadcast_df(
            pieces, shard_ranges, "length long, first_shard long, shards long"
        ),
        "length",
    )
    sharded = sharded.withColumn(
        "shard",
        (F.col("first_shard") + F.pmod(F.xxhash64("serial"), "shards")).cast("int"),
    )
    shard_size = F.col("count")
    shard_start = F.col("ranks_before")
    ranks_before = (
        F.sum(shard_size).over(Window.partitionBy("length").orderBy("shard"))
        - shard_size
    )
    shards = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("ranks_before", ranks_before)
    )
    # Shards and slot ranges both partition the ranks of a length, so overlaps are fewer than their combined count.
    overlaps = shards.join(slots, "length").filter(
        (shard_start < F.col("end_rank"))
        & (shard_start + shard_size > F.col("first_rank"))
    )

    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("serial")) - 1
    )
    # Assign shards to partitions round-robin; hash partitioning would be skewed with so few keys.
    repartitioned = sharded.repartitionById(num_partitions, "shard")
    ranked = repartitioned.withColumn("in_shard", rank_in_shard).join(
        F.broadcast(overlaps), ["length", "shard"]
    )
    rank = shard_start + F.col("in_shard")
    slot = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return ranked.filter((slot >= 0) & (rank < F.col("end_rank"))).select(
        "row.*",
        (F.col("first_sequence") + F.call_function("div", slot, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot % per_sequence * F.col("length")).alias("offset"),
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` concatenated in offset order, ``n_tokens`` and ``pieces``.

    ``pieces`` holds each piece's document id, index, offset and length, as needed to build an attention mask.
    """
    members = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("members")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), members
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "members", F.lit(b""), lambda acc, member: F.concat(acc, member.ids)
        ).alias("ids"),
        F.transform("members", lambda member: member.dropFields("ids")).alias("pieces"),
    )


def pack_documents(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` ids, in the ``assemble_sequences`` format.

    Only documents longer than a sequence are split. See ``split_into_pieces`` for how edge cases are handled.
    """
    return assemble_sequences(
        place_pieces(
            split_into_pieces(documents, tokenizer, capacity, end_id), capacity
        )
    )
