"""Test sequence packing against the tokenizers library, brute-force search and lower bounds."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, make_df, generate_text
from wavegrade.llm import queries
from wavegrade.llm.bin_slack import solve_subset_sum, minimum_slack_patterns
from wavegrade.llm.corpus import get_tokenizer_path
from wavegrade.llm.packing import pack_documents, place_pieces
from wavegrade.llm.pieces import TOKEN_ID_DTYPE, split_into_pieces
from wavegrade.llm.tokenizer_json import TextEncoder, read_tokenizer

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


def _reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def _brute_force_subset_sum(histogram: dict[int, int], capacity: int) -> int:
    choices = product(
        *(
            [length * copies for copies in range(count + 1)]
            for length, count in histogram.items()
        )
    )
    return max(total for total in map(sum, choices) if total <= capacity)


def _total_length(histogram: dict[int, int]) -> int:
    return sum(length * count for length, count in histogram.items())


def _assert_contiguous(placements: list, capacity: int) -> int:
    """Assert that offsets and sequence IDs are contiguous and no sequence overflows; return the sequence count."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(HISTOGRAMS, st.integers(0, 70))
def test_subset_sum_matches_brute_force(histogram, capacity):
    solution = solve_subset_sum(sorted(histogram.items(), reverse=True), capacity)
    assert all(count <= histogram[length] for length, count in solution.items())
    assert _total_length(solution) == _brute_force_subset_sum(histogram, capacity)


@given(HISTOGRAMS, st.integers(30, 70))
def test_each_bin_holds_longest_remaining_item_with_minimum_slack(histogram, capacity):
    remaining = +Counter(histogram)
    for pattern, num_bins in minimum_slack_patterns(histogram, capacity):
        for _ in range(num_bins):
            longest = max(remaining)
            assert longest in pattern and Counter(pattern) <= remaining
            assert _total_length(pattern) == longest + _brute_force_subset_sum(
                remaining - Counter([longest]), capacity - longest
            )
            remaining -= Counter(pattern)
    assert not remaining


def test_minimum_slack_uses_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing puts both 4s in one bin and then needs a third bin.
    assert minimum_slack_patterns({4: 2, 3: 4}, 10) == [({4: 1, 3: 2}, 2)]


def test_hundred_billion_pieces_pack_with_few_patterns_and_minimal_padding():
    histogram = {
        length: int(2e8 * math.exp(-length / 500)) + length
        for length in range(20, 2049)
    }
    patterns = minimum_slack_patterns(histogram, 2048)
    assert len(patterns) < 3 * len(histogram)
    assert (
        sum(num_bins for _, num_bins in patterns)
        < 1.001 * _total_length(histogram) / 2048
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_pieces_match_reference_token_ids_with_partial_piece_first(spark, name):
    rng = random.Random(1)
    alphabet = [
        *"   aZ1'.\n\té\x85\xa0\u1680\u2003\u2028\u3000漢ж\x1f",
        "'s",
        "<|endoftext|>",
        "\U00031350",
    ]
    rows = EDGE_CASE_ROWS + [
        (200 + n, "".join(rng.choices(alphabet, k=n % 60))) for n in range(600)
    ]
    rows += [(1000 + n, "word" + " word" * n) for n in (61, 62, 63, 126)]
    documents = make_df(spark, rows).select(
        "*",
        *(
            F.lit("x").alias(conflicting_col)
            for conflicting_col in ("piece", "ids", "length")
        ),
    )
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, _reference_token_ids(name, [text for _, text in rows])
    ):
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece,
                start,
                end - start,
                np.array(ids[start:end], TOKEN_ID_DTYPE).tobytes(),
            ] += 1
    actual = split_into_pieces(
        documents, read_tokenizer(get_tokenizer_path(name)), 64, 0
    ).collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == expected


def test_rank_based_encoding_matches_reference_on_supported_characters():
    tokenizer = read_tokenizer(get_tokenizer_path(queries.PACKING_TOKENIZER))
    supported_code_points = np.setdiff1d(
        np.r_[:0xD800, 0xE000:0x20000], tokenizer.unsettled
    )
    texts = [
        "".join(f"{chr(code_point)}'s 1{chr(code_point)}  " for code_point in chunk)
        for chunk in np.array_split(supported_code_points, 200)
    ]
    encoder = TextEncoder(tokenizer)
    assert all(map(encoder.ranks_suffice, texts)) and not encoder.ranks_suffice(
        "\U00031350"
    )
    assert [[*encoder(text).tolist(), 0] for text in texts] == _reference_token_ids(
        queries.PACKING_TOKENIZER, texts
    )


def test_encodes_very_long_whitespace_run():
    text = " " * 1_200_000 + "x"
    encoder = TextEncoder(read_tokenizer(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    assert [[*encoder(text).tolist(), 0]] == _reference_token_ids(
        queries.PACKING_TOKENIZER, [text]
    )


def test_falls_back_to_tokenizers_library_when_merge_order_differs_from_ids(tmp_path):
    config = json.loads(
        read_tokenizer(get_tokenizer_path(queries.PACKING_TOKENIZER)).description
    )
    config["model"]["merges"][:50] = reversed(config["model"]["merges"][:50])
    (tmp_path / "reordered.json").write_text(json.dumps(config))
    assert read_tokenizer(str(tmp_path / "reordered.json")).ranks is None


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n * 7 % 90)) for n in range(120)] + [(120, None)]
    tokenizer = read_tokenizer(get_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = {}
    for sequence in pack_documents(make_df(spark, rows), tokenizer, 128, 0).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sequence.n_tokens <= 128
        pieces |= {
            (p.doc_id, p.piece): ids[p.offset : p.offset + p.length]
            for p in sequence.pieces
        }
    restored = defaultdict(list)
    for (doc_id, _), ids in sorted(pieces.items()):
        restored[doc_id] += ids
    assert list(restored.values()) == _reference_token_ids(
        queries.PACKING_TOKENIZER, [text for _, text in rows]
    )
    assert pack_documents(make_df(spark, []), tokenizer, 128, 0).count() == 0


def test_duplicate_rows_with_skewed_length_get_unique_placements_in_balanced_partitions(
    spark,
):
    length = (
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50 + 1).alias("length")
    )
    pieces = spark.range(0, 8000, 1, 4).select(
        length, *(F.lit(-1).alias(name) for name in ("offset", "row", "a.b"))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placements = (
            place_pieces(pieces, 64)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert list(placements[0].asDict()) == [
        "length",
        "row",
        "a.b",
        "sequence_id",
        "offset",
        "task",
    ]
    assert Counter(row.length for row in placements) == Counter(
        row.length for row in pieces.collect()
    )
    assert (
        _assert_contiguous(placements, 64)
        <= 1.01 * sum(row.length for row in placements) / 64
    )
    assert (
        max(Counter(row.task for row in placements).values())
        < 1.3 * len(placements) / 8
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and"):
        place_pieces(make_df(spark, [(3,), (length,)], "length long"), 64)


def test_query_packs_full_corpus_close_to_lower_bound(spark, fleet_folder):
    documents = pq.read_table(f"{fleet_folder}/documents.parquet").to_pydict()
    ids = dict(
        zip(
            documents["doc_id"],
            _reference_token_ids(queries.PACKING_TOKENIZER, documents["text"]),
        )
    )
    placements = queries.packed_pieces(spark, fleet_folder).collect()
    total_tokens = sum(map(len, ids.values()))
    for row in placements:
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                ids[row.doc_id][row.start : row.start + row.length], TOKEN_ID_DTYPE
            )
        )
    assert (
        len({row[:2] for row in placements}) == len(placements)
        and sum(row.length for row in placements) == total_tokens
    )
    assert _assert_contiguous(placements, 2048) <= math.ceil(total_tokens / 2048) + 1
