"""Tests for byte-level BPE and token counts, using tiktoken and SentencePiece as reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, make_df
from wavegrade.llm import byte_bpe, token_counts
from wavegrade.llm.corpus import get_tokenizer_path
from wavegrade.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def piece_model():
    return token_counts.read_piece_model(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    fragments = [
        *"aeinst  '\n\t.-=1éß漢▁🧬",
        "the",
        "ing",
        "'re",
        "    ",
        "====",
        "tion",
        "́",
        "Ж",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(vocabulary):
    table = vocabulary.whole_tokens
    ranks = vocabulary.ranks
    assert len(table.values) == len(ranks)
    assert table.find(pa.array(list(ranks))).tolist() == list(ranks.values())
    assert (
        table.find(pa.array([b"", b"no such token", b" the\x00"])).tolist() == [-1] * 3
    )
    assert PerfectHash.of([b"only"], [7]).find(
        pa.array([b"only", b"other"])
    ).tolist() == [7, -1]


def test_encode_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, vocabulary, encoding
):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_random_texts(500), 1000)]
    documents = make_df(spark, rows).withColumn("ids", F.lit("clash"))
    encoded = byte_bpe.encode(
        documents, vocabulary, keep=documents.columns, with_decoded=True
    )
    assert encoded.columns == ["doc_id", "text", "ids", "decoded"]
    actual = encoded.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    decoded = byte_bpe.decode(encoded, vocabulary, ["text"]).collect()
    assert all(row.decoded == (row.text or "").encode() for row in decoded)


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, encoding):
    code_points = [
        code_point
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # The contraction stays intact after a letter or digit. A symbol absorbs the apostrophe; whitespace is split off.
    texts = [
        f"{chr(code_point)}'s" for code_point in code_points if code_point < 0x40000
    ]
    texts += [f"  {chr(code_point)}" for code_point in code_points[:0x3100]]
    encoded = byte_bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded, strict=True)
        if ids != encoding.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("capacity", [0, 5, 1000])
def test_merged_ids_are_independent_of_cache_state(vocabulary, capacity):
    merger = byte_bpe.CachedMerger(vocabulary.ranks, capacity)
    rng = random.Random(7)
    all_pieces = sorted(
        {text.encode() for text in make_random_texts(60)} | {b"=" * 500}
    )
    for batch_size in (20, 0, len(all_pieces), 3, 40, 40):
        pieces = rng.sample(all_pieces, batch_size)
        expected = [
            byte_bpe.merge_bytes(vocabulary.ranks, piece).tolist() for piece in pieces
        ]
        assert merger(pa.array(pieces, pa.large_binary())).to_pylist() == expected
        cached_pieces = merger.remembered["piece"].to_pylist()
        assert len(set(cached_pieces)) == len(cached_pieces) <= capacity
        assert b"=" * 500 not in cached_pieces


def test_null_and_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = make_df(
        spark,
        [(1, None), (2, []), (3, [64, None, -5, 10**6])],
        "doc_id long, ids array<int>",
    )
    assert dict(byte_bpe.decode(ids_df, vocabulary).collect()) == {
        1: b"",
        2: b"",
        3: "a���".encode(),
    }


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, encoding):
    malformed_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61ff62")).cast("string").alias("text"),
    )
    assert byte_bpe.encode(
        malformed_df, vocabulary
    ).first().ids == encoding.encode_ordinary("a�b")


def test_prefix_token_counts_match_sentencepiece(piece_model, processor):
    texts = [
        "",
        *make_random_texts(400),
        " " * 70,
        "=" * 70,
        "internationalisation unbelievable",
    ]
    counts, offsets = token_counts.PrefixTokenCounter(piece_model)(texts)
    for text, prefix_counts in zip(texts, np.split(counts, offsets[1:-1]), strict=True):
        assert prefix_counts.tolist() == [
            len(processor.encode(text[:end])) for end in range(len(text) + 1)
        ], text


def test_token_counts_and_truncation_match_sentencepiece_on_edge_cases(
    spark, piece_model, processor
):
    documents = make_df(spark, EDGE_CASE_ROWS).withColumn("n_tokens", F.lit("clash"))
    counts_df = token_counts.count_tokens(
        documents, piece_model, [0, 7], documents.columns, with_prefixes=True
    )
    actual = counts_df.select(
        "*",
        token_counts.find_longest_prefix(F.col("prefix_tokens"), F.lit(7)).alias("cut"),
        token_counts.count_prefix_tokens(F.col("prefix_tokens"), F.lit(12)).alias(
            "in_twelve"
        ),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(EDGE_CASE_ROWS)
    for row in actual:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(processor.encode(text)),
        )
        max_prefix_len = max(
            end
            for end in range(min(len(text), 150) + 1)
            if len(processor.encode(text[:end])) <= 7
        )
        assert row.fitting_chars == [0, max_prefix_len] and row.cut == max_prefix_len
        assert row.in_twelve == len(processor.encode(text[:12]))


def test_empty_input_returns_no_rows(spark, vocabulary, piece_model):
    empty_df = make_df(spark, [])
    assert (
        byte_bpe.decode(byte_bpe.encode(empty_df, vocabulary), vocabulary).count() == 0
    )
    assert token_counts.count_tokens(empty_df, piece_model).count() == 0
