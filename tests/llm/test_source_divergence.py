"""Test term counts and source divergences against a pure-Python integer reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, make_df, generate_text
from wavegrade.llm import term_counts
from wavegrade.llm.source_divergence import DivergenceConfig, audit_sources

CORPUS_SCHEMA = "lang string, source string, text string"
_TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _make_corpus_rows() -> list[tuple]:
    rng = random.Random(5)
    sources = ["web", "web", "web", "Web", "wiki", "é", "\uffff", "🧬", "", None]
    rows = [
        (rng.choice(["en", "de", "", None]), rng.choice(sources), generate_text(n, 40))
        for n in range(300)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] + [
        ("de", "loud", "KA É x9y a_b ÄÖ")
    ] * 4
    return (
        rows
        + [
            ("en", "silent", "123"),
            ("xx", "a", "once"),
            ("xx", "b", None),
            ("yy", "alone", "ka"),
        ]
        * 2
    )


def _count_terms(
    rows: list[tuple], min_documents: int
) -> dict[tuple[str, str], Counter]:
    counts = defaultdict(Counter)
    doc_frequency = Counter()
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = _TERM_PATTERN.findall(text.encode().lower().decode())
        counts[lang, source].update(terms)
        doc_frequency.update((lang, term) for term in set(terms))
    return {
        (lang, source): Counter(
            {
                term: n
                for term, n in source_counts.items()
                if doc_frequency[lang, term] >= min_documents
            }
        )
        for (lang, source), source_counts in counts.items()
    }


def _brute_force_divergence(rows: list[tuple], config: DivergenceConfig) -> list[tuple]:
    counts = _count_terms(rows, config.min_documents)
    results = []
    for (lang, source), source_counts in counts.items():
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in counts.items()
            if peer_lang == lang
        }
        lang_counts = sum(peers.values(), Counter())

        def smoothed_shares(frequencies: Counter) -> dict[str, int]:
            total = frequencies.total() + config.smoothing * len(lang_counts)
            return {
                term: 1 + 10**9 * (frequencies[term] + config.smoothing) // total
                for term in lang_counts
            }

        def term_divergences(other_counts: Counter) -> dict[str, int]:
            return {
                term: (p[term] - share) ** 2 // (p[term] + share)
                for term, share in smoothed_shares(other_counts).items()
            }

        p, q = smoothed_shares(source_counts), smoothed_shares(lang_counts)
        pair_scores = {
            peer: sum(term_divergences(peer_counts).values())
            for peer, peer_counts in peers.items()
            if peer != source
        }
        term_scores = {
            term: value
            for term, value in term_divergences(lang_counts).items()
            if source_counts[term] and p[term] > q[term]
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, config.top_terms),
        ):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            results += [
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(ranked, start=1)
            ]
    return sorted(results)


@pytest.mark.parametrize(
    "how",
    [
        DivergenceConfig(),
        DivergenceConfig(
            3,
            1,
            4,
            max_broadcast_bytes=9000,
            shard_terms=16,
            block_terms=50,
            tile_sources=4,
        ),
    ],
    ids=["one cell", "many cells and terms left over"],
)
def test_audit_sources_matches_brute_force(spark, how):
    conflicting_cols = (
        F.lit(1).alias(name) for name in ("term", "count", "rank", "tile")
    )
    actual = audit_sources(
        make_df(spark, _make_corpus_rows(), CORPUS_SCHEMA).select(
            "*", *conflicting_cols
        ),
        how,
    )
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, actual.collect())) == _brute_force_divergence(
        _make_corpus_rows(), how
    )


@pytest.mark.parametrize("max_bytes", [0, 4000, 10**6])
def test_term_counts_are_exact_for_any_broadcast_limit(spark, monkeypatch, max_bytes):
    original_recount = term_counts._recount
    broadcast_terms = []

    def recount_spy(texts, shards, with_unknown):
        broadcast_terms.extend(
            term for terms in shards["terms"].to_pylist() for term in terms
        )
        assert with_unknown == (max_bytes < 10**6)
        return original_recount(texts, shards, with_unknown)

    monkeypatch.setattr(term_counts, "_recount", recount_spy)
    actual = term_counts.count_terms(
        make_df(spark, _make_corpus_rows(), CORPUS_SCHEMA), 2, max_bytes, shard_terms=3
    )
    expected = [
        (*group, *term_count)
        for group, source_counts in _count_terms(_make_corpus_rows(), 2).items()
        for term_count in source_counts.items()
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
    assert (
        bool(broadcast_terms) == (max_bytes > 0)
        and sum(len(term.encode()) + 16 for term in broadcast_terms) <= max_bytes
    )


def test_share_is_exact_when_intermediate_product_overflows_int64(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13 + 7
    large_counts_df = make_df(
        spark, [(count, total, 10**9)], "count long, total long, n_terms long"
    )
    actual = large_counts_df.select(
        DivergenceConfig().share(F.col("count"), "total")
    ).first()[0]
    assert actual == 1 + 10**9 * (count + 2) // (total + 2 * 10**9)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_df(spark, [], CORPUS_SCHEMA)).count() == 0
