import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import make_df
from wavegrade.llm import top_k as search
from wavegrade.llm.top_k import SortedLists, quantize, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    vectors, expected = dict(rows), []
    for query_id in query_ids:
        scores = [
            (sum(map(math.prod, zip(vectors[query_id], vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = sorted(scores, key=lambda match: (-match[0], match[1]))[:k]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(expected)


def test_top_k_with_ties_matches_brute_force_for_any_block_size(spark):
    values = np.random.default_rng(1).integers(-3, 4, (400, 5))
    values[::3] = values[0]
    values[20] = 0
    rows = list(enumerate(values.tolist()))
    vectors = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": F.lit("clash"), "id": F.lit("clash")}
    )
    for block_sizes in ({}, {"query_block": 7, "candidate_block": 90}):
        actual = top_k(
            vectors.filter("vec_id % 20 = 0"), vectors, 6, **block_sizes
        ).collect()
        assert sorted(map(tuple, actual)) == brute_force_top_k(
            rows, list(range(0, 400, 20)), 6
        )


def test_threshold_terminates_search_early():
    rng = np.random.default_rng(2)
    candidates = rng.normal(0, 1000, (20_000, 3)).astype(np.int64)
    queries = rng.integers(-9, 10, (30, 3))
    top_indices, _, num_scored = SortedLists(candidates).search(
        queries, 5, np.full(30, -1), np.full(30, -np.inf)
    )
    assert (
        top_indices
        == np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :5]
    ).all()
    assert num_scored < 0.15 * len(queries) * len(candidates)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [2**30 + 1, 3]),
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [1, 1, 9]),
    ]
    ignored_rows = [
        (None, [5, 5]),
        (5, None),
        (6, [1, None]),
        (4, [1, 1, 9]),
        (4, [7, 7, 7]),
    ]
    vectors = make_df(spark, valid_rows + ignored_rows, VECTORS_SCHEMA)
    assert sorted(
        map(tuple, top_k(vectors, vectors, 20).collect())
    ) == brute_force_top_k(valid_rows, list(range(5)), 20)
    overflow_df = make_df(spark, [(0, [2**62]), (1, [2**62])], VECTORS_SCHEMA)
    assert [row.score for row in top_k(overflow_df, overflow_df, 1).collect()] == [
        2**63 - 1
    ] * 2
    assert (
        top_k(vectors, make_df(spark, [], VECTORS_SCHEMA)).count()
        == top_k(make_df(spark, [], VECTORS_SCHEMA), vectors).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [math.nan]),
        (3, [1.0, -math.inf]),
        (4, [None]),
        (5, [3e38]),
    ]
    vectors = make_df(spark, rows, "vec_id long, embedding array<float>")
    actual = dict(vectors.select("vec_id", quantize(F.col("embedding"))).collect())
    assert actual == {0: [32, -1], 1: None, 2: None, 3: None, 4: None, 5: [2**63 - 1]}


def test_candidate_blocks_are_pruned_by_vector_norm(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_route = search._routed
    routed_counts = []

    def spy_route(*args):
        routed_counts.append(original_route(*args).count())
        return original_route(*args)

    monkeypatch.setattr(search, "_routed", spy_route)
    values = rng.normal(0, 50, (3000, 6)) * rng.lognormal(0, 1, (3000, 1))
    rows = list(enumerate(values.astype(np.int64).tolist()))
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    actual = top_k(
        vectors.filter("vec_id % 20 = 0"), vectors, 5, candidate_block=150
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        rows, list(range(0, 3000, 20)), 5
    )
    assert routed_counts[0] < 0.2 * 150 * 20
