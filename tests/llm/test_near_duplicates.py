import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_df, generate_text, replace_random_words, split_words
from wavegrade.llm import near_duplicates
from wavegrade.llm.components import connected_components
from wavegrade.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from wavegrade.llm.probminhash import Bags


def bag(text: str) -> Counter:
    words = split_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[element], y[element]) for element in x | y)
    shared = (
        (x_weight, y_weight, count)
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in weight_pairs.items())
        for x_weight, y_weight, count in shared
    )


def min_node_by_component(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def test_signature_collision_rate_matches_probability_jaccard():
    phrase = generate_text(1, 8)
    body = generate_text(2, 40)
    texts = [
        f"{phrase} " * 12 + body,
        f"{phrase} " * 2 + body,
        body,
        replace_random_words(body, 2, 0),
        "short one",
    ]
    bags = Bags.of(pa.array(texts), 5)
    signatures = bags.signatures(4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(bag(texts[i]), bag(texts[j]))
        assert bags.similarity(i, j) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    assert (Bags.of(pa.array(texts[2:3]), 5).signatures(4096)[0] == signatures[2]).all()


@pytest.mark.parametrize("tile_seats", [512, 3])
def test_classes_match_connected_components_of_similar_pairs(spark, tile_seats):
    base_text = generate_text(3, 150)
    edit_chain = [generate_text(4, 150)]
    shared_prefix = generate_text(5, 60)
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    texts = (
        [base_text] * 5
        + [replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(50)]
        + edit_chain
    )
    texts += [
        f"{shared_prefix} {generate_text(seed, 4 + seed % 20)}"
        for seed in range(100, 140)
    ]
    texts += [generate_text(seed, 50) for seed in range(50, 70)]
    texts += [
        f"{generate_text(6, 7)} " * repeats + generate_text(7, 30)
        for repeats in (1, 2, 20, 22)
    ]
    random.Random(0).shuffle(texts)
    bags = list(map(bag, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j) for i, j in pairs if probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9
    ]
    actual = find_near_duplicate_classes(
        make_df(spark, list(enumerate(texts))), SimilarityConfig(tile_seats=tile_seats)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == min_node_by_component(
        list(range(len(texts))), edges
    )
    assert all(row.is_kept == (row.doc_id == row.class_id) for row in actual)


def test_unique_shingle_odds_give_upper_bound_on_similarity():
    rng = random.Random(6)
    texts = [
        " ".join(
            rng.choices("abcdefg", k=rng.randint(1, 30)) + [f"own{n // 2}"] * (n % 7)
        )
        for n in range(40)
    ]
    bags = Bags.of(pa.array([*texts, "nothing shared"]), 1)
    odds = bags.odds_of_own(np.arange(41) // 2)
    assert (
        odds[0] == 0
        and odds[3] == 3 / (len(texts[3].split()) - 3)
        and odds[40] == np.inf
    )
    for i, j in combinations(range(0, 41, 2), 2):
        assert bags.similarity(i, j) <= 1 / (1 + odds[i] + odds[j]) + 1e-12


@pytest.mark.parametrize(("template_words", "own_words"), [(60, 20), (200, 35)])
def test_hot_bucket_from_shared_template_has_linear_cost(
    spark, monkeypatch, template_words, own_words
):
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        f"{generate_text(5, template_words)} {generate_text(seed, own_words)}"
        for seed in range(100, 700)
    ]
    texts += [f"{text} and more" for text in texts[:60]]
    actual = find_near_duplicate_classes(
        make_df(spark, list(enumerate(texts))), SimilarityConfig(tile_seats=8)
    ).collect()
    assert sorted(row[:2] for row in actual if not row.is_kept) == [
        (600 + i, i) for i in range(60)
    ]
    assert sum(row_counts[1:]) < row_counts[0] / 10


def test_handles_edge_case_rows(spark):
    long_text = generate_text(8, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "!!!"),
        (4, "???"),
        (5, "Few words"),
        (6, "few, words!"),
        (7, "few words more"),
    ]
    rows += [
        (8, long_text),
        (8, long_text),
        (9, replace_random_words(long_text, 300, 0)),
        (None, "!!!"),
        (None, "without an id"),
    ]
    documents = make_df(spark, rows).select(
        "*", *(F.lit("own").alias(name) for name in ("node", "row", "class_id"))
    )
    classes = sorted(
        (row[:2] for row in find_near_duplicate_classes(documents).collect()), key=repr
    )
    assert classes == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
        (8, 8),
        (9, 8),
        (None, 3),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 7, 8, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_classes(make_df(spark, [])).count() == 0


def test_connected_components_handles_paths_stars_and_loops(spark):
    rng = random.Random(1)
    path = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    expected = min_node_by_component(
        sorted({node for edge in edges for node in edge}), edges
    )
    actual = connected_components(
        make_df(spark, edges, "one long, other long")
    ).collect()
    assert dict(actual) == {
        node: root for node, root in expected.items() if node != root
    }
