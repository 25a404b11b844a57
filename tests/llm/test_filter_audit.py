"""Tests for the filter audit, checked against a brute-force run of every filter ordering."""

import random
from collections import Counter
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.texts import EDGE_CASE_TEXTS, make_df
from wavegrade.llm import queries, queries_sql
from wavegrade.llm.filter_audit import FilterOrderLattice, audit_filters
from wavegrade.llm.filter_rules import text_digest, flag_duplicates

FILTER_NAMES = ("short", "junk", "toxic", "copy")
INPUT_SCHEMA = "site string, good boolean, " + ", ".join(
    f"{name} boolean" for name in FILTER_NAMES
)


def _brute_force_audit(rows: list[dict], orders: list[tuple[str, ...]]) -> list[tuple]:
    steps, shapley = [], Counter()
    for site in {row["site"] or "" for row in rows}:
        site_rows = [row for row in rows if (row["site"] or "") == site]
        for order in orders:
            remaining = site_rows
            for step, name in enumerate(order, start=1):
                failing, removed = (
                    [row for row in subset if row[name]]
                    for subset in (site_rows, remaining)
                )
                remaining = [row for row in remaining if not row[name]]
                n_exclusive = sum(
                    sum(bool(row[other]) for other in FILTER_NAMES) == 1
                    for row in failing
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    n_exclusive,
                )
                steps.append(
                    (
                        site,
                        ">".join(order),
                        step,
                        *counts,
                        sum(bool(row["good"]) for row in removed),
                        name,
                    )
                )
                shapley[site, name] += len(removed)
    return sorted((*step[:-1], shapley[step[0], step[-1]], step[-1]) for step in steps)


def test_edge_order_counts_equal_shapley_weights_without_precedence():
    edges = FilterOrderLattice(tuple("ABCDEF")).edges()
    assert len(edges) == 6 * 2**5
    assert all(
        n_orders == factorial(state.bit_count()) * factorial(5 - state.bit_count())
        for state, _, n_orders in edges
    )


@pytest.mark.parametrize(
    "precedence", [[], [("short", "copy"), ("junk", "copy")], [("copy", "short")]]
)
def test_audit_matches_brute_force(spark, precedence):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "A", "", None]), *rng.choices([True, False, None], k=5))
        for _ in range(400)
    ]
    df = make_df(spark, [*rows, ("clean", True, *[False] * 4)], INPUT_SCHEMA)
    colliding_df = df.select(
        "*",
        *(F.lit(7).alias(name) for name in ("part", "failed", "state", "documents")),
    )
    audit_df = audit_filters(
        colliding_df,
        {n: F.col(n) for n in FILTER_NAMES},
        F.col("site"),
        {"good": F.col("good")},
        precedence,
    )
    orders = [
        order
        for order in permutations(FILTER_NAMES)
        if all(order.index(a) < order.index(b) for a, b in precedence)
    ]
    assert sorted(map(tuple, audit_df.collect())) == _brute_force_audit(
        [row.asDict() for row in df.collect()], orders
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            make_df(spark, [], INPUT_SCHEMA), {"short": F.col("short")}, F.col("site")
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("names", "precedence"),
    [
        ("", ()),
        ("ABCDEFGHI", ()),
        ("AB", (("A", "C"),)),
        ("ABC", (("A", "B"), ("B", "A"))),
    ],
)
def test_rejects_invalid_filters_or_precedence(names, precedence):
    with pytest.raises(ValueError):
        FilterOrderLattice(tuple(names), precedence)


def test_flags_duplicate_only_when_smaller_id_exists(spark):
    rows = [
        (5, "a"),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (9, None),
        (8, ""),
        (None, "b"),
        (4, "A"),
    ]
    df = make_df(spark, rows).select(
        "*", F.lit(0).alias("key"), F.lit(0).alias("later")
    )
    flagged_df = flag_duplicates(df, text_digest(), "later")
    assert flagged_df.columns == [
        "doc_id",
        "text",
        "key",
        "later",
    ] and flagged_df.count() == len(rows)
    assert {row[:2] for row in flagged_df.filter("later").collect()} == {
        (5, "a"),
        (None, "a"),
        (9, None),
    }


def test_query_matches_sql_at_rule_thresholds(spark, tmp_path):
    def make_text(n_distinct: int, n_words: int) -> str:
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    texts = [
        *EDGE_CASE_TEXTS,
        make_text(49, 49),
        make_text(50, 50),
        make_text(65, 100),
        make_text(64, 100),
        "\x0b".join(["a", "A"] * 30),
    ]
    texts += [
        "A" + "🧬" * 19,
        "A" + "🧬" * 18,
        "É" * 9,
        "a|b",
        "a|b",
        make_text(60, 60).replace(" ", "\xa0"),
    ]
    ids = list(range(len(texts)))
    documents = {"doc_id": ids, "text": texts, "source": [None, *map(str, ids[1:])]}
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    labels = {
        "doc_id": [0, 1, 11, 14, 99],
        "quality": [1, None, 1, 0, 1],
        "toxic": [0, 1, None, 1, 1],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    assert_matches_sql(
        queries.filter_interactions(spark, str(tmp_path)),
        queries_sql.FILTER_INTERACTIONS,
        tmp_path,
    )
