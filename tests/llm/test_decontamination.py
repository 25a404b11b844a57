import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, make_df, generate_text, split_words
from wavegrade.llm.decontamination import find_benchmark_overlaps, drop_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(
    text: str | None, items: list[tuple], window: int, width: int, containment: float
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        window_size = min(window, len(item_words))
        shingle_size = min(width, window_size)
        for item_start in range(
            len(item_words) - window_size + 1 if window_size else 0
        ):
            for doc_start in range(len(words) - window_size + 1):
                offsets = range(window_size - shingle_size + 1)
                doc_window, item_window = (
                    words[doc_start : doc_start + window_size],
                    item_words[item_start : item_start + window_size],
                )
                n_matches = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets) - 1e-9):
                    hit_positions |= set(range(doc_start, doc_start + window_size))
                    matched_ids |= {str(item_id)} - {"None"}
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("window", "width", "containment"), [(10, 3, 1.0), (8, 2, 0.7)]
)
def test_overlaps_match_brute_force(spark, window, width, containment):
    rng = random.Random(4)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "É,", "d"], [5, 2, 1, 1], k=n_words))

    long_item = generate_text(7, 25)
    items = [(n, random_text(rng.randint(7, 14))) for n in range(12)]
    items += [
        (20, long_item),
        (100, long_item),
        (100, long_item),
        (21, "TWICE"),
        (22, "no, id"),
        (None, "another"),
    ]
    items += [(23, None), (24, "..."), (25, "d d é d")]
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 30_000]
    rows += [(200 + n, random_text(rng.randint(1, 40))) for n in range(80)]
    rows += [
        (300, f"{generate_text(8, 9)}\n{long_item.replace(' ', ' - ')} end"),
        (301, " ".join(long_item.split()[:9])),
    ]
    documents = make_df(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("n_words", "order_id", "shingle")}
    )
    overlaps = find_benchmark_overlaps(
        documents, make_df(spark, items, BENCHMARK_SCHEMA), window, width, containment
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in overlaps
    ]
    expected = [
        (doc_id, *brute_force_overlaps(text, items, window, width, containment))
        for doc_id, text in set(rows)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sorted(row.n_hit for row in overlaps) == sorted(
        len(hit_positions) for _, _, hit_positions, _ in expected
    )


def test_overlap_at_end_of_long_text_drops_only_that_row(spark):
    item = generate_text(9, 12)
    rows = [
        (1, f"{generate_text(2, 80_000)} {item}"),
        (1, "same id"),
        (None, item),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    documents = make_df(spark, rows).withColumn("row", F.lit("own"))
    clean_rows = drop_contaminated(
        documents, make_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    ).collect()
    assert sorted(map(tuple, clean_rows), key=repr) == sorted(
        [(*row, "own") for row in (rows[1], *rows[3:])], key=repr
    )


def test_handles_empty_inputs(spark):
    overlaps_df = find_benchmark_overlaps(
        make_df(spark, [(1, "two words")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert list(map(tuple, overlaps_df.collect())) == [(1, 2, 0, [], [])]
    assert (
        find_benchmark_overlaps(
            make_df(spark, []), make_df(spark, [(1, "item")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
