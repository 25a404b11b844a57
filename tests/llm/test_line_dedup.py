import random
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_df, generate_text
from wavegrade.llm.line_dedup import dedup_lines, drop_repeated_lines

MIXED_WIDTH_CHARS = "ab é🧬"


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if left == right:
        return True
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def brute_force_dedup(rows: list[tuple], max_edits: int) -> dict[int, str]:
    seen, texts = [], {}
    for doc_id, text in sorted(rows):
        kept_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" ")
            if not raw_line.strip() or not any(
                is_within_edit_distance(line, other, max_edits) for other in seen
            ):
                kept_lines.append(raw_line)
            if raw_line.strip():
                seen.append(line)
        texts[doc_id] = "\n".join(kept_lines)
    return texts


def make_edited_line_rows(n_lines: int, max_length: int, alphabet: str) -> list[tuple]:
    rng = random.Random(max_length)
    lines = [
        "".join(rng.choices(alphabet, k=length)) for length in range(1, max_length)
    ] + ["", "  ", "\r", "a" * 16]
    while len(lines) < n_lines:
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            pos = rng.choice([0, len(line), rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return [(n - 5, "\n".join(lines[n * 6 : n * 6 + 6])) for n in range(n_lines // 6)]


@pytest.mark.parametrize(
    ("edits", "longest", "letters"),
    [
        (1, 70, MIXED_WIDTH_CHARS),
        (1, 12, MIXED_WIDTH_CHARS),
        (1, 90, "=" * 20 + "-"),
        (2, 18, MIXED_WIDTH_CHARS),
        (0, 30, MIXED_WIDTH_CHARS),
    ],
)
def test_dedup_matches_brute_force(spark, edits, longest, letters):
    rows = make_edited_line_rows(600, longest, letters)
    result = dedup_lines(make_df(spark, rows), edits).collect()
    assert {row.doc_id: row.text for row in result} == brute_force_dedup(rows, edits)
    assert all(
        row.n_lines - row.n_removed
        == sum(bool(line.strip()) for line in row.text.split("\n"))
        for row in result
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(3, 15_000)
    rows = [
        (None, "a line without an id\nshared by many"),
        (1, None),
        (2, ""),
        (3, "shared by many\n\nown"),
    ]
    rows += [
        (3, "shared by many\n\nown"),
        (4, long_line),
        (5, long_line[:40_000] + long_line[40_001:]),
        (6, " own "),
    ]
    colliding_cols = ("row", "lines", "n_lines", "a.b")
    documents = make_df(spark, rows).select(
        "*", *(F.lit(name).alias(name) for name in colliding_cols)
    )
    deduped_df = dedup_lines(documents)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "row",
        "lines",
        "a.b",
        "n_lines",
        "n_removed",
    ]
    assert sorted(
        ((row.doc_id, row.text, row.n_removed) for row in deduped_df.collect()),
        key=repr,
    ) == [
        (1, None, 0),
        (2, "", 0),
        (3, "shared by many\n\nown", 0),
        (4, long_line, 0),
        (5, "", 1),
        (6, "", 1),
        (None, "a line without an id", 1),
    ]
    filtered_df = drop_repeated_lines(documents)
    assert filtered_df.columns == documents.columns
    assert {(row.doc_id, row.n_lines) for row in filtered_df.collect()} == {
        (doc_id, "n_lines") for doc_id in (None, 1, 2, 3, 4)
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_df(spark, [])).count() == 0


def test_text_with_many_lines_avoids_repeated_splits_under_filter(spark):
    lines = [f"{i} {i}" for i in range(60_000)]
    documents = make_df(spark, [(1, "\n".join(lines + lines[:40_000]))])
    result = (
        dedup_lines(documents)
        .filter((F.length("text") > 0) & (F.col("n_removed") > 0))
        .first()
    )
    assert (result.n_lines, result.n_removed) == (100_000, 40_000)
    assert (
        drop_repeated_lines(documents).first().text == result.text == "\n".join(lines)
    )


def test_same_edit_threshold_applies_to_short_and_million_character_lines(spark):
    long_line = "=" * 1_000_000
    rows = [
        (1, f"Read more\n{long_line}\nx"),
        (
            2,
            f"Read more!\n{long_line[1:]}\ny\n{long_line[:500]}-{long_line[501:]}\n{long_line[3:]}",
        ),
    ]
    start_time = time.monotonic()
    result = dedup_lines(make_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        rows[0][1],
        long_line[3:],
    ] and time.monotonic() - start_time < 90


def test_texts_with_same_id_keep_shared_line_exactly_once(spark):
    rows = [(1, "shared line\nfirst text"), (1, "shared line\nanother")]
    results = [
        sorted(row.text for row in dedup_lines(make_df(spark, ordering)).collect())
        for ordering in (rows, rows[::-1])
    ]
    assert (
        results[0] == results[1]
        and sum("shared" in text for text in results[0]) == 1
        and len(results[0]) == 2
    )
