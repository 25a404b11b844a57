"""Test secret detection and redaction. All keys, tokens and passwords are dummy values."""

import math
import random
import re
import string
from collections import Counter
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, make_df, generate_text
from wavegrade.llm.secret_scan import (
    RULE_BASED_KINDS,
    find_secrets,
    generate_labelled_samples,
    redact,
    train_randomness_model,
)

SAMPLES_SCHEMA = "token string, is_random boolean"
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_scan(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_samples(
            make_df(spark, [(seed, generate_text(seed, 80)) for seed in range(150)])
        )
    )


def test_rule_based_spans_match_reference_scan(spark, model):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "AB12CD34",
        "0f1e2d3c",
        ".",
        "🧬",
        "z",
        "\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((1000 + n, "".join(rng.choices(parts, k=40))) for n in range(600)),
    ]
    documents = make_df(spark, rows).withColumn("spans", F.lit("clash"))
    actual = find_secrets(documents, model, keep=documents.columns).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind in RULE_BASED_KINDS
        ] == reference_scan(row.text or "")
    assert {span.kind for row in actual for span in row.spans} >= set(RULE_BASED_KINDS)


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(8)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase,
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=24)) for n in range(300)]
    naming_styles = ["_".join, "-".join, "".join]
    naming_styles += [
        lambda words: "".join(map(str.title, words)),
        lambda words: "_".join(words).upper(),
    ]
    identifiers = [
        naming_styles[n % 5](generate_text(5000 + n, 7).replace("é", "e").split())
        for n in range(300)
    ]
    documents = make_df(
        spark,
        [(n, f"é see {token} here") for n, token in enumerate(keys + identifiers)],
    )
    flagged = {
        row.doc_id: row.spans[0]
        for row in find_secrets(documents, model).collect()
        if row.spans
    }
    assert sum(n < 300 for n in flagged) >= 294 and sum(n >= 300 for n in flagged) <= 3
    assert flagged[0][:3] == ("random", 6, 30)


def test_rule_based_spans_are_not_also_flagged_as_random_and_can_be_redacted(
    spark, model
):
    text = 'token = "0f1e2d3c4b5a69788796" é Zq8Xk2Lw9Rv4Tn7Bm1Yc5Hd3 end'
    secrets_df = find_secrets(
        make_df(spark, [(1, text), (2, None), (3, "clean")]),
        model,
        keep=["doc_id", "text"],
    )
    rows = (
        secrets_df.withColumn("redacted", redact(F.col("text"), F.col("spans")))
        .orderBy("doc_id")
        .collect()
    )
    assert [span.kind for span in rows[0].spans] == ["assign", "hex", "random"]
    assert [row.redacted for row in rows] == [
        'token = "<SECRET>" é <SECRET> end',
        None,
        "clean",
    ]


def test_only_rules_apply_without_training_samples(spark):
    untrained_model = train_randomness_model(make_df(spark, [], SAMPLES_SCHEMA))
    assert untrained_model.log_ratio("Zq8Xk2Lw9Rv4Tn7Bm1Yc5Hd3") == 0
    edge_case_df = make_df(
        spark,
        [(None, True), ("abc", None), ("é", False), ("x9Q", True)],
        SAMPLES_SCHEMA,
    )
    assert not train_randomness_model(edge_case_df).log_ratios.any()
    assert find_secrets(make_df(spark, []), untrained_model).count() == 0


def test_false_positive_rate_is_low_on_unseen_identifiers_and_paths(spark, model):
    root = Path(pyspark.__file__).parent
    source_files = sorted(root.rglob("*.py"))
    identifiers = {
        name
        for path in source_files
        for name in re.findall(r"(?:def|class) (\w{16,})", path.read_text("utf-8"))
    }
    paths = {
        path.relative_to(root.parent).with_suffix("").as_posix()
        for path in source_files
    }
    for tokens in (identifiers, paths):
        flagged_df = find_secrets(
            make_df(spark, list(enumerate(sorted(tokens)))), model
        ).filter(F.size("spans") > 0)
        assert len(tokens) > 300 and flagged_df.count() < 0.02 * len(tokens)


def test_log_ratio_matches_reference_markov_models(spark):
    rng = random.Random(1)
    alphabet = "^" + string.ascii_letters + string.digits + "+/_-"
    keys = ["".join(rng.choices(alphabet[1:], k=20)) for _ in range(200)]
    identifiers = [
        generate_text(seed, 3).replace(" ", "_").replace("é", "e")
        for seed in range(200)
    ]

    def trigrams(token: str) -> list[str]:
        return [f"^^{token}"[i : i + 3] for i in range(len(token))]

    def log_likelihood(token: str, samples: list[str]) -> float:
        sample_trigrams = [
            trigram for sample in samples for trigram in trigrams(sample)
        ]
        total = 0.0
        for trigram in trigrams(token):
            probability = 1 / len(alphabet)
            for start in (2, 1, 0):
                next_chars = [
                    other[2]
                    for other in sample_trigrams
                    if other[start:2] == trigram[start:2]
                ]
                probability = (next_chars.count(trigram[2]) + 30 * probability) / (
                    len(next_chars) + 30
                )
            total += math.log(probability)
        return total

    rows = [(key, True) for key in keys] + [(name, False) for name in identifiers]
    trained_model = train_randomness_model(make_df(spark, rows, SAMPLES_SCHEMA))
    for token in (keys[0], identifiers[0], "Zq8Xk2Lw9Rv4Tn7B", "kalo_miter-Sun/42"):
        expected = log_likelihood(token, keys) - log_likelihood(token, identifiers)
        assert trained_model.log_ratio(token) == pytest.approx(expected, abs=1e-3)


def test_with_names_spans_full_assignment_and_applies_min_length_to_value_only(
    spark, model
):
    texts = [
        '🧬 my_Api_Key" : "0f1e2d3c4b5a6978" end',
        "password = elevenchars",
        "secret=token=abcdefgh",
    ]
    actual = (
        find_secrets(make_df(spark, list(enumerate(texts))), model, with_names=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span[:3] for span in row.spans] for row in actual] == [
        [("assign", 5, 33), ("hex", 17, 33)],
        [],
        [("assign", 0, 21)],
    ]
