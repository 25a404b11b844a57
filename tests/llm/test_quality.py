"""Test quality scoring. All corrupted texts are synthetic."""

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_df, generate_text
from wavegrade.llm import quality
from wavegrade.llm.passages import NUM_FEATURES, extract_passage_features

LABELS_SCHEMA = "doc_id long, label int"


def make_text_with_junk(seed: int) -> str:
    """Generate a six-passage text, corrupting one passage when the seed is odd."""
    passages = [generate_text(seed * 10 + i, 64) for i in range(6)]
    if seed % 2:
        passages[seed % 6] = passages[seed % 6].upper().replace(" ", "$$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    documents = make_df(
        spark,
        [
            *((seed, make_text_with_junk(seed)) for seed in range(200)),
            (0, make_text_with_junk(0)),
            (None, "x"),
        ],
    )
    edge_case_labels = [(None, 0), (2, None), (4, 9), (6, 1)]
    labels = make_df(
        spark,
        [*((seed, 1 - seed % 2) for seed in range(200)), *edge_case_labels],
        LABELS_SCHEMA,
    )
    return quality.train_quality_model(
        documents.withColumn("label", F.lit("clash")), labels
    )


def test_junk_passage_lowers_score_and_gets_highest_attention(spark, model):
    held_out_df = make_df(
        spark, [(seed, make_text_with_junk(seed)) for seed in range(300, 360)]
    )
    for row in quality.score_quality(held_out_df, model).collect():
        assert (row.score < 0.3) == bool(row.doc_id % 2)
        assert len(row.attention) == 6 and sum(row.attention) == pytest.approx(
            1, abs=1e-5
        )
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 6


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in quality.init_weights(rng).items()
    }
    features = rng.normal(size=(7, NUM_FEATURES))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(overrides: dict) -> float:
        scores = quality.ForwardPass(weights | overrides, features, offsets).scores
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    for name, gradient in (
        quality.ForwardPass(weights, features, offsets).gradient(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)


def test_edge_case_scores_depend_only_on_text(spark, model):
    documents = make_df(spark, EDGE_CASE_ROWS).withColumn("score", F.lit("clash"))
    single_partition_rows = quality.score_quality(
        documents.coalesce(1), model, documents.columns
    ).collect()
    repartitioned_scores = dict(
        quality.score_quality(documents.repartition(7), model, ["text"])
        .select("text", "score")
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in single_partition_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1
        and row.score == pytest.approx(repartitioned_scores[row.text])
        for row in single_partition_rows
    )
    assert repartitioned_scores[None] == pytest.approx(repartitioned_scores[""])
    assert quality.score_quality(make_df(spark, []), model).count() == 0


def test_drop_low_quality_preserves_input_columns(spark, model):
    documents = make_df(
        spark, [(400, make_text_with_junk(400)), (401, make_text_with_junk(401))]
    ).select("*", F.lit("own").alias("score"))
    assert (
        quality.drop_low_quality(documents, model).collect()
        == documents.filter("doc_id = 400").collect()
    )


def test_score_is_neutral_without_training_samples_within_limits(spark):
    documents = make_df(spark, [(1, make_text_with_junk(1))])
    for labels, limits in (([], {}), ([(1, 0)], {"max_passages": 5})):
        untrained_model = quality.train_quality_model(
            documents, make_df(spark, labels, LABELS_SCHEMA), **limits
        )
        assert quality.score_quality(documents, untrained_model).first().score == 0.5


def reference_features(text: str, passage_words: int) -> list[list[float]]:
    data = text.encode()
    matches = list(re.finditer(rb"[^\x00-\x20]+", data))
    words = [match[0].lower() for match in matches]
    num_passages = max(math.ceil(len(matches) / passage_words), 1)
    passages = [
        [i for i in range(len(words)) if i * num_passages // len(words) == passage_idx]
        for passage_idx in range(num_passages)
    ]
    boundaries = [
        0,
        *(matches[word_indices[0]].start() for word_indices in passages[1:]),
        len(data),
    ]
    char_classes = [
        "aeiouy",
        "bcdfghjklmnpqrstvwxz",
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
        *string.punctuation,
    ]

    def sqrt_proportions(counts: list[int]) -> list[float]:
        return [math.sqrt(count / max(sum(counts), 1)) for count in counts]

    def repetition_rate(
        word_indices: list[int], ngram_size: int, lookback_start: int
    ) -> float:
        ngrams = [words[i : i + ngram_size] for i in range(len(words))]
        return sum(ngrams[i] in ngrams[lookback_start:i] for i in word_indices) / max(
            len(word_indices), 1
        )

    features = []
    for word_indices, start, end in zip(passages, boundaries, boundaries[1:]):
        class_counts = [
            sum(chr(byte) in char_class for byte in data[start:end])
            for char_class in char_classes
        ]
        length_counts = [
            sum(min(len(words[i]), 16) == length for i in word_indices)
            for length in range(1, 17)
        ]
        first_idx = min(word_indices, default=0)
        rates = [
            repetition_rate(word_indices, 1, first_idx),
            repetition_rate(word_indices, 2, first_idx),
            repetition_rate(word_indices, 4, 0),
        ]
        sizes = [math.log1p(len(word_indices)) / 4, math.log1p(len(words)) / 8]
        features.append(
            [
                *sqrt_proportions([*class_counts, end - start - sum(class_counts)]),
                *sqrt_proportions(length_counts),
                *rates,
                *sizes,
            ]
        )
    return features


def test_features_attention_and_scores_match_reference_implementation(spark, model):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS[:-1]),
        make_text_with_junk(1),
        f"{generate_text(7, 9)} " * 20,
        generate_text(8, 65),
    ]
    expected = [reference_features(text, model.passage_words) for text in texts]
    features, _ = extract_passage_features(pa.array(texts), model.passage_words)
    assert features == pytest.approx(np.concatenate(expected), abs=1e-6)
    weights = model.weights
    for row in quality.score_quality(
        make_df(spark, list(enumerate(texts))), model
    ).collect():
        hidden_states, exp_logits = [], []
        for passage in expected[row.doc_id]:
            hidden = np.tanh(
                (passage - model.centre) / model.spread @ weights["encoder"]
                + weights["encoder_bias"]
            )
            gated = np.tanh(hidden @ weights["content"]) / (
                1 + np.exp(-hidden @ weights["gate"])
            )
            hidden_states.append(hidden)
            exp_logits.append(math.exp(gated @ weights["attention"]))
        attention = [exp_logit / sum(exp_logits) for exp_logit in exp_logits]
        logit = (
            np.dot(attention, hidden_states) @ weights["output"]
            + weights["output_bias"][0]
        )
        assert [row.score, *row.attention] == pytest.approx(
            [1 / (1 + math.exp(-logit)), *attention], abs=1e-4
        )
