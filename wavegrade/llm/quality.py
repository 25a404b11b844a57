"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but low quality may come from only a few passages. The model encodes each passage, weights
the passages with a gated attention network, and scores the weighted mean of the encodings. Training runs on a
bounded sample that Spark selects and featurizes; scoring is a map over full texts and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    TextFeatureFn,
    map_text_batches,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
)
from wavegrade.llm.passages import NUM_FEATURES, extract_passage_features
from wavegrade.session import materialize

Weights = dict[str, np.ndarray]

_ENCODING, _ATTENTION = 24, 12
_STEPS, _DOCUMENTS_PER_STEP = 600, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 2e-3
# Prevents standardization from amplifying features that are nearly constant in the sample.
_MIN_STDDEV = 0.05


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class ForwardPass:
    """Forward pass over the passages of a batch of documents, with activations cached for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self._weights, self._features = weights, features
        starts = offsets[:-1]
        self._owner = doc_idx = np.repeat(np.arange(len(starts)), np.diff(offsets))
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        attention_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[doc_idx]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[doc_idx]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        doc_idx = self._owner
        error = (self.scores - labels) / len(labels)
        passage_error = error[doc_idx] * self.attention
        d_attention_logits = passage_error * (
            (encoded - self._pooled[doc_idx]) @ weights["output"]
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_via_attention = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoded = np.outer(passage_error, weights["output"]) + d_encoded_via_attention
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": self._features.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logits @ (content * gate),
            "output": error @ self._pooled,
            "output_bias": error.sum(keepdims=True),
        }


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (NUM_FEATURES, _ENCODING),
        "content": (_ENCODING, _ATTENTION),
        "gate": (_ENCODING, _ATTENTION),
        "attention": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(_ENCODING),
        "output": np.zeros(_ENCODING),
        "output_bias": np.zeros(1),
    }


def _fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train with Adam on mini-batches of documents, using weight decay and a learning rate that decays to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch = rng.integers(len(labels), size=_DOCUMENTS_PER_STEP)
        forward = ForwardPass(
            weights,
            features[expand_ranges(offsets[batch], sizes[batch])],
            lengths_to_offsets(sizes[batch]),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradient(labels[batch]).items():
            if name in ("encoder", "output"):
                gradient = gradient + _WEIGHT_DECAY * weights[name]
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def _collect_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int,
    max_documents: int,
    max_passages: int,
) -> pa.Table:
    """Collect labels and passage features for whole documents, in hash order, until either limit is reached."""
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("label").isin(0, 1))
        .dropna()
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def featurize(batch: pa.Array) -> list[pa.Array | np.ndarray]:
        features, offsets = extract_passage_features(batch, passage_words)
        return [np.diff(offsets), list_array(features.ravel(), offsets * NUM_FEATURES)]

    featurized = map_text_batches(
        texts,
        lambda: featurize,
        "passages long, features array<float>",
        ["doc_id", "label"],
    )
    eligible = featurized.filter(F.col("passages") <= max_passages).dropDuplicates(
        ["doc_id", "features"]
    )
    sample = materialize(eligible.withColumn("variant", F.xxhash64("features")))
    # Keep one text per sampled id, so the running total below covers at most max_documents small rows.
    sizes = (
        sample.groupBy("doc_id")
        .agg(F.min(F.struct("variant", "passages")).alias("one"))
        .select("doc_id", "one.*")
    )
    running_total = F.sum("passages").over(
        Window.partitionBy(F.lit(0)).orderBy(id_hash, "doc_id")
    )
    selected_keys = (
        sizes.withColumn("total", running_total)
        .filter(F.col("total") <= max_passages)
        .select("doc_id", "variant")
    )
    return (
        sample.join(F.broadcast(selected_keys), ["doc_id", "variant"])
        .toArrow()
        .sort_by("doc_id")
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with about two thousand weights."""

    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 6000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    The sample collected to the driver has at most ``max_documents`` whole documents and ``max_passages``
    passages, and is independent of partitioning. Invalid labels and null ids are skipped, and multiple labels for
    the same id are averaged. If there are no labelled documents, the model scores every text 0.5.
    """
    sample = _collect_training_sample(
        documents, labels, passage_words, max_documents, max_passages
    )
    values, value_offsets = flatten_lists(sample["features"].combine_chunks())
    features = values.to_numpy().reshape(-1, NUM_FEATURES).astype(np.float64)
    stats_input = features if len(features) else np.zeros((1, NUM_FEATURES))
    mean = stats_input.mean(axis=0)
    stddev = np.maximum(stats_input.std(axis=0), _MIN_STDDEV)
    weights = _fit(
        (features - mean) / stddev,
        value_offsets // NUM_FEATURES,
        sample["label"].to_numpy(),
        seed,
    )
    return QualityModel(passage_words, mean, stddev, weights)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    keep: Sequence[str] = ("doc_id",),
    prefix: str = "",
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1, and per-passage ``attention`` weights in text order.

    The score depends only on the full ``text``; null text is treated as empty. Each input row produces one output
    row, including duplicates and rows with a null id, so empty input gives empty output. A ``keep`` column with the
    same name as an output column is overwritten; use ``prefix`` to avoid the collision.
    """

    def make_scorer() -> TextFeatureFn:
        def score_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            features, offsets = extract_passage_features(texts, model.passage_words)
            forward = ForwardPass(
                model.weights, (features - model.centre) / model.spread, offsets
            )
            return [
                forward.scores,
                list_array(forward.attention.astype(np.float32), offsets),
            ]

        return score_batch

    return map_text_batches(
        documents,
        make_scorer,
        f"{prefix}score double, {prefix}attention array<float>",
        keep,
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    prefix = "_" * max(map(len, documents.columns))
    scored = score_quality(documents, model, documents.columns, prefix)
    return scored.filter(F.col(f"{prefix}score") >= min_score).drop(
        f"{prefix}score", f"{prefix}attention"
    )
