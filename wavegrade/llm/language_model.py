"""Naive Bayes language classifier over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    ddl_to_arrow_schema,
    flatten_bytes,
    make_record_batch,
    iter_text_chunks,
    sanitize_text,
)
from wavegrade.llm.corpus import sample_by_hash

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Sentinel feature for positions whose trigram is not centred on a letter.
_NULL_FEATURE = _NUM_FEATURES
# Translation table that lowercases ASCII letters, keeps non-ASCII bytes and maps everything else to 0.
_LETTER_TABLE = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower()) if chr(byte).isalpha() else 0
    for byte in range(256)
)
# Interpolation weight of the cross-language background distribution, which covers trigrams unseen in a language.
_SMOOTHING_WEIGHT = 0.05
_COUNTS_SCHEMA = "lang string, feature int, count long"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature of the trigram centred on each byte, and the offsets that delimit the texts."""
    data, offsets = flatten_bytes(texts)
    letters = np.frombuffer(data.tobytes().translate(_LETTER_TABLE), np.uint8).astype(
        np.uint32
    )
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    non_empty = np.diff(offsets) > 0
    prev_letters[offsets[:-1][non_empty]], next_letters[offsets[1:][non_empty] - 1] = (
        0,
        0,
    )
    hashes = (
        (prev_letters << 16 | letters << 8 | next_letters) * np.uint32(0x9E3779B1)
    ) >> (32 - _FEATURE_BITS)
    return np.where(letters > 0, hashes, _NULL_FEATURE), offsets


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each feature in each language. Uses 256 KB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods, shifted so the maximum is 0, and its letter byte count."""
        features, offsets = _features(texts)
        features, non_empty = np.append(features, _NULL_FEATURE), np.diff(offsets) > 0

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets[:-1], dtype=np.float64) * non_empty

        # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting the evidence.
        scores = (
            np.column_stack(
                [
                    sum_per_text(log_probs[features])
                    for log_probs in self.log_probabilities
                ]
            )
            / 3
        )
        return scores - scores.max(axis=1, keepdims=True), sum_per_text(
            features != _NULL_FEATURE
        ).astype(np.int64)


def train_language_model(
    labelled_df: DataFrame, max_documents: int = 20_000, max_languages: int = 200
) -> LanguageModel:
    """Train on about ``max_documents`` full texts from ``labelled_df`` (``text``, ``lang`` and optionally ``doc_id``).

    Rows are sampled by a hash of id and text, so a large group of duplicates is sampled proportionally rather than
    all or nothing. Spark counts the trigrams, and at most one row per language and feature is collected. Rows with a
    null language are skipped. With no training text, the model's only language is ``und`` (undetermined).
    """
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features, offsets = _features(chunk["text"])
            features_by_language = defaultdict(list)
            for i, language in enumerate(chunk["lang"].to_pylist()):
                features_by_language[language].append(
                    features[offsets[i] : offsets[i + 1]]
                )
            for language, feature_arrays in features_by_language.items():
                counts = np.bincount(
                    np.concatenate(feature_arrays), minlength=_NUM_FEATURES
                )[:_NUM_FEATURES]
                observed = np.flatnonzero(counts)
                yield make_record_batch(
                    [[language] * len(observed), observed, counts[observed]], schema
                )

    sample_key = F.struct(
        *(name for name in ("doc_id", "text") if name in labelled_df.columns)
    )
    sampled = sample_by_hash(
        labelled_df.filter(F.col("lang").isNotNull()), sample_key, max_documents
    )
    training_df = sampled.select(
        F.lower("lang").alias("lang"), sanitize_text().alias("text")
    )
    counts_df = (
        training_df.mapInArrow(count_features, _COUNTS_SCHEMA)
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    table = counts_df.limit(max_languages * _NUM_FEATURES + 1).toArrow()
    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not len(languages):
        return LanguageModel(("und",), np.zeros((1, _NUM_FEATURES + 1), np.float32))
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts[language_indices, table["feature"].to_numpy()] = table["count"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * (
        probs.mean(axis=0) + 1 / _NUM_FEATURES
    ) / 2
    return LanguageModel(
        tuple(languages), np.pad(np.log(smoothed), ((0, 0), (0, 1))).astype(np.float32)
    )
