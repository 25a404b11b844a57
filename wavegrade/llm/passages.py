"""Splits texts into passages and extracts a fixed-size, vocabulary-independent feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from wavegrade.llm.batches import flatten_bytes, lengths_to_offsets
from wavegrade.llm.words import NON_WHITESPACE_TABLE, GOLDEN_GAMMA, Words, mix64

# Byte groups whose relative frequencies are used as features; all remaining bytes form one extra group.
_BYTE_GROUPS = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_NUM_BYTE_GROUPS = len(_BYTE_GROUPS) + 1
_BYTE_TO_GROUP = bytes(
    next(
        (group for group, members in enumerate(_BYTE_GROUPS) if chr(byte) in members),
        _NUM_BYTE_GROUPS - 1,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
NUM_FEATURES = _NUM_BYTE_GROUPS + _WORD_LENGTH_BINS + 5


def _mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occurred earlier. Each key's index replaces its low bits, so a single plain sort is enough."""
    index_mask = np.uint64((1 << 28) - 1)
    sorted_keys = np.sort((keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[
        sorted_keys[1:][(sorted_keys[1:] ^ sorted_keys[:-1]) <= index_mask] & index_mask
    ] = True
    return is_duplicate


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int, num_passages: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` values per passage, and the row offsets of each text's passages.

    Each text is split evenly into passages of at most ``passage_words`` words; a text without words is one passage.
    The features are byte group and word length frequencies, three repetition rates, and passage and text length.
    """
    data, text_offsets = flatten_bytes(texts)
    words = Words.of(texts, NON_WHITESPACE_TABLE)
    word_counts, text_ids = words.counts, words.owners
    passages_per_text = np.maximum(-(-word_counts // passage_words), 1)
    offsets = lengths_to_offsets(passages_per_text)
    num_passages = offsets[-1]
    word_positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        offsets[text_ids]
        + word_positions * passages_per_text[text_ids] // word_counts[text_ids]
    )
    passage_sizes = np.bincount(passage_ids, minlength=num_passages)

    byte_offsets = np.append(words.starts, len(data))[lengths_to_offsets(passage_sizes)]
    byte_offsets[offsets] = text_offsets
    groups = np.frombuffer(data.tobytes().translate(_BYTE_TO_GROUP), np.uint8)
    byte_freqs = _sqrt_frequencies(
        np.repeat(np.arange(num_passages), np.diff(byte_offsets)),
        groups,
        _NUM_BYTE_GROUPS,
        num_passages,
    )
    length_freqs = _sqrt_frequencies(
        passage_ids,
        np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
        _WORD_LENGTH_BINS,
        num_passages,
    )

    def repetition_rate(keys: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
        is_duplicate = _mark_duplicates(
            mix64(keys + scope_ids.astype(np.uint64) * GOLDEN_GAMMA)
        )
        return np.bincount(
            passage_ids[is_duplicate], minlength=num_passages
        ) / np.maximum(passage_sizes, 1)

    rates = [
        repetition_rate(words.hashes, passage_ids),
        repetition_rate(words.shingles(2), passage_ids),
        repetition_rate(words.shingles(4), text_ids),
    ]
    log_lengths = [
        np.log1p(passage_sizes) / 4,
        np.repeat(np.log1p(word_counts), passages_per_text) / 8,
    ]
    return (
        np.column_stack([byte_freqs, length_freqs, *rates, *log_lengths]).astype(
            np.float32
        ),
        offsets,
    )
