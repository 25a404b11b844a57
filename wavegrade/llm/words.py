"""Split a chunk of texts into words and word shingles, represented as arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wavegrade.llm.batches import flatten_bytes, lengths_to_offsets

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BYTES = np.arange(256, dtype=np.uint8)
_IS_UPPERCASE = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_TO_LOWERCASE = np.where(_IS_UPPERCASE, _BYTES + 32, _BYTES).astype(np.uint8)
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Translation tables that lowercase ASCII letters and map every separator to a zero byte.
ALPHANUMERIC_TABLE = (
    np.where(_IS_WORD_BYTE, _TO_LOWERCASE, 0).astype(np.uint8).tobytes()
)
NON_WHITESPACE_TABLE = (
    np.where(_BYTES > ord(" "), _TO_LOWERCASE, 0).astype(np.uint8).tobytes()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in eight-byte blocks."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = np.maximum((lengths + 7) >> 3, 1)
    block_offsets = lengths_to_offsets(block_counts)
    span_idx = np.repeat(np.arange(len(starts)), block_counts)
    byte_offsets = (np.arange(block_offsets[-1]) - block_offsets[span_idx]) << 3
    remaining_bytes = lengths[span_idx] - byte_offsets
    values = (
        uint64_windows[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(values + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA),
        block_offsets[:-1],
    )


@dataclass(frozen=True)
class Words:
    """All words of a chunk in text order; the words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = ALPHANUMERIC_TABLE
    ) -> "Words":
        """Split ``texts`` into words.

        By default a word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
        """
        raw_bytes, text_offsets = flatten_bytes(texts)
        data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
        in_word = data != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            data,
            starts,
            lengths,
            np.searchsorted(starts, text_offsets),
            hash_spans(data, starts, lengths),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncating shingles at the end of their text."""
        remaining_words = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        shingle_hashes = self.hashes.copy()
        for shift in range(1, width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes[:-shift] += self.hashes[shift:] * (
                remaining_words[:-shift] > shift
            )
        return mix64(shingle_hashes)

    def phrase(self, start: int, end: int) -> str:
        """Join the words from ``start`` to ``end`` (exclusive) of one text with single spaces."""
        phrase_bytes = self.data[
            self.starts[start] : self.starts[end - 1] + self.lengths[end - 1]
        ].tobytes()
        return b" ".join(filter(None, phrase_bytes.split(b"\0"))).decode()
