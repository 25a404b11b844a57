"""ProbMinHash (Ertl, 2020): signatures whose per-register collision rate is the probability Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wavegrade.llm.batches import flatten_bytes
from wavegrade.llm.words import GOLDEN_GAMMA, Words, hash_spans, mix64

# Shingle hashes are truncated to 48 bits, with the text index in the high bits, so that one sort groups by both.
_SHINGLE_BITS = np.uint64(48)
MAX_TEXTS = 1 << 16
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class Bags:
    """Shingle multisets for a batch of texts: each text's distinct shingle hashes, sorted, and their counts."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Shingle ``texts``. A text shorter than ``shingle_words`` is one shingle, using its raw bytes if it has no words."""
        if len(texts) >= MAX_TEXTS:
            raise ValueError(f"at most {MAX_TEXTS - 1} texts fit in one chunk")
        words = Words.of(texts)
        text_ids, word_counts = words.owners, words.counts
        is_shingle_start = (
            np.arange(len(text_ids)) - words.offsets[text_ids]
            <= np.maximum(word_counts - shingle_words, 0)[text_ids]
        )
        data, text_offsets = flatten_bytes(texts)
        wordless_ids = np.flatnonzero(word_counts == 0)
        byte_hashes = mix64(
            hash_spans(
                data, text_offsets[wordless_ids], np.diff(text_offsets)[wordless_ids]
            )
        )
        hashes = np.concatenate(
            (words.shingles(shingle_words)[is_shingle_start], byte_hashes)
        )
        text_ids = np.concatenate((text_ids[is_shingle_start], wordless_ids)).astype(
            np.uint64
        )
        keys = np.sort(
            (text_ids << _SHINGLE_BITS) | (hashes >> (np.uint64(64) - _SHINGLE_BITS))
        )
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[run_starts]
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint64) << _SHINGLE_BITS
        )
        elements = keys & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1))
        return cls(elements, np.diff(run_starts, append=len(hashes)), offsets)

    def fingerprints(self) -> np.ndarray:
        """Return one hash per text, equal for texts with the same shingles and weights."""
        return np.add.reduceat(
            mix64(self.elements + self.weights.astype(np.uint64) * GOLDEN_GAMMA),
            self.offsets[:-1],
        )

    def similarity(self, left_index: int, right_index: int) -> float:
        """Return the exact probability Jaccard similarity of two texts, which is plain Jaccard if no shingle repeats."""
        left, right = (
            slice(*self.offsets[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.elements[right], self.elements[left]) % (
            right.stop - right.start
        )
        is_shared = self.elements[right][positions] == self.elements[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # In this order, max(x_j / x_i, y_j / y_i) is the first term for all j > i and the second term otherwise.
        x_after = self.weights[left].sum() - np.cumsum(x)
        y_up_to = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float((1 / (x_after / x + y_up_to / y)).sum())

    def odds_of_own(self, labels: np.ndarray) -> np.ndarray:
        """Return each text's unshared odds: the weight of shingles found only in its class over its remaining weight."""
        _, shingle_ids = np.unique(self.elements, return_inverse=True)
        element_labels = np.repeat(labels, np.diff(self.offsets))
        reference_labels = np.empty(len(shingle_ids), labels.dtype)
        reference_labels[shingle_ids] = element_labels
        is_shared = (
            np.bincount(shingle_ids, element_labels != reference_labels[shingle_ids])[
                shingle_ids
            ]
            > 0
        )
        shared, unshared = (
            np.add.reduceat(self.weights * mask, self.offsets[:-1])
            for mask in (is_shared, ~is_shared)
        )
        return np.divide(
            unshared, shared, out=np.full(len(unshared), np.inf), where=shared > 0
        )

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return, for each text and register, a hash of the shingle with the earliest arrival time.

        Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned to a random
        register. Sampling stops for a shingle once its time passes the largest register minimum, since it can no
        longer update any register.
        """
        num_texts = len(self.offsets) - 1
        min_arrivals = np.full(num_texts * num_registers, np.inf)
        min_elements = np.zeros(num_texts * num_registers, np.uint64)
        elements = self.elements
        inverse_weights = 1 / self.weights
        text_ids = np.repeat(np.arange(num_texts), np.diff(self.offsets))
        last_arrivals = np.zeros(len(elements))
        num_drawn = 0
        while len(elements):
            # The few shingles of a short text need hundreds of arrivals each, so later iterations draw several at once.
            draws = np.arange(
                num_drawn + 1, num_drawn + 1 + max(1, num_drawn // 3), dtype=np.uint64
            )
            bits = mix64(draws[:, None] * GOLDEN_GAMMA + elements)
            uniform = ((bits >> _HALF_WORD_BITS).view(np.int64) + 0.5) / 2**32
            arrivals = (
                last_arrivals - np.cumsum(np.log(uniform), axis=0) * inverse_weights
            )
            slots = (
                (bits & np.uint64(2**32 - 1)) * np.uint64(num_registers)
                >> _HALF_WORD_BITS
            ).view(np.int64) + text_ids * num_registers
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            draw_index, element_index = np.nonzero(min_arrivals[slots] == arrivals)
            min_elements[slots[draw_index, element_index]] = elements[element_index]
            active = np.flatnonzero(
                arrivals[-1]
                < min_arrivals.reshape(num_texts, num_registers).max(axis=1)[text_ids]
            )
            elements = elements[active]
            inverse_weights = inverse_weights[active]
            text_ids = text_ids[active]
            last_arrivals = arrivals[-1, active]
            num_drawn = num_drawn + len(draws)
        return mix64(
            min_elements.reshape(num_texts, num_registers)
            + np.arange(num_registers, dtype=np.uint64) * GOLDEN_GAMMA
        )


def _register_shifts_and_mask(rows_per_band: int) -> tuple[np.ndarray, np.uint64]:
    bits = 64 // rows_per_band
    return np.arange(rows_per_band, dtype=np.uint64) * np.uint64(bits), np.uint64(
        (1 << bits) - 1
    )


def pack_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Pack each band into one 64-bit word by concatenating the low bits of its registers."""
    shifts, mask = _register_shifts_and_mask(rows_per_band)
    fields = (signatures.reshape(len(signatures), -1, rows_per_band) & mask) << shifts
    return np.bitwise_or.reduce(fields, axis=2).view(np.int64)


def unpack_bands(bands: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Unpack bands into their registers, truncated to 16 bits."""
    shifts, mask = _register_shifts_and_mask(rows_per_band)
    return (
        ((bands.view(np.uint64)[:, :, None] >> shifts) & mask)
        .astype(np.uint16)
        .reshape(len(bands), -1)
    )
