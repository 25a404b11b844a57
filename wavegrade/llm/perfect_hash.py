"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wavegrade.llm.batches import flatten_bytes, lengths_to_offsets
from wavegrade.llm.words import GOLDEN_GAMMA, hash_spans, mix64

_KEYS_PER_BUCKET = 2
_SEED_BATCH_SIZE = 32


def _hashes(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    return mix64(hash_spans(data, offsets[:-1], np.diff(offsets)))


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (
        mix64(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA) % np.uint64(size)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys to ``n`` slots without collisions.

    Each bucket stores the seed that hashes its keys to their slots. A single-key bucket instead stores the bitwise
    complement of the slot index.
    """

    seeds: np.ndarray
    keys: pa.Array
    values: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes], values: Sequence[int]) -> "PerfectHash":
        """Build the table from one or more unique keys and their non-negative values."""
        key_array = pa.array(keys, pa.large_binary())
        size = len(keys)
        hashes = _hashes(key_array)
        if len(np.unique(hashes)) < size:
            raise ValueError("two keys are equal or have the same hash")
        seeds = np.zeros(size // _KEYS_PER_BUCKET + 1, np.int64)
        buckets = (hashes % np.uint64(len(seeds))).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=len(seeds))
        keys_by_bucket = np.argsort(buckets, kind="stable")
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        slot_to_key = np.full(size, -1)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            key_indices = keys_by_bucket[
                bucket_offsets[bucket] : bucket_offsets[bucket + 1]
            ]
            for first_seed in count(0, _SEED_BATCH_SIZE):
                slots = _compute_slots(
                    hashes[key_indices],
                    np.arange(first_seed, first_seed + _SEED_BATCH_SIZE)[:, None],
                    size,
                )
                candidates = np.flatnonzero((slot_to_key[slots] < 0).all(axis=1))
                seed_index = next(
                    (
                        i
                        for i in candidates
                        if len(set(slots[i].tolist())) == len(key_indices)
                    ),
                    None,
                )
                if seed_index is not None:
                    seeds[bucket], slot_to_key[slots[seed_index]] = (
                        first_seed + seed_index,
                        key_indices,
                    )
                    break
        singleton_buckets = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        seeds[singleton_buckets], slot_to_key[free_slots] = (
            ~free_slots,
            keys_by_bucket[bucket_offsets[singleton_buckets]],
        )
        return cls(
            seeds,
            key_array.take(slot_to_key),
            np.asarray(values, np.int32)[slot_to_key],
        )

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or -1 if the key is not in the table."""
        hashes = _hashes(keys)
        seeds = self.seeds[hashes % np.uint64(len(self.seeds))]
        slots = np.where(
            seeds < 0, ~seeds, _compute_slots(hashes, seeds, len(self.values))
        )
        is_match = pc.equal(
            self.keys.take(slots), keys.cast(pa.large_binary())
        ).to_numpy(zero_copy_only=False)
        return np.where(is_match, self.values[slots], -1)
