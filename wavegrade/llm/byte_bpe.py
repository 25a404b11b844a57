"""Byte-level BPE with a two-tier lookup.

A regex splits each text into pre-tokens. A minimal perfect hash resolves those that are already a single token;
the rest are merged from their bytes with a heap over a linked list, which takes ``n log n`` steps even for a
pre-token of a million bytes. Encoding and decoding are both map-only, so a failed task can simply be retried.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wavegrade.llm.batches import (
    TextFeatureFn,
    binary_array,
    flatten_bytes,
    map_text_batches,
    list_array,
    flatten_lists,
    named,
)
from wavegrade.llm.perfect_hash import PerfectHash
from wavegrade.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter

# Limits of the per-task merge cache: the number of entries, and the size of a cached pre-token in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 400_000, 64
_REPLACEMENT = "\ufffd".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's ranks, which are also its token ids. Its size depends on the rank file, not the corpus."""

    ranks: Mapping[bytes, int]
    whole_tokens: PerfectHash
    # Token bytes indexed by id; the last entry is the replacement for unknown ids.
    spellings: pa.Array
    pattern: str
    split: Splitter


def build_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary from token ranks and a split pattern whose matches must cover any input text."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    id_to_token = [_REPLACEMENT] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        id_to_token[rank] = token
    token_index = PerfectHash.of(list(ranks), list(ranks.values()))
    return Vocabulary(
        dict(ranks),
        token_index,
        pa.array(id_to_token, pa.large_binary()),
        pattern,
        make_splitter(pattern),
    )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> array:
    """Return the token ids of ``piece`` by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    size, get_rank = len(piece), ranks.get
    # Parts are indexed by start offset. An end of 0 marks a part merged into its predecessor, or the sentinel.
    ends = [*range(1, size + 1), 0]
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return array(
        "i", [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
    )


class CachedMerger:
    """Wraps ``merge_bytes`` with an LRU cache, stored in Arrow arrays to avoid per-entry Python objects."""

    def __init__(self, ranks: Mapping[bytes, int], capacity: int = _REMEMBERED):
        self._ranks, self._capacity = ranks, capacity
        self.remembered = self._merged(pa.array([], pa.large_binary()))

    def _merged(self, pieces: pa.Array) -> pa.RecordBatch:
        ids, offsets = array("i"), [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            ids += merge_bytes(self._ranks, piece)
            offsets.append(len(ids))
        return pa.record_batch(
            {
                "piece": pieces,
                "ids": list_array(np.frombuffer(ids, np.int32), np.array(offsets)),
            }
        )

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token in ``pieces``, which must not contain duplicates."""
        is_requested = pc.is_in(self.remembered["piece"], pieces)
        hits = self.remembered.filter(is_requested)
        unused = self.remembered.filter(pc.invert(is_requested))
        misses = pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        results = pa.concat_batches([hits, self._merged(misses)])
        cacheable = results.filter(
            pc.less_equal(pc.binary_length(results["piece"]), _REMEMBERED_BYTES)
        )
        self.remembered = pa.concat_batches([cacheable, unused]).slice(
            0, self._capacity
        )
        return results["ids"].take(pc.index_in(pieces, results["piece"]))


class Encoder:
    """Per-task encoder that looks up each distinct pre-token once per chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = vocabulary.split
        self._whole_tokens = vocabulary.whole_tokens
        self._merge = CachedMerger(vocabulary.ranks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, piece_offsets = self._split(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        piece_indices = dict_encoded.indices.to_numpy()
        token_ids = self._whole_tokens.find(distinct)
        misses = np.flatnonzero(token_ids < 0)
        singletons = list_array(
            token_ids.astype(np.int32), np.arange(len(token_ids) + 1)
        )
        lookup = pa.concat_arrays([singletons, self._merge(distinct.take(misses))])
        rows = np.arange(len(token_ids))
        rows[misses] = np.arange(len(token_ids), len(lookup))
        ids, id_offsets = flatten_lists(lookup.take(rows[piece_indices]))
        return list_array(ids, id_offsets[piece_offsets])


def _decode_ids(spellings: pa.Array, id_lists: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(id_lists)
    ids = values.fill_null(-1).to_numpy()
    unknown_id = len(spellings) - 1
    data, byte_offsets = flatten_bytes(
        spellings.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each ``text``, without truncation or special tokens.

    ``with_decoded`` adds a ``decoded`` column with the bytes that the ids decode to. A null or empty text has no
    ids. Each input row yields one output row, including duplicates and rows with a null id; empty input yields
    empty output. Other columns are ignored, and a result column replaces any ``keep`` column with the same name.
    """

    def make_encode_fn() -> TextFeatureFn:
        encoder = Encoder(vocabulary)

        def encode_chunk(texts: pa.Array) -> list[pa.Array]:
            ids = encoder(texts)
            return (
                [ids, _decode_ids(vocabulary.spellings, ids)] if with_decoded else [ids]
            )

        return encode_chunk

    return map_text_batches(
        documents,
        make_encode_fn,
        "ids array<int>" + (", decoded binary" if with_decoded else ""),
        keep,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the bytes ``decoded`` from each row's ``ids``.

    The result is binary because a truncated id list may end in the middle of a character. A null list decodes to
    empty bytes, and a null or unknown id to U+FFFD. Rows and columns are handled as in ``encode``.
    """
    passthrough_cols = [named(name) for name in keep if name.lower() != "decoded"]
    schema = StructType(
        [
            *encoded.select(*passthrough_cols).schema.fields,
            StructField("decoded", BinaryType()),
        ]
    )
    names = schema.names
    id_to_token = vocabulary.spellings

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], _decode_ids(id_to_token, batch.columns[-1])],
                names=names,
            )

    aliased_cols = [
        column.alias(f"kept_{i}") for i, column in enumerate(passthrough_cols)
    ]
    return encoded.select(*aliased_cols, F.col("ids").cast("array<int>")).mapInArrow(
        decode_partition, schema
    )
