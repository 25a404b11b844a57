"""Term counts per language and source, computed in two passes over the corpus.

The first pass computes exact document frequencies and keeps the frequent terms. Executors build a minimal perfect
hash for each shard of this vocabulary, and the shards are broadcast. The second pass hashes each term to a slot,
verifies it against the key stored there, and increments that slot in a dense array for the current group. Rare terms,
which make up most of the distinct terms, therefore never reach the second shuffle.

The vocabulary grows with the corpus, so only the most frequent terms that fit a byte limit are hashed. If any are left
out, terms missing from the hash tables are counted too and then filtered by a join with the vocabulary.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    ddl_to_arrow_schema,
    binary_array,
    flatten_bytes,
    map_text_batches,
    list_array,
    lengths_to_offsets,
    make_record_batch,
    iter_text_chunks,
    sanitize_text,
)
from wavegrade.llm.corpus import materialize
from wavegrade.llm.perfect_hash import PerfectHash
from wavegrade.llm.words import ALPHANUMERIC_TABLE, Words, hash_spans
from wavegrade.session import get_shuffle_partitions

GROUP = ("lang", "source")
MAX_BROADCAST_BYTES = 64 << 20
SHARD_TERMS = 1 << 14

_LETTERS = bytes(
    0 if chr(byte) in "0123456789" else byte for byte in ALPHANUMERIC_TABLE
)
# Per-term overhead in a hash table: an offset, a slot number and half a seed.
_TERM_BYTES = 16
_FREQUENCIES = "lang string, term string, documents long"
_SHARDS = "lang string, shard long, shards long, seeds array<long>, terms array<string>"
_COUNTS = "lang string, source string, term string, count long"


def select_grouped_texts(documents: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    return documents.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP, "text"))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in ``texts`` and the per-text offsets into it."""
    words = Words.of(texts, _LETTERS)
    return (
        binary_array(words.data[words.data != 0], lengths_to_offsets(words.lengths)),
        words.offsets,
    )


def _hash_for_sharding(terms: pa.Array) -> np.ndarray:
    """Return the non-negative hash used to assign each term to a shard."""
    data, offsets = flatten_bytes(terms)
    return (hash_spans(data, offsets[:-1], np.diff(offsets)) >> np.uint64(1)).view(
        np.int64
    )


def _iter_runs(values: pa.Array) -> Iterator[tuple[str, int, int]]:
    """Yield ``(value, start, end)`` for each run of consecutive equal values."""
    runs = pc.run_end_encode(values)
    for value, (start, end) in zip(
        runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()]), strict=True
    ):
        yield value, start, end


def find_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang``, ``term`` and ``documents`` for terms in at least ``min_documents`` texts of a language.

    ``texts`` is the output of ``select_grouped_texts``.
    """
    schema = ddl_to_arrow_schema(_FREQUENCIES)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            terms, offsets = _tokenize(chunk["text"])
            terms = terms.dictionary_encode()
            langs = chunk["lang"].dictionary_encode()
            num_terms = max(len(terms.dictionary), 1)
            doc_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            doc_term_keys = np.sort(doc_indices * num_terms + terms.indices.to_numpy())
            doc_ids, term_ids = np.divmod(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], num_terms
            )
            lang_ids = langs.indices.to_numpy().astype(np.int64)[doc_ids]
            keys, doc_counts = np.unique(
                lang_ids * num_terms + term_ids, return_counts=True
            )
            columns = [
                langs.dictionary.take(keys // num_terms),
                terms.dictionary.take(keys % num_terms),
                doc_counts,
            ]
            yield make_record_batch(columns, schema)

    grouped = (
        texts.select("lang", "text")
        .mapInArrow(count_documents, _FREQUENCIES)
        .groupBy("lang", "term")
    )
    return grouped.agg(F.sum("documents").alias("documents")).filter(
        F.col("documents") >= min_documents
    )


def _limit_vocabulary(vocabulary: DataFrame, max_bytes: int) -> DataFrame:
    """Filter terms by the lowest power-of-two frequency threshold at which they fit in ``max_bytes``."""
    frequency_bucket = F.length(F.bin("documents"))
    size_bytes = F.sum(F.octet_length("term") + F.octet_length("lang") + _TERM_BYTES)
    for bucket, bucket_bytes in sorted(
        vocabulary.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return vocabulary.filter(frequency_bucket > bucket)
    return vocabulary


def _build_hash_shards(terms: DataFrame, shard_terms: int) -> pa.Table:
    """Shard ``terms`` per language, build each shard's perfect hash on the executors, and collect the results."""
    schema = ddl_to_arrow_schema(_SHARDS)

    def build_shard(shard: pa.Table) -> pa.Table:
        # No seed can separate terms whose hashes collide, so only one of them goes into the table.
        _, unique_indices = np.unique(shard["route"].to_numpy(), return_index=True)
        table = PerfectHash.of(
            shard["term"].take(unique_indices).cast(pa.binary()).to_pylist(),
            range(len(unique_indices)),
        )
        list_columns = (
            list_array(values, [0, len(values)])
            for values in (table.seeds, table.keys.cast(pa.string()))
        )
        key_columns = (
            shard[name].slice(0, 1).combine_chunks()
            for name in ("lang", "shard", "shards")
        )
        return pa.Table.from_batches(
            [make_record_batch([*key_columns, *list_columns], schema)]
        )

    hashed = map_text_batches(
        terms,
        lambda: lambda chunk: [_hash_for_sharding(chunk)],
        "route long",
        ["lang", "term"],
        "term",
    )
    # Safe to broadcast: these languages come from the terms, whose size has already been checked.
    shard_counts = F.broadcast(
        terms.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("shards"))
    )
    sharded = hashed.join(shard_counts, "lang").withColumn(
        "shard", F.col("route") % F.col("shards")
    )
    repartitioned = sharded.repartition(
        get_shuffle_partitions(terms.sparkSession), "lang", "shard"
    )
    return (
        repartitioned.groupBy("lang", "shard")
        .applyInArrow(build_shard, _SHARDS)
        .toArrow()
    )


class _TermIndex:
    """Term-to-slot lookup for one language, with slots numbered consecutively across shards."""

    def __init__(self, shards: Sequence[pa.StructScalar] = ()):
        self._shard_count = shards[0]["shards"].as_py() if shards else 1
        keys = [shard["terms"].values.cast(pa.large_binary()) for shard in shards]
        bounds = pairwise(lengths_to_offsets([len(shard_keys) for shard_keys in keys]))
        self.terms = pa.concat_arrays([pa.array([], pa.large_binary()), *keys])
        self._hashes = {
            shard["shard"].as_py(): PerfectHash(
                shard["seeds"].values.to_numpy(),
                self.terms[start:end],
                np.arange(start, end, dtype=np.int32),
            )
            for shard, (start, end) in zip(shards, bounds, strict=True)
        }

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return the slot of each term, or -1 if it is not in the index."""
        slots = np.full(len(terms), -1)
        shard_ids = _hash_for_sharding(terms) % self._shard_count
        by_shard = np.argsort(shard_ids, kind="stable")
        bounds = lengths_to_offsets(np.bincount(shard_ids))
        for shard, (start, end) in enumerate(pairwise(bounds)):
            if start < end and shard in self._hashes:
                slots[by_shard[start:end]] = self._hashes[shard].find(
                    terms.take(by_shard[start:end])
                )
        return slots


def _build_term_indexes(shards: pa.Table) -> dict[str, _TermIndex]:
    rows = (
        (shard["lang"].as_py(), shard)
        for shard in shards.sort_by("lang").to_struct_array()
    )
    return {
        lang: _TermIndex([shard for _, shard in lang_rows])
        for lang, lang_rows in groupby(rows, itemgetter(0))
    }


def _iter_term_occurrences(
    batches: Iterable[pa.RecordBatch], term_indexes: dict[str, _TermIndex]
) -> Iterator[tuple[tuple[str, str], pa.Array, np.ndarray]]:
    """Yield the group key, the terms in text order and their slots for each run of texts from the same group."""
    for chunk in iter_text_chunks(batches):
        for lang, start, end in _iter_runs(chunk["lang"]):
            terms, offsets = _tokenize(chunk["text"][start:end])
            encoded = terms.dictionary_encode()
            slots = term_indexes.setdefault(lang, _TermIndex()).find(
                encoded.dictionary
            )[encoded.indices.to_numpy()]
            for source, source_start, source_end in _iter_runs(
                chunk["source"][start:end]
            ):
                source_slice = slice(offsets[source_start], offsets[source_end])
                yield (lang, source), terms[source_slice], slots[source_slice]


def _recount(texts: DataFrame, shards: pa.Table, include_unknown: bool) -> DataFrame:
    """Return per-task partial counts of the hashed terms by group, plus all other terms if ``include_unknown``."""
    schema = ddl_to_arrow_schema(_COUNTS)
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(shards)

    def make_batch(
        group: tuple[str, str], terms: pa.Array, counts: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        return make_record_batch(
            [*(pa.repeat(name, len(terms)) for name in group), terms, counts], schema
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_indexes = _build_term_indexes(broadcast_shards.value)
        for group, runs in groupby(
            _iter_term_occurrences(batches, term_indexes), itemgetter(0)
        ):
            hashed_terms = term_indexes[group[0]].terms
            counts = np.zeros(len(hashed_terms), np.int64)
            for _, terms, slots in runs:
                np.add.at(counts, slots[slots >= 0], 1)
                if include_unknown:
                    yield make_batch(
                        group, *pc.value_counts(terms.filter(slots < 0)).flatten()
                    )
            used_slots = np.flatnonzero(counts)
            yield make_batch(group, hashed_terms.take(used_slots), counts[used_slots])

    # Sort by group so that a task holds one group's counts at a time, regardless of the number of groups.
    return texts.sortWithinPartitions(*GROUP).mapInArrow(count_partition, _COUNTS)


def count_terms(
    documents: DataFrame,
    min_documents: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Return a materialized table of ``lang``, ``source``, ``term`` and ``count`` for each group's vocabulary terms.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary consists
    of the terms that occur in at least ``min_documents`` of its documents. ``max_broadcast_bytes`` and ``shard_terms``
    affect only the execution plan, not the result.

    A null text, language or source is treated as an empty string. Texts are not truncated, duplicate rows are each
    counted, other columns are ignored, and empty input returns no rows.
    """
    texts = select_grouped_texts(documents)
    vocabulary = materialize(find_frequent_terms(texts, min_documents), "vocabulary")
    shards = _build_hash_shards(
        _limit_vocabulary(vocabulary, max_broadcast_bytes), shard_terms
    )
    has_unhashed_terms = (
        pc.sum(pc.list_value_length(shards["terms"])).as_py() or 0
    ) < vocabulary.count()
    partial_counts = _recount(texts, shards, has_unhashed_terms)
    # Slot counts are already aggregated per task, so repartition first to skip Spark's map-side partial aggregation.
    partitioned = (
        partial_counts
        if has_unhashed_terms
        else partial_counts.repartition(*GROUP, "term")
    )
    counts = partitioned.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"))
    if has_unhashed_terms:
        counts = counts.join(vocabulary, ["term", "lang"], "left_semi")
    return materialize(counts.select(*GROUP, "term", "count"), "term-counts")
