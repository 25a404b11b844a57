"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document span can contain a fraction ``t`` of those
``s`` shingles only if it contains at least one of any ``s - ceil(t * s) + 1`` of them, so only a prefix of that many
of the rarest is joined. Each match determines the window's start position. Length and position filters prune most
candidates, and the rest are verified word by word. Neither the benchmark nor the texts are broadcast, and full
texts are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    ddl_to_arrow_schema,
    map_text_batches,
    list_array,
    make_record_batch,
    iter_text_chunks,
    sanitize_text,
)
from wavegrade.llm.corpus import (
    DOCUMENT_KEY,
    with_document_key,
    document_key_columns,
    materialize,
)
from wavegrade.llm.membership import build_bloom_filter, probe_bloom_filter
from wavegrade.llm.words import Words

_DOCUMENT_COLUMNS = ("doc_id", *DOCUMENT_KEY)
_COUNTS_SCHEMA = "shingle long, occurrences long"
_PROBES_SCHEMA = "doc_id long, order_id long, text_key long, n_words long, shingle long, position long, context string"


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per sliding window of each item, with ``item_id``, text, word count, shingles and their width."""

    def tokenize_and_shingle(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        widths = np.repeat(np.minimum(words.counts, shingle_words), words.counts)
        shingles = np.zeros(len(widths), np.uint64)
        for width in np.unique(widths):
            shingles[widths == width] = words.shingles(width)[widths == width]
        word_strings = pa.array(
            [words.phrase(i, i + 1) for i in range(len(widths))], pa.string()
        )
        return [
            list_array(word_strings, words.offsets),
            list_array(shingles.view(np.int64), words.offsets),
        ]

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    tokenized = map_text_batches(
        items,
        lambda: tokenize_and_shingle,
        "words array<string>, shingles array<long>",
        ["item_id"],
    )
    size = F.least(F.size("words"), F.lit(window_words))
    width = F.least(F.size("words"), F.lit(shingle_words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start")
    return (
        tokenized.filter(size > 0)
        .select("*", starts)
        .select(
            "item_id",
            F.array_join(F.slice("words", F.col("start"), size), " ").alias("window"),
            size.alias("size"),
            width.alias("width"),
            F.slice("shingles", F.col("start"), size - width + 1).alias("shingles"),
        )
    )


def _filter_shingles(
    words: Words, widths: Sequence[int], bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each shingle that passes the Bloom filter."""
    positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.int64)]
    for width in widths:
        shingles = words.shingles(width).view(np.int64)
        positions.append(probe_bloom_filter(bloom_filter, shingles))
        hashes.append(shingles[positions[-1]])
    return np.concatenate(positions), np.concatenate(hashes)


def _count_corpus_shingles(
    documents: DataFrame, widths: Sequence[int], bloom_filter: np.ndarray
) -> DataFrame:
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            _, shingles = _filter_shingles(
                Words.of(chunk["text"]), widths, bloom_filter
            )
            yield make_record_batch(np.unique(shingles, return_counts=True), schema)

    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _select_prefix_shingles(
    documents: DataFrame,
    windows: DataFrame,
    widths: Sequence[int],
    min_containment: float,
) -> DataFrame:
    """Return the rarest shingles of each distinct window, with their offsets in the window."""
    min_overlap = F.ceil(F.size("shingles") * min_containment - 1e-9)
    distinct_windows = (
        windows.drop("item_id").distinct().withColumn("required", min_overlap)
    )
    shingles = distinct_windows.select(
        "window",
        "size",
        "width",
        "required",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    frequencies = _count_corpus_shingles(
        documents, widths, build_bloom_filter(shingles, "shingle")
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.coalesce("occurrences", F.lit(0)), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    prefix_length = F.col("size") - F.col("width") + 1 - F.col("required") + 1
    return ranked.filter(F.col("rank") <= prefix_length).drop("rank", "occurrences")


def _build_probes(
    documents: DataFrame,
    widths: Sequence[int],
    bloom_filter: np.ndarray,
    context_words: int,
) -> DataFrame:
    """Return one row per document, plus one per prefix shingle occurrence with ``context_words`` words on each side."""
    schema = ddl_to_arrow_schema(_PROBES_SCHEMA)

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, keys = Words.of(chunk["text"]), chunk.columns[:-1]
            yield make_record_batch(
                [*keys, words.counts, *[pa.nulls(len(chunk))] * 3], schema
            )
            positions, shingles = _filter_shingles(words, widths, bloom_filter)
            doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
            starts = np.maximum(positions - context_words, words.offsets[doc_indices])
            ends = np.minimum(
                positions + context_words + 1, words.offsets[doc_indices + 1]
            )
            contexts = [
                words.phrase(start, end)
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
            probe_cols = [
                words.counts[doc_indices],
                shingles,
                positions - words.offsets[doc_indices],
                contexts,
            ]
            yield make_record_batch(
                [*(key.take(doc_indices) for key in keys), *probe_cols], schema
            )

    keyed_docs = documents.select(
        F.col("doc_id").cast("long"),
        *document_key_columns(),
        sanitize_text().alias("text"),
    )
    return keyed_docs.mapInArrow(probe_partition, _PROBES_SCHEMA)


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, context_words: int
) -> DataFrame:
    """Return each window that a document contains, with its starting word position in that document."""
    size = F.col("size")
    width = F.col("width")
    start = F.col("position") - F.col("offset")
    in_bounds = (
        (F.col("n_words") >= size) & (start >= 0) & (start + size <= F.col("n_words"))
    )
    start_in_context = F.least("position", F.lit(context_words)) - F.col("offset")
    candidates = (
        probes.join(prefixes, "shingle")
        .filter(in_bounds)
        .select(
            *_DOCUMENT_COLUMNS,
            *("window", "size", "width", "required"),
            start.alias("start"),
            F.when(
                in_bounds, F.slice(F.split("context", " "), start_in_context + 1, size)
            ).alias("found"),
            F.split("window", " ").alias("sought"),
        )
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), size - width + 1),
        lambda i: F.slice("found", i, width) == F.slice("sought", i, width),
    )
    is_match = (F.col("found") == F.col("sought")) | (
        F.size(matching_positions) >= F.col("required")
    )
    return candidates.filter(is_match).select(
        *_DOCUMENT_COLUMNS, "window", "start", "size"
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document word counts, the matched windows, and the window-to-item mapping."""
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "a shingle must fit a window, and min_containment must be above 0 and at most 1"
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words),
        "benchmark-windows",
    )
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    prefixes = materialize(
        _select_prefix_shingles(documents, windows, widths, min_containment),
        "window-prefixes",
    )
    probes = materialize(
        _build_probes(
            documents, widths, build_bloom_filter(prefixes, "shingle"), window_words - 1
        ),
        "window-probes",
    )
    word_counts = probes.filter(F.col("shingle").isNull()).select(
        *_DOCUMENT_COLUMNS, "n_words"
    )
    return (
        word_counts,
        _verify_candidates(probes, prefixes, window_words - 1),
        windows.select("window", "item_id"),
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` and the ``item_ids`` for each document.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It
    matches a document span of the same length that contains at least ``min_containment`` of its shingles at the
    same offsets; 1.0 requires the same words in the same order. ``n_hit`` counts the words covered by a match.
    Spans are zero-based, end-exclusive word offsets, and ``item_ids`` is a sorted array of distinct strings.

    A null or empty text has no words, and such an item has no windows. An item with a null id can match but is not
    listed. Rows with the same id (including null) and text are deduplicated. Texts are never truncated, and other
    columns are ignored. An empty benchmark yields no matches, and an empty corpus yields no rows.
    """
    word_counts, matches, window_items = _find_matches(
        documents, benchmark, window_words, shingle_words, min_containment
    )
    match_span = F.struct(
        "start", (F.col("start") + F.col("size") - 1).alias("last")
    ).alias("stretch")
    hits = matches.join(window_items, "window").select(
        *_DOCUMENT_COLUMNS, match_span, "item_id"
    )
    aggregated = (
        word_counts.unionByName(hits, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set("stretch").alias("stretches"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    covered_positions = F.flatten(
        F.transform("stretches", lambda span: F.sequence(span["start"], span["last"]))
    )
    hit_positions = F.col("hit")
    starts = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return aggregated.withColumn(
        "hit", F.array_sort(F.array_distinct(covered_positions))
    ).select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` matches. Other rows, including duplicates, are unchanged."""
    _, matches, _ = _find_matches(
        documents, benchmark, window_words, shingle_words, min_containment
    )
    contaminated_keys = materialize(
        matches.select(*DOCUMENT_KEY).distinct(), "contaminated"
    )
    return (
        with_document_key(documents)
        .join(contaminated_keys, list(DOCUMENT_KEY), "left_anti")
        .select("row.*")
    )
