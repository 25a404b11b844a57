"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2003).

Candidates are stored once, range-partitioned into blocks by descending norm. The highest-norm candidates (the seeds)
give each query a lower bound on its k-th score, and the query is routed only to blocks whose norms are large enough to
reach that bound. Each task sorts one block's per-dimension lists and streams the queries against them. It scans the
lists from both ends and stops early for a query once no unseen row can reach its lower bound or its k-th score. Spark
then merges the per-block results.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavegrade.llm.batches import (
    ddl_to_arrow_schema,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
    make_record_batch,
)
from wavegrade.session import materialize, create_empty_df

_MATCH = "query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)
_EXACT_IN_DOUBLE = 2**53
# Initial and maximum number of rows scanned between threshold checks; the step doubles after each check.
_FIRST_STEP, _LONGEST_STEP = 32, 1024
# Number of highest-norm candidates, in addition to ``k``, sent to every task to compute the lower bounds.
_SEEDS = 1024
# Lower bounds and norms are doubles, so this relative tolerance keeps rounding errors from pruning a match.
_SLACK = 1e-9


def quantize(vector: Column, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def _iter_sorted_access(
    rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Yield chunks of row indices in the order they are first seen when scanning all sorted lists from both ends.

    Each chunk comes with the per-dimension minimum and maximum that any unseen row can still have.
    """
    num_rows = len(rows)
    sorted_lists = np.argsort(rows, axis=0, kind="stable")
    depths = np.empty_like(sorted_lists)
    np.put_along_axis(
        depths,
        sorted_lists,
        np.minimum(np.arange(num_rows), np.arange(num_rows)[::-1])[:, None],
        axis=0,
    )
    min_depths = depths.min(axis=1)
    order = np.argsort(min_depths, kind="stable")
    dimensions = np.arange(rows.shape[1])
    start, step = 0, _FIRST_STEP
    while start + step < num_rows:
        depth = min_depths[order[start + step]]
        yield order[start : start + step], rows[sorted_lists[depth], dimensions], rows[
            sorted_lists[-1 - depth], dimensions
        ]
        start = start + step
        step = min(2 * step, _LONGEST_STEP)
    yield order[start:], None, None


class SortedLists:
    """One block's rows and their precomputed sorted-access order, which is shared by all queries."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self._portions = list(_iter_sorted_access(rows))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top ``k`` row indices, their scores, and the total number of scores computed.

        Ties go to the lower row index. Query ``i`` skips row ``excluded_rows[i]`` and any row that scores below
        ``lower_bounds[i]``. Unfilled positions hold the number of rows as a sentinel.
        """
        max_abs_values = [
            max(int(matrix.max()), -int(matrix.min()))
            for matrix in (queries, self.rows)
        ]
        max_abs_score = max_abs_values[0] * max_abs_values[1] * self.rows.shape[1]
        exact_dtype = np.float64 if max_abs_score < _EXACT_IN_DOUBLE else object
        queries = queries.astype(exact_dtype)
        best_rows = np.full((len(queries), k), len(self.rows))
        best_scores = np.repeat(lower_bounds[:, None], k, axis=1).astype(exact_dtype)
        active, num_computed = np.arange(len(queries)), 0
        for chunk, unseen_min, unseen_max in self._portions:
            scores = queries[active] @ self.rows[chunk].astype(exact_dtype).T
            num_computed += scores.size
            kth_score = best_scores[active, -1]
            kth_row = best_rows[active, -1]
            query_idx, chunk_idx = np.nonzero(scores >= kth_score[:, None])
            hit_rows = chunk[chunk_idx]
            hit_scores = scores[query_idx, chunk_idx]
            qualifies = (
                (hit_scores > kth_score[query_idx]) | (hit_rows < kth_row[query_idx])
            ) & (hit_rows != excluded_rows[active[query_idx]])
            query_idx = np.concatenate(
                (np.repeat(np.arange(len(active)), k), query_idx[qualifies])
            )
            hit_rows = np.concatenate((best_rows[active].ravel(), hit_rows[qualifies]))
            hit_scores = np.concatenate(
                (best_scores[active].ravel(), hit_scores[qualifies])
            )
            order = np.lexsort((hit_rows, -hit_scores, query_idx))
            top_idx = order[
                np.searchsorted(query_idx[order], np.arange(len(active)))[:, None]
                + np.arange(k)
            ]
            best_rows[active], best_scores[active] = (
                hit_rows[top_idx],
                hit_scores[top_idx],
            )
            if unseen_min is None:
                break
            weights = queries[active]
            threshold = np.maximum(weights, 0) @ unseen_max.astype(exact_dtype)
            threshold += np.minimum(weights, 0) @ unseen_min.astype(exact_dtype)
            # Continue on equality: an unseen row that matches the k-th score could still win the tie-break.
            active = active[threshold >= best_scores[active, -1]]
            if not len(active):
                break
        return best_rows, best_scores, num_computed


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded to the largest dimension, or truncated or padded to ``width``."""
    values, offsets = flatten_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), max(sizes.max(initial=1), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.to_numpy()
    return matrix[:, :width]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid.groupBy("id").agg(F.min("vector").alias("vector")))


def _routed(
    queries: DataFrame,
    seeds: np.ndarray,
    blocks: np.ndarray,
    longest: np.ndarray,
    k: int,
) -> DataFrame:
    """Replicate each query to every block whose maximum norm (``longest``) can reach its lower bound (``floor``)."""
    fields = "id long, vector array<long>, floor double, blocks array<int>"
    schema, seeds = ddl_to_arrow_schema(fields), seeds.astype(np.float64)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _LONGEST_STEP):
            norms = np.linalg.norm(
                _to_padded_matrix(batch["vector"]).astype(np.float64), axis=1
            )
            lower_bounds = np.full(len(batch), -np.inf)
            if len(seeds) > k:
                # One of the top seeds may be the query itself, so use the (k + 1)-th score as the lower bound.
                scores = np.partition(
                    _to_padded_matrix(batch["vector"], seeds.shape[1]) @ seeds.T,
                    -k - 1,
                    axis=1,
                )
                lower_bounds = scores[:, -k - 1] - norms * longest[0] * _SLACK
            required_norms = np.divide(
                lower_bounds, norms, out=np.zeros(len(batch)), where=norms > 0
            )
            block_counts = np.searchsorted(-longest, -required_norms, side="right")
            target_blocks = list_array(
                blocks[expand_ranges(np.zeros_like(block_counts), block_counts)],
                lengths_to_offsets(block_counts),
            )
            yield make_record_batch(
                [batch["id"], batch["vector"], lower_bounds, target_blocks], schema
            )

    return queries.mapInArrow(route_queries, fields).select(
        "id", "vector", "floor", F.explode("blocks").alias("block")
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _search_block(
    batches: Iterator[pa.RecordBatch],
    k: int,
    exclude_own_id: bool,
    query_block: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for one partition, buffering its candidates and streaming its queries.

    Candidates must come first, sorted by id, and are identified by a null ``floor``.
    """
    candidate_batches, first_queries = [], []
    for batch in batches:
        candidate_batches.append(batch.slice(0, batch["floor"].null_count))
        if len(candidate_batches[-1]) < len(batch):
            first_queries.append(batch.slice(len(candidate_batches[-1])))
            break
    if not first_queries:
        return
    block = pa.Table.from_batches(candidate_batches)
    ids = block["id"].to_numpy()
    sorted_lists = SortedLists(_to_padded_matrix(block["vector"].combine_chunks()))
    for query_batch in _slice_batches(chain(first_queries, batches), query_block):
        query_ids = query_batch["id"].to_numpy()
        vectors = _to_padded_matrix(query_batch["vector"], sorted_lists.rows.shape[1])
        positions = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
        excluded_rows = np.where(
            (ids[positions] == query_ids) & exclude_own_id, positions, -1
        )
        rows, scores, _ = sorted_lists.search(
            vectors, min(k, len(ids)), excluded_rows, query_batch["floor"].to_numpy()
        )
        query_idx, rank = np.nonzero(rows < len(ids))
        clipped_scores = (
            scores[query_idx, rank].clip(_LONG.min, _LONG.max).astype(np.int64)
        )
        yield make_record_batch(
            [query_ids[query_idx], ids[rows[query_idx, rank]], clipped_scores], schema
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    query_block: int = 2048,
    candidate_block: int = 65536,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller
    ``vec_id``. Rows with a null id, vector or component are dropped, and duplicate ids keep the lexicographically
    smallest vector. Shorter vectors are zero-padded. Scores that overflow 64 bits are clamped. If either input is
    empty, so is the result. The block sizes bound per-task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    candidate_count = candidates.count()
    if not candidate_count:
        return create_empty_df(spark, StructType.fromDDL(_MATCH))
    # Fewer blocks would leave cores idle, while more would increase query replication.
    num_blocks = max(
        math.ceil(candidate_count / candidate_block),
        spark.sparkContext.defaultParallelism,
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    with_norms = candidates.withColumn("length", norm)
    by_norm_desc = (F.desc("length"), "id")
    partitioned = materialize(
        with_norms.repartitionByRange(num_blocks, *by_norm_desc).withColumn(
            "block", F.spark_partition_id()
        )
    )
    blocks, max_norms = map(
        np.array,
        zip(*sorted(partitioned.groupBy("block").agg(F.max("length")).collect())),
    )
    seeds = _to_padded_matrix(
        partitioned.orderBy(*by_norm_desc)
        .limit(k + _SEEDS)
        .toArrow()["vector"]
        .combine_chunks()
    )

    combined = partitioned.drop("length").unionByName(
        _routed(queries, seeds, blocks, max_norms, k), allowMissingColumns=True
    )
    colocated = combined.repartitionById(
        int(blocks[-1]) + 1, "block"
    ).sortWithinPartitions("floor", "id")
    schema = ddl_to_arrow_schema(_MATCH)
    matches = colocated.mapInArrow(
        lambda batches: _search_block(batches, k, exclude_own_id, query_block, schema),
        _MATCH,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
