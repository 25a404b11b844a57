"""Measure term-distribution divergence between the sources of each language and find their distinctive terms.

Term shares (relative frequencies) are smoothed fixed-point integers in parts per billion. Each pair of shares
contributes ``floor((p - q) ** 2 / (p + q))`` to the triangular discrimination (Topsøe, 2000). Integer arithmetic
keeps every result exact and independent of summation order.

The output has a row for every pair of sources in a language, but is computed without a self-join on term. Terms are
hash-partitioned into blocks and sources are grouped into tiles. Each cell (one block and two tiles) is then
aggregated as a small dense matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import ddl_to_arrow_schema, make_record_batch
from wavegrade.llm.corpus import materialize
from wavegrade.llm.term_counts import (
    GROUP,
    MAX_BROADCAST_BYTES,
    SHARD_TERMS,
    count_terms,
    select_grouped_texts,
)
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.ordering import select_top_n_per_group
from wavegrade.session import get_shuffle_partitions

# The squared difference of two shares must fit in 64 bits.
_FIXED_POINT_SCALE = 1_000_000_000
_CELL_KEY = ("lang", "block", "low_tile", "high_tile")
_PARTIAL_SUMS_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class DivergenceConfig:
    """Configuration for the source divergence audit.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents. ``smoothing`` is
    the pseudo-count added to each term count, and ``top_terms`` is the number of terms reported per source. The
    other four settings limit memory use and do not affect the result.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    shard_terms: int = SHARD_TERMS
    block_terms: int = 1024
    tile_sources: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.smoothing, self.shard_terms, self.block_terms, self.tile_sources)
            < 1
        ):
            raise ValueError(
                "smoothing, shard_terms, block_terms and tile_sources must be at least 1"
            )

    def share(self, count: Column, total_col: str) -> Column:
        """Return ``count`` as a smoothed share of ``total_col``, using decimals as the product may exceed 64 bits."""
        smoothed_total = F.greatest(
            F.col(total_col) + self.smoothing * F.col("n_terms"), F.lit(1)
        )
        return 1 + F.call_function(
            "div",
            (count + self.smoothing).cast("decimal(20,0)") * _FIXED_POINT_SCALE,
            smoothed_total,
        )


def _compute_group_totals(
    documents: DataFrame, counts: DataFrame, lang_counts: DataFrame
) -> DataFrame:
    """Return each group's ``total`` and its language's ``lang_total`` and ``n_terms``, even if it has no terms."""
    zero_counts = select_grouped_texts(documents).select(
        *GROUP, F.lit(0).alias("count")
    )
    totals = (
        zero_counts.unionByName(counts.drop("term"))
        .groupBy(*GROUP)
        .agg(F.sum("count").alias("total"))
    )
    lang_totals = lang_counts.groupBy("lang").agg(
        F.sum("lang_count").alias("lang_total"), F.count("*").alias("n_terms")
    )
    return totals.join(lang_totals, "lang", "left").fillna(0)


def _find_distinctive_terms(
    counts: DataFrame, lang_counts: DataFrame, groups: DataFrame, how: DivergenceConfig
) -> DataFrame:
    """Return the terms that are most overrepresented in each group relative to its language."""
    p, q = F.col("p"), F.col("q")
    shares = {
        "p": how.share(F.col("count"), "total"),
        "q": how.share(F.col("lang_count"), "lang_total"),
    }
    # Put term first in the join keys because Spark's sort prefix uses the leading bytes of the first key.
    overrepresented = (
        counts.join(lang_counts, ["term", "lang"])
        .join(groups, list(GROUP))
        .withColumns(shares)
        .filter(p > q)
    )
    divergence = F.call_function("div", (p - q) * (p - q), p + q)
    scored = overrepresented.select(
        *GROUP, F.col("term").alias("item"), divergence.alias("value")
    )
    return select_top_n_per_group(
        scored, GROUP, [F.desc("value"), "item"], how.top_terms
    ).withColumnRenamed("position", "rank")


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_cell_sums(cell: pa.Table, schema: pa.Schema) -> pa.Table:
    """Compute one term block's partial divergence for each source pair in the cell's two tiles, in both directions.

    A row with a null term holds its source's default share, which applies to any term the source does not use.
    Block 0 adds a baseline that treats every term in the language as unused by both sources, and each block adds
    the correction for its own terms.
    """
    lang, block, low_tile, high_tile, n_terms = (
        cell[name][0].as_py() for name in (*_CELL_KEY, "n_terms")
    )
    sources, terms = (
        cell[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_idx = sources.indices.to_numpy()
    term_idx = terms.indices.fill_null(-1).to_numpy()
    p = cell["p"].to_numpy()
    default_rows = np.flatnonzero(term_idx < 0)
    has_term = term_idx >= 0
    default_rows = default_rows[np.argsort(source_idx[default_rows])]
    default_shares = p[default_rows]
    tiles = cell["tile"].to_numpy()[default_rows]
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    shares[source_idx[has_term], term_idx[has_term]] = p[has_term]
    baseline_weight = (0 if block else n_terms) - shares.shape[1]
    partial_sums = [np.empty((0, 3), np.int64)]
    for source in np.flatnonzero(tiles == low_tile):
        other_sources = (
            np.flatnonzero(tiles == high_tile)
            if low_tile < high_tile
            else np.arange(source)
        )
        values = _triangular_discrimination(shares[source], shares[other_sources]).sum(
            axis=1
        )
        values += baseline_weight * _triangular_discrimination(
            default_shares[source], default_shares[other_sources]
        )
        partial_sums.append(
            np.column_stack(
                (np.full(len(other_sources), source), other_sources, values)
            )
        )
    pair_sums = np.concatenate(partial_sums)
    left_idx, right_idx, values = np.concatenate((pair_sums, pair_sums[:, [1, 0, 2]])).T
    source_names = (
        sources.dictionary.take(indices) for indices in (left_idx, right_idx)
    )
    return pa.Table.from_batches(
        [
            make_record_batch(
                [pa.repeat(lang, len(values)), *source_names, values], schema
            )
        ]
    )


def _compute_pairwise_divergence(
    counts: DataFrame, groups: DataFrame, how: DivergenceConfig
) -> DataFrame:
    """Compute the divergence between every pair of sources in a language, over its full vocabulary."""
    # This window sends all of a language's sources to one task, but that is only n rows for about n^2 output rows.
    lang_window = Window.partitionBy("lang")
    tiling_cols = {
        "tile": F.floor(
            (F.row_number().over(lang_window.orderBy("source")) - 1) / how.tile_sources
        ),
        "tiles": F.ceil(F.count("*").over(lang_window) / how.tile_sources),
        "blocks": F.greatest(F.ceil(F.col("n_terms") / how.block_terms), F.lit(1)),
    }
    tiled = materialize(groups.withColumns(tiling_cols), "tiled-groups")
    num_blocks = F.col("blocks")
    term_rows = counts.join(broadcast_if_small(tiled), list(GROUP)).withColumn(
        "block", F.pmod(F.xxhash64("term"), num_blocks)
    )
    default_rows = tiled.select(
        "*",
        F.lit(0).alias("count"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    shares = term_rows.unionByName(default_rows, allowMissingColumns=True).withColumn(
        "p", how.share(F.col("count"), "total")
    )
    replicated = shares.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pair = F.least("tile", "facing").alias("low_tile"), F.greatest(
        "tile", "facing"
    ).alias("high_tile")
    cells = replicated.select(
        "lang", "block", *tile_pair, "n_terms", "source", "tile", "term", "p"
    )
    schema = ddl_to_arrow_schema(_PARTIAL_SUMS_SCHEMA)
    repartitioned = cells.repartition(
        get_shuffle_partitions(counts.sparkSession), *_CELL_KEY
    )
    partial_sums = repartitioned.groupBy(*_CELL_KEY).applyInArrow(
        lambda cell: _compute_cell_sums(cell, schema), _PARTIAL_SUMS_SCHEMA
    )
    pairs = partial_sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
        ),
    )


def audit_sources(
    documents: DataFrame, how: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return two ranked lists of (``item``, ``value``) rows per ``lang`` and ``source``, identified by ``part``.

    ``pair`` rows list every other source in the language, with the divergence over the full vocabulary. ``term`` rows
    list the top terms that the source uses with a higher share than its language overall, with each term's
    contribution to the divergence from the language. ``rank`` starts at 1 and orders by descending value, with ties
    broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A source with no terms has uniform shares, and all
    values are 0 in a language with no terms. Texts are not truncated, duplicate rows are counted each time, other
    columns are ignored, and empty input gives empty output.
    """
    counts = count_terms(
        documents, how.min_documents, how.max_broadcast_bytes, how.shard_terms
    )
    lang_counts = materialize(
        counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count")),
        "language-counts",
    )
    groups = materialize(
        _compute_group_totals(documents, counts, lang_counts), "groups"
    )
    pairs = _compute_pairwise_divergence(counts, groups, how).withColumn(
        "part", F.lit("pair")
    )
    terms = _find_distinctive_terms(
        counts, lang_counts, broadcast_if_small(groups), how
    ).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select(*GROUP, "part", "item", "value", "rank")
