"""Clusters near-duplicate documents: ProbMinHash signatures, LSH banding, exact verification, connected components.

Exact duplicates are first collapsed into one node. Nodes that match in a band share a bucket. Each bucket is processed
in bounded-size cells (pairs of tiles) that emit a spanning forest instead of all matching pairs. A bucket too large for
one cell is partitioned into tiles that all include one pivot node, so a large group of duplicates takes linear work.
If the bucket still spans several classes, members that cannot match any member of another class are pruned, and the
rest are compared across tiles.

Pruning relies on a proven upper bound. A text's unshared odds are the weight of its shingles that cannot occur in the
other text, divided by its remaining weight. The similarity of two texts is at most ``1 / (1 + odds_a + odds_b)``. This
bound eliminates buckets whose members share only boilerplate, and lets a cell skip exact verification of such pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    ddl_to_arrow_schema,
    map_text_batches,
    list_array,
    flatten_lists,
    make_record_batch,
    sanitize_text,
)
from wavegrade.llm.components import connected_components
from wavegrade.llm.corpus import (
    DOCUMENT_KEY,
    with_document_key,
    document_key_columns,
    materialize,
)
from wavegrade.llm.membership import bloom_semi_join
from wavegrade.llm.probminhash import Bags, pack_bands, unpack_bands
from wavegrade.session import get_shuffle_partitions

_CELL = ("bucket", "band", "low_tile", "high_tile")
_MEMBER = ("tile", "node", "label", "tiled_bands")
_SEAT = "bucket long, band int, low_tile long, high_tile long, tile long, node long, label long, tiled_bands array<int>"
_LINK = "one long, other long"
# Bytes per unit of tile capacity (a "seat"). Each text uses one unit, plus one for every full block of this size.
_SEAT_BYTES = 8192
# Batch size for pair comparisons within a cell.
_PAIRS_AT_ONCE = 1 << 15
# Skip verification when a pair's signature agreement is more than this many standard deviations below the threshold.
_MARGIN = 5
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is about four in a million.
    ``tile_seats`` is the tile capacity; it bounds memory per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    tile_seats: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 1 <= self.rows_per_band <= 8
            and 1 <= self.tile_seats <= 8192
        ):
            raise ValueError(
                "threshold must be in (0, 1], rows_per_band in 1..8 and tile_seats in 1..8192"
            )
        if min(self.shingle_words, self.bands) < 1:
            raise ValueError("shingle_words and bands must be at least 1")

    @property
    def registers(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def most_odds(self) -> float:
        """Upper bound on the summed unshared odds of two texts that meet the similarity threshold."""
        return 1 / (self.threshold - 2 * _ROUNDING) - 1

    @property
    def least_agreement(self) -> float:
        std_dev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return self.registers * self.threshold - _MARGIN * std_dev


def _iter_candidate_pairs(
    cells: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield the row index, member slice and candidate pairs (most similar first) of each cell that has candidates.

    A pair that matches in several bands is assigned to the first of them, so it is verified only once. Bands with a
    tiled bucket are ordered last, so a pair that also shares a small bucket is linked before the cross-tile pass.
    """
    members, offsets = flatten_lists(cells["members"])
    labels = members.field("label").to_numpy()
    tiles = members.field("tile").to_numpy()
    bands = members.field("signature").flatten().to_numpy().reshape(-1, config.bands)
    tiled_bands, tiled_offsets = flatten_lists(members.field("tiled_bands"))
    band_order = np.tile(np.arange(config.bands, dtype=np.int32), (len(bands), 1))
    band_order[
        np.repeat(np.arange(len(bands)), np.diff(tiled_offsets)), tiled_bands.to_numpy()
    ] += config.bands
    cell_bands = cells["band"].to_pylist()
    is_single_tile = pc.equal(cells["low_tile"], cells["high_tile"]).to_pylist()
    for cell, (start, end) in enumerate(pairwise(offsets.tolist())):
        span = slice(start, end)
        pair_mask = (labels[span, None] < labels[span]) & (
            is_single_tile[cell] | (tiles[span, None] != tiles[span])
        )
        is_earlier = band_order[span] < band_order[span, cell_bands[cell], None]
        pairs = np.argwhere(pair_mask)
        scored_batches = []
        band_values, registers = bands[span], None
        for batch_start in range(0, len(pairs), _PAIRS_AT_ONCE):
            batch = pairs[batch_start : batch_start + _PAIRS_AT_ONCE]
            batch = batch[
                ~(
                    (band_values[batch[:, 0]] == band_values[batch[:, 1]])
                    & is_earlier[batch[:, 0]]
                ).any(axis=1)
            ]
            if len(batch):
                registers = (
                    unpack_bands(band_values, config.rows_per_band)
                    if registers is None
                    else registers
                )
                agreement = (registers[batch[:, 0]] == registers[batch[:, 1]]).sum(
                    axis=1
                )
                scored_batches.append(
                    np.column_stack((batch, agreement))[
                        agreement >= config.least_agreement
                    ]
                )
        if scored_batches and len(candidates := np.concatenate(scored_batches)):
            yield cell, span, candidates[
                np.argsort(-candidates[:, 2], kind="stable"), :2
            ]


def _screen_candidates(cells: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the cell assignments of members whose signatures are similar enough to require text verification."""
    schema = ddl_to_arrow_schema(_SEAT)

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                (cell, span.start + np.unique(pairs))
                for cell, span, pairs in _iter_candidate_pairs(batch, config)
            ]
            if candidates:
                rows = np.repeat(
                    [cell for cell, _ in candidates],
                    [len(indices) for _, indices in candidates],
                )
                members = (
                    batch["members"]
                    .flatten()
                    .take(np.concatenate([indices for _, indices in candidates]))
                )
                columns = [batch[name].take(rows) for name in _CELL]
                yield make_record_batch(
                    [*columns, *(members.field(name) for name in _MEMBER)], schema
                )

    return cells.mapInArrow(screen_batches, _SEAT)


def _verify_candidates(cells: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between labels, verified by exact text similarity. Pairs that are already connected are skipped."""
    schema = ddl_to_arrow_schema(_LINK)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, edges = batch["members"].flatten(), []
            texts, labels = members.field("text"), members.field("label").to_numpy()
            for _, span, pairs in _iter_candidate_pairs(batch, config):
                bags, classes = (
                    Bags.of(texts[span], config.shingle_words),
                    labels[span].tolist(),
                )
                if len(pairs) > len(classes):
                    pairs = pairs[
                        bags.odds_of_own(labels[span])[pairs].sum(axis=1)
                        <= config.most_odds
                    ]
                for left, right in pairs.tolist():
                    left_label, right_label = classes[left], classes[right]
                    if (
                        left_label != right_label
                        and bags.similarity(left, right) >= config.threshold - _ROUNDING
                    ):
                        min_label = min(left_label, right_label)
                        classes = [
                            min_label if label in (left_label, right_label) else label
                            for label in classes
                        ]
                edges += {
                    edge
                    for edge in zip(labels[span].tolist(), classes, strict=True)
                    if edge[0] != edge[1]
                }
            yield make_record_batch(np.array(edges, np.int64).reshape(-1, 2).T, schema)

    return cells.mapInArrow(verify_batches, _LINK)


def _join_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    texts = bloom_semi_join(
        documents.select(*document_key_columns(), sanitize_text().alias("text")),
        nodes,
        "order_id",
    )
    return texts.dropDuplicates(DOCUMENT_KEY).join(nodes, list(DOCUMENT_KEY))


def _links(
    seats: DataFrame, nodes: DataFrame, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges within each cell, given the node-to-cell assignments in ``seats``."""

    def group_by_cell(assignments: DataFrame, *columns: str) -> DataFrame:
        repartitioned = assignments.repartition(
            get_shuffle_partitions(assignments.sparkSession), *_CELL
        )
        members = F.collect_list(F.struct(*_MEMBER, "signature", *columns))
        return repartitioned.groupBy(*_CELL).agg(members.alias("members"))

    signatures = bloom_semi_join(nodes.select("node", "signature"), seats, "node")
    candidates = materialize(
        _screen_candidates(group_by_cell(seats.join(signatures, "node")), config),
        "needed-seats",
    )
    candidate_texts = _join_texts(bloom_semi_join(nodes, candidates, "node"), documents)
    return materialize(
        _verify_candidates(
            group_by_cell(candidates.join(candidate_texts, "node"), "text"), config
        ),
        "links",
    )


def _compute_unshared_odds(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute a distributed ``Bags.odds_of_own`` over labelled ``texts``, omitting texts with no shared shingles."""

    def compute_shingle_weights(chunk: pa.Array) -> list[pa.Array]:
        bags = Bags.of(chunk, config.shingle_words)
        totals = np.repeat(
            np.add.reduceat(bags.weights, bags.offsets[:-1]), np.diff(bags.offsets)
        )
        return [
            list_array(values, bags.offsets)
            for values in (bags.elements.view(np.int64), bags.weights / totals)
        ]

    bags = map_text_batches(
        texts,
        lambda: compute_shingle_weights,
        "shingle array<long>, share array<double>",
        ["node", "label"],
    )
    shingles = materialize(bags, "bags").select(
        "node", "label", F.inline(F.arrays_zip("shingle", "share"))
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("in_several_classes")
    )
    shared = materialize(
        shingle_flags.filter("in_several_classes").select("shingle"), "shared-shingles"
    )
    odds = (
        shingles.join(shared, "shingle", "left_semi")
        .groupBy("node")
        .agg((1 / F.sum("share") - 1).alias("odds"))
    )
    return materialize(odds, "odds")


def _filter_linkable_members(
    members: DataFrame, nodes: DataFrame, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the labelled ``members`` whose odds plus their bucket's minimum odds do not exceed ``most_odds``."""
    labelled = materialize(
        nodes.join(members.select("node", "label").distinct(), "node"), "nodes"
    )
    with_odds = members.join(
        _compute_unshared_odds(_join_texts(labelled, documents), config), "node"
    )
    min_odds = materialize(
        with_odds.groupBy("bucket").agg(F.min("odds").alias("least_odds")), "least-odds"
    )
    linkable = with_odds.join(min_odds, "bucket").filter(
        F.col("odds") + F.col("least_odds") <= config.most_odds
    )
    return linkable.select(*members.columns)


def _tile_count(seats: Column, config: SimilarityConfig) -> Column:
    return F.ceil(seats / config.tile_seats)


def _tile_index(tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), tiles)


def _build_bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-node bucket, with the bucket's number of ``tiles`` and its ``pivot`` node.

    ``tiled_bands`` lists every band in which the member's bucket has more than one tile.
    """
    banded = nodes.select(
        "node", "seats", F.posexplode("signature").alias("band", "value")
    )
    keyed = banded.select(
        "node", "seats", "band", F.xxhash64("band", "value").alias("bucket")
    )
    bucket_stats = keyed.groupBy("bucket").agg(
        F.count("*").alias("size"),
        _tile_count(F.sum("seats"), config).alias("tiles"),
        F.min("node").alias("pivot"),
    )
    buckets = materialize(
        bucket_stats.filter(F.col("size") > 1).drop("size"), "buckets"
    )
    tiled_bands = F.collect_list(F.when(F.col("tiles") > 1, F.col("band"))).over(
        Window.partitionBy("node")
    )
    return (
        bloom_semi_join(keyed, buckets, "bucket")
        .join(buckets, "bucket")
        .withColumn("tiled_bands", tiled_bands)
    )


def _assign_within_tiles(members: DataFrame) -> DataFrame:
    tiles = F.col("tiles")
    tile_ids = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), tiles - 1)
    ).otherwise(F.array(_tile_index(tiles)))
    tile = F.col("tile")
    return members.select(
        "bucket", "band", "node", "tiled_bands", F.explode(tile_ids).alias("tile")
    ).select(
        "*",
        tile.alias("low_tile"),
        tile.alias("high_tile"),
        F.col("node").alias("label"),
    )


def _find_multi_class_buckets(
    labelled: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the buckets that span several classes, with tile counts for the largest class and for the rest."""
    class_sizes = labelled.groupBy("bucket", "label").agg(F.sum("seats").alias("seats"))
    aggregations = F.max(F.struct("seats", "label")).alias("main"), F.sum(
        "seats"
    ).alias("all")
    multi_class_buckets = (
        class_sizes.groupBy("bucket")
        .agg(*aggregations)
        .filter(F.col("all") > F.col("main.seats"))
    )
    tile_counts = multi_class_buckets.select(
        "bucket",
        F.col("main.label").alias("main_label"),
        _tile_count(F.col("main.seats"), config).alias("main_tiles"),
        _tile_count(F.col("all") - F.col("main.seats"), config).alias("other_tiles"),
    )
    return materialize(tile_counts, "divided-buckets")


def _assign_across_tiles(
    labelled: DataFrame, multi_class_buckets: DataFrame
) -> DataFrame:
    """Assign members to one cell per pair of tiles in their bucket, skipping pairs within the largest class."""
    main_tiles = F.col("main_tiles")
    other_tiles = F.col("other_tiles")
    in_main = F.col("label") == F.col("main_label")
    paired_tiles = F.sequence(
        F.lit(0), F.when(in_main, other_tiles).otherwise(other_tiles + main_tiles) - 1
    )
    assignments = labelled.join(multi_class_buckets, "bucket").select(
        *("bucket", "band", "node", "label", "tiled_bands"),
        F.when(in_main, other_tiles + _tile_index(main_tiles))
        .otherwise(_tile_index(other_tiles))
        .alias("tile"),
        F.explode(paired_tiles).alias("facing"),
    )
    tile_pair_columns = {
        "low_tile": F.least("tile", "facing"),
        "high_tile": F.greatest("tile", "facing"),
    }
    return assignments.withColumns(tile_pair_columns).drop("facing")


def _find_component_roots(
    members: DataFrame, nodes: DataFrame, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the connected components of all verified edges, first within tiles and then across tiles."""
    roots = connected_components(
        _links(_assign_within_tiles(members), nodes, documents, config)
    )
    tiled_members = members.filter(F.col("tiles") > 1)
    if tiled_members.isEmpty():
        return roots
    labelled = tiled_members.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    multi_class_buckets = _find_multi_class_buckets(labelled, config)
    # With only one tile outside the largest class, the work is already linear and needs no pruning.
    large_buckets = multi_class_buckets.filter(F.col("other_tiles") > 1).select(
        "bucket"
    )
    if not large_buckets.isEmpty():
        linkable = _filter_linkable_members(
            labelled.join(large_buckets, "bucket", "left_semi"),
            nodes,
            documents,
            config,
        )
        labelled = materialize(
            labelled.join(large_buckets, "bucket", "left_anti").unionByName(linkable),
            "bucket-members",
        )
        multi_class_buckets = _find_multi_class_buckets(labelled, config)
    if multi_class_buckets.isEmpty():
        return roots
    cross_tile_edges = _links(
        materialize(_assign_across_tiles(labelled, multi_class_buckets), "seats"),
        nodes,
        documents,
        config,
    )
    return (
        roots
        if cross_tile_edges.isEmpty()
        else connected_components(roots.toDF("one", "other").union(cross_tile_edges))
    )


def _compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_texts(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        bags = Bags.of(texts, config.shingle_words)
        bands = pack_bands(bags.signatures(config.registers), config.rows_per_band)
        size_units = pc.binary_length(texts).to_numpy() // _SEAT_BYTES + 1
        signatures = list_array(bands.ravel(), np.arange(len(texts) + 1) * config.bands)
        return [bags.fingerprints().view(np.int64), size_units, signatures]

    keyed = documents.select("doc_id", *document_key_columns(), "text")
    return map_text_batches(
        keyed,
        lambda: hash_texts,
        "node long, seats int, signature array<long>",
        ["doc_id", *DOCUMENT_KEY],
    )


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document with its ``node``, and each node with its ``root`` and first document."""
    signatures = materialize(_compute_signatures(documents, config), "signatures")
    first_document = F.min(
        F.struct(*DOCUMENT_KEY, "doc_id", "seats", "signature")
    ).alias("first")
    nodes = materialize(
        signatures.groupBy("node").agg(first_document).select("node", "first.*"),
        "nodes",
    )
    roots = _find_component_roots(
        materialize(_build_bucket_members(nodes, config), "bucket-members"),
        nodes,
        documents,
        config,
    )
    node_roots = nodes.select(
        "node", F.struct(*DOCUMENT_KEY, "doc_id").alias("first")
    ).join(roots, "node", "left")
    return signatures.select("doc_id", *DOCUMENT_KEY, "node"), node_roots.withColumn(
        "root", F.coalesce("root", "node")
    )


def find_near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its class) and ``is_kept`` flag.

    Two texts are linked if the probability Jaccard similarity of their frequency-weighted word shingles meets the
    threshold. A class is a connected component of the resulting graph, and its first document is kept.

    Null texts are treated as empty, and texts without words match only identical texts. Rows with the same id and
    text count as one document. Null ids sort last, and different texts with the same id are ordered by hash. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    document_nodes, node_roots = _cluster_documents(documents, config)
    representatives = materialize(
        node_roots.groupBy("root").agg(F.min("first").alias("head")), "class-heads"
    )
    clustered = document_nodes.distinct().join(
        node_roots.select("node", "root").join(representatives, "root"), "node"
    )
    is_kept = (F.col("order_id") == F.col("head.order_id")) & (
        F.col("text_key") == F.col("head.text_key")
    )
    return clustered.select(
        "doc_id", F.col("head.doc_id").alias("class_id"), is_kept.alias("is_kept")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns unchanged, for each document that ``find_near_duplicate_classes`` keeps."""
    _, node_roots = _cluster_documents(documents, config)
    representatives = (
        node_roots.groupBy("root").agg(F.min("first").alias("head")).select("head.*")
    )
    return (
        with_document_key(documents)
        .dropDuplicates(DOCUMENT_KEY)
        .join(representatives, list(DOCUMENT_KEY), "left_semi")
        .select("row.*")
    )
