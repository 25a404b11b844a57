"""Distributed connected components for graphs of any size, computed with iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.corpus import materialize


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component, given ``one``-``other`` edges.

    In each iteration, every node picks its smallest neighbour as its parent, reconnects its other smaller neighbours
    to that parent, and jumps to its grandparent. This halves path lengths, so the iteration count is logarithmic in
    the longest path. Each iteration is materialized to shared storage, so its joins are between table scans, which
    lets Spark split the skewed partition of a high-degree node.
    """
    high, low, parent, grandparent = map(
        F.col, ("high", "low", "parent", "grandparent")
    )
    edges = (
        input_edges.select(*_orient_edge(F.col("one"), F.col("other")))
        .filter(high != low)
        .distinct()
    )
    edges = materialize(edges, "edges")
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "grandparent"), "low", "left"
        )
        updated_edges = joined.select(
            *_orient_edge(
                F.when(low == parent, high).otherwise(parent),
                F.coalesce(grandparent, low),
            ),
            ((low != parent) | grandparent.isNotNull()).alias("moved"),
        ).filter(high != low)
        if updated_edges.filter("moved").isEmpty():
            return parents.toDF("node", "root")
        edges = materialize(updated_edges.drop("moved").distinct(), "edges")
