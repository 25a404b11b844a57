"""Compute how many documents each filter removes under every valid filter order, in one pass over the corpus.

The set of filters applied so far is a state in the subset lattice, and applying one more filter is an edge. The
documents an edge removes depend only on its state, not on the path to it, so Spark aggregates once per edge:
``n * 2 ** (n - 1)`` edges instead of ``n * n!`` steps. A forward pass counts the paths into each state and a backward
pass counts the paths out of it. Their product weights each edge's removals, which sum to the unnormalised Shapley
value. The per-step counts for each order are looked up from the same edges.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds the broadcast size: eight filters produce 1,024 edges and 322,560 steps.
MAX_FILTERS = 8


class LatticeEdge(NamedTuple):
    """A transition that applies filter ``bit`` after the filters in ``state``. ``orders`` counts the orders using it."""

    state: int
    bit: int
    orders: int


@dataclass(frozen=True)
class FilterOrderLattice:
    """All orders of the filters in ``names`` that satisfy the ``(earlier, later)`` constraints in ``precedence``."""

    names: tuple[str, ...]
    precedence: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if not 1 <= len(self.names) <= MAX_FILTERS:
            raise ValueError(
                f"an audit takes 1 to {MAX_FILTERS} filters, not {len(self.names)}"
            )
        if unknown := {name for pair in self.precedence for name in pair} - set(
            self.names
        ):
            raise ValueError(f"there is no filter called {min(unknown)!r}")
        if not self.edges():
            raise ValueError("no order of the filters meets the precedence")

    def bit(self, name: str) -> int:
        return 1 << self.names.index(name)

    def _ready(self, state: int) -> list[str]:
        """Return the unapplied filters whose prerequisites are all in ``state``."""
        blocked = {
            later for earlier, later in self.precedence if not state & self.bit(earlier)
        }
        return [
            name
            for name in self.names
            if not state & self.bit(name) and name not in blocked
        ]

    def edges(self) -> list[LatticeEdge]:
        """Return the edges used by at least one valid order. Ascending state bitmasks are a topological order."""
        final_state = (1 << len(self.names)) - 1
        transitions = [
            (state, self.bit(name))
            for state in range(final_state)
            for name in self._ready(state)
        ]
        paths_to = Counter({0: 1})
        paths_from = Counter({final_state: 1})
        for state, bit in transitions:
            paths_to[state | bit] += paths_to[state]
        for state, bit in reversed(transitions):
            paths_from[state] += paths_from[state | bit]
        weighted_edges = (
            LatticeEdge(state, bit, paths_to[state] * paths_from[state | bit])
            for state, bit in transitions
        )
        return [edge for edge in weighted_edges if edge.orders]

    def orders(self, state: int = 0) -> Iterator[tuple[str, ...]]:
        """Yield every valid order of the filters that are not in ``state``."""
        ready = self._ready(state)
        if not ready:
            yield ()
        for name in ready:
            yield from ((name, *rest) for rest in self.orders(state | self.bit(name)))


def _count_by_edge(
    mask_counts: DataFrame, lattice: FilterOrderLattice, labels: Sequence[str]
) -> DataFrame:
    """Aggregate document counts per ``failed`` bitmask into metrics per part and edge, including zero counts."""
    edges = [
        F.struct(*(F.lit(value).alias(name) for name, value in e._asdict().items()))
        for e in lattice.edges()
    ]
    failed, bit = F.col("failed"), F.col("bit")
    fails_filter = failed.bitwiseAND(bit) != 0
    already_removed = failed.bitwiseAND(F.col("state")) != 0

    def sum_if(condition: Column, count_col: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    by_edge = mask_counts.select("*", F.inline(F.array(*edges))).groupBy(
        "part", *LatticeEdge._fields
    )
    counts = by_edge.agg(
        sum_if(~already_removed & ~fails_filter).alias("kept"),
        sum_if(~already_removed & fails_filter).alias("removed"),
        sum_if(already_removed & fails_filter).alias("redundant"),
        sum_if(failed == bit).alias("unique_fails"),
        *(
            sum_if(~already_removed & fails_filter, f"label_{i}").alias(f"{name}_lost")
            for i, name in enumerate(labels)
        ),
    )
    shapley = F.sum(F.col("orders") * F.col("removed")).over(
        Window.partitionBy("part", "bit")
    )
    return counts.withColumn("shapley", shapley).drop("orders")


def _build_steps_table(lattice: FilterOrderLattice, separator: str) -> pa.Table:
    """Build a lookup table that maps each step of each order to its lattice edge."""
    steps = []
    for order in lattice.orders():
        state, order_name = 0, separator.join(order)
        for step, name in enumerate(order, start=1):
            steps.append(
                dict(
                    filter_order=order_name,
                    step=step,
                    filter=name,
                    state=state,
                    bit=lattice.bit(name),
                )
            )
            state |= lattice.bit(name)
    return pa.Table.from_pylist(steps)


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    labels: Mapping[str, Column] | None = None,
    precedence: Sequence[tuple[str, str]] = (),
    separator: str = ">",
) -> DataFrame:
    """Return document counts and the ``filter`` name for each ``part``, ``filter_order`` and 1-based ``step``.

    ``filters`` maps each filter name to its failure condition. ``filter_order`` is the names joined by ``separator``,
    and ``precedence`` lists ``(earlier, later)`` ordering constraints. ``kept`` counts the documents remaining after
    the step, ``removed`` those the step drops, ``redundant`` those that fail its filter but were already removed, and
    ``unique_fails`` those that fail only this filter. For each condition in ``labels``, ``<label>_lost`` counts the
    removed documents that match it. ``shapley`` is the filter's removals summed over all orders; divide it by the
    number of orders to get the filter's Shapley value.

    Null conditions are treated as false, and a null part becomes the empty string. Duplicate rows are all counted.
    The input is read only through the given expressions, so column names cannot collide. Empty input returns no rows.
    """
    lattice, labels = (
        FilterOrderLattice(tuple(filters), tuple(precedence)),
        labels or {},
    )
    failed_mask = reduce(
        add,
        (
            F.when(fails, lattice.bit(name)).otherwise(0)
            for name, fails in filters.items()
        ),
    )
    label_conditions = {
        f"label_{i}": condition for i, condition in enumerate(labels.values())
    }
    evaluated = df.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        failed_mask.alias("failed"),
        *(
            condition.alias(label_col)
            for label_col, condition in label_conditions.items()
        ),
    )
    aggs = F.count("*").alias("documents"), *(
        F.count_if(label_col).alias(label_col) for label_col in label_conditions
    )
    counts = _count_by_edge(
        evaluated.groupBy("part", "failed").agg(*aggs), lattice, list(labels)
    )
    steps = F.broadcast(
        df.sparkSession.createDataFrame(_build_steps_table(lattice, separator))
    )
    metric_cols = [counts[i] for i in range(3, len(counts.columns))]
    step_counts = counts.join(steps, ["state", "bit"])
    return step_counts.select(
        "part", "filter_order", F.col("step").cast("int"), *metric_cols, "filter"
    )
