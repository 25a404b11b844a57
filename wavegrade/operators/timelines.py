"""Order-dependent timeline operations that avoid processing a whole timeline in one task.

A window function partitioned only by series sorts the series' entire history in a single partition. These
helpers split each timeline into blocks of ``block_size`` ticks, process the blocks in parallel, and
exchange only boundary data between them. A tick is any integer that orders the rows, such as
microseconds, a position or a sample index. Callers first aggregate to one row per key and tick, which
bounds a block's row count by its size regardless of the number of samples or duplicates. The results
are exact and do not depend on the block size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wavegrade.functions.numeric import floor_div

AggregateSpec = Mapping[str, Callable[[str], Column]]


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block_size: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window expressions that look at most ``before`` ticks back and ``after`` ticks ahead.

    Rows near a boundary are replicated to neighbouring blocks, so every row's window frame lies within its own
    block. ``build_columns`` takes the window spec, ordered by ``tick_col``, and returns the columns to add.
    """
    blocks = F.sequence(
        floor_div(F.col(tick_col) - after, block_size),
        floor_div(F.col(tick_col) + before, block_size),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(tick_col)
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(dict(build_columns(block_window)))
        .filter(F.col("_block") == floor_div(tick_col, block_size))
        .drop("_block")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    lag_cols: Sequence[str],
    *,
    block_size: int,
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the preceding row with the same key, at any distance.

    Only a block's first row needs data from another block. A second pass puts the first and last rows of all
    of a key's blocks in one window partition, while the other rows remain partitioned by block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(tick_col)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(tick_col)
    row = F.struct(*lag_cols)
    is_boundary = F.col("previous").isNull() | F.col("_next").isNull()
    return (
        df.withColumn("_block", floor_div(tick_col, block_size))
        .withColumns(
            {
                "previous": F.lag(row).over(block_window),
                "_next": F.lead(tick_col).over(block_window),
            }
        )
        .withColumn("_lane", F.when(~is_boundary, F.col("_block")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row).over(boundary_window))
        )
        .drop("_block", "_next", "_lane")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, aggregates: AggregateSpec
) -> DataFrame:
    """Merge each key's spans, from tick ``first`` to tick ``last``, that are at most ``max_gap`` apart.

    ``aggregates`` maps additional columns to their aggregate functions. All spans of a key are sorted in one
    partition, so use this for keys with few spans; ``merge_spans_by_block`` handles timelines of any length.
    """
    key_window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens",
            F.when(F.col("first") - max_previous_end > max_gap, 1).otherwise(0),
        )
        .withColumn("_run", F.sum("_opens").over(key_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
        )
        .drop("_run")
    )


def merge_spans_by_block(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: AggregateSpec,
    *,
    block_size: int,
    keep: Column | None = None,
) -> DataFrame:
    """Apply ``merge_spans`` to long timelines. Each input span must lie within one block, as single ticks do.

    Spans are merged per block, and only those near a boundary are merged again per key. ``keep`` filters the
    fully merged spans, and is applied early to a block's interior spans, before the second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    block_start = F.col("_block") * block_size
    near_boundary = (F.col("first") - block_start < max_gap) | (
        block_start + block_size - F.col("last") <= max_gap
    )
    block_spans = spans.withColumn("_block", floor_div("first", block_size))
    partial_spans = (
        merge_spans(block_spans, [*keys, "_block"], max_gap, aggregates)
        .filter(near_boundary | keep)
        .withColumn("_lane", F.when(~near_boundary, F.col("_block")))
    )
    return (
        merge_spans(partial_spans, [*keys, "_lane"], max_gap, aggregates)
        .filter(keep)
        .drop("_lane")
    )


def asof_join_max(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    value_col: str,
    *,
    block_size: int,
) -> DataFrame:
    """As-of join the maximum ``value_col`` among the key's ``timeline`` rows at or before each row's tick.

    If the value is a struct whose first field is a timestamp, this selects the latest entry. For each block in
    which ``df`` has rows, the timeline is reduced to one row: the maximum over all earlier blocks, plus the
    block's own entries. ``df`` then needs a single equi-join against unique keys, regardless of skew. It
    is also scanned a second time for its join keys, so it should be a stored or materialised table.
    """
    join_keys = [*keys, "_block"]
    probes = df.withColumn("_block", floor_div(tick_col, block_size))
    entries = (
        timeline.groupBy(*keys, tick_col)
        .agg(F.max(value_col).alias("value"))
        .select(
            *keys,
            floor_div(tick_col, block_size).alias("_block"),
            F.col(tick_col).alias("tick"),
            "value",
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_lookup = (
        entries.unionByName(
            probes.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            F.max("value").alias("_greatest"),
            F.collect_list(
                F.when(F.col("tick").isNotNull(), F.struct("tick", "value"))
            ).alias("_entries"),
        )
        .select(
            *join_keys,
            "_entries",
            F.max("_greatest").over(preceding_blocks).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull() | (F.size("_entries") > 0))
    )
    asof_entries = F.filter("_entries", lambda entry: entry["tick"] <= F.col(tick_col))
    max_value = F.greatest(F.col("_carried"), F.array_max(asof_entries["value"]))
    return probes.join(block_lookup, join_keys, "left").select(
        *df.columns, max_value.alias(value_col)
    )
