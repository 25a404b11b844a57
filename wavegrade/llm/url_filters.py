"""Point-in-time URL filtering: check each capture against the URL lists as of its fetch time.

Timestamped entries are converted to validity intervals, and an as-of join matches each capture with the intervals of
every pattern that covers its URL. Time is split into buckets (the ``era`` column) with equal shares of the entries.
Both steps are keyed by pattern and bucket, so a frequently changing pattern does not skew the sort or the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.addresses import extract_host, extract_path_segments
from wavegrade.llm.corpus import materialize
from wavegrade.llm.membership import bloom_semi_join

# Entry actions, in ascending order of tie-break priority.
ACTIONS = ("remove", "allow", "block")
_ENTRY_KEY = ("list_name", "pattern")


def _action_priority(action_col: str) -> Column:
    return F.array_position(F.lit(list(ACTIONS)), F.col(action_col))


def _to_epoch_seconds(time_col: str) -> Column:
    return (F.col(time_col) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def _time_bucket_index(time_col: str, bucket_starts: Sequence[int]) -> Column:
    seconds = _to_epoch_seconds(time_col)
    return sum(((seconds >= start).cast("int") for start in bucket_starts), F.lit(0))


def _normalize_entries(entries: DataFrame) -> DataFrame:
    """Normalise patterns to the URL lookup format and deduplicate to one action per list, pattern and timestamp."""
    host = extract_host(F.col("pattern"))
    path = extract_path_segments(F.col("pattern"))
    normalized = entries.select(
        F.coalesce(F.col("list_name"), F.lit("")).alias("list_name"),
        F.when(
            host != "", F.concat_ws("/", F.regexp_replace(host, r"^\*\.", ""), path)
        ).alias("pattern"),
        F.col("listed_at").cast("timestamp_ntz").alias("valid_from"),
        F.lower("action").alias("action"),
    )
    valid = normalized.dropna().filter(F.col("action").isin(*ACTIONS))
    top_priority_action = F.get(
        F.lit(list(ACTIONS)), F.max(_action_priority("action")) - 1
    )
    return valid.groupBy(*_ENTRY_KEY, "valid_from").agg(
        top_priority_action.alias("action")
    )


def _build_bucketed_intervals(
    entries: DataFrame, num_buckets: int
) -> tuple[DataFrame, list[int]]:
    """Return the validity intervals and the start, in epoch seconds, of each time bucket after the first."""
    changes = materialize(_normalize_entries(entries), "list-changes")
    quantiles = [bucket / num_buckets for bucket in range(1, num_buckets)] or [0.0]
    bucket_starts = sorted(
        set(
            changes.select(
                F.percentile_approx(_to_epoch_seconds("valid_from"), quantiles)
            ).first()[0]
            or []
        )
    )
    bucketed = changes.withColumn(
        "era", _time_bucket_index("valid_from", bucket_starts)
    )
    first_changes = bucketed.groupBy(*_ENTRY_KEY, "era").agg(
        F.min("valid_from").alias("opening")
    )
    next_buckets = first_changes.select(
        *_ENTRY_KEY,
        "era",
        F.lead("opening")
        .over(Window.partitionBy(*_ENTRY_KEY).orderBy("era"))
        .alias("next_opening"),
    )
    next_in_bucket = F.lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY, "era").orderBy("valid_from")
    )
    intervals = bucketed.join(next_buckets, [*_ENTRY_KEY, "era"]).withColumn(
        "valid_to", F.coalesce(next_in_bucket, "next_opening")
    )
    return (
        intervals.filter(F.col("action") != "remove").select(
            *_ENTRY_KEY, "action", "valid_from", "valid_to"
        ),
        bucket_starts,
    )


def build_validity_intervals(entries: DataFrame, num_buckets: int = 16) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and an exclusive ``valid_to`` (null while active).

    Each entry has a ``list_name``, ``pattern``, ``action`` and ``listed_at`` timestamp, and is valid until the next
    entry for the same list and pattern. On equal timestamps, ``block`` overrides ``allow``, which overrides ``remove``.
    A null list name is treated as ``""``. Entries without a host, a timestamp or a known action are dropped.
    """
    return _build_bucketed_intervals(entries, num_buckets)[0]


def _build_lookup_patterns(
    host: Column, path: Column, max_labels: int, max_segments: int
) -> Column:
    """Combine the host and its parent domains with every path prefix, up to the maximum depth found in any list."""
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    depths = F.sequence(F.lit(0), F.least(F.size(path), F.lit(max_segments)))
    path_prefixes = F.transform(
        depths, lambda depth: F.concat_ws("/", F.lit(""), F.slice(path, 1, depth))
    )
    host_suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda domain: F.transform(
                path_prefixes, lambda prefix: F.concat(domain, prefix)
            ),
        )
    )


def filter_urls(
    captures: DataFrame, entries: DataFrame, num_buckets: int = 16
) -> DataFrame:
    """Return each capture (``page_id``, ``url``, ``fetched_at``) with a ``blocked`` flag and its best-matching interval.

    A pattern is a host, which also matches its subdomains, and an optional path prefix, matched on whole segments.
    Among the intervals active at ``fetched_at`` (see ``build_validity_intervals``), precedence goes to the longest
    host, then the longest path, then ``block`` over ``allow``, then the last list name in sort order. ``n_matches``
    counts all matching intervals.

    URLs of any length are normalised as in a browser, with escapes decoded and dot segments resolved. A capture without
    a host or a timestamp matches nothing and is not blocked; nothing is blocked if there are no entries. Duplicate
    captures produce one row, empty input returns no rows, and other columns are ignored. Timestamps are compared as
    wall-clock times in the session time zone. ``num_buckets`` only distributes the work and does not affect the result.
    """
    intervals, bucket_starts = _build_bucketed_intervals(entries, num_buckets)
    last_bucket = F.coalesce(
        F.when(
            F.col("valid_to").isNotNull(), _time_bucket_index("valid_to", bucket_starts)
        ),
        F.lit(len(bucket_starts)),
    )
    exploded_intervals = intervals.select(
        "*",
        F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")).alias("labels"),
        (F.size(F.split("pattern", "/")) - 1).alias("segments"),
        F.explode(
            F.sequence(_time_bucket_index("valid_from", bucket_starts), last_bucket)
        ).alias("era"),
    )
    exploded_intervals = materialize(exploded_intervals, "list-intervals")
    max_labels, max_segments = exploded_intervals.select(
        F.max("labels"), F.max("segments")
    ).first()

    capture_key = ("page_id", "url", "fetched_at")
    fetched_at = F.col("fetched_at")
    distinct_captures = captures.select(
        "page_id", "url", fetched_at.cast("timestamp_ntz")
    ).distinct()
    parsed = distinct_captures.withColumns(
        {
            "host": extract_host(F.col("url")),
            "path": extract_path_segments(F.col("url")),
        }
    )
    patterns = F.explode(
        _build_lookup_patterns(
            F.col("host"), F.col("path"), max_labels or 1, max_segments or 0
        )
    )
    lookups = parsed.select(
        *capture_key,
        _time_bucket_index("fetched_at", bucket_starts).alias("era"),
        patterns.alias("pattern"),
    )
    is_active = (F.col("valid_from") <= fetched_at) & F.coalesce(
        fetched_at < F.col("valid_to"), F.lit(True)
    )
    interval_cols = ("list_name", "pattern", "action", "valid_from", "valid_to")
    match = F.struct(
        "labels",
        "segments",
        _action_priority("action").alias("strength"),
        *interval_cols,
    ).alias("match")
    joined = bloom_semi_join(lookups, exploded_intervals, "pattern").join(
        exploded_intervals, ["pattern", "era"]
    )
    matches = joined.filter(is_active).select(*capture_key, match)
    grouped = distinct_captures.unionByName(matches, allowMissingColumns=True).groupBy(
        *capture_key
    )
    return grouped.agg(
        F.max("match").alias("match"), F.count("match").alias("n_matches")
    ).select(
        *capture_key,
        F.col("match.action").eqNullSafe("block").alias("blocked"),
        *(f"match.{name}" for name in interval_cols),
        "n_matches",
    )
