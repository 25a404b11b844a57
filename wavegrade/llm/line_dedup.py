"""Remove exact and near-duplicate lines with a deletion-neighbourhood join in pure Spark SQL.

A variant of a line has one wildcard per allowed edit, which either replaces a character or marks an insertion point.
Two lines are within the edit distance threshold if and only if they share a variant. Wildcards keep their positions,
so all lines that share a variant are within the threshold of each other. Each line is therefore compared only with the
earliest in its group, and no group is expanded into all pairs.

A line has two variants per character. For a single edit, two lossless blocking stages first narrow down where a match
can differ: it must share one half of the line, and then all but one block. Variants are generated only for that block,
keyed by their own characters and the hashes of the other blocks, so the cost per line is linear in its length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.llm.batches import sanitize_text
from wavegrade.llm.corpus import (
    DOCUMENT_KEY,
    with_document_key,
    document_key_columns,
    materialize,
)
from wavegrade.llm.membership import bloom_semi_join

# Identifies a line and defines the sort order of lines.
_LINE_KEY = (*DOCUMENT_KEY, "line_no")
# Lines are sliced as UTF-32, whose fixed width allows constant-time access to any character.
_BYTES_PER_CHAR = 4
# A line never contains a newline, so it is safe to use as the wildcard.
_WILDCARD = "\n".encode("utf-32-be")


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _half_blocking_keys(line: Column, length: Column) -> Column:
    """Return prefix and suffix blocking keys. One edit leaves one end intact, so lines one edit apart share a key."""

    def hash_halves(shorter_length: Column) -> Column:
        half = F.floor(shorter_length / 8).cast("int") * 4
        return F.array(
            F.xxhash64(F.lit("left"), F.left(line, half)),
            F.xxhash64(F.lit("right"), F.right(line, half)),
        )

    return F.when(
        length % 8 == 0, F.concat(hash_halves(length), hash_halves(length - 1))
    ).otherwise(hash_halves(length))


def _find_first_occurrences(documents: DataFrame) -> DataFrame:
    """Return the line key and blocking keys of the first occurrence of each distinct line."""
    split_docs = documents.select(
        *document_key_columns(), F.split(sanitize_text(), "\n").alias("lines")
    )
    lines = split_docs.select(
        *DOCUMENT_KEY, F.posexplode("lines").alias("line_no", "raw")
    ).filter(_has_content(F.col("raw")))
    line = F.col("line")
    trimmed = lines.select(*_LINE_KEY, F.trim("raw").alias("line")).withColumn(
        "length", F.length(line)
    )
    keyed = trimmed.select(
        F.xxhash64(line).alias("fingerprint"),
        F.xxhash64(F.lit("again"), line).alias("second_fingerprint"),
        F.struct(
            *_LINE_KEY, _half_blocking_keys(line, F.col("length")).alias("halves")
        ).alias("copy"),
    )
    return (
        keyed.groupBy("fingerprint", "second_fingerprint")
        .agg(F.min("copy").alias("copy"))
        .select("copy.*")
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. Both join sides are scans, so Spark can split a skewed key."""
    shared_keys = materialize(
        df.groupBy("key").count().filter(F.col("count") > 1).select("key"),
        "shared-keys",
    )
    return bloom_semi_join(df, shared_keys, "key").join(shared_keys, "key", "left_semi")


def _lookup_lines(documents: DataFrame, line_keys: DataFrame) -> DataFrame:
    requested = materialize(
        line_keys.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line_no").alias("line_nos")
        ),
        "wanted-lines",
    )
    texts = bloom_semi_join(
        documents.select(*document_key_columns(), sanitize_text().alias("text")),
        requested,
        "order_id",
    )
    split_docs = (
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(requested, list(DOCUMENT_KEY))
        .withColumn("lines", F.split("text", "\n"))
    )
    selected_lines = F.transform(
        "line_nos",
        lambda i: F.struct(i.alias("line_no"), F.trim(F.get("lines", i)).alias("line")),
    )
    return split_docs.select(*DOCUMENT_KEY, F.inline(selected_lines))


def _find_candidate_blocks(lines: DataFrame) -> DataFrame:
    """Return each ``block`` whose line matches another line outside it, with a ``key`` hashing the other blocks."""
    line = F.col("line")
    length = F.col("length")
    shorter_length = F.col("shorter")
    block_size = F.col("size")
    # A line can be the shorter or the longer of a pair. Both derive their block boundaries from the shorter length.
    length_cases = lines.withColumn("length", F.length(line)).withColumn(
        "shorter", F.explode(F.array(length, length - 1))
    )
    with_block_size = length_cases.filter(shorter_length > 0).withColumn(
        "size", F.ceil(F.sqrt(shorter_length)).cast("int")
    )
    # A pair's blocks are left-aligned before the edit and right-aligned after it.
    slicers = {"left": F.left, "right": F.right}
    block_pattern = F.format_string("(?s).{1,%d}", block_size)
    chunked = with_block_size.withColumns(
        {
            side: F.regexp_extract_all(slicer(line, shorter_length), block_pattern, 0)
            for side, slicer in slicers.items()
        }
    )
    hashed = chunked.withColumns(
        {
            f"{side}_hashes": F.transform(side, lambda block: F.xxhash64(block))
            for side in slicers
        }
    )
    blocks = hashed.select(
        "*", F.posexplode(F.arrays_zip(*slicers)).alias("number", "own")
    )
    block_index = F.col("number")
    left = F.col("own.left")
    right = F.col("own.right")
    is_longer = length > shorter_length
    other_hashes = F.slice("left_hashes", 1, block_index), F.slice(
        "right_hashes", block_index + 2, F.size("right_hashes")
    )
    # Deleting any character in a run of repeats equals deleting the first, so skip the longer line's mid-run blocks.
    follows_run = F.get("left_hashes", block_index - 1) == F.get(
        "right_hashes", block_index - 1
    )
    keyed = blocks.filter(
        ~(is_longer & (left == right) & follows_run).eqNullSafe(True)
    ).select(
        *_LINE_KEY,
        F.xxhash64(shorter_length, block_index, *other_hashes).alias("key"),
        F.when(is_longer, F.concat(F.left(left, F.lit(1)), right))
        .otherwise(left)
        .alias("block"),
        (block_index * block_size).alias("before"),
        F.greatest(shorter_length - (block_index + 1) * block_size, F.lit(0)).alias(
            "after"
        ),
    )
    return _filter_shared_keys(keyed)


def _generate_variant_keys(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Return a hashed ``key`` for each variant of a block, with the lengths of the line's unedited prefix and suffix."""
    variants = blocks.withColumns(
        {"wide": F.encode("block", "UTF-32"), "tail": F.length("block")}
    )
    for edit in range(max_edits):
        length = (F.octet_length("wide") / _BYTES_PER_CHAR).cast("int")
        pos = F.col("at")
        deleted = F.col("deleted")
        positions = variants.select(
            "*", F.explode(F.sequence(length - F.col("tail"), length)).alias("at")
        )
        edits = positions.select(
            "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("deleted")
        )
        variants = edits.filter(pos + deleted <= length).select(
            *(*_LINE_KEY, "key", "after"),
            (F.col("head") if edit else F.col("before") + pos).alias("head"),
            (length - pos - deleted).alias("tail"),
            F.overlay(
                "wide",
                F.lit(_WILDCARD),
                pos * _BYTES_PER_CHAR + 1,
                deleted * _BYTES_PER_CHAR,
            ).alias("wide"),
        )
    tail = (F.col("tail") + F.col("after")).alias("tail")
    return variants.select(
        F.xxhash64("key", "wide").alias("key"),
        F.struct(*_LINE_KEY).alias("place"),
        "head",
        tail,
    )


def _find_near_duplicate_lines(
    documents: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the line keys of the distinct lines that are within ``max_edits`` of an earlier line."""
    if max_edits == 1:
        candidates = _filter_shared_keys(
            first_occurrences.select(*_LINE_KEY, F.explode("halves").alias("key"))
        )
        lines = materialize(_lookup_lines(documents, candidates), "suspect-lines")
        blocks = _find_candidate_blocks(lines)
    else:
        lines = materialize(
            _lookup_lines(documents, first_occurrences), "suspect-lines"
        )
        blocks = lines.withColumns(
            {
                "block": F.col("line"),
                **dict.fromkeys(("key", "before", "after"), F.lit(0)),
            }
        )
    # Lines that share a variant differ only at its wildcards, so the alphabet size bounds each window partition.
    variants = _generate_variant_keys(blocks, max_edits).withColumn(
        "earlier", F.min("place").over(Window.partitionBy("key"))
    )
    candidate_pairs = variants.filter(F.col("earlier") < F.col("place")).groupBy(
        "place", "earlier"
    )
    pairs = materialize(
        candidate_pairs.agg(F.min("head").alias("head"), F.min("tail").alias("tail")),
        "line-pairs",
    )
    for side in ("place", "earlier"):
        texts = lines.select(
            F.struct(*_LINE_KEY).alias(side), F.col("line").alias(f"{side}_line")
        )
        pairs = pairs.join(bloom_semi_join(texts, pairs, side), side)
    head = F.col("head")
    tail = F.col("tail")
    later_line = F.col("place_line")
    earlier_line = F.col("earlier_line")
    affixes_match = (F.left(later_line, head) == F.left(earlier_line, head)) & (
        F.right(later_line, tail) == F.right(earlier_line, tail)
    )
    edited_spans = [
        F.substring(line, head + 1, F.length(line) - head - tail)
        for line in (later_line, earlier_line)
    ]
    return pairs.filter(
        affixes_match & (F.levenshtein(*edited_spans, max_edits) >= 0)
    ).select("place.*")


def _with_retained_lines(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return each document as a ``row`` struct, with the line numbers of its retained non-blank lines."""
    if max_edits < 0:
        raise ValueError("max_edits must be at least 0")
    first_occurrences = materialize(_find_first_occurrences(documents), "first-lines")
    line_status = first_occurrences.select(
        *DOCUMENT_KEY, F.col("line_no").alias("first")
    )
    near_duplicates = (
        _find_near_duplicate_lines(documents, first_occurrences, max_edits)
        if max_edits
        else first_occurrences.limit(0)
    )
    line_status = line_status.unionByName(
        near_duplicates.select(*DOCUMENT_KEY, F.col("line_no").alias("near")),
        allowMissingColumns=True,
    )
    retained = line_status.groupBy(*DOCUMENT_KEY).agg(
        F.array_except(F.collect_list("first"), F.collect_list("near")).alias("staying")
    )
    joined = (
        with_document_key(documents)
        .dropDuplicates(DOCUMENT_KEY)
        .join(retained, list(DOCUMENT_KEY), "left")
    )
    return joined.select("row", F.coalesce("staying", F.array()).alias("staying"))


def _rebuild_texts(df: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` from its retained and blank lines, and add ``n_lines`` and ``n_removed``."""
    text = F.col("row.text")

    def filter_lines(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(lines, lambda line, i: F.when(~_has_content(line), i))
        )
        retained_lines = F.transform(
            F.sort_array(F.concat("staying", blank_line_nos)), lambda i: F.get(lines, i)
        )
        return F.struct(F.size(lines).alias("before"), retained_lines.alias("kept"))

    # Bind the split text to a lambda argument so it is computed once, even if a later filter makes Spark inline it.
    filtered = F.transform(F.array(F.split(sanitize_text(text), "\n")), filter_lines)[0]
    retained_lines = F.col("split.kept")
    n_removed = (F.col("split.before") - F.size(retained_lines)).cast("long")
    return df.withColumn("split", filtered).select(
        F.col("row")
        .withField(
            "text",
            F.when(n_removed > 0, F.array_join(retained_lines, "\n")).otherwise(text),
        )
        .alias("row"),
        (F.size("staying") + n_removed).alias("n_lines"),
        n_removed.alias("n_removed"),
    )


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from each document's ``text``, and add ``n_lines`` and ``n_removed``.

    A line is removed if it is within Levenshtein distance ``max_edits`` of any earlier line, whether or not that line
    is retained. Lines are ordered by ``doc_id``, nulls last, and then by position in the text. The threshold does not
    scale with line length. Leading and trailing spaces are ignored, and blank lines are retained but not counted.
    Thresholds above 1 generate all of about ``(2 * length) ** max_edits`` variants, so they are best for short lines.

    Null or empty text is returned unchanged. Rows with the same id and text are deduplicated to one row; different
    texts with the same id are ordered by hash. Other columns pass through, but existing ``n_lines`` and ``n_removed``
    columns are replaced. Empty input returns no rows.
    """
    count_cols = ("n_lines", "n_removed")
    passthrough = F.col("row").dropFields(*count_cols).alias("row")
    rebuilt = _rebuild_texts(_with_retained_lines(documents, max_edits))
    return rebuilt.select(passthrough, *count_cols).select("row.*", *count_cols)


def drop_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Like ``dedup_lines``, but keep the input schema and drop documents whose non-blank lines were all removed."""
    all_lines_removed = (F.size("staying") == 0) & _has_content(
        sanitize_text(F.col("row.text"))
    )
    return _rebuild_texts(
        _with_retained_lines(documents, max_edits).filter(~all_lines_removed)
    ).select("row.*")
