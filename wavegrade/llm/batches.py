"""Arrow helpers that pass whole texts to NumPy in size-bounded chunks and return the results to Spark."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 256

TextFeatureFn = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def named(name: str) -> Column:
    """Return the top-level column with this exact name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize the input text for all operators: null becomes empty, and malformed UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with these lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts as a flat array, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements of all lists as a flat array, along with their offsets. Null lists count as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of at most ``max_bytes`` plus one text. The text must be the last column."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        chunk_ids = lengths_to_offsets(sizes)[:-1] // max_bytes
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def make_record_batch(
    columns: Sequence[pa.Array | np.ndarray | list], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch, casting each column to the exact type in the schema declared to Spark."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    documents: DataFrame,
    make_feature_fn: Callable[[], TextFeatureFn],
    feature_ddl: str,
    keep: Sequence[str],
    text: Column | str = "text",
) -> DataFrame:
    """Map each row to its ``keep`` columns followed by the text features in ``feature_ddl``, without a shuffle.

    ``make_feature_fn`` is called once per task and returns a function that computes the feature columns for a
    chunk of texts. A feature column replaces any ``keep`` column with the same name.
    """
    feature_schema = StructType.fromDDL(feature_ddl)
    arrow_schema = to_arrow_schema(feature_schema)
    feature_names = {name.lower() for name in feature_schema.names}
    passthrough_names = [name for name in keep if name.lower() not in feature_names]
    schema = StructType(
        [
            *documents.select(*map(named, passthrough_names)).schema.fields,
            *feature_schema.fields,
        ]
    )
    output_names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_fn = make_feature_fn()
        for chunk in iter_text_chunks(batches):
            features = make_record_batch(feature_fn(chunk.columns[-1]), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:-1], *features.columns], names=output_names
            )

    aliased_cols = [
        named(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    ]
    return documents.select(
        *aliased_cols, sanitize_text(text).alias("text")
    ).mapInArrow(map_partition, schema)
