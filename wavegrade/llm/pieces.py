"""Tokenizes documents and splits them into pieces that fit a training sequence. Map-only, with no shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    ddl_to_arrow_schema,
    binary_array,
    lengths_to_offsets,
    expand_ranges,
    make_record_batch,
    iter_text_chunks,
    sanitize_text,
)
from wavegrade.llm.tokenizer_json import TextEncoder, TokenizerFile

# Token ids are serialized as raw bytes of this dtype, so a data loader can view them as an array without parsing.
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into the fewest pieces of at most ``capacity`` ids.

    Every piece except the first is full, so the end of a long document keeps as much context as possible. Each row
    has the ``doc_id``, the zero-based ``piece`` index, its token offset in the document as ``start``, its ``length``
    and its ``ids``, packed into one binary value as unsigned 32-bit little-endian integers.

    A null or empty text yields only ``end_id``, and texts are never truncated. The tokenizer adds no special tokens
    and applies its default handling to special token strings in the text. Every row produces its own pieces,
    including duplicate rows and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    schema = ddl_to_arrow_schema(PIECES_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer)
        for chunk in iter_text_chunks(batches):
            encoded = [encode(text) for text in chunk["text"].to_pylist()]
            offsets = lengths_to_offsets([len(token_ids) for token_ids in encoded])
            ids = np.insert(
                np.concatenate(encoded, dtype=TOKEN_ID_DTYPE), offsets[1:], end_id
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed_ids = binary_array(
                ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            )
            yield make_record_batch(
                [
                    chunk["doc_id"].take(doc_index),
                    piece_index,
                    ends - lengths,
                    lengths,
                    packed_ids,
                ],
                schema,
            )

    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_and_split, PIECES_SCHEMA)
