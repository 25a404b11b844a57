"""Exact token counts for every prefix of a text under a SentencePiece BPE model, using dynamic programming.

A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded on its own, yields the same
two pieces. So among the pieces that end at a position, exactly one can follow the last piece of the preceding prefix,
and the count at that position is that prefix's count plus one. A single pass gives the count at every position, so
truncation and token budget queries become lookups and need no re-encoding.
"""

from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.batches import (
    TextFeatureFn,
    binary_array,
    map_text_batches,
    list_array,
    lengths_to_offsets,
    expand_ranges,
)

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
# Per-task cache limits: number of segments, bytes per cached segment, and number of piece pairs.
_REMEMBERED_SEGMENTS = 300_000
_REMEMBERED_BYTES = 128
_REMEMBERED_PAIRS = 200_000
# Texts whose token counts differ if a model normalises, trims whitespace, lacks byte fallback or is not BPE.
_PROBE_TEXTS = (
    "  Two  spaces,\tthen\na line. ",
    "ﬁne Ａ́ \U0001f9ec\x00",
    "unbelievably tokenizable 12345",
)


@dataclass(frozen=True)
class PieceModel:
    """A model's pieces and their scores. Its size depends on the model file, not on the corpus."""

    scores: Mapping[str, float]


def read_piece_model(path: str) -> PieceModel:
    """Load a BPE model, which must use byte fallback, prepend a space and apply no other normalisation."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    model = PieceModel(
        {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
    )
    counts, offsets = PrefixTokenCounter(model)(_PROBE_TEXTS)
    if counts[offsets[1:] - 1].tolist() != [
        len(processor.encode(probe)) for probe in _PROBE_TEXTS
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation"
        )
    return model


class PrefixTokenCounter:
    """Per-task counter of the tokens in every prefix of a text.

    A token cannot span two characters that are not adjacent in any piece. Texts are split at these boundaries into
    segments of roughly one word, and counts are computed once per distinct segment.
    """

    def __init__(self, model: PieceModel):
        self._scores = model.scores
        bigrams = np.array(
            [[ord(a), ord(b)] for piece in model.scores for a, b in pairwise(piece)],
            np.int64,
        )
        alphabet = np.unique(bigrams)
        self._letter = np.zeros(_NUM_CODE_POINTS, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._joinable[tuple(self._letter[bigrams.reshape(-1, 2).T])] = True
        self._follows = lru_cache(_REMEMBERED_PAIRS)(self._can_follow)
        self._recall = lru_cache(_REMEMBERED_SEGMENTS)(self._solve)

    def _can_follow(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` (highest score first, leftmost on ties) yields the same two pieces."""
        parts = list(left + right)
        get_score = self._scores.get
        no_merge = float("-inf")
        scores = [get_score(a + b, no_merge) for a, b in pairwise(parts)]
        while scores and (best_score := max(scores)) > no_merge:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(parts[index - 1] + parts[index], no_merge)
            if index < len(scores):
                scores[index] = get_score(parts[index] + parts[index + 1], no_merge)
        return parts == ([left, right] if left else [right])

    def _solve(self, encoded: bytes) -> array:
        """Return the token count after each character of a segment; unknown characters cost one token per byte."""
        segment = encoded.decode("utf-32-le")
        pieces = self._scores
        can_follow = self._follows
        last_pieces, counts = [""], [0]
        for start, piece in enumerate(segment):
            while not can_follow(last_pieces[start], piece):
                start -= 1
                piece = segment[start] + piece
                while piece not in pieces:
                    start -= 1
                    piece = segment[start] + piece
            last_pieces.append(piece)
            counts.append(
                counts[start] + (1 if piece in pieces else len(piece.encode()))
            )
        return array("i", counts[1:])

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts of all prefixes, starting with the empty prefix, and the per-text offsets."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        offsets = lengths_to_offsets(sizes)
        # The space that the model prepends to each text occupies the position of the empty prefix.
        code_points = np.frombuffer(
            (" " + " ".join(texts)).replace(" ", _SPACE_MARKER).encode("utf-32-le"),
            np.uint32,
        )
        char_ids = self._letter[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            char_ids[:-1] * len(self._joinable) + char_ids[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(
            code_points, boundaries * code_points.itemsize
        ).dictionary_encode()
        segment_counts = [
            (
                self._recall(segment)
                if len(segment) <= _REMEMBERED_BYTES
                else self._solve(segment)
            )
            for segment in segments.dictionary.to_pylist()
        ]
        flat_counts = np.frombuffer(b"".join(segment_counts), np.int32)
        starts = lengths_to_offsets(
            np.fromiter(map(len, segment_counts), np.int64, len(segment_counts))
        )[segments.indices.to_numpy()]
        lengths = np.diff(boundaries)
        tokens_before = lengths_to_offsets(flat_counts[starts + lengths - 1])
        counts = flat_counts[expand_ranges(starts, lengths)] + np.repeat(
            tokens_before[:-1], lengths
        )
        counts -= np.repeat(
            tokens_before[np.searchsorted(boundaries, offsets[:-1])], sizes
        )
        counts[offsets[:-1]] = 0
        return counts, offsets


def count_tokens(
    documents: DataFrame,
    model: PieceModel,
    budgets: Sequence[int] = (),
    keep: Sequence[str] = ("doc_id",),
    with_prefixes: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns with ``n_bytes``, ``n_tokens`` and the truncation points of each full ``text``.

    ``fitting_chars`` holds, for each of ``budgets``, the length of the longest prefix with at most that many
    tokens. ``with_prefixes`` adds ``prefix_tokens``, whose element ``i`` is the token count of the first ``i``
    characters; counts can decrease as a word is completed. BOS and EOS tokens are not counted.

    A null or empty text has no tokens. Each input row produces one output row, including duplicates and rows without
    an id; empty input returns no rows. Other columns are ignored, and a ``keep`` column with the same name as an output
    column is overwritten.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("a budget cannot be negative")

    def make_feature_fn() -> TextFeatureFn:
        counter = PrefixTokenCounter(model)

        def compute_features(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            counts, offsets = counter(texts.to_pylist())
            prefix_lengths = np.empty((len(texts), len(budgets)), np.int32)
            for budget_index, budget in enumerate(budgets):
                within_budget = np.flatnonzero(counts <= budget)
                prefix_lengths[:, budget_index] = (
                    within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
                    - offsets[:-1]
                )
            fitting_chars = list_array(
                prefix_lengths.ravel(), np.arange(len(texts) + 1) * len(budgets)
            )
            columns = [pc.binary_length(texts), counts[offsets[1:] - 1], fitting_chars]
            return (
                [*columns, list_array(counts.astype(np.int32), offsets)]
                if with_prefixes
                else columns
            )

        return compute_features

    fields = "n_bytes long, n_tokens long, fitting_chars array<int>"
    return map_text_batches(
        documents,
        make_feature_fn,
        fields + (", prefix_tokens array<int>" if with_prefixes else ""),
        keep,
    )


def count_prefix_tokens(prefix_tokens: Column, num_chars: Column) -> Column:
    """Look up the token count of a text's first ``num_chars`` characters in ``prefix_tokens``."""
    return F.get(
        prefix_tokens,
        F.greatest(F.least(num_chars, F.size(prefix_tokens) - 1), F.lit(0)),
    )


def find_longest_prefix(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, using ``prefix_tokens``."""
    return F.array_max(
        F.transform(
            prefix_tokens,
            lambda num_tokens, num_chars: F.when(num_tokens <= budget, num_chars),
        )
    )
