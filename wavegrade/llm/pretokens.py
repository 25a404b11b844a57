"""Splits a chunk of texts into the pre-tokens that byte-level BPE encodes independently."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from wavegrade.llm.batches import binary_array, flatten_bytes, flatten_lists

# The split pattern that GPT-2's vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The contraction suffixes and character classes used by that pattern.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SIGN, _LETTER, _DIGIT, _BLANK = range(4)
_UNASSIGNED = "\uffff"

# Maps texts to a flat binary array of their pre-tokens, and each text's offset into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class PatternSplitter:
    """Splits by any ``pattern`` whose matches cover the whole text, applying ``masks`` substitutions for matching only."""

    pattern: regex.Pattern
    masks: dict[int, str]

    def _split(self, text: str) -> list[str]:
        masked = text if text.isascii() else text.translate(self.masks)
        pretokens = self.pattern.findall(masked, concurrent=False)
        if masked == text:
            return pretokens
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pretokens), initial=0))
        ]

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return flatten_lists(
            pa.array(
                [self._split(text) for text in texts.to_pylist()],
                pa.list_(pa.large_binary()),
            )
        )


@dataclass(frozen=True)
class RunSplitter:
    """Vectorized equivalent of ``SPLIT_PATTERN`` that avoids creating a Python object per pre-token.

    ``kinds`` maps each code point to its character class. A pre-token is a run of one class, with two exceptions.
    The last whitespace character before another class is split from its run and, if it is a space, joins the next
    run. An apostrophe that starts a pre-token is grouped with the contraction suffix that follows it.
    """

    kinds: np.ndarray

    @classmethod
    def of(cls, characters: str) -> "RunSplitter":
        """Build the character class table, classifying code point ``i`` as ``characters[i]``."""
        char_classes = np.full(len(characters), _SIGN, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_DIGIT, r"\p{N}+"),
            (_BLANK, r"\s+"),
        ):
            for run in regex.finditer(pattern, characters):
                char_classes[run.start() : run.end()] = char_class
        return cls(char_classes)

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of valid UTF-8 data."""
        char_classes = self.kinds[data]
        is_multibyte = data >= 0x80
        multibyte_data = data[is_multibyte]
        code_points = np.frombuffer(
            multibyte_data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[is_multibyte] = self.kinds[code_points][
            np.cumsum(multibyte_data >= 0xC0) - 1
        ]
        return char_classes

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        char_classes = self._kinds_of(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_whitespace = np.flatnonzero(
            (char_classes == _BLANK) & is_split[1:] & ~is_text_boundary[1:]
        )
        is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_split[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            ends = apostrophes + 1
            for letter in suffix:
                ends = ends[~is_text_boundary[ends]]
                ends = ends[data[ends] == letter] + 1
            is_split[ends - len(suffix)], is_split[ends] = False, True

        split_offsets = np.flatnonzero(is_split)
        return binary_array(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )


def _find_unsupported_characters(characters: str) -> set[str]:
    """Return the letters and digits that ``regex`` recognizes but tiktoken, whose splits define the ids, does not yet."""
    alnum_pattern = r"[\p{L}\p{N}]"
    regex_matches = regex.findall(alnum_pattern, characters)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return set(regex_matches) - set(
        bytes(encoding.encode_ordinary("".join(regex_matches))).decode()
    )


def make_splitter(pattern: str) -> Splitter:
    """Build a splitter for ``pattern``. Letters and digits newer than tiktoken's Unicode tables count as unassigned."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    masks = dict.fromkeys(
        map(ord, _find_unsupported_characters(characters)), _UNASSIGNED
    )
    if pattern == SPLIT_PATTERN:
        return RunSplitter.of(characters.translate(masks))
    return PatternSplitter(regex.compile(pattern), masks)
