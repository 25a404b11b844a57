"""Encode text to the same ids as the ``tokenizers`` library, using tiktoken at a quarter of the cost where safe.

A plain byte-level BPE merges exactly as tiktoken does by rank if its ids follow merge order and every token encodes to
itself. Both conditions are checked when the file is loaded. tiktoken then encodes the texts that both libraries are
guaranteed to pre-tokenize identically. All other texts, and all other tokenizer types, fall back to ``tokenizers``.
"""

import json
import re
import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from wavegrade.llm.pretokens import SPLIT_PATTERN

_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_MERGE_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
# tiktoken's regex engine overflows its stack on a run of about a million spaces.
_MAX_WHITESPACE_RUN = 100_000
_WHITESPACE_RUN_PATTERN = re.compile(r"\s{2,}")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON config (``description``), plus its tiktoken ``ranks`` if they produce the same ids.

    The ranks cannot be used for a text that contains an ``added`` token or an ``unsettled`` code point, meaning one
    whose category depends on the Unicode version.
    """

    description: str
    ranks: Mapping[bytes, int] | None
    added: tuple[str, ...]
    unsettled: np.ndarray


def _build_byte_decoder() -> dict[int, int]:
    """Map byte-level BPE characters to bytes: visible bytes represent themselves, and the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    return dict(zip(visible, visible)) | dict(
        enumerate(sorted(set(range(256)).difference(visible)), start=256)
    )


def _build_equivalent_ranks(config: dict, config_json: str) -> dict[bytes, int] | None:
    model = config["model"]
    byte_decoder = _build_byte_decoder()
    is_plain_byte_level = (
        not config["normalizer"]
        and _BYTE_LEVEL_PRE_TOKENIZER.items() <= (config["pre_tokenizer"] or {}).items()
    )
    if (
        not is_plain_byte_level
        or model.get("type") != "BPE"
        or any(map(model.get, _MERGE_OPTIONS))
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    ids = [model["vocab"][token] for token in merged_tokens]
    tokenize = Tokenizer.from_str(config_json).model.tokenize
    if ids != sorted(set(ids)) or any(
        [part.value for part in tokenize(token)] != [token] for token in tokens
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _find_unstable_code_points() -> np.ndarray:
    """Return code points whose letter, digit or space status changed since Unicode 3.2, as libraries may disagree."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned = "".join(regex.findall(r"[^\p{Cn}\p{Co}]+", all_chars))
    changed = set()
    old_classes = [
        category[0] for category in map(unicodedata.ucd_3_2_0.category, assigned)
    ]
    for major_class in "LNZ":
        old_chars = {
            char
            for char, old_class in zip(assigned, old_classes, strict=True)
            if old_class == major_class
        }
        changed |= old_chars.symmetric_difference(
            regex.findall(rf"\p{{{major_class}}}", assigned)
        )
    return np.fromiter(map(ord, changed), np.uint32)


def read_tokenizer(path: str) -> TokenizerFile:
    """Load a ``tokenizers`` JSON file, disabling any truncation or padding it configures."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file) | {"truncation": None, "padding": None}
    config_json = json.dumps(config)
    added_tokens = tuple(token["content"] for token in config["added_tokens"])
    return TokenizerFile(
        config_json,
        _build_equivalent_ranks(config, config_json),
        added_tokens,
        _find_unstable_code_points(),
    )


class TextEncoder:
    """Per-task text encoder. It adds no special tokens, and parses any in the text as ``tokenizers`` does by default."""

    def __init__(self, file: TokenizerFile):
        self._file, self._library = file, None
        self._by_ranks = file.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=file.ranks,
            special_tokens={},
        )
        self._is_unsettled = np.zeros(sys.maxunicode + 1, bool)
        self._is_unsettled[file.unsettled] = True

    def ranks_suffice(self, text: str) -> bool:
        if not self._by_ranks or any(token in text for token in self._file.added):
            return False
        if len(text) > _MAX_WHITESPACE_RUN and any(
            len(match[0]) > _MAX_WHITESPACE_RUN
            for match in _WHITESPACE_RUN_PATTERN.finditer(text)
        ):
            return False
        return (
            text.isascii()
            or not self._is_unsettled[
                np.frombuffer(text.encode("utf-32-le"), "<u4")
            ].any()
        )

    def __call__(self, text: str) -> np.ndarray:
        if self.ranks_suffice(text):
            return self._by_ranks.encode_to_numpy(text, disallowed_special=())
        self._library = self._library or Tokenizer.from_str(self._file.description)
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.uint32
        )
