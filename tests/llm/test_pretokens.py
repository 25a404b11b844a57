"""Test pre-tokenization by character-class runs against the equivalent regex."""

from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken

from wavegrade.llm import byte_bpe
from wavegrade.llm.corpus import get_tokenizer_path
from wavegrade.llm.pretokens import SPLIT_PATTERN, make_splitter


@pytest.fixture(scope="module")
def splitter():
    return make_splitter(SPLIT_PATTERN)


def _assert_splits_match_regex(splitter, texts: pa.Array) -> None:
    pretokens, offsets = splitter(texts)
    pretokens, pattern = [
        pretoken.decode() for pretoken in pretokens.to_pylist()
    ], regex.compile(SPLIT_PATTERN)
    for text, (start, end) in zip(texts.to_pylist(), pairwise(offsets), strict=True):
        assert pretokens[start:end] == pattern.findall(text)


def test_splitter_matches_regex_on_all_short_texts(splitter):
    alphabet = "'sre1. \n\u3000é"
    texts = [
        "".join(characters)
        for size in range(6)
        for characters in product(alphabet, repeat=size)
    ]
    _assert_splits_match_regex(splitter, pa.array(texts))


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["", ""],
        ["it'", "s", "we'l", "l", "a ", "b", "  ", " ", "1", "2", "'"],
        [
            "I'd've we'll'm 'tis don't!'s I'M 'l 'v'll\u00a0'd\u0085\u0085x\x1c\x1fy 🧬's ٣漢"
        ],
    ],
)
def test_pretokens_do_not_cross_text_boundaries(splitter, texts):
    _assert_splits_match_regex(
        splitter, pa.array(["before ", *texts, "s"]).slice(1, len(texts))
    )


def test_custom_pattern_encoding_matches_tiktoken():
    pattern = r"'s|\p{N}{1,3}| ?\p{L}+|[^\s\p{L}\p{N}]+|\s+"
    vocabulary = byte_bpe.read_vocabulary(
        get_tokenizer_path("byte_bpe_50k.tiktoken"), pattern
    )
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    texts = [
        "",
        "we're 1234567 größer",
        *(f"{chr(code_point)}'s" for code_point in range(0x10000, 0x34000, 7)),
    ]
    assert byte_bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(encoding.encode_ordinary, texts)
    )
