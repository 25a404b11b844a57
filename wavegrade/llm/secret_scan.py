"""Detect credentials in text using regex rules and a statistical randomness model.

Two second-order character Markov models are trained on labelled strings: one on random strings and one on
ordinary identifiers. A long run of key characters is flagged as a secret if it is much more likely under the first.
"""

import re
import string
import sysconfig
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.batches import TextFeatureFn, map_text_batches, sanitize_text
from wavegrade.llm.corpus import sample_by_hash

# Span kinds, in tie-break order for spans with the same start. Only the last is model-based.
SECRET_KINDS = ("assign", "access", "hex", "random")
RULE_BASED_KINDS = SECRET_KINDS[:-1]

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_KEY_CHARACTERS = "A-Za-z0-9+/_-"
_CANDIDATE_PATTERN = re.compile(f"[{_KEY_CHARACTERS}]{{16,}}")
# Every match of these patterns is contained in a match of _CANDIDATE_PATTERN.
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

_NAME = re.compile(r"\b[A-Za-z_]{3,}\b")
_WORD_IN_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_START_SYMBOL = "^"
_ALPHABET = _START_SYMBOL + string.ascii_letters + string.digits + "+/_-"
_SYMBOL_TABLE = bytes(max(_ALPHABET.find(chr(byte)), 0) for byte in range(256))
# Pseudo-count weight given to the next lower-order estimate.
_SMOOTHING = 30.0

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("log_ratio", pa.float64()),
    ]
)


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("ascii").translate(_SYMBOL_TABLE), np.uint8)


def _compute_trigram_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log P(character | previous two), interpolated with the bigram, unigram and uniform estimates."""
    probs = np.full(len(_ALPHABET), 1 / len(_ALPHABET))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probs = (ngram_counts + _SMOOTHING * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return np.log(probs)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. identifier) of each character given the previous two. About 1 MB."""

    log_ratios: np.ndarray

    def log_ratio(self, token: str) -> float:
        symbols = _encode_symbols(_START_SYMBOL * 2 + token)
        return float(
            self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].sum(
                dtype=np.float64
            )
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train the model on all (``token``, ``is_random``) rows, skipping nulls and non-key characters.

    Trigrams are counted in Spark, so at most two rows per possible trigram are collected to the driver. If either
    class has no samples, the model flags nothing as random.
    """
    token = F.regexp_replace("token", f"[^{_KEY_CHARACTERS}]", "")
    padded = samples.select(
        "is_random", F.concat(F.lit(_START_SYMBOL * 2), token).alias("padded")
    )
    valid_samples = padded.filter(
        F.col("is_random").isNotNull() & (F.length("padded") > 2)
    )
    positions = valid_samples.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("padded") - 2)).alias("place")
    )
    trigram = F.substring("padded", F.col("place"), F.lit(3))
    trigram_counts = (
        positions.groupBy(
            F.col("is_random").cast("int").alias("label"), trigram.alias("trigram")
        )
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    indices = (
        _encode_symbols("".join(trigram_counts["trigram"].to_pylist())).reshape(-1, 3).T
    )
    counts[(trigram_counts["label"].to_numpy(), *indices)] = trigram_counts[
        "count"
    ].to_numpy()
    log_ratios = _compute_trigram_log_probs(counts[1]) - _compute_trigram_log_probs(
        counts[0]
    )
    return RandomnessModel(
        (log_ratios * (counts[0].any() and counts[1].any())).astype(np.float32)
    )


def _extract_corpus_phrases(
    documents: DataFrame, max_documents: int, per_document: int
) -> DataFrame:
    sampled = sample_by_hash(documents, F.struct("doc_id"), max_documents)
    tokenized = sampled.select(
        F.regexp_extract_all(F.lower(sanitize_text()), F.lit("[a-z]{2,24}"), 0).alias(
            "words"
        )
    )
    num_words = F.size("words")
    starts = F.sequence(
        F.lit(1), num_words - 2, F.ceil((num_words - 2) / per_document).cast("int")
    )
    phrases = F.transform(starts, lambda start: F.slice("words", start, 3))
    return tokenized.filter(num_words > 2).select(F.explode(phrases).alias("words"))


def _extract_stdlib_phrases() -> pa.Table:
    """Split the distinct names in Python's top-level standard library modules into words, grouped in threes."""
    modules = sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    names = dict.fromkeys(
        name
        for path in modules
        for name in _NAME.findall(path.read_text("utf-8", "ignore"))
    )
    words = [word.lower() for name in names for word in _WORD_IN_NAME.findall(name)]
    phrases = [words[start : start + 3] for start in range(0, len(words) - 2, 3)]
    return pa.table({"words": pa.array(phrases, pa.list_(pa.string()))})


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 1000, per_document: int = 24
) -> DataFrame:
    """Generate synthetic training samples for a corpus that has no labelled strings.

    Negative samples are three-word phrases formatted in common identifier and path styles. The phrases come from up
    to ``per_document`` positions in each of about ``max_documents`` texts and, because prose does not reflect how
    programmers name things, from names in the installed Python standard library. Positive samples are digests of
    the same phrases in common key encodings.
    """
    stdlib_phrases = documents.sparkSession.createDataFrame(_extract_stdlib_phrases())
    phrases = _extract_corpus_phrases(documents, max_documents, per_document).union(
        stdlib_phrases
    )
    words = F.col("words")
    phrase_text = F.array_join(words, " ")
    pascal_case = F.replace(F.initcap(phrase_text), F.lit(" "))
    numeric_suffix = F.pmod(F.xxhash64(phrase_text), F.lit(2100))
    identifiers = [
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        F.concat(
            F.lower(F.left(pascal_case, F.lit(1))),
            F.substring(pascal_case, 2, 72),
            numeric_suffix,
        ),
        F.concat_ws("_", words, numeric_suffix),
    ]
    hex_digest = F.sha2(phrase_text, 256)
    base64_digest = F.base64(F.unhex(hex_digest))
    keys = [
        F.left(hex_digest, F.lit(16)),
        F.upper(F.right(hex_digest, F.lit(16))),
        base64_digest,
        F.translate(F.base64(F.unhex(F.md5(phrase_text))), "+/", "-_"),
        F.upper(F.translate(F.left(base64_digest, F.lit(20)), "+/", "")),
        F.lower(F.translate(F.right(base64_digest, F.lit(20)), "+/", "")),
    ]
    labelled = [(token, False) for token in identifiers] + [
        (token, True) for token in keys
    ]
    rows = [
        F.struct(token.alias("token"), F.lit(label).alias("is_random"))
        for token, label in labelled
    ]
    return phrases.select(F.inline(F.array(*rows)))


def _find_secret_spans(
    text: str, model: RandomnessModel, min_log_ratio: float, with_names: bool
) -> list[tuple]:
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    assign_spans = [match.span(0 if with_names else 2) for match in assignments]
    spans = [("assign", start, end, None) for start, end in assign_spans]
    assign_idx = 0
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        start, end = candidate.span()
        matches = (
            (kind, match)
            for kind, pattern in _KEY_PATTERNS.items()
            for match in pattern.finditer(text, start, end)
        )
        key_spans = [(kind, *match.span(), None) for kind, match in matches]
        spans += key_spans
        while assign_idx < len(assign_spans) and assign_spans[assign_idx][1] < end:
            assign_idx += 1
        in_assignment = (
            assign_idx < len(assign_spans) and assign_spans[assign_idx][0] <= start
        )
        if not in_assignment and all(span[1:3] != (start, end) for span in key_spans):
            if (log_ratio := model.log_ratio(candidate[0])) >= min_log_ratio:
                spans.append(("random", start, end, log_ratio))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 12.0,
    keep: Sequence[str] = ("doc_id",),
    with_names: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and the secret ``spans`` in each full ``text``, sorted by start and then kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets. The kinds are:

    - ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key; ``with_names``
      extends the span to the whole assignment, from the keyword to the end of the value;
    - ``access``: an access key id of 18 or more characters; ``hex``: 16 or more lowercase hexadecimal digits;
    - ``random``: a run of 16 or more key characters that no other span covers, with a ``log_ratio`` of at least
      ``min_log_ratio``.

    Null or empty text has no spans. Each input row produces one output row, including duplicates and rows with a
    null id, so empty input gives empty output. Other columns are ignored, and a ``keep`` column named ``spans`` is
    overwritten.
    """

    def make_scanner() -> TextFeatureFn:
        return lambda texts: [
            pa.array(
                [
                    _find_secret_spans(text, model, min_log_ratio, with_names)
                    for text in texts.to_pylist()
                ],
                pa.list_(_SPAN_TYPE),
            )
        ]

    output_schema = (
        "spans array<struct<kind: string, start: int, end: int, log_ratio: double>>"
    )
    return map_text_batches(documents, make_scanner, output_schema, keep)


def redact(text: Column, spans: Column, placeholder: str = "<SECRET>") -> Column:
    """Replace each span in ``text`` with ``placeholder``, merging overlapping or adjacent spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(
            text,
            F.greatest(acc.end, F.lit(0)) + 1,
            span.start - F.greatest(acc.end, F.lit(0)),
        )
        redacted = F.when(
            span.start > acc.end, F.concat(acc.done, gap, F.lit(placeholder))
        ).otherwise(acc.done)
        return F.struct(
            redacted.alias("done"), F.greatest(acc.end, span.end).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.done, F.substr(text, F.greatest(acc.end, F.lit(0)) + 1))

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(-1).alias("end")),
        redact_span,
        append_remainder,
    )
