"""Identify the language of web pages and plain documents by applying Bayes' rule to four kinds of evidence.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

Each page's text-only posterior is a soft vote, and Spark sums the votes per host, domain, suffix and declared
language. The host prior is a leave-one-out estimate with hierarchical smoothing: from the host's other pages to the
domain's other hosts, then the suffix's other domains, then the corpus. The reliability of declared languages is
estimated from the same votes.
"""

from collections.abc import Mapping, Sequence
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.llm.addresses import extract_registered_domain, extract_host, extract_tld
from wavegrade.llm.batches import map_text_batches, list_array, sanitize_text
from wavegrade.llm.corpus import materialize
from wavegrade.llm.language_model import LanguageModel

# Majority language of each country-code TLD, used as an initial prior that the votes update.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(("at", "de", "li"), "de"),
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), "en"),
    **dict.fromkeys(("ar", "cl", "es", "mx", "pe"), "es"),
    **dict.fromkeys(("fr", "mc"), "fr"),
    "it": "it",
    "jp": "ja",
    "nl": "nl",
    "pl": "pl",
    **dict.fromkeys(("br", "pt"), "pt"),
    "ru": "ru",
    "cn": "zh",
}
# Assumed accuracy of the suffix language and the declared language before any votes are counted.
_SUFFIX_TRUST, _MARKUP_TRUST = 0.7, 0.9

# As in a browser, an unclosed comment, script or style hides the rest of the page; an unclosed nav or footer does not.
_HIDDEN_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\z))"
)
_BOILERPLATE_PATTERN = r"(?i)<(nav|footer)(?=[\s>])(?:[^<]++|<(?!/?\1[\s>]))*+</\1\s*>"
# Matches tags, and numeric character references with more digits than any valid code point.
_MARKUP_PATTERN = r"<[/!?]?[A-Za-z][^<>]*>|&#[0-9]{16,};?"
_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


def extract_visible_text(html: Column) -> Column:
    """Strip comments, scripts, styles, navigation, footers and tags from HTML. Entities are not decoded."""
    for pattern in (_HIDDEN_HTML_PATTERN, _BOILERPLATE_PATTERN, _MARKUP_PATTERN):
        html = F.regexp_replace(html, pattern, " ")
    return html


def _extract_evidence(
    df: DataFrame, id_col: str, model: LanguageModel, has_entities: bool
) -> DataFrame:
    """Score each row's ``text``, keeping ``id_col``, ``host`` and ``declared``. Texts without letters get zero votes."""
    num_languages = len(model.languages)

    def score_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        if has_entities:
            texts = pa.array(map(unescape, texts.to_pylist()), pa.string())
        log_likelihoods, letter_counts = model.log_likelihoods(texts)
        likelihoods = np.exp(log_likelihoods)
        votes = (
            likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
            * (letter_counts > 0)[:, None]
        )
        offsets = np.arange(len(texts) + 1) * num_languages
        return [
            letter_counts,
            list_array(likelihoods.ravel(), offsets),
            list_array(votes.ravel(), offsets),
        ]

    output_schema = "letters long, likelihoods array<double>, votes array<double>"
    return map_text_batches(
        df, lambda: score_batch, output_schema, [id_col, "host", "declared"]
    )


def _sum_votes(
    df: DataFrame,
    keys: Sequence[str | Column],
    num_languages: int,
    output_col: str = "votes",
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.array(*(F.sum(F.col("votes")[i]) for i in range(num_languages))).alias(
            output_col
        )
    )


def _normalise(weights: Column) -> Column:
    totals = F.array_repeat(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight),
        F.size(weights),
    )
    return F.zip_with(weights, totals, lambda weight, total: weight / total)


def _smooth_with_prior(
    prior: Column, votes_col: str, excluded_col: str, strength: float
) -> Column:
    """Normalise ``votes_col`` minus ``excluded_col`` after adding ``strength`` pseudo-counts distributed as ``prior``."""
    other_votes = F.zip_with(
        votes_col,
        excluded_col,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    return _normalise(
        F.zip_with(other_votes, prior, lambda count, prob: count + strength * prob)
    )


def _lookup(
    key: Column, vectors: Mapping[str, np.ndarray], default: np.ndarray
) -> Column:
    fallback = F.lit(default.tolist())
    if not vectors:
        return fallback
    lookup_map = F.map_from_arrays(
        F.lit(list(vectors)), F.lit([vector.tolist() for vector in vectors.values()])
    )
    return F.coalesce(F.try_element_at(lookup_map, key), fallback)


def _estimate_corpus_rates(
    evidence: DataFrame, languages: Sequence[str], strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus language distribution, and P(declared | language) with one row per declared language."""
    num_languages = len(languages)
    declared_index = F.coalesce(
        F.array_position(F.lit(list(languages)), F.col("declared")), F.lit(0)
    )
    votes = np.zeros((num_languages + 1, num_languages))
    for index, vote_totals in _sum_votes(
        evidence, [declared_index], num_languages
    ).collect():
        votes[index] = vote_totals
    declared_prior = np.where(
        np.eye(num_languages),
        _MARKUP_TRUST,
        (1 - _MARKUP_TRUST) / max(num_languages - 1, 1),
    )
    declared_counts = votes[1:] + strength * declared_prior
    return (votes.sum(axis=0) + 1) / (
        votes.sum() + num_languages
    ), declared_counts / declared_counts.sum(axis=0)


def _estimate_host_priors(
    evidence: DataFrame, base_prior: Column, num_languages: int, strength: float
) -> DataFrame:
    """Return each host's vote totals and a leave-one-out prior estimated from the other hosts."""
    hosts = _sum_votes(evidence.filter(F.col("host") != ""), ["host"], num_languages)
    hosts = materialize(
        hosts.withColumns(
            {
                "domain": extract_registered_domain(F.col("host")),
                "suffix": extract_tld(F.col("host")),
            }
        ),
        "hosts",
    )
    domains = materialize(
        _sum_votes(hosts, ["domain"], num_languages, "domain_votes"), "domains"
    )
    suffixes = materialize(
        _sum_votes(hosts, ["suffix"], num_languages, "suffix_votes"), "suffixes"
    )
    joined = hosts.join(domains, "domain").join(suffixes, "suffix")
    with_suffix_prior = joined.withColumn(
        "prior",
        _smooth_with_prior(base_prior, "suffix_votes", "domain_votes", strength),
    )
    domain_prior = _smooth_with_prior(F.col("prior"), "domain_votes", "votes", strength)
    return with_suffix_prior.select(
        "host", F.col("votes").alias("host_votes"), domain_prior.alias("outside")
    )


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    strength: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict ``lang`` and ``confidence`` for each page (``page_id``, ``url``, ``html``).

    The output also has each signal's own prediction: ``text_lang`` (null if the text has no letters), the ``declared``
    language, and ``host_lang`` from the host prior. ``strength`` is the weight, in pages, given to the parent level's
    prior in each estimate. Ties are broken alphabetically by language.

    Missing evidence is skipped: a null or empty page is classified by its URL, a page without a host uses the corpus
    prior, and a declared language unknown to the model is ignored. Every row votes and produces one output row, even
    duplicates and rows without an id. Empty input returns no rows. Pages are never truncated. Other columns are ignored.
    """
    html = sanitize_text("html")
    parsed = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        F.nullif(
            F.lower(F.regexp_extract(html, _DECLARED_LANG_PATTERN, 1)), F.lit("")
        ).alias("declared"),
        extract_visible_text(html).alias("text"),
    )
    return _combine_evidence(
        _extract_evidence(parsed, "page_id", model, has_entities=True),
        model,
        strength,
        suffix_languages,
    )


def identify_document_languages(
    documents: DataFrame,
    model: LanguageModel,
    strength: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the language of each plain-text document (``doc_id``, ``text``, ``source``).

    Edge cases are handled as in ``identify_languages``. ``source``, a name or a URL, is used as the host. No markup
    is stripped, and ``declared`` is null. An existing ``lang`` column is ignored.
    """
    parsed = documents.select(
        "doc_id",
        extract_host(F.col("source")).alias("host"),
        F.lit(None).cast("string").alias("declared"),
        "text",
    )
    return _combine_evidence(
        _extract_evidence(parsed, "doc_id", model, has_entities=False),
        model,
        strength,
        suffix_languages,
    )


def _combine_evidence(
    evidence: DataFrame,
    model: LanguageModel,
    strength: float,
    suffix_languages: Mapping[str, str],
) -> DataFrame:
    if strength <= 0:
        raise ValueError("strength must be positive")
    languages = list(model.languages)
    num_languages = len(model.languages)
    evidence = materialize(evidence, "language-evidence")
    corpus_prior, declared_probs = _estimate_corpus_rates(evidence, languages, strength)
    suffix_priors = {
        suffix: (1 - _SUFFIX_TRUST) * corpus_prior
        + _SUFFIX_TRUST * np.eye(num_languages)[languages.index(language)]
        for suffix, language in suffix_languages.items()
        if language in languages
    }
    host_priors = materialize(
        _estimate_host_priors(
            evidence,
            _lookup(F.col("suffix"), suffix_priors, corpus_prior),
            num_languages,
            strength,
        ),
        "host-priors",
    )
    prior = F.coalesce(
        _smooth_with_prior(F.col("outside"), "host_votes", "votes", strength),
        F.lit(corpus_prior.tolist()),
    )
    declared_likelihoods = _lookup(
        F.col("declared"),
        dict(zip(languages, declared_probs, strict=True)),
        np.ones(num_languages),
    )
    metadata_weights = F.zip_with(
        "prior", declared_likelihoods, lambda prob, likelihood: prob * likelihood
    )
    posterior = _normalise(
        F.zip_with(
            "likelihoods",
            metadata_weights,
            lambda likelihood, weight: likelihood * weight,
        )
    )

    def argmax_language(weights_col: str) -> Column:
        return F.get(
            F.lit(languages),
            F.array_position(weights_col, F.array_max(weights_col)) - 1,
        )

    scored = (
        evidence.join(host_priors, "host", "left")
        .withColumn("prior", prior)
        .withColumn("posterior", posterior)
    )
    return scored.select(
        evidence.columns[0],
        argmax_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(F.col("letters") > 0, argmax_language("likelihoods")).alias("text_lang"),
        "declared",
        argmax_language("prior").alias("host_lang"),
    )
