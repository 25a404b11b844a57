"""Tests for language identification. All pages and URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_df
from wavegrade.llm.language_id import identify_document_languages, identify_languages
from wavegrade.llm.language_model import train_language_model

PAGES = "page_id long, url string, html string"
LABELLED = "text string, lang string"
TEXTS = {
    "de": "der schnelle Fuchs springt über den Zaun und schläft danach zwischen den Bäumen",
    "en": "the quick fox jumps over the fence and then sleeps with the others in the woods",
    "fr": "le renard rapide saute par-dessus la clôture et dort ensuite près des arbres",
}


def make_html_page(body: str, declared_lang: str | None = None) -> str:
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><script>{TEXTS['fr'] * 9}</script><p>{body}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, language) for language, text in TEXTS.items()] + [
        (None, "en"),
        ("no label", None),
        ("", "xx"),
    ]
    return train_language_model(make_df(spark, rows, LABELLED))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    known_pages = [("https://news.example.com/", "en")] * 90 + [
        ("https://a.example.org/", "de")
    ] * 30
    known_pages += [("https://b.example.org/", "fr")] * 12 + [
        ("https://one.sample.be/", "fr")
    ] * 25
    cases = [
        ("https://a.example.org/", make_html_page(TEXTS["en"], "de"), "en"),
        ("https://news.example.com/", make_html_page("42", "'FR-ca'"), "fr"),
        ("https://b.example.org/", make_html_page("42"), "fr"),
        ("https://new.example.org/", make_html_page("42"), "de"),
        ("https://unseen.be/", make_html_page("42", "tlh"), "fr"),
        ("https://unseen.de/", None, "de"),
        (None, "", "en"),
    ]
    rows = [
        (100 + n, url, make_html_page(TEXTS[language], language))
        for n, (url, language) in enumerate(known_pages)
    ]
    rows += [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    predictions = (
        identify_languages(make_df(spark, rows, PAGES), model)
        .filter("page_id < 100")
        .orderBy("page_id")
        .collect()
    )
    assert [row.lang for row in predictions] == [language for _, _, language in cases]
    assert [row.text_lang for row in predictions] == ["en"] + [None] * 6


def test_lang_attribute_shared_by_all_pages_has_low_weight(spark, model):
    languages = ["de"] * 200 + ["en"] * 40
    rows = [
        (n + 1, "https://example.org/", make_html_page(TEXTS[language], "en"))
        for n, language in enumerate(languages)
    ]
    pages = make_df(
        spark, [*rows, (0, "https://example.org/", make_html_page("", "en"))], PAGES
    )
    assert identify_languages(pages, model).filter("page_id = 0").first().lang == "de"


def test_page_is_excluded_from_its_own_prior(spark, model):
    rows = [
        (n, f"https://site{n}.test/", make_html_page(TEXTS["en"])) for n in range(5)
    ]
    rows += [(9, "https://x.test/", make_html_page(TEXTS["de"]))]
    prediction = (
        identify_languages(make_df(spark, rows, PAGES), model, strength=0.1)
        .filter("page_id = 9")
        .first()
    )
    assert (prediction.lang, prediction.host_lang) == ("de", "en")


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    rows = [
        (None, None, None),
        (1, "", "<" * 50_000),
        (2, "x", "<nav><a>" * 30_000 + "<script>" * 20_000),
    ]
    rows += [
        (
            3,
            "y",
            make_html_page(
                f"<nav>{'<a>' * 50_000}</nav>&#{'9' * 5000};{TEXTS['de'] * 9_000}"
            ),
        )
    ]
    pages = make_df(spark, rows + rows[:2], PAGES).withColumns(
        {"lang": F.lit("clash"), "text": F.lit("clash")}
    )
    predictions = identify_languages(pages, model).collect()
    assert Counter(row.page_id for row in predictions) == Counter(
        [None, None, 1, 1, 2, 3]
    )
    assert all(row.lang == "de" and 0 < row.confidence <= 1 for row in predictions)
    assert identify_languages(make_df(spark, [], PAGES), model).count() == 0
    untrained_model = train_language_model(make_df(spark, [], LABELLED))
    assert {
        row.lang for row in identify_languages(pages, untrained_model).collect()
    } == {"und"}


def test_document_language_uses_text_and_falls_back_to_source_without_letters(
    spark, model
):
    rows = [(100 + n, TEXTS["en"], "news") for n in range(60)] + [
        (200 + n, TEXTS["fr"], "forum") for n in range(30)
    ]
    cases = [
        (1, f"<{TEXTS['de']}>", "forum"),
        (2, "42", "forum"),
        (3, None, None),
        (3, None, None),
        (None, "", "news"),
    ]
    schema = "doc_id long, text string, source string"
    documents = make_df(spark, rows + cases, schema).withColumns(
        {"lang": F.lit("xx"), "host": F.lit("clash")}
    )
    predictions = (
        identify_document_languages(documents, model)
        .filter("coalesce(doc_id, 0) < 100")
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in predictions] == [
        (None, "en"),
        (1, "de"),
        (2, "fr"),
        (3, "en"),
        (3, "en"),
    ]
    assert identify_document_languages(make_df(spark, [], schema), model).count() == 0


def test_training_sample_covers_every_duplicate_group(spark):
    languages = ("de", "en", "es", "fr", "it")
    rows = [
        (doc_id, f"the one text in {language}", language)
        for doc_id, language in enumerate(languages * 100)
    ]
    labelled_df = make_df(spark, rows, "doc_id long, text string, lang string")
    assert train_language_model(labelled_df, max_documents=100).languages == languages


def test_extracts_text_despite_custom_elements_unclosed_tags_and_entities(spark, model):
    german = TEXTS["de"]
    bodies = [
        f"<nav-bar>x</nav-bar><style-guide><p>{german}</p>",
        f"<script src='a.js'/><footer><p>{german}",
        f"<NAV class=top>{TEXTS['en'] * 5}</nav >1 < {german} > 0",
        "".join(f"&#{ord(char)};" for char in german),
        "&uuml;ber B&auml;umen",
    ]
    predictions_df = identify_languages(
        make_df(spark, [(n, None, body) for n, body in enumerate(bodies)], PAGES), model
    )
    assert [row.text_lang for row in predictions_df.collect()] == ["de"] * len(bodies)


def test_breaks_ties_alphabetically(spark, model):
    prediction = identify_languages(
        make_df(spark, [(1, None, "42")], PAGES), model
    ).first()
    assert (prediction.lang, prediction.confidence) == ("de", pytest.approx(1 / 3))


def test_posterior_matches_per_page_bayes_reference(spark, model):
    rng = random.Random(4)
    languages = list(model.languages)
    strength = 3.0
    hosts = [
        (rng.choice("ab"), rng.choice(["one", "two"]), rng.choice(["de", "com"]))
        for _ in range(60)
    ]
    texts = [rng.choice([*" ".join(TEXTS.values()).split(), "42"]) for _ in hosts]
    declared_langs = [rng.choice([*languages, None]) for _ in hosts]
    log_likelihoods, letter_counts = model.log_likelihoods(pa.array(texts))

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=0)

    votes = normalize(np.exp(log_likelihoods).T).T * (letter_counts > 0)[:, None]
    confusion_counts = [
        votes[[declared == language for declared in declared_langs]].sum(axis=0)
        for language in languages
    ]
    markup_likelihoods = normalize(
        np.array(confusion_counts) + strength * np.where(np.eye(3), 0.9, 0.05)
    )
    expected = []
    for page_id, host in enumerate(hosts):
        prior = normalize(votes.sum(axis=0) + 1)
        if host[2] == "de":
            prior = 0.3 * prior + 0.7 * np.eye(3)[languages.index("de")]
        # The page is the narrowest level of the hierarchy; each level counts only pages outside the next narrower one.
        keys = [(i, *labels) for i, labels in enumerate(hosts)]
        for level in (3, 2, 1):
            mask = [
                key[level:] == keys[page_id][level:]
                and key[level - 1] != keys[page_id][level - 1]
                for key in keys
            ]
            prior = normalize(votes[mask].sum(axis=0) + strength * prior)
        markup_factor = (
            markup_likelihoods[languages.index(declared_langs[page_id])]
            if declared_langs[page_id]
            else 1
        )
        posterior = normalize(np.exp(log_likelihoods[page_id]) * markup_factor * prior)
        expected.append(
            (
                page_id,
                languages[posterior.argmax()],
                pytest.approx(posterior.max(), rel=1e-5),
            )
        )
    rows = [
        (n, f"http://{'.'.join(host)}/", make_html_page(texts[n], declared_langs[n]))
        for n, host in enumerate(hosts)
    ]
    predictions = (
        identify_languages(make_df(spark, rows, PAGES), model, strength)
        .orderBy("page_id")
        .collect()
    )
    assert [row[:3] for row in predictions] == expected
