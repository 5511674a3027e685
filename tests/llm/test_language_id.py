"""Language identification tests. All pages, hosts and vocabularies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import trim

from chatlens.llm import markup
from chatlens.llm.language_id import identify_languages
from chatlens.llm.language_model import train_language_model
from chatlens.llm.queries import corpus_languages
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.llm import corpus

# A syllable that occurs in both synthetic English and synthetic French.
AMBIGUOUS = "ou"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, corpus.random_text(rng, 3000, lang)) for lang in corpus.SYLLABLES
    ] + [(None, "zzz")]
    return train_language_model(
        create_small_df(spark, rows, "lang string, text string")
    )


def predict_languages(spark, model, rows):
    pages_df = create_small_df(
        spark, rows, "name string, text string, url string, said string"
    )
    pages_df = corpus.with_conflicting_columns(pages_df)
    predictions_df = identify_languages(
        pages_df, model, address_column="url", declared_column="said"
    )
    assert predictions_df.columns == [
        *pages_df.columns,
        "language",
        "confidence",
        "accepted",
    ]
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows)
    return {row["name"]: row for row in predictions}


def test_hints_determine_language_of_short_texts_only(spark, model):
    rng = random.Random(1)
    french, english = (corpus.random_text(rng, 40, lang) for lang in ("fr", "en"))
    cases = {
        "declared": (AMBIGUOUS, "http://a.test", "FR", "fr"),
        "suffix": (AMBIGUOUS, "http://made-up.fr/x", None, "fr"),
        "declared over suffix": (AMBIGUOUS, "http://invented.fr", "en", "en"),
        "host": (AMBIGUOUS, "http://fr.big.test/new", None, "fr"),
        "domain": (AMBIGUOUS, "http://new.small.test", None, "fr"),
        "corpus": (AMBIGUOUS, "http://unseen.test", None, "en"),
        "long": (english * 500, "http://fr.big.test", "fr", "en"),
        "null": (None, None, "fr", "und"),
        "no letters": ("12 + 3!", "", "fr", "und"),
        "other script": ("это выдуманный текст на другом языке", None, None, "und"),
    }
    context_pages = [("", french, "http://fr.big.test", None)] * 30
    context_pages += [("", english, "http://en.big.test", None)] * 120
    context_pages += [("", french, "http://old.small.test", None)] * 30
    predictions = predict_languages(
        spark,
        model,
        [(name, *case[:3]) for name, case in cases.items()] + context_pages,
    )
    assert {name: predictions[name].language for name in cases} == {
        n: c[3] for n, c in cases.items()
    }
    assert all(
        predictions[name].accepted == (case[3] != "und") for name, case in cases.items()
    )


def test_confidence_matches_posterior_formula(spark, model):
    rows = [("a", AMBIGUOUS, "x.one.test", "fr"), ("b", "th", "x.one.test", None)]
    rows += [("c", "eau", "y.one.test", None), ("d", "ge", "two.test", "ja")]
    page_probs = np.exp(model.log_likelihoods(pa.array([row[1] for row in rows])))
    page_probs[0] *= [0.025, 0.025, 0.025, 0.925]
    page_probs[3] *= [0.925, 0.025, 0.025, 0.025]
    page_probs /= page_probs.sum(axis=1, keepdims=True)
    domain_prior = (
        page_probs[1] + page_probs[2] + 10 * (page_probs.sum(axis=0) + 1) / 8
    ) / 12
    scores = page_probs[0] * (page_probs[1] + 10 * domain_prior)
    assert predict_languages(spark, model, rows)["a"].confidence == pytest.approx(
        scores.max() / scores.sum()
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    trained_model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1")
    clean_df = docs_df.filter("doc_id % 2 = 1").join(labels_df, "doc_id", "left_semi")
    rows = identify_languages(clean_df, trained_model, keep_text=False).collect()
    assert np.mean([row.accepted and row.language == row.lang for row in rows]) > 0.99


def test_every_document_and_page_has_a_prediction(spark, corpus_dir):
    rows = corpus_languages(spark, corpus_dir).collect()
    assert len(rows) == sum(
        len(brute.table(corpus_dir, name)) for name in ("documents", "pages")
    )
    assert all(row.language and 0 < row.confidence <= 1 for row in rows)


def test_parses_html_and_urls(spark):
    page = "<!doctype html><HTML class=a Lang='pt-BR'><script>a='</p>'</script><p>1 < 2&amp;<!-- x"
    rows = [(page, "HTTPS://guest@A.b.Example.co.uk.:80/p?q"), ("<p lang=fr>", "name")]
    rows.append((None, ""))
    host = markup.extract_host("url")
    parsed_df = create_small_df(spark, rows, "html string, url string").select(
        trim(markup.visible_text("html")),
        markup.declared_language("html"),
        *[host, markup.extract_domain(host), markup.extract_tld(host)],
    )
    expected = [("1 < 2", "pt", "a.b.example.co.uk", "example.co.uk", "uk")]
    assert_rows(parsed_df, [*expected, ("", None, "name", "name", None), (None,) * 5])
