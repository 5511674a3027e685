"""Check lexicon scoring of synthetic text against hand-computed and brute-force scores."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, sort_array

from chatlens.models.broadcast_lexicon import BroadcastLexicon
from chatlens.models.joined_lexicon import JoinedLexicon
from chatlens.models.lexicon import load_lexicon
from chatlens.operators.sentiment import text_sentiment
from chatlens.sources.small import create_small_df
from tests import brute_force, samples
from tests.comparing import assert_rows

LEXICON_BY_TOKEN = {token: (kind, valence) for token, kind, valence in samples.LEXICON}

# Expected sum of valences and emphasis for each text, before normalisation.
EXPECTED_VALENCE_SUMS = {
    "the table": 0,
    " \t": 0,
    "(Good),": 1.9,
    ":) :D": 2.0 + 2.9,
    "so :D": 2.9 + 0.733,
    "so BAD": -2.5 - 0.733,
    "SO BAD": -2.5,
    "NAÏVE": -1.1,
    "very bad": -2.5 - 0.293,
    "very a good": 1.9 + 0.293 * 0.95,
    "slightly a a good": 1.9 - 0.293 * 0.9,
    "very a a a good": 1.9,
    "slightly slightly meh": -0.1 + 0.293 * 1.95,
    "not very good": (1.9 + 0.293) * -0.74,
    "isn't not good": 1.9 * 0.74**2,
    "good BUT bad but good": 0.95 - 3.75 + 2.85,
    "good\N{NO-BREAK SPACE}good": 0,
    "good!!!!!!": 1.9 + 4 * 0.292,
    "bad?": -2.5,
    "bad???": -2.5 - 0.54,
    "bad? ????": -2.5 - 0.96,
    ":) poor meh!": 0,
}


@pytest.fixture(params=[BroadcastLexicon, JoinedLexicon])
def scorer(request, spark):
    broadcast_limit = len(samples.LEXICON) - (request.param is JoinedLexicon)
    lexicon = load_lexicon(
        samples.lexicon_table(spark), max_broadcast_rows=broadcast_limit
    )
    assert isinstance(lexicon, request.param)
    return lexicon


def collect_scores(spark, scorer, texts):
    df = create_small_df(spark, [[text] for text in texts], "text string").coalesce(2)
    return dict(text_sentiment(df, scorer).collect())


def test_scores_match_hand_computed_values(spark, scorer):
    expected = {
        text: round(s / math.sqrt(s * s + 15), 4)
        for text, s in EXPECTED_VALENCE_SUMS.items()
    }
    assert collect_scores(spark, scorer, EXPECTED_VALENCE_SUMS) == pytest.approx(
        expected
    )


def test_random_text_scores_match_brute_force(spark, scorer):
    rng = random.Random(1)
    texts = [samples.random_edge_case_text(rng) for _ in range(3000)] + [
        "a " * 60_000 + "but not great"
    ]
    assert collect_scores(spark, scorer, texts) == {
        t: brute_force.score(t, LEXICON_BY_TOKEN) for t in texts
    }


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(samples.TEXT_FRAGMENTS + samples.SPACES)).map("".join)
    )
)
def test_rows_in_batch_are_scored_independently(spark, lexicon, texts):
    assert collect_scores(spark, lexicon, texts) == {
        t: brute_force.score(t, LEXICON_BY_TOKEN) for t in texts
    }


def test_score_each_preserves_array_shape(spark, scorer):
    arrays = [None, [], [None], ["not", "good", "", None, " "], None, ["but", "bad"]]
    df = create_small_df(
        spark, [[texts] for texts in arrays], "texts array<string>"
    ).coalesce(1)
    expected = [
        (t, t and [brute_force.score(text, LEXICON_BY_TOKEN) for text in t])
        for t in arrays
    ]
    assert_rows(scorer.score_each(df, col("texts"), "scores"), expected)


def test_match_returns_tokens_with_valence(spark, scorer):
    expected = [
        (" very GOOD, good :) x ", 5, [":)", "good", "good"]),
        ("", 0, []),
        (None, 0, []),
    ]
    df = create_small_df(spark, [row[:1] for row in expected], "text string")
    matched_df = scorer.match(df, col("text"))
    assert_rows(matched_df.withColumn("matches", sort_array("matches")), expected)


def test_invalid_utf8_is_treated_as_unknown_token(spark, scorer):
    # Synthetic bytes that are deliberately invalid UTF-8.
    raw_df = create_small_df(spark, [[b"good \xff\x80 \xe2 na\xc3"]], "text binary")
    scored_df = text_sentiment(raw_df.select(raw_df.text.cast("string")), scorer)
    assert scored_df.drop("text").first()[0] == brute_force.score(
        "good", LEXICON_BY_TOKEN
    )


def test_empty_lexicon_scores_zero(spark):
    scorer = load_lexicon(samples.lexicon_table(spark, []))
    assert collect_scores(spark, scorer, ["good!", ""]) == {"good!": 0.0, "": None}


@pytest.mark.parametrize("max_broadcast_rows", [1, 9])
def test_scoring_handles_unicode_special_casing(spark, max_broadcast_rows):
    rows = [
        ("nice", "valence", 1.8),
        ("καλός", "valence", 2.0),
        ("İyi".lower(), "valence", 1.0),
    ]
    scorer = load_lexicon(samples.lexicon_table(spark, rows), max_broadcast_rows)
    expected = {"so NİCE": 0, "so ΚΑΛΌΣ": 0.4588, "so İyi": 0.25, "ΣΣ Σ": 0}
    assert collect_scores(spark, scorer, expected) == pytest.approx(expected)


def test_joined_lexicon_does_not_materialize_unrelated_columns(spark):
    error_col = raise_error("made-up column that must not be read").cast("string")
    df = (
        create_small_df(spark, [["good"]], "text string")
        .coalesce(1)
        .withColumn("wide", error_col)
    )
    scored_df = text_sentiment(df, JoinedLexicon(samples.lexicon_table(spark)))
    assert_rows(
        scored_df.drop("wide"), [("good", brute_force.score("good", LEXICON_BY_TOKEN))]
    )
