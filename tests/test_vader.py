"""Tests for the full VADER rule set, covering its reference examples and each special case."""

import math
import random
import string

import pytest

from chatlens.models import vader
from chatlens.operators.sentiment import text_sentiment
from chatlens.queries.sentiment import full_analyzer_sentiment
from chatlens.sources.small import create_small_df
from tests import brute_force
from tests.comparing import assert_rows

VALENCES = {
    "bad": -2.5,
    "bomb": -2.2,
    "funny": 1.9,
    "good": 1.9,
    "great": 3.1,
    "handsome": 2.2,
    "horrible": -2.5,
    "kind": 2.4,
    "lol": 1.8,
    "nope": -1.0,
    "smart": 1.7,
    "sux": -1.5,
    "uncompelling": -0.9,
}

REFERENCE_SCORES = {
    "VADER is smart, handsome, and funny.": 0.8316,
    "VADER is smart, handsome, and funny!": 0.8439,
    "VADER is very smart, handsome, and funny.": 0.8545,
    "VADER is VERY SMART, handsome, and FUNNY.": 0.9227,
    "VADER is VERY SMART, handsome, and FUNNY!!!": 0.9342,
    "VADER is VERY SMART, really handsome, and INCREDIBLY FUNNY!!!": 0.9469,
    "The book was good.": 0.4404,
    "The book was kind of good.": 0.3832,
    "The plot was good, but the characters are uncompelling and the dialog is not great.": -0.7042,
    "A really bad, horrible book.": -0.8211,
    "At least it isn't a horrible book.": 0.431,
    "Today sux!": -0.4199,
    "Today SUX!": -0.5461,
    "Today kinda sux! But I'll get by, lol": 0.5249,
}

# Synthetic texts for the special cases, mapped to their expected valence sums.
SPECIAL_CASE_VALENCE_SUMS = {
    "it was the bomb": 3.0,
    "the bomb": -2.2,
    "it was one bad ass": 1.5,
    "the least good": 1.9 * -0.74,
    "least good": 1.9 * -0.74,
    "at least good": 1.9,
    "never this good": 1.9 * 1.5,
    "never this darn good": 1.9 * 1.25,
    "not a a a a good": 1.9 * -0.74,
    "nope good": -1.0 + 1.9,
    "not good and then some more good": 2 * 1.9 * -0.74,
    "good\N{NO-BREAK SPACE}great": 1.9 + 3.1,
    "(good) good...": 0,
    "ALL GOOD": 1.9,
    " ": 0,
}


def reference_score(text, valences):
    """Score one text with a pure Python reference implementation of the VADER rules."""
    if not text:
        return None

    def strip_punctuation(raw_token):
        stripped = raw_token.strip(string.punctuation)
        has_edge_mark = any(
            raw_token in (mark + stripped, stripped + mark)
            for mark in vader.PUNCTUATION_MARKS
        )
        return (
            stripped
            if has_edge_mark
            and len(stripped) > 1
            and not {*stripped} & {*string.punctuation}
            else raw_token
        )

    tokens = [
        strip_punctuation(raw_token) for raw_token in text.split() if len(raw_token) > 1
    ]
    lower_tokens = [token.lower() for token in tokens]
    is_mixed_case = not all(map(str.isupper, tokens))

    def compute_valence(index):
        def get_phrase(start_offset, end_offset):
            in_bounds = index + start_offset >= 0 and index + end_offset < len(tokens)
            return (
                " ".join(tokens[index + start_offset : index + end_offset + 1])
                if in_bounds
                else ""
            )

        if (
            lower_tokens[index] in vader.BOOSTERS + vader.DAMPENERS
            or get_phrase(0, 1).lower() == "kind of"
        ):
            return 0
        valence = valences[lower_tokens[index]]
        valence += math.copysign(0.733, valence) * (
            is_mixed_case and tokens[index].isupper()
        )
        non_lexicon_lags = [
            lag
            for lag in (1, 2, 3)
            if lag <= index and lower_tokens[index - lag] not in valences
        ]
        for lag in non_lexicon_lags:
            word = lower_tokens[index - lag]
            if word in vader.BOOSTERS + vader.DAMPENERS:
                boost = 0.293 if word in vader.BOOSTERS else -0.293
                boost += 0.733 * (is_mixed_case and tokens[index - lag].isupper())
                valence += boost * (1, 0.95, 0.9)[lag - 1] * (-1 if valence < 0 else 1)
            follows_never_so = get_phrase(-lag, 1 - lag) in ("never so", "never this")
            if lag > 1 and (
                follows_never_so or lag == 3 and get_phrase(-1, -1) in ("so", "this")
            ):
                valence *= 1.5 if lag == 2 else 1.25
            elif word in vader.NEGATIONS or "n't" in word:
                valence *= -0.74
        if 3 in non_lexicon_lags:
            spans = [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]
            valence = next(
                filter(None, (vader.IDIOMS.get(get_phrase(*span)) for span in spans)),
                valence,
            )
            valence -= 0.293 * bool(
                {get_phrase(-3, -2), get_phrase(-2, -1)} & {*vader.DAMPENING_PHRASES}
            )
        follows_least = 1 in non_lexicon_lags and lower_tokens[index - 1] == "least"
        is_negation_exempt = get_phrase(-2, -2).lower() in ("at", "very")
        return valence * (-0.74 if follows_least and not is_negation_exempt else 1)

    but_index = lower_tokens.index("but") if "but" in lower_tokens else None
    valence_sum = sum(
        compute_valence(tokens.index(token))
        * (1 if but_index in (None, index) else 0.5 if index < but_index else 1.5)
        for index, token in enumerate(tokens)
        if lower_tokens[index] in valences
    )
    return brute_force.compound_score(valence_sum, text)


def collect_scores(spark, texts, max_broadcast_rows=100):
    valences_df = create_small_df(
        spark, VALENCES.items(), "token string, valence double"
    )
    scorer = vader.load_vader(valences_df, max_broadcast_rows)
    texts_df = create_small_df(spark, [[text] for text in texts], "text string")
    return dict(text_sentiment(texts_df, scorer).collect())


def test_reference_examples(spark):
    assert collect_scores(spark, REFERENCE_SCORES) == pytest.approx(REFERENCE_SCORES)


def test_special_cases(spark):
    expected = {
        text: round(s / math.sqrt(s * s + 15), 4)
        for text, s in SPECIAL_CASE_VALENCE_SUMS.items()
    }
    assert collect_scores(spark, SPECIAL_CASE_VALENCE_SUMS) == pytest.approx(expected)


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_random_text_scores_match_reference(spark, max_broadcast_rows):
    rng = random.Random(0)
    vocabulary = [
        *VALENCES,
        *vader.IDIOMS,
        *vader.DAMPENING_PHRASES,
        "never so",
        "at least",
    ]
    vocabulary += "GOOD, -bad (good) VERY very barely never this not won't least but a the ?? İ".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(9))) for _ in range(3000)
    ] + [None]
    expected = {text: reference_score(text, VALENCES) for text in texts}
    assert collect_scores(spark, texts, max_broadcast_rows) == expected


def test_conversation_and_message_scores_match_reference(spark, any_data_dir):
    lexicon = brute_force.load_lexicon(any_data_dir)
    valences = {token: valence for token, (_, valence) in lexicon.items() if valence}
    expected = [
        (
            row.get("conversation_id") or row["conversation_hash"],
            reference_score(brute_force.join_contents(row), valences),
            [
                reference_score(text, valences)
                for text in brute_force.message_contents(row)
            ],
        )
        for row in brute_force.load_english_chats(any_data_dir)
    ]
    assert_rows(full_analyzer_sentiment(spark, any_data_dir), expected)
