import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from chatlens.functions import conversations, logits, moderation, text, times
from chatlens.sources.small import create_small_df
from tests import brute_force
from tests.comparing import assert_rows
from tests.samples import CLEAN, HATE, make_chat, deliveries, entry


def test_joined_text_skips_nulls_and_counts_code_points(spark):
    cases = [["ab", "cd"], ["a", None, "b"], ["", ""], [], ["a😀é"]]
    rows = [make_chat(contents=c) for c in cases] + [
        make_chat(conversation=None),
        make_chat(conversation=[None]),
    ]
    count_cols = [conversations.character_count(), conversations.message_count()]
    assert_rows(
        deliveries(spark, rows).select(conversations.conversation_text(), *count_cols),
        [("ab cd", 5, 2), ("a b", 3, 3), (" ", 1, 2), ("a😀é", 3, 1), ("", 0, 1)]
        + [("", 0, 0)] * 2,
    )


def test_flags_are_three_valued_and_independent(spark):
    cases = {
        "true beats null": ([HATE, None], True, True),
        "null beats false": ([CLEAN, None], None, None),
        "empty": ([], False, False),
        "no list": (None, None, None),
        "category only": ([entry(False, "hate")], False, True),
        "subcategory only": ([entry(True, "hate/threatening")], True, False),
    }
    df = deliveries(
        spark, [make_chat(name, entries=case[0]) for name, case in cases.items()]
    )
    flags_df = df.select(
        "conversation_id", moderation.is_toxic(), moderation.has_category("hate")
    )
    assert_rows(flags_df, [(name, *case[1:]) for name, case in cases.items()])


def test_has_category_rejects_unknown_category(spark):
    with pytest.raises(ValueError, match="spam"):
        moderation.has_category("spam")


def test_words_extracts_only_ascii_tokens(spark):
    texts = ["It's 4U_x", "naïve", "\N{KELVIN SIGN}elvin İstanbul", "...", ""]
    df = create_small_df(spark, [[t] for t in texts], "text string")
    expected = [(t, brute_force.tokenize(t)) for t in texts]
    assert_rows(df.select("text", text.words(col("text"))), expected)


def test_softmax_is_numerically_stable_and_argmax_picks_first_label_on_ties(spark):
    df = create_small_df(
        spark, [[[1000.0, 1001.0]], [[-5.0, -5.0]], [None]], "x array<double>"
    )
    result = df.select(
        logits.softmax_scores(col("x")), logits.argmax_label(col("x"), "ab")
    )
    low_prob = 1 / (1 + math.e)
    assert_rows(
        result, [([low_prob, 1 - low_prob], "b"), ([0.5, 0.5], "a"), (None, None)]
    )


def test_time_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    timestamp_col = col("at")
    hour = timedelta(hours=1)
    result = create_small_df(
        spark, [[t] for t in timestamps], "at timestamp_ntz"
    ).select(times.time_bucket(timestamp_col, hour), times.month_start(timestamp_col))
    expected = [
        ((t - datetime(1970, 1, 1)) // hour, date(t.year, t.month, 1))
        for t in timestamps
    ]
    assert_rows(result, expected)
