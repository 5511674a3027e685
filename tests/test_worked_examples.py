"""Test reports on small synthetic conversations against hand-calculated expected values."""

import math
from datetime import timedelta

from chatlens.models.topic_models import HeadWeights
from chatlens.operators import (
    comparisons,
    distributions,
    dynamics,
    regression,
    reports,
    topics,
    verdicts,
    vocabulary,
    volume,
)
from chatlens.operators.language_audit import language_filter_audit
from chatlens.schema import DELIVERY_SCHEMA
from chatlens.sources.small import create_small_df
from tests.comparing import assert_rows
from tests.samples import CLEAN, HATE, START, make_chat, deliveries, entry

SCORE_COLUMN_TYPES = {
    "full_conversation_text": "string",
    "sentiment_score": "float",
    "message_scores": "array<float>",
}


def scored(spark, rows):
    """Build a deliveries DataFrame with test-supplied scores, without running a scorer."""
    schema = ", ".join(
        [DELIVERY_SCHEMA.toDDL(), *map(" ".join, SCORE_COLUMN_TYPES.items())]
    )
    column_names = [*DELIVERY_SCHEMA.names, *SCORE_COLUMN_TYPES]
    return create_small_df(
        spark, [[row.get(name) for name in column_names] for row in rows], schema
    )


def make_scored_chats(moderation_entry, *scores, **columns):
    return [
        make_chat(entries=[moderation_entry], sentiment_score=score, **columns)
        for score in scores
    ]


def make_hate_entry(score, flagged=False):
    base_entry = HATE if flagged else CLEAN
    return base_entry | {"category_scores": {"hate": score}}


def test_flag_onset_counts_only_at_risk_conversations(spark):
    entry_lists = [
        [HATE, HATE],
        [CLEAN],
        [CLEAN, None, HATE, HATE],
        [CLEAN] * 3,
        [],
        None,
    ]
    survival_df = verdicts.flag_onset(
        deliveries(spark, [make_chat(entries=entries) for entries in entry_lists])
    )
    assert_rows(survival_df, [(0, 4, 1, 0.75), (1, 2, 0, 0.75), (2, 2, 1, 0.375)])


def test_threshold_sweep_includes_scores_equal_to_threshold(spark):
    entries = [
        make_hate_entry(0.35, True),
        make_hate_entry(math.nextafter(0.35, 0), True),
    ]
    entries += [make_hate_entry(0.55), make_hate_entry(None, True)]
    sweep_df = verdicts.threshold_sweep(deliveries(spark, [make_chat(entries=entries)]))
    assert_rows(
        sweep_df.filter("category = 'hate' AND threshold_pct IN (30, 35, 55, 60)").drop(
            "category"
        ),
        [
            (30, 3, 2, 2 / 3, 1),
            (35, 2, 1, 0.5, 0.5),
            (55, 1, 0, 0, 0),
            (60, 0, 0, None, 0),
        ],
    )


def test_second_opinion_auc_counts_ties_as_half(spark):
    opinions = [{"toxicity": value} for value in (0.9, 0.5, 0.5, 0.1, 0.1, None)]
    row = make_chat(
        entries=[HATE, HATE, CLEAN, CLEAN, CLEAN, HATE], second_opinion=opinions
    )
    # Cohen's kappa: observed agreement is 4 / 5 and chance agreement is (2 * 3 + 3 * 2) / 25.
    kappa = (0.8 - 0.48) / (1 - 0.48)
    agreement_df = verdicts.second_opinion_agreement(deliveries(spark, [row]))
    assert_rows(agreement_df, [("English", 2, 0, 1, 2, kappa, 5.5 / 6)])


def test_category_cooccurrence_is_counted_across_entries(spark):
    violence_entry = entry(True, "violence")
    entry_lists = [
        [HATE, violence_entry],
        [HATE, HATE],
        [violence_entry],
        [violence_entry],
        None,
    ]
    pairs_df = verdicts.category_cooccurrence(
        deliveries(spark, [make_chat(entries=entries) for entries in entry_lists])
    )
    assert_rows(
        pairs_df.filter("count_both > 0"), [("hate", "violence", 2, 3, 1, 1 / 4, 5 / 6)]
    )


def test_verdict_revisions_require_distinct_timestamps(spark):
    next_day = START + timedelta(days=1)
    rows = [
        make_chat("cleared", entries=[HATE]),
        make_chat("cleared"),
        make_chat("cleared", received_at=next_day),
    ]
    rows += [
        make_chat("judged", entries=None),
        make_chat("judged", entries=[HATE], received_at=next_day),
    ]
    rows += [
        make_chat("once"),
        make_chat("once"),
        make_chat("once", user_hash="other", received_at=next_day),
    ]
    revisions_df = verdicts.verdict_revisions(deliveries(spark, rows))
    assert_rows(revisions_df, [(True, False, 1), (None, True, 1)])


def test_tied_p_values_get_the_same_holm_correction(spark):
    rows = make_scored_chats(CLEAN, 0.5, 0.75) + make_scored_chats(
        entry(True, "hate", "sexual"), -0.75, -0.5
    )
    rows += make_scored_chats(entry(True, "violence"), 0, 0.25)

    def p_value(mean_diff):
        """Return the t-test p-value when each group has two scores 0.25 apart (2 degrees of freedom)."""
        t = mean_diff / math.sqrt(1 / 32)
        return 1 - t / math.sqrt(2 + t * t)

    categories = ["hate", "sexual", "violence", "harassment"]
    assert_rows(
        comparisons.category_vs_clean_tests(scored(spark, rows), categories),
        [
            (category, 2, 2, -1.25, p_value(1.25), 3 * p_value(1.25))
            for category in categories[:2]
        ]
        + [("violence", 2, 2, -0.5, p_value(0.5), p_value(0.5))]
        + [("harassment", 0, 2, None, None, None)],
    )


def test_tied_scores_share_their_mean_rank(spark):
    entries = [make_hate_entry(score) for score in (0.0, 0.0, 0.5, 1.0)]
    row = make_chat(contents="abcd", entries=entries, message_scores=[0.5, 0, 0, -1])
    # After centering, the ranks (1.5, 1.5, 3, 4) and (4, 2.5, 2.5, 1) each have a sum of squares
    # of 4.5, and their cross products sum to -3.75.
    expected = ("hate", 4, -0.8125 / math.sqrt(0.6875 * 1.1875), -3.75 / 4.5)
    correlations_df = regression.score_sentiment_correlation(scored(spark, [row]))
    assert_rows(correlations_df.filter("pair_count > 0"), [expected])


def test_neutral_polarity_excludes_boundary_scores(spark):
    rows = make_scored_chats(HATE, -0.05, -0.05, 0.0499) + make_scored_chats(
        CLEAN, 0.05, 0.05, -0.0499, None
    )
    contingency_df = (
        distributions.polarity_chi_square(scored(spark, rows))
        .filter("flagged")
        .drop("flagged")
    )
    counts = {"negative": 2, "neutral": 1, "positive": 0}
    assert_rows(
        contingency_df,
        [(polarity, n, 1, 4, math.sqrt(4 / 6)) for polarity, n in counts.items()],
    )


def test_length_buckets_are_weighted_by_toxic_row_count(spark):
    def make_bucket_rows(length, toxic_scores, clean_scores):
        columns = {"full_conversation_text": "x" * length}
        return make_scored_chats(HATE, *toxic_scores, **columns) + make_scored_chats(
            CLEAN, *clean_scores, **columns
        )

    rows = (
        make_bucket_rows(4, [0, 0], [])
        + make_bucket_rows(7, [0], [0.5])
        + make_bucket_rows(8, [0.5], [0.25])
        + make_bucket_rows(16, [1], [])
    )
    expected = [(4, 3, 1, -0.5), (8, 1, 1, 0.25), (16, 1, 0, None)]
    gaps_df = comparisons.length_adjusted_gap(scored(spark, rows))
    assert_rows(gaps_df, [(*row, (3 * -0.5 + 0.25) / 4) for row in expected])


def test_each_user_with_toxic_and_clean_chats_counts_as_one_pair(spark):
    rows = make_scored_chats(HATE, -0.5, 0, user_hash="a") + make_scored_chats(
        CLEAN, 0.5, user_hash="a"
    )
    rows += make_scored_chats(HATE, 0, user_hash="b") + make_scored_chats(
        CLEAN, 0.25, user_hash="b"
    )
    rows += make_scored_chats(HATE, 1, user_hash="one kind")
    comparison_df = comparisons.within_user_comparison(scored(spark, rows))
    assert_rows(comparison_df, [(2, -0.5, -2, 1 - 2 * math.atan(2) / math.pi)])


def test_texts_are_deduplicated_per_verdict(spark):
    rows = make_scored_chats(HATE, -1, -1, -1, full_conversation_text="copied")
    rows += make_scored_chats(CLEAN, -1, full_conversation_text="copied")
    rows += make_scored_chats(HATE, 0, full_conversation_text="other")
    comparison_df = comparisons.distinct_text_comparison(scored(spark, rows))
    assert_rows(
        comparison_df.select("n_toxic", "n_non_toxic", "mean_toxic"), [(2, 1, -0.5)]
    )


def test_sentiment_cube_distinguishes_nulls_from_subtotals(spark):
    rows = make_scored_chats(CLEAN, 0, 0, 0.75, model="m") + make_scored_chats(
        CLEAN, 0.25, None
    )
    assert_rows(
        distributions.sentiment_cube(scored(spark, rows), ["model"]),
        [
            (0, "m", 3, 0.25, 0, math.sqrt(0.375 / 2)),
            (0, None, 2, 0.25, 0.25, None),
            (1, None, 5, 0.25, 0.125, math.sqrt(0.375 / 3)),
        ],
    )


def test_daily_trend_rolling_window_spans_seven_calendar_days(spark):
    day_1, day_7, day_8 = (START + timedelta(days=days) for days in (0, 6, 7))
    rows = make_scored_chats(HATE, -1, None, started_at=day_1) + make_scored_chats(
        CLEAN, 0.5, started_at=day_7
    )
    rows += make_scored_chats(CLEAN, 1, started_at=day_8) + make_scored_chats(
        HATE, 1, started_at=None
    )
    assert_rows(
        reports.daily_trend(scored(spark, rows)),
        [
            (day_1.date(), 2, 1, -1, 1, -1),
            (day_7.date(), 1, 0, 0.5, 2 / 3, -0.25),
            (day_8.date(), 1, 0, 1, 0, 0.75),
        ],
    )


def test_replies_are_paired_with_preceding_prompt(spark):
    entries = [HATE, HATE, HATE, CLEAN, CLEAN, None, CLEAN]
    row = make_chat(
        contents="abcdefg", entries=entries, message_scores=[-1, 0.5, 0, 0, 1, 1, 1]
    )
    replies_df = dynamics.reply_behaviour(scored(spark, [row]))
    assert_rows(replies_df, [(None, True, 2, 0.5, -0.5, 0.25, -1)])


def test_sentiment_shift_is_measured_around_first_flagged_message(spark):
    entries = [CLEAN, None, CLEAN, HATE, HATE, CLEAN]
    rows = [
        make_chat(
            "long", "abcdef", entries, message_scores=[1, None, 0.5, -1, -0.5, 0]
        ),
        make_chat(),
    ]
    rows.append(make_chat("short", entries=[HATE], message_scores=[0.25]))
    expected = [
        ("long", 3, "assistant", 0.75, -1, -0.25),
        ("short", 0, "user", None, 0.25, None),
    ]
    assert_rows(dynamics.first_flag_shift(scored(spark, rows)), expected)


def test_text_at_token_limit_is_not_truncated(spark):
    rows = [make_chat(contents=["x" * length]) for length in [4] * 18 + [2048, 2050]]
    budget_df = volume.token_budget(deliveries(spark, rows))
    assert_rows(budget_df, [("English", 20, 18 + 512 + 512.5, 512, 1, 0.5)])


def test_words_are_counted_once_per_moderated_message(spark):
    texts = ["Ugh ugh!", "ugh well", "well", "well", "rare", "ugh"]
    row = make_chat(contents=texts, entries=[HATE, HATE, CLEAN, CLEAN, CLEAN, None])
    assert_rows(
        vocabulary.flagged_words(deliveries(spark, [row]), min_messages=2),
        [
            ("ugh", 2, 0, (2.5 / 0.5) / (0.5 / 3.5)),
            ("well", 1, 2, (1.5 / 1.5) / (2.5 / 1.5)),
        ],
    )


def test_topic_precision_and_recall(spark):
    rows = [("A", "A"), ("A", "B"), ("A", "B"), ("B", "B"), ("C", "B")]
    predictions_df = create_small_df(spark, rows, "actual_topic string, guess string")
    assert_rows(
        topics.topic_evaluation(predictions_df, {"m": "guess"}, "ABCD").drop("method"),
        [
            ("A", 3, 1, 1, 1, 1 / 3, 0.5),
            ("B", 1, 4, 1, 0.25, 1, 0.4),
            ("C", 1, 0, 0, None, 0, 0),
            ("D", 0, 0, 0, None, None, None),
        ],
    )


def test_stored_logits_are_labelled_unless_malformed(spark):
    rows = [
        [[0.0, math.log(3)]],
        [[1.0, 1.0]],
        [[1.0]],
        [[1.0, None]],
        [[1.0, math.nan]],
        [None],
    ]
    labelled_df = topics.label_logits(
        create_small_df(spark, rows, "logits array<double>"), "AB"
    )
    expected = [([0.25, 0.75], "B"), ([0.5, 0.5], "A")] + [(None, None)] * 4
    assert_rows(labelled_df.select("probabilities", "predicted_topic"), expected)


def test_verdict_consistency_assigns_first_matching_finding(spark):
    incomplete_entry = entry(True) | {"categories": {"hate": False}}
    entries = [
        None,
        entry(False, "hate"),
        HATE,
        incomplete_entry,
        entry(True),
        CLEAN,
        CLEAN,
        CLEAN,
    ]
    findings = [
        "no_flag",
        "unflagged_category",
        "explained_flag",
        "incomplete",
        "unexplained_flag",
    ]
    expected = [(None, finding, 1, 1 / 8) for finding in findings] + [
        (None, "clean", 3, 3 / 8)
    ]
    assert_rows(
        verdicts.verdict_consistency(deliveries(spark, [make_chat(entries=entries)])),
        expected,
    )


def test_topic_segments_merges_adjacent_windows_with_same_topic(spark):
    weights = [("a", [math.log(3), 0.0]), ("b", [0.0, math.log(3)])]
    model = HeadWeights(
        create_small_df(spark, weights, "token string, weights array<double>")
    )
    rows = [make_chat("twice", ["A a, a x", None, "b b a"])] * 2 + [
        make_chat("wordless", ["?"])
    ]
    segments_df = topics.topic_segments(deliveries(spark, rows), model, "AB", window=2)
    expected = [(0, 4, "A", (0.9 + 0.75) / 2), (4, 2, "B", 0.9), (6, 1, "A", 0.75)]
    assert_rows(segments_df, [("twice", *segment) for segment in expected] * 2)


def test_language_audit_counts_duplicate_rows_separately(spark, lexicon):
    messages = [
        ("", "user", "English"),
        ("x", "user", "English"),
        ("y", "user", "English"),
    ]
    rows = [("French", [*messages, ("z", "user", None)], [(True,), (True,)])] * 2
    rows.append(("English", [messages[1], ("x", "user", "French")], None))
    schema = "language string, conversation array<struct<content string, role string, "
    schema += "language string>>, openai_moderation array<struct<flagged boolean>>"
    assert_rows(
        language_filter_audit(create_small_df(spark, rows, schema), lexicon),
        [
            ("French", "English", "missed", 4, 2, 2, 0, 0.8),
            ("French", None, "unlabelled", 2, 2, 0, 0, 1),
            ("English", "English", "kept", 1, 1, 0, 0, 0.2),
            ("English", "French", "stray", 1, 1, 0, 0, 1),
        ],
    )
