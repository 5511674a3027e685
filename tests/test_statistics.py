"""Check the statistical tests against known values and on insufficient data."""

import math

import pytest
from pyspark.sql.functions import col, lit, sin, when

from chatlens.functions.lists import lookup
from chatlens.functions.statistics import correlation, two_tailed_p, wilson_interval
from chatlens.operators import comparisons, distributions, regression
from chatlens.operators.reports import category_report
from chatlens.operators.sentiment import conversation_sentiment
from chatlens.schema import CATEGORIES, SCORE
from chatlens.sources.small import create_small_df
from tests.comparing import assert_rows
from tests.samples import CLEAN, HATE, make_chat, deliveries, entry


@pytest.fixture
def scored(spark):
    violence = entry(True, "violence")
    cases = {
        "a": (0.5, [CLEAN, CLEAN]),
        "b": (-0.5, [HATE, CLEAN]),
        "c": (-1.0, [violence, violence]),
        "d": (0.25, []),
        "e": (1.0, None),
        "f": (None, [HATE]),
        "g": (0.75, [CLEAN, None]),
    }
    df = deliveries(
        spark, [make_chat(key, entries=entries) for key, (_, entries) in cases.items()]
    )
    score = lookup(
        {key: value for key, (value, _) in cases.items()}, col("conversation_id")
    )
    return df.withColumn(SCORE, score.cast("float"))


def test_p_values_match_closed_forms_including_extreme_tails(spark):
    cases = [
        (t, 1.0, 2 * math.atan2(1, abs(t)) / math.pi)
        for t in (0.0, 1e-9, -1.0, 40.0, 1e9)
    ]
    cases += [(t, 2.0, 1 - abs(t) / math.sqrt(2 + t * t)) for t in (0.1, -2.0, 9.0)]
    cases += [(t, 1e18, math.erfc(t / math.sqrt(2))) for t in (0.5, 1.96, 12.0, 37.0)]
    cases += [(37.5, 1e18, 0.0)]
    df = create_small_df(spark, cases, "t double, dof double, expected double")
    for row in df.withColumn("p", two_tailed_p(col("t"), col("dof"))).collect():
        assert row.p == pytest.approx(row.expected, rel=1e-11, abs=0), row


def test_statistics_from_millions_of_observations(spark):
    # Counts and moments recorded from a full-size study, whose t and dof are known.
    moments = {
        "n_toxic": 312338,
        "n_non_toxic": 2111932,
        "mean_toxic": 0.16798251813563223,
        "mean_non_toxic": 0.2422724576509059,
        "variance_toxic": 0.41499796584208665,
        "variance_non_toxic": 0.3216997731157445,
    }
    df = spark.range(1).withColumns(
        {name: lit(value) for name, value in moments.items()}
    )
    result = comparisons.with_test_statistics(df).first()
    assert result[-5:] == pytest.approx(
        (-61.04519, 387_304.118, 0, 0.577685, -0.128599), rel=1e-5
    )


def test_category_report_preserves_order_and_includes_empty_categories(scored):
    means = dict.fromkeys(CATEGORIES) | {"hate": -0.5, "violence": -1.0}
    means |= {"All Conversations": 1 / 6, "Toxic Conversations": -0.75}
    means |= {"Non-Toxic Conversations": 0.375}
    assert category_report(scored).collect() == [
        (mean, label) for label, mean in means.items()
    ]


@pytest.mark.parametrize(
    ("grain", "counts", "statistics"),
    [
        (
            "entry",
            (4, 4, 1, 3, 4),
            (-3.542861, 4.649828, 0.018643, 0.466592, -2.455749),
        ),
        (
            "conversation",
            (3, 2, 2, 2, 2),
            (-4.024922, 1.470588, 0.091710, 0.279508, -4.024922),
        ),
    ],
)
def test_comparison_at_both_grains(scored, grain, counts, statistics):
    result = comparisons.toxicity_comparison(scored, grain).first()
    assert result[:5] == counts
    assert result[-5:] == pytest.approx(statistics, abs=1e-6)


def test_swapping_groups_negates_t_value_and_cohens_d(spark):
    df = spark.range(50).select(
        sin("id").alias(SCORE), (col("id") < 17).alias("flagged")
    )
    base = comparisons.compare_groups(df).first()
    swapped = comparisons.compare_groups(
        df.withColumn("flagged", ~col("flagged"))
    ).first()
    expected = (-base.t_value, base.dof, base.p_value, base.pooled_std, -base.cohen_d)
    assert swapped[-5:] == pytest.approx(expected)


def test_constant_values_give_null_statistics_across_partitions(spark):
    flagged = col("id") % 2 == 0
    df = spark.range(0, 98 * 7, 1, 7).select(
        "id", when(flagged, 0.1).otherwise(1.0).alias(SCORE), flagged.alias("flagged")
    )
    assert comparisons.compare_groups(df).first()[4:] == (0.0, 0.0, *[None] * 5)
    correlations_df = df.groupBy("flagged").agg(correlation(col(SCORE), col("id")))
    assert_rows(correlations_df, [(True, None), (False, None)])


def test_single_observation_groups_give_null_statistics(scored):
    result = comparisons.category_comparison(scored, ["hate", "sexual"])
    assert_rows(
        result, [("hate", 1, 1, -0.5, -0.5, *[None] * 7), ("sexual", 0, 0, *[None] * 9)]
    )


def test_wilson_interval_bounds_are_exact_at_zero_and_one(spark):
    df = create_small_df(spark, [(0, 7), (7, 7), (0, 0)], "hits long, trials long")
    no_hits, all_hits, no_trials = df.select(
        *wilson_interval(df.hits, df.trials)
    ).collect()
    assert no_hits == (0.0, pytest.approx(1.96**2 / (7 + 1.96**2)))
    assert all_hits == (pytest.approx(1 - no_hits[1]), 1.0)
    assert no_trials == (None, None)


@pytest.mark.parametrize("clean_rows", [0, 3])
def test_empty_group_gives_counts_and_null_statistics(spark, lexicon, clean_rows):
    scored = conversation_sentiment(
        deliveries(spark, [make_chat()] * clean_rows), lexicon
    )
    assert_rows(distributions.rank_tests(scored), [(0, clean_rows, *[None] * 4)])
    assert_rows(
        distributions.bootstrap_gap_interval(scored), [(0, clean_rows, *[None] * 3)]
    )
    clustered_df = comparisons.user_clustered_comparison(scored)
    assert_rows(clustered_df, [(0, clean_rows, min(clean_rows, 1), None, None)])
    assert_rows(
        regression.flag_logistic_regression(scored).drop("term"),
        [(clean_rows, None)] * 3,
    )
    slopes_df = regression.sentiment_regression(scored).filter("term <> 'intercept'")
    assert slopes_df.collect() == [(category, 0, 0.0) for category in CATEGORIES]


def test_all_tied_scores_give_null_z_value(spark, lexicon):
    scored = conversation_sentiment(
        deliveries(spark, [make_chat(), make_chat(entries=[HATE])] * 2), lexicon
    )
    assert_rows(distributions.rank_tests(scored), [(2, 2, 2.0, 0.5, None, 0.0)])
