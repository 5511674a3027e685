"""Check physical plans for the optimisations that keep jobs efficient on a large corpus."""

import re

import pytest

from chatlens.queries.catalog import all_jobs

# Maximum number of leaf fields each job may read from a corpus, out of 30 in total.
LEAF_BUDGETS = {
    "approx_sentiment_quantiles": 3,
    "avg_sentiment_by_category": 13,
    "avg_sentiment_by_toxicity": 3,
    "category_comparison": 14,
    "category_cooccurrence": 11,
    "category_vs_clean_tests": 14,
    "character_count": 2,
    "cohens_d": 3,
    "conversation_grain_comparison": 3,
    "count_by_flag": 1,
    "daily_trend": 4,
    "distinct_text_comparison": 3,
    "first_flag_shift": 5,
    "flag_onset": 1,
    "flag_rates": 3,
    "joined_vs_message_scores": 2,
    "language_filter_audit": 4,
    "length_adjusted_gap": 3,
    "lexicon_coverage": 2,
    "lexicon_drivers": 3,
    "message_category_report": 14,
    "message_grain_comparison": 4,
    "most_negative_by_category": 14,
    "polarity_chi_square": 3,
    "rank_tests": 3,
    "repeated_id_audit": 3,
    "reply_behaviour": 5,
    "sentiment_by_position": 4,
    "sentiment_cube": 4,
    "sentiment_histogram": 3,
    "token_budget": 2,
    "topic_sentiment_report": 3,
    "verdict_consistency": 15,
    "verdict_revisions": 5,
    "welch_test": 4,
    "within_user_comparison": 4,
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        all_jobs()[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LEAF_BUDGETS)
def test_each_corpus_has_one_pruned_scan_and_is_scored_at_most_once(plan_of, name):
    plan = plan_of(name)
    scans = re.findall(r"chats_([ab])\.parquet.*ReadSchema: (.*)", plan)
    assert 0 < len(scans) == len(dict(scans))
    for _, schema in scans:
        assert len(re.findall(":(?!struct|array)", schema)) <= LEAF_BUDGETS[name]
    assert len(re.findall(r"ArrowEvalPython \[(sentiment|lexicon)", plan)) <= len(scans)
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_row_count_audit_scans_each_corpus_raw_and_conformed(plan_of):
    assert plan_of("row_count_audit").count("FileScan") == 4


def test_language_filter_is_pushed_down(plan_of):
    assert plan_of("welch_test").count("EqualTo(language,English)") == 2


@pytest.mark.parametrize(
    "name",
    [
        "text_sentiment",
        "first_flag_shift",
        "topic_by_head",
        "topic_by_prompt",
        "union_corpora",
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["preview_scores", "preview_conversation_scores"])
def test_previews_limit_before_scoring_and_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert plan.index("ArrowEvalPython") < plan.index("TakeOrderedAndProject")
    assert "Exchange" not in plan


def test_sampling_runs_before_scoring(plan_of):
    plan = plan_of("sampled_category_report")
    assert plan.rindex("ArrowEvalPython") < plan.index("row_number")


@pytest.mark.parametrize("name", ["most_negative_by_category", "review_sample"])
def test_top_n_jobs_apply_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))
