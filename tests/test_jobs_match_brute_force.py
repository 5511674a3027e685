"""Compare the iterative, sampled and approximate jobs with plain Python on the same tables."""

import math
from collections import Counter, defaultdict
from itertools import zip_longest
from statistics import fmean, variance

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatlens.learning.lexicon_expansion import expand_lexicon
from chatlens.operators.sampling import sampled_category_report
from chatlens.queries import corpus, moderation, sentiment, statistics
from chatlens.queries.dataset import Dataset
from chatlens.schema import CATEGORIES, CATEGORY_FIELDS
from tests import brute_force as brute
from tests.comparing import assert_rows


def test_source_schema_check(spark, any_data_dir):
    def count_non_nulls(value, path, counts):
        if isinstance(value, dict):
            for name, child in value.items():
                count_non_nulls(child, [*path, name], counts)
        elif isinstance(value, list):
            for element in value:
                count_non_nulls(element, path, counts)
        elif value is not None:
            counts[".".join(path)] += 1

    def leaf_paths(source):
        columns = pq.ParquetFile(f"{any_data_dir}/chats_{source}.parquet").schema
        return [column.path.replace(".list.element", "") for column in columns]

    status = dict.fromkeys(leaf_paths("b"), "kept") | {"conversation_hash": "renamed"}
    expected = []
    for source in "ab":
        counts = Counter()
        count_non_nulls(brute.table(any_data_dir, f"chats_{source}"), [], counts)
        expected += [
            (source, p, status.get(p, "dropped"), counts[p]) for p in leaf_paths(source)
        ]
    assert_rows(corpus.source_schema_check(spark, any_data_dir), expected)


def test_moderation_profile_clusters(spark, any_data_dir):
    entries = [
        e
        for row in brute.load_all_chats(any_data_dir)
        for e in row["openai_moderation"] or []
    ]
    scores = [
        e["category_scores"]
        for e in entries
        if e and e["flagged"] and e["category_scores"]
    ]
    vectors = [[score[field] for field in CATEGORY_FIELDS] for score in scores]
    points = np.array([point for point in vectors if None not in point])
    labels = points.argmax(axis=1)
    for _ in range(10):
        centres = {k: points[labels == k].mean(axis=0) for k in sorted(set(labels))}
        labels = np.array(
            [min(centres, key=lambda k: math.dist(p, centres[k])) for p in points]
        )
    expected = [
        (CATEGORIES[k], size, points[labels == k].mean(axis=0).tolist())
        for k, size in Counter(labels).items()
    ]
    assert_rows(moderation.moderation_profile_clusters(spark, any_data_dir), expected)


def propagated_valences(data_dir):
    lexicon = brute.load_lexicon(data_dir)
    seeds = {
        token: valence for token, (_, valence) in lexicon.items() if valence is not None
    }
    texts = [
        text
        for row in brute.load_english_chats(data_dir)
        for text in brute.message_contents(row)
    ]
    messages = [tokens for text in texts if (tokens := set(brute.tokenize(text)))]
    valences = dict(seeds)
    for _ in range(5):
        means_by_word = defaultdict(list)
        for message in messages:
            mean = fmean(valences.get(word, 0) for word in message)
            for word in message:
                means_by_word[word].append(mean)
        valences = {word: fmean(means) for word, means in means_by_word.items()} | seeds
    counts = {word: len(means) for word, means in means_by_word.items()}
    return [
        (w, n, valences[w]) for w, n in counts.items() if n >= 5 and w not in lexicon
    ]


def test_expand_lexicon(spark, data_dir):
    assert_rows(
        sentiment.expand_lexicon(spark, data_dir), propagated_valences(data_dir)
    )


def test_expand_lexicon_when_most_words_are_not_broadcast(spark, odd_data_dir):
    dataset = Dataset(spark, odd_data_dir)
    expanded_df = expand_lexicon(
        dataset.in_language(), dataset.table("lexicon"), common_words=4
    )
    assert_rows(expanded_df, propagated_valences(odd_data_dir))


def test_sentiment_regression_matches_ridge_solution(spark, any_data_dir):
    scored = brute.scored_chats(any_data_dir)
    x = np.array(
        [
            [1] + [c in brute.flagged_categories(row) for c in CATEGORIES]
            for row, _ in scored
        ]
    )
    targets = [score for _, score in scored] + [0] * len(CATEGORIES)
    solution = np.linalg.lstsq(np.vstack([x, np.eye(12)[1:]]), targets)[0]
    expected = list(
        zip(["intercept", *CATEGORIES], x.sum(axis=0).tolist(), solution.tolist())
    )
    assert_rows(statistics.sentiment_regression(spark, any_data_dir), expected)


def test_logistic_regression_converges_to_zero_gradient(spark, any_data_dir):
    labelled = [
        (r, s)
        for r, s in brute.scored_chats(any_data_dir)
        if brute.toxic(r) is not None
    ]
    x = np.array(
        [[1, score, math.log(len(brute.join_contents(row)))] for row, score in labelled]
    )
    y = np.array([brute.toxic(row) for row, _ in labelled])
    terms, counts, coefs = zip(
        *statistics.flag_logistic_regression(spark, any_data_dir).collect()
    )
    assert terms == ("intercept", "sentiment", "log_length")
    assert set(counts) == {len(labelled)}
    gradient = x.T @ (1 / (1 + np.exp(-x @ coefs)) - y) + np.array([0, 1, 1]) * coefs
    assert abs(gradient).max() < 1e-8


def test_bootstrap_interval_is_close_to_normal_approximation(spark, data_dir):
    scored = brute.scored_chats(data_dir)
    groups = [
        [s for row, s in scored if brute.toxic(row) is flag] for flag in (True, False)
    ]
    mean_diff = fmean(groups[0]) - fmean(groups[1])
    std_error = math.sqrt(sum(variance(group) / len(group) for group in groups))
    result = statistics.bootstrap_gap_interval(spark, data_dir).first()
    assert result[:3] == (len(groups[0]), len(groups[1]), pytest.approx(mean_diff))
    assert result.gap_low == pytest.approx(
        mean_diff - 1.96 * std_error, abs=0.3 * std_error
    )
    assert result.gap_high == pytest.approx(
        mean_diff + 1.96 * std_error, abs=0.3 * std_error
    )


def test_approximate_quantiles_are_within_rank_error(spark, any_data_dir):
    lexicon = brute.load_lexicon(any_data_dir)
    scores_by_flag = defaultdict(list)
    for row in brute.load_english_chats(any_data_dir):
        for content, flag in zip_longest(
            brute.message_contents(row), brute.entry_flags(row)
        ):
            if content:
                scores_by_flag[flag].append(brute.score(content, lexicon))
    rows = sentiment.approx_sentiment_quantiles(spark, any_data_dir).collect()
    assert len(rows) == 7 * len(scores_by_flag)
    for flag, pct, count, estimate in rows:
        group_scores = np.array(scores_by_flag[flag])
        assert count == len(group_scores) and estimate in group_scores
        assert (group_scores <= estimate).sum() >= (pct / 100 - 0.005) * count - 1
        assert (group_scores < estimate).sum() <= (pct / 100 + 0.005) * count + 1


def test_approximate_user_counts_are_within_tolerance(spark, any_data_dir):
    users = defaultdict(list)
    for row in brute.table(any_data_dir, "chats_a"):
        if row["user_hash"] is not None and row["started_at"]:
            for category in brute.flagged_categories(row):
                for month in (row["started_at"].date().replace(day=1), None):
                    users[category, month].append(row["user_hash"])
    rows = moderation.approx_distinct_users(spark, any_data_dir).collect()
    assert {row[:2]: row[2] for row in rows} == {
        key: len(hashes) for key, hashes in users.items()
    }
    for row in rows:
        assert row.approx_users == pytest.approx(
            len(set(users[row[:2]])), rel=0.05, abs=2
        )


def scores_by_category(data_dir):
    scored = brute.scored_chats(data_dir)
    return {
        c: [s for row, s in scored if c in brute.flagged_categories(row)]
        for c in CATEGORIES
    }


def test_sampled_report_is_exact_when_sample_covers_population(spark, any_data_dir):
    expected = [
        (category, len(scores), len(scores), fmean(scores) if scores else None)
        for category, scores in scores_by_category(any_data_dir).items()
    ]
    assert_rows(sentiment.sampled_category_report(spark, any_data_dir), expected)


def test_sampled_report_uses_exact_sample_size(spark, large_data_dir):
    dataset = Dataset(spark, large_data_dir)
    population_scores = scores_by_category(large_data_dir)
    report = sampled_category_report(
        dataset.in_language(), dataset.lexicon(), sample_size=50
    )
    for row in report.collect():
        scores = population_scores[row.category]
        assert (row.population, row.sample_size) == (len(scores), min(len(scores), 50))
        assert abs(row.est_sentiment - fmean(scores)) < 4 * math.sqrt(
            variance(scores) / 50
        )
