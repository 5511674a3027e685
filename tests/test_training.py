"""Tests for trained models, evaluated on held-out rows."""

import random
import shutil
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlens.functions.polarity import POLARITIES
from chatlens.learning.classifiers import VERDICT_CLASSIFIER
from chatlens.learning.themes import discover_topics
from chatlens.learning.topic_weights import train_head_weights
from chatlens.operators.topics import PROMPT_TOPICS, TOPICS
from chatlens.queries import training
from chatlens.schema import ENTRIES
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows
from tests.samples import HATE


def gain_over_majority_baseline(pairs):
    majority_count = Counter(actual for actual, _ in pairs).most_common(1)[0][1]
    return (
        sum(actual == predicted for actual, predicted in pairs) - majority_count
    ) / len(pairs)


def outputs_by_text(rows, data_dir, table_name, get_output):
    """Assert that identical texts have identical outputs and return a text-to-output mapping."""
    text_by_id = {row["id"]: row["text"] for row in brute.table(data_dir, table_name)}
    assert sorted(row.id for row in rows) == sorted(text_by_id)
    pairs = {(text_by_id[row.id], get_output(row)) for row in rows}
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_topic_head_beats_majority_baseline(spark, data_dir):
    rows = (
        training.train_topic_head(spark, data_dir).filter("held_out").dropna().collect()
    )
    assert (
        gain_over_majority_baseline([(r.actual_topic, r.predicted_topic) for r in rows])
        > 0.45
    )


def test_prompt_scorer_ranks_matching_prompts_higher(spark, data_dir):
    prompts_df = (
        training.train_prompt_scorer(spark, data_dir).filter("held_out").dropna()
    )
    assert (
        brute.area_under_curve(prompts_df.select("is_match", "probability").collect())
        > 0.85
    )


def test_polarity_model_beats_majority_baseline(spark, large_data_dir):
    held_out_df = (
        training.train_polarity_model(spark, large_data_dir).filter("held_out").dropna()
    )
    pairs = held_out_df.select("actual_polarity", "predicted_polarity").collect()
    assert gain_over_majority_baseline(pairs) > 0.25


def test_predicted_verdicts_have_high_auc_and_calibrated_mean(spark, large_data_dir):
    rows = training.predict_missing_verdicts(spark, large_data_dir).dropna().collect()
    train_rows, held_out_rows = (
        [row for row in rows if row.held_out == is_held_out]
        for is_held_out in (False, True)
    )
    assert (
        brute.area_under_curve(
            [(row.flagged, row.probability) for row in held_out_rows]
        )
        > 0.8
    )
    assert abs(fmean(row.probability - row.flagged for row in train_rows)) < 0.005
    assert abs(fmean(row.probability - row.flagged for row in held_out_rows)) < 0.015


@pytest.mark.parametrize(
    ("count", "words_per_topic"), [(200, 10), (6000, 10), (200, 6000)]
)
def test_recovers_disjoint_topics_across_corpus_sizes(spark, count, words_per_topic):
    rng = random.Random(0)
    topic_words = [
        [f"t{topic}w{word}" for word in range(words_per_topic)] for topic in range(10)
    ]
    texts = [
        " ".join(rng.sample(topic_words[n % 10], words_per_topic * 4 // 5))
        for n in range(count)
    ]
    rows = discover_topics(
        create_small_df(spark, enumerate(texts), "id long, text string")
    ).collect()
    assert (
        len({row.theme for row in rows})
        == len({(r.id % 10, r.theme) for r in rows})
        == 10
    )


def test_themes_align_with_ground_truth_labels(spark, large_data_dir):
    topic_by_id = {
        r["id"]: r["actual_topic"] for r in brute.table(large_data_dir, "topic_texts")
    }
    label_counts = defaultdict(Counter)
    for row in training.discover_topics(spark, large_data_dir).dropna().collect():
        label_counts[row.theme].update(filter(None, [topic_by_id[row.id]]))
    pairs = [
        (t, counts.most_common(1)[0][0])
        for counts in label_counts.values()
        for t in counts.elements()
    ]
    assert gain_over_majority_baseline(pairs) > 0.3


def relabelled(row):
    """Return the row with dummy labels if it is held out, otherwise unchanged."""
    if "id" in row:
        labels = {"actual_topic": "Politics", "actual_polarity": "neutral"}
        return row | labels if row["id"] % 5 == 0 else row
    return row | {ENTRIES: [HATE] * 7} if row["conversation_id"][-1] in "0123" else row


@pytest.mark.parametrize(
    ("job", "table", "prediction"),
    [
        (training.train_topic_head, "topic_texts", ["id", "probability"]),
        (training.train_prompt_scorer, "topic_texts", ["id", "probability"]),
        (training.train_polarity_model, "opinions", ["id", "predicted_polarity"]),
        (
            training.predict_missing_verdicts,
            "chats_b",
            ["conversation_id", "probability"],
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_data_dir, tmp_path, job, table, prediction
):
    table_path = shutil.copytree(odd_data_dir, tmp_path / "data") / f"{table}.parquet"
    rows = list(map(relabelled, brute.table(odd_data_dir, table)))
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(table_path)), table_path)
    expected = job(spark, odd_data_dir).select(prediction).collect()
    assert_rows(job(spark, f"{tmp_path}/data").select(prediction), expected)


def test_duplicate_texts_do_not_change_topic_weights(spark, odd_data_dir):
    texts_df = spark.read.parquet(f"{odd_data_dir}/topic_texts.parquet")
    with_duplicates_df = texts_df.union(texts_df.filter("actual_topic = 'Sports'"))
    assert_rows(
        train_head_weights(with_duplicates_df), train_head_weights(texts_df).collect()
    )


def test_topic_models_score_every_non_null_text(spark, odd_data_dir):
    rows = training.train_topic_head(spark, odd_data_dir).collect()
    predictions = outputs_by_text(
        rows, odd_data_dir, "topic_texts", lambda row: row[3:]
    )
    for text, (topic, p) in predictions.items():
        assert (
            (topic, p) == (None, None)
            if text is None
            else topic in TOPICS and 0 < p <= 1
        )
    prompts = training.train_prompt_scorer(spark, odd_data_dir).collect()
    assert len(prompts) == len(PROMPT_TOPICS) * sum(
        row.probability is not None for row in rows
    )
    assert all(0 <= prompt.probability <= 1 for prompt in prompts)


def test_polarity_is_null_only_for_null_or_empty_text(spark, odd_data_dir):
    rows = training.train_polarity_model(spark, odd_data_dir).collect()
    for text, label in outputs_by_text(
        rows, odd_data_dir, "opinions", lambda r: r[3]
    ).items():
        assert label in POLARITIES if text else label is None


def test_predicts_verdict_for_every_non_null_message(spark, odd_data_dir):
    rows = training.predict_missing_verdicts(spark, odd_data_dir).collect()
    texts = [
        text
        for row in brute.load_english_chats(odd_data_dir)
        for text in brute.message_contents(row)
    ]
    assert len(rows) == len(texts) - texts.count(None)
    assert all(0 < row.probability < 1 for row in rows)
    assert all(row.held_out == (row.conversation_id[-1] in "0123") for row in rows)


@pytest.mark.parametrize("clean_rows", [0, 20])
def test_unseen_class_has_nonzero_probability(spark, tmp_path, clean_rows):
    rows = [("fine", False)] * clean_rows + [("unjudged", None)]
    messages_df = create_small_df(spark, rows, "content string, flagged boolean")
    prepared_df = VERDICT_CLASSIFIER.prepare(messages_df, "content")
    VERDICT_CLASSIFIER.train(prepared_df, "flagged", f"{tmp_path}/model")
    for row in VERDICT_CLASSIFIER.predict(prepared_df, f"{tmp_path}/model").collect():
        assert 0 < row.probabilities[1] <= 0.5


def test_every_text_with_tokens_gets_theme_and_top_words(spark, odd_data_dir):
    rows = training.discover_topics(spark, odd_data_dir).collect()
    themes = outputs_by_text(rows, odd_data_dir, "topic_texts", lambda row: row.theme)
    assert all(
        (theme in range(10)) == bool(brute.tokenize(text))
        for text, theme in themes.items()
    )
    vocabulary = {word for text in themes for word in brute.tokenize(text)}
    descriptions = {
        (row.theme, *row.top_words) for row in rows if row.top_words is not None
    }
    assert len(descriptions) == len(set(themes.values()) - {None})
    assert all(
        1 <= len(top_words) == len(vocabulary & {*top_words}) <= 10
        for _, *top_words in descriptions
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "?"], ["one"], ["same words", "same words"]]
)
def test_topic_discovery_handles_empty_and_tiny_inputs(spark, texts):
    themes_df = discover_topics(
        create_small_df(spark, enumerate(texts), "id long, text string")
    )
    expected = [
        (i, 0 if brute.tokenize(text) else None) for i, text in enumerate(texts)
    ]
    assert_rows(themes_df.select("id", "theme"), expected)
