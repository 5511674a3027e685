"""Tests for topic inference with weight tables and neural networks, using synthetic texts."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from chatlens.models.neural import NeuralClassifier, onnx_classifier
from chatlens.models.topic_models import INTERCEPT, HeadWeights, PromptWeights
from chatlens.operators.topics import (
    conversation_topics,
    prompt_probabilities,
    topic_by_head,
    topic_by_prompt,
)
from chatlens.sources.small import create_small_df
from tests.comparing import assert_rows
from tests.samples import make_chat, deliveries
from tests.tiny_network import embedding_sum_network

TOPICS = ["Sports", "Health"]
PROMPT_SCHEMA = "token string, cue string, weight_0 double, weight_1 double"


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def create_texts_df(spark, rows):
    return create_small_df(spark, [row[:1] for row in rows], "text string").coalesce(1)


@pytest.fixture
def head_table(spark):
    rows = [("goal", [1.0, 0.0]), ("clinic", [0.0, 2.0])]
    return create_small_df(spark, rows, "token string, weights array<double>")


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_head_truncates_text_to_max_tokens(spark, head_table, max_broadcast_rows):
    expected = [
        (" GOAL,goal é clinic", "Sports", 0.5),
        ("a b Clinic goal", "Health", sigmoid(2)),
        ("a b c clinic", "Sports", 0.5),
        ("", "Sports", 0.5),
        (None, None, None),
    ]
    model = HeadWeights(head_table, 3, max_broadcast_rows)
    assert_rows(
        topic_by_head(create_texts_df(spark, expected), model, TOPICS), expected
    )


def test_head_without_max_tokens_does_not_truncate(spark, head_table):
    expected = [("a " * 600 + "clinic " * 600, "Health", 1.0)]
    model = HeadWeights(head_table, max_tokens=None)
    assert_rows(
        topic_by_head(create_texts_df(spark, expected), model, TOPICS), expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_prompt_model_keeps_suffix_on_truncation_and_ranks_by_margin(
    spark, max_broadcast_rows
):
    rows = [
        ("goal", "sports", 0.0, 3.0),
        ("health", "health", -0.5, 0.0),
        (INTERCEPT, "health", 0.0, 0.25),
        ("sure", "sports", 0.0, 100.0),
        ("sure", "health", 0.0, 200.0),
    ]
    model = PromptWeights(
        create_small_df(spark, rows, PROMPT_SCHEMA), 7, max_broadcast_rows
    )
    expected = [
        ("a goal goal", "Sports", sigmoid(3)),
        ("a b goal", "Health", sigmoid(0.75)),
        ("sure", "Health", 1.0),
        (None, None, None),
    ]
    assert_rows(
        topic_by_prompt(create_texts_df(spark, expected), model, TOPICS), expected
    )


def test_rejects_weights_with_wrong_logit_count(spark, head_table):
    with pytest.raises(ValueError, match="10 logits per text, not 2"):
        topic_by_head(create_texts_df(spark, []), HeadWeights(head_table))
    with pytest.raises(ValueError, match="2 logits per prompt"):
        PromptWeights(create_small_df(spark, [], f"{PROMPT_SCHEMA}, weight_2 double"))


def counting_classifier(*target_tokens):
    """Build a classifier whose logits are the counts of each target token in a six-token window."""

    def load_model():
        tokens = ["[UNK]", "[CLS]", "[SEP]", "goal", "##s", "Sports", "Health"]
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
        tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
        tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))

        def forward(input_ids, attention_mask):
            if input_ids.shape[1] > 6 or (input_ids[:, 0] != 1).any():
                raise ValueError("a window is too long or lacks its opening token")
            return np.stack(
                [
                    ((input_ids == vocabulary[t]) * attention_mask).sum(axis=1)
                    for t in target_tokens
                ],
                axis=1,
            )

        return tokenizer, forward

    return NeuralClassifier(load_model, max_tokens=6, batch_size=2)


def test_neural_classifier_splits_long_text_into_windows(spark):
    expected = [
        ("x x x x goals goal", [(6 * 0 + 5 * 2) / 11, (6 * 4 + 5 * 0) / 11]),
        ("goals", [1, 0]),
        ("", [0, 0]),
        (None, None),
    ] * 100
    model = counting_classifier("goal", "[UNK]")
    assert_rows(
        model.add_logits(create_texts_df(spark, expected), col("text"), 2, "logits"),
        expected,
    )


def test_every_window_ends_with_prompt_suffix(spark):
    texts_df = create_texts_df(spark, [["x " * 20]])
    model = counting_classifier("Sports", "Health")
    result_df = prompt_probabilities(texts_df, model, TOPICS, ending=" {topic}").drop(
        "text"
    )
    assert_rows(result_df, [("Sports", sigmoid(-1)), ("Health", sigmoid(1))])


def test_onnx_classifier_labels_full_conversations(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordPiece({"?": 0, "goal": 1, "vote": 2, "##s": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    embedding = np.array([[9, 0], [1, 0], [0, 2], [0, 0]], np.float32)
    (tmp_path / "model.onnx").write_bytes(embedding_sum_network(embedding))

    rows = [
        make_chat("a", ["goals", None, "goal"]),
        make_chat("b", ["vote"]),
        make_chat("c", [""]),
    ]
    model = onnx_classifier(spark, str(tmp_path))
    single_partition_df = deliveries(spark, rows).coalesce(1)
    labelled_df = conversation_topics(
        single_partition_df, model, ["Sports", "Politics"]
    )
    expected = [
        ("a", "Sports", sigmoid(2)),
        ("b", "Politics", sigmoid(2)),
        ("c", None, None),
    ]
    assert_rows(labelled_df, expected)


def test_neural_classifier_with_wrong_logit_count_fails_job(spark):
    texts_df = create_texts_df(spark, [["goal"]])
    model = counting_classifier("goal")
    with pytest.raises(Exception, match="2 logits per text, not 1"):
        topic_by_head(texts_df, model, TOPICS).collect()
    with pytest.raises(Exception, match="2 logits per prompt, not 1"):
        topic_by_prompt(texts_df, model, TOPICS, ending=" {topic}").collect()
