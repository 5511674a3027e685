"""Jobs that train and save a model, then run inference on all rows with the saved model.

Rows marked held_out are scored but excluded from training, so they can be used for unbiased
evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from chatlens.functions.logits import argmax_label
from chatlens.functions.polarity import POLARITIES
from chatlens.learning import themes
from chatlens.learning.classifiers import POLARITY_CLASSIFIER, VERDICT_CLASSIFIER
from chatlens.learning.topic_weights import train_head_weights, train_prompt_weights
from chatlens.models.topic_models import HeadWeights, PromptWeights
from chatlens.operators.selection import explode_messages_with_flags
from chatlens.operators.topics import prompt_probabilities, topic_by_head
from chatlens.queries.dataset import Dataset, Inputs
from chatlens.sources.tables import write_parquet


def train_topic_head(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train the ten-topic classifier on hand-labelled data and predict a topic for every text."""
    dataset = Dataset(spark, inputs)
    texts = _with_holdout_flag(dataset.table("topic_texts"))
    weights = train_head_weights(_training(texts))
    saved_weights = write_parquet(weights, dataset.output(output_dir, "head"))
    predictions = topic_by_head(texts, HeadWeights(saved_weights, max_tokens=None))
    return predictions.select(
        "id", "actual_topic", "held_out", "predicted_topic", "probability"
    )


def train_prompt_scorer(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train the binary classifier for topic prompts and score every prompt."""
    dataset = Dataset(spark, inputs)
    texts = _with_holdout_flag(dataset.table("topic_texts"))
    weights = train_prompt_weights(_training(texts))
    saved_weights = write_parquet(weights, dataset.output(output_dir, "prompt"))
    prompts = prompt_probabilities(texts, PromptWeights(saved_weights, max_tokens=None))
    is_match = (col("actual_topic") == col("topic")).alias("is_match")
    return prompts.select("id", "topic", is_match, "held_out", "probability")


def train_polarity_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train a polarity classifier on labelled opinions as an alternative to the fixed lexicon."""
    dataset = Dataset(spark, inputs)
    opinions = _with_holdout_flag(dataset.table("opinions")).replace("", None, "text")
    prepared = POLARITY_CLASSIFIER.prepare(opinions, "text")
    model_path = dataset.output(output_dir, "polarity")
    POLARITY_CLASSIFIER.train(_training(prepared), "actual_polarity", model_path)
    polarity = argmax_label(col("probabilities"), POLARITIES).alias(
        "predicted_polarity"
    )
    predictions = POLARITY_CLASSIFIER.predict(prepared, model_path)
    return predictions.select("id", "actual_polarity", "held_out", polarity)


def predict_missing_verdicts(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train a moderation flag classifier on message text to impute missing verdicts."""
    dataset = Dataset(spark, inputs)
    model_path = dataset.output(output_dir, "verdicts")
    # Split by id so that a conversation's messages and duplicates stay in the same split.
    is_held_out = right("conversation_id", lit(1)).isin(*"0123")
    messages = explode_messages_with_flags(dataset.in_language(), ["conversation_id"])
    prepared = VERDICT_CLASSIFIER.prepare(
        messages.withColumn("held_out", is_held_out), "content"
    )
    VERDICT_CLASSIFIER.train(_training(prepared), "flagged", model_path)
    predictions = VERDICT_CLASSIFIER.predict(prepared, model_path)
    flag_prob = col("probabilities")[VERDICT_CLASSIFIER.classes.index(True)].alias(
        "probability"
    )
    return predictions.select(
        "conversation_id", "message_index", "flagged", "held_out", flag_prob
    )


def discover_topics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit an unsupervised ten-topic model to check whether the predefined topics suit the texts."""
    return themes.discover_topics(Dataset(spark, inputs).table("topic_texts"))


def _with_holdout_flag(texts: DataFrame) -> DataFrame:
    return texts.withColumn("held_out", col("id") % 5 == 0)


def _training(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("held_out"))
