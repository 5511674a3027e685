"""Topic classification jobs that use the two model weight tables in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, explode, lit, map_from_arrays

from chatlens.functions import logits
from chatlens.functions.moderation import category_scores
from chatlens.models.topic_models import HeadWeights, PromptWeights
from chatlens.operators import topics
from chatlens.queries.dataset import Dataset, Inputs
from chatlens.schema import CATEGORIES

_PREDICTION_COLUMNS = ("id", "actual_topic", "predicted_topic", "probability")


def topic_by_prompt(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict one of six topics per text by scoring a prompt per topic with a binary classifier."""
    dataset = Dataset(spark, inputs)
    model = PromptWeights(dataset.table("prompt_weights"))
    return topics.topic_by_prompt(dataset.table("topic_texts"), model).select(
        *_PREDICTION_COLUMNS
    )


def topic_by_head(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict one of ten topics per text with a multiclass classification head."""
    dataset = Dataset(spark, inputs)
    model = HeadWeights(dataset.table("head_weights"))
    return topics.topic_by_head(dataset.table("topic_texts"), model).select(
        *_PREDICTION_COLUMNS
    )


def topic_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Segment full English conversations by topic and report where the topic changes."""
    dataset = Dataset(spark, inputs)
    return topics.topic_segments(
        dataset.in_language(), HeadWeights(dataset.table("head_weights"))
    )


def topic_prompts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Generate six topic prompts per text for an external binary classifier."""
    prompts = logits.topic_prompts(col("text"), topics.PROMPT_TOPICS)
    exploded_prompts = explode(
        map_from_arrays(lit(list(topics.PROMPT_TOPICS)), prompts)
    )
    texts = Dataset(spark, inputs).table("topic_texts")
    return texts.select("id", exploded_prompts.alias("topic", "prompt"))


def softmax_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute probabilities over all ten topics for each text, without truncation."""
    dataset = Dataset(spark, inputs)
    model = HeadWeights(dataset.table("head_weights"), max_tokens=None)
    texts = dataset.table("topic_texts")
    scored = model.add_logits(texts, col("text"), len(topics.TOPICS), "logits")
    return scored.select(
        "id", logits.softmax_scores(col("logits")).alias("probabilities")
    )


def best_label(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the highest-scoring moderation category across each conversation's entries."""
    max_scores = array(
        *[array_max(category_scores(category)) for category in CATEGORIES]
    )
    corpus = Dataset(spark, inputs).corpus().withColumn("peaks", max_scores)
    return corpus.select(
        "conversation_id",
        logits.argmax_label(col("peaks"), CATEGORIES).alias("top_category"),
        array_max("peaks").alias("top_score"),
    )


def topic_evaluation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate both topic classifiers against the ground-truth labels, per topic."""
    dataset = Dataset(spark, inputs)
    is_valid = col("text").isNotNull() & col("actual_topic").isin(*topics.TOPICS)
    labelled = dataset.table("topic_texts").filter(is_valid)
    prompt_preds = topics.topic_by_prompt(
        labelled, PromptWeights(dataset.table("prompt_weights"))
    )
    prompt_preds = prompt_preds.withColumnRenamed("predicted_topic", "prompted_topic")
    preds = topics.topic_by_head(
        prompt_preds, HeadWeights(dataset.table("head_weights"))
    )
    return topics.topic_evaluation(
        preds, {"prompt": "prompted_topic", "head": "predicted_topic"}
    )


def topic_sentiment_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify English conversations and report toxicity and sentiment per topic."""
    ds = Dataset(spark, inputs)
    return topics.topic_sentiment_report(
        ds.scored(), HeadWeights(ds.table("head_weights"))
    )
