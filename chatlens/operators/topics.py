"""Topic classification and reporting with a caller-supplied model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    format_string,
    get,
    inline,
    lit,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from chatlens.functions.conversations import conversation_text
from chatlens.functions.logits import (
    PROMPT_SUFFIX,
    argmax_label,
    sigmoid,
    softmax_scores,
    valid_logits_or_null,
)
from chatlens.functions.moderation import is_toxic
from chatlens.functions.statistics import TOXICITY_GROUPS, value_if_in_group
from chatlens.functions.text import words
from chatlens.models.topic_models import MODEL_INPUT_TOKENS, HeadModel, PromptModel
from chatlens.operators.reshape import pad_missing_groups
from chatlens.operators.sentiment import FULL_TEXT
from chatlens.operators.skew import with_derived_columns
from chatlens.schema import SCORE
from chatlens.sources.scratch import ROW_ID

# Topic labels in model output order. Ties resolve to the earlier label.
TOPICS = (
    "Politics",
    "Technology",
    "Sports",
    "Education",
    "Health",
    "Environment",
    "Finance",
    "Entertainment",
    "Science",
    "Travel",
)
PROMPT_TOPICS = TOPICS[:6]


def topic_by_head(
    df: DataFrame,
    model: HeadModel,
    topics: Sequence[str] = TOPICS,
    text_col: str = "text",
) -> DataFrame:
    """Add predicted_topic, the topic with the largest logit, and its softmax probability.

    Both are null for null text. The job fails unless the model returns one logit per topic.
    """
    logits = _require_width(col("_logits"), len(topics), "text")
    return (
        model.add_logits(df, col(text_col), len(topics), "_logits")
        .withColumn("predicted_topic", argmax_label(logits, topics))
        .withColumn("probability", array_max(softmax_scores(logits)))
        .drop("_logits")
    )


def conversation_topics(
    corpus: DataFrame, model: HeadModel, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return conversation_id, predicted_topic and probability for each conversation's full text."""
    texts = corpus.select("conversation_id", conversation_text().alias("text"))
    return topic_by_head(texts.replace("", None, "text"), model, topics).drop("text")


def topic_segments(
    corpus: DataFrame,
    model: HeadModel,
    topics: Sequence[str] = TOPICS,
    window: int = MODEL_INPUT_TOKENS,
) -> DataFrame:
    """Split conversations of any length into one row per contiguous single-topic segment.

    The full text is classified in chunks of `window` words. Each segment has first_token,
    token_count, predicted_topic and the mean probability of its chunks.
    """

    def build_segments(texts: DataFrame) -> DataFrame:
        first_token = col("first_token")
        offsets = sequence(lit(0), size("words"), lit(window))
        chunk = F.slice("words", first_token + 1, window)
        chunks = (
            texts.select(ROW_ID, words(col("value")).alias("words"))
            .withColumn("first_token", explode(offsets))
            .withColumns({"size": size(chunk), "text": array_join(chunk, " ")})
            .filter(col("size") > 0)
        )
        # Gaps and islands: first_token - rank * window is constant for adjacent same-topic chunks.
        rank = row_number().over(
            Window.partitionBy(ROW_ID, "predicted_topic").orderBy(first_token)
        )
        segment = struct(
            F.min(first_token).cast("long").alias("first_token"),
            F.sum("size").alias("token_count"),
            "predicted_topic",
            avg("probability").alias("probability"),
        )
        return (
            topic_by_head(chunks, model, topics)
            .withColumn("run", first_token - rank * window)
            .groupBy(ROW_ID, "predicted_topic", "run")
            .agg(segment.alias("segment"))
            .groupBy(ROW_ID)
            .agg(collect_list("segment").alias("_segments"))
        )

    segmented = with_derived_columns(corpus, conversation_text(), build_segments)
    return segmented.select("conversation_id", inline("_segments"))


def topic_by_prompt(
    df: DataFrame,
    model: PromptModel,
    topics: Sequence[str] = PROMPT_TOPICS,
    text_col: str = "text",
    ending: str = PROMPT_SUFFIX,
) -> DataFrame:
    """Add predicted_topic, the topic with the highest-scoring prompt, and its probability.

    Both are null for null text. The job fails unless the model returns two logits per prompt.
    """
    # Rank prompts by logit margin, because high-confidence probabilities all saturate at 1.
    margins = col("_margins")
    return (
        _with_margins(df, model, topics, text_col, ending)
        .withColumn("predicted_topic", argmax_label(margins, topics))
        .withColumn("probability", sigmoid(array_max(margins)))
        .drop("_margins")
    )


def prompt_probabilities(
    df: DataFrame,
    model: PromptModel,
    topics: Sequence[str] = PROMPT_TOPICS,
    text_col: str = "text",
    ending: str = PROMPT_SUFFIX,
) -> DataFrame:
    """Return one row per non-null text and topic, with the probability that its prompt is true."""
    texts = df.filter(col(text_col).isNotNull())
    return (
        _with_margins(texts, model, topics, text_col, ending)
        .select("*", posexplode(lit(list(topics))).alias("_position", "topic"))
        .withColumn("probability", sigmoid(get("_margins", "_position")))
        .drop("_margins", "_position")
    )


def label_logits(
    df: DataFrame, topics: Sequence[str] = TOPICS, logits_col: str = "logits"
) -> DataFrame:
    """Add probabilities and predicted_topic from stored logits. Malformed logits yield nulls."""
    valid_logits = col("_usable")
    return (
        df.withColumn("_usable", valid_logits_or_null(col(logits_col), len(topics)))
        .withColumn("probabilities", softmax_scores(valid_logits))
        .withColumn("predicted_topic", argmax_label(valid_logits, topics))
        .drop("_usable")
    )


def topic_evaluation(
    predictions: DataFrame, methods: Mapping[str, str], topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Compute precision, recall and F1 per method and topic against manual labels in actual_topic.

    `methods` maps each method's name to the column that holds its predictions.
    """
    by_method = predictions.select(
        "actual_topic", *[col(c).alias(m) for m, c in methods.items()]
    )
    confusion_matrix = (
        by_method.unpivot("actual_topic", list(methods), "method", "guess")
        .groupBy("method", "actual_topic", "guess")
        .count()
        .withColumn("topic", explode(lit(list(topics))))
    )
    is_actual = col("actual_topic") == col("topic")
    is_predicted = col("guess") == col("topic")
    actual_count, predicted_count, correct_count = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    return (
        pad_missing_groups(confusion_matrix, method=list(methods), topic=topics)
        .groupBy("method", "topic")
        .agg(
            actual_count.alias("actual_count"),
            predicted_count.alias("predicted_count"),
            correct_count.alias("correct_count"),
            try_divide(correct_count, predicted_count).alias("precision_rate"),
            try_divide(correct_count, actual_count).alias("recall_rate"),
            try_divide(2 * correct_count, actual_count + predicted_count).alias("f1"),
        )
    )


def topic_sentiment_report(
    scored: DataFrame, model: HeadModel, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Classify scored conversations, then count them and average their sentiment per topic."""
    score, toxic = col(SCORE), col("toxic")
    texts = scored.filter(score.isNotNull()).select(
        FULL_TEXT, score, is_toxic().alias("toxic")
    )
    classified = topic_by_head(texts, model, topics, FULL_TEXT).select(
        col("predicted_topic").alias("topic"), score, toxic
    )
    return (
        pad_missing_groups(classified, topic=topics)
        .groupBy("topic")
        .agg(
            count(score).alias("conversation_count"),
            count_if(toxic).alias("toxic_count"),
            avg(score).alias("avg_sentiment"),
            *[
                avg(value_if_in_group(score, toxic, group)).alias(f"mean_{group}")
                for group in TOXICITY_GROUPS
            ],
        )
    )


def _with_margins(
    df: DataFrame, model: PromptModel, topics: Sequence[str], text_col: str, ending: str
) -> DataFrame:
    def compute_margin(logits: Column) -> Column:
        valid_logits = _require_width(logits, 2, "prompt")
        return valid_logits[1] - valid_logits[0]

    suffixes = [ending.format(topic=topic) for topic in topics]
    scored = model.add_prompt_logits(df, col(text_col), suffixes, "_logits")
    return scored.withColumn("_margins", transform("_logits", compute_margin)).drop(
        "_logits"
    )


def _require_width(logits: Column, expected_width: int, input_kind: str) -> Column:
    actual_width = array_size(logits)
    error_message = format_string(
        f"the model must give {expected_width} logits per {input_kind}, not %d",
        actual_width,
    )
    return when(actual_width != expected_width, raise_error(error_message)).otherwise(
        logits
    )
