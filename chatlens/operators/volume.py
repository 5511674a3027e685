"""Corpus size metrics in characters and estimated model tokens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from chatlens.functions.conversations import CHARACTERS_PER_TOKEN, character_count
from chatlens.models.topic_models import MODEL_INPUT_TOKENS


def with_sizes(
    corpus: DataFrame, chars_per_token: float = CHARACTERS_PER_TOKEN
) -> DataFrame:
    """Add each conversation's character_count and estimated_tokens."""
    with_counts = corpus.withColumn("character_count", character_count())
    return with_counts.withColumn(
        "estimated_tokens", col("character_count") / chars_per_token
    )


def token_estimate(
    corpus: DataFrame, chars_per_token: float = CHARACTERS_PER_TOKEN
) -> DataFrame:
    """Return a single row with the total characters and estimated tokens in the corpus."""
    total_chars = zeroifnull(F.sum("character_count"))
    return with_sizes(corpus).agg(
        total_chars.alias("total_characters"),
        (total_chars / chars_per_token).alias("estimated_tokens"),
    )


def token_budget(
    corpus: DataFrame,
    by: str = "language",
    max_tokens: int = MODEL_INPUT_TOKENS,
    chars_per_token: float = CHARACTERS_PER_TOKEN,
) -> DataFrame:
    """Estimate each group's total tokens and how many the model's input limit would truncate.

    p95_tokens is exact. It is computed from a histogram of lengths, which stays small even for a
    skewed group: k distinct lengths require about k * k / 2 characters of text.
    """
    row_count = col("count")
    tokens = col("estimated_tokens")
    histogram = with_sizes(corpus, chars_per_token).groupBy(by, tokens).count()
    group_window = Window.partitionBy(by)
    reaches_p95 = (
        F.sum(row_count).over(group_window.orderBy(tokens)) * 100
        >= F.sum(row_count).over(group_window) * 95
    )
    return (
        histogram.withColumn("reached", reaches_p95)
        .groupBy(by)
        .agg(
            F.sum(row_count).alias("conversation_count"),
            F.sum(row_count * tokens).alias("estimated_tokens"),
            F.min(when(col("reached"), tokens)).alias("p95_tokens"),
            F.sum(when(tokens > max_tokens, row_count).otherwise(0)).alias(
                "over_limit"
            ),
            F.sum(row_count * greatest(tokens - max_tokens, lit(0.0))).alias(
                "tokens_cut"
            ),
        )
    )
