"""Audit how a conversation-level language filter affects individual messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    transform,
    when,
    zip_with,
)

from chatlens.functions.conversations import message_contents
from chatlens.functions.moderation import entry_flags
from chatlens.models.scorers import Scorer
from chatlens.operators.reshape import explode_by_position
from chatlens.schema import ENGLISH, MESSAGES, SCORE


def language_filter_audit(
    raw: DataFrame, scorer: Scorer, language: str = ENGLISH
) -> DataFrame:
    """Report filter outcome, flag counts and sentiment by conversation and message language.

    Expects each message to have a `language` field. Only messages with content are counted.
    `share` is the fraction of all messages with the same message language.
    """
    message_languages = col(MESSAGES)["language"]
    # Mark each row's first message per language to count conversations without a row key.
    language_keys = zip_with(
        message_languages,
        message_contents(),
        lambda lang, text: when(text != "", array(lang)),
    )
    is_first = transform("kinds", lambda key, i: array_position("kinds", key) == i + 1)
    # Select the leaf fields first so that schema pruning skips all other nested fields.
    leaf_fields = {
        "kinds": language_keys,
        "own": message_languages,
        "flags": entry_flags(),
        "texts": message_contents(),
    }
    projected = raw.withColumns(leaf_fields).select(
        col("language").alias("row_language"), *leaf_fields
    )
    arrays = {
        SCORE: col("scores"),
        "message_language": col("own"),
        "flagged": col("flags"),
    }
    scored = scorer.score_each(projected, col("texts"), "scores")
    messages = explode_by_position(
        scored, arrays | {"is_first": is_first}, ["row_language"]
    )

    row_matches = col("row_language") == language
    message_matches = col("message_language") == language
    outcome = (
        when(message_matches.isNull(), "unlabelled")
        .when(message_matches & row_matches, "kept")
        .when(message_matches, "missed")
        .when(row_matches, "stray")
        .otherwise("dropped")
    )
    groups = messages.filter(col(SCORE).isNotNull()).groupBy(
        "row_language", "message_language"
    )
    counts = groups.agg(
        outcome.alias("outcome"),
        count("*").alias("message_count"),
        count_if("is_first").alias("conversation_count"),
        count_if("flagged").alias("flagged_count"),
        avg(SCORE).alias("avg_sentiment"),
    )
    total = F.sum("message_count").over(Window.partitionBy("message_language"))
    return counts.withColumn("share", col("message_count") / total)
