"""Sentiment changes within a conversation.

These operators expect the output of with_message_scores and work on the arrays within each row,
so message ordering needs no window or self-join and rows with duplicate IDs are never mixed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
)

from chatlens.functions.conversations import message_roles
from chatlens.functions.lists import slice_after, first_true_index, list_mean
from chatlens.functions.moderation import entry_flags, is_toxic
from chatlens.functions.statistics import correlation
from chatlens.operators.sentiment import MESSAGE_SCORES, scored_messages
from chatlens.schema import SCORE, SPEAKERS


def sentiment_by_position(conversations: DataFrame) -> DataFrame:
    """Compute mean sentiment by conversation flag, speaker and per-speaker message number."""
    roles = col("roles")
    speaker_scores = F.filter(
        MESSAGE_SCORES, lambda _, position: roles[position] == col("role")
    )
    return (
        conversations.withColumns({"flagged": is_toxic(), "roles": message_roles()})
        .withColumn("role", explode(lit(list(SPEAKERS))))
        .select("flagged", "role", posexplode(speaker_scores).alias("position", SCORE))
        .groupBy("flagged", "role", (col("position") + 1).alias("message_no"))
        .agg(count("*").alias("message_count"), avg(SCORE).alias("avg_sentiment"))
    )


def first_flag_shift(conversations: DataFrame) -> DataFrame:
    """Return sentiment before, at and after each toxic conversation's first flagged message."""
    scores = col(MESSAGE_SCORES)
    flag_index = col("first_flag")
    toxic = conversations.filter(is_toxic()).withColumn(
        "first_flag", first_true_index(entry_flags())
    )
    return toxic.select(
        "conversation_id",
        flag_index,
        get(message_roles(), flag_index).alias("role"),
        list_mean(F.slice(scores, 1, flag_index)).alias("mean_before"),
        get(scores, flag_index).alias("score_at"),
        list_mean(slice_after(scores, flag_index)).alias("mean_after"),
    )


def reply_behaviour(conversations: DataFrame) -> DataFrame:
    """Compute reply flag rate and prompt-reply sentiment correlation per model and prompt flag.

    A pair is a user message directly followed by an assistant message, both with a non-null
    score and flag.
    """
    reply_arrays = {
        "reply_role": slice_after(message_roles(), 0),
        "reply_score": slice_after(col(MESSAGE_SCORES), 0),
        "reply_flagged": slice_after(entry_flags(), 0),
    }
    pairs = (
        scored_messages(conversations, ["model"], reply_arrays)
        .filter((col("role") == "user") & (col("reply_role") == "assistant"))
        .dropna(subset=[SCORE, "flagged", "reply_score", "reply_flagged"])
    )
    return pairs.groupBy("model", col("flagged").alias("prompt_flagged")).agg(
        count("*").alias("pair_count"),
        avg(col("reply_flagged").cast("double")).alias("reply_flag_rate"),
        avg(SCORE).alias("avg_prompt"),
        avg("reply_score").alias("avg_reply"),
        correlation(col(SCORE), col("reply_score")).alias("correlation"),
    )


def joined_vs_message_scores(conversations: DataFrame) -> DataFrame:
    """Compare the full-text score with the mean message score, by number of scored messages.

    Expects the output of whole_and_message_scores.
    """
    full_text_score = col(SCORE).cast("double")
    message_mean = col("message_mean")
    conversation_stats = conversations.select(
        SCORE,
        array_size(array_compact(MESSAGE_SCORES)).alias("scored_messages"),
        list_mean(col(MESSAGE_SCORES)).alias("message_mean"),
    )
    summary = conversation_stats.groupBy("scored_messages").agg(
        count(message_mean).alias("conversation_count"),
        avg(full_text_score).alias("avg_joined"),
        avg(message_mean).alias("avg_message_mean"),
        avg(F.abs(full_text_score - message_mean)).alias("avg_abs_difference"),
    )
    return summary.filter(col("conversation_count") > 0)
