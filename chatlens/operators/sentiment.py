"""Sentiment scoring for texts, conversations and messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
)

from chatlens.functions.conversations import (
    conversation_text,
    message_contents,
    message_roles,
)
from chatlens.functions.lists import slice_after
from chatlens.functions.moderation import entry_flags
from chatlens.models.scorers import Scorer
from chatlens.operators.reshape import explode_by_position
from chatlens.operators.selection import explode_messages, filter_language
from chatlens.schema import ENGLISH, ENTRIES, MESSAGES, SCORE

FULL_TEXT = "full_conversation_text"
MESSAGE_SCORES = "message_scores"


def text_sentiment(df: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """Add sentiment_score to any DataFrame with a text column."""
    return scorer.score(df, col(text_col))


def conversation_sentiment(
    corpus: DataFrame, scorer: Scorer, language: str = ENGLISH
) -> DataFrame:
    """Filter conversations by language and add full_conversation_text and its sentiment_score.

    The concatenated text is scored as a whole, so the result is not the mean of message scores.
    """
    with_text = filter_language(corpus, language).withColumn(
        FULL_TEXT, conversation_text()
    )
    # Score the expression rather than the new column to keep a single projection, so Spark can
    # still prune the moderation fields that a report does not use.
    return scorer.score(with_text, conversation_text())


def with_message_scores(
    corpus: DataFrame, scorer: Scorer, language: str = ENGLISH
) -> DataFrame:
    """Filter conversations by language and add a message_scores array in message order."""
    return scorer.score_each(
        filter_language(corpus, language), message_contents(), MESSAGE_SCORES
    )


def whole_and_message_scores(
    corpus: DataFrame, scorer: Scorer, language: str = ENGLISH
) -> DataFrame:
    """Return conversation_id, the full text's sentiment_score and message_scores in one pass."""
    texts = concat(array(conversation_text()), coalesce(message_contents(), array()))
    filtered = filter_language(corpus, language).select(
        "conversation_id", texts.alias("texts")
    )
    scores = col("scores")
    return scorer.score_each(filtered, col("texts"), "scores").select(
        "conversation_id",
        scores[0].alias(SCORE),
        slice_after(scores, 0).alias(MESSAGE_SCORES),
    )


def message_sentiment(
    corpus: DataFrame, scorer: Scorer, language: str = ENGLISH
) -> DataFrame:
    """Return one row per message with all conversation columns, message_index and its score.

    Messages are scored before exploding, so the wide exploded rows are not buffered for scoring.
    """
    messages = explode_messages(with_message_scores(corpus, scorer, language))
    return messages.withColumn(SCORE, get(MESSAGE_SCORES, "message_index")).drop(
        MESSAGE_SCORES
    )


def as_single_messages(messages: DataFrame) -> DataFrame:
    """Convert each message_sentiment row to a conversation with one message, entry and score.

    The result can replace with_message_scores output in analyses that ignore message order.
    """
    return messages.withColumns(
        {
            MESSAGES: array(MESSAGES),
            ENTRIES: array(get(ENTRIES, "message_index")),
            MESSAGE_SCORES: array(SCORE),
        }
    ).drop("message_index", SCORE)


def scored_messages(
    conversations: DataFrame,
    keep: Sequence[Column | str] = (),
    lists: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode with_message_scores output into narrow rows of each message's score, role and flag.

    `keep` adds conversation-level columns, and `lists` adds further arrays aligned by index.
    """
    base_arrays = {
        SCORE: col(MESSAGE_SCORES),
        "role": message_roles(),
        "flagged": entry_flags(),
    }
    return explode_by_position(conversations, {**base_arrays, **(lists or {})}, keep)


def preview_scores(
    corpus: DataFrame, scorer: Scorer, n: int = 100, language: str = ENGLISH
) -> DataFrame:
    """Score and return only the first n messages, ordered by ID, index and content."""
    sort_cols = ["conversation_id", "message_index", "content"]
    filtered = filter_language(corpus, language)
    messages = explode_by_position(
        filtered, {"content": message_contents()}, ["conversation_id"]
    )
    preview = _take_ordered(messages, n, [asc_nulls_last(name) for name in sort_cols])
    return text_sentiment(preview, scorer, "content")


def preview_conversation_scores(
    corpus: DataFrame, scorer: Scorer, n: int = 100, language: str = ENGLISH
) -> DataFrame:
    """Score and return only the first n conversations, ordered by ID and content."""
    filtered = filter_language(corpus, language).select(
        "conversation_id", f"{MESSAGES}.content"
    )
    preview = _take_ordered(filtered, n, [asc("conversation_id"), asc("content")])
    return scorer.score(preview, concat_ws(" ", "content"))


def _take_ordered(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    # Without the coalesce, Spark moves a downstream scorer between the sort and the limit, and
    # then sorts the whole corpus instead of keeping the first n rows of each partition.
    return df.orderBy(order).limit(n).coalesce(1)
