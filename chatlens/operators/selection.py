"""Row-level corpus transformations: filtering, flagging and exploding. None requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, explode, posexplode

from chatlens.functions.conversations import (
    message_contents,
    message_count,
    message_roles,
)
from chatlens.functions.lists import count_true, first_true_index
from chatlens.functions.logits import argmax_label
from chatlens.functions.moderation import (
    category_flags,
    category_scores,
    entry_count,
    entry_flags,
    has_category,
    is_toxic,
)
from chatlens.operators.reshape import explode_by_position
from chatlens.schema import CATEGORIES, ENGLISH, ENTRIES, MESSAGES

GRAINS = ("entry", "conversation")


def filter_language(corpus: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Filter conversations by exact language match, including case and whitespace."""
    return corpus.filter(col("language") == language)


def filter_category(corpus: DataFrame, category: str = "hate") -> DataFrame:
    """Return the full conversations in which at least one entry has the category."""
    return corpus.filter(has_category(category))


def flag_conversations(corpus: DataFrame) -> DataFrame:
    """Add a nullable boolean `flagged` column indicating whether any entry is flagged."""
    return corpus.withColumn("flagged", is_toxic())


def flag_categories(
    corpus: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add a nullable boolean column per category indicating whether any entry has it."""
    return corpus.withColumns(
        {category: has_category(category) for category in categories}
    )


def filter_flag(
    flagged: DataFrame, flag: str = "flagged", value: bool = True
) -> DataFrame:
    """Keep rows whose conversation-level flag equals `value`. Null flags never match."""
    return flagged.filter(col(flag) == value)


def explode_messages(corpus: DataFrame) -> DataFrame:
    """Explode the `conversation` column to one message per row, adding a 0-based message_index."""
    exploded = corpus.select(
        "*", posexplode(MESSAGES).alias("message_index", "_message")
    )
    return exploded.withColumn(MESSAGES, col("_message")).drop("_message")


def explode_moderation(corpus: DataFrame) -> DataFrame:
    """Explode moderation entries into an `element` column, adding a 0-based entry_index."""
    return corpus.select("*", posexplode(ENTRIES).alias("entry_index", "element"))


def filter_entries(entries: DataFrame, flagged: bool = True) -> DataFrame:
    """Keep exploded entries whose entry-level flag equals `flagged`."""
    return entries.filter(col("element")["flagged"] == flagged)


def to_grain(corpus: DataFrame, grain: str) -> DataFrame:
    """Return one row per observation at the given grain, with a `flagged` column.

    At 'conversation' grain, each row appears once with its rolled-up flag. At 'entry' grain, it is
    repeated with each entry's flag, so a conversation can appear as both flagged and unflagged.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    flag = explode(entry_flags()) if grain == "entry" else is_toxic()
    return corpus.withColumn("flagged", flag)


def explode_messages_with_flags(
    corpus: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per message with non-null content, including its flag (null if missing)."""
    messages = explode_by_position(
        corpus, {"content": message_contents(), "flagged": entry_flags()}, keep
    )
    return messages.filter(col("content").isNotNull())


def flagged_entries(corpus: DataFrame) -> DataFrame:
    """Return each flagged entry with its corresponding message and highest-scoring category."""
    arrays = {
        "flagged": entry_flags(),
        "role": message_roles(),
        "content": message_contents(),
    }
    arrays |= {category: category_scores(category) for category in CATEGORIES}
    entries = explode_by_position(
        corpus.filter(is_toxic()), arrays, ["conversation_id"], "entry_index"
    )
    scores = array(*CATEGORIES)
    return entries.filter("flagged").select(
        "conversation_id",
        "entry_index",
        "role",
        "content",
        argmax_label(scores, CATEGORIES).alias("top_category"),
        array_max(scores).alias("top_score"),
    )


def category_matches(corpus: DataFrame, category: str = "hate") -> DataFrame:
    """Return each conversation's size, count of entries in the category and first match index."""
    return corpus.select(
        "conversation_id",
        "language",
        message_count().alias("message_count"),
        entry_count().alias("entry_count"),
        count_true(category_flags(category)).alias("matching_entries"),
        first_true_index(category_flags(category)).alias("first_match"),
    )
