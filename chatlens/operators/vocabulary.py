"""Word-level analyses: lexicon coverage, valence contributions and words associated with flags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_if,
    posexplode,
    try_divide,
)

from chatlens.models.lexicon import Lexicon, load_lexicon
from chatlens.operators.selection import explode_messages_with_flags
from chatlens.operators.word_counts import ALL_TEXTS_TOKEN, sum_by_word
from chatlens.sources.scratch import materialize


def lexicon_coverage(
    corpus: DataFrame, lexicon: Lexicon, by: str = "language"
) -> DataFrame:
    """Compute the lexicon's token and message coverage per group.

    This shows whether a score of 0 reflects neutral text or text with no lexicon matches.
    """
    messages = lexicon.match(
        explode_messages_with_flags(corpus, [by]).select(by, "content"), col("content")
    )
    match_count = array_size("matches")
    total_tokens = F.sum("token_count")
    return messages.groupBy(by).agg(
        count("*").alias("message_count"),
        count_if(match_count == 0).alias("unmatched_messages"),
        total_tokens.alias("token_count"),
        F.sum(match_count).alias("matched_tokens"),
        try_divide(F.sum(match_count), total_tokens).alias("coverage"),
    )


def lexicon_drivers(corpus: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """Compute each lexicon token's raw valence contribution in flagged and unflagged messages."""
    moderated = explode_messages_with_flags(corpus).filter(col("flagged").isNotNull())
    messages = load_lexicon(lexicon_table).match(moderated, col("content"))
    # Append each message's distinct matches to count both occurrences and messages in one pass.
    exploded_matches = posexplode(concat("matches", array_distinct("matches")))
    is_occurrence = col("position") < array_size("matches")
    counts = (
        messages.select(
            "flagged", "matches", exploded_matches.alias("position", "token")
        )
        .groupBy("flagged", "token")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("message_count"),
        )
    )
    # Each window partition has at most one row per lexicon token.
    valence_total = col("occurrences") * col("valence")
    share = try_divide(
        F.abs(valence_total),
        F.sum(F.abs(valence_total)).over(Window.partitionBy("flagged")),
    )
    return counts.join(lexicon_table, "token").select(
        *counts.columns,
        valence_total.alias("valence_total"),
        share.alias("weight_share"),
    )


def flagged_words(corpus: DataFrame, min_messages: int = 5) -> DataFrame:
    """Compute each word's smoothed odds ratio of appearing in flagged versus unflagged messages."""
    flag = col("flagged")
    groups = {"flagged_messages": flag, "unflagged_messages": ~flag}
    per_word = sum_by_word(
        explode_messages_with_flags(corpus).filter(flag.isNotNull()),
        col("content"),
        groups,
    )
    counts = materialize(
        per_word.filter(sum(map(col, groups)) >= min_messages), "word-counts"
    )

    is_total = col("token") == ALL_TEXTS_TOKEN
    flagged_odds, unflagged_odds = (
        (col(group) + 0.5)
        / (counts.filter(is_total).select(group).scalar() - col(group) + 0.5)
        for group in groups
    )
    return counts.filter(~is_total).select(
        col("token").alias("word"),
        *[col(group).cast("long") for group in groups],
        (flagged_odds / unflagged_odds).alias("odds_ratio"),
    )
