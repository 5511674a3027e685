"""Descriptive reports on scored conversations and messages. Each reads its input once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from chatlens.functions.lists import names_where
from chatlens.functions.moderation import (
    categories_present,
    category_flags,
    has_any_category,
    has_category,
    is_toxic,
)
from chatlens.functions.polarity import POLARITIES, polarity
from chatlens.operators.reshape import pad_missing_groups
from chatlens.operators.sentiment import scored_messages
from chatlens.operators.skew import top_per_group
from chatlens.schema import CATEGORIES, SCORE, SPEAKERS

# The labels of the category report's three summary rows.
ALL_LABEL = "All Conversations"
TOXIC_LABEL = "Toxic Conversations"
NON_TOXIC_LABEL = "Non-Toxic Conversations"


def report_segments(categories: Sequence[str] = CATEGORIES) -> dict[str, Column]:
    """Map each category report label to its filter condition, in report order."""
    summary = {
        ALL_LABEL: lit(True),
        TOXIC_LABEL: is_toxic(),
        NON_TOXIC_LABEL: ~is_toxic(),
    }
    return {category: has_category(category) for category in categories} | summary


def segment_sentiment(scored: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Return category, scored_count and avg_sentiment for each segment, in order.

    Segments may overlap or be empty. All are computed as conditional aggregates in one pass, so
    each task shuffles a single row. Also supports streaming DataFrames.
    """
    names = [f"segment_{i}" for i in range(len(segments))]
    segment_flags = scored.select(SCORE, *segments.values()).toDF(SCORE, *names)

    def summarise_segment(label: str, name: str) -> Column:
        score = when(col(name), col(SCORE))
        return struct(
            lit(label).alias("category"),
            count(score).alias("scored_count"),
            avg(score).alias("avg_sentiment"),
        )

    return segment_flags.agg(
        array(*map(summarise_segment, segments, names)).alias("rows")
    ).select(inline("rows"))


def category_report(scored: DataFrame) -> DataFrame:
    """Return mean sentiment for each category, then for all, toxic and non-toxic conversations."""
    return _avg_sentiment_for_labels(
        scored, [*CATEGORIES, ALL_LABEL, TOXIC_LABEL, NON_TOXIC_LABEL]
    )


def avg_sentiment_overall(scored: DataFrame) -> DataFrame:
    """Return the category report row for all conversations."""
    return _avg_sentiment_for_labels(scored, [ALL_LABEL])


def avg_sentiment_by_toxicity(scored: DataFrame) -> DataFrame:
    """Return the category report rows for toxic and non-toxic conversations."""
    return _avg_sentiment_for_labels(scored, [TOXIC_LABEL, NON_TOXIC_LABEL])


def avg_sentiment_by_category(
    scored: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the category report rows for `categories`; an empty category has a null mean."""
    return _avg_sentiment_for_labels(scored, categories)


def message_category_report(conversations: DataFrame) -> DataFrame:
    """Compute mean message sentiment per speaker and category, using message-level flags.

    Expects the output of with_message_scores.
    """
    flags = {category: category_flags(category) for category in CATEGORIES}
    messages = scored_messages(conversations.filter(has_any_category()), lists=flags)
    message_categories = names_where(
        {category: col(category) for category in CATEGORIES}
    )
    exploded = messages.filter(col("role").isin(*SPEAKERS)).select(
        "role", explode(message_categories).alias("category"), "message_index", SCORE
    )
    return (
        pad_missing_groups(exploded, role=SPEAKERS, category=CATEGORIES)
        .groupBy("role", "category")
        .agg(
            count("message_index").alias("message_count"),
            avg(SCORE).alias("avg_sentiment"),
        )
    )


def most_negative_by_category(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return the n lowest-scoring IDs per category, keeping the minimum score of duplicate IDs."""
    min_scores = (
        scored.filter(has_any_category() & col(SCORE).isNotNull())
        .select(categories_present().alias("categories"), "conversation_id", SCORE)
        .withColumn("category", explode("categories"))
        .groupBy("category", "conversation_id")
        .agg(F.min(SCORE).alias(SCORE))
    )
    top_n = top_per_group(min_scores, n, ["category"], [SCORE, "conversation_id"])
    return top_n.select("category", "place", "conversation_id", SCORE)


def daily_trend(scored: DataFrame, days: int = 7) -> DataFrame:
    """Compute toxic share and mean sentiment per start date and over a trailing `days`-day window."""
    daily_totals = (
        scored.filter(col("started_at").isNotNull())
        .groupBy(col("started_at").cast("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            count_if(is_toxic()).alias("toxic"),
            count(SCORE).alias("scores"),
            F.sum(SCORE).alias("score_sum"),
        )
    )

    def sum_same_day(column: str) -> Column:
        return F.sum(when(col("age") == 0, col(column)))

    # Replicate each day's totals to every date whose trailing window includes that day.
    return (
        daily_totals.withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("day", "age").alias("chat_date"))
        .agg(
            sum_same_day("rows").alias("conversation_count"),
            (sum_same_day("toxic") / sum_same_day("rows")).alias("toxic_share"),
            try_divide(sum_same_day("score_sum"), sum_same_day("scores")).alias(
                "avg_sentiment"
            ),
            (F.sum("toxic") / F.sum("rows")).alias(f"toxic_share_{days}d"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias(
                f"avg_sentiment_{days}d"
            ),
        )
        .filter(col("conversation_count").isNotNull())
    )


def sentiment_validation(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix of manual labels (actual_polarity) against predicted polarity."""
    actual = col("actual_polarity")
    pairs = scored.filter(actual.isin(*POLARITIES) & col(SCORE).isNotNull()).select(
        actual, polarity(col(SCORE)).alias("predicted_polarity"), SCORE
    )
    confusion_matrix = (
        pad_missing_groups(
            pairs, actual_polarity=POLARITIES, predicted_polarity=POLARITIES
        )
        .groupBy(actual, "predicted_polarity")
        .agg(count(SCORE).alias("text_count"), avg(SCORE).alias("avg_sentiment"))
    )
    share = try_divide(
        "text_count", F.sum("text_count").over(Window.partitionBy(actual))
    )
    return confusion_matrix.select(
        actual,
        "predicted_polarity",
        "text_count",
        share.alias("share"),
        "avg_sentiment",
    )


def _avg_sentiment_for_labels(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    segments = report_segments()
    selected_segments = {label: segments[label] for label in labels}
    return segment_sentiment(scored, selected_segments).select(
        "avg_sentiment", "category"
    )
