"""Statistical tests comparing mean sentiment between toxic and non-toxic groups.

All differences are toxic minus non-toxic. A statistic is null where it is undefined: when a
group has fewer than two values, or both groups have zero variance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    nullifzero,
    sha2,
    sqrt,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from chatlens.functions.moderation import categories_present, has_any_category, is_toxic
from chatlens.functions.statistics import (
    TOXICITY_GROUPS,
    Moments,
    value_if_in_group,
    pooled_std,
    sample_variance,
    moments_by_toxicity,
    two_tailed_p,
    welch_t,
)
from chatlens.models.scorers import Scorer
from chatlens.operators.reshape import pad_missing_groups
from chatlens.operators.selection import to_grain
from chatlens.operators.sentiment import FULL_TEXT, scored_messages, text_sentiment
from chatlens.schema import CATEGORIES, SCORE, SPEAKERS
from chatlens.sources.scratch import materialize

_COUNT_AND_MEAN_COLUMNS = ("n_toxic", "n_non_toxic", "mean_toxic", "mean_non_toxic")


def filter_labelled_scores(scored: DataFrame) -> DataFrame:
    """Add the toxicity label as `flagged` and keep conversations with a non-null label and score."""
    labelled = to_grain(scored, "conversation")
    return labelled.filter(col("flagged").isNotNull() & col(SCORE).isNotNull())


def with_test_statistics(moments: DataFrame) -> DataFrame:
    """Add Welch's t_value, dof and p_value, plus pooled_std and cohen_d, to the group moments."""
    toxic = Moments.of("toxic")
    non_toxic = Moments.of("non_toxic")
    t_value, dof = welch_t(toxic, non_toxic)
    std = pooled_std(toxic, non_toxic)
    return moments.withColumns({"t_value": t_value, "dof": dof}).withColumns(
        {
            "p_value": two_tailed_p(col("t_value"), col("dof")),
            "pooled_std": std,
            "cohen_d": (toxic.mean - non_toxic.mean) / std,
        }
    )


def compare_groups(
    df: DataFrame,
    value: str = SCORE,
    group: str = "flagged",
    by: Sequence[str] | Mapping[str, Sequence] = (),
) -> DataFrame:
    """Compute moments and test statistics for `value`, split by the boolean `group` column.

    Returns one row per combination of the `by` columns. Pass a mapping of those columns to their
    expected values to include combinations that are missing from the data.
    """
    rows = df.select(*by, value, group)
    if isinstance(by, Mapping):
        rows = pad_missing_groups(rows, **by)
    return with_test_statistics(
        rows.groupBy(*by).agg(*moments_by_toxicity(col(value), col(group)))
    )


def welch_test(
    df: DataFrame, value: str = SCORE, group: str = "flagged", by: Sequence[str] = ()
) -> DataFrame:
    """Run a two-tailed Welch's t-test; see compare_groups."""
    comparison = compare_groups(df, value, group, by)
    return comparison.select(*by, *_COUNT_AND_MEAN_COLUMNS, "t_value", "dof", "p_value")


def cohens_d(
    df: DataFrame, value: str = SCORE, group: str = "flagged", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Cohen's d effect size; see compare_groups."""
    comparison = compare_groups(df, value, group, by)
    return comparison.select(*by, *_COUNT_AND_MEAN_COLUMNS, "pooled_std", "cohen_d")


def moments_by_flag(scored: DataFrame, grain: str = "entry") -> DataFrame:
    """Return one row with each group's count, mean and sample variance of conversation scores."""
    return to_grain(scored, grain).agg(*moments_by_toxicity(col(SCORE), col("flagged")))


def toxicity_comparison(scored: DataFrame, grain: str = "entry") -> DataFrame:
    """Return one row with counts per toxicity label, score moments and test statistics.

    At 'entry' grain, a conversation's score is repeated for each entry. Those observations are
    not independent, so the p-value is optimistic; 'conversation' grain counts each score once.
    """
    flagged = col("flagged")
    moments = to_grain(scored, grain).agg(
        count_if(flagged).alias("entries_toxic"),
        count_if(~flagged).alias("entries_non_toxic"),
        count_if(flagged.isNull()).alias("entries_unknown"),
        *moments_by_toxicity(col(SCORE), flagged),
    )
    return with_test_statistics(moments)


def category_comparison(
    scored: DataFrame, categories: Sequence[str] = ("hate",), grain: str = "entry"
) -> DataFrame:
    """Compare toxic and non-toxic scores within each category's conversations, one row per category."""
    exploded = scored.filter(has_any_category(categories)).withColumn(
        "category", explode(categories_present(categories))
    )
    return compare_groups(to_grain(exploded, grain), by={"category": categories})


def source_comparison(scored: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Compare toxic and non-toxic scores at conversation grain, per source and overall ('all')."""
    exploded = filter_labelled_scores(scored).withColumn(
        "source", explode(array("source", lit("all")))
    )
    return compare_groups(exploded, by={"source": [*sources, "all"]})


def speaker_comparison(conversations: DataFrame) -> DataFrame:
    """Compare flagged with unflagged messages, for users and for the assistant.

    Expects the output of with_message_scores; each message has its own score and flag.
    """
    messages = scored_messages(conversations).filter(col("role").isin(*SPEAKERS))
    return compare_groups(messages, by={"role": SPEAKERS})


def document_label_comparison(
    documents: DataFrame,
    labels: DataFrame,
    scorer: Scorer,
    max_broadcast_labels: int = 2_000_000,
) -> DataFrame:
    """Join labels on doc_id and compare toxic (1) with non-toxic (0) documents per lang.

    Only labelled documents are scored. If the labels table is small enough, it is broadcast to
    avoid shuffling the text.
    """
    toxic = col("toxic")
    valid_labels = labels.filter(toxic.isin(0, 1)).select(
        "doc_id", (toxic == 1).alias("flagged")
    )
    if labels.count() <= max_broadcast_labels:
        valid_labels = broadcast(valid_labels)
    return compare_groups(
        text_sentiment(documents.join(valid_labels, "doc_id"), scorer), by=["lang"]
    )


def category_vs_clean_tests(
    scored: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Test each category against the non-toxic conversations outside it.

    p_holm is the p-value adjusted for multiple comparisons using Holm's step-down method.
    """
    in_category = array_contains("present", col("category"))
    observations = (
        scored.select(
            SCORE, is_toxic().alias("toxic"), categories_present().alias("present")
        )
        .withColumn("category", explode(lit(list(categories))))
        .withColumn("side", when(in_category, True).when(~col("toxic"), False))
    )
    tests = compare_groups(observations, group="side", by={"category": categories})

    # Unpartitioned windows are safe here: there is only one row per category.
    p_value = col("p_value")
    window = Window.orderBy(p_value.asc_nulls_last())
    remaining_tests = count(p_value).over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    p_holm = least(F.max("scaled").over(window), lit(1.0))
    return tests.withColumn("scaled", p_value * remaining_tests).select(
        "category",
        col("n_toxic").alias("n_category"),
        col("n_non_toxic").alias("n_clean"),
        (col("mean_toxic") - col("mean_non_toxic")).alias("gap"),
        p_value,
        when(p_value.isNotNull(), p_holm).alias("p_holm"),
    )


def user_clustered_comparison(
    scored: DataFrame, user_col: str = "user_hash"
) -> DataFrame:
    """Compute the difference in means and its cluster-robust standard error, clustered by user."""
    scores = {
        group: value_if_in_group(col(SCORE), col("flagged"), group)
        for group in TOXICITY_GROUPS
    }
    per_user = (
        filter_labelled_scores(scored.filter(col(user_col).isNotNull()))
        .groupBy(user_col)
        .agg(
            *[count(scores[group]).alias(f"n_{group}") for group in TOXICITY_GROUPS],
            *[
                zeroifnull(F.sum(scores[group])).alias(f"sum_{group}")
                for group in TOXICITY_GROUPS
            ],
        )
    )
    user_totals = materialize(per_user.drop(user_col), "user-totals")

    sizes = {group: zeroifnull(F.sum(f"n_{group}")) for group in TOXICITY_GROUPS}
    means = {
        group: try_divide(F.sum(f"sum_{group}"), sizes[group])
        for group in TOXICITY_GROUPS
    }
    influence = {}
    for group in TOXICITY_GROUPS:
        residual = (
            col(f"sum_{group}")
            - col(f"n_{group}") * user_totals.agg(means[group]).scalar()
        )
        influence[group] = try_divide(residual, user_totals.agg(sizes[group]).scalar())

    n_users = count("*")
    return user_totals.withColumn(
        "influence", influence["toxic"] - influence["non_toxic"]
    ).agg(
        *[sizes[group].alias(f"n_{group}") for group in TOXICITY_GROUPS],
        n_users.alias("user_count"),
        (means["toxic"] - means["non_toxic"]).alias("gap"),
        sqrt(try_divide(F.sum(F.pow("influence", 2)) * n_users, n_users - 1)).alias(
            "clustered_se"
        ),
    )


def within_user_comparison(scored: DataFrame, user_col: str = "user_hash") -> DataFrame:
    """Return one row with a paired t-test of per-user toxic and non-toxic mean scores.

    Only users with conversations in both groups are included, with equal weight. A difference
    that disappears here is due to who writes toxic conversations, not the conversations themselves.
    """
    toxic_mean, non_toxic_mean = (
        avg(value_if_in_group(col(SCORE), col("flagged"), group))
        for group in TOXICITY_GROUPS
    )
    n_users, gap = count("gap"), col("gap")
    t_value = try_divide(avg(gap) * sqrt(n_users), sqrt(sample_variance(gap)))
    dof = nullifzero(col("user_count") - 1)
    return (
        filter_labelled_scores(scored.filter(col(user_col).isNotNull()))
        .groupBy(user_col)
        .agg((toxic_mean - non_toxic_mean).alias("gap"))
        .agg(
            n_users.alias("user_count"),
            avg(gap).alias("mean_gap"),
            t_value.alias("t_value"),
        )
        .withColumn("p_value", two_tailed_p(col("t_value"), dof))
    )


def distinct_text_comparison(scored: DataFrame) -> DataFrame:
    """Return one row comparing toxic and non-toxic scores after deduplicating texts per group.

    Boilerplate conversations and duplicate records would otherwise count as independent
    observations. Only text hashes are shuffled, and duplicates are combined map-side.
    """
    text_hash = unhex(sha2(FULL_TEXT, 256))
    deduplicated = (
        filter_labelled_scores(scored)
        .groupBy(text_hash, "flagged")
        .agg(F.max(SCORE).alias(SCORE))
    )
    return compare_groups(deduplicated)


def length_adjusted_gap(scored: DataFrame) -> DataFrame:
    """Compute the difference in means within each power-of-two text length bucket.

    adjusted_gap averages those differences, weighted by toxic row count. Scores of long texts
    tend towards -1 or 1, so an unadjusted difference may only show that toxic texts are longer.
    """
    length_bucket = F.pow(2, length(F.bin(length(FULL_TEXT))) - 1).cast("long")
    bucket_stats = (
        filter_labelled_scores(scored)
        .groupBy(length_bucket.alias("min_characters"))
        .agg(*moments_by_toxicity(col(SCORE), col("flagged")))
        .withColumn("gap", col("mean_toxic") - col("mean_non_toxic"))
    )
    # An unpartitioned window is safe here: there are at most 31 buckets.
    global_window = Window.partitionBy()
    weight = when(col("gap").isNotNull(), col("n_toxic"))
    adjusted_gap = F.sum(weight * col("gap")).over(global_window) / F.sum(weight).over(
        global_window
    )
    return bucket_stats.select(
        "min_characters",
        "n_toxic",
        "n_non_toxic",
        "gap",
        adjusted_gap.alias("adjusted_gap"),
    )
