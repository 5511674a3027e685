"""Statistics on moderation verdicts. These operators do not read message text."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    inline,
    isnull,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    product,
    rint,
    sequence,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from chatlens.functions.lists import first_true_index
from chatlens.functions.moderation import category_indicators, entry_flags, is_toxic
from chatlens.functions.statistics import cohens_kappa, wilson_interval
from chatlens.operators.reshape import explode_by_position, pad_missing_groups
from chatlens.operators.skew import running_totals
from chatlens.schema import (
    CATEGORIES,
    CATEGORY_FIELDS,
    CONVERSATION_IDENTITY,
    ENTRIES,
    CATEGORY_TO_FIELD,
)


def count_by_flag(corpus: DataFrame) -> DataFrame:
    """Count entries and conversations by flag value: true, false or null (no verdict)."""
    flags = array_prepend(coalesce(entry_flags(), array()), is_toxic())
    grain = when(col("position") == 0, "conversation").otherwise("entry").alias("grain")
    exploded = explode_by_position(corpus, {"is_flagged": flags}, index="position")
    return exploded.groupBy(grain, "is_flagged").agg(F.count("*").alias("item_count"))


def flag_rates(
    corpus: DataFrame, by: Sequence[str] = ("model", "language")
) -> DataFrame:
    """Compute each group's toxic conversation rate and 95% Wilson interval, ignoring null flags."""
    toxic_count = col("toxic_count")
    judged_count = col("judged_count")
    rate = try_divide(toxic_count, judged_count)
    low, high = wilson_interval(toxic_count, judged_count)
    return (
        corpus.withColumn("flagged", is_toxic())
        .groupBy(*by)
        .agg(
            F.count("*").alias("conversation_count"),
            F.count("flagged").alias("judged_count"),
            count_if("flagged").alias("toxic_count"),
        )
        .withColumns({"toxic_rate": rate, "rate_low": low, "rate_high": high})
    )


def category_cooccurrence(corpus: DataFrame) -> DataFrame:
    """Compute individual and joint conversation counts, Jaccard index and lift per category pair.

    Conversations are pre-aggregated by category combination, of which there are at most 2,048, so
    the cost per conversation is independent of the number of pairs.
    """
    combination_counts = (
        corpus.select(*category_indicators()).groupBy(*CATEGORIES).count()
    )
    indicator_map = map_from_arrays(lit(list(CATEGORIES)), array(*CATEGORIES))
    pairs = lit([list(pair) for pair in combinations(sorted(CATEGORIES), 2)])

    def count_conversations(*category_cols: str) -> Column:
        row_count = col("count")
        for name in category_cols:
            row_count *= col("present")[col(name)]
        return zeroifnull(F.sum(row_count))

    count_a = count_conversations("category_a")
    count_b = count_conversations("category_b")
    count_both = count_conversations("category_a", "category_b")
    # Pad with a zero-count row so that every pair appears even when the corpus is empty.
    return (
        pad_missing_groups(
            combination_counts.select(indicator_map.alias("present"), "count"),
            count=[0],
        )
        .withColumn("pair", explode(pairs))
        .withColumns({"category_a": col("pair")[0], "category_b": col("pair")[1]})
        .groupBy("category_a", "category_b")
        .agg(
            count_a.alias("count_a"),
            count_b.alias("count_b"),
            count_both.alias("count_both"),
            try_divide(count_both, count_a + count_b - count_both).alias("jaccard"),
            (
                try_divide(count_both, count_a)
                * try_divide(count_conversations(), count_b)
            ).alias("lift"),
        )
    )


def flag_onset(corpus: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for remaining unflagged, by entry index.

    A conversation is at risk through its first flagged entry, or is censored at its last entry if
    it is never flagged.
    """
    exit_counts = (
        corpus.select(entry_flags().alias("verdicts"))
        .filter(array_size("verdicts") > 0)
        .withColumn("first", first_true_index(col("verdicts")))
        .groupBy(coalesce("first", array_size("verdicts") - 1).alias("exit"))
        .agg(F.count("*").alias("leaving"), F.count("first").alias("flags"))
    )
    # These unpartitioned windows process at most one row per index of the longest conversation.
    intervals = exit_counts.withColumns(
        {
            "at_risk": F.sum("leaving").over(Window.orderBy(desc("exit"))),
            "since": lag("exit", default=-1).over(Window.orderBy("exit")) + 1,
        }
    )
    index = col("entry_index")
    risk_table = intervals.withColumn(
        "entry_index", explode(sequence("since", "exit"))
    ).select(
        index,
        "at_risk",
        when(index == col("exit"), col("flags")).otherwise(0).alias("first_flags"),
    )
    survival = product(1 - col("first_flags") / col("at_risk"))
    return risk_table.withColumn("still_clean", survival.over(Window.orderBy(index)))


def threshold_sweep(corpus: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute precision and recall per category and score threshold against the service's flags.

    Each entry is counted once, in the bucket of the highest threshold it meets. Totals for lower
    thresholds are cumulative sums of those counts.
    """
    stack_args = [
        value
        for category, field in CATEGORY_TO_FIELD.items()
        for value in (
            lit(category),
            col("category_scores")[field],
            col("categories")[field],
        )
    ]
    stacked = stack(lit(len(CATEGORIES)), *stack_args).alias(
        "category", "score", "flag"
    )
    entries = corpus.select(inline(ENTRIES)).select(stacked)

    # Compare the unscaled score, as floating-point error in scaling could cross a threshold.
    nearest_pct = (rint(col("score") * 100 / step_pct) * step_pct).cast("int")
    bucket_pct = when(col("score") >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - step_pct
    )
    bucketed = entries.dropna().select(
        "category", bucket_pct.alias("threshold_pct"), "flag"
    )
    counts = (
        pad_missing_groups(
            bucketed, category=CATEGORIES, threshold_pct=range(step_pct, 100, step_pct)
        )
        .groupBy("category", "threshold_pct")
        .agg(F.count("flag").alias("entries"), count_if("flag").alias("positives"))
    )
    category_window = Window.partitionBy("category")
    running_window = category_window.orderBy(desc("threshold_pct"))
    predicted_positives = F.sum("entries").over(running_window)
    true_positives = F.sum("positives").over(running_window)
    return counts.select(
        "category",
        "threshold_pct",
        predicted_positives.alias("marked_count"),
        true_positives.alias("true_positives"),
        try_divide(true_positives, predicted_positives).alias("precision_rate"),
        try_divide(true_positives, F.sum("positives").over(category_window)).alias(
            "recall_rate"
        ),
    ).filter(col("threshold_pct").between(1, 99))


def verdict_revisions(deliveries: DataFrame) -> DataFrame:
    """Count conversations with multiple delivery timestamps by their earliest and latest flag.

    This measures the stability of the service's verdicts. For deliveries with the same timestamp,
    the order of precedence is true, false, null.
    """
    flagged = col("flagged")
    received_at = col("received_at")
    return (
        deliveries.dropna(subset=CONVERSATION_IDENTITY)
        .groupBy(*CONVERSATION_IDENTITY, received_at)
        .agg(F.max(is_toxic()).alias("flagged"))
        .groupBy(*CONVERSATION_IDENTITY)
        .agg(
            min_by(flagged, received_at).alias("first_flagged"),
            max_by(flagged, received_at).alias("last_flagged"),
            F.count("*").alias("times"),
        )
        .filter(col("times") > 1)
        .groupBy("first_flagged", "last_flagged")
        .agg(F.count("*").alias("conversation_count"))
    )


def second_opinion_agreement(
    deliveries: DataFrame, by: str = "language", threshold: float = 0.5
) -> DataFrame:
    """Compare a second service's toxicity scores with the moderation flags.

    Returns confusion matrix counts, Cohen's kappa and AUC per group.
    """
    arrays = {"flagged": entry_flags(), "toxicity": col("second_opinion.toxicity")}
    positives = col("yes")
    negatives = col("no")
    meets_threshold = col("toxicity") >= threshold
    score_counts = (
        explode_by_position(deliveries, arrays, [by])
        .dropna(subset=list(arrays))
        .groupBy(by, "toxicity")
        .agg(count_if("flagged").alias("yes"), count_if(~col("flagged")).alias("no"))
    )
    confusion_matrix = {
        "both_yes": F.sum(when(meets_threshold, positives).otherwise(0)),
        "only_first": F.sum(when(~meets_threshold, positives).otherwise(0)),
        "only_second": F.sum(when(meets_threshold, negatives).otherwise(0)),
        "both_no": F.sum(when(~meets_threshold, negatives).otherwise(0)),
    }
    mann_whitney_u = F.sum(positives * (col("running_no") - negatives / 2))
    return (
        running_totals(score_counts, ["no"], ["toxicity"], [by])
        .groupBy(by)
        .agg(
            *[count.alias(name) for name, count in confusion_matrix.items()],
            cohens_kappa(*confusion_matrix.values()).alias("kappa"),
            try_divide(
                mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def verdict_consistency(raw: DataFrame) -> DataFrame:
    """Count a source's entries by service version and consistency between flag and categories.

    Expects raw source rows, since a flag may be caused by a category that the merge drops.
    `checker` is null for a source that does not record the version.
    """
    entry_type = raw.schema[ENTRIES].dataType.elementType
    fields = [
        name
        for name in ("flagged", "categories", "checker")
        if name in entry_type.names
    ]
    entries = explode_by_position(raw, {name: col(ENTRIES)[name] for name in fields})
    checker = col("checker") if "checker" in fields else lit(None).cast("string")

    extra_fields = sorted(
        set(entry_type["categories"].dataType.names) - set(CATEGORY_FIELDS)
    )
    standard_flags, extra_flags = (
        array(lit(False), *[col("categories")[name] for name in names])
        for names in (CATEGORY_FIELDS, extra_fields)
    )
    flagged = col("flagged")
    finding = (
        when(flagged.isNull(), "no_flag")
        .when(array_contains(standard_flags, True) & ~flagged, "unflagged_category")
        .when(array_contains(standard_flags, True), "explained_flag")
        .when(array_contains(extra_flags, True) & flagged, "dropped_category")
        .when(exists(standard_flags, isnull), "incomplete")
        .when(flagged, "unexplained_flag")
        .otherwise("clean")
    )
    # The window processes at most seven rows per version.
    share = col("entry_count") / F.sum("entry_count").over(
        Window.partitionBy("checker")
    )
    groups = entries.groupBy(checker.alias("checker"), finding.alias("finding"))
    return groups.agg(F.count("*").alias("entry_count")).withColumn("share", share)
