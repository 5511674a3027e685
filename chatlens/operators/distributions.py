"""Score distributions: histograms, quantiles, rank tests and resampling.

Scores have four decimal places, so counting rows per score reduces any corpus, map-side, to at
most 20,001 rows per group. Exact order statistics are computed from those counts rather than
the raw rows, so unpartitioned windows are safe.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    nullifzero,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chatlens.functions.polarity import POLARITIES, polarity
from chatlens.functions.statistics import TOXICITY_GROUPS, value_if_in_group
from chatlens.operators.comparisons import filter_labelled_scores
from chatlens.operators.reshape import pad_missing_groups
from chatlens.schema import SCORE

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def sentiment_histogram(scored: DataFrame, bins: int = 16) -> DataFrame:
    """Return toxic and non-toxic conversation counts and shares in equal-width bins over [-1, 1]."""
    width = 2 / bins
    bin_no = least(floor((col(SCORE).cast("double") + 1) / width), lit(bins - 1))
    binned = filter_labelled_scores(scored).select(
        "flagged", bin_no.cast("int").alias("bin_no"), SCORE
    )
    counts = (
        pad_missing_groups(binned, flagged=(True, False), bin_no=range(bins))
        .groupBy("flagged", "bin_no")
        .agg(count(SCORE).alias("conversation_count"))
    )
    window = Window.partitionBy("flagged")
    row_count = F.sum("conversation_count")
    return counts.select(
        "flagged",
        "bin_no",
        (col("bin_no") * width - 1).alias("lower_edge"),
        "conversation_count",
        try_divide("conversation_count", row_count.over(window)).alias("share"),
        try_divide(
            row_count.over(window.orderBy("bin_no")), row_count.over(window)
        ).alias("cumulative_share"),
    )


def sentiment_cube(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute count, mean, exact median and standard deviation for every subset of dimensions.

    rollup_level is the grouping ID: one bit is set for each rolled-up dimension, with the first
    dimension as the most significant bit.
    """
    histogram = scored.groupBy(
        *dimensions, col(SCORE).cast("double").alias("score")
    ).count()
    score, frequency = col("score"), col("count")
    n = F.sum(when(score.isNotNull(), frequency))
    total = F.sum(frequency * score)
    sum_squares = F.sum(frequency * score * score) - total * total / n
    sum_squares = when(
        F.min(score) < F.max(score), greatest(sum_squares, lit(0.0))
    ).otherwise(0.0)
    measures = {
        "conversation_count": F.sum(frequency),
        "avg_sentiment": total / n,
        "median_sentiment": percentile(score, 0.5, frequency),
        "std_sentiment": sqrt(try_divide(sum_squares, n - 1)),
    }
    cube = histogram.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cube.select("rollup_level", *dimensions, *measures)


def approx_sentiment_quantiles(
    scored: DataFrame,
    by: str = "flagged",
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate score percentiles per group, with a relative rank error of 1 / accuracy."""
    estimates = percentile_approx(SCORE, [pct / 100 for pct in percentiles], accuracy)
    return (
        scored.groupBy(by)
        .agg(count(SCORE).alias("score_count"), estimates.alias("estimates"))
        .select(by, "score_count", posexplode("estimates").alias("position", SCORE))
        .select(
            by,
            get(lit(list(percentiles)), "position").alias("pct"),
            "score_count",
            SCORE,
        )
    )


def rank_tests(scored: DataFrame) -> DataFrame:
    """Return one row with Mann-Whitney U, its tie-corrected z and Kolmogorov-Smirnov distance."""
    toxic = col("toxic")
    non_toxic = col("non_toxic")
    counts = [
        count_if(col("flagged") == flag).alias(group)
        for group, flag in TOXICITY_GROUPS.items()
    ]
    running_window = Window.orderBy(SCORE)
    global_window = Window.partitionBy()
    toxic_cdf, non_toxic_cdf = (
        try_divide(F.sum(group).over(running_window), F.sum(group).over(global_window))
        for group in TOXICITY_GROUPS
    )
    totals = (
        filter_labelled_scores(scored)
        .groupBy(SCORE)
        .agg(*counts)
        .withColumn(
            "wins", toxic * (F.sum(non_toxic).over(running_window) - non_toxic / 2)
        )
        .withColumn("distance", F.abs(toxic_cdf - non_toxic_cdf))
        .agg(
            *[
                zeroifnull(F.sum(group)).alias(f"n_{group}")
                for group in TOXICITY_GROUPS
            ],
            F.sum("wins").alias("wins"),
            when(count("*") > 1, F.sum(F.pow(toxic + non_toxic, 3))).alias(
                "cubed_ties"
            ),
            F.max("distance").alias("ks_distance"),
        )
    )
    n = (col("n_toxic") + col("n_non_toxic")).cast("double")
    n_pairs = nullifzero(col("n_toxic").cast("double") * col("n_non_toxic"))
    u_value = when(n_pairs.isNotNull(), col("wins"))
    variance = n_pairs / 12 * try_divide(F.pow(n, 3) - col("cubed_ties"), n * (n - 1))
    return totals.select(
        "n_toxic",
        "n_non_toxic",
        u_value.alias("u_value"),
        (u_value / n_pairs).alias("superiority"),
        try_divide(u_value - n_pairs / 2, sqrt(variance)).alias("z_value"),
        "ks_distance",
    )


def polarity_chi_square(scored: DataFrame) -> DataFrame:
    """Return the flag-by-polarity contingency table with its chi-square and Cramer's V."""
    labelled = filter_labelled_scores(scored).select(
        "flagged", polarity(col(SCORE)).alias("polarity"), SCORE
    )
    contingency_table = (
        pad_missing_groups(labelled, flagged=(True, False), polarity=POLARITIES)
        .groupBy("flagged", "polarity")
        .agg(count(SCORE).alias("observed"))
    )
    flag_total, polarity_total, grand_total = (
        F.sum("observed").over(Window.partitionBy(*keys)).cast("double")
        for keys in (["flagged"], ["polarity"], [])
    )
    chi_square_term = try_divide(
        F.pow(col("observed") - col("expected"), 2), "expected"
    )
    return (
        contingency_table.withColumn(
            "expected", zeroifnull(try_divide(flag_total * polarity_total, grand_total))
        )
        .withColumn(
            "chi_square", zeroifnull(F.sum(chi_square_term).over(Window.partitionBy()))
        )
        .withColumn("cramers_v", sqrt(try_divide("chi_square", grand_total)))
    )


def bootstrap_gap_interval(
    scored: DataFrame, n_blocks: int = 8, resamples_per_block: int = 250, seed: int = 0
) -> DataFrame:
    """Return one row with the difference in means and its 95% bootstrap percentile interval.

    Sampling n rows from a group with replacement is one multinomial draw over its score counts,
    so the cost of resampling does not grow with the corpus. Blocks of resamples run in parallel.
    """

    @arrow_udf("array<double>")
    def resample_means(histograms: pa.Array, stream_ids: pa.Array) -> pa.Array:
        means = []
        for histogram, stream_id in zip(histograms, stream_ids.to_pylist()):
            scores, counts = (np.asarray(field) for field in histogram.values.flatten())
            n = counts.sum()
            rng = np.random.default_rng([seed, stream_id])
            sampled_counts = rng.multinomial(n, counts / n, resamples_per_block)
            means.append((sampled_counts * scores).sum(axis=1) / n)
        return pa.array(means, pa.list_(pa.float64()))

    flagged = col("flagged")
    frequency = col("count")
    group_stats = (
        filter_labelled_scores(scored)
        .groupBy(flagged, col(SCORE).cast("double").alias("score"))
        .count()
        .groupBy(flagged)
        .agg(
            F.sum(frequency).alias("n"),
            (F.sum(frequency * col("score")) / F.sum(frequency)).alias("mean"),
            sort_array(collect_list(struct("score", frequency))).alias("histogram"),
        )
    )
    bootstrap_means = resample_means(
        "histogram", col("block") * 2 + flagged.cast("int")
    )
    sign = when(flagged, 1).otherwise(-1)
    gaps = (
        group_stats.withColumn("block", explode(sequence(lit(1), lit(n_blocks))))
        .repartition(n_blocks)
        .select(
            flagged,
            "n",
            "mean",
            "block",
            posexplode(bootstrap_means).alias("draw", "resampled"),
        )
        .groupBy("block", "draw")
        .agg(
            *[
                F.max(value_if_in_group(col("n"), flagged, group)).alias(f"n_{group}")
                for group in TOXICITY_GROUPS
            ],
            F.sum(sign * col("mean")).alias("gap"),
            F.sum(sign * col("resampled")).alias("resampled"),
        )
    )
    sizes = {group: zeroifnull(F.max(f"n_{group}")) for group in TOXICITY_GROUPS}
    has_enough_rows = least(*sizes.values()) >= 2
    return gaps.agg(
        *[size.alias(f"n_{group}") for group, size in sizes.items()],
        when(has_enough_rows, F.max("gap")).alias("gap"),
        when(has_enough_rows, percentile("resampled", 0.025)).alias("gap_low"),
        when(has_enough_rows, percentile("resampled", 0.975)).alias("gap_high"),
    )
