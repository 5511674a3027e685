"""Jobs that test and model the relationship between sentiment and toxicity."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import comparisons, distributions, regression
from chatlens.operators.selection import flag_conversations
from chatlens.operators.volume import with_sizes
from chatlens.queries.dataset import SOURCES, Dataset, Inputs
from chatlens.schema import CATEGORIES


def moments_by_flag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the count, mean and variance of conversation sentiment by entry-level flag."""
    return comparisons.moments_by_flag(Dataset(spark, inputs).scored())


def welch_test(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run Welch's t-test on toxic versus non-toxic sentiment for each chat model."""
    flagged = flag_conversations(Dataset(spark, inputs).scored())
    return comparisons.welch_test(flagged, by=["model"])


def cohens_d(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute Cohen's d for toxic versus non-toxic conversation length, per language."""
    conversations = with_sizes(flag_conversations(Dataset(spark, inputs).corpus()))
    return comparisons.cohens_d(conversations, "character_count", by=["language"])


def conversation_grain_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare toxic and non-toxic conversations, each counted once, per source and overall."""
    return comparisons.source_comparison(
        Dataset(spark, inputs).scored_by_source(), SOURCES
    )


def message_grain_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare flagged and unflagged messages by role (user or assistant)."""
    return comparisons.speaker_comparison(Dataset(spark, inputs).message_scored())


def category_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare flagged and unflagged entries within each of the eleven categories."""
    return comparisons.category_comparison(Dataset(spark, inputs).scored(), CATEGORIES)


def category_vs_clean_tests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Test each category against clean conversations, correcting for multiple comparisons."""
    return comparisons.category_vs_clean_tests(Dataset(spark, inputs).scored())


def user_clustered_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the sentiment gap with a standard error clustered by user."""
    return comparisons.user_clustered_comparison(
        Dataset(spark, inputs).scored_deliveries()
    )


def within_user_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Test for a within-user sentiment difference between toxic and non-toxic conversations."""
    return comparisons.within_user_comparison(
        Dataset(spark, inputs).scored_deliveries()
    )


def distinct_text_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether the sentiment gap persists after deduplicating conversations."""
    return comparisons.distinct_text_comparison(Dataset(spark, inputs).scored())


def length_adjusted_gap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether the sentiment gap persists after controlling for conversation length."""
    return comparisons.length_adjusted_gap(Dataset(spark, inputs).scored())


def document_label_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the toxicity comparison on separately labelled long documents, per language."""
    dataset = Dataset(spark, inputs)
    documents = dataset.table("documents")
    labels = dataset.table("labels")
    return comparisons.document_label_comparison(documents, labels, dataset.lexicon())


def rank_tests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the toxic and non-toxic score distributions with nonparametric rank tests."""
    return distributions.rank_tests(Dataset(spark, inputs).scored())


def polarity_chi_square(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run a chi-square test of independence between conversation polarity and flag status."""
    return distributions.polarity_chi_square(Dataset(spark, inputs).scored())


def bootstrap_gap_interval(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a bootstrap confidence interval for the toxic versus non-toxic sentiment gap."""
    return distributions.bootstrap_gap_interval(Dataset(spark, inputs).scored())


def score_sentiment_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the correlation between each category's confidence score and message sentiment."""
    return regression.score_sentiment_correlation(
        Dataset(spark, inputs).message_scored()
    )


def sentiment_regression(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a linear regression to separate the effects of overlapping categories on sentiment."""
    return regression.sentiment_regression(Dataset(spark, inputs).scored())


def flag_logistic_regression(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the effect of sentiment on the odds of a flag, controlling for length."""
    return regression.flag_logistic_regression(Dataset(spark, inputs).scored())
