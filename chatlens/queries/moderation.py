"""Jobs that analyse moderation results and the associated users."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import (
    clustering,
    sampling,
    selection,
    users,
    verdicts,
    vocabulary,
)
from chatlens.operators.conform import keep_columns, union_labelled
from chatlens.queries.dataset import SOURCES, Dataset, Inputs
from chatlens.schema import CATEGORIES
from chatlens.sources.tables import write_parquet


def flag_conversations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate each conversation's verdicts into an overall flag and eleven category flags."""
    flagged = selection.flag_conversations(Dataset(spark, inputs).corpus())
    return selection.flag_categories(flagged).select(
        "conversation_id", "flagged", *CATEGORIES
    )


def flag_categories(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate each conversation's verdicts into eleven category flags, keeping its source."""
    flagged = selection.flag_categories(Dataset(spark, inputs).corpus())
    return flagged.select("source", "conversation_id", *CATEGORIES)


def filter_flag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return toxic conversations, defined as those with at least one flagged entry."""
    toxic = selection.filter_flag(
        selection.flag_conversations(Dataset(spark, inputs).corpus())
    )
    return toxic.select("source", "conversation_id", "model", "language")


def filter_category(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the full conversations flagged for hate to a separate corpus."""
    dataset = Dataset(spark, inputs)
    filtered = keep_columns(
        selection.filter_category(dataset.corpus(), dataset.category)
    )
    stored = write_parquet(filtered, dataset.output(output_dir, dataset.category))
    return selection.category_matches(stored, dataset.category)


def explode_moderation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per moderation entry, with its index in the conversation."""
    entries = selection.explode_moderation(Dataset(spark, inputs).corpus())
    return entries.select("conversation_id", "entry_index", "element")


def filter_entries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the moderation entries whose entry-level flag is true."""
    return selection.filter_entries(explode_moderation(spark, inputs), flagged=True)


def flagged_entries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each flagged entry with its message and highest-scoring category."""
    return selection.flagged_entries(Dataset(spark, inputs).corpus())


def count_by_flag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count flagged, unflagged and unmoderated records at entry and conversation grain."""
    return verdicts.count_by_flag(Dataset(spark, inputs).corpus())


def flag_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare toxicity rates across chat models and languages, with confidence intervals."""
    return verdicts.flag_rates(Dataset(spark, inputs).corpus())


def category_cooccurrence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pairwise co-occurrence of moderation categories within conversations."""
    return verdicts.category_cooccurrence(Dataset(spark, inputs).corpus())


def flag_onset(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the cumulative risk of a first flag, censoring conversations that end early."""
    return verdicts.flag_onset(Dataset(spark, inputs).corpus())


def threshold_sweep(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate score thresholds against the moderation service's verdicts, per category."""
    return verdicts.threshold_sweep(Dataset(spark, inputs).corpus())


def second_opinion_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure agreement between the flags and a second toxicity service, per language."""
    return verdicts.second_opinion_agreement(Dataset(spark, inputs).deliveries())


def verdict_revisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure how often a conversation's flag changes when it is redelivered and re-moderated."""
    return verdicts.verdict_revisions(Dataset(spark, inputs).deliveries())


def verdict_consistency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report mismatches between overall and category flags, per source and service version."""
    dataset = Dataset(spark, inputs)
    return union_labelled(
        {src: verdicts.verdict_consistency(dataset.raw(src)) for src in SOURCES}
    )


def flagged_words(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the words that distinguish flagged from unflagged English messages."""
    return vocabulary.flagged_words(Dataset(spark, inputs).in_language())


def review_sample(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Draw a deterministic sample of fifty messages per category for manual verdict review."""
    return sampling.review_sample(Dataset(spark, inputs).corpus())


def moderation_profile_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster flagged entries by their eleven category scores to find common harm profiles."""
    return clustering.moderation_profile_clusters(Dataset(spark, inputs).corpus())


def user_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank users by toxic conversation count, with the cumulative share at each rank."""
    return users.user_profiles(Dataset(spark, inputs).deliveries())


def approx_distinct_users(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute approximate distinct user counts per category, by month and overall."""
    return users.approx_distinct_users(Dataset(spark, inputs).deliveries())


def shared_prompt_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find groups of users connected by shared flagged prompts."""
    return users.shared_prompt_groups(Dataset(spark, inputs).deliveries())
