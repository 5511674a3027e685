"""Jobs that conform, write, audit and profile the corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatlens.functions import conversations
from chatlens.functions.moderation import entry_count
from chatlens.operators import audits, conform, language_audit, selection, volume
from chatlens.plans import merging, quarantine
from chatlens.queries.dataset import SOURCES, SOURCE_RENAMES, Dataset, Inputs
from chatlens.schema import ENTRIES, MESSAGE_LANGUAGE_SCHEMA, MESSAGES
from chatlens.sources import tables


def trim_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Project corpus a's messages to their content and role fields."""
    trimmed = conform.trim_messages(Dataset(spark, inputs).table("chats_a"))
    return trimmed.select("conversation_hash", MESSAGES)


def trim_moderation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Project corpus a's moderation entries to the verdict and the eleven shared categories."""
    trimmed = conform.trim_moderation(Dataset(spark, inputs).table("chats_a"))
    return trimmed.select("conversation_hash", ENTRIES)


def rename_key(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List corpus a's conversations with the key column renamed to its canonical name."""
    renamed = conform.rename_key(Dataset(spark, inputs).table("chats_a"))
    return renamed.select("conversation_id", "model", "language", "turn")


def keep_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Select corpus a's metadata columns, excluding texts, verdicts and sender details."""
    columns = ("conversation_hash", "model", "turn", "language", "redacted")
    return conform.keep_columns(Dataset(spark, inputs).table("chats_a"), columns)


def union_corpora(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Conform and union both corpora without writing any output."""
    data = Dataset(spark, inputs)
    return conform.merge_corpora(
        [data.raw(name) for name in SOURCES], SOURCE_RENAMES["a"]
    )


def audited_merge(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the combined corpus and collect per-source counts in the same pass."""
    data = Dataset(spark, inputs)
    corpora = {name: source.read(spark) for name, source in data.sources.items()}
    return merging.audited_merge(corpora, data.output(output_dir, "combined"))


def write_parquet(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export the English conversations as Parquet and return the written rows."""
    data = Dataset(spark, inputs)
    return tables.write_parquet(data.in_language(), data.output(output_dir, "english"))


def scan_stage(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the combined corpus, read it back by path and return size metrics per language."""
    data = Dataset(spark, inputs)
    path = data.output(output_dir, "combined")
    tables.write_parquet(data.corpus(), path)
    return audits.corpus_size(tables.scan_stage(spark, path), by=["language"])


def write_csv(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export each conversation's concatenated text as CSV and return the written rows."""
    path = Dataset(spark, inputs).output(output_dir, "texts")
    return tables.write_csv(conversation_text(spark, inputs), path)


def nest_flat_messages(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Convert a corpus with one row per message to the canonical nested schema and write it."""
    data = Dataset(spark, inputs)
    nested = conform.nest_flat_messages(data.table("conversations"))
    stored = tables.write_parquet(nested, data.output(output_dir, "nested"))
    return stored.select("conversation_id", MESSAGES, "turn")


def quarantine_conversations(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and list the conversations whose messages and verdicts cannot be paired."""
    data = Dataset(spark, inputs)
    result = quarantine.quarantine_conversations(
        data.corpus(), data.output(output_dir, "triage")
    )
    return result.quarantined.select(
        "source",
        "conversation_id",
        "reason",
        conversations.message_count().alias("message_count"),
        entry_count().alias("entry_count"),
    )


def source_schema_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each source's leaf fields, whether the merge keeps them, and their value counts."""
    data = Dataset(spark, inputs)
    inventories = {
        name: audits.field_inventory(data.raw(name), renames)
        for name, renames in SOURCE_RENAMES.items()
    }
    return conform.union_labelled(inventories)


def row_count_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile raw, conformed and merged row counts, and count the English rows."""
    data = Dataset(spark, inputs)
    raw = {
        f"raw_{name}": source.read_raw(spark) for name, source in data.sources.items()
    }
    filters = {
        "conformed_a": col("source") == "a",
        "combined": lit(True),
        data.language.lower(): col("language") == data.language,
    }
    return audits.row_count_audit(raw, data.corpus(), filters)


def repeated_id_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List duplicate IDs in the merged corpus and whether their rows conflict."""
    return audits.find_duplicate_ids(Dataset(spark, inputs).corpus(), SOURCES)


def filter_language(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the conversations whose language is exactly English."""
    return (
        Dataset(spark, inputs)
        .in_language()
        .select("source", "conversation_id", "model", "turn")
    )


def language_filter_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report English messages the language filter drops and non-English messages it keeps."""
    data = Dataset(spark, inputs)
    df = data.sources["a"].read(spark, MESSAGE_LANGUAGE_SCHEMA)
    return language_audit.language_filter_audit(df, data.lexicon(), data.language)


def explode_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per message, with its index within the conversation."""
    messages = selection.explode_messages(Dataset(spark, inputs).corpus())
    return messages.select("conversation_id", "message_index", f"{MESSAGES}.*")


def conversation_text(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Concatenate each conversation's messages into a single string."""
    text = conversations.conversation_text().alias("full_conversation_text")
    return Dataset(spark, inputs).corpus().select("conversation_id", text)


def character_count(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each conversation's character count and estimated token count."""
    df = volume.with_sizes(Dataset(spark, inputs).corpus())
    return df.select("conversation_id", "character_count", "estimated_tokens")


def token_budget(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the tokens to classify per language, and how much a 512-token limit truncates."""
    return volume.token_budget(Dataset(spark, inputs).corpus())
