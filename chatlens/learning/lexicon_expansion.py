"""Estimate valences for out-of-lexicon words using label propagation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    zeroifnull,
)

from chatlens.functions.conversations import message_contents
from chatlens.models.word_weights import split_words
from chatlens.operators.skew import MAX_HOT_KEYS
from chatlens.operators.word_counts import ALL_TEXTS_TOKEN, distinct_words, sum_by_word
from chatlens.sources.scratch import ROW_ID, materialize, with_row_ids


def expand_lexicon(
    corpus_df: DataFrame,
    lexicon_df: DataFrame,
    iterations: int = 5,
    min_messages: int = 5,
    common_words: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Return (word, message_count, valence) for out-of-lexicon words that meet `min_messages`.

    Lexicon words keep their valence and all others start at 0. Each iteration assigns each message
    the mean value of its distinct words, then each unlabelled word the mean value of its messages.

    The values of the `common_words` most frequent words are sent to every task, and only rare word
    occurrences are joined. This supports any vocabulary size and avoids skew from hot join keys.
    """

    def collect_common_words(values_df: DataFrame) -> pa.Table:
        top_df = values_df.orderBy(desc("message_count"), "token").limit(common_words)
        return top_df.select("token", "value").toArrow().sort_by("token")

    word_sets_df = with_row_ids(_count_word_sets(corpus_df))
    counts_df = sum_by_word(
        word_sets_df, col("words"), {"message_count": col("copies")}
    )
    vocab_df = counts_df.filter(col("token") != ALL_TEXTS_TOKEN).join(
        lexicon_df, "token", "left"
    )
    values_df = materialize(
        vocab_df.withColumn("value", zeroifnull("valence")), "values"
    )

    # Partition and sort messages by row ID to avoid shuffling their words on every iteration.
    indexed_df = _index_common_words(
        word_sets_df, collect_common_words(values_df)["token"]
    )
    messages_df = indexed_df.repartition(ROW_ID).sortWithinPartitions(ROW_ID).persist()
    try:
        for _ in range(iterations):
            sums_df = _propagate_valences(
                messages_df, values_df, collect_common_words(values_df)
            )
            value = coalesce("valence", col("received") / col("message_count"))
            updated_df = (
                values_df.join(sums_df, "token")
                .withColumn("value", value)
                .drop("received")
            )
            values_df = materialize(updated_df, "values")
    finally:
        messages_df.unpersist()

    candidates_df = values_df.filter(
        col("kind").isNull() & (col("message_count") >= min_messages)
    )
    return candidates_df.select(
        col("token").alias("word"),
        col("message_count").cast("long"),
        col("value").alias("valence"),
    )


def _count_word_sets(corpus_df: DataFrame) -> DataFrame:
    """Count the messages for each distinct word set."""
    return (
        corpus_df.select(explode(message_contents()).alias("content"))
        .select(distinct_words(col("content")).alias("words"))
        .groupBy("words")
        .agg(count("*").alias("copies"))
    )


def _index_common_words(
    word_sets_df: DataFrame, common_tokens: pa.ChunkedArray
) -> DataFrame:
    """Split each word set into `common` (indices into `common_tokens`) and `rare` (other words)."""

    @arrow_udf("common array<int>, rare array<string>")
    def split_by_rarity(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts)
        indices = pc.index_in(tokens.values, common_tokens)
        common_offsets = np.append(0, np.cumsum(indices.is_valid()))[
            tokens.offsets.to_numpy()
        ]
        rare_offsets = tokens.offsets.to_numpy() - common_offsets
        arrays = [
            pa.ListArray.from_arrays(common_offsets, indices.drop_null()),
            pa.ListArray.from_arrays(
                rare_offsets, tokens.values.filter(indices.is_null())
            ),
        ]
        return pa.StructArray.from_arrays(arrays, ["common", "rare"])

    split_df = word_sets_df.withColumn("parts", split_by_rarity("words"))
    return split_df.select(ROW_ID, "copies", "parts.*")


def _propagate_valences(
    messages_df: DataFrame, values_df: DataFrame, common_table: pa.Table
) -> DataFrame:
    """For each token, sum the mean values of the messages containing it into `received`."""
    common_tokens = common_table["token"].combine_chunks()
    common_values = np.asarray(common_table["value"])

    def propagate_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_sums = np.zeros(len(common_values))
        for batch in batches:
            token_ids = np.asarray(batch["common"].values, dtype=np.intp)
            num_rows = len(batch)
            common_rows = np.asarray(pc.list_parent_indices(batch["common"]))
            rare_rows = np.asarray(pc.list_parent_indices(batch["rare"]))
            row_sums = (
                np.bincount(common_rows, common_values[token_ids], num_rows)
                + batch["rare_sum"]
            )
            word_counts = np.bincount(common_rows, minlength=num_rows) + np.bincount(
                rare_rows, minlength=num_rows
            )
            contributions = row_sums / word_counts * batch["copies"]
            common_sums += np.bincount(
                token_ids, contributions[common_rows], len(common_values)
            )
            yield pa.record_batch(
                {"token": batch["rare"].values, "received": contributions[rare_rows]}
            )
        yield pa.record_batch({"token": common_tokens, "received": common_sums})

    rare_sums_df = (
        messages_df.select(ROW_ID, explode("rare").alias("token"))
        .join(values_df, "token")
        .groupBy(ROW_ID)
        .agg(F.sum("value").alias("rare_sum"))
    )
    return (
        messages_df.join(rare_sums_df, ROW_ID, "left")
        .fillna({"rare_sum": 0.0})
        .mapInArrow(propagate_means, "token string, received double")
        .groupBy("token")
        .agg(F.sum("received").alias("received"))
    )
