"""Per-word aggregation over a corpus of texts.

Each Arrow batch is pre-aggregated to one row per distinct word before Spark groups the rows.
This takes just over half the time of exploding every text into one row per word.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from chatlens.models.word_weights import split_words

# Sentinel token that cannot collide with a word. Its row holds the totals over all texts.
ALL_TEXTS_TOKEN = "<every text>"


def sum_by_word(
    df: DataFrame, text: Column, measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each measure, as a double, over the texts containing each word (column `token`).

    A text counts once per distinct word. Null texts are excluded.
    """
    names = list(measures)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, *columns = batch.columns
            vocabulary, text_idx, word_idx = _distinct_text_word_pairs(texts)
            sums = [
                np.append(
                    np.bincount(word_idx, values[text_idx], len(vocabulary)),
                    values.sum(),
                )
                for values in map(np.asarray, columns)
            ]
            tokens = pa.concat_arrays(
                [vocabulary, pa.array([ALL_TEXTS_TOKEN], vocabulary.type)]
            )
            yield pa.record_batch([tokens, *sums], ["token", *names])

    measure_cols = [
        measure.cast("double").alias(name) for name, measure in measures.items()
    ]
    input_df = df.filter(text.isNotNull()).select(text.alias("token"), *measure_cols)
    partial_sums = input_df.mapInArrow(pre_aggregate, input_df.schema).filter(
        col("token") != ""
    )
    return partial_sums.groupBy("token").agg(
        *[F.sum(name).alias(name) for name in names]
    )


def distinct_words(text: Column) -> Column:
    """Return a text's distinct words, sorted and space-separated; '' if it has none or is null."""

    @arrow_udf("string")
    def join_words(texts: pa.Array) -> pa.Array:
        vocabulary, text_idx, word_idx = _distinct_text_word_pairs(texts.fill_null(""))
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocabulary.take(word_idx)), " "
        )

    return join_words(text)


def _distinct_text_word_pairs(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the distinct (text, word) pairs as two index arrays."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    order = np.asarray(pc.sort_indices(encoded.dictionary))
    ranks = order.argsort()[encoded.indices.to_numpy()]
    pairs = np.asarray(pc.list_parent_indices(words)) * len(order) + ranks
    pairs = np.sort(pairs[np.asarray(pc.binary_length(words.values)) > 0])
    text_idx, word_idx = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], max(len(order), 1)
    )
    return encoded.dictionary.take(order), text_idx, word_idx
