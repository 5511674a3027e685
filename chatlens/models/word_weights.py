"""Inference for linear bag-of-words models, which sum per-word weights over a text.

Words are maximal runs of ASCII letters and digits, lowercased. A weights table has the columns
token (unique) and weights (array<double>).
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from chatlens.functions.text import words
from chatlens.operators.skew import look_up_tokens, with_derived_columns
from chatlens.sources.scratch import ROW_ID
from chatlens.sources.small import MAX_BROADCAST_ROWS, collect_if_small

# Translation table that lowercases ASCII letters, keeps digits and maps other bytes to spaces.
_WORD_CHARACTERS = (string.ascii_letters + string.digits).encode()
_WORD_BYTES = bytes(
    byte if byte in _WORD_CHARACTERS else ord(" ") for byte in range(256)
).lower()


def words_of(phrase: str) -> list[str]:
    """Split a literal phrase, such as a prompt suffix, into words."""
    return phrase.encode().translate(_WORD_BYTES).decode().split()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text in a batch into words. A text with no words yields one empty string."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_WORD_BYTES)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))


def sum_word_weights(
    df: DataFrame,
    text: Column,
    table: DataFrame,
    output_col: str,
    num_logits: int,
    max_words: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the element-wise sum of each text's word weights, or null for null text.

    Every occurrence counts and out-of-vocabulary words are ignored. Small tables are broadcast and
    large ones are joined. Raises ValueError unless every row of `table` has `num_logits` weights.
    """
    table = table.select("token", "weights")
    arrow_table = collect_if_small(table, max_broadcast_rows)
    if arrow_table is None:
        size = array_size("weights")
        _require_width(table.agg(F.min(size), F.max(size)).first(), num_logits)
        return _sum_by_join(df, text, table, output_col, num_logits, max_words)
    _require_width(
        pc.list_value_length(arrow_table["weights"]).unique().to_pylist(), num_logits
    )
    sums = _sum_by_broadcast(text, arrow_table, num_logits, max_words)
    return df.withColumn(output_col, when(text.isNotNull(), sums))


def _sum_by_broadcast(
    text: Column, table: pa.Table, num_logits: int, max_words: int | None
) -> Column:
    vocabulary = table["token"].combine_chunks()
    weights_by_logit = (
        np.asarray(pc.list_flatten(table["weights"])).reshape(-1, num_logits).T.copy()
    )

    @arrow_udf("array<double>")
    def word_weight_sums(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts.fill_null(""))
        tokens = tokens if max_words is None else pc.list_slice(tokens, 0, max_words)
        token_ids = pc.index_in(tokens.flatten(), vocabulary)
        text_indices = np.asarray(
            pc.list_parent_indices(tokens).filter(token_ids.is_valid())
        )
        known_ids = np.asarray(token_ids.drop_null(), dtype=np.intp)
        sums = [
            np.bincount(text_indices, weights[known_ids], len(texts))
            for weights in weights_by_logit
        ]
        offsets = np.arange(len(texts) + 1) * num_logits
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(sums).astype(float).ravel()
        )

    return word_weight_sums(text)


def _sum_by_join(
    df: DataFrame,
    text: Column,
    table: DataFrame,
    output_col: str,
    num_logits: int,
    max_words: int | None,
) -> DataFrame:
    def sum_weights(texts: DataFrame) -> DataFrame:
        tokens = words(col("value"))
        tokens = tokens if max_words is None else F.slice(tokens, 1, max_words)
        return (
            look_up_tokens(texts.select(ROW_ID, explode(tokens).alias("token")), table)
            .filter(col("weights").isNotNull())
            .groupBy(ROW_ID)
            .agg(
                array(*[F.sum(col("weights")[k]) for k in range(num_logits)]).alias(
                    "_sums"
                )
            )
        )

    sums = when(text.isNotNull(), coalesce("_sums", lit([0.0] * num_logits)))
    return (
        with_derived_columns(df, text, sum_weights)
        .withColumn(output_col, sums)
        .drop("_sums")
    )


def _require_width(widths: list[int | None], expected: int) -> None:
    for actual in widths:
        if actual not in (expected, None):
            raise ValueError(
                f"the model must give {expected} logits per text, not {actual}"
            )
