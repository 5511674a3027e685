"""Conform corpora with different schemas to the canonical schema.

These operators work on any DataFrame. For Parquet files, chatlens.sources.corpora applies the
same transformations at read time.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from chatlens.schema import CORPUS_SCHEMA, ENTRIES, MESSAGES, require_fields


def trim_messages(df: DataFrame) -> DataFrame:
    """Keep only content and role in each message. Order and null messages are preserved."""
    return _trim(df, MESSAGES)


def trim_moderation(df: DataFrame) -> DataFrame:
    """Keep only the overall flag and the eleven category flags and scores in each entry."""
    return _trim(df, ENTRIES)


def rename_key(
    df: DataFrame,
    old_name: str = "conversation_hash",
    new_name: str = "conversation_id",
) -> DataFrame:
    """Rename the ID column to its canonical name; a no-op if `old_name` does not exist."""
    return df.withColumnsRenamed({old_name: new_name})


def keep_columns(
    df: DataFrame, names: Collection[str] = tuple(CORPUS_SCHEMA.names)
) -> DataFrame:
    """Drop all columns not in `names`, preserving the existing column order."""
    return df.select(*[f"`{name}`" for name in df.columns if name in names])


def conform(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns and apply the canonical schema. Raises SchemaError if a field is missing."""
    renamed = df.withColumnsRenamed(dict(renames or {}))
    require_fields(renamed.schema, CORPUS_SCHEMA)
    return renamed.to(CORPUS_SCHEMA)


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicates. Fails if a column is missing."""
    return reduce(lambda acc, corpus: acc.unionByName(corpus), corpora)


def union_labelled(
    corpora: Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union the inputs as in union_corpora, prepending a column with each row's source name."""
    return union_corpora(
        *[df.select(lit(name).alias(label_col), "*") for name, df in corpora.items()]
    )


def merge_corpora(
    corpora: Sequence[DataFrame], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform each corpus and union the results, without a shuffle."""
    return union_corpora(*[conform(corpus, renames) for corpus in corpora])


def nest_flat_messages(flat_messages: DataFrame) -> DataFrame:
    """Aggregate rows of (conv_id, turn, role, text) into canonical conversations.

    Messages are sorted by turn, role and text, nulls last, so input order is irrelevant. In the
    output, `turn` is the number of user messages, and columns missing from the flat log are null.
    Each collected group is a single conversation, which has to fit in one output row anyway.
    """
    sort_key = [
        part
        for name in ("turn", "role", "text")
        for part in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    messages = transform(
        sort_array(collect_list(struct(*sort_key))),
        lambda row: struct(row["text"].alias("content"), row["role"].alias("role")),
    )
    nested = flat_messages.groupBy(
        col("conv_id").cast("string").alias("conversation_id")
    ).agg(messages.alias(MESSAGES), count_if(col("role") == "user").alias("turn"))
    return nested.to(CORPUS_SCHEMA)


def _trim(df: DataFrame, column: str) -> DataFrame:
    canonical = CORPUS_SCHEMA[column]
    require_fields(df.schema, StructType([canonical]))
    return df.to(
        StructType(
            [canonical if field.name == column else field for field in df.schema]
        )
    )
