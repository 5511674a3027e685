"""Helpers for passing arbitrarily named input columns through an operator.

The operator receives the text as `text` and all other columns in the `row` struct, so its internal
column names cannot collide with the input's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct


def wrap_rows(
    docs: DataFrame, text_column: str, **internal_columns: Column
) -> DataFrame:
    """Project the input to a `row` struct, a `text` column and the given internal columns."""
    row_struct = struct("*").withField(text_column, lit(None).cast("string"))
    aliased_columns = [column.alias(name) for name, column in internal_columns.items()]
    return docs.select(
        row_struct.alias("row"), col(text_column).alias("text"), *aliased_columns
    )


def unwrap_rows(
    wrapped_df: DataFrame, text_column: str, added_columns: Sequence[str] = ()
) -> DataFrame:
    """Restore the original columns and append `added_columns`, which replace any of the same name.

    The text column is restored only if `wrapped_df` still contains `text`.
    """
    original_columns = []
    for name in wrapped_df.schema["row"].dataType.names:
        if name.lower() == text_column.lower():
            original_columns += (
                [col("text").alias(name)] if "text" in wrapped_df.columns else []
            )
        elif name.lower() not in added_columns:
            original_columns.append(col("row")[name].alias(name))
    return wrapped_df.select(*original_columns, *added_columns)
