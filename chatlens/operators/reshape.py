"""Reshaping utilities shared by several reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, lit, posexplode_outer


def explode_by_position(
    df: DataFrame,
    arrays: Mapping[str, Column],
    keep: Sequence[Column | str] = (),
    index: str = "message_index",
) -> DataFrame:
    """Explode the first array and select the element at the same index from each other array.

    Shorter arrays yield nulls. Arrays are aligned within each row without a join, so rows with
    duplicate IDs are never mixed.
    """
    passthrough_cols = df.select(*keep).columns
    first_col, *other_cols = arrays
    arrays_df = df.select(
        *keep, *[values.alias(name) for name, values in arrays.items()]
    )
    # A plain posexplode makes Spark infer a filter on the array size, evaluating the array twice.
    exploded = arrays_df.select(
        "*", posexplode_outer(first_col).alias(index, "_element")
    )
    return exploded.filter(col(index).isNotNull()).select(
        *passthrough_cols,
        index,
        col("_element").alias(first_col),
        *[get(name, index).alias(name) for name in other_cols],
    )


def pad_missing_groups(df: DataFrame, **group_values: Sequence) -> DataFrame:
    """Append a row for each combination of the given column values, with other columns null.

    Aggregates skip nulls, so a later groupBy includes empty groups without affecting the others.
    """
    if not group_values:
        return df
    groups = df.sparkSession.range(1, numPartitions=1)
    for name, values in group_values.items():
        groups = groups.withColumn(name, explode(lit(list(values))))
    return df.unionByName(groups.select(*group_values), allowMissingColumns=True)
