"""Joins, running totals and top-N queries that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    first,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from chatlens.sources.scratch import ROW_ID, materialize, with_row_ids

# After broadcasting this many keys, each remaining key has less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# Broadcast fewer keys when each key's payload can be as large as a conversation.
_MAX_HOT_VALUES = 1_000
_MAX_UNHASHED_TOKEN_LENGTH = 64


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    join_key: str,
    count_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join rows with a skewed join key to a lookup table with one row per key.

    The table's `count_col` holds each key's frequency in `rows`. The most frequent keys use a
    broadcast join, so only the remaining, evenly distributed rows are shuffled.
    """
    hot_df = broadcast(table.orderBy(desc(count_col), join_key).limit(hot_keys))
    return rows.join(hot_df, join_key).unionByName(
        rows.join(hot_df, join_key, "left_anti").join(table, join_key)
    )


def look_up_tokens(
    rows: DataFrame, table: DataFrame, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left-join rows to a table of any size on `token`, without shuffling the common tokens."""
    # Hash long tokens to bound the broadcast size. Unhashed keys are shorter than a digest, so
    # they cannot collide with one.
    is_short = octet_length("token") < _MAX_UNHASHED_TOKEN_LENGTH
    join_key = when(is_short, col("token")).otherwise(sha2("token", 256)).alias("_key")
    key_counts = rows.groupBy(join_key).agg(count("*").alias("_uses"))
    lookup_df = materialize(
        key_counts.join(table.select("*", join_key).drop("token"), "_key", "left"),
        "tokens",
    )
    return join_skewed(
        rows.select("*", join_key), lookup_df, "_key", "_uses", hot_keys
    ).drop("_key", "_uses")


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add columns that depend only on `value` but require joins or aggregations to compute.

    `derive` receives each distinct value once, as (ROW_ID, value), and returns ROW_ID and the new
    columns. Values that it omits get nulls. No other column of `df` is materialized.
    """
    digest = unhex(sha2(to_json(array(value)), 256)).alias("_digest")
    distinct = df.groupBy(digest).agg(
        first(value).alias("value"), count("*").alias("_rows")
    )
    distinct = with_row_ids(distinct)
    derived = distinct.drop("value").join(
        derive(distinct.select(ROW_ID, "value")), ROW_ID, "left"
    )
    lookup_df = materialize(derived.drop(ROW_ID), "derived")
    joined = join_skewed(
        df.select("*", digest), lookup_df, "_digest", "_rows", _MAX_HOT_VALUES
    )
    return joined.drop("_digest", "_rows")


def running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    ranges: Column | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum, running_<col>, and group total, total_<col>, per column.

    A plain window would sort each group in a single task. Instead, rows are partitioned into
    ranges of similar size, each range is summed independently, and only one subtotal per range and
    group is exchanged. `order` must be unique within a group.

    Range boundaries are sampled unless `ranges` provides a value that is non-decreasing in the
    sort order, such as the hour of a timestamp.
    """
    if ranges is None:
        partitioned = df.repartitionByRange(*by, *order).withColumn(
            "_range", spark_partition_id()
        )
        with_ranges = materialize(partitioned, "ranges")
    else:
        with_ranges = df.withColumn("_range", ranges)
    # A struct join key is null-safe in its fields, so the join preserves null groups.
    keyed = with_ranges.withColumn("_part", struct("_range", *by))

    group_window = Window.partitionBy(*[col("_part")[name] for name in by])
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        keyed.groupBy("_part")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "_part",
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )
    )
    partial_sums = keyed.withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
    )
    return partial_sums.join(offsets, "_part").select(
        *df.columns,
        *[(col(f"running_{c}") + col(f"_{c}")).alias(f"running_{c}") for c in sum_cols],
        *[f"total_{name}" for name in sum_cols],
    )


def top_per_group(
    df: DataFrame, n: int, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top n rows of each group, with a 1-based row number in `place`.

    For n up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
