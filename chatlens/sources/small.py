"""Fast paths that are only safe for small datasets, guarded by size checks."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 * 2**20


def collect_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it is too large to broadcast.

    Row count and size are computed on the executors, so a large table never reaches the driver.
    """
    size = zeroifnull(F.sum(_estimate_bytes(struct("*"), df.schema)))
    row_count, size = df.coalesce(1).limit(max_rows + 1).agg(count("*"), size).first()
    return (
        df.toArrow().combine_chunks()
        if row_count <= max_rows and size <= max_bytes
        else None
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as eight bytes of overhead plus its contents."""
    overhead = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            overhead,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return coalesce(
            aggregate(
                value, overhead, lambda acc, x: acc + _estimate_bytes(x, element_type)
            ),
            overhead,
        )
    if isinstance(data_type, StringType | BinaryType):
        return overhead + zeroifnull(octet_length(value))
    return overhead
