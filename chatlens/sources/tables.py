"""I/O for stage outputs: plain Parquet and CSV directories that each run fully overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace in values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet output of an upstream stage, including nested columns."""
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with the DataFrame as Parquet and read it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by write_csv. Fails if a header does not match the schema."""
    # Unquoted empty fields are always null. A custom nullValue preserves quoted empty strings.
    reader = spark.read.options(**_CSV_DIALECT, multiLine=True, nullValue="\0")
    return reader.csv(path, schema, enforceSchema=False, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the DataFrame as CSV with a header and read it back."""
    df.write.options(**_CSV_DIALECT).csv(path, mode="overwrite")
    return scan_csv(df.sparkSession, path, df.schema)
