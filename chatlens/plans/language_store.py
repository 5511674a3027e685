"""A corpus partitioned by language, so each language can be read or overwritten independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from chatlens.functions.conversations import character_count
from chatlens.schema import CORPUS_SCHEMA

_PARTITION_COLUMN = "language_folder"


class LanguageStore:
    """Canonical rows, partitioned by language. An empty language is stored as null.

    Detected language values are dirty: variants such as "English", "english" and "English ",
    slashes and non-Latin scripts. Partition values are therefore sanitised to be safe on any file
    system, while the original value is preserved in the data files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(self, corpus: DataFrame) -> None:
        """Overwrite the entire store."""
        self._write(corpus, "static")

    def replace_languages(self, corpus: DataFrame) -> None:
        """Overwrite only the partitions for languages present in `corpus`."""
        self._write(corpus, "dynamic")

    def read(self) -> DataFrame:
        return self._scan().drop(_PARTITION_COLUMN)

    def read_language(self, language: str | None) -> DataFrame:
        """Read one language's rows, pruning all other partitions."""
        partition = _partition_value(lit(language or None).cast("string"))
        return (
            self._scan()
            .filter(col(_PARTITION_COLUMN) == partition)
            .drop(_PARTITION_COLUMN)
        )

    def summary(self) -> DataFrame:
        """Return row_count and total_characters for each stored language."""
        total_chars = F.sum(character_count()).alias("total_characters")
        return (
            self.read()
            .groupBy("language")
            .agg(count("*").alias("row_count"), total_chars)
        )

    def _scan(self) -> DataFrame:
        schema = StructType(
            [*CORPUS_SCHEMA, StructField(_PARTITION_COLUMN, StringType())]
        )
        return self._spark.read.schema(schema).parquet(self._path)

    def _write(self, corpus: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to split skewed languages across tasks and coalesce rare ones.
        # A plain write would produce a small file per task and language.
        rebalanced = (
            corpus.select(CORPUS_SCHEMA.names)
            .withColumn("language", nullif("language", lit("")))
            .withColumn(_PARTITION_COLUMN, _partition_value(col("language")))
            .hint("rebalance", _PARTITION_COLUMN)
        )
        writer = rebalanced.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._path, mode="overwrite", partitionBy=_PARTITION_COLUMN)


def _partition_value(language: Column) -> Column:
    """Return a well-formed name unchanged, otherwise its first letters plus a hash suffix."""
    prefix = regexp_extract(language, "[A-Za-z]{1,30}", 0)
    hashed = concat(prefix, lit("-"), md5(language))
    is_well_formed = language.rlike(r"\A[A-Z][a-z]{1,30}\z")
    return when(is_well_formed, language).otherwise(
        coalesce(hashed, lit("no-language"))
    )
