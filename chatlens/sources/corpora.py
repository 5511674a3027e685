"""Readers that conform Parquet corpora with different schemas to a common schema."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlens.schema import CORPUS_SCHEMA, require_fields, to_source_schema
from chatlens.sources.filesystem import Location
from chatlens.sources.footers import require_fields_in_files


def scan_shards(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the listed Parquet files into one DataFrame, using the source schema.

    Other files in the same directory are ignored. Spark raises an error naming any missing file.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("give the shards as a non-empty list of paths")
    return spark.read.options(
        ignoreMissingFiles=False, ignoreCorruptFiles=False
    ).parquet(*paths)


@dataclass(frozen=True)
class CorpusSource:
    """A corpus's file paths and its source-to-canonical column name mapping.

    The requested schema is passed to the Parquet reader, which matches nested fields by name. Extra
    fields are therefore never decoded, arrays are not rebuilt, and nested column pruning still
    applies to queries on the conformed corpus. Extra fields may differ between files.
    """

    paths: Sequence[str]
    renames: Mapping[str, str] = field(default_factory=dict)

    def read_raw(self, spark: SparkSession) -> DataFrame:
        """Read the corpus with its source schema."""
        return scan_shards(spark, self.paths)

    def read(
        self, spark: SparkSession, schema: StructType = CORPUS_SCHEMA
    ) -> DataFrame:
        """Read the corpus with the given schema. Raises SchemaError if any file is incompatible."""
        read_schema = self.validate(spark, schema)
        return spark.read.schema(read_schema).parquet(*self.paths).toDF(*schema.names)

    def validate(
        self, spark: SparkSession, schema: StructType = CORPUS_SCHEMA
    ) -> StructType:
        """Validate every file against the schema and return the schema with source column names."""
        actual_schema = self.read_raw(spark).schema
        renames = {
            old: new for old, new in self.renames.items() if old in actual_schema.names
        }
        read_schema = to_source_schema(schema, renames)
        if len(self.paths) == 1 and Location(spark, self.paths[0]).is_file():
            require_fields(actual_schema, read_schema, source=self.paths[0])
        else:
            require_fields_in_files(spark, self.paths, read_schema)
        return read_schema

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a hash of the column renames and each file's name, size and modification time."""
        files = sorted(
            file for path in self.paths for file in Location(spark, path).files()
        )
        return hashlib.sha256(
            repr((files, sorted(self.renames.items()))).encode()
        ).hexdigest()
