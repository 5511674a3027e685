"""Shared streaming components: the file source and a base job that resumes from checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chatlens.schema import CORPUS_SCHEMA, require_fields, to_source_schema
from chatlens.sources.footers import file_has_fields

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


def read_corpus_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType = CORPUS_SCHEMA,
    renames: Mapping[str, str] | None = None,
    **options: object,
) -> DataFrame:
    """Stream Parquet files from a directory, conforming them to the schema on read.

    Each file is validated as it is read; a missing field fails the batch with an error naming the
    file and field. This requires the directory to be readable by Arrow too (see
    sources.filesystem.resolve_arrow_path). SchemaError is raised immediately if the directory's
    existing schema is incompatible. Options such as maxBytesPerTrigger are passed to Spark's file
    source.
    """
    source_schema = to_source_schema(schema, renames or {})
    try:
        require_fields(
            spark.read.parquet(source_dir).schema, source_schema, source=source_dir
        )
    except AnalysisException as error:
        if error.getCondition() != _NO_FILES_ERROR_CLASS:
            raise
    stream = (
        spark.readStream.schema(source_schema).options(**options).parquet(source_dir)
    )
    return stream.filter(file_has_fields(source_schema)).toDF(*schema.names)


def delivered_within(delay: timedelta) -> Column:
    """Return whether `received_at` is 0 to `delay` after `started_at`, inclusive. Never null."""
    started_at = col("started_at")
    return coalesce(
        col("received_at").between(started_at, started_at + lit(delay)), lit(False)
    )


class StreamJob(ABC):
    """Base class for jobs that can restart at any point without losing or duplicating rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Run in the background, with a trigger such as processingTime='5 minutes'."""
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/_progress/{name}"
            )
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
