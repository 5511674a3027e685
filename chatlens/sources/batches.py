"""An append-only table with atomic batch commits."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlens.sources.filesystem import Location
from chatlens.sources.small import create_small_df

_COMMIT_MARKER = "_COMMITTED"


def batch_folder_name(batch_id: str | int) -> str:
    """Convert a batch name or number to a validated file or directory name."""
    name = f"{batch_id:012d}" if isinstance(batch_id, int) else batch_id
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"the batch name {name!r} is not a plain folder name")
    return name


class BatchTable:
    """A single-writer table stored as one Parquet subdirectory per batch.

    A batch is committed by writing a marker file after the data. Readers ignore uncommitted
    subdirectories and commits are idempotent, so a job can be rerun after failing at any point.
    Batches are ordered by name; numeric ids are zero-padded so that they sort correctly.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        return sorted(
            path.split("/")[-2] for path in self._folder.glob(f"*/{_COMMIT_MARKER}")
        )

    def has(self, batch_id: str | int) -> bool:
        return (self._subfolder(batch_id) / _COMMIT_MARKER).exists()

    def commit(self, batch_id: str | int, df: DataFrame) -> None:
        """Write and commit a batch, unless it is already committed."""
        if not self.has(batch_id):
            batch_dir = self._subfolder(batch_id)
            df.write.parquet(str(batch_dir), mode="overwrite")
            (batch_dir / _COMMIT_MARKER).write_text("")

    def read(self, batch_ids: Sequence[str | int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        names = self.batches() if batch_ids is None else batch_ids
        return self._scan([str(self._subfolder(name)) for name in names])

    def _subfolder(self, batch_id: str | int) -> Location:
        return self._folder / batch_folder_name(batch_id)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
