"""Working space in the shared folder that the cluster names in spark.checkpoint.dir."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from chatlens.sources.filesystem import Location, OwnedFolder
from chatlens.sources.tables import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROW_ID = "_row_id"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the checkpoint directory shared by all executors, or None if it is not set."""
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory shared by all executors and deleted when the application exits."""
    return str(_create_owned_folder(spark, purpose))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and, unlike a cache, survives executor loss. Generated row ids and
    partition ids are stable afterwards.
    """
    return write_parquet(df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ROW_ID that is stable across retries, so it is safe to use as a join key."""
    return materialize(df.withColumn(ROW_ID, monotonically_increasing_id()), "numbered")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a checkpoint, which Spark's cleaner can delete once unused."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_require_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes large intermediate tables scoped to the `with` block.

    The tables are deleted on exit, so the final result must be persisted elsewhere.
    """
    folder = _create_owned_folder(spark, purpose)
    table_ids = itertools.count()

    def write_temp_table(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield write_temp_table
    finally:
        folder.remove()


def _create_owned_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    root = Location(spark, _require_checkpoint_dir(spark))
    folder = OwnedFolder(root, f"chatlens-{purpose}-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder


def _require_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return checkpoint_dir
