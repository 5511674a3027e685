"""Spark session configuration helpers for the CLI and built-in jobs."""

import tempfile

from pyspark.sql import SparkSession

from chatlens.sources.scratch import get_checkpoint_dir


def set_default_checkpoint_dir(spark: SparkSession) -> None:
    """On a single machine, let a temporary folder stand in for an unset spark.checkpoint.dir.

    A cluster gets no default, because only its operator knows what all executors can reach.
    """
    sc = spark.sparkContext
    if not get_checkpoint_dir(spark) and sc.master.partition("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatlens-"))


def estimate_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return ceil(total_size / target_size), with spark.sql.shuffle.partitions as the minimum."""
    return max(
        -(-total_size // target_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
