"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are hash-partitioned by id and vector, so only exact duplicates are forced into the same shard.
Every query block is searched against every shard, and the results are merged into a top k per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from chatlens.llm.arrays import to_contiguous_array
from chatlens.llm.vantage_tree import KnnSearch, VantageTree
from chatlens.operators.skew import top_per_group
from chatlens.session import estimate_num_partitions
from chatlens.sources.scratch import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
RELAXATION = 2.0

_BLOCK_SCHEMA = "dimension int, ids binary, vectors binary"


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index with one row per tree, each holding about `shard_rows` vectors.

    The index can be stored like any table. Every valid row is indexed, including duplicates. A row
    is invalid if its id is null, or its vector is null, empty, all zeros, or has a null or
    non-finite component. Other columns are ignored.
    """

    def build_tree(table: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_matrix(table))
        tree_fields = {"shard": table["part"][0].as_py(), "radii": tree.radii.tobytes()}
        return pa.Table.from_pylist(
            [tree_fields | _serialize_block(tree.ids, tree.vectors)]
        )

    shards = _partition_vectors(
        _filter_valid_vectors(vectors, id_column, vector_column), shard_rows
    )
    return materialize(
        shards.applyInArrow(build_tree, f"shard long, radii binary, {_BLOCK_SCHEMA}"),
        "index",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    relaxation: float = RELAXATION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to k nearest neighbours of each valid query.

    The score is the cosine similarity in double precision, with ties broken by the smaller id. A
    `relaxation` of 1 gives exact results, and larger values prune more (see vantage_tree.KnnSearch).
    A query never matches its own id and is only compared with vectors of the same dimension.
    Queries are deduplicated by id, keeping the lexicographically smallest vector. An empty index or
    query set returns no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation must both be at least 1")

    def serialize_queries(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_serialize_block(*_to_matrix(table))])

    def search_shards(batches):
        for batch in batches:
            for row in range(len(batch)):
                shard = batch["tree"][row].as_py()
                block = batch["block"][row].as_py()
                tree = VantageTree(
                    *_deserialize_block(shard), np.frombuffer(shard["radii"])
                )
                neighbours = KnnSearch(
                    tree, *_deserialize_block(block), k, relaxation
                ).results()
                yield pa.record_batch(list(neighbours), ["query_id", "vec_id", "score"])

    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    valid_queries = materialize(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector")), "queries"
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = _partition_vectors(valid_queries, block_rows).applyInArrow(
        serialize_queries, _BLOCK_SCHEMA
    )
    shard_queries = blocks.select(
        explode(sequence(lit(0).cast("long"), lit(num_shards - 1))).alias("shard"),
        struct("*").alias("block"),
    )
    trees = index.select("shard", struct("*").alias("tree"))

    # The search is CPU-heavy for its input size, so set the task count instead of relying on AQE.
    num_tasks = estimate_num_partitions(index.sparkSession, num_shards, 1)
    pairs = trees.repartition(num_tasks, "shard").join(
        shard_queries.repartition(num_tasks, "shard"), "shard"
    )
    pairs = pairs.filter(col("tree.dimension") - col("block.dimension") == 0)
    candidates = pairs.mapInArrow(
        search_shards, "query_id long, vec_id long, score double"
    )
    top_k = top_per_group(candidates, k, ["query_id"], [desc("score"), "vec_id"])
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so one comparison rules out both.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    no_nulls = ~exists("vector", isnull)
    return vectors.filter(
        col("id").isNotNull() & no_nulls & (max_abs > 0) & (max_abs < np.inf)
    )


def _partition_vectors(df: DataFrame, rows_per_partition: int):
    """Group rows by hash partition and vector dimension."""
    num_partitions = max(-(-df.count() // rows_per_partition), 1)
    keys = {
        "part": pmod(xxhash64("id", "vector"), num_partitions),
        "length": size("vector"),
    }
    return df.withColumns(keys).groupBy(*keys)


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), to_contiguous_array(
        table["vector"]
    ).flatten().to_numpy().reshape(len(table), -1)


def _serialize_block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    dimension = np.int32(vectors.shape[1])
    return {"dimension": dimension, "ids": ids.tobytes(), "vectors": vectors.tobytes()}


def _deserialize_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(block["vectors"]).reshape(-1, block["dimension"])
    return np.frombuffer(block["ids"], np.int64), vectors
