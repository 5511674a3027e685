import numpy as np
import pytest

from chatlens.llm.neighbours import build_index, nearest_neighbours
from chatlens.llm.queries import embedding_neighbours
from chatlens.llm.vantage_tree import KnnSearch, VantageTree
from chatlens.sources.small import create_small_df
from tests import brute_force as brute
from tests.comparing import assert_rows


def exact_neighbours(vectors, query_indices, k):
    """Return the top-k row indices and cosine similarities per query, excluding self-matches."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (unit_vectors[query_indices] @ unit_vectors.T).round(12)
    similarities[np.arange(len(query_indices)), query_indices] = -2
    nearest = np.argsort(-similarities, kind="stable")[:, :k]
    return nearest, np.take_along_axis(similarities, nearest, axis=1)


def test_unrelaxed_search_is_exact_and_relaxed_search_is_cheaper_with_bounded_error():
    vectors = np.random.default_rng(0).normal(size=(6000, 6))
    vectors[1000:3000] = vectors[7]
    query_indices = np.arange(0, 6000, 25)
    tree = VantageTree.build(np.arange(6000), vectors)
    nearest, similarities = exact_neighbours(vectors, query_indices, 5)

    exact, relaxed = (
        KnnSearch(tree, query_indices, vectors[query_indices], 5, factor)
        for factor in (1, 3)
    )
    assert exact.results()[1].tolist() == nearest.ravel().tolist()
    assert (
        relaxed.comparisons < exact.comparisons < len(query_indices) * len(vectors) / 2
    )
    assert np.all(1 - relaxed.results()[2] <= 3**2 * (1 - similarities.ravel()) + 1e-9)


def test_shards_and_blocks_do_not_change_the_result(spark):
    vectors = np.random.default_rng(1).integers(1, 4, size=(500, 3)) * [
        1.0,
        np.pi,
        np.e,
    ]
    vectors_df = create_small_df(
        spark, enumerate(vectors.tolist()), "id int, shard array<double>"
    )
    index = build_index(vectors_df, "id", "shard", shard_rows=90)
    neighbours_df = nearest_neighbours(
        index, vectors_df, 3, "id", "shard", relaxation=1, block_rows=200
    )
    unsharded = KnnSearch(
        VantageTree.build(np.arange(500), vectors), np.arange(500), vectors, 3, 1
    )
    assert_rows(
        neighbours_df.drop("rank"),
        list(zip(*(column.tolist() for column in unsharded.results()))),
    )


def test_handles_few_candidates_extreme_magnitudes_and_duplicate_rows(spark):
    rows = [
        (1, [1e200, 0.0]),
        (1, [1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (3, [0.0, 0.0]),
    ]
    vectors_df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    neighbours_df = nearest_neighbours(build_index(vectors_df), vectors_df, 5)
    assert_rows(neighbours_df, [(1, 1, 2, 0.6), (2, 1, 1, 0.6), (2, 2, 1, 0.6)])
    with pytest.raises(ValueError):
        nearest_neighbours(vectors_df, vectors_df, 5, relaxation=0.5)


def test_recall_with_default_relaxation(spark, large_data_dir):
    rows = brute.table(large_data_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    query_indices = np.flatnonzero(ids % 50 == 0)
    nearest, _ = exact_neighbours(vectors, query_indices, 5)
    expected = set(zip(np.repeat(ids[query_indices], 5), ids[nearest.ravel()]))
    actual = (
        embedding_neighbours(spark, large_data_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(expected & set(actual)) >= 0.95 * len(expected)
