"""Discover themes in unlabelled texts using latent semantic analysis followed by k-means."""

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from chatlens.functions.lists import list_sum
from chatlens.models.word_weights import split_words
from chatlens.operators.skew import top_per_group
from chatlens.operators.word_counts import ALL_TEXTS_TOKEN, distinct_words, sum_by_word
from chatlens.sources.scratch import materialize

# Hashing words into a fixed number of buckets keeps the model size independent of the vocabulary.
NUM_HASH_BUCKETS = 2**16
POWER_ITERATIONS = 4
CLUSTERS_PER_THEME = 2

_RESULT_SCHEMA = "id long, theme int, top_words array<string>"


def discover_topics(
    texts_df: DataFrame,
    num_themes: int = 10,
    num_dims: int = 16,
    num_top_words: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the 0-based theme index and that theme's top words for each (id, text) row.

    Both are null for a text without words. Short texts share too few words to be clustered
    directly, so they are first projected onto the leading singular vectors of their TF-IDF matrix.
    """
    word_sets_df = texts_df.select("id", distinct_words(col("text")).alias("words"))
    hashed_df = materialize(
        word_sets_df.withColumn("slots", _hash_words("words")), "words"
    )
    has_words = col("words") != ""
    non_empty_df = hashed_df.filter(has_words)
    empty_texts_df = hashed_df.filter(~has_words).to(StructType.fromDDL(_RESULT_SCHEMA))
    if non_empty_df.isEmpty():
        return empty_texts_df

    embeddings_df = materialize(
        _embed(non_empty_df, num_dims, seed).drop("slots"), "points"
    )
    clustered_df = _assign_clusters(embeddings_df, num_themes, seed)

    # One row per theme, so this is safe to broadcast.
    result_df = clustered_df.join(
        broadcast(_rank_theme_words(clustered_df, num_themes, num_top_words)), "theme"
    )
    return result_df.select(empty_texts_df.columns).union(empty_texts_df)


def _hash_words(words_col: str) -> Column:
    @arrow_udf("array<int>")
    def hash_to_buckets(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts)
        encoded = tokens.values.dictionary_encode()
        hashes = [
            zlib.crc32(word.encode()) % NUM_HASH_BUCKETS
            for word in encoded.dictionary.to_pylist()
        ]
        buckets = pa.array(hashes, pa.int32()).take(encoded.indices)
        return pa.ListArray.from_arrays(tokens.offsets, buckets)

    return hash_to_buckets(words_col)


def _embed(hashed_df: DataFrame, num_dims: int, seed: int) -> DataFrame:
    """Add a `point` column with each text's unit-length embedding, using subspace iteration.

    Each iteration multiplies the basis by the document-bucket matrix and its transpose. Buckets
    are weighted by squared inverse document frequency, since in short texts stop words would
    otherwise still dominate the leading components.
    """
    sc = hashed_df.sparkSession.sparkContext
    counts_df = hashed_df.select(explode("slots").alias("slot")).groupBy("slot").count()
    doc_freq = np.clip(_to_bucket_matrix(counts_df), 1, num_docs := hashed_df.count())
    idf_squared = np.log((num_docs + 1) / doc_freq) ** 2

    basis = np.random.default_rng(seed).normal(size=(NUM_HASH_BUCKETS, num_dims))
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(
            _sum_embeddings_by_bucket(hashed_df, basis * idf_squared) * idf_squared
        ).Q
    weights_bc = sc.broadcast(basis * idf_squared)

    @arrow_udf("array<double>")
    def embed_batch(buckets: pa.Array) -> pa.Array:
        offsets = np.arange(len(buckets) + 1) * num_dims
        return pa.ListArray.from_arrays(
            offsets, _points(buckets, weights_bc.value).ravel()
        )

    return hashed_df.withColumn("point", embed_batch("slots"))


def _sum_embeddings_by_bucket(hashed_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """For each hash bucket, sum the embeddings of the texts that contain it."""
    weights_bc = hashed_df.sparkSession.sparkContext.broadcast(weights)
    axis_cols = [f"axis_{k}" for k in range(weights.shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(axis_cols), NUM_HASH_BUCKETS))
        for (buckets,) in (batch.columns for batch in batches):
            row_indices = np.asarray(pc.list_parent_indices(buckets))
            bucket_ids = np.asarray(buckets.flatten())
            for total, axis in zip(sums, _points(buckets, weights_bc.value).T):
                total += np.bincount(bucket_ids, axis[row_indices], NUM_HASH_BUCKETS)
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *sums[:, nonzero_buckets]], ["slot", *axis_cols]
        )

    schema = ", ".join(["slot long", *(f"{axis} double" for axis in axis_cols)])
    return _to_bucket_matrix(
        hashed_df.select("slots")
        .mapInArrow(sum_partition, schema)
        .groupBy("slot")
        .sum(*axis_cols)
    )


def _points(buckets: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Embed each list of hash buckets as the L2-normalised sum of their weight vectors."""
    row_indices = np.asarray(pc.list_parent_indices(buckets))
    bucket_ids = np.asarray(buckets.flatten())
    sums = np.column_stack(
        [np.bincount(row_indices, axis[bucket_ids], len(buckets)) for axis in weights.T]
    )
    return sums / np.maximum(
        np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _to_bucket_matrix(df: DataFrame) -> np.ndarray:
    """Collect (bucket, *values) rows into a dense matrix with one row per hash bucket."""
    bucket_ids, *columns = (column.to_numpy() for column in df.toArrow().columns)
    matrix = np.zeros((NUM_HASH_BUCKETS, len(columns)))
    matrix[bucket_ids] = np.column_stack(columns)
    return matrix


def _assign_clusters(embeddings_df: DataFrame, num_themes: int, seed: int) -> DataFrame:
    """Add a `theme` column with the index of the nearest centroid.

    K-means often splits one true cluster and merges two others. To compensate, fit extra clusters
    and then repeatedly merge the pair with the lowest cost under Ward's criterion.
    """
    clusters = _fit_k_means(embeddings_df, CLUSTERS_PER_THEME * num_themes, seed)

    def ward_cost(pair: tuple[int, int]) -> float:
        (m, a), (n, b) = (clusters[index] for index in pair)
        return m * n / (m + n) * np.sum((a - b) ** 2)

    while len(clusters) > num_themes:
        i, j = min(combinations(range(len(clusters)), 2), key=ward_cost)
        (m, a), (n, b) = clusters[i], clusters.pop(j)
        clusters[i] = (m + n, (m * a + n * b) / (m + n))
    centroids = np.array([centroid for _, centroid in clusters])

    @arrow_udf("int")
    def find_nearest_centroid(batch: pa.Array) -> pa.Array:
        matrix = np.asarray(batch.flatten()).reshape(len(batch), 1, -1)
        return pa.array(
            ((matrix - centroids) ** 2).sum(axis=2).argmin(axis=1), pa.int32()
        )

    return embeddings_df.withColumn("theme", find_nearest_centroid("point"))


def _fit_k_means(
    embeddings_df: DataFrame, k: int, seed: int
) -> list[tuple[int, np.ndarray]]:
    """Fit k-means and return the size and centroid of each non-empty cluster."""
    count, min_point, max_point = embeddings_df.agg(
        F.count("*"), F.min("point"), F.max("point")
    ).first()
    if min_point == max_point:
        # MLlib fails if all points are the same.
        return [(count, np.array(min_point))]
    features_df = embeddings_df.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=k, seed=seed).fit(features_df)
    return [
        (n, c) for n, c in zip(model.summary.clusterSizes, model.clusterCenters()) if n
    ]


def _rank_theme_words(
    clustered_df: DataFrame, num_themes: int, num_top_words: int
) -> DataFrame:
    """Return each theme's most over-represented words, ranked by Pearson residual."""
    theme_flags = {
        f"theme_{theme}": col("theme") == theme for theme in range(num_themes)
    }
    per_word_df = sum_by_word(clustered_df, col("words"), theme_flags)
    counts_df = materialize(
        per_word_df.select("token", array(*theme_flags).alias("counts")), "theme-words"
    )
    theme_sizes = counts_df.filter(col("token") == ALL_TEXTS_TOKEN).first().counts

    observed = col("uses")
    expected = col("texts") * get(lit(theme_sizes), "theme") / sum(theme_sizes)
    residuals_df = (
        counts_df.filter(col("token") != ALL_TEXTS_TOKEN)
        .withColumn("texts", list_sum(col("counts")))
        .select("token", "texts", posexplode("counts").alias("theme", "uses"))
        .filter(observed > 0)
        .withColumn("excess", (observed - expected) / sqrt(expected))
    )
    ranked_words = sort_array(collect_list(struct("place", "token")))
    return (
        top_per_group(
            residuals_df,
            num_top_words,
            ["theme"],
            [desc("excess"), desc(observed), "token"],
        )
        .groupBy("theme")
        .agg(ranked_words["token"].alias("top_words"))
    )
