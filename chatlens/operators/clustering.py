"""K-means clustering of flagged moderation entries by their category scores."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, count

from chatlens.functions.logits import argmax_label
from chatlens.functions.moderation import category_scores, entry_flags, is_toxic
from chatlens.operators.reshape import explode_by_position
from chatlens.schema import CATEGORIES
from chatlens.sources.scratch import materialize


def moderation_profile_clusters(
    corpus: DataFrame, max_iterations: int = 10
) -> DataFrame:
    """Return the size and centroid of each cluster, labelled with its initial category.

    Each entry is initially assigned to its highest-scoring category, which makes the result
    deterministic and the clusters easy to label; MLlib's k-means only offers random
    initialisation. Ties are broken by category order, and empty clusters are not reinitialised.
    Each iteration runs one aggregation over the materialized points and collects only the eleven
    centroids to the driver.
    """
    arrays = {"flagged": entry_flags()} | {
        name: category_scores(name) for name in CATEGORIES
    }
    entries = explode_by_position(corpus.filter(is_toxic()), arrays).filter("flagged")
    points = materialize(entries.select(*CATEGORIES).dropna(), "points")

    def summarise_clusters(cluster: Column) -> DataFrame:
        return points.groupBy(cluster.alias("start_category")).agg(
            count("*").alias("entry_count"),
            array(*map(avg, CATEGORIES)).alias("centre"),
        )

    clusters, centroids = (
        summarise_clusters(argmax_label(array(*CATEGORIES), CATEGORIES)),
        {},
    )
    for _ in range(max_iterations):
        previous = centroids
        centroids = {row.start_category: row.centre for row in clusters.collect()}
        if centroids == previous:
            break
        clusters = summarise_clusters(_nearest_centroid(centroids))
    return clusters


def _nearest_centroid(centroids: Mapping[str, Sequence[float]]) -> Column:
    names = [name for name in CATEGORIES if name in centroids]

    @arrow_udf("string")
    def assign_cluster(*scores: pa.Array) -> pa.Array:
        points = np.column_stack(scores)
        distances = [np.square(points - centroids[name]).sum(axis=1) for name in names]
        return pa.array(names).take(np.argmin(distances, axis=0))

    return assign_cluster(*CATEGORIES)
