"""Cluster near-duplicate texts using DartMinHash LSH and exact similarity checks.

Identical texts collapse into one node. Nodes whose signatures match in a band share a bucket and
are candidate pairs. A bucket may hold much of the corpus, so its pairs are never enumerated:

1. Each bucket's pivot is its lowest-weight node. Every node is compared with the most common pivot
   among its buckets. This finds nearly all true clusters, however large, in linear work.
2. Buckets that still span several clusters (`class`) are grouped by their largest cluster into
   comparison groups (`arena`). That cluster's nodes are the group's hosts, and the rest are guests.
   Guest blocks are compared with each other and with host blocks. Hosts already share a cluster, so
   pairs of host blocks are skipped.
3. Before that comparison, large groups are pruned of nodes whose cluster shares too few shingles
   with the other clusters to match, such as pages that only have a template in common.

No candidate pair is lost in these steps, and no task holds more than two blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from chatlens.llm.arrays import lengths_to_offsets, split_batches, to_contiguous_array
from chatlens.llm.dart_minhash import band_keys, dart_signatures
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.llm.shingles import count_shingles, link_similar, numbered_shingles
from chatlens.operators.graph import connected_components
from chatlens.operators.skew import join_skewed
from chatlens.sources.scratch import Materializer, checkpointed, working_tables

# Per-node overhead added to the shingle count, so blocks of very short texts are also bounded.
_NODE_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The metric is weighted Jaccard similarity over shingles of `shingle_words` words, each weighted
    by its count. A pair with similarity s is missed with probability (1 - s**band_size)**bands, by
    default 3 in a million at 0.8. A block holds about `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 250_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster near duplicates and return the id, class_id, class_size and kept flag of each row.

    A cluster is a connected component of matching rows. Its class_id is its smallest document id
    (nulls last), and exactly one row with that id is kept, even if rows are duplicated. Texts
    shorter than a shingle match only if they have the same words, so null, empty and blank texts
    form one cluster. Texts are never truncated, and the threshold is inclusive. Other columns are
    ignored regardless of their names, and empty input returns no rows.
    """
    clusters = _classify(docs, id_column, text_column, similarity)
    return clusters.select(
        col("key.id").alias(id_column), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that near_duplicates marks as kept, with all columns unchanged."""
    kept_keys = (
        _classify(docs, id_column, text_column, similarity).filter("kept").select("key")
    )
    rows = wrap_rows(docs, text_column, key=_row_key(id_column, text_column))
    return unwrap_rows(
        rows.join(kept_keys, "key", "left_semi").dropDuplicates(["key"]), text_column
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build the (id, text digest) row key. Including the id avoids join skew on duplicate texts."""
    digest = unhex(md5(coalesce(col(text_column), lit(""))))
    return struct(col(id_column).alias("id"), digest.alias("digest"))


def _classify(
    docs: DataFrame, id_column: str, text_column: str, config: SimilarityConfig
) -> DataFrame:
    texts = docs.select(
        _row_key(id_column, text_column).alias("key"), col(text_column).alias("text")
    )
    with working_tables(docs.sparkSession, "near-duplicates") as store:
        signatures = store(
            _compute_signatures(texts, config).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        nodes = store(_distinct_texts(signatures))
        buckets = store(_find_candidate_buckets(nodes, store))
        candidate_keys = nodes.join(buckets.select("node").distinct(), "node").select(
            "node", "key"
        )
        candidates = (
            texts.join(candidate_keys, "key").dropDuplicates(["key"]).drop("key")
        )
        linker = _CandidateLinker(store(candidates), config, store)

        pivot_roots = connected_components(linker.links_to_pivots(buckets))
        remaining_edges = linker.remaining_links(_with_classes(buckets, pivot_roots))
        roots = connected_components(pivot_roots.union(remaining_edges))
        return checkpointed(
            _verdicts(signatures, _with_classes(nodes.drop("bands"), roots), store)
        )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (key, weight, bands) for each row, where weight is the shingle count."""

    def hash_batches(batches):
        for batch in split_batches(batches, "text", 2**19):
            hashes, counts, offsets = count_shingles(
                batch["text"], config.shingle_words
            )
            signatures = dart_signatures(
                hashes, counts, offsets, config.bands * config.band_size
            )
            keys = band_keys(signatures, config.bands).ravel()
            bands = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * config.bands, keys
            )
            weights = np.diff(lengths_to_offsets(counts)[offsets])
            yield pa.record_batch(
                {"key": batch["key"], "weight": weights, "bands": bands}
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches, f"key {key_type}, weight long, bands array<long>"
    )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Deduplicate to one node per distinct text, using its first row's number as the node id."""
    first = min_by(struct("row", "key", "weight", "bands"), _row_order("row"))
    nodes = signatures.groupBy("key.digest").agg(
        first.alias("first"), count("*").alias("copies")
    )
    return nodes.select("first.*", "copies").withColumnRenamed("row", "node")


def _row_order(tiebreak_column: str) -> Column:
    return struct(col("key.id").isNull(), col("key.id"), col(tiebreak_column))


def _find_candidate_buckets(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return (bucket, node, weight, pivot) for LSH buckets with more than one node."""
    entries = nodes.select(explode("bands").alias("bucket"), "node", "weight")
    pivot_order = shiftleft("weight", 32) + F.hash("node")
    buckets = entries.groupBy("bucket").agg(
        min_by("node", pivot_order).alias("pivot"), count("*").alias("members")
    )
    candidate_buckets = store(buckets.filter(col("members") > 1))
    return join_skewed(entries, candidate_buckets, "bucket", "members").drop("members")


def _with_classes(df: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = df.join(roots, "node", "left")
    return labelled.withColumn("class", coalesce("root", "node")).drop("root")


def _verdicts(
    signatures: DataFrame, nodes: DataFrame, store: Materializer
) -> DataFrame:
    nodes = store(nodes)
    clusters = nodes.groupBy("class").agg(
        F.min(_row_order("node")).alias("first"), F.sum("copies").alias("class_size")
    )
    by_text = join_skewed(nodes, store(clusters), "class", "class_size")
    by_text = store(by_text.select("key.digest", "copies", "first", "class_size"))
    rows = join_skewed(
        signatures.select("key.digest", "key", "row"), by_text, "digest", "copies"
    )
    is_kept = col("row") == col("first.node")
    return rows.select(
        "key", col("first.id").alias("class_id"), "class_size", is_kept.alias("kept")
    )


@dataclass(frozen=True)
class _CandidateLinker:
    """Verifies candidates by exact similarity. `texts` holds (node, text) for every candidate.

    Both passes assign nodes to comparison groups, as (arena, node, class, weight) rows, and return
    edges between clusters.
    """

    texts: DataFrame
    rule: SimilarityConfig
    store: Materializer

    def links_to_pivots(self, buckets: DataFrame) -> DataFrame:
        guests = (
            buckets.filter(col("node") != col("pivot"))
            .groupBy("node", "weight")
            .agg(mode("pivot", deterministic=True).alias("arena"))
        )
        pivots = guests.select(
            "arena", col("arena").alias("node"), lit(0).alias("weight")
        )
        members = guests.unionByName(pivots.distinct()).withColumn("class", col("node"))
        return self._compare(self._in_blocks(self.store(members)), guests_meet=False)

    def remaining_links(self, buckets: DataFrame) -> DataFrame:
        entries = self.store(buckets)
        cluster_sizes = entries.groupBy("bucket", "class").count()
        bucket_stats = cluster_sizes.groupBy("bucket").agg(
            F.max(struct("count", "class"))["class"].alias("arena"),
            count("*").alias("classes"),
            F.sum("count").alias("members"),
        )
        mixed_buckets = self.store(bucket_stats.filter(col("classes") > 1))
        members = join_skewed(entries, mixed_buckets, "bucket", "members")
        members = self.store(
            members.select("arena", "node", "class", "weight").distinct()
        )
        large_groups = (
            self._in_blocks(members)
            .filter(col("guest_blocks") > 1)
            .select(*members.columns)
        )
        members = members.join(
            self._out_of_reach(self.store(large_groups)), ["arena", "node"], "left_anti"
        )
        return self._compare(self._in_blocks(self.store(members)), guests_meet=True)

    def _out_of_reach(self, members: DataFrame) -> DataFrame:
        """Return members whose cluster shares too few shingles for them to reach the threshold."""
        shingle_words = self.rule.shingle_words

        def list_shingles(batches):
            for batch in split_batches(batches, "text"):
                hashes, offsets = numbered_shingles(batch["text"], shingle_words)
                shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                yield batch.select(["arena", "class"]).append_column(
                    "shingles", shingles
                )

        shingled = members.join(self.texts, "node").mapInArrow(
            list_shingles, "arena long, class long, shingles array<long>"
        )
        cluster_shingles = shingled.select(
            "arena", "class", explode("shingles").alias("shingle")
        ).distinct()
        shingle_stats = cluster_shingles.groupBy("arena", "shingle").agg(
            F.min("class").alias("class"), count("*").alias("classes")
        )
        # A cluster's shared shingle count is its total minus the shingles unique to it.
        cluster_key = struct("arena", "class").alias("party")
        cluster_stats = (
            cluster_shingles.select(
                cluster_key, lit(1).alias("shared"), lit(0).alias("nodes")
            )
            .union(
                shingle_stats.filter(col("classes") == 1).select(
                    cluster_key, lit(-1), lit(0)
                )
            )
            .union(members.select(cluster_key, lit(0), lit(1)))
            .groupBy("party")
            .agg(F.sum("shared").alias("shared"), F.sum("nodes").alias("nodes"))
        )
        joined = join_skewed(
            members.select("*", cluster_key),
            self.store(cluster_stats),
            "party",
            "nodes",
        )
        return joined.filter(col("shared") / col("weight") < self.rule.threshold)

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add each member's block id and its group's block counts. Guest blocks come first."""
        is_guest = col("class") != col("arena")

        def count_blocks(condition: Column) -> Column:
            total_weight = F.sum(
                when(condition, col("weight") + _NODE_WEIGHT).otherwise(0)
            )
            return ceil(total_weight / self.rule.block_shingles)

        groups = members.groupBy("arena").agg(
            count_blocks(is_guest).alias("guest_blocks"),
            count_blocks(~is_guest).alias("host_blocks"),
            count("*").alias("nodes"),
        )
        mixed_groups = self.store(
            groups.filter((col("guest_blocks") > 0) & (col("nodes") > 1))
        )
        block = when(is_guest, pmod(xxhash64("node"), "guest_blocks")).otherwise(
            pmod(xxhash64("node"), "host_blocks") + col("guest_blocks")
        )
        return join_skewed(members, mixed_groups, "arena", "nodes").withColumn(
            "block", block
        )

    def _compare(self, members: DataFrame, guests_meet: bool) -> DataFrame:
        """Compare blocks pairwise and return edges between matching clusters."""
        config, block = self.rule, col("block")
        guest_blocks = col("guest_blocks")
        last_block = col("guest_blocks") + col("host_blocks") - 1
        partners = when(
            block < guest_blocks,
            sequence(lit(0) if guests_meet else guest_blocks, last_block),
        )
        partners = partners.otherwise(sequence(lit(0), guest_blocks - 1))
        # Each block pair compares all its nodes, so a self-pair is only needed in single-block groups.
        block_pairs = (
            members.join(self.texts, "node")
            .withColumn("partner", explode(partners))
            .filter((col("partner") != block) | (last_block == 0))
            .withColumns(
                {"low": least(block, "partner"), "high": greatest(block, "partner")}
            )
            .select("arena", "low", "high", "class", "weight", "text")
        )

        def compare_blocks(block_pair: pa.Table) -> pa.Table:
            weight_order = np.argsort(block_pair["weight"].to_numpy())
            labels = block_pair["class"].to_numpy()[weight_order]
            texts = to_contiguous_array(block_pair["text"]).take(weight_order)
            merged = link_similar(texts, labels, config.shingle_words, config.threshold)
            return pa.table(
                {"class": labels[labels != merged], "linked": merged[labels != merged]}
            )

        grouped = block_pairs.groupBy("arena", "low", "high")
        return grouped.applyInArrow(compare_blocks, "class long, linked long")
