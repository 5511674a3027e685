"""Check that the skew-handling operators match their naive, single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from chatlens.functions.text import words
from chatlens.operators.graph import connected_components
from chatlens.operators.skew import join_skewed, look_up_tokens, running_totals
from chatlens.operators.word_counts import ALL_TEXTS_TOKEN, distinct_words, sum_by_word
from chatlens.sources.small import collect_if_small, create_small_df
from tests.comparing import assert_rows
from tests.samples import random_edge_case_text


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("given_ranges", [False, True])
def test_running_totals_match_plain_window(spark, many_partitions, given_ranges):
    group = when(col("id") % 7 == 1, "rare").when(col("id") % 7 > 1, "hot")
    df = spark.range(500).withColumns({"group": group, "amount": F.hash("id") % 9})
    ranges = floor(-col("id") / 40) if given_ranges else None
    window = Window.partitionBy("group")
    total = F.sum("amount")
    expected = df.select(
        "*", total.over(window.orderBy(desc("id"))), total.over(window)
    )
    result = running_totals(df, ["amount"], [desc("id")], ["group"], ranges)
    assert_rows(result, expected.collect())


@pytest.mark.parametrize("hot_keys", [0, 3, 100])
def test_skewed_join_matches_plain_join(spark, hot_keys):
    skewed_df = spark.range(300).withColumn(
        "key", greatest(col("id") % 30 - 10, lit(0))
    )
    lookup_df = skewed_df.filter("key <> 5").groupBy("key").count()
    expected = skewed_df.join(lookup_df, "key").collect()
    assert_rows(join_skewed(skewed_df, lookup_df, "key", "count", hot_keys), expected)


def test_hot_token_lookup_avoids_partition_skew(spark):
    long_token = "x" * 500
    tokens_df = create_small_df(
        spark,
        [[t] for t in ["the"] * 900 + ["rare", "odd", long_token]],
        "token string",
    )
    lookup_df = create_small_df(
        spark, [("the", 1), ("rare", 2), (long_token, 3)], "token string, value int"
    )
    result = look_up_tokens(tokens_df.repartition(6), lookup_df, hot_keys=1)
    assert_rows(
        result, [("the", 1)] * 900 + [("rare", 2), ("odd", None), (long_token, 3)]
    )
    assert (
        max(size for _, size in result.groupBy(spark_partition_id()).count().collect())
        < 200
    )


def test_collect_if_small_respects_max_bytes(spark):
    df = create_small_df(
        spark, [("x" * 600, [0.0] * 70), (None, None)], "a string, b array<double>"
    )
    assert collect_if_small(df, max_bytes=1000) is None
    assert len(collect_if_small(df, max_bytes=1300)) == 2


def test_word_totals_match_explode_and_group_by(spark):
    rng = random.Random(5)
    rows = [(random_edge_case_text(rng), rng.randrange(9)) for _ in range(400)]
    df = create_small_df(spark, rows, "text string, amount int")
    text_col = col("text")
    unique_words = sort_array(array_distinct(words(text_col)))
    tokens_df = df.select(
        explode(array_append(unique_words, ALL_TEXTS_TOKEN)), "amount"
    )
    expected_totals = tokens_df.groupBy("col").sum("amount").collect()
    assert_rows(sum_by_word(df, text_col, {"amount": col("amount")}), expected_totals)
    expected_words = df.select(text_col, concat_ws(" ", unique_words)).collect()
    assert_rows(df.select(text_col, distinct_words(text_col)), expected_words)


def test_collect_if_small_respects_max_rows(spark):
    assert len(collect_if_small(spark.range(5), max_rows=5)) == 5
    assert collect_if_small(spark.range(6), max_rows=5) is None


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(3).sample(range(10_000), 340)
    chain = nodes[:200]
    star = nodes[200:330]
    ring = nodes[330:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(max(star), node) for node in star] + edges[:5] + [(-1, -1)]
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    result = connected_components(
        create_small_df(spark, edges, "a int, b int"), hot_nodes=2
    )
    assert_rows(result, expected)
