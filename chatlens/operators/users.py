"""User-level analyses. These require the delivery columns user_hash and started_at.

A shared gateway can account for much of a corpus. To limit this skew, rows are always
pre-aggregated map-side or by a finer-grained key before grouping by user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    sha2,
    try_divide,
    xxhash64,
)

from chatlens.functions.conversations import message_contents, message_roles
from chatlens.functions.moderation import (
    categories_present,
    entry_flags,
    has_any_category,
    is_toxic,
)
from chatlens.functions.times import month_start
from chatlens.operators.graph import connected_components
from chatlens.operators.reshape import explode_by_position
from chatlens.operators.skew import join_skewed, running_totals
from chatlens.sources.scratch import materialize


def user_profiles(deliveries: DataFrame) -> DataFrame:
    """Rank users by toxic conversation count, with the cumulative share of toxic conversations."""
    users = (
        deliveries.filter(col("user_hash").isNotNull())
        .groupBy("user_hash", col("started_at").cast("date").alias("day"))
        .agg(count("*").alias("rows"), count_if(is_toxic()).alias("toxic"))
        .groupBy("user_hash")
        .agg(
            F.sum("rows").alias("conversation_count"),
            F.sum("toxic").alias("toxic_count"),
            count("day").alias("active_days"),
        )
    )
    order = [desc("toxic_count"), "user_hash"]
    ranked = running_totals(
        users.withColumn("users", lit(1)), ["users", "toxic_count"], order
    )
    return ranked.select(
        *users.columns,
        col("running_users").alias("place"),
        try_divide("running_toxic_count", "total_toxic_count").alias(
            "cumulative_share"
        ),
    )


def approx_distinct_users(deliveries: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count conversations and estimate distinct users per category, by month and overall.

    Overall rows have a null chat_month. The estimate uses a HyperLogLog sketch, with a standard
    error of 0.6% at the default precision.
    """
    sketch = hll_sketch_agg(xxhash64("user_hash"), precision_bits)
    monthly = (
        deliveries.dropna(subset=["user_hash", "started_at"])
        .filter(has_any_category())
        .withColumn("category", explode(categories_present()))
        .groupBy("category", month_start(col("started_at")).alias("chat_month"))
        .agg(count("*").alias("rows"), sketch.alias("users"))
    )
    grouping_sets = [["category", "chat_month"], ["category"]]
    return monthly.groupingSets(grouping_sets, "category", "chat_month").agg(
        F.sum("rows").alias("conversation_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def shared_prompt_groups(deliveries: DataFrame, min_length: int = 40) -> DataFrame:
    """Group users into connected components, linking those who sent the same flagged prompt.

    Each sender has an edge only to the prompt's first_sender (its minimum user_hash). This yields
    the same components as linking every pair, with at most one edge per sender of each prompt.
    """
    arrays = {
        "content": message_contents(),
        "role": message_roles(),
        "flagged": entry_flags(),
    }
    toxic = deliveries.filter(col("user_hash").isNotNull() & is_toxic())
    flagged_prompts = (
        explode_by_position(toxic, arrays, ["user_hash"])
        .filter(
            col("flagged") & (col("role") == "user") & (length("content") >= min_length)
        )
        .select("user_hash", sha2("content", 256).alias("prompt"))
    )
    user_prompts = materialize(flagged_prompts.distinct(), "prompts")
    prompt_stats = user_prompts.groupBy("prompt").agg(
        F.min("user_hash").alias("first_sender"), count("*").alias("senders")
    )
    edges = join_skewed(user_prompts, prompt_stats, "prompt", "senders").select(
        "user_hash", "first_sender"
    )
    edges = materialize(edges, "senders")
    roots = connected_components(edges).withColumnRenamed("node", "user_hash")

    # Attribute each prompt only to its first_sender to avoid double counting in group totals.
    members = (
        edges.groupBy("user_hash")
        .agg(count_if(col("user_hash") == col("first_sender")).alias("prompts"))
        .join(roots, "user_hash", "left")
        .select("user_hash", coalesce("root", "user_hash").alias("group_id"), "prompts")
    )
    members = materialize(members, "members")
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("prompts").alias("group_prompts")
    )
    joined = join_skewed(members, group_stats, "group_id", "group_size")
    return joined.select("user_hash", *group_stats.columns)
