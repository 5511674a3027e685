"""Fixed-size samples per moderation category."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, explode, rand, sha2

from chatlens.functions.conversations import conversation_text, message_contents
from chatlens.functions.lists import lookup, names_where
from chatlens.functions.moderation import (
    categories_present,
    category_flags,
    has_any_category,
)
from chatlens.models.scorers import Scorer
from chatlens.operators.reshape import explode_by_position, pad_missing_groups
from chatlens.operators.skew import top_per_group
from chatlens.schema import CATEGORIES, SCORE


def sampled_category_report(
    corpus: DataFrame, scorer: Scorer, sample_size: int = 5_000, seed: int = 0
) -> DataFrame:
    """Estimate each category's mean sentiment by scoring only a simple random sample.

    Each row gets a random sort key, and the rows with the lowest keys are sampled. A pre-filter
    based on population size drops unlikely candidates, so little more than the sample is shuffled.
    """
    category_texts = (
        corpus.filter(has_any_category() & (conversation_text() != ""))
        .select(
            conversation_text().alias("text"), categories_present().alias("categories")
        )
        .select("text", explode("categories").alias("category"))
    )
    counts = dict(category_texts.groupBy("category").count().collect())
    population = lookup(dict.fromkeys(CATEGORIES, 0) | counts, col("category")).cast(
        "long"
    )

    # With this margin, the probability of keeping too few rows is below 1e-30.
    oversample_size = sample_size + 12 * math.sqrt(sample_size) + 150
    candidates = category_texts.withColumn("ticket", rand(seed)).filter(
        col("ticket") * population < oversample_size
    )
    sample = top_per_group(candidates, sample_size, ["category"], ["ticket"])
    scores = scorer.score(sample, col("text")).select("category", SCORE)
    return (
        pad_missing_groups(scores, category=CATEGORIES)
        .groupBy("category", population.alias("population"))
        .agg(count(SCORE).alias("sample_size"), avg(SCORE).alias("est_sentiment"))
    )


def review_sample(corpus: DataFrame, sample_size: int = 50) -> DataFrame:
    """Return a deterministic sample of each category's messages for manual moderation review.

    Selects the messages with the lowest SHA-256 of 'category|conversation_id|message_index', so
    anyone can reproduce the sample. Duplicate keys are resolved by keeping the minimum content.
    """
    arrays = {"content": message_contents()} | {
        name: category_flags(name) for name in CATEGORIES
    }
    message_categories = names_where(
        {category: col(category) for category in CATEGORIES}
    )
    key_cols = ["category", "conversation_id", "message_index"]
    candidates = (
        explode_by_position(
            corpus.filter(has_any_category()), arrays, ["conversation_id"]
        )
        .filter(col("content").isNotNull())
        .withColumn("category", explode(message_categories))
        .groupBy(*key_cols)
        .agg(F.min("content").alias("content"))
        .withColumn("ticket", sha2(concat_ws("|", *key_cols), 256))
    )
    return top_per_group(candidates, sample_size, ["category"], ["ticket"]).drop(
        "place"
    )
