"""Train the two topic models from labelled texts.

Both are naive Bayes models, so training is a single aggregation by word, and the result is a weights
table with the schema that HeadWeights and PromptWeights expect. Texts are deduplicated first so that
a frequently repeated text cannot dominate its topic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, log, struct, when, zeroifnull

from chatlens.functions.logits import PROMPT_SUFFIX
from chatlens.models.topic_models import INTERCEPT
from chatlens.models.word_weights import words_of
from chatlens.operators.topics import PROMPT_TOPICS, TOPICS
from chatlens.operators.word_counts import ALL_TEXTS_TOKEN, sum_by_word
from chatlens.sources.scratch import materialize


def train_head_weights(
    labelled_df: DataFrame,
    topics: Sequence[str] = TOPICS,
    smoothing: float = 1.0,
    min_texts: int = 2,
) -> DataFrame:
    """Train a (token, weights) table from (text, actual_topic) rows, ignoring labels not in `topics`.

    Uses complement naive Bayes (Rennie et al., 2003): a word gets a high weight for a topic when it
    is rare in all other topics, which reduces bias towards the majority class.
    """
    in_scope_df = labelled_df.filter(col("actual_topic").isin(*topics))
    counts_df = _count_texts_per_word(in_scope_df, topics, min_texts).filter(
        col("token") != INTERCEPT
    )
    complement_counts = [
        col("texts") - col("inside")[i] + smoothing for i in range(len(topics))
    ]
    totals = counts_df.agg(*map(F.sum, complement_counts)).first()
    weights = [
        log(lit(total) / count) for count, total in zip(complement_counts, totals)
    ]
    return counts_df.select("token", array(*weights).alias("weights"))


def train_prompt_weights(
    labelled_df: DataFrame,
    topics: Sequence[str] = PROMPT_TOPICS,
    prompt_suffix: str = PROMPT_SUFFIX,
    smoothing: float = 3.0,
    min_texts: int = 2,
) -> DataFrame:
    """Train a (token, cue, weight_0, weight_1) table from (text, actual_topic) rows.

    Each topic is trained one-vs-rest. `smoothing` is a pseudocount added to each word and split
    between the classes in proportion to their total word counts, so rare words stay near neutral.
    """
    counts_df = _count_texts_per_word(
        labelled_df.filter(col("actual_topic").isNotNull()), topics, min_texts
    )
    text_count = col("texts")
    is_word = col("token") != INTERCEPT
    topic_counts = [col("inside")[i] for i in range(len(topics))]
    priors_df = counts_df.filter(is_word).agg(
        *[
            (zeroifnull(F.sum(count)) + 1) / (zeroifnull(F.sum(text_count)) + 2)
            for count in topic_counts
        ]
    )

    def compute_weight(count: Column, prior: float) -> Column:
        log_ratio = log(
            (count + smoothing * prior) / (text_count + smoothing)
        ) - math.log(prior)
        return when(is_word, log_ratio).otherwise(log((count + 1) / (text_count + 2)))

    cue_weights = [
        struct(
            lit(words_of(prompt_suffix.format(topic=topic))[-1]).alias("cue"),
            compute_weight(text_count - count, 1 - prior).alias("weight_0"),
            compute_weight(count, prior).alias("weight_1"),
        )
        for topic, count, prior in zip(topics, topic_counts, priors_df.first())
    ]
    return counts_df.select("token", inline(array(*cue_weights)))


def _count_texts_per_word(
    labelled_df: DataFrame, topics: Sequence[str], min_texts: int
) -> DataFrame:
    """Compute each word's document frequency, overall and per topic. INTERCEPT counts every text."""
    topic_flags = {
        f"topic_{i}": col("actual_topic") == topic for i, topic in enumerate(topics)
    }
    distinct_df = labelled_df.select("actual_topic", "text").distinct()
    counts_df = (
        sum_by_word(distinct_df, col("text"), {"texts": lit(1)} | topic_flags)
        .filter(col("texts") >= min_texts)
        .replace(ALL_TEXTS_TOKEN, INTERCEPT, "token")
        .select("token", "texts", array(*topic_flags).alias("inside"))
    )
    return materialize(counts_df, "word-counts")
