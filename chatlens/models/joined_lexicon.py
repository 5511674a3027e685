"""Sentiment scoring with joins and window functions, for any lexicon size and no Python UDFs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    lit,
    lower,
    posexplode,
    signum,
    when,
    zeroifnull,
)

from chatlens.functions import polarity as rule
from chatlens.functions.lists import lookup
from chatlens.functions.text import lexicon_tokens
from chatlens.models.scorers import TEXT_KEY, RelationalScorer, table_digest
from chatlens.operators.skew import look_up_tokens, with_derived_columns
from chatlens.sources.scratch import ROW_ID


class JoinedLexicon(RelationalScorer):
    """Explodes texts into tokens, joins them to the lexicon and aggregates the hits by text.

    The most frequent tokens are looked up by broadcast to avoid partition skew. This scorer
    materializes intermediate tables, so on a stream it must be applied per micro-batch.
    """

    def __init__(self, table: DataFrame):
        self._table = table

    @cached_property
    def fingerprint(self) -> str:
        return f"standard {table_digest(self._table)}"

    def score_texts(self, texts: DataFrame) -> DataFrame:
        text = col("text")
        return (
            texts.withColumns(
                {
                    "mixed_case": text.rlike("[a-z]"),
                    "emphasis": rule.punctuation_emphasis(text),
                }
            )
            .select("*", posexplode(lexicon_tokens(text)).alias("position", "spelling"))
            .withColumn("token", lower("spelling"))
            .drop("text")
            .transform(look_up_tokens, self._table)
            .filter(col("kind").isNotNull() | (col("token") == rule.CONTRAST_WORD))
            .withColumn("adjusted", _adjusted_valence())
            .groupBy(*TEXT_KEY)
            .agg(
                rule.compound_score(F.sum("adjusted"), F.max("emphasis")).alias("score")
            )
        )

    def match(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `token_count` and `matches` (tokens that have a valence, including duplicates)."""

        def find_matches(texts: DataFrame) -> DataFrame:
            return (
                texts.select(
                    ROW_ID, explode(lexicon_tokens(col("value"))).alias("token")
                )
                .withColumn("token", lower("token"))
                .transform(look_up_tokens, self._table)
                .filter(col("valence").isNotNull())
                .groupBy(ROW_ID)
                .agg(collect_list("token").alias("matches"))
            )

        return with_derived_columns(df, text, find_matches).select(
            *df.columns,
            zeroifnull(array_size(lexicon_tokens(text))).alias("token_count"),
            coalesce("matches", array()).alias("matches"),
        )


def _adjusted_valence() -> Column:
    cased_token = col("spelling")
    valence = col("valence")
    text_window = Window.partitionBy(*TEXT_KEY)
    ordered_window = text_window.orderBy("position")
    has_caps_boost = (
        col("mixed_case") & cased_token.rlike("[A-Z]") & ~cased_token.rlike("[a-z]")
    )
    boost = when(has_caps_boost, rule.CAPITALS_BOOST).otherwise(0.0)
    factor = rule.contrast_factor(text_window)

    # Rows are already filtered to hits, so any modifier in range is in the previous three rows.
    for offset in range(1, len(rule.DECAY_BY_DISTANCE) + 1):
        kind = lag("kind", offset).over(ordered_window)
        distance = col("position") - lag("position", offset).over(ordered_window)
        decay = get(lit(list(rule.DECAY_BY_DISTANCE)), distance - 1)
        boost += zeroifnull(lookup(rule.MODIFIER_STEP, kind) * decay)
        factor *= when(
            (kind == "negator") & decay.isNotNull(), rule.NEGATION_FACTOR
        ).otherwise(1)
    return (valence + signum(valence) * boost) * factor
