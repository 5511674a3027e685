"""The sentiment scorer interface, with base classes for Arrow batch and join-based scorers."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from chatlens.operators.skew import with_derived_columns
from chatlens.schema import SCORE
from chatlens.sources.scratch import ROW_ID

BatchFunction = Callable[[pa.Array], pa.Array]

# Composite key of a text: its row id and its position in that row's array.
TEXT_KEY = (ROW_ID, "item")


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with '' and invalid UTF-8, which would otherwise fail the job, with U+FFFD."""
    filled = texts.fill_null("")
    try:
        filled.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = filled.cast(pa.large_binary()).to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in raw_texts], texts.type)
    return filled


def lower_case(strings: pa.Array) -> pa.Array:
    """Lowercase strings as Spark and Python do. Arrow differs for dotted I and final sigma."""
    needs_fallback = pc.match_substring_regex(strings, "[İΣ]")
    fallback = pa.array(
        [text.lower() for text in strings.filter(needs_fallback).to_pylist()],
        strings.type,
    )
    return pc.replace_with_mask(pc.utf8_lower(strings), needs_fallback, fallback)


def table_digest(table: pa.Table | DataFrame) -> str:
    """Return an order-independent hash of a lexicon's rows."""
    if isinstance(table, pa.Table):
        content = table.sort_by("token").to_pydict()
    else:
        content = table.agg(
            F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20)"))
        ).first()
    return hashlib.sha256(repr(content).encode()).hexdigest()


class Scorer(ABC):
    """Scores each text from -1 to 1, rounded to four decimals. Null or empty text scores null."""

    @property
    @abstractmethod
    def fingerprint(self) -> str:
        """An identifier for the rule set and lexicon, used to detect stale stored scores."""

    @abstractmethod
    def score(self, df: DataFrame, text: Column, output_col: str = SCORE) -> DataFrame:
        """Add a column with the score of each row's text."""

    @abstractmethod
    def score_each(self, df: DataFrame, texts: Column, output_col: str) -> DataFrame:
        """Add an array column with the score of each element of `texts`, in the same order."""


class BatchScorer(Scorer):
    """A scorer that needs no shuffle and therefore also supports streaming DataFrames.

    `start` is called once per task and returns a function from non-null strings to float scores.
    """

    def __init__(self, start: Callable[[], BatchFunction]):
        self._start = start

    def score(self, df: DataFrame, text: Column, output_col: str = SCORE) -> DataFrame:
        init_scorer = self._start

        @arrow_udf("float")
        def sentiment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_batch = init_scorer()
            for texts in batches:
                yield score_batch(sanitize_texts(texts))

        # The coalesce lets Spark infer from the text alone whether the score is null. Otherwise,
        # a downstream null filter on the score would be pushed down and evaluate the UDF twice.
        non_null_score = coalesce(sentiment(text), lit(0).cast("float"))
        return df.withColumn(output_col, when(text != "", non_null_score))

    def score_each(self, df: DataFrame, texts: Column, output_col: str) -> DataFrame:
        init_scorer = self._start

        @arrow_udf("array<float>")
        def sentiments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_batch = init_scorer()
            for batch in batches:
                flat_texts = sanitize_texts(batch.values)
                scores = pc.if_else(
                    pc.equal(flat_texts, ""), None, score_batch(flat_texts)
                )
                yield pa.ListArray.from_arrays(
                    batch.offsets, scores, mask=batch.is_null()
                )

        return df.withColumn(output_col, sentiments(texts))


class RelationalScorer(Scorer):
    """A scorer that explodes texts into rows and joins the scores back to the input."""

    @abstractmethod
    def score_texts(self, texts: DataFrame) -> DataFrame:
        """Map (*TEXT_KEY, text) rows to (*TEXT_KEY, score). Omitted texts default to 0."""

    def score(self, df: DataFrame, text: Column, output_col: str = SCORE) -> DataFrame:
        return self.score_each(df, array(text), output_col).withColumn(
            output_col, col(output_col)[0]
        )

    def score_each(self, df: DataFrame, texts: Column, output_col: str) -> DataFrame:
        def score_arrays(text_arrays: DataFrame) -> DataFrame:
            exploded = text_arrays.select(
                ROW_ID, posexplode("value").alias("item", "text")
            )
            score_map = map_from_entries(collect_list(struct("item", "score")))
            return (
                self.score_texts(exploded)
                .groupBy(ROW_ID)
                .agg(score_map.alias("_scores"))
            )

        def get_score(text: Column, index: Column) -> Column:
            return when(text != "", coalesce(col("_scores")[index], lit(0.0))).cast(
                "float"
            )

        scored = with_derived_columns(df, texts, score_arrays)
        return scored.withColumn(output_col, transform(texts, get_score)).drop(
            "_scores"
        )
