"""Incremental scoring of deliveries, without reprocessing earlier loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from chatlens.functions.moderation import is_toxic
from chatlens.functions.statistics import TOXICITY_GROUPS, Moments, moments_by_toxicity
from chatlens.models.scorers import Scorer
from chatlens.operators.sentiment import FULL_TEXT, conversation_sentiment
from chatlens.schema import CORPUS_SCHEMA, ENGLISH, SCORE
from chatlens.sources.batches import BatchTable

_MOMENTS_SCHEMA = """
    load string, rows_added long, n_toxic long, n_non_toxic long, mean_toxic double,
    mean_non_toxic double, variance_toxic double, variance_non_toxic double
"""


class IncrementalScores:
    """An append-only table of scored conversations, plus one row of moments per load."""

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, language: str = ENGLISH
    ):
        scores_schema = f"{CORPUS_SCHEMA.toDDL()}, {FULL_TEXT} string, {SCORE} float"
        self._scores = BatchTable(spark, f"{folder}/scores", scores_schema)
        self._moments = BatchTable(spark, f"{folder}/moments", _MOMENTS_SCHEMA)
        self._scorer = scorer
        self._language = language

    def add_load(self, load_id: str, corpus: DataFrame) -> bool:
        """Score and commit a load, or return False if it is already complete.

        Load IDs must sort chronologically. An interrupted load resumes without rescoring
        committed rows.
        """
        if self._moments.has(load_id):
            return False
        if not self._scores.has(load_id):
            canonical = corpus.select(CORPUS_SCHEMA.names)
            scored = conversation_sentiment(canonical, self._scorer, self._language)
            self._scores.commit(load_id, scored)
        moments = self._scores.read([load_id]).agg(
            lit(load_id).alias("load"),
            count("*").alias("rows_added"),
            *moments_by_toxicity(col(SCORE), is_toxic()),
        )
        self._moments.commit(load_id, moments)
        return True

    def scores(self) -> DataFrame:
        """Return the scored conversations from all completed loads."""
        return self._scores.read(self._moments.batches())

    def running_moments(self) -> DataFrame:
        """Return the cumulative toxic and non-toxic moments up to and including each load."""
        cumulative = {
            group: _cumulative_moments(Moments.of(group)) for group in TOXICITY_GROUPS
        }
        return self._moments.read().select(
            "load",
            "rows_added",
            *[
                getattr(cumulative[group], measure).alias(f"{measure}_{group}")
                for measure in Moments._fields
                for group in TOXICITY_GROUPS
            ],
        )


def _cumulative_moments(load: Moments) -> Moments:
    """Accumulate moments by combining the within-load and between-load sums of squares."""
    # The window is unpartitioned, but its input has only one row per load.
    window = Window.orderBy("load")
    n = F.sum(load.n).over(window)
    mean = try_divide(F.sum(load.n * load.mean).over(window), n)
    within = F.sum(zeroifnull((load.n - 1) * load.variance)).over(window)
    between = F.sum(load.n * load.mean * load.mean).over(window) - n * mean * mean
    return Moments(
        n, mean, when(n > 1, (within + greatest(between, lit(0.0))) / (n - 1))
    )
