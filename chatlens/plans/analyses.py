"""Follow-up analyses of a completed study, using only its stored scores."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from chatlens.operators import comparisons, distributions, regression
from chatlens.operators.conform import union_labelled
from chatlens.operators.selection import flag_conversations
from chatlens.operators.sentiment import as_single_messages
from chatlens.plans.study import Study
from chatlens.schema import CATEGORIES
from chatlens.sources.tables import write_parquet

_CONVERSATIONS = "conversation_sentiment"
_MESSAGES = "message_sentiment"


class Analysis(NamedTuple):
    """An analysis definition: its transformation, headline metric expression and input stage."""

    compute: Callable[[DataFrame], DataFrame]
    headline: str
    reads: str = _CONVERSATIONS


ANALYSES = {
    "welch_test": Analysis(
        lambda scored: comparisons.welch_test(flag_conversations(scored), by=["model"]),
        "min(t_value)",
    ),
    "category_comparison": Analysis(
        lambda scored: comparisons.category_comparison(scored, CATEGORIES),
        "min(cohen_d)",
    ),
    "category_vs_clean_tests": Analysis(
        comparisons.category_vs_clean_tests, "min(gap)"
    ),
    "rank_tests": Analysis(distributions.rank_tests, "min(superiority)"),
    "polarity_chi_square": Analysis(
        distributions.polarity_chi_square, "min(chi_square)"
    ),
    "length_adjusted_gap": Analysis(
        comparisons.length_adjusted_gap, "min(adjusted_gap)"
    ),
    "message_grain_comparison": Analysis(
        comparisons.speaker_comparison,
        "min(cohen_d) FILTER (WHERE role = 'user')",
        _MESSAGES,
    ),
    "score_sentiment_correlation": Analysis(
        regression.score_sentiment_correlation, "min(spearman)", _MESSAGES
    ),
}


def analyse_stored_scores(
    spark: SparkSession,
    study_folder: str,
    folder: str,
    names: Sequence[str] = tuple(ANALYSES),
) -> DataFrame:
    """Write each analysis to a subfolder and return its row_count and headline metric.

    Neither the corpora nor the lexicon are needed. If a required score table is missing, raises
    an UnfinishedStageError naming it before anything is written.
    """
    study = Study.open(spark, study_folder)
    stages = dict.fromkeys(ANALYSES[name].reads for name in names)
    scores = {stage: study.read(stage) for stage in stages}
    if _MESSAGES in scores:
        scores[_MESSAGES] = as_single_messages(scores[_MESSAGES])

    def run_analysis(name: str) -> DataFrame:
        compute, headline, input_stage = ANALYSES[name]
        return write_parquet(compute(scores[input_stage]), f"{folder}/{name}").agg(
            count("*").alias("row_count"),
            expr(headline).cast("double").alias("headline"),
        )

    return union_labelled({name: run_analysis(name) for name in names}, "analysis")
