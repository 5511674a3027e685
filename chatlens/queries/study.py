"""Study pipeline jobs. Each job materialises the stages it depends on and reads them back."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators.sentiment import FULL_TEXT
from chatlens.plans import analyses
from chatlens.queries.dataset import Dataset, Inputs
from chatlens.schema import MESSAGES, SCORE


def run_study(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Run the full study and return each stage's row count and key metric."""
    dataset = Dataset(spark, inputs)
    study = dataset.study(output_dir, dataset.lexicon())
    study.run()
    return study.summary()


def analyse_stored_scores(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Materialise the scores once, run eight analyses on them and return their key metrics."""
    ds = Dataset(spark, inputs)
    study = ds.study(output_dir, ds.lexicon())
    study.run(["conversation_sentiment", "message_sentiment"], resume=True)
    return analyses.analyse_stored_scores(
        spark, study.folder, ds.output(output_dir, "analyses")
    )


def merge_corpora(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the union of both corpora in the canonical schema, keeping duplicates."""
    return Dataset(spark, inputs).stored_stage(
        "merge_corpora", output_dir, scoring=False
    )


def conversation_sentiment(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Score the concatenated text of each English conversation and write the results."""
    stored = Dataset(spark, inputs).stored_stage("conversation_sentiment", output_dir)
    return stored.select("conversation_id", "model", "turn", FULL_TEXT, SCORE)


def message_sentiment(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Score each message in the English conversations and write the results."""
    stored = Dataset(spark, inputs).stored_stage("message_sentiment", output_dir)
    message_columns = [f"{MESSAGES}.role", f"{MESSAGES}.content"]
    return stored.select("conversation_id", "message_index", *message_columns, SCORE)


def category_report(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of mean conversation sentiment by category, by toxicity and overall."""
    return Dataset(spark, inputs).stored_stage("category_report", output_dir)


def toxicity_comparison(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Test whether conversation sentiment differs between flagged and unflagged entries."""
    return Dataset(spark, inputs).stored_stage("toxicity_comparison", output_dir)


def hate_comparison(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compare flagged and unflagged entries within conversations flagged for hate."""
    return Dataset(spark, inputs).stored_stage("hate_comparison", output_dir)


def token_estimate(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Estimate the combined corpus's size in characters and tokens across all languages."""
    return Dataset(spark, inputs).stored_stage(
        "token_estimate", output_dir, scoring=False
    )
