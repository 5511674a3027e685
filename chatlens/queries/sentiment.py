"""Jobs that compute and summarise sentiment scores."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.learning import lexicon_expansion
from chatlens.models.joined_lexicon import JoinedLexicon
from chatlens.models.vader import load_vader
from chatlens.operators import (
    distributions,
    dynamics,
    reports,
    sampling,
    sentiment,
    vocabulary,
)
from chatlens.operators.selection import flag_conversations
from chatlens.queries.dataset import Dataset, Inputs
from chatlens.schema import SCORE


def text_sentiment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a polarity score from -1 to 1 for each opinion."""
    ds = Dataset(spark, inputs)
    return sentiment.text_sentiment(ds.table("opinions"), ds.lexicon()).select(
        "id", SCORE
    )


def text_sentiment_by_join(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each opinion with a token-to-lexicon join, which scales to very large lexicons."""
    dataset = Dataset(spark, inputs)
    texts = dataset.table("opinions").select("id", "text")
    lexicon = dataset.table("lexicon")
    return sentiment.text_sentiment(texts, JoinedLexicon(lexicon)).select("id", SCORE)


def full_analyzer_sentiment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score English conversations and messages with the full VADER rule set, including idioms."""
    dataset = Dataset(spark, inputs)
    scorer = load_vader(dataset.table("lexicon"))
    return sentiment.whole_and_message_scores(
        dataset.corpus(), scorer, dataset.language
    )


def sentiment_validation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a confusion matrix of lexicon predictions against hand-labelled opinions."""
    dataset = Dataset(spark, inputs)
    scored = sentiment.text_sentiment(dataset.table("opinions"), dataset.lexicon())
    return reports.sentiment_validation(scored)


def preview_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a deterministic sample of 100 scored messages for spot-checking the scorer."""
    dataset = Dataset(spark, inputs)
    return sentiment.preview_scores(
        dataset.corpus(), dataset.lexicon(), language=dataset.language
    )


def preview_conversation_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a deterministic sample of 100 scored conversations with their message contents."""
    dataset = Dataset(spark, inputs)
    corpus = dataset.corpus()
    lexicon = dataset.lexicon()
    return sentiment.preview_conversation_scores(
        corpus, lexicon, language=dataset.language
    )


def avg_sentiment_overall(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean sentiment of all English conversations."""
    return reports.avg_sentiment_overall(Dataset(spark, inputs).scored())


def avg_sentiment_by_toxicity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean sentiment of toxic and of non-toxic English conversations."""
    return reports.avg_sentiment_by_toxicity(Dataset(spark, inputs).scored())


def avg_sentiment_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean sentiment of English conversations per moderation category."""
    return reports.avg_sentiment_by_category(Dataset(spark, inputs).scored())


def sampled_category_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate mean sentiment per category, sampling 5,000 conversations to reduce cost."""
    dataset = Dataset(spark, inputs)
    return sampling.sampled_category_report(dataset.in_language(), dataset.lexicon())


def message_category_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute mean message sentiment by category and role (user or assistant)."""
    return reports.message_category_report(Dataset(spark, inputs).message_scored())


def most_negative_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the twenty most negative conversations per category for manual review."""
    return reports.most_negative_by_category(Dataset(spark, inputs).scored())


def daily_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the daily toxicity rate and mean sentiment, with trailing seven-day metrics."""
    return reports.daily_trend(Dataset(spark, inputs).scored_deliveries())


def sentiment_cube(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate conversation sentiment by source, chat model and flag, with all subtotals."""
    flagged = flag_conversations(Dataset(spark, inputs).scored_by_source())
    return distributions.sentiment_cube(flagged, ["source", "model", "flagged"])


def sentiment_histogram(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute sentiment histograms for toxic and non-toxic conversations."""
    return distributions.sentiment_histogram(Dataset(spark, inputs).scored())


def approx_sentiment_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate sentiment percentiles for flagged, unflagged and unmoderated messages."""
    messages = sentiment.scored_messages(Dataset(spark, inputs).message_scored())
    return distributions.approx_sentiment_quantiles(messages)


def sentiment_by_position(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report user and assistant sentiment by position in toxic and non-toxic conversations."""
    return dynamics.sentiment_by_position(Dataset(spark, inputs).message_scored())


def first_flag_shift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each toxic conversation's sentiment before, at and after its first flagged message."""
    return dynamics.first_flag_shift(Dataset(spark, inputs).message_scored())


def reply_behaviour(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise each chat model's responses to flagged and unflagged prompts."""
    return dynamics.reply_behaviour(Dataset(spark, inputs).message_scored())


def joined_vs_message_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the score of a conversation's concatenated text with its mean message score."""
    return dynamics.joined_vs_message_scores(
        Dataset(spark, inputs).whole_and_message_scores()
    )


def lexicon_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure lexicon coverage per language."""
    dataset = Dataset(spark, inputs)
    return vocabulary.lexicon_coverage(dataset.corpus(), dataset.lexicon())


def lexicon_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the lexicon words that contribute to sentiment in flagged and unflagged messages."""
    dataset = Dataset(spark, inputs)
    return vocabulary.lexicon_drivers(dataset.in_language(), dataset.table("lexicon"))


def expand_lexicon(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate valences for out-of-vocabulary words from their context words."""
    dataset = Dataset(spark, inputs)
    return lexicon_expansion.expand_lexicon(
        dataset.in_language(), dataset.table("lexicon")
    )
