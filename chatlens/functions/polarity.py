"""Constants, final scoring steps and polarity labels for lexicon-based sentiment analysis.

The algorithm follows Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014). A boost is added in the direction of a valence's sign.

1. Each token is lower-cased for lookup; tokens without a valence contribute nothing.
2. An all-caps token is boosted, provided the text also contains lower-case letters.
3. A booster among the three preceding tokens adds a boost and a dampener subtracts one, decaying
   with distance. Each negator among those three then flips the sign and scales the valence down.
4. Valences are down-weighted before the text's first "but" and up-weighted after it.
5. Their sum, if non-zero, is boosted according to the exclamation and question mark counts.
6. The sum s is normalised to the score s / sqrt(s * s + 15), which lies between -1 and 1.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, lit, regexp_count, signum, sqrt, when

# Scoring weights.
CAPITALS_BOOST = 0.733
MODIFIER_STEP = {"booster": 0.293, "dampener": -0.293}
DECAY_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOST_BY_COUNT = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALISER = 15.0

# Valences that cancel leave floating-point error, which must not trigger the punctuation boost.
ZERO_TOLERANCE = 1e-9

# Rounding to four decimals gives 20,001 possible scores, which keeps score histograms small.
SCORE_DECIMALS = 4

POLARITIES = ("positive", "neutral", "negative")
NEUTRAL_THRESHOLD = 0.05


def contrast_factor(text_window: WindowSpec) -> Column:
    """Return the step 4 weight for (token, position) rows, over a window spanning one text."""
    position = col("position")
    contrast_position = F.min(when(col("token") == CONTRAST_WORD, position)).over(
        text_window
    )
    return (
        when(position < contrast_position, BEFORE_CONTRAST)
        .when(position > contrast_position, AFTER_CONTRAST)
        .otherwise(1.0)
    )


def punctuation_emphasis(text: Column) -> Column:
    """Return the boost from exclamation and question marks (step 5)."""
    exclamations = least(regexp_count(text, lit("!")), lit(MAX_EXCLAMATIONS))
    questions = least(
        regexp_count(text, lit(r"\?")), lit(len(QUESTION_BOOST_BY_COUNT) - 1)
    )
    return exclamations * EXCLAMATION_BOOST + get(
        lit(list(QUESTION_BOOST_BY_COUNT)), questions
    )


def compound_score(valence_sum: Column, boost: Column) -> Column:
    """Apply the punctuation boost to the valence sum and normalise it (steps 5 and 6)."""
    boosted_sum = valence_sum + signum(valence_sum) * boost
    score = F.round(
        boosted_sum / sqrt(boosted_sum * boosted_sum + NORMALISER), SCORE_DECIMALS
    )
    return when(F.abs(valence_sum) >= ZERO_TOLERANCE, score).otherwise(0.0)


def polarity(score: Column) -> Column:
    """Label a score 'positive' (>= 0.05), 'negative' (<= -0.05) or 'neutral', preserving nulls."""
    return (
        when(score >= NEUTRAL_THRESHOLD, "positive")
        .when(score <= -NEUTRAL_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )
