"""MLlib text classifiers for polarity (from manual labels) and moderation (from past verdicts)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    transform,
    when,
)

from chatlens.functions.polarity import POLARITIES
from chatlens.functions.text import words
from chatlens.operators.reshape import pad_missing_groups
from chatlens.sources.scratch import materialize

# English negations as tokenised by words(); "t" comes from splitting "n't".
NEGATIONS = (
    "cannot",
    "neither",
    "never",
    "no",
    "nor",
    "not",
    "nothing",
    "t",
    "without",
)
NEGATION_WINDOW = 3

_NO_LIMIT = 2**31 - 1


def words_with_negation(text: Column) -> Column:
    """Tokenise text, prefixing a word with '~' if an odd number of the prior 3 are negations."""

    def mark_negations(tokens: Column) -> Column:
        def mark_if_negated(word: Column, index: Column) -> Column:
            negation_count = sum(
                when(get(tokens, index - offset).isin(*NEGATIONS), 1).otherwise(0)
                for offset in range(1, NEGATION_WINDOW + 1)
            )
            return when(negation_count % 2 == 1, concat(lit("~"), word)).otherwise(word)

        return transform(tokens, mark_if_negated)

    # Bind the array to a lambda variable so the text is tokenised once, not on every lookback.
    return transform(array(words(text)), mark_negations)[0]


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on hashed, L2-normalised binary term features.

    Feature hashing keeps the model size independent of the vocabulary, and predictions depend only
    on the text. Training runs until the loss converges within `tolerance`. The elastic-net penalty,
    applied to standardised features, is `penalty` / sqrt(number of training examples).
    """

    classes: Sequence
    terms: Callable[[Column], Column] = words
    hash_bits: int = 16
    penalty: float = 4.0
    lasso_share: float = 0.15
    tolerance: float = 1e-5

    def prepare(self, df: DataFrame, text: str) -> DataFrame:
        """Replace the text with features and materialize the result for train and predict."""
        features_df = self._with_features(df, text).withColumn(
            "_has_text", col(text).isNotNull()
        )
        return materialize(features_df.drop(text), "features")

    def train(self, features_df: DataFrame, label_col: str, model_path: str) -> None:
        """Fit the model on rows with non-null text and a label in `classes`, then save it.

        One empty-text example is added per class so that no class gets zero probability.
        """
        valid_df = features_df.filter(
            col("_has_text") & col(label_col).isin(*self.classes)
        )
        padding_df = pad_missing_groups(
            valid_df.select(label_col).limit(0), **{label_col: self.classes}
        )
        padding_df = self._with_features(
            padding_df.withColumn("_blank", lit("")), "_blank"
        )
        label_index = array_position(lit(list(self.classes)), col(label_col)) - 1
        train_df = valid_df.select("_features", label_index.alias("label"))
        train_df = train_df.union(padding_df.select("_features", label_index))
        estimator = LogisticRegression(
            featuresCol="_features",
            probabilityCol="_chances",
            rawPredictionCol="",
            predictionCol="",
            regParam=self.penalty / train_df.count() ** 0.5,
            elasticNetParam=self.lasso_share,
            tol=self.tolerance,
            maxIter=_NO_LIMIT,
        )
        estimator.fit(train_df).write().overwrite().save(model_path)

    def predict(self, features_df: DataFrame, model_path: str) -> DataFrame:
        """Add a column of per-class probabilities from the saved model; null for null text."""
        predictions_df = LogisticRegressionModel.load(model_path).transform(features_df)
        probabilities = when(col("_has_text"), vector_to_array(col("_chances")))
        result_df = predictions_df.withColumn("probabilities", probabilities)
        return result_df.drop("_features", "_has_text", "_chances")

    def _with_features(self, df: DataFrame, text: str) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="_hashed",
            numFeatures=2**self.hash_bits,
            binary=True,
        )
        terms_df = df.withColumn("_terms", self.terms(coalesce(text, lit(""))))
        normalizer = Normalizer(inputCol="_hashed", outputCol="_features")
        return normalizer.transform(hashing_tf.transform(terms_df)).drop(
            "_terms", "_hashed"
        )


POLARITY_CLASSIFIER = TextClassifier(POLARITIES, words_with_negation)
VERDICT_CLASSIFIER = TextClassifier((False, True))
