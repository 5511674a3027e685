"""Column expressions for building classifier prompts and post-processing logits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    array_size,
    concat,
    exp,
    forall,
    get,
    lit,
    transform,
    when,
    zip_with,
)

from chatlens.functions.lists import list_sum

# Template appended to a text to prompt a binary classifier about one topic.
PROMPT_SUFFIX = " This text is about {topic}."


def topic_prompts(
    text: Column, topics: Sequence[str], suffix: str = PROMPT_SUFFIX
) -> Column:
    """Return one prompt per topic, in topic order, or null for null text."""
    prompts = [concat(text, lit(suffix.format(topic=topic))) for topic in topics]
    return when(text.isNotNull(), array(*prompts))


def valid_logits_or_null(logits: Column, expected_size: int) -> Column:
    """Return the logits as doubles, or null unless there are `expected_size` and all are finite."""
    values = logits.cast("array<double>")
    all_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    return when((array_size(values) == expected_size) & all_finite, values)


def softmax_scores(logits: Column) -> Column:
    """Convert an array of logits to probabilities with a numerically stable softmax."""
    exps = transform(logits, lambda logit: exp(logit - array_max(logits)))
    totals = array_repeat(list_sum(exps), array_size(logits))
    return zip_with(exps, totals, lambda value, total: value / total)


def sigmoid(margin: Column) -> Column:
    """Return a class's binary softmax probability, given its logit minus the other class's."""
    return 1 / (1 + exp(-margin))


def argmax_label(scores: Column, labels: Sequence[str]) -> Column:
    """Return the label of the highest non-null score (first on ties), or null if there is none."""
    return get(
        lit(list(labels)), array_position(scores, array_max(scores)).cast("int") - 1
    )
