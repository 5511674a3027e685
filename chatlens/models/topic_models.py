"""Topic model interfaces, and linear models backed by tables of per-word weights.

A model's `max_tokens` is the input length it was trained for; None disables truncation.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from chatlens.models.word_weights import sum_word_weights, words_of
from chatlens.sources.small import MAX_BROADCAST_ROWS

MODEL_INPUT_TOKENS = 512
INTERCEPT = "<intercept>"

_CLASS_WEIGHTS = ["weight_0", "weight_1"]


class HeadModel(Protocol):
    """A classifier with one output per topic."""

    def add_logits(
        self, df: DataFrame, text: Column, num_logits: int, output_col: str
    ) -> DataFrame:
        """Add an array<double> of `num_logits` logits for each text, or null for null text."""


class PromptModel(Protocol):
    """A binary classifier with the outputs "false" and "true"."""

    def add_prompt_logits(
        self, df: DataFrame, text: Column, suffixes: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add one pair of logits per prompt (the text plus a suffix), or null for null text.

        A model with a length limit must never truncate the suffix, or all prompts for a long
        text would be identical.
        """


@dataclass(frozen=True)
class HeadWeights:
    """A HeadModel backed by a (token, weights) table. Each word occurrence adds its weights."""

    table: DataFrame
    max_tokens: int | None = MODEL_INPUT_TOKENS
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    def add_logits(
        self, df: DataFrame, text: Column, num_logits: int, output_col: str
    ) -> DataFrame:
        return sum_word_weights(
            df,
            text,
            self.table,
            output_col,
            num_logits,
            self.max_tokens,
            self.max_broadcast_rows,
        )


@dataclass(frozen=True)
class PromptWeights:
    """A PromptModel backed by a (token, cue, weight_0, weight_1) table.

    The cue is the last word of the prompt. Each word occurrence adds the weights of its
    (token, cue) row. The INTERCEPT token's row, if present, is added once per prompt.
    """

    table: DataFrame
    max_tokens: int | None = MODEL_INPUT_TOKENS
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        weight_cols = sorted(
            name for name in self.table.columns if re.fullmatch(r"weight_\d+", name)
        )
        if weight_cols != _CLASS_WEIGHTS:
            raise ValueError(
                f"the model must give 2 logits per prompt, but it has {weight_cols}"
            )

    def add_prompt_logits(
        self, df: DataFrame, text: Column, suffixes: Sequence[str], output_col: str
    ) -> DataFrame:
        # A text's prompts differ only in their suffixes, so sum the weights for all cues in a
        # single pass over the text, then add a constant for each suffix.
        suffix_words = [words_of(suffix) for suffix in suffixes]
        weights = self._side_by_side([suffix[-1] for suffix in suffix_words])
        max_words = (
            None
            if self.max_tokens is None
            else self.max_tokens - max(map(len, suffix_words))
        )
        summed = sum_word_weights(
            df,
            text,
            weights,
            output_col,
            2 * len(suffixes),
            max_words,
            self.max_broadcast_rows,
        )

        sums = col(output_col)
        prompt_logits = transform(
            lit(self._ending_logits(suffix_words)),
            lambda bias, i: array(sums[2 * i] + bias[0], sums[2 * i + 1] + bias[1]),
        )
        return summed.withColumn(output_col, when(sums.isNotNull(), prompt_logits))

    def _side_by_side(self, cues: list[str]) -> DataFrame:
        weights_by_cue = map_from_entries(
            collect_list(struct("cue", array(*_CLASS_WEIGHTS)))
        )
        weight_pairs = transform(
            lit(cues), lambda cue: coalesce(weights_by_cue[cue], lit([0.0, 0.0]))
        )
        return self.table.groupBy("token").agg(flatten(weight_pairs).alias("weights"))

    def _ending_logits(self, suffix_words: list[list[str]]) -> list[list[float]]:
        suffixes = [[INTERCEPT, *suffix] for suffix in suffix_words]
        tokens = sorted({word for suffix in suffixes for word in suffix})
        rows = self.table.filter(
            col("token").isin(tokens) & col("cue").isin(tokens)
        ).collect()
        return [
            [
                sum(
                    row[name] * suffix.count(row.token)
                    for row in rows
                    if row.cue == suffix[-1]
                )
                for name in _CLASS_WEIGHTS
            ]
            for suffix in suffixes
        ]
