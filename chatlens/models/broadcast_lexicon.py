"""Vectorized sentiment scoring on Arrow batches, for a lexicon small enough to broadcast.

Spark's higher-order array functions are interpreted token by token. This module tokenizes each
batch once, normalizes and looks up each distinct token once, and applies the rules as array
operations on the few tokens that have a valence, which is several times faster.
"""

import string
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from chatlens.functions import polarity as rule
from chatlens.functions.text import MIN_STRIPPED_TOKEN_LENGTH
from chatlens.models.scorers import (
    BatchScorer,
    table_digest,
    lower_case,
    sanitize_texts,
)


class BroadcastLexicon(BatchScorer):
    """Scores texts and finds lexicon matches without a shuffle."""

    def __init__(self, entries: pa.Table):
        super().__init__(lambda: partial(_score_batch, entries))
        self._entries = entries

    @cached_property
    def fingerprint(self) -> str:
        return f"standard {table_digest(self._entries)}"

    def match(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `token_count` and `matches` (tokens that have a valence, including duplicates)."""
        entries = self._entries

        @arrow_udf("token_count int, matches array<string>")
        def lexicon_matches(texts: pa.Array) -> pa.Array:
            return _match_batch(entries, sanitize_texts(texts))

        return (
            df.withColumn("_found", lexicon_matches(text))
            .select("*", "_found.*")
            .drop("_found")
        )


class _TokenBatch:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    Text i spans starts[i] to starts[i + 1]. `spelling` holds each token's index into `cleaned`,
    `lowered` and `entries`.
    """

    def __init__(self, texts: pa.Array, lexicon: pa.Table):
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.values.dictionary_encode()
        stripped = pc.ascii_trim(encoded.dictionary, string.punctuation)
        too_short = pc.less(pc.utf8_length(stripped), MIN_STRIPPED_TOKEN_LENGTH)
        self.starts = token_lists.offsets.to_numpy()
        self.spelling = encoded.indices.to_numpy()
        self.cleaned = pc.if_else(too_short, encoded.dictionary, stripped)
        self.lowered = lower_case(self.cleaned)
        self.entries = lexicon.take(pc.index_in(self.lowered, lexicon["token"]))

    def positions(self, vocabulary_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocabulary_mask).take(self.spelling))


def _score_batch(lexicon: pa.Table, texts: pa.Array) -> pa.Array:
    tokens = _TokenBatch(texts, lexicon)
    hits = tokens.positions(tokens.entries["valence"].is_valid())
    text_indices = np.searchsorted(tokens.starts, hits, side="right") - 1
    text_start = tokens.starts[text_indices]
    text_end = tokens.starts[text_indices + 1]
    valence = np.asarray(tokens.entries["valence"], dtype=float)[tokens.spelling[hits]]

    is_all_caps = np.asarray(pc.ascii_is_upper(tokens.cleaned))[tokens.spelling[hits]]
    mixed_case = np.asarray(pc.match_substring_regex(texts, "[a-z]"))[text_indices]
    boost = rule.CAPITALS_BOOST * (is_all_caps & mixed_case)

    kinds = tokens.entries["kind"].fill_null("")
    steps = sum(
        step * np.asarray(pc.equal(kinds, kind))
        for kind, step in rule.MODIFIER_STEP.items()
    )
    is_negator = np.asarray(pc.equal(kinds, "negator"))
    factor = np.ones(len(hits))
    for distance, decay in enumerate(rule.DECAY_BY_DISTANCE, start=1):
        in_bounds = hits - distance >= text_start
        preceding_ids = tokens.spelling.take(hits - distance, mode="clip")
        boost += in_bounds * steps[preceding_ids] * decay
        factor[in_bounds & is_negator[preceding_ids]] *= rule.NEGATION_FACTOR

    contrasts = tokens.positions(pc.equal(tokens.lowered, rule.CONTRAST_WORD))
    factor *= contrast_factors(hits, contrasts, text_start, text_end)
    total = np.bincount(
        text_indices, (valence + np.sign(valence) * boost) * factor, len(texts)
    )
    return compound_scores(total, texts)


def contrast_factors(
    hits: np.ndarray,
    contrasts: np.ndarray,
    text_start: np.ndarray,
    text_end: np.ndarray,
) -> np.ndarray:
    """Return each hit's weight for coming before or after the first contrast word in its text."""
    contrast = np.append(contrasts, text_end.max(initial=0))[
        np.searchsorted(contrasts, text_start)
    ]
    conditions = [(hits < contrast) & (contrast < text_end), hits > contrast]
    return np.select(conditions, [rule.BEFORE_CONTRAST, rule.AFTER_CONTRAST], 1.0)


def compound_scores(total: np.ndarray, texts: pa.Array) -> pa.Array:
    """Compute each text's compound score from its total valence and punctuation emphasis."""
    total = np.where(
        abs(total) < rule.ZERO_TOLERANCE,
        0,
        total + np.sign(total) * _punctuation_emphasis(texts),
    )
    score = total / np.sqrt(total * total + rule.NORMALISER)
    # Adding zero turns -0.0 into 0.0.
    return pa.array((score.round(rule.SCORE_DECIMALS) + 0.0).astype(np.float32))


def _punctuation_emphasis(texts: pa.Array) -> np.ndarray:
    exclamations = np.minimum(
        pc.count_substring_regex(texts, "!"), rule.MAX_EXCLAMATIONS
    )
    questions = pc.count_substring_regex(texts, r"\?")
    question_boost = np.take(rule.QUESTION_BOOST_BY_COUNT, questions, mode="clip")
    return exclamations * rule.EXCLAMATION_BOOST + question_boost


def _match_batch(lexicon: pa.Table, texts: pa.Array) -> pa.Array:
    tokens = _TokenBatch(texts, lexicon)
    non_empty = tokens.positions(pc.not_equal(tokens.cleaned, ""))
    counts = pa.array(np.diff(np.searchsorted(non_empty, tokens.starts)), pa.int32())
    hits = tokens.positions(tokens.entries["valence"].is_valid())
    matches = pa.ListArray.from_arrays(
        np.searchsorted(hits, tokens.starts), tokens.lowered.take(tokens.spelling[hits])
    )
    return pa.StructArray.from_arrays([counts, matches], ["token_count", "matches"])
