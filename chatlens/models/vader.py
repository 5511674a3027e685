"""VADER's complete rule set, including special cases, vectorized over Arrow batches.

The standard rules in chatlens.functions.polarity omit idioms, "least", "kind of", "never so" and
several edge cases. This scorer implements them, following NLTK's variant of the analyzer, and reads
only the valences from its table. It reproduces the well-known example scores but has not been
validated against NLTK at scale.
"""

import re
from collections.abc import Collection
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    struct,
)

from chatlens.functions import polarity as rule
from chatlens.models.broadcast_lexicon import compound_scores, contrast_factors
from chatlens.models.scorers import (
    TEXT_KEY,
    BatchScorer,
    RelationalScorer,
    Scorer,
    table_digest,
    lower_case,
    sanitize_texts,
)
from chatlens.operators.skew import look_up_tokens
from chatlens.sources.small import MAX_BROADCAST_ROWS, collect_if_small

# VADER's modifiers, negations and idioms, and the punctuation it strips from words.
BOOSTERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously
    entirely especially exceptionally extremely fabulously flippin flipping frickin fricking
    friggin frigging fucking fully greatly hella highly hugely incredibly intensely majorly more
    most particularly purely quite really remarkably so substantially thoroughly totally
    tremendously uber unbelievably unusually utterly very
""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely
    slightly somewhat sort-of sorta sortof
""".split()
DAMPENING_PHRASES = ["just enough", "kind of", "sort of"]
NEGATIONS = """
    ain't aint aren't arent can't cannot cant couldn't couldnt daren't darent despite didn't didnt
    doesn't doesnt don't dont hadn't hadnt hasn't hasnt haven't havent isn't isnt mightn't mightnt
    mustn't mustnt needn't neednt neither never none nope nor not nothing nowhere oughtn't oughtnt
    rarely seldom shan't shant shouldn't shouldnt uh-uh uhuh wasn't wasnt weren't werent without
    won't wont wouldn't wouldnt
""".split()
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
NEVER_SO_FACTOR_BY_DISTANCE = {2: 1.5, 3: 1.25}
PUNCTUATION_MARKS = """. ! ? , ; : - ' " !! !!! ?? ??? ?!? !?! ?!?! !?!?""".split()

# Candidate idiom spans as (first, last) offsets from a word, in order of precedence.
_IDIOM_SPANS = [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]
_PUNCTUATION_PATTERN = "|".join(map(re.escape, PUNCTUATION_MARKS))
_PUNCTUATED_WORD_PATTERN = f"^(?:(?:{_PUNCTUATION_PATTERN})([^[:punct:]]{{2,}})|([^[:punct:]]{{2,}})(?:{_PUNCTUATION_PATTERN}))$"


def load_vader(
    table: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> Scorer:
    """Return a VADER scorer for a (token, valence) table of any size.

    The broadcast and join-based implementations apply the same rules.
    """
    valences = table.select("token", "valence").dropna()
    entries = collect_if_small(valences, max_broadcast_rows)
    return _JoinedVader(valences) if entries is None else _BroadcastVader(entries)


class _BroadcastVader(BatchScorer):
    def __init__(self, entries: pa.Table):
        super().__init__(lambda: partial(_score_batch, entries))
        self._entries = entries

    @cached_property
    def fingerprint(self) -> str:
        return f"vader {table_digest(self._entries)}"


class _JoinedVader(RelationalScorer):
    """Joins each text's tokens to the lexicon and scores the text with the matching entries."""

    def __init__(self, valences: DataFrame):
        self._valences = valences

    @cached_property
    def fingerprint(self) -> str:
        return f"vader {table_digest(self._valences)}"

    def score_texts(self, texts: DataFrame) -> DataFrame:
        @arrow_udf("array<string>")
        def tokenize(batch: pa.Array) -> pa.Array:
            tokens = _TokenBatch(sanitize_texts(batch))
            return pa.ListArray.from_arrays(
                tokens.starts, tokens.lowered.take(tokens.spelling)
            )

        @arrow_udf("float")
        def sentiment(batch: pa.Array, entries: pa.Array) -> pa.Array:
            return _score_batch(
                pa.Table.from_struct_array(entries.flatten()), sanitize_texts(batch)
            )

        tokens = texts.select(*TEXT_KEY, explode(array_distinct(tokenize("text"))))
        return (
            look_up_tokens(tokens.toDF(*TEXT_KEY, "token"), self._valences)
            .filter(col("valence").isNotNull())
            .groupBy(*TEXT_KEY)
            .agg(collect_list(struct("token", "valence")).alias("entries"))
            .join(texts, list(TEXT_KEY))
            .select(*TEXT_KEY, sentiment("text", "entries").alias("score"))
        )


class _TokenBatch:
    """The flattened, dictionary-encoded tokens of a batch, excluding those under two characters.

    Text i spans starts[i] to starts[i + 1]. `spelling` holds each token's index into `spellings`,
    `lowered` and `in_capitals`.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts)
        encoded = token_lists.values.dictionary_encode()
        keep_mask = (
            np.asarray(pc.utf8_length(encoded.dictionary))[encoded.indices.to_numpy()]
            > 1
        )
        stripped = pc.replace_substring_regex(
            encoded.dictionary, _PUNCTUATED_WORD_PATTERN, r"\1\2"
        ).dictionary_encode()
        self.starts = np.append(0, np.cumsum(keep_mask))[token_lists.offsets.to_numpy()]
        self.spelling = stripped.indices.to_numpy()[
            encoded.indices.to_numpy()[keep_mask]
        ]
        self.spellings = stripped.dictionary
        self.lowered = lower_case(self.spellings)
        self.in_capitals = np.asarray(pc.utf8_is_upper(self.spellings), bool)


class _LexiconHits:
    """The tokens that have a valence, with vectorized predicates on their surrounding tokens."""

    def __init__(self, tokens: _TokenBatch, entries: pa.Table):
        valences = entries["valence"].take(
            pc.index_in(tokens.lowered, entries["token"])
        )
        self.tokens = tokens
        self.has_valence = np.asarray(valences.is_valid(), bool)
        self.places = np.flatnonzero(self.has_valence[tokens.spelling])
        self.valence = np.asarray(valences, float)[tokens.spelling[self.places]]
        self.text = np.searchsorted(tokens.starts, self.places, side="right") - 1
        self.text_start, self.text_end = (
            tokens.starts[self.text],
            tokens.starts[self.text + 1],
        )
        non_caps_cumsum = np.append(0, np.cumsum(~tokens.in_capitals[tokens.spelling]))
        self._mixed_case = (
            non_caps_cumsum[self.text_end] > non_caps_cumsum[self.text_start]
        )

    def holds(self, offset: int, vocabulary_mask: np.ndarray | pa.Array) -> np.ndarray:
        """Return whether the token at `offset` is in the same text and selected by the mask."""
        positions = self.places + offset
        matches = np.asarray(vocabulary_mask, bool)[
            self.tokens.spelling.take(positions, mode="clip")
        ]
        return matches & (positions >= self.text_start) & (positions < self.text_end)

    def is_among(self, offset: int, words: Collection[str]) -> np.ndarray:
        return self.holds(offset, pc.is_in(self.tokens.lowered, pa.array(words)))

    def spells(self, offset: int, *phrases: str) -> np.ndarray:
        """Return whether any of the phrases starts at `offset` (case-sensitive)."""
        matches = [
            [self.holds(i, pc.equal(self.tokens.spellings, word)) for i, word in words]
            for words in (enumerate(phrase.split(), offset) for phrase in phrases)
        ]
        return np.any([np.all(match, axis=0) for match in matches], axis=0)

    def may_modify(self, distance: int) -> np.ndarray:
        """Return whether a token exists `distance` positions before each hit and has no valence."""
        return self.holds(-distance, ~self.has_valence)

    def stress(self, offset: int) -> np.ndarray:
        has_caps_boost = self._mixed_case & self.holds(offset, self.tokens.in_capitals)
        return rule.CAPITALS_BOOST * has_caps_boost


def _score_batch(entries: pa.Table, texts: pa.Array) -> pa.Array:
    tokens = _TokenBatch(texts)
    hits = _LexiconHits(tokens, entries)

    # A token repeated within a text is always scored in the context of its first occurrence.
    text_token_keys = hits.text * len(tokens.spellings) + tokens.spelling[hits.places]
    _, first_indices, inverse = np.unique(
        text_token_keys, return_index=True, return_inverse=True
    )
    valences = _compute_valences(hits)[first_indices[inverse]]

    is_contrast = np.asarray(pc.equal(tokens.lowered, rule.CONTRAST_WORD), bool)
    contrasts = np.flatnonzero(is_contrast[tokens.spelling])
    valences *= contrast_factors(hits.places, contrasts, hits.text_start, hits.text_end)
    return compound_scores(np.bincount(hits.text, valences, len(texts)), texts)


def _compute_valences(hits: _LexiconHits) -> np.ndarray:
    """Apply the valence rules in order. Each rule uses the sign left by the previous ones."""
    valence = hits.valence + np.sign(hits.valence) * hits.stress(0)
    for distance in (1, 2, 3):
        valence = np.where(
            hits.may_modify(distance),
            _apply_modifiers(hits, valence, distance),
            valence,
        )
    valence = np.where(hits.may_modify(3), _apply_phrase_rules(hits, valence), valence)

    negated_by_least = hits.is_among(-1, ["least"]) & ~hits.is_among(-2, ["at", "very"])
    valence[hits.may_modify(1) & negated_by_least] *= rule.NEGATION_FACTOR
    is_kind_of = hits.is_among(0, ["kind"]) & hits.is_among(1, ["of"])
    valence[hits.is_among(0, BOOSTERS + DAMPENERS) | is_kind_of] = 0
    return valence


def _apply_modifiers(
    hits: _LexiconHits, valence: np.ndarray, distance: int
) -> np.ndarray:
    """Apply the booster, dampener or negation found `distance` tokens before each hit."""
    conditions = [
        hits.is_among(-distance, BOOSTERS),
        hits.is_among(-distance, DAMPENERS),
    ]
    steps = [
        rule.MODIFIER_STEP[kind] + hits.stress(-distance)
        for kind in ("booster", "dampener")
    ]
    boost = np.select(conditions, steps) * rule.DECAY_BY_DISTANCE[distance - 1]
    boosted = valence + np.where(valence < 0, -boost, boost)

    is_contraction = hits.holds(
        -distance, pc.match_substring(hits.tokens.lowered, "n't")
    )
    factor = np.where(
        hits.is_among(-distance, NEGATIONS) | is_contraction, rule.NEGATION_FACTOR, 1.0
    )
    if distance in NEVER_SO_FACTOR_BY_DISTANCE:
        is_never_so = hits.spells(-distance, "never so", "never this")
        if distance == 3:
            is_never_so |= hits.spells(-1, "so", "this")
        factor[is_never_so] = NEVER_SO_FACTOR_BY_DISTANCE[distance]
    return boosted * factor


def _apply_phrase_rules(hits: _LexiconHits, valence: np.ndarray) -> np.ndarray:
    """Override valences where an idiom matches, then lower those after a dampening phrase."""
    for first, last in reversed(_IDIOM_SPANS):
        for idiom, value in IDIOMS.items():
            if len(idiom.split()) == last - first + 1:
                valence = np.where(hits.spells(first, idiom), value, valence)
    is_dampened = hits.spells(-3, *DAMPENING_PHRASES) | hits.spells(
        -2, *DAMPENING_PHRASES
    )
    return valence + is_dampened * rule.MODIFIER_STEP["dampener"]
