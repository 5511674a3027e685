"""Text tokenisers: lexicon tokens for sentiment scoring, words for everything else."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Keep a token's punctuation if stripping would make it shorter than this, to preserve emoticons.
MIN_STRIPPED_TOKEN_LENGTH = 2

# The only non-ASCII characters whose lower-case form contains an ASCII letter.
_LOWER_TO_ASCII = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def lexicon_tokens(text: Column) -> Column:
    """Split on ASCII whitespace and strip each token's surrounding punctuation, preserving case."""

    def strip_punctuation(token: Column) -> Column:
        stripped = btrim(token, lit(string.punctuation))
        return when(length(stripped) >= MIN_STRIPPED_TOKEN_LENGTH, stripped).otherwise(
            token
        )

    return transform(array_remove(split(text, r"\s+"), ""), strip_punctuation)


def words(text: Column) -> Column:
    """Extract maximal ASCII alphanumeric runs in lower case, preserving order and duplicates."""
    for letter in _LOWER_TO_ASCII:
        text = replace(text, lit(letter), lit(" "))
    return regexp_extract_all(lower(text), lit(r"\p{Alnum}+"), 0)
