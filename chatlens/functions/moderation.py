"""Column expressions over a conversation's moderation entries.

Conversation-level flags use three-valued logic: true if any entry is true, otherwise null if the
array or any entry's value is null, otherwise false. A null flag means moderation is incomplete,
so the conversation counts as neither toxic nor non-toxic.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    when,
)

from chatlens.functions.lists import names_where
from chatlens.schema import CATEGORIES, ENTRIES, CATEGORY_TO_FIELD


def entry_flags() -> Column:
    """Return an array of each entry's overall flag."""
    return col(f"{ENTRIES}.flagged")


def category_flags(category: str) -> Column:
    """Return an array of each entry's flag for the given category."""
    return col(f"{ENTRIES}.categories.`{_category_field(category)}`")


def category_scores(category: str) -> Column:
    """Return an array of each entry's confidence score for the given category."""
    return col(f"{ENTRIES}.category_scores.`{_category_field(category)}`")


def entry_count() -> Column:
    """Return the number of entries, including nulls, or 0 for a null array."""
    return coalesce(array_size(entry_flags()), lit(0))


def is_toxic() -> Column:
    """Return whether any entry is flagged overall. Category flags are ignored."""
    return array_contains(entry_flags(), True)


def has_category(category: str) -> Column:
    """Return whether any entry is flagged for the category, regardless of its overall flag."""
    return array_contains(category_flags(category), True)


def has_any_category(categories: Sequence[str] = CATEGORIES) -> Column:
    """Return whether any entry is flagged for any of the given categories."""
    # Scan the entries once: a filter with a loop per category generates too much code to JIT.
    fields = [_category_field(category) for category in categories]
    return exists(
        f"{ENTRIES}.categories", lambda flags: reduce(or_, [flags[f] for f in fields])
    )


def categories_present(categories: Sequence[str] = CATEGORIES) -> Column:
    """Return an array of the given categories that are flagged in at least one entry."""
    return names_where({category: has_category(category) for category in categories})


def category_indicators() -> list[Column]:
    """Return an indicator column named after each category: 1 if flagged in any entry, else 0."""
    return [when(has_category(name), 1).otherwise(0).alias(name) for name in CATEGORIES]


def _category_field(category: str) -> str:
    if category not in CATEGORY_TO_FIELD:
        raise ValueError(
            f"unknown category {category!r}; choose from {', '.join(CATEGORIES)}"
        )
    return CATEGORY_TO_FIELD[category]
