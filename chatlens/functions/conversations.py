"""Column expressions over a conversation's messages.

Each expression references the leaf field it needs instead of passing whole message structs to a
lambda, so Spark can apply nested column pruning to the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, concat_ws, length, lit

from chatlens.schema import MESSAGES

CHARACTERS_PER_TOKEN = 4


def message_contents(messages_col: str = MESSAGES) -> Column:
    """Return the array of message contents, with a null element for each null message."""
    return col(f"{messages_col}.content")


def message_roles(messages_col: str = MESSAGES) -> Column:
    """Return the array of message roles, with a null element for each null message."""
    return col(f"{messages_col}.role")


def message_count(messages_col: str = MESSAGES) -> Column:
    """Count messages, including nulls, without reading their content; 0 for a null array."""
    return coalesce(array_size(message_roles(messages_col)), lit(0))


def conversation_text(messages_col: str = MESSAGES) -> Column:
    """Concatenate the non-null contents of all roles with single spaces; '' if there are none."""
    return concat_ws(" ", message_contents(messages_col))


def character_count(messages_col: str = MESSAGES) -> Column:
    """Return the length of the concatenated text in code points, including separators."""
    return length(conversation_text(messages_col))
