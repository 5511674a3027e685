"""The canonical conversation schema and source schema validation."""

from collections.abc import Iterator, Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Category names, in the spelling and order used by the moderation service.
CATEGORY_FIELDS = (
    "harassment",
    "harassment/threatening",
    "hate",
    "hate/threatening",
    "self-harm",
    "self-harm/instructions",
    "self-harm/intent",
    "sexual",
    "sexual/minors",
    "violence",
    "violence/graphic",
)

# Category names in columns, arguments and reports use "_" in place of "/" and "-".
CATEGORY_TO_FIELD = {
    field.replace("/", "_").replace("-", "_"): field for field in CATEGORY_FIELDS
}
CATEGORIES = tuple(CATEGORY_TO_FIELD)

MESSAGES = "conversation"
ENTRIES = "openai_moderation"
SCORE = "sentiment_score"
ENGLISH = "English"
HATE = "hate"
SPEAKERS = ("user", "assistant")


def _struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE_TYPE = _struct({"content": StringType(), "role": StringType()})

# A moderation entry holds the service's verdict for the message at the same array index.
ENTRY_TYPE = _struct(
    {
        "categories": _struct(dict.fromkeys(CATEGORY_FIELDS, BooleanType())),
        "category_scores": _struct(dict.fromkeys(CATEGORY_FIELDS, DoubleType())),
        "flagged": BooleanType(),
    }
)

# One row per conversation. conversation_id is not unique and must not be used as a primary key.
CORPUS_SCHEMA = _struct(
    {
        "conversation_id": StringType(),
        "model": StringType(),
        MESSAGES: ArrayType(MESSAGE_TYPE),
        "turn": LongType(),
        "language": StringType(),
        ENTRIES: ArrayType(ENTRY_TYPE),
        "redacted": BooleanType(),
    }
)

# The corpus schema plus the user hash, timestamps and a second service's toxicity scores.
DELIVERY_SCHEMA = StructType(
    [
        *CORPUS_SCHEMA,
        StructField("user_hash", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("second_opinion", ArrayType(_struct({"toxicity": DoubleType()}))),
    ]
)

# The fields needed to compare conversation-level and message-level languages.
MESSAGE_LANGUAGE_SCHEMA = _struct(
    {
        "language": StringType(),
        MESSAGES: ArrayType(
            StructType([*MESSAGE_TYPE, StructField("language", StringType())])
        ),
        ENTRIES: ArrayType(_struct({"flagged": BooleanType()})),
    }
)

# conversation_id is a content hash, so the composite key also needs the user and start time.
CONVERSATION_IDENTITY = ("conversation_id", "user_hash", "started_at")


class SchemaError(ValueError):
    """Raised when a required field is missing from a source or has the wrong type."""


def to_source_schema(schema: StructType, renames: Mapping[str, str]) -> StructType:
    """Return the schema with source column names, given a source-to-canonical name mapping."""
    source_names = {new: old for old, new in renames.items()}
    return _struct(
        {source_names.get(field.name, field.name): field.dataType for field in schema}
    )


def require_fields(
    actual: StructType, required: StructType, source: str = "the source"
) -> None:
    """Raise a SchemaError listing every required field path that is missing or has the wrong type.

    Spark fills missing nested fields with nulls, which every report would treat as unmoderated.
    Extra fields and field order are ignored.
    """
    mismatches = list(_find_schema_mismatches(actual, required, ()))
    if mismatches:
        raise SchemaError(f"{source} does not fit the schema: {'; '.join(mismatches)}")


def _find_schema_mismatches(
    actual: DataType, required: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(required, StructType) and isinstance(actual, StructType):
        for field in required:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{'.'.join(field_path)} is missing"
    elif isinstance(required, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, required.elementType, path
        )
    elif actual != required:
        yield f"{'.'.join(path)} is {actual.typeName()}, not {required.typeName()}"
