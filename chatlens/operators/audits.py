"""Corpus audits: row count reconciliation, field inventories and data quality checks."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    flatten,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from chatlens.functions.conversations import (
    conversation_text,
    message_contents,
    message_count,
)
from chatlens.functions.moderation import entry_count, entry_flags, is_toxic
from chatlens.operators.conform import union_labelled
from chatlens.schema import CORPUS_SCHEMA, require_fields


def size_aggregates(condition: Column | None = None) -> list[Column]:
    """Return the row_count, message_count and entry_count aggregate expressions.

    If `condition` is given, only matching rows are counted. Null array elements are included.
    """
    sizes = {
        "row_count": lit(1),
        "message_count": message_count(),
        "entry_count": entry_count(),
    }
    return [
        zeroifnull(F.sum(size if condition is None else when(condition, size))).alias(
            name
        )
        for name, size in sizes.items()
    ]


def corpus_size(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, messages and moderation entries, without reading any text."""
    return corpus.groupBy(*by).agg(*size_aggregates())


def row_count_audit(
    raw_tables: Mapping[str, DataFrame],
    merged: DataFrame,
    stage_filters: Mapping[str, Column],
) -> DataFrame:
    """Return the counts for each named stage, to verify that no data was lost.

    Each raw table is counted separately. The subsets of `merged` defined by `stage_filters` are
    counted in a single pass.
    """
    sizes = [
        struct(lit(name).alias("stage"), *size_aggregates(condition))
        for name, condition in stage_filters.items()
    ]
    raw_sizes = union_labelled(
        {name: corpus_size(df) for name, df in raw_tables.items()}, "stage"
    )
    return raw_sizes.union(
        merged.agg(array(*sizes).alias("sizes")).select(inline("sizes"))
    )


def field_inventory(raw: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """List each leaf field of a source with its merge status and non-null value count.

    `status` is 'renamed', 'kept' or 'dropped'. Raises SchemaError if the source cannot be merged.
    """
    require_fields(raw.withColumnsRenamed(dict(renames)).schema, CORPUS_SCHEMA)
    canonical = dict(_leaf_values(CORPUS_SCHEMA))

    def describe_field(path: str, values: Column) -> Column:
        status = (
            "renamed" if path in renames else "kept" if path in canonical else "dropped"
        )
        return struct(
            lit(path).alias("field_path"),
            lit(status).alias("status"),
            zeroifnull(F.sum(array_size(array_compact(values)))).alias("value_count"),
        )

    fields = array(
        *[describe_field(path, values) for path, values in _leaf_values(raw.schema)]
    )
    return raw.agg(fields.alias("fields")).select(inline("fields"))


def validation_failure_reason() -> Column:
    """Return the first check a row fails on its messages, verdicts or language; null if valid."""
    return (
        when(message_count() == 0, "no_messages")
        .when(exists(message_contents(), isnull), "null_content")
        .when(entry_count() == 0, "no_verdicts")
        .when(message_count() != entry_count(), "length_mismatch")
        .when(exists(entry_flags(), isnull), "null_flag")
        .when(coalesce("language", lit("")) == "", "no_language")
    )


def find_duplicate_ids(corpus: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return duplicate ids with their distinct text count and row counts per source and verdict.

    Only hashes of the texts are shuffled. The first aggregation groups by id and hash, so a
    skewed id is either combined map-side or spread over many tasks.
    """
    source_filters = {f"rows_{source}": col("source") == source for source in sources}
    verdict_filters = {"toxic_rows": col("toxic"), "non_toxic_rows": ~col("toxic")}
    digest = unhex(sha2(conversation_text(), 256))
    counts_by_text = (
        corpus.select(
            "conversation_id", "source", digest.alias("text"), is_toxic().alias("toxic")
        )
        .groupBy("conversation_id", "text")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in (source_filters | verdict_filters).items()
            ]
        )
    )
    counts_by_id = counts_by_text.groupBy("conversation_id").agg(
        *[F.sum(name).alias(name) for name in source_filters],
        count("*").alias("distinct_texts"),
        *[F.sum(name).alias(name) for name in verdict_filters],
    )
    return counts_by_id.filter(sum(map(col, source_filters)) > 1)


def _leaf_values(schema: StructType) -> Iterator[tuple[str, Column]]:
    """Yield each leaf field's dotted path and a flattened array column of its values per row."""

    def walk(
        path: str, values: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from walk(
                    f"{path}.{field.name}", values[field.name], field.dataType
                )
        elif isinstance(data_type, ArrayType):
            yield from walk(path, flatten(array_compact(values)), data_type.elementType)
        else:
            yield path, values

    for column in schema:
        value = col(f"`{column.name}`")
        if isinstance(column.dataType, ArrayType):
            yield from walk(column.name, value, column.dataType.elementType)
        else:
            yield from walk(column.name, array(value), column.dataType)
