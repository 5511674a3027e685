"""Per-file schema validation for Parquet sources.

Spark infers a table's schema from one file and reads fields missing from other files as null. In
these corpora a null would be mistaken for "not moderated", so the executors check every footer.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chatlens.schema import require_fields
from chatlens.sources.filesystem import resolve_arrow_path


def require_fields_in_files(
    spark: SparkSession, paths: Sequence[str], required: StructType
) -> None:
    """Raise a SchemaError naming the file and field if any file does not satisfy the schema.

    Files are grouped by footer schema, and one file per group is validated through Spark. A file
    that Arrow cannot open forms its own group.
    """

    @arrow_udf("string")
    def fingerprint_schemas(file_paths: pa.Array) -> pa.Array:
        return pa.array(map(_schema_fingerprint, file_paths.to_pylist()), pa.string())

    files_df = spark.read.format("binaryFile").load(list(paths))
    # Any columns after the four binaryFile columns are partition columns.
    partition_fields = files_df.schema.fields[4:]
    for _, file in (
        files_df.groupBy(fingerprint_schemas("path")).agg(F.min("path")).collect()
    ):
        file_schema = StructType([*spark.read.parquet(file).schema, *partition_fields])
        require_fields(file_schema, required, source=file)


def file_has_fields(required: StructType) -> Column:
    """Return a file stream filter that keeps every row but raises on an incompatible file schema."""

    @arrow_udf("boolean")
    def validate_file_schemas(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        validated_files = set()
        for uris in batches:
            for file in set(map(unquote, uris.unique().to_pylist())) - validated_files:
                projected_schema = pa.schema(
                    field
                    for field in _read_footer_schema(file)
                    if field.name in required.names
                )
                require_fields(
                    from_arrow_schema(projected_schema, prefer_timestamp_ntz=True),
                    required,
                    file,
                )
                validated_files.add(file)
            yield uris.is_valid()

    return validate_file_schemas("_metadata.file_path")


def _read_footer_schema(file: str) -> pa.Schema:
    filesystem, path = resolve_arrow_path(file)
    return pq.read_schema(path, filesystem=filesystem)


def _schema_fingerprint(file: str) -> str:
    try:
        return repr(
            [(field.name, str(field.type)) for field in _read_footer_schema(file)]
        )
    except (OSError, pa.ArrowException):
        return file
