"""Read WARC archives into a DataFrame of records and assemble them into one row per capture.

A capture's records can appear anywhere, even in different files, and are linked only by their
WARC-Concurrent-To fields. Crawlers differ in which record references which, so links are treated
as bidirectional.
"""

import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlens.llm.arrays import ROW_BYTES
from chatlens.llm.task_files import open_file
from chatlens.llm.warc_records import Record, parse_fields, read_records, split_block
from chatlens.operators.skew import join_skewed
from chatlens.sources.scratch import materialize

RECORD_SCHEMA = """
    record_id string, record_type string, concurrent_to array<string>, refers_to string,
    target_uri string, date string, http_head string, fields map<string, string>,
    payload binary, payload_bytes long, payload_sha256 string
"""

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_BATCH_BYTES = 4 * 2**20


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the .warc and .warc.gz files in `folder` into one RECORD_SCHEMA row per record.

    Files are streamed, so they can be any size. The payload is the content block after any HTTP
    headers. Its size and digest are computed rather than read from headers, and only those two are
    kept if `payloads` is False. `fields` holds a parsed application/warc-fields block. A corrupt
    file raises an error that includes its path.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches):
        for uri in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, batch_bytes = [], 0
            for record in _read_archive_file(uri):
                rows.append(_record_to_row(record, payloads))
                batch_bytes += len(record.block) + ROW_BYTES
                if batch_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(read_partition, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    The output columns are capture_id, target_uri, date, request, response, metadata and
    original_id. `response` is the response, revisit or resource record, `request` is its request or
    null, and `metadata` is an array of its metadata records. original_id identifies the capture
    that stores the payload.

    Request and metadata records belong to a capture if they are linked to it directly or through
    one other record. Orphan records get their own row with a null response. If a capture has
    multiple requests, the one with the smallest id is used. Records are deduplicated by id, with
    duplicates combined before any shuffle. Records with a null id or any other type are dropped.
    Empty input returns no rows.
    """
    record_type = col("record_type")
    is_valid = col("record_id").isNotNull() & record_type.isin(
        *_CAPTURE_TYPES, *_COMPANION_TYPES
    )
    records = materialize(records.where(is_valid), "records")
    record_structs = records.select("record_id", struct("*").alias("record"))
    is_capture = col("record.record_type").isin(*_CAPTURE_TYPES)
    companions = record_structs.where(~is_capture).dropDuplicates(["record_id"])
    joined = companions.join(_map_records_to_captures(records), "record_id", "left")
    members = joined.unionByName(
        record_structs.where(is_capture), allowMissingColumns=True
    )

    def when_type(column: str, *types: str) -> Column:
        return when(col("record.record_type").isin(*types), col(column))

    captures = members.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        min_by("record", when_type("record_id", "request")).alias("request"),
        first(when_type("record", *_CAPTURE_TYPES), ignorenulls=True).alias("response"),
        collect_list(when_type("record", "metadata")).alias("metadata"),
    )
    response = col("response")
    metadata = _sort_by_id(col("metadata"))
    primary_record = coalesce(response, "request", get(metadata, 0))
    is_revisit = response["record_type"] == "revisit"
    original_id = when(is_revisit, response["refers_to"]).otherwise(
        response["record_id"]
    )
    return captures.select(
        "capture_id",
        primary_record["target_uri"].alias("target_uri"),
        primary_record["date"].try_cast("timestamp").alias("date"),
        "request",
        "response",
        metadata.alias("metadata"),
        original_id.alias("original_id"),
    )


def with_originals(captures: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the capture referenced by original_id.

    The struct is null if that capture is missing. Structs for the most revisited captures are
    broadcast, so select small columns such as the payload size and digest.
    """
    captures = materialize(captures, "captures")
    is_original = col("original_id").eqNullSafe(col("capture_id"))
    annotated = captures.withColumn("original", when(is_original, struct(*columns)))
    is_revisit = col("original_id").isNotNull() & ~is_original
    revisits = captures.where(is_revisit)
    originals = annotated.where(is_original).select("original_id", "original")
    revisit_counts = revisits.groupBy("original_id").agg(count("*").alias("_revisits"))
    lookup = materialize(
        revisit_counts.join(originals, "original_id", "left"), "originals"
    )
    resolved = join_skewed(
        revisits.drop("original"), lookup, "original_id", "_revisits"
    )
    return annotated.where(~is_revisit).unionByName(resolved.drop("_revisits"))


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return distinct (record_id, capture_id) pairs for records one or two hops from a capture."""
    is_capture = col("record_type").isin(*_CAPTURE_TYPES)
    captures = (
        records.where(is_capture).select(col("record_id").alias("other")).distinct()
    )
    references = records.select(
        "record_id", explode("concurrent_to").alias("other")
    ).distinct()
    links = references.union(references.select("other", "record_id"))
    direct = links.join(captures, "other", "left_semi").distinct()
    direct = materialize(
        direct.select("record_id", col("other").alias("capture_id")), "members"
    )
    companions = records.where(~is_capture).select("record_id").distinct()
    unmatched = materialize(
        companions.join(direct, "record_id", "left_anti"), "unplaced"
    )
    if unmatched.isEmpty():
        return direct
    capture_lookup = direct.groupBy(col("record_id").alias("other")).agg(
        F.min("capture_id")
    )
    indirect = links.join(unmatched, "record_id").join(capture_lookup, "other")
    return direct.union(indirect.drop("other").distinct())


def _sort_by_id(records: Column) -> Column:
    def compare(a: Column, b: Column) -> Column:
        a_id, b_id = a["record_id"], b["record_id"]
        return when(a_id < b_id, -1).when(a_id > b_id, 1).otherwise(0)

    return array_sort(records, compare)


def _read_archive_file(uri: str) -> Iterator[Record]:
    with open_file(uri) as raw:
        stream = pa.CompressedInputStream(raw, "gzip") if uri.endswith(".gz") else raw
        try:
            yield from read_records(io.BufferedReader(stream, 2**16))
        except (ValueError, OSError) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _record_to_row(record: Record, keep_payload: bool) -> dict:
    fields = record.fields
    http_head, payload = split_block(record)
    has_fields = (
        fields.get("content-type", "").lower().startswith("application/warc-fields")
    )
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type", "").lower(),
        "concurrent_to": fields.get("warc-concurrent-to", "").split(),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields.get("warc-date"),
        "http_head": http_head,
    }
    if has_fields:
        row["fields"] = parse_fields(payload)
    elif row["record_type"] != "revisit":
        row["payload"] = payload if keep_payload else None
        row["payload_bytes"] = len(payload)
        row["payload_sha256"] = hashlib.sha256(payload).hexdigest()
    return row
