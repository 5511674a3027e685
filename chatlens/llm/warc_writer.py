"""Write web pages to WARC archives with payload deduplication."""

import hashlib
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from chatlens.llm.arrays import split_batches
from chatlens.llm.task_files import create_file, require_empty_folder
from chatlens.llm.warc_records import format_fields, gzipped_record

MIN_DEDUP_BYTES = 100

_NUM_SALTS = 2**16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
) -> DataFrame:
    """Write `part-NNNNNN.warc.gz` files to a new folder and return (file, n_pages, n_bytes).

    Each page produces a request, a response concurrent to the request, and a metadata record
    concurrent to the response that holds the `page-id`. Identical payloads of at least
    `min_dedup_bytes` are deduplicated: the page with the smallest id gets the response, and the
    others get revisit records that refer to it. Null ids sort last, and among duplicate rows
    exactly one gets the response.

    Null HTML is written as an empty payload, a null URL as about:blank, and invalid URL characters
    are percent-encoded. Pages are never truncated, and other columns are ignored. Empty input
    produces no archives. The file list is written last, to `manifest`.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        first_row = next(rows, None)
        if first_row:
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            count = 0
            with create_file(f"{folder}/{filename}") as stream:
                stream.write(_build_warcinfo_record(folder, filename, date))
                for page in itertools.chain([first_row], rows):
                    stream.write(b"".join(_build_page_records(page, folder, date)))
                    count += 1
                size = stream.tell()
            yield pa.RecordBatch.from_pylist(
                [{"file": filename, "n_pages": count, "n_bytes": size}]
            )

    rows = pages.select(
        col(id_column).cast("long").alias("id"),
        make_valid_utf8(url_column).alias("url"),
        coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload"),
    )
    annotated = _with_originals(rows, min_dedup_bytes)
    manifest = annotated.mapInArrow(
        write_partition, "file string, n_pages long, n_bytes long"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _with_originals(pages: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Add the payload digest, a unique `capture` key and, for revisits, the `original` key."""
    salt = pmod(xxhash64("id", "url"), lit(_NUM_SALTS)).alias("salt")
    sort_key = struct(col("id").isNull().alias("last"), "id", "url", "salt")
    salted = pages.select("*", sha2("payload", 256).alias("digest"), salt)
    # Salt duplicate payloads to avoid skew. The per-digest window sees only each bucket's first row.
    buckets = salted.groupBy("digest", "salt").agg(F.min(sort_key).alias("first"))
    buckets = buckets.withColumn(
        "first", F.min("first").over(Window.partitionBy("digest"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest", "salt").orderBy(sort_key)
    )
    joined = salted.withColumn("number", row_number).join(buckets, ["digest", "salt"])

    capture_key = concat_ws("/", "digest", "salt", "number")
    original_key = concat_ws("/", "digest", "first.salt", lit(1))
    is_revisit = (capture_key != original_key) & (
        octet_length("payload") >= min_dedup_bytes
    )
    return joined.select(
        *pages.columns,
        "digest",
        capture_key.alias("capture"),
        when(is_revisit, original_key).alias("original"),
        when(is_revisit, col("first.url")).alias("original_url"),
    )


def _build_warcinfo_record(folder: str, filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return gzipped_record(
        fields, b"software: chatlens\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_records(page: dict, folder: str, date: str) -> Iterator[bytes]:
    url = _to_target_uri(page["url"])
    request_id, capture_id, metadata_id = (
        _record_id(folder, page["capture"], part)
        for part in ("request", "capture", "metadata")
    )

    def build_header(
        record_type: str, record_id: str, concurrent_to: str | None, content_type: str
    ) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Concurrent-To": concurrent_to,
            "Content-Type": content_type,
        }

    host, _, path = url.partition("://")[2].partition("#")[0].partition("/")
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield gzipped_record(
        build_header("request", request_id, None, "application/http;msgtype=request"),
        http_request,
    )

    fields = build_header(
        "response", capture_id, request_id, "application/http;msgtype=response"
    )
    fields["WARC-Payload-Digest"] = f"sha256:{page['digest']}"
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    response_head = f"HTTP/1.1 200 OK\r\n{format_fields(headers)}\r\n".encode()
    if page["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(folder, page["original"], "capture"),
            "WARC-Refers-To-Target-URI": _to_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    yield gzipped_record(
        fields, response_head if page["original"] else response_head + page["payload"]
    )

    metadata = format_fields({"page-id": page["id"]}).encode()
    yield gzipped_record(
        build_header("metadata", metadata_id, capture_id, "application/warc-fields"),
        metadata,
    )


def _to_target_uri(url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else "about:blank"


def _record_id(*parts: str) -> str:
    """Return a deterministic record id that is stable across tasks and retries."""
    digest = hashlib.sha1("/".join(parts).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"
