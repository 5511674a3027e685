"""WARC read/write tests. All archives and URLs are synthetic, and any corruption is deliberate."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from chatlens.llm.warc_reader import assemble_captures, read_archives, with_originals
from chatlens.llm.warc_writer import write_archives
from chatlens.sources.small import create_small_df
from tests.comparing import assert_rows
from tests.llm import corpus


def make_warc_record(record_type, record_id, *concurrent_to, extra=""):
    link_headers = "".join(
        f"WARC-Concurrent-To: <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type:\r\n  {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}{extra}"
    return (
        f"{header}Content-Length: {len(record_id)}\r\n\r\n{record_id}\r\n\r\n".encode()
    )


def test_joins_linked_records_in_either_direction_and_across_files(spark, tmp_path):
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1", "r1"),
    ]
    records_a += [
        make_warc_record("response", "r2", "q2"),
        make_warc_record("metadata", "m1", "r1"),
    ]
    records_a += [
        make_warc_record("revisit", "v1", extra="WARC-Refers-To: <r1>\r\n"),
        make_warc_record("response", "r1"),
    ]
    records_b = [
        make_warc_record("response", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("request", "lost", "gone"),
    ]
    records_b += [
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("metadata", "m3", "q2", "r2"),
    ]
    records_b += [make_warc_record("revisit", "v2", extra="WARC-Refers-To: <gone>\r\n")]
    (tmp_path / "a b.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records_b)))

    records_df = corpus.with_conflicting_columns(read_archives(spark, str(tmp_path)))
    captures_df = with_originals(assemble_captures(records_df), "response.payload")
    assert_rows(
        captures_df.select(
            "response.record_id",
            "request.record_id",
            "metadata.record_id",
            "original.payload",
        ),
        [
            ("<r1>", "<q1>", ["<m1>"], b"r1"),
            ("<r2>", "<q2>", ["<m2>", "<m3>"], b"r2"),
            ("<v1>", None, [], b"r1"),
            ("<v2>", None, [], None),
            (None, "<lost>", [], None),
        ],
    )


def test_duplicate_captures_are_deduplicated_without_join_explosion(spark, tmp_path):
    """Joining every copy of a record to every copy of its links would produce billions of rows."""
    records = [
        make_warc_record("request", "q", "r"),
        make_warc_record("response", "r", "q"),
    ]
    records += [
        make_warc_record("metadata", "m2", "q"),
        make_warc_record("metadata", "m1", "r"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records) * 30_000)
    captures_df = assemble_captures(read_archives(spark, str(tmp_path)))
    ids_df = captures_df.select(
        "response.record_id", "request.record_id", "metadata.record_id"
    )
    assert_rows(ids_df, [("<r>", "<q>", ["<m1>", "<m2>"])])


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    rows = corpus.edge_case_pages()
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    pages_df = corpus.with_conflicting_columns(pages_df)
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    files = write_archives(pages_df, str(tmp_path), captured_at=captured_at).collect()
    assert sum(file.n_pages for file in files) == len(rows)

    captures_df = assemble_captures(read_archives(spark, str(tmp_path)))
    stored_df = with_originals(captures_df, "response.payload").selectExpr(
        "bigint(metadata[0].fields['page-id'])",
        "original.payload",
        "unix_seconds(date)",
        "left(request.http_head, 5)",
    )
    epoch_seconds = int(captured_at.timestamp())
    assert_rows(
        stored_df,
        [(n, (html or "").encode(), epoch_seconds, "GET /") for n, _, html in rows],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    rows = [(7, "https://a.example/x?y#z", "<p>é</p>")]
    write_archives(
        create_small_df(spark, rows, "page_id int, url string, html string"),
        str(tmp_path),
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    data, headers = archive.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers.append(dict(line.split(": ") for line in lines))
        assert (
            version == "WARC/1.1"
            and body[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        )
        data = decompressor.unused_data
    _, request, response, metadata = headers
    assert [header["WARC-Type"] for header in headers] == [
        "warcinfo",
        "request",
        "response",
        "metadata",
    ]
    assert response["WARC-Concurrent-To"] == request["WARC-Record-ID"]
    assert metadata["WARC-Concurrent-To"] == response["WARC-Record-ID"]
    digest = hashlib.sha256(rows[0][2].encode()).hexdigest()
    assert response["WARC-Payload-Digest"] == f"sha256:{digest}"


@pytest.mark.parametrize(
    ("name", "pack"), [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_archive_error_includes_file_name(spark, tmp_path, name, pack):
    record_bytes = pack(make_warc_record("response", "a long payload"))
    (tmp_path / name).write_bytes(
        record_bytes + record_bytes[: 12 if name.endswith("gz") else -9]
    )
    with pytest.raises(Exception, match=f"{name} is damaged"):
        read_archives(spark, str(tmp_path)).collect()
