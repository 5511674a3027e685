"""Parse and serialize WARC records (ISO 28500) and the HTTP messages they contain."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    """A WARC record. Field names are lowercased and values of repeated fields are space-joined."""

    fields: dict[str, str]
    block: bytes


def format_fields(fields: Mapping[str, object]) -> str:
    """Format fields as `Name: value` lines, skipping None values."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )


def parse_fields(lines: bytes) -> dict[str, str]:
    fields = {}
    for line in _LINE_CONTINUATION.sub(" ", lines.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]} {value}" if name in fields else value
    return fields


def gzipped_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to any record."""
    header = f"WARC/1.1\r\n{format_fields(fields)}Content-Length: {len(block)}\r\n\r\n"
    record = b"%b%b\r\n\r\n" % (header.encode(), block)
    # Most records are tiny, so initializing full-size zlib tables would cost more than compression.
    window_bits = min(max(len(record).bit_length(), 10), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level=4, wbits=16 + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ValueError on corrupt or truncated input."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is incomplete")
        yield Record(fields, block)


def split_block(record: Record) -> tuple[str | None, bytes]:
    """Return (HTTP start line and headers, raw body), or (None, block) for a non-HTTP record."""
    if not record.fields.get("content-type", "").lower().startswith("application/http"):
        return None, record.block
    head, *body = _BLANK_LINE.split(record.block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(body)
