"""Read legacy ARC records (versions 1 and 2), and read and write WARC 1.1 records."""

import gzip
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

VERSION_BLOCK_PREFIX = b"filedesc://"
MAX_HEADER_LINE_BYTES = 1 << 20
READ_CHUNK_BYTES = 1 << 24
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Old crawlers left spaces in URLs and content types, so fields are located relative to the date.
_HEADER_PREFIX_PATTERN = (
    rb"(?>(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12,17}) )(?P<type>.*?) ?"
)
_LENGTH_PATTERN = rb"(?<= )(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb"(?<= )(?:\d+|-) (?P<checksum>\S+) \S+ \d+ \S+ "
        + _LENGTH_PATTERN
    ),
}
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(rb"[^\x21-\x7e]")


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record, or unparsed bytes if ``url`` is None. ``offset`` is measured in uncompressed bytes."""

    offset: int
    block: bytes
    date: str
    url: str | None = None
    address: str | None = None
    content_type: str | None = None
    checksum: str | None = None
    truncated: bool = False


def _read_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so the file size bounds memory use even if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _to_iso_date(digits: bytes) -> str | None:
    """Convert a UTC ARC date to ISO 8601, or None if invalid. Input seconds may be missing or fractional."""
    text = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:14]}").isoformat() + "Z"
    except ValueError:
        return None


def _parse_optional_field(field: bytes | None) -> str | None:
    """Decode a header field, returning None if it is absent or a missing-value placeholder."""
    return (
        None
        if field in (None, b"", b"-", b"0", b"0.0.0.0", b"no-type")
        else field.decode("latin-1")
    )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed ARC stream, delimited by their declared lengths.

    Each version block sets the format of subsequent header lines. Unparseable lines are yielded as raw
    bytes, up to the next valid header. An invalid date falls back to the last valid one.
    """
    offset = 0
    version = 1
    date = UNKNOWN_DATE
    unparsed = bytearray()
    while line := stream.readline(MAX_HEADER_LINE_BYTES):
        candidate_versions = (
            (2, 1) if version == 2 or line.startswith(VERSION_BLOCK_PREFIX) else (1,)
        )
        header = next(
            filter(
                None, (_HEADER_PATTERNS[v].fullmatch(line) for v in candidate_versions)
            ),
            None,
        )
        if unparsed and (header or len(unparsed) >= READ_CHUNK_BYTES):
            yield ArcRecord(offset - len(unparsed), bytes(unparsed), date)
            unparsed.clear()
        if header is None:
            unparsed += line if unparsed or line.strip(b"\r\n") else b""
            offset += len(line)
            continue
        block = _read_bytes(stream, int(header["length"]))
        if line.startswith(VERSION_BLOCK_PREFIX):
            version = 2 if block.startswith(b"2 ") else 1
        date = _to_iso_date(header["date"]) or date
        url = _UNSAFE_IN_URI.sub(
            lambda match: b"%%%02X" % match[0][0], header["url"]
        ).decode()
        metadata = map(
            _parse_optional_field,
            (header["address"], header["type"], header.groupdict().get("checksum")),
        )
        yield ArcRecord(
            offset,
            block,
            date,
            url,
            *metadata,
            truncated=len(block) < int(header["length"]),
        )
        offset += len(line) + len(block)
    if unparsed:
        yield ArcRecord(offset - len(unparsed), bytes(unparsed), date)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HTTP_HEAD_END.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def serialize_warc_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member to allow random access by offset. Null fields are omitted."""
    lines = [
        f"{name}: {' '.join(value.split())}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), compression_level, mtime=0
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record of an uncompressed WARC stream. Field names are lowercased."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:40]!r}")
        fields, name = {}, None
        while (header_line := stream.readline().decode(errors="replace")).strip("\r\n"):
            if header_line[0] in " \t" and name:
                fields[name] += f" {header_line.strip()}"
            else:
                raw_name, _, value = header_line.partition(":")
                name = raw_name.strip().lower()
                fields[name] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := _read_bytes(stream, length)) < length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block
