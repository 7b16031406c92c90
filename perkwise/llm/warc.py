"""Convert legacy ARC files to WARC files with deduplicated payloads, and read WARC files as a DataFrame.

The ARC files are streamed twice: once to build a payload digest index, which Spark uses to identify
revisits, and once to write the output. Payloads are never shuffled. Record ids are derived from the
file path and offset, so a retried task writes identical bytes.
"""

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, regexp_substr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from perkwise.llm.archive_records import (
    VERSION_BLOCK_PREFIX,
    ArcRecord,
    read_arc,
    read_warc,
    split_http,
    serialize_warc_record,
)
from perkwise.scale.hot_keys import lookup_join
from perkwise.sources.storage import checkpoint, exists, qualify_path

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3
TASKS_PER_CORE = 32
BATCH_BYTES = 8 << 20
BATCH_RECORDS = 10_000
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TEXT, _LONG = pa.string(), pa.int64()
_METADATA_FIELDS = dict.fromkeys(
    ("path", "record_id", "record_type", "url", "date", "http_head", "payload_digest"),
    _TEXT,
)
_INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "offset": _LONG,
        "payload_bytes": _LONG,
        "truncated": pa.bool_(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "refers_to": _TEXT,
        "content_type": _TEXT,
        "payload": pa.binary(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "arc_path": _TEXT,
        "path": _TEXT,
        "n_records": _LONG,
        "n_revisits": _LONG,
        "n_damaged": _LONG,
    }
)


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of each file in a directory or matching a glob, with partitions balanced by file size."""
    return spark.read.format("binaryFile").load(path).select("path")


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing."""
    return regexp_substr(
        "http_head", lit(rf"(?im)(?<=^\Q{name}\E:[ \t]{{0,16}})\S[^\r\n]*")
    )


def index_arc_files(files: DataFrame) -> DataFrame:
    """Return one row per ARC record, with its WARC record id, type, date and payload digest."""

    def index_file(path: str) -> Iterator[dict]:
        with _open_archive(path) as stream:
            for record in read_arc(stream):
                head, payload = split_http(record.block)
                metadata = _extract_metadata(
                    path,
                    {k.lower(): v for k, v in _warc_fields(path, record).items()},
                    head,
                )
                index_fields = {
                    "offset": record.offset,
                    "payload_bytes": len(payload),
                    "truncated": record.truncated,
                }
                yield metadata | index_fields

    return _map_files(files, index_file, _INDEX_SCHEMA)


def convert_arc_files(
    files: DataFrame,
    output: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each plain or gzipped ARC file in ``files.path`` to a WARC file in the new directory ``output``.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated across files.
    The first by ``order_by`` (over the columns of ``index_arc_files``; nulls last, then by file and offset)
    stays a response, and the rest become revisits of it. Duplicate records are converted like any other.

    Nothing is dropped: version blocks become warcinfo records, content without HTTP headers becomes resource
    records, and unparseable bytes become metadata records. Incomplete records are marked as truncated.
    Null paths are skipped and duplicate paths are converted once. Returns one row per output file:
    ``arc_path``, ``path``, ``n_records``, ``n_revisits`` and ``n_damaged``.
    """
    spark = files.sparkSession
    if exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    files = checkpoint(files.select("path").dropna().distinct())
    n_tasks = (
        min(files.count(), TASKS_PER_CORE * spark.sparkContext.defaultParallelism) or 1
    )
    files = files.repartition(n_tasks)

    is_complete_response = (col("record_type") == "response") & ~col("truncated")
    responses = index_arc_files(files).where(
        is_complete_response & (col("payload_bytes") >= min_revisit_bytes)
    )
    sort_key = struct(isnull(order_by), order_by, "path", "offset").alias("place")
    record = struct(sort_key, "record_id", "url", "date").alias("record")
    index = checkpoint(responses.select("path", "offset", "payload_digest", record))
    groups = index.groupBy("payload_digest").agg(
        F.min("record").alias("original"), count("*").alias("n_copies")
    )
    duplicates = lookup_join(
        index,
        groups.where("n_copies > 1"),
        ["payload_digest"],
        "inner",
        scatter_by="record",
    )
    revisits = duplicates.where("record.record_id != original.record_id").select(
        "path", "offset", "original.record_id", "original.url", "original.date"
    )

    write_warc = partial(_convert_file, qualify_path(spark, output))
    left, right = (
        df.repartition(n_tasks, "path").groupBy("path") for df in (files, revisits)
    )
    return checkpoint(
        left.cogroup(right).applyInArrow(
            write_warc, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files in ``files.path``, one row per record. A corrupt file fails the job.

    ``payload`` holds the bytes stored after the record's ``http_head``. It is empty for a revisit, whose
    ``refers_to`` is the ``record_id`` of the response that contains the payload.
    """

    def read_records(path: str) -> Iterator[dict]:
        with _open_archive(path) as stream:
            for fields, block in read_warc(stream):
                content_type = fields.get("content-type", "")
                head, payload = (
                    split_http(block)
                    if content_type.startswith("application/http")
                    else (b"", block)
                )
                content = {
                    "refers_to": fields.get("warc-refers-to"),
                    "content_type": content_type,
                    "payload": payload,
                }
                yield _extract_metadata(path, fields, head) | content

    return _map_files(files, read_records, _RECORD_SCHEMA)


def _warc_fields(path: str, record: ArcRecord) -> dict[str, str | None]:
    """Map an ARC header line to the equivalent WARC header fields."""
    head, payload = split_http(record.block)
    if record.url is None:
        record_type = "metadata"
        content_type = "application/octet-stream"
    elif record.url.startswith(VERSION_BLOCK_PREFIX.decode()):
        record_type = "warcinfo"
        content_type = "text/plain"
    elif head or record.url.startswith("dns:"):
        record_type = "response"
        content_type = HTTP_RESPONSE if head else "text/dns"
    else:
        record_type = "resource"
        content_type = record.content_type or "application/octet-stream"
    is_capture = record_type in ("response", "resource")
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>",
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url if is_capture else None,
        "WARC-IP-Address": record.address if is_capture else None,
        "WARC-Payload-Digest": _digest(payload) if is_capture else None,
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "ARC-Checksum": record.checksum,
        "Content-Type": content_type,
    }


def _convert_file(output: str, source: pa.Table, revisits: pa.Table) -> pa.Table:
    arc_path = source["path"][0].as_py()
    originals = {row["offset"]: row for row in revisits.to_pylist()}
    stem = posixpath.basename(arc_path).removesuffix(".gz").removesuffix(".arc")
    name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, arc_path).hex}.warc.gz"
    file_system, output_dir = resolve_filesystem(output)
    file_system.create_dir(output_dir)
    # Rename the file only once it is complete, so a lost executor leaves just a hidden temporary file.
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
    n_records = 0
    n_damaged = 0
    with _open_archive(arc_path) as stream, file_system.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as sink:
        for record in read_arc(stream):
            fields, block = _warc_fields(arc_path, record), record.block
            if original := originals.get(record.offset):
                block = split_http(block)[0]
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["url"],
                    "WARC-Refers-To-Date": original["date"],
                }
            sink.write(
                serialize_warc_record(
                    fields | {"WARC-Block-Digest": _digest(block)},
                    block,
                    COMPRESSION_LEVEL,
                )
            )
            n_records += 1
            n_damaged += record.truncated or record.url is None
    file_system.move(temp_path, f"{output_dir}/{name}")
    return pa.table(
        [[arc_path], [f"{output}/{name}"], [n_records], [len(originals)], [n_damaged]],
        schema=_MANIFEST_SCHEMA,
    )


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _extract_metadata(
    path: str, fields: dict[str, str | None], http_head: bytes
) -> dict[str, str | None]:
    return {
        "path": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_head": http_head.decode("latin-1"),
        "payload_digest": fields.get("warc-payload-digest"),
    }


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path that can be used inside a task."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    file_system, fs_path = resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _map_files(
    files: DataFrame, read_records: Callable[[str], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``read_records`` to each file and emit the rows in Arrow batches of bounded size."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_records(path)
        ):
            rows.append(row)
            n_bytes += len(row["http_head"]) + len(row.get("payload", b""))
            if n_bytes >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        files.select("path")
        .dropna()
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )
