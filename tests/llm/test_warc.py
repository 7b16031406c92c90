"""Test converting ARC files to WARC and reading them back. The archives are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from perkwise.llm import warc
from perkwise.llm.archive_records import read_arc, read_warc, serialize_warc_record
from tests.llm.corpus_data import random_text, table, with_clashing_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"


def arc_record(version, url, block, date="19990102030405", content_type="text/html"):
    v2_fields = "200 c0ffee - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_file(version, *records):
    version_block = arc_record(
        version, "filedesc://old.arc", f"{version} 0 Library\nURL ...\n".encode()
    )
    return version_block + b"".join(arc_record(version, *record) for record in records)


@given(
    st.sampled_from([1, 2]),
    st.lists(st.binary() | st.just(arc_record(1, "http://inner.example/", b"x"))),
)
def test_blocks_are_delimited_by_declared_length(version, blocks):
    archive = arc_file(version, *(("http://a.example/", block) for block in blocks))
    records = list(read_arc(io.BytesIO(archive)))[1:]
    assert [record.block for record in records] == blocks
    assert all(
        archive[record.offset :].startswith(b"http://a.example/ ") for record in records
    )
    warc_bytes = b"".join(
        serialize_warc_record({"WARC-Type": "resource"}, block, 1) for block in blocks
    )
    assert [
        block for _, block in read_warc(io.BytesIO(gzip.decompress(warc_bytes)))
    ] == blocks


def test_version_block_sets_header_format_for_subsequent_records():
    edge_case = (
        "http://a.example/two words/é",
        b"x",
        "199901020304",
        "text/html; charset=latin-1",
    )
    _, v1_record, _, v2_record = read_arc(
        io.BytesIO(arc_file(1, edge_case) + arc_file(2, edge_case))
    )
    for record in (v1_record, v2_record):
        assert (record.url, record.date) == (
            "http://a.example/two%20words/%C3%A9",
            "1999-01-02T03:04:00Z",
        )
        assert (record.address, record.content_type) == (
            "192.0.2.7",
            "text/html; charset=latin-1",
        )
    assert (v1_record.checksum, v2_record.checksum) == (None, "c0ffee")


def test_read_arc_preserves_corrupt_records_and_continues():
    archive = (
        arc_file(1)
        + b"no header\nat all\n"
        + arc_record(1, "http://a.example/", b"0123456789", "19991399000000")
    )
    _, unparsed_record, truncated_record = read_arc(io.BytesIO(archive[:-5]))
    assert (unparsed_record.url, unparsed_record.block) == (
        None,
        b"no header\nat all\n",
    )
    assert (
        truncated_record.block,
        truncated_record.truncated,
        truncated_record.date,
    ) == (b"012345", True, "1999-01-02T03:04:05Z")


def test_truncated_warc_record_raises():
    with pytest.raises(ValueError, match="cut short"):
        list(
            read_warc(
                io.BytesIO(
                    gzip.decompress(serialize_warc_record({}, b"0123456789", 1))[:-8]
                )
            )
        )


def test_conversion_preserves_records_and_deduplicates_payloads(any_spark, tmp_path):
    shared_page = b"s" * 100
    small_page = b"t" * 99
    long_page = random_text(1, 200_000).encode()
    pages = {
        "late": shared_page,
        "small 1": small_page,
        "long": long_page,
        "empty": b"",
    }
    v1_archive = arc_file(
        1,
        *(
            (f"http://a.example/{name}", HTTP_HEADER + page)
            for name, page in pages.items()
        ),
    )
    extra_records = [
        ("dns:a.example", b"192.0.2.7"),
        ("ftp://a.example/f", shared_page),
    ]
    extra_records += [("http://a.example/small 2", HTTP_HEADER + small_page)]
    v2_archive = arc_file(
        2,
        ("http://a.example/early", HTTP_HEADER + shared_page, "19970101000000"),
        *extra_records,
    )
    (tmp_path / "old files").mkdir()
    duplicate_record = arc_record(1, "http://a.example/late", HTTP_HEADER + shared_page)
    (tmp_path / "old files" / "a 100%.arc").write_bytes(
        v1_archive + duplicate_record + b"?"
    )
    (tmp_path / "old files" / "b.arc.gz").write_bytes(
        gzip.compress(v2_archive[:90]) + gzip.compress(v2_archive[90:])
    )

    files_df = warc.list_archive_files(any_spark, str(tmp_path / "old files"))
    input_df = with_clashing_columns(
        files_df.union(files_df).union(table(any_spark, [(None,)], "path string"))
    )
    manifest_df = warc.convert_arc_files(input_df, str(tmp_path / "new files"))
    assert sorted(row[2:] for row in manifest_df.collect()) == [(5, 0, 0), (7, 2, 1)]

    records = warc.read_warc_files(
        warc.list_archive_files(any_spark, str(tmp_path / "new files"))
    )
    records = records.withColumn("server", warc.http_header("SERVER")).collect()
    records_by_id = {record.record_id: record for record in records}
    assert sorted(
        (record.record_type, (record.url or "").rpartition("/")[2])
        for record in records_by_id.values()
    ) == [
        ("metadata", ""),
        ("resource", "f"),
        *(
            ("response", name)
            for name in (
                "dns:a.example",
                "early",
                "empty",
                "long",
                "small%201",
                "small%202",
            )
        ),
        *[("revisit", "late")] * 2,
        *[("warcinfo", "")] * 2,
    ]
    for record in filter(lambda record: record.url, records):
        original = records_by_id[record.refers_to or record.record_id]
        assert (
            record.payload_digest
            == f"sha256:{hashlib.sha256(original.payload).hexdigest()}"
        )
        assert record.server == ("old" if record.url.startswith("http") else None)
        assert original is record or (original.url, record.payload) == (
            "http://a.example/early",
            b"",
        )
    assert long_page in [record.payload for record in records]


def test_conversion_is_deterministic_and_rejects_existing_output_dir(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc_file(1, ("http://a.example/", HTTP_HEADER)))
    files_df = warc.list_archive_files(spark, str(tmp_path / "a.arc"))
    paths = [
        warc.convert_arc_files(files_df, str(tmp_path / name)).first().path
        for name in ("one", "two")
    ]
    assert len({Path(path.removeprefix("file:")).read_bytes() for path in paths}) == 1
    with pytest.raises(FileExistsError):
        warc.convert_arc_files(files_df, str(tmp_path / "one"))


def test_empty_input_returns_no_records(spark, tmp_path):
    manifest_df = warc.convert_arc_files(
        table(spark, [], "path string"), str(tmp_path / "new")
    )
    assert warc.read_warc_files(manifest_df).isEmpty()
