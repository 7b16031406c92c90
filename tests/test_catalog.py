"""Tests for parsing, exporting and summarizing catalogs. The malformed lines are synthetic."""

import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException

from perkwise.operators import catalog
from perkwise.sources import catalog_files
from perkwise.sources.tables import Tables
from tests.sample_data import OFFER_FIELDS, make_df

EDGE_CASE_LINES = [
    '{"id": "a", "id": "b", "duration": 3, "channels": ["web", null]}',
    '{"reward": "six", "reward": -0, "meta": {"id": 1, "id": 2}, "Reward": "ignored"}',
    ' { "id" :\t"\\u00e9\\n\\ud83c\\udf81" , "channels" : [ ] } ',
    '{"reward": 9223372036854775807, "duration": 0.30000000000000004}',
    '{"reward": 9223372036854775808}',
    '{"reward": 1e2}',
    '{"reward": 01}',
    '{"reward": ""}',
    '{"duration": NaN}',
    '{"duration": "NaN"}',
    '{"id": {"a": 1, "a": 2}}',
    '{"channels": ["web" "email"], "id": "a"}',
    '{"channels": [["web"]]}',
    '{"channels": ["web", 1]}',
    '{"other": [1,]}',
    '{"other": "raw\ttab"}',
    "{'id': 'a'}",
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"}]}',
    '{"id": "a"}, {"reward": 1}]}',
    '{"id": "a"} // note',
    '{"id": "a"},',
    '[{"id": "a"}]',
    '{"items": [], "unreadable": "x"}',
    *("{}", "[]", "null", '""', "5"),
]


def parse_in_python(line: str) -> tuple | None:
    def is_nullable_string(value):
        return value is None or isinstance(value, str)

    def is_nullable_long(value):
        return value is None or (type(value) is int and -(2**63) <= value < 2**63)

    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    offer_id, offer_type, reward, difficulty, duration, channels = map(
        record.get, OFFER_FIELDS
    )
    channels_valid = channels is None or (
        isinstance(channels, list) and all(map(is_nullable_string, channels))
    )
    numbers_valid = (
        is_nullable_long(reward)
        and is_nullable_long(difficulty)
        and type(duration) in (int, float, type(None))
    )
    if not (
        is_nullable_string(offer_id)
        and is_nullable_string(offer_type)
        and numbers_valid
        and channels_valid
    ):
        return None
    return (
        offer_id,
        offer_type,
        reward,
        difficulty,
        None if duration is None else float(duration),
        channels,
    )


def assert_parsed_like_python(spark, lines):
    rows = catalog_files.parse_offer_lines(
        make_df(spark, zip(lines), "line_text string")
    ).collect()
    actual = {
        row.line_text: (
            tuple(row[name] for name in OFFER_FIELDS) if row.well_formed else None
        )
        for row in rows
    }
    assert actual == {line: parse_in_python(line) for line in lines if line.strip()}


def test_parser_matches_python_on_edge_case_and_truncated_lines(spark):
    assert_parsed_like_python(
        spark, [line[:end] for line in EDGE_CASE_LINES for end in range(len(line) + 1)]
    )


scalar_strategy = (
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5)
)
record_strategy = st.dictionaries(
    st.sampled_from([*OFFER_FIELDS, "ID"]),
    scalar_strategy | st.lists(scalar_strategy, max_size=2),
    max_size=2,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(record_strategy, min_size=40, max_size=80))
def test_parser_matches_python_on_arbitrary_records(spark, batch):
    assert_parsed_like_python(spark, [json.dumps(record) for record in batch])


def test_read_modes_capture_or_raise_on_corrupt_records(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": "a"}\r\n\n{"id": "cut sho\n')
    (tmp_path / "empty.json").write_text("")
    permissive_df = catalog_files.read_offers(
        spark, str(tmp_path), "PERMISSIVE"
    ).select("id", "corrupt_record")
    assert permissive_df.collect() == [("a", None), (None, '{"id": "cut sho')]
    with pytest.raises(PySparkException, match="malformed offer line"):
        catalog_files.read_offers(spark, str(tmp_path)).count()


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_exports_are_lossless_and_never_overwrite(
    spark, awkward_dir, tmp_path, file_format
):
    offers_df = Tables(spark, awkward_dir).offers
    path = str(tmp_path / "export")
    catalog_files.write_offers(offers_df, path, file_format)
    round_trip_df = catalog_files.read_exported_offers(spark, path, file_format)
    assert Counter(map(repr, round_trip_df.collect())) == Counter(
        map(repr, offers_df.collect())
    )
    assert (tmp_path / "export" / "offer_type=bogo").is_dir() == (
        file_format == "parquet"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        catalog_files.write_offers(offers_df, path, file_format)


@pytest.fixture(scope="module")
def offers(spark):
    rows = [
        ("a" * 32, "bogo", 5, 5, 7.0, ["web", "email"]),
        ("b" * 32, "bogo", 10, 20, 5.0, ["email", "mobile", "social"]),
        ("c", "discount", 2, 10, 7.0, ["web"]),
        ("d" * 32, None, 0, None, 3.0, None),
    ]
    return make_df(spark, rows, "offers")


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ({}, "abcd"),
        ({"types": ["bogo"]}, "ab"),
        ({"types": []}, ""),
        ({"any_channel": ["social", "web"]}, "abc"),
        ({"any_channel": []}, ""),
        ({"all_channels": ["web", "email"]}, "a"),
        ({"max_difficulty": 10, "any_channel": ["web"]}, "ac"),
    ],
)
def test_filter_conditions(offers, conditions, expected):
    assert (
        "".join(
            sorted(
                row.id[0]
                for row in catalog.filter_offers(offers, **conditions).collect()
            )
        )
        == expected
    )


def test_rollup_across_channels_counts_each_offer_once(offers):
    summary = catalog.offer_summary(
        offers, ["offer_type", "channel"], "rollup"
    ).collect()
    assert {row.level for row in summary} == {0, 1, 3}
    assert [
        (r.n_offers, r.mean_reward)
        for r in summary
        if (r.level, r.offer_type) == (1, "bogo")
    ] == [(2, 7.5)]


def test_only_offers_without_warnings_are_publishable(offers):
    assert [row.id for row in catalog.publishable_offers(offers).collect()] == [
        "a" * 32
    ]
