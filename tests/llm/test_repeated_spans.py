"""Test BWT merging against a naive suffix sort, and span removal against a brute-force index of all windows."""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkwise.llm import bwt, jobs
from perkwise.llm.anchors import NUM_ANCHOR_SLOTS, AnchorChunker
from perkwise.llm.repeated_spans import remove_repeated_spans
from perkwise.llm.sql import load_job_sql
from tests.llm.corpus_data import (
    TEXT_SCHEMA,
    sort_rows,
    random_text,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.sql_check import assert_same_rows


def encode_strings(strings) -> np.ndarray:
    return np.frombuffer(
        "".join(f"{string}\0" for string in strings).encode(), np.uint8
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", max_size=14), min_size=1), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_bwt_merge_matches_naive_suffix_sort(shards, depth):
    corpus = encode_strings(string for shard in shards for string in shard).tobytes()
    suffixes = sorted(
        (corpus[start : corpus.index(0, start)], start) for start in range(len(corpus))
    )
    merged, lcp = bwt.merge(
        [bwt.transform(encode_strings(shard)) for shard in shards], depth
    )

    prefixes = [suffix[:depth] for suffix, _ in suffixes]
    assert [
        corpus[start : corpus.index(0, start)][:depth] for start in merged.positions
    ] == prefixes
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    if depth > max(len(suffix) for suffix, _ in suffixes):
        assert merged.positions.tolist() == [start for _, start in suffixes]
        assert merged.symbols.tolist() == [corpus[start - 1] for _, start in suffixes]


@pytest.mark.parametrize("window", [8, 23, 50])
@pytest.mark.parametrize(
    "crowded", [np.empty(0, np.int64), np.arange(0, NUM_ANCHOR_SLOTS, 2)]
)
def test_each_window_is_in_one_chunk_with_content_defined_anchor(window, crowded):
    symbols = encode_strings(
        [
            random_text(1, 9000),
            "x" * 400,
            "short",
            random_text(2, 40) + random_text(1, 6000),
        ]
    )
    text = symbols.tobytes()
    anchor_by_window = {}
    window_starts = []
    for start, length, anchor in zip(
        *AnchorChunker(window, crowded).stretches(symbols)
    ):
        for pos in range(start, start + length - window + 1):
            assert (
                anchor_by_window.setdefault(text[pos : pos + window], anchor) == anchor
            )
            window_starts.append(pos)
    assert window_starts == [
        pos for pos in range(len(text) - window) if 0 not in text[pos : pos + window]
    ]


def brute_force(rows, length):
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, text in sorted(texts):
        for pos in range(len(text) - length + 1):
            first_seen.setdefault(text[pos : pos + length], sort_key)
    for (doc_id, _), (sort_key, text) in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if first_seen[text[pos : pos + length]] < sort_key:
                removed_mask[pos : pos + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def edge_case_texts():
    boilerplate = "Subscribe to our newsletter for more stories like this one."
    long_text = random_text(0, 30_000)
    rows = [
        (n, f"{random_text(n, 12)} {boilerplate} {random_text(-n - 500, 12)}")
        for n in range(100, 160)
    ]
    rows += [(n, random_text(7, 60)) for n in range(200, 240)]
    rows += [(1, None), (2, ""), (-7, "\0" * 70)]
    rows += [
        (3, "é" * 24 + "a"),
        (4, "é" * 24 + "a"),
        (5, "ü" * 25),
        (6, "ü" * 25),
        (23, "ö" + "ü" * 26),
    ]
    rows += [
        (8, "\0" * 60),
        (9, long_text),
        (10, long_text[:5000] + "#" + long_text[-9000:]),
        (11, random_text(11, 30) * 2),
    ]
    rows += [
        (12, random_text(12, 30)),
        (12, random_text(12, 30)),
        (12, random_text(7, 20)),
        (None, random_text(12, 30)),
        (None, random_text(13, 30)),
    ]
    return [
        *rows,
        (20, "a" * 30 + "b" * 19),
        (21, "c" * 40),
        (22, "a" * 30 + "b" * 19 + "c" * 40),
    ]


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"lot_bytes": 30_000, "crowd": 5}), (11, {"lot_bytes": 90_000})],
)
def test_removal_matches_brute_force(spark, length, options):
    result_df = remove_repeated_spans(
        with_clashing_columns(table(spark, edge_case_texts(), TEXT_SCHEMA)),
        length,
        **options,
    )
    actual = (
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force(edge_case_texts(), length))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, random_text(1, 40))]])
def test_input_without_repeated_spans_is_unchanged(spark, rows):
    actual = remove_repeated_spans(table(spark, rows, TEXT_SCHEMA)).collect()
    assert actual == [(doc_id, [], (text or "").encode()) for doc_id, text in rows]


def test_job_matches_reference_sql_and_scans_input_once(spark, tiny_dir):
    result_df = jobs.repeated_passages(spark, tiny_dir)
    assert_same_rows(result_df, run_sql(load_job_sql("repeated_passages"), tiny_dir))
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
