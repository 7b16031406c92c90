"""Test URL verdicts against hand-written cases and a point-in-time replay of the lists. All hosts and lists are fake."""

import random

from perkwise.llm.url_lists import (
    ACTIONS,
    VERDICT,
    classify_captures,
    validity_intervals,
)
from tests.llm.corpus_data import sort_rows, table, with_clashing_columns
from tests.sample_data import at

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def make_entries_df(spark, rows):
    return table(
        spark, [(*row[:3], at(row[3]), at(row[4])) for row in rows], ENTRY_SCHEMA
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 1, None),
        ("block", 1, None),
        ("remove", 3, None),
        ("allow", 5, None),
        ("BLOCK", 5, 6),
    ]
    history += [
        ("allow", 8, None),
        ("block", None, None),
        ("ponder", 9, None),
        (None, 9, None),
    ]
    rows = [("a", "Bad.example.", *change) for change in history]
    rows += [("a", None, "block", 1, None), ("a", "x", "block", 2, 2)]
    intervals_df = (
        validity_intervals(with_clashing_columns(make_entries_df(spark, rows)))
        .select(*VERDICT)
        .orderBy("valid_from")
    )
    expected = [(True, at(1), at(3)), (True, at(5), at(6)), (False, at(8), None)]
    assert intervals_df.collect() == [
        (blocked, "a", "bad.example", *interval) for blocked, *interval in expected
    ]


def test_urls_are_normalized_before_matching(spark):
    entries = [
        (None, "*.bad.example", "block", 10, 20),
        ("b", "http://bad.example/help/", "allow", 0, None),
    ]
    entries += [
        ("b", "ok.example/ads", "block", 0, None),
        ("b", "[::1]", "block", 0, None),
    ]
    expected_blocked = {
        ("https://bad.example", 9): False,
        ("https://bad.example", 10): True,
        ("https://bad.example", 20): False,
        (" HTTP://user:pw@WWW.Bad.Example.:8080/x?y#z", 15): True,
        ("http://notbad.example/?to=//bad.example", 15): False,
        ("http://bad.example@ok.example/", 15): False,
        ("http://bad.example/help/faq", 15): False,
        ("http://bad.example/help/../x", 15): True,
        ("http://bad.example/helper", 15): True,
        ("ok.example//%61ds/" + "a/" * 20_000, 15): True,
        ("ok.example/Ads/100%", 15): False,
        ("http://[::1]:80/", 15): True,
        ("https://bad.example", None): False,
        ("", 15): False,
        (None, 15): False,
    }
    rows = [(None, url, at(hour)) for url, hour in expected_blocked] * 2
    captures_df = with_clashing_columns(table(spark, rows, CAPTURE_SCHEMA)).selectExpr(
        "*", "'extra' AS pattern"
    )
    classified_df = classify_captures(captures_df, make_entries_df(spark, entries))
    assert classified_df.columns == [*captures_df.columns[:-1], *VERDICT]
    expected = [
        (url, at(hour), is_blocked)
        for (url, hour), is_blocked in expected_blocked.items()
    ] * 2
    assert sort_rows(
        classified_df.select("url", "fetched_at", "blocked").collect()
    ) == sort_rows(expected)


def test_verdicts_match_point_in_time_replay(strained_spark):
    rng = random.Random(5)
    hosts = ["hot.example", "hot.example", "a.hot.example", "b.example"]
    paths = ["", "/x", "/x/y", "/z"]
    changes = {
        (rng.choice("pq"), rng.choice(hosts), rng.choice(paths), rng.randrange(60))
        for _ in range(120)
    }
    changes = {
        key: (rng.choice(ACTIONS), rng.choice([None, key[3] + 4]))
        for key in sorted(changes)
    }
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(70)) for _ in range(900)
    ]

    def replay_changes(host, path, hour):
        state = {}
        for (name, listed_host, listed_path, listed_at), change in sorted(
            changes.items(), key=lambda item: item[0][3]
        ):
            if (
                listed_at <= hour
                and f".{host}".endswith(f".{listed_host}")
                and f"{path}/".startswith(f"{listed_path}/")
            ):
                state[name, listed_host, listed_path] = change
        active_entries = [
            (len(h), len(p), action == "block", name, h + p)
            for (name, h, p), (action, expires_at) in state.items()
            if action != "remove" and (expires_at is None or hour < expires_at)
        ]
        return max(active_entries)[2:] if active_entries else (False, None, None)

    entries_df = make_entries_df(
        strained_spark,
        [
            (n, h + p, action, t, expires_at)
            for (n, h, p, t), (action, expires_at) in changes.items()
        ],
    )
    rows = [
        (n, f"http://{host}{path}?{n}", at(hour))
        for n, (host, path, hour) in enumerate(fetches)
    ]
    captures_df = table(strained_spark, rows, CAPTURE_SCHEMA)
    actual = (
        classify_captures(captures_df, entries_df)
        .orderBy("page_id")
        .select(*VERDICT[:3])
        .collect()
    )
    assert actual == [replay_changes(*fetch) for fetch in fetches]


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = table(spark, [(1, "http://bad.example", at(1))], CAPTURE_SCHEMA)
    assert classify_captures(
        captures_df, make_entries_df(spark, []).drop("expires_at")
    ).select("blocked").collect() == [(False,)]
    assert classify_captures(
        captures_df.limit(0),
        make_entries_df(spark, [("a", "bad.example", "block", 0, None)]),
    ).isEmpty()
