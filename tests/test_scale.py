"""Check skew-safe operators against naive reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from perkwise.operators.campaign import Campaign, offer_outcomes
from perkwise.plans.shared import load_campaign
from perkwise.scale import hot_keys, range_maxima
from perkwise.scale.hot_keys import (
    SALT,
    find_hot_keys,
    lookup_join,
    join_group_aggregates,
)
from perkwise.scale.lanes import TASK_ROWS_SETTING, KeySubset, apply_by_key_subset
from perkwise.scale.running import (
    last_before,
    max_before,
    next_value,
    running,
    running_in_place,
    total_sum,
    cumulative_sum,
)
from perkwise.sources.storage import checkpoint
from tests.plan_watch import get_physical_operators
from tests.sample_data import make_df


@pytest.mark.parametrize("scan", [running, running_in_place])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_python_reference(strained_spark, scan, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{i % 9}"]),
            i,
            rng.choice([None] * 30 + [i, -i]),
        )
        for i in range(600)
    ]
    result = scan(
        make_df(
            strained_spark,
            rng.sample(rows, len(rows)),
            "key string, i bigint, value bigint",
        ),
        keys,
        ["i"],
        so_far=cumulative_sum("value"),
        total=total_sum("value"),
        highest=max_before("value"),
        latest=last_before("value"),
        following=next_value("i"),
    )

    def compute_expected_row(key, i, value):
        group = [(j, v) for k, j, v in rows if not keys or k == key]
        preceding = [v for j, v in group if j < i and v is not None]
        sums = sum(preceding) + (value or 0), sum(v or 0 for _, v in group)
        following = next((j for j, _ in group if j > i), None)
        return (
            key,
            i,
            value,
            *sums,
            max(preceding, default=None),
            preceding[-1] if preceding else None,
            following,
        )

    assert [tuple(row) for row in result.orderBy("i").collect()] == [
        compute_expected_row(*row) for row in rows
    ]


def test_running_distributes_single_key_across_all_partitions(strained_spark):
    df = strained_spark.range(20_000).withColumn("key", lit(1))
    ranked = running(df, ["key"], ["id"], rank=cumulative_sum(lit(1)))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in ranked.select(spark_partition_id(), "rank").collect()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 7_000


@pytest.mark.parametrize("block_bits", [2, 7])
@pytest.mark.parametrize("first_position", [1, -300])
def test_range_maxima_match_linear_scan(
    strained_spark, monkeypatch, block_bits, first_position
):
    monkeypatch.setattr(range_maxima, "BLOCK_BITS", block_bits)
    rng = random.Random(2)
    positions = range(first_position, first_position + 300)
    values = {
        (key, position): rng.randrange(1000) for key in (1, 2) for position in positions
    }
    ranges = [
        (n, rng.choice([1, 2]), *rng.choices(positions, k=2), rng.randrange(900, 1001))
        for n in range(900)
    ]
    df = make_df(
        strained_spark,
        ((*key_pos, value) for key_pos, value in values.items()),
        "key bigint, position bigint, v int",
    )
    ranges_df = make_df(
        strained_spark,
        ranges,
        "range_id bigint, key bigint, first bigint, last bigint, target bigint",
    )
    maxima = range_maxima.RangeMaxima(df, ranges_df, "key", "v")

    expected_maxima, expected_positions = {}, {}
    for range_id, key, first, last, target in ranges:
        for position in range(first, last + 1):
            expected_maxima[range_id] = max(
                expected_maxima.get(range_id, 0), values[key, position]
            )
            if values[key, position] >= target:
                expected_positions.setdefault(range_id, position)
    assert dict(maxima.greatest("v").collect()) == expected_maxima
    assert (
        dict(maxima.first_reaching("v").select("range_id", "position").collect())
        == expected_positions
    )


def test_range_maxima_avoid_sort_merge_join_for_few_ranges(strained_spark):
    df = make_df(
        strained_spark,
        [(1, n, n % 100) for n in range(1, 301)],
        "key bigint, position bigint, v int",
    )
    ranges = [
        (1, 1, 90, 210, 95),
        (2, 1, 100, 120, 21),
        (3, 1, 5, 4, 0),
        (4, 2, 1, 9, 0),
    ]
    ranges_df = make_df(
        strained_spark,
        ranges,
        "range_id bigint, key bigint, first bigint, last bigint, target bigint",
    )
    maxima = range_maxima.RangeMaxima(df, ranges_df, "key", "v")
    assert dict(maxima.greatest("v").collect()) == {1: 99, 2: 20}
    assert maxima.first_reaching("v").collect() == [(1, 1, 95, 95)]
    assert "SortMergeJoin" not in get_physical_operators(maxima.first_reaching("v"))


def test_outcomes_match_with_and_without_blocks(
    strained_spark, awkward_dir, monkeypatch
):
    def collect_outcomes(range_threshold):
        monkeypatch.setattr(range_maxima, "FEW_RANGES", range_threshold)
        return Counter(
            offer_outcomes(load_campaign(strained_spark, awkward_dir))
            .drop("end_ts")
            .collect()
        )

    assert collect_outcomes(0) == collect_outcomes(10_000)


def test_completing_purchase_lookup_avoids_sort_aggregate(spark, awkward_dir):
    campaign = load_campaign(spark, awkward_dir)
    outcomes = offer_outcomes(
        Campaign(checkpoint(campaign.windows), campaign.purchases, campaign.busy)
    )
    assert "SortAggregate" not in get_physical_operators(
        outcomes.select("completed_by")
    )


def test_hot_keys_are_detected_by_row_count_or_join_size(spark):
    def make_keyed_df(**row_counts):
        keys = make_df(spark, row_counts.items(), "key string, n int")
        return keys.select("key", explode(sequence(lit(1), "n")))

    left_df = make_keyed_df(large=300_000, paired=9_000, lopsided=20_000, small=50)
    right_df = make_keyed_df(paired=9_000, lopsided=3)
    assert find_hot_keys("key", left_df).listed.keys() == {"large"}
    assert find_hot_keys("key", left_df, right_df).listed.keys() == {"large", "paired"}


@pytest.fixture(
    params=[(100, 100), (0, 100), (0, 0)], ids=["listed", "broadcast", "shuffled"]
)
def max_listed(request, monkeypatch):
    """Parametrize over the hot key representations: collected to the driver, broadcast table and shuffled table."""
    monkeypatch.setattr(hot_keys, "MAX_LISTED_KEYS", request.param[0])
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", request.param[1])
    return request.param[0]


def test_key_subsets_split_rows_into_hot_and_non_hot(strained_spark, max_listed):
    df = make_df(
        strained_spark,
        [(key,) for key in [1] * 150 + [2] * 3 + [None] * 200],
        "key bigint",
    )
    hot_key_set = find_hot_keys("key", df)
    assert (hot_key_set.table is None) == bool(max_listed)
    tagged = apply_by_key_subset(
        hot_key_set,
        lambda subset: subset.rows(df).withColumn("hot", lit(subset.is_hot)),
    )
    assert Counter(map(tuple, tagged.collect())) == {(1, True): 150, (2, False): 3}


@pytest.mark.parametrize("rows_per_core", [200, 1_000])
def test_partition_size_stays_bounded_as_row_count_grows(
    spark, max_listed, rows_per_core
):
    session = spark.newSession()
    session.conf.set(hot_keys.HOT_KEY_ROWS_SETTING, "100")
    session.conf.set(TASK_ROWS_SETTING, "100")
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    df = session.range(-150, n_rows).select(greatest("id", lit(-1)).alias("key"))
    non_hot_df = KeySubset(find_hot_keys("key", df), is_hot=False).distinct_rows(df)
    partition_sizes = Counter(non_hot_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == n_rows and max(partition_sizes.values()) < 150


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(any_spark, how):
    facts = make_df(
        any_spark,
        enumerate([1] * 200 + [None] * 200 + [2, 2, 3]),
        "id bigint, key bigint",
    )
    lookup = make_df(
        any_spark,
        [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (4, "e")],
        "key int, label string",
    )
    expected = facts.join(
        lookup.toDF("k", "label"), col("key").eqNullSafe(col("k")), how
    ).drop("k")
    assert Counter(
        lookup_join(facts, lookup, ["key"], how, scatter_by="id").collect()
    ) == Counter(expected.collect())


def test_keys_are_salted_in_proportion_to_their_size(strained_spark, max_listed):
    facts = make_df(
        strained_spark,
        enumerate([1] * 900 + [2] * 125 + [2**40] * 50),
        "id bigint, key bigint",
    )
    hot_key_set = find_hot_keys("key", facts)
    salted_keys = (
        hot_key_set.scattered(facts, "id").select("key", SALT).distinct().collect()
    )
    assert Counter(key for key, _ in salted_keys) == {1: 16, 2: 10, 2**40: 1}
    assert sorted(
        hot_key_set.copied(facts.select("key").distinct()).collect()
    ) == sorted(salted_keys)


def test_group_aggregates_are_joined_to_every_row(strained_spark, max_listed):
    facts = make_df(
        strained_spark, enumerate([1] * 200 + [None] * 2 + [3]), "id bigint, key bigint"
    )
    joined = join_group_aggregates(
        facts, facts.groupBy("key").count(), ["key"], scatter_by="id"
    )
    assert Counter(joined.select("key", "count").collect()) == {
        (1, 200): 200,
        (None, 2): 2,
        (3, 1): 1,
    }
