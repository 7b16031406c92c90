"""Test offer completion rules against hand-computed results, and check the campaign query plans."""

import random
from decimal import Decimal

import pytest

from perkwise.operators import attribution, windows
from perkwise.operators.audiences import offer_audience_overlap
from perkwise.operators.campaign import Campaign, campaign_summary, offer_outcomes
from perkwise.plans.campaign import jobs
from perkwise.plans.shared import load_campaign
from perkwise.plans.sql import sql_for
from perkwise.scale.hot_keys import HotKeys
from perkwise.session import map_concurrently
from perkwise.sources.tables import Tables
from tests.sample_data import at, exposure, make_df, purchase, write_tables
from tests.sql_check import assert_same_rows, run_sql

OFFERS = [
    ("b", "bogo", 8, 8, 2.0, ["web", "email"]),
    ("d", "discount", 3, 12, 1.5, ["email", "mobile"]),
    ("i", "informational", 0, 0, 3.0, ["email"]),
    ("free", None, 1, 0, 1.0, None),
]

# For each case: the offer shown at hour 10, the purchases as (hour, amount), and the expected
# window spend, completion hour and reward.
CASES = {
    "the start is inside, and the threshold may be met exactly": (
        "b",
        [(10, "8")],
        ("8", 10, 8),
    ),
    "the end is outside": ("b", [(58, "50")], ("0", None, 0)),
    "spend adds up over a fractional duration": (
        "d",
        [(20, "5"), (45, "7"), (46, "1")],
        ("12", 45, 3),
    ),
    "informational offers never complete": ("i", [(11, "20")], ("20", None, 0)),
    "earlier spend is ignored, and a cent short is short": (
        "b",
        [(9, "30"), (11, "7.99")],
        ("7.99", None, 0),
    ),
    "purchases at one instant add up": ("b", [(15, "4"), (15, "4")], ("8", 15, 8)),
    "a refund delays completion": (
        "b",
        [(11, "-5"), (12, "8"), (13, "5")],
        ("8", 13, 8),
    ),
    "a refund does not undo completion": ("b", [(11, "8"), (11, "-8")], ("0", 11, 8)),
    "at one instant, ids give the order": (
        "b",
        [(11, "-8"), (11, "8")],
        ("0", None, 0),
    ),
    "difficulty 0 still needs an amount": ("free", [(11, None)], ("0", None, 0)),
    "a null type can complete": ("free", [(11, "0")], ("0", 11, 1)),
    "a user may buy nothing": ("d", [], ("0", None, 0)),
}


@pytest.fixture(params=["joined", "indexed"])
def campaign_of(request, strained_spark):
    """Return a campaign factory that duplicates every input row and marks either no users or all users as hot keys."""

    def build_campaign(exposures, purchases):
        tables = {"offers": OFFERS, "exposures": exposures, "purchases": purchases}
        campaign = Campaign.from_logs(
            *(make_df(strained_spark, rows * 2, name) for name, rows in tables.items())
        )
        hot_users = (
            {row[1]: 2 for row in exposures} if request.param == "indexed" else {}
        )
        return Campaign(
            campaign.windows, campaign.purchases, HotKeys("user_id", hot_users)
        )

    return build_campaign


def test_completion_rules(campaign_of):
    exposures = [
        exposure(user, user, offer, 10)
        for user, (offer, _, _) in enumerate(CASES.values())
    ]
    purchases = [
        purchase(10 * user + n, user, hour, amount)
        for user, (_, user_purchases, _) in enumerate(CASES.values())
        for n, (hour, amount) in enumerate(user_purchases)
    ]
    outcomes = (
        offer_outcomes(campaign_of(exposures, purchases))
        .orderBy("exposure_id")
        .collect()
    )
    actual = [(row.window_spend, row.completed_ts, row.reward_paid) for row in outcomes]
    assert dict(zip(CASES, actual, strict=True)) == {
        case: (Decimal(spend), at(hour), reward)
        for case, (_, _, (spend, hour, reward)) in CASES.items()
    }


def test_attribution_counts_each_purchase_once(campaign_of):
    exposures = [
        exposure(1, 1, "i", 0),
        exposure(2, 1, "b", 1),
        exposure(3, 1, "free", 1),
        exposure(4, 1, "b", 72),
    ]
    purchases = [
        purchase(1, 1, 2, "-0.02"),
        purchase(2, 1, 25, "3"),
        purchase(3, 1, 60, "5"),
        purchase(4, 1, 120, "9"),
    ]
    campaign = campaign_of(exposures, purchases)

    attributed_df = attribution.last_touch_attribution(campaign).orderBy("purchase_id")
    assert attributed_df.select("open_windows", "exposure_id").collect() == [
        (3, 3),
        (2, 2),
        (1, 1),
        (0, None),
    ]
    shares = dict(
        attribution.shared_revenue_by_offer(campaign)
        .select("offer_id", "shared_spend")
        .collect()
    )
    assert shares == {
        "free": Decimal("-0.006667"),
        "b": Decimal("1.493333"),
        "i": Decimal("6.493333"),
    }
    assert attribution.promoted_periods(campaign).collect() == [
        (1, at(0), at(120), 4, 3, Decimal("7.98"))
    ]


def test_every_exposure_is_either_reported_or_excluded(spark, awkward_dir, tmp_path):
    report_df = jobs.campaign_report(
        spark, awkward_dir, by="difficulty", output=str(tmp_path)
    )
    excluded_df = spark.read.parquet(str(tmp_path / "set_aside"))
    tables = Tables(spark, awkward_dir)
    windows_df = windows.offer_windows(tables.exposures, tables.offers)
    assert sum(row.n_exposures for row in report_df.collect()) == windows_df.count()
    combined_df = windows_df.select("exposure_id").union(
        excluded_df.select("exposure_id")
    )
    assert sorted(combined_df.collect()) == sorted(
        tables.exposures.select("exposure_id").distinct().collect()
    )


def test_audience_overlap_is_exact_for_any_wide_account_threshold(any_spark, tmp_path):
    rng = random.Random(3)
    sizes = [150, 90, 60, 12, *rng.choices([1, 2, 3, 5], k=70)]
    pairs = [
        (user, f"offer {offer}")
        for user, size in enumerate(sizes)
        for offer in rng.sample(range(160), size)
    ]
    data_dir = write_tables(
        tmp_path, exposures=[exposure(n, *pair, 1) for n, pair in enumerate(pairs)]
    )

    def compute_overlap(threshold):
        return offer_audience_overlap(
            Tables(any_spark, data_dir).exposures, wide_above=threshold
        ).toArrow()

    for actual in map_concurrently(any_spark, compute_overlap, [0, 3, 40]):
        assert_same_rows(actual, run_sql(sql_for("offer_audience_overlap"), data_dir))


def test_audience_overlap_is_exact_with_multiword_bitmaps(spark, tmp_path):
    rng = random.Random(6)
    pairs = [
        (user, f"offer {offer}")
        for user in range(200)
        for offer in rng.sample(range(90), rng.choice([2, 6, 30]))
    ]
    data_dir = write_tables(
        tmp_path, exposures=[exposure(n, *pair, 1) for n, pair in enumerate(pairs)]
    )
    actual = offer_audience_overlap(Tables(spark, data_dir).exposures, wide_above=2)
    assert_same_rows(actual, run_sql(sql_for("offer_audience_overlap"), data_dir))


def test_audience_overlap_is_exact_when_many_wide_accounts_share_offers(
    spark, tmp_path
):
    rng = random.Random(8)
    popularity = [1 / (offer + 10) for offer in range(400)]
    sizes = [*[60] * 64, *[3] * 300]
    pairs = [
        (user, f"o{n}")
        for user, size in enumerate(sizes)
        for n in rng.choices(range(400), popularity, k=size)
    ]
    data_dir = write_tables(
        tmp_path, exposures=[exposure(n, *pair, 1) for n, pair in enumerate(pairs)]
    )
    actual = offer_audience_overlap(Tables(spark, data_dir).exposures, wide_above=3)
    assert_same_rows(actual, run_sql(sql_for("offer_audience_overlap"), data_dir))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_log_is_shuffled_once_and_unused_columns_are_pruned(spark, tiny_dir):
    plan = _plan(jobs.offer_outcomes(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(user_id") == 2
    assert plan.count("Exchange hashpartitioning") == 3
    assert "logged_ts" not in plan


def test_hot_key_completion_time_lookup_is_pruned_when_unused(
    strained_spark, awkward_dir
):
    outcomes_df = offer_outcomes(
        load_campaign(strained_spark, awkward_dir), "offer_type"
    )
    assert "array_position" in _plan(outcomes_df)
    assert "array_position" not in _plan(campaign_summary(outcomes_df, "offer_type"))
