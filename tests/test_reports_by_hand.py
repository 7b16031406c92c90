"""Check job output on small synthetic datasets against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from perkwise.models.evaluation import decile_gains
from perkwise.operators.catalog import validate_offers
from perkwise.plans.registry import JOBS
from tests.sample_data import at, exposure, make_df, offer_line, purchase, write_tables

HOURS_PER_DAY = 24
# Exposure 1 completes after 2.5 hours and exposure 2 after 30. Exposure 3 reaches half the spend threshold,
# 4 has one small purchase, 5 has no purchases, and 6 is informational.
INPUT_TABLES = {
    "offers": [
        ("b", "bogo", 8, 8, 2.0, ["web"]),
        ("d", "discount", 3, 12, 1.0, ["email"]),
        ("i", "informational", 0, 0, 1.0, ["email"]),
    ],
    "exposures": [
        exposure(1, 1, "b", 10),
        exposure(1, 1, "b", 10),
        exposure(2, 2, "b", 10),
        exposure(3, 3, "b", 12),
        exposure(4, 1, "d", 2 * HOURS_PER_DAY + 12, "email"),
        exposure(5, 1, "b", 4 * HOURS_PER_DAY),
        exposure(6, 3, "i", 1, "email"),
    ],
    "purchases": [
        purchase(1, 1, 0, "2"),
        purchase(2, 1, 12.5, "8"),
        purchase(3, 2, 20, "5"),
        purchase(3, 2, 20, "5"),
        purchase(4, 2, 40, "3"),
        purchase(5, 3, 13, "4"),
        purchase(6, 1, 3 * HOURS_PER_DAY, "1"),
    ],
    "members": [
        (1, date(2020, 3, 1), 30, "F", 50_000.0),
        (2, date(2020, 9, 1), None, None, None),
        (9, date(2023, 1, 1), 40, "M", None),
    ],
}
EXPECTED = {
    # Exposure 5 starts after the last purchase, so it is censored immediately; exposure 3 stays at risk for 48 hours.
    "completion_curve": [("bogo", 3, 3, 1, 1 / 3), ("bogo", 30, 2, 1, 2 / 3)],
    "reward_liability_daily": [
        (date(2024, 1, 1), 24, 8, 0, 16),
        (date(2024, 1, 2), 0, 8, 0, 8),
        (date(2024, 1, 3), 3, 0, 8, 3),
        (date(2024, 1, 4), 0, 0, 3, 0),
        (date(2024, 1, 5), 8, 0, 0, 8),
    ],
    # The Wilson score lower bound for 2 of 4 is (0.5 + 0.4802 - 1.96 * 0.350036) / 1.9604.
    "offer_leaderboard": [("b", 4, 2, 16, 0.150036, 1), ("d", 1, 0, 0, 0.0, 2)],
    "exposure_fatigue": [
        (0, False, 2, 2, 1.0),
        (1, False, 2, 0, 0.0),
        (2, True, 1, 0, 0.0),
    ],
    "offer_funnel": [
        ("bogo", "web", 4, 3, 3, 2),
        ("discount", "email", 1, 1, 0, 0),
        ("informational", "email", 1, 1, 0, 0),
    ],
    # User 1 spent 2 in the ten hours of logged history, which extrapolates to 9.6 over the two-day offer window.
    "windfall_rewards": [("b", 2, 16, 8, 0.5), ("d", 0, 0, 0, None)],
    "user_rfm": [
        (1, 0, 3, Decimal(11), 4, 4, 4),
        (2, 2, 2, Decimal(8), 2, 2, 2),
        (3, 3, 1, Decimal(4), 1, 1, 1),
    ],
    # Scores are prior spend minus difficulty: 11 - 8, 10 - 12, 2 - 8, and 0 - 8 (twice).
    "score_gains": [
        (1, 1, Decimal(3), 0, 0.0, 0.0),
        (3, 1, Decimal(-2), 0, 0.0, 0.0),
        (5, 1, Decimal(-6), 1, 2.5, 0.5),
        (7, 1, Decimal(-8), 1, 2.5, 1.0),
        (9, 1, Decimal(-8), 0, 0.0, 1.0),
    ],
    "signup_cohorts": [
        (2020, 2, 1, 2, Decimal(19), 9.5),
        (2023, 1, 0, 0, Decimal(0), 0.0),
    ],
}


def assert_rows(result_df, expected):
    actual = sorted(map(tuple, result_df.collect()))
    assert actual == [
        tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("story"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_results(spark, story_dir, name):
    assert_rows(JOBS[name](spark, story_dir), EXPECTED[name])


def test_each_catalog_rule_violation_is_detected_in_isolation(spark):
    cases = {
        "sound": ("bogo", 5, 5, 7.0, ["web"]),
        "R1": ("bogo", 5, 5, None, ["web"]),
        "R2": ("bogo", 5, 5, 0.0, ["web"]),
        "R3": ("bogo", 5, 5, 7.0, ["web", "web"]),
        "R4": ("bogo", 5, 5, 7.0, ["fax"]),
        "R5": ("bogo", 5, 6, 7.0, ["web"]),
        "R6": ("discount", 5, 5, 7.0, ["web"]),
        "R7": ("informational", 0, 1, 7.0, ["web"]),
    }
    offers = [(f"{index:032x}", *terms) for index, terms in enumerate(cases.values())]
    expected = [
        (f"{n:032x}", f"R{n}", "error" if n <= 3 else "warning") for n in range(1, 8)
    ]
    assert_rows(validate_offers(make_df(spark, offers, "offers")), expected)


def test_terms_at_exposure_uses_latest_valid_version(spark, tmp_path):
    versions = [(1, 10, 1), (3, 20, 3), (2, 20, 2), (4, 30, -1), (5, 50, 5)]
    lines = [
        offer_line(line, hour, "a", "bogo", reward, 5, 7, ["web"])
        for line, hour, reward in versions
    ]
    exposures = [
        exposure(n, 1, offer, hour)
        for n, (offer, hour) in enumerate([("a", 9), ("a", 10), ("a", 49), ("A", 49)])
    ]
    expected = [
        (0, *[None] * 5),
        (1, 1, "bogo", 1, 5, 7.0),
        (2, 3, "bogo", 3, 5, 7.0),
        (3, *[None] * 5),
    ]
    assert_rows(
        JOBS["terms_at_exposure"](
            spark, write_tables(tmp_path, offer_lines=lines, exposures=exposures)
        ),
        expected,
    )


def test_amount_drift_is_ks_statistic_between_consecutive_months(spark, tmp_path):
    amounts = {0: ["1", "2", "3", "4"], 31: ["2", "5"], 100: ["9"]}
    sales = [
        purchase(10 * day + n, 1, day * HOURS_PER_DAY, amount)
        for day in amounts
        for n, amount in enumerate(amounts[day])
    ]
    actual = JOBS["amount_drift"](spark, write_tables(tmp_path, purchases=sales))
    assert_rows(actual, [(date(2024, 2, 1), 2, 4, 0.5, Decimal(4))])


def test_decile_gains_breaks_ties_by_id(strained_spark):
    rows = [(n, 1.0 if n < 17 else 0.0, int(n in (0, 1, 16))) for n in range(20)]
    deciles = decile_gains(
        make_df(strained_spark, rows, "id bigint, points double, hit int"),
        "hit",
        "points",
        "id",
    )
    expected = [
        (1, 2, 1.0, 2),
        *((decile, 2, 1.0, 0) for decile in range(2, 9)),
        (9, 2, 0.0, 1),
        (10, 2, 0.0, 0),
    ]
    assert_rows(deciles.select("decile", "n", "min_score", "positives"), expected)


def test_trial_readout_adjusts_for_prior_spend(spark, tmp_path):
    """Prior spend is 0 and 10 in each arm; with slope 0.7, adjusted spend is 4, 7 (treatment) and 2, -1 (control)."""
    assignments = [(user, user, "a", at(0), user > 2) for user in (1, 1, 2, 3, 4)]
    assignments += [(5, 1, "never withheld", at(0), False), (6, None, "a", at(0), True)]
    sales = [
        (1, 0, "4"),
        (1, 7 * HOURS_PER_DAY, "99"),
        (2, 5, "15"),
        (2, 6, "-1"),
        (3, 5, "2"),
        (4, 5, "6"),
        (4, 6, None),
    ]
    data_dir = write_tables(
        tmp_path,
        trial_assignments=assignments,
        trial_purchases=[purchase(n, *sale)[:4] for n, sale in enumerate(sales)] * 2,
        purchases=[
            purchase(1, 2, None, "10"),
            purchase(2, 4, -5, "10"),
            purchase(2, 4, -5, "10"),
        ],
    )
    expected = [("a", 2, 2, 5.0, 5.0, 1.5), ("never withheld", 1, 0, None, None, None)]
    assert_rows(JOBS["trial_readout"](spark, data_dir), expected)
