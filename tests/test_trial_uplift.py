"""Validate the holdout trial uplift model against known synthetic effects and on unseen users."""

import random
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from perkwise.models.preparation import split_by_key
from perkwise.models.trial_uplift import uplift_gains, user_uplift
from perkwise.plans.modelling import jobs

OUTCOMES_SCHEMA = "assignment_id long, offer_id string, user_id long, holdout boolean, spend double, earlier_spend double"
USER_FEATURES_SCHEMA = "user_id long, age int, gender string, income double, n_purchases long, paid decimal(22,2), last_day int"
SCORES_SCHEMA = "user_id long, split string, n_weeks long, uplift double"
OFFER_EFFECT_SIZES = {"strong": 6.0, "weak": 2.0}
RESPONSIVENESS_BY_AGE = {25: 3.0, 45: 1.0, 65: -1.0}
N_ENROLLED = 1200


def get_user_age(user_id):
    return [*RESPONSIVENESS_BY_AGE][user_id % 3]


@pytest.fixture(scope="module")
def planted(spark):
    """Simulate a trial where age determines uplift and income only baseline spend. Some users are not enrolled."""
    rng, outcomes = random.Random(7), []
    for user_id in range(N_ENROLLED):
        for _ in range(10):
            offer_id = rng.choice([*OFFER_EFFECT_SIZES])
            is_holdout = rng.random() < 0.4
            effect = (
                0
                if is_holdout
                else OFFER_EFFECT_SIZES[offer_id]
                * RESPONSIVENESS_BY_AGE[get_user_age(user_id)]
            )
            baseline = 20.0 + 30 * (user_id % 2)
            outcomes.append(
                (
                    len(outcomes),
                    offer_id,
                    user_id,
                    is_holdout,
                    baseline + effect + rng.gauss(0, 2),
                    baseline,
                )
            )
    features = [
        (n, get_user_age(n), None, 3e4 * (1 + n % 2), 5, Decimal(50), 19_900)
        for n in range(N_ENROLLED + 30)
    ]
    return spark.createDataFrame(
        outcomes, OUTCOMES_SCHEMA
    ).cache(), spark.createDataFrame(features, USER_FEATURES_SCHEMA)


@pytest.fixture(scope="module")
def scored(planted):
    return user_uplift(*planted).orderBy("user_id").collect()


def test_recovers_known_effects_for_test_and_unenrolled_users(scored):
    assert [row.n_weeks for row in scored] == [10] * N_ENROLLED + [0] * 30
    for row in (row for row in scored if row.split == "test" or not row.n_weeks):
        expected = RESPONSIVENESS_BY_AGE[get_user_age(row.user_id)]
        assert row.responsiveness == pytest.approx(expected, abs=0.6)
        assert row.uplift == pytest.approx(
            expected * mean(OFFER_EFFECT_SIZES.values()), abs=2
        )


def test_spend_in_test_split_does_not_leak_into_model(planted, scored):
    outcomes, features = planted
    spend = when(
        col("split") == "test", 1000 * col("holdout").cast("double")
    ).otherwise(col("spend"))
    perturbed_outcomes = (
        split_by_key(outcomes, "user_id").withColumn("spend", spend).drop("split")
    )
    rescored = user_uplift(perturbed_outcomes, features).orderBy("user_id").collect()
    assert [row.uplift for row in rescored] == pytest.approx(
        [row.uplift for row in scored]
    )


def test_uplift_bands_use_only_enrolled_test_users(any_spark):
    scores = [
        (1, "test", 2, 9.0),
        (2, "test", 2, 1.0),
        (3, "test", 2, 1.0),
        (4, "test", 2, -3.0),
    ]
    scores += [(5, "train", 2, 50.0), (6, "test", 0, 50.0)]
    effects = {1: 8.0, 2: 4.0, 3: 0.0, 4: -2.0, 5: 99.0}
    outcomes = [
        (2 * n + treated, "a", n, not treated, 10 + treated * effect, 0.0)
        for n, effect in effects.items()
        for treated in (0, 1)
    ]
    gains = uplift_gains(
        any_spark.createDataFrame(outcomes, OUTCOMES_SCHEMA),
        any_spark.createDataFrame(scores, SCORES_SCHEMA),
        2,
    )
    actual_df = gains.select(
        "band",
        "n_users",
        "predicted_effect",
        "n_offered",
        "n_held_out",
        "effect",
        "std_error",
    )
    expected = [(1, 2, 5.0, 2, 2, 6.0, 2**0.5), (2, 2, -1.0, 2, 2, -1.0, 0.5**0.5)]
    assert sorted(map(tuple, actual_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_top_band_has_significantly_higher_effect_than_bottom_band(spark, small_dir):
    top, _, bottom = (
        jobs.trial_uplift_gains(spark, small_dir, bands=3).orderBy("band").collect()
    )
    assert (
        top.effect - bottom.effect > 2 * (top.std_error**2 + bottom.std_error**2) ** 0.5
    )


def test_each_user_gets_one_finite_score_on_edge_case_tables(
    strained_spark, awkward_dir
):
    rows = jobs.trial_uplift_model(strained_spark, awkward_dir).collect()
    assert len({row.user_id for row in rows}) == len(rows) > 0
    assert all(abs(row.uplift) < float("inf") for row in rows)
