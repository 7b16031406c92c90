"""Jobs that shuffle activity by user keep their task sizes near the configured row count."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, sin, spark_partition_id

from perkwise.models import budget
from perkwise.plans.registry import JOBS
from perkwise.scale.hot_keys import HOT_KEY_ROWS_SETTING
from perkwise.scale.lanes import TASK_ROWS_SETTING, KeySubset
from perkwise.scale.running import running
from tests.sample_data import at, exposure, purchase, write_tables

TASK_ROWS = 100
PER_USER_JOBS = [
    "fit_response_model",
    "response_features",
    "response_model",
    "response_model_tuning",
    "reward_budget_allocation",
    "score_calibration",
    "score_gains",
    "score_ranking_quality",
    "window_spend_model",
    "channel_removal_effects",
    "trial_readout",
    "trial_uplift_gains",
    "trial_uplift_model",
    "response_tree_model",
    "score_open_exposures",
    "windfall_rewards",
    "exposure_fatigue",
]


class ShuffleIntercepted(Exception):
    """Raised to stop a job at its shuffle by user. Holds the shuffled DataFrame."""


@pytest.fixture(scope="module")
def many_users_dir(spark, tmp_path_factory) -> str:
    user_ids = range(4 * TASK_ROWS * spark.sparkContext.defaultParallelism)
    purchases = [purchase(user_id, user_id, 2_000, "5") for user_id in user_ids]
    return write_tables(
        tmp_path_factory.mktemp("many_users"),
        offers=[("a", "bogo", 5, 5, 7.0, ["web"])],
        exposures=[exposure(user_id, user_id, "a", 1) for user_id in user_ids],
        purchases=purchases,
        trial_assignments=[
            (user_id, user_id, "a", at(1), False) for user_id in user_ids
        ],
        trial_purchases=purchases,
    )


@pytest.mark.parametrize("name", PER_USER_JOBS)
def test_partitions_stay_below_twice_the_configured_rows(
    spark, many_users_dir, monkeypatch, name
):
    session = spark.newSession()
    original_distinct_rows = KeySubset.distinct_rows
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))

    def intercept_shuffle(key_subset, table):
        raise ShuffleIntercepted(original_distinct_rows(key_subset, table))

    monkeypatch.setattr(KeySubset, "distinct_rows", intercept_shuffle)
    with pytest.raises(ShuffleIntercepted) as exc_info:
        JOBS[name](session, many_users_dir)
    (shuffled_df,) = exc_info.value.args
    partition_sizes = Counter(shuffled_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 2 * TASK_ROWS < partition_sizes.total()


def test_budget_ranking_and_allocation_use_small_partitions_with_same_result(
    spark, monkeypatch
):
    def allocate_budget(session):
        n_members = 2 * TASK_ROWS * spark.sparkContext.defaultParallelism
        members = session.range(n_members).select(
            col("id").alias("user_id"), sin("id").alias("eagerness")
        )
        offer_rows = [("small", 1, -2.0), ("medium", 3, -1.0), ("large", 9, 0.0)]
        offers = session.createDataFrame(
            offer_rows, "offer_id string, reward long, pull double"
        )
        return budget.allocate(members, offers, n_members)

    def record_ranking(*args, **kwargs):
        rankings.append(running(*args, **kwargs))
        return rankings[-1]

    expected = allocate_budget(spark).collect()
    rankings = []
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    monkeypatch.setattr(budget, "running", record_ranking)
    allocation_df = allocate_budget(session)
    for df in (rankings[-1], allocation_df):
        partition_sizes = Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < 2 * TASK_ROWS <= partition_sizes.total()
    assert sorted(allocation_df.collect()) == sorted(expected)
    assert len({row.offer_id for row in expected}) > 1
