"""Validate models against brute-force solutions, held-out data and simulated effects."""

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from perkwise.models import (
    budget,
    features,
    journeys,
    kmeans,
    recommendations,
    segments,
    uplift,
)
from perkwise.models.pipelines import repartition_deterministically, predict
from perkwise.operators.campaign import Campaign
from perkwise.plans.registry import JOBS
from perkwise.sources.tables import Tables
from tests.sample_data import (
    at,
    edge_case_tables,
    exposure,
    make_df,
    purchase,
    write_tables,
)
from tests.sql_check import run_named_query


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_job(name, spark, data_dir, **options) -> pd.DataFrame:
    return JOBS[name](spark, data_dir, **options).toArrow().to_pandas()


def hash_bucket(user_id, num_buckets) -> int:
    return (
        int(hashlib.md5(f"42:{int(user_id)}".encode()).hexdigest()[:8], 16)
        % num_buckets
    )


def get_cutoff_timestamp(data_dir) -> pd.Timestamp:
    return run_named_query("sales", data_dir).logged_ts.max() - pd.Timedelta(days=30)


def compute_auc(scored) -> float:
    positives = scored.label.sum()
    rank_sum = scored.score.rank()[scored.label == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scored) - positives)
    )


def log_loss(label, score) -> float:
    return -np.mean(np.log(np.where(label == 1, score, 1 - score)))


def split_train_test(df):
    return df[df.split == "train"], df[df.split == "test"]


def assert_scores_every_exposure(scored, data_dir):
    expected = run_named_query("rewarded_outcomes", data_dir)
    expected["split"] = [
        "test" if hash_bucket(user, 100) < 20 else "train" for user in expected.user_id
    ]
    columns = ["exposure_id", "split", "label"]
    assert sorted(scored[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )
    assert scored.score.between(0, 1).all()


def test_response_model(spark, small_dir, tmp_path):
    scored = run_job("response_model", spark, small_dir, output=str(tmp_path))
    assert_scores_every_exposure(scored, small_dir)
    train, test = split_train_test(scored)
    assert compute_auc(test) >= 0.70
    assert log_loss(test.label, test.score) < log_loss(test.label, train.label.mean())

    metrics = spark.read.parquet(str(tmp_path / "test_metrics")).first()
    assert metrics.accuracy == pytest.approx(((test.score >= 0.5) == test.label).mean())
    rescored = predict(
        PipelineModel.load(str(tmp_path / "model")),
        JOBS["response_features"](spark, small_dir),
    )
    assert rescored.agg(F.sum("score")).first()[0] == pytest.approx(scored.score.sum())


def test_response_tree_model(spark, small_dir, tmp_path):
    scored = run_job("response_tree_model", spark, small_dir, output=str(tmp_path))
    assert_scores_every_exposure(scored, small_dir)
    _, test = split_train_test(scored)
    assert (
        compute_auc(test) >= 0.72 and abs(test.score.mean() - test.label.mean()) <= 0.05
    )
    assert pd.read_parquet(tmp_path / "importances").importance.sum() == pytest.approx(
        1
    )


def test_scores_are_calibrated(spark, small_dir):
    bands = run_job("score_calibration", spark, small_dir)
    assert np.average(bands.gap.abs(), weights=bands.n_exposures) < 0.06


def test_spend_model(spark, small_dir):
    predictions = run_job("window_spend_model", spark, small_dir).sort_values(
        "exposure_id"
    )
    spend = (
        run_named_query("outcomes", small_dir)
        .sort_values("exposure_id")
        .window_spend.astype(float)
    )
    np.testing.assert_allclose(predictions.log_spend, np.log1p(spend.clip(lower=0)))
    train, test = split_train_test(predictions)
    errors = [
        ((test.log_spend - y_pred) ** 2).mean()
        for y_pred in (test.prediction, train.log_spend.mean())
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_lapse_model(spark, small_dir):
    scored = run_job("lapse_model", spark, small_dir)
    times = (
        run_named_query("sales", small_dir)
        .dropna()
        .query("amount > 0")
        .groupby("user_id")
        .ts
    )
    lapsed = (times.max() < get_cutoff_timestamp(small_dir))[
        times.min() < get_cutoff_timestamp(small_dir)
    ]
    assert dict(zip(scored.user_id, scored.label)) == lapsed.to_dict()
    train, test = split_train_test(scored)
    assert compute_auc(test) >= 0.78
    assert log_loss(test.label, test.score) < log_loss(test.label, train.label.mean())


def test_scores_exposures_open_at_cutoff(spark, small_dir):
    scored = run_job("score_open_exposures", spark, small_dir)
    cutoff = get_cutoff_timestamp(small_dir)
    expected = run_named_query("rewarded_outcomes", small_dir)
    expected = expected[(expected.start_ts <= cutoff) & (expected.end_ts > cutoff)]
    assert dict(zip(scored.exposure_id, scored.label)) == dict(
        zip(expected.exposure_id, expected.label)
    )
    assert (
        compute_auc(scored) >= 0.70
        and abs(scored.score.mean() - scored.label.mean()) <= 0.1
    )
    np.testing.assert_allclose(scored.expected_cost, scored.score * scored.reward)


@pytest.mark.parametrize("name", ["score_open_exposures", "lapse_model"])
def test_post_cutoff_purchases_do_not_leak_into_scores(
    spark, awkward_dir, tmp_path, name
):
    tables = edge_case_tables()
    cutoff = get_cutoff_timestamp(awkward_dir)
    tables["purchases"] = [
        (
            purchase_id,
            user,
            ts,
            amount * 99 if ts and ts >= cutoff and (amount or 0) > 0 else amount,
            logged_ts,
        )
        for purchase_id, user, ts, amount, logged_ts in tables["purchases"]
    ]
    before, after = (
        run_job(name, spark, path)
        for path in (awkward_dir, write_tables(tmp_path, **tables))
    )
    before, after = (df.sort_values(df.columns[0]) for df in (before, after))
    assert len(before) > 0
    np.testing.assert_allclose(before.score, after.score, atol=1e-9)


@pytest.mark.parametrize(
    "name", ["response_model", "response_tree_model", "window_spend_model"]
)
def test_held_out_users_do_not_leak_into_training(spark, awkward_dir, tmp_path, name):
    tables = edge_case_tables()
    for table, user_idx in (("purchases", 1), ("members", 0)):
        tables[table] = [
            row
            for row in reversed(tables[table])
            if row[user_idx] is None or hash_bucket(row[user_idx], 100) >= 20
        ]
    before, after = (
        run_job(name, spark, path)
        for path in (awkward_dir, write_tables(tmp_path, **tables))
    )
    before, after = (
        split_train_test(df)[0].sort_values("exposure_id").iloc[:, -1]
        for df in (before, after)
    )
    np.testing.assert_allclose(before, after, atol=1e-9)


def test_purchases_at_or_after_exposure_start_affect_only_label(spark):
    offers = make_df(spark, [("b", "bogo", 8, 8, 2.0, ["web"])], "offers")
    exposures = make_df(spark, [exposure(1, 1, "b", 730)], "exposures")
    prior_purchases = [
        purchase(1, 1, 9, "1"),
        purchase(2, 1, 10, "2"),
        purchase(3, 1, 729, "4"),
    ]
    baseline, with_purchase = (
        features.response_features(
            Campaign.from_logs(offers, exposures, make_df(spark, rows, "purchases"))
        ).first()
        for rows in (prior_purchases, [*prior_purchases, purchase(4, 1, 730, "8")])
    )
    assert (baseline.prior_count, baseline.prior_spend, baseline.label) == (2, 6, 0)
    assert with_purchase.asDict() == baseline.asDict() | {"label": 1}


@pytest.mark.parametrize(
    ("name", "estimate"),
    [
        ("response_model", "score"),
        ("response_tree_model", "score"),
        ("window_spend_model", "prediction"),
        ("offer_uplift_model", "uplift"),
        ("reward_budget_allocation", "expected_cost"),
    ],
)
def test_models_handle_edge_case_rows(spark, awkward_dir, name, estimate):
    result = run_job(name, spark, awkward_dir)
    assert (
        len(result) > 0
        and result[result.columns[0]].is_unique
        and np.isfinite(result[estimate]).all()
    )


def build_design_matrix(df) -> np.ndarray:
    predictors = df[
        ["reward", "difficulty", "duration", "prior_count", "prior_spend"]
    ].astype(float)
    return np.column_stack([np.log1p(predictors.clip(lower=0)), np.ones(len(df))])


def sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_logistic_newton(df, l2_penalty) -> np.ndarray:
    x = build_design_matrix(df)
    penalty = np.diag([l2_penalty] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(200):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - df.label) + penalty @ weights
        weights -= 0.5 * np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)
    return weights


def test_offer_effects_match_dense_ridge_solution(any_spark, awkward_dir):
    outcomes = run_named_query("rewarded_outcomes", awkward_dir)
    offers = pd.get_dummies(outcomes.offer_id, dtype=float)
    x = np.hstack([offers, pd.get_dummies(outcomes.user_id, dtype=float)])
    effects = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]),
        x.T @ (outcomes.label - outcomes.label.mean()),
    )
    actual = run_job("adjusted_offer_effects", any_spark, awkward_dir).sort_values(
        "offer_id"
    )
    assert list(actual.offer_id) == list(offers.columns) and list(
        actual.n_exposures
    ) == list(offers.sum())
    np.testing.assert_allclose(
        actual.effect_index, 1 + effects[: offers.shape[1]], atol=1e-8
    )


def test_removal_effects_match_iterative_markov_chain_solution(any_spark, awkward_dir):
    exposures = run_named_query("showings", awkward_dir).dropna(
        subset=["user_id", "start_ts", "channel"]
    )
    purchases = run_named_query("sales", awkward_dir).dropna().query("amount > 0")
    events = [
        (r.user_id, r.start_ts, 0, r.exposure_id, r.channel)
        for r in exposures.itertuples()
    ]
    events += [
        (r.user_id, r.ts, 1, r.purchase_id, "bought") for r in purchases.itertuples()
    ]
    events += [
        (user, at(10**5), 2, 0, "lost") for user in {event[0] for event in events}
    ]
    transitions, state = Counter(), "start"
    for *_, target in sorted(events):
        is_absorbing = target in ("bought", "lost")
        if not (is_absorbing and state == "start"):
            transitions[state, target] += 1
        state = "start" if is_absorbing else target
    transition_matrix = (
        pd.Series(transitions)
        .unstack(fill_value=0)
        .apply(lambda counts: counts / counts.sum(), axis=1)
    )

    def compute_conversion_prob(removed):
        probs = pd.Series({"bought": 1.0})
        for _ in range(200):
            probs = transition_matrix @ probs.drop(removed, errors="ignore").reindex(
                transition_matrix.columns, fill_value=0
            )
            probs["bought"] = 1.0
        return probs["start"]

    actual = run_job("channel_removal_effects", any_spark, awkward_dir)
    effects = np.array(
        [
            1 - compute_conversion_prob([channel]) / compute_conversion_prob([])
            for channel in actual.channel
        ]
    )
    assert (
        dict(zip(actual.channel, actual.n_exposures))
        == exposures.channel.value_counts().to_dict()
    )
    np.testing.assert_allclose(actual.removal_effect, effects, atol=1e-9)
    np.testing.assert_allclose(actual.credit_share, effects / effects.sum(), atol=1e-9)


def test_removal_effects_are_independent_of_block_size(spark, awkward_dir):
    logs = Tables(spark, awkward_dir).exposures, Tables(spark, awkward_dir).purchases
    expected, actual = (
        sorted(journeys.channel_removal_effects(*logs, size).collect())
        for size in (512, 4)
    )
    assert [row.removal_effect for row in actual] == pytest.approx(
        [row.removal_effect for row in expected], abs=1e-12
    )


def test_removal_effects_scale_to_thousands_of_channels(spark):
    """Each user has a web exposure followed by one on a unique channel, and every second user converts."""
    touchpoints = [
        (user, hour, channel)
        for user in range(2000)
        for hour, channel in enumerate(["web", str(user)])
    ]
    exposures = [
        exposure(i, user, "b", hour, channel)
        for i, (user, hour, channel) in enumerate(touchpoints)
    ]
    purchases = [purchase(user, user, 5, "1") for user in range(0, 2000, 2)]
    actual = journeys.channel_removal_effects(
        make_df(spark, exposures, "exposures"), make_df(spark, purchases, "purchases")
    )
    expected = {"web": 1.0} | {
        str(user): 0.0 if user % 2 else 0.001 for user in range(2000)
    }
    assert dict(actual.select("channel", "removal_effect").collect()) == pytest.approx(
        expected
    )


def get_standardized_buyer_features(data_dir) -> np.ndarray:
    sales = (
        run_named_query("sales", data_dir)
        .dropna(subset=["user_id", "amount"])
        .query("amount > 0")
    )
    points = np.log(
        sales.amount.astype(float)
        .groupby(sales.user_id)
        .agg(["count", "mean"])
        .to_numpy()
    )
    return (points - points.mean(axis=0)) / points.std(axis=0)


def squared_distances(points, centroids) -> np.ndarray:
    return ((points[:, None] - np.asarray(centroids)[None]) ** 2).sum(axis=2)


def compute_min_inertia(points, k) -> float:
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(25):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == segment].mean(axis=0) for segment in np.unique(labels)
            ]
        min_inertia = min(
            min_inertia, squared_distances(points, centroids).min(axis=1).sum()
        )
    return min_inertia


def test_segmentation_inertia_is_near_optimal(spark, data_dir, tmp_path):
    labels = (
        run_job("segment_users", spark, data_dir, output=str(tmp_path))
        .sort_values("user_id")
        .segment.to_numpy()
    )
    points = get_standardized_buyer_features(data_dir)
    distances = squared_distances(
        points, [points[labels == segment].mean(axis=0) for segment in range(3)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * compute_min_inertia(
        points, 3
    )

    model = segments.Segmentation.load(spark, str(tmp_path / "model"))
    reassigned = model.assign(
        segments.build_purchase_features(Tables(spark, data_dir).purchases)
    ).orderBy("user_id")
    assert [row.segment for row in reassigned.collect()] == list(labels)


def test_inertia_is_near_optimal_for_every_segment_count(spark, data_dir):
    actual = run_job("segment_count_selection", spark, data_dir)
    points = get_standardized_buyer_features(data_dir)
    assert list(actual.k) == [2, 3, 4, 5, 6] and set(actual.n_users) == {len(points)}
    assert all(
        row.inertia <= 1.25 * compute_min_inertia(points, row.k)
        for row in actual.itertuples()
    )
    assert list(actual.index[actual.chosen]) == [actual.silhouette.idxmax()]


def test_segments_are_refined_on_full_dataset_after_sampling(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(kmeans, "SAMPLE_POINTS", 150)
    points = get_standardized_buyer_features(small_dir)
    fit = segments.fit_segmentations(
        make_df(spark, points.tolist(), "x double, y double"), ["x", "y"], [3]
    )[3]
    assert fit.inertia == pytest.approx(
        squared_distances(points, fit.segmentation.centres).min(axis=1).sum()
    )
    assert fit.inertia <= 1.1 * compute_min_inertia(points, 3)


def test_deterministic_repartition_ignores_shuffle_partitions_setting(spark):
    def get_partition_sums(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return sorted(
            repartition_deterministically(session.range(50_000), "id")
            .groupBy(spark_partition_id())
            .sum()
            .collect()
        )

    assert get_partition_sums(2) == get_partition_sums(9)


def test_identical_buyers_share_one_segment(spark):
    assert (
        segments.segment_users(
            make_df(spark, [(0.1,)] * 3, "x double"), ["x"], k=3
        ).collect()
        == [(0.1, 0)] * 3
    )


def test_silhouette_matches_hand_computed_values(spark):
    points = make_df(spark, [(0.0,), (0.0,), (1.0,), (10.0,)], "x double")
    actual = segments.compare_segment_counts(points, ["x"], range(2, 7)).collect()
    assert [(row.k, row.chosen) for row in actual] == [(2, True), (3, False)]
    assert [row.silhouette for row in actual] == pytest.approx(
        [(2 * (1 - 0.5 / 100) + (1 - 1 / 81)) / 4, 0.5]
    )


def test_segment_response_aggregates_outcomes_by_segment(spark, awkward_dir):
    keys = ["segment", "offer_type"]
    outcomes = run_named_query("rewarded_outcomes", awkward_dir).merge(
        run_job("segment_users", spark, awkward_dir), how="left"
    )
    expected = outcomes.groupby(keys, dropna=False).agg(
        {"label": ["count", "sum", "mean"], "reward_paid": "sum"}
    )
    np.testing.assert_allclose(
        run_job("segment_response", spark, awkward_dir)
        .sort_values(keys)
        .drop(columns=keys),
        expected,
    )


def test_recommendations_outperform_popularity_baseline(spark, small_dir):
    completed = run_named_query("outcomes", small_dir).query("completed")
    is_past = completed.completed_ts < get_cutoff_timestamp(small_dir)
    history = completed[is_past].groupby("user_id").offer_id.agg(set)
    holdout = set(zip(completed.user_id[~is_past], completed.offer_id[~is_past]))
    counts = Counter(offer for offers in history for offer in offers)
    popular = sorted(counts, key=lambda offer: (-counts[offer], offer))
    baseline = {
        (user, offer)
        for user, past_offers in history.items()
        for offer in [o for o in popular if o not in past_offers][:5]
    }

    actual = run_job("offer_recommendations", spark, small_dir)
    pairs = set(zip(actual.user_id, actual.offer_id))
    assert sorted(zip(actual.user_id, actual.place)) == list(
        product(history.index, range(1, 6))
    )
    assert len(pairs) == len(actual) and all(
        offer in counts and offer not in history[user] for user, offer in pairs
    )
    assert len(pairs & holdout) > len(baseline & holdout)


def test_recommends_remaining_offers_when_most_are_completed(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 16)
    completed = {1: range(150), 2: range(148), 3: [7]}
    rows = [
        (user, f"{offer:03}") for user, offers in completed.items() for offer in offers
    ]
    actual = recommendations.recommend_offers(
        make_df(strained_spark, rows, "user_id bigint, offer_id string")
    ).collect()
    assert Counter(row.user_id for row in actual) == {2: 2, 3: 5}
    assert {row.offer_id for row in actual if row.user_id == 2} == {"148", "149"}


def test_uplift_recovers_simulated_effect_despite_confounding(spark, tmp_path):
    """Offers raise daily spend by 6 for women and 0 for men, and high spenders receive more offers."""
    rng = random.Random(5)
    members = [(user, None, 40, "FM"[user % 2], 5e4) for user in range(202)]
    exposures, purchases = [], []
    for user in range(200):
        base_spend = rng.choice([8, 12])
        start_days = rng.sample(range(0, 90, 3), base_spend - 4)
        exposures += [
            exposure(100 * user + day, user, "b", 24 * day) for day in start_days
        ]
        for day in range(90):
            effect = 6 if user % 2 == 0 and day - day % 3 in start_days else 0
            purchases.append(
                purchase(
                    100 * user + day,
                    user,
                    24 * day + 12,
                    rng.randrange(2 * base_spend + 1) + effect,
                )
            )
    offers = [("b", "bogo", 8, 8, 3.0, ["web"])]
    data_dir = write_tables(
        tmp_path,
        offers=offers,
        members=members,
        exposures=exposures,
        purchases=purchases,
    )

    actual = run_job("offer_uplift_model", spark, data_dir).sort_values("user_id")
    women = actual[:200:2]
    men = actual[1:200:2]
    inactive = actual[200:]
    assert list(inactive.evidence_days) == [0, 0] and not inactive.worth_rewarding.any()
    assert (
        women.daily_uplift.mean() == pytest.approx(6, abs=0.5)
        and men.daily_uplift.abs().mean() < 0.5
    )
    assert women.worth_rewarding.all() and not men.worth_rewarding.any()


def test_informational_offer_days_are_excluded_from_control(spark):
    """Daily spend is 10 during rewarded offers, 50 during the informational offer, and 2 otherwise."""
    offers = [
        ("b", "bogo", 8, 8, 1.0, ["web"]),
        ("i", "informational", 0, 0, 1.0, ["web"]),
    ]
    exposures = [
        exposure(day, 1, offer, 24 * day)
        for day, offer in ((0, "b"), (1, "i"), (4, "b"))
    ]
    purchases = [
        purchase(day, 1, 24 * day + 1, amount)
        for day, amount in enumerate([10, 50, 2, 2, 10, 0])
    ]
    logs = (
        make_df(spark, *table)
        for table in (
            (offers, "offers"),
            (exposures, "exposures"),
            (purchases, "purchases"),
        )
    )
    contrasts = uplift.promotion_contrasts(Campaign.from_logs(*logs))
    assert contrasts.select("contrast", "evidence_days").collect() == [(8, 1)]


def run_budget_allocation(spark, members, offers, limit):
    members = make_df(spark, enumerate(members), "user_id bigint, eagerness double")
    plan = budget.allocate(
        members,
        make_df(spark, offers, "offer_id string, reward bigint, pull double"),
        limit,
    )
    return plan.toArrow().to_pandas()


def test_allocation_does_not_prune_slightly_cheaper_offer(spark):
    """The cheaper offer has a 90% completion probability, and the budget covers sending it to every member."""
    plan = run_budget_allocation(
        spark, [0.0] * 1000, [("cheap", 1000, np.log(9)), ("dear", 1006, 3.0)], 900_000
    )
    assert plan.expected_response.sum() > 899 and plan.expected_cost.sum() <= 900_000


def test_allocation_with_many_reward_levels_is_within_one_completion_of_upper_bound(
    spark,
):
    member_logits = np.linspace(-4, 1, 60)
    rewards = np.arange(1, 41)
    plan = run_budget_allocation(
        spark, member_logits, [(str(r), int(r), np.log(r)) for r in rewards], 150.0
    )
    probs = sigmoid(member_logits[:, None] + np.log(rewards))
    # Lagrangian relaxation: each multiplier on cost gives an upper bound on any feasible plan's expected completions.
    bound = min(
        (probs * (1 - lam * rewards)).max(axis=1).sum() + lam * 150
        for lam in np.geomspace(1e-3, 1, 500)
    )
    assert (
        len(plan) == 60
        and plan.expected_cost.sum() <= 150
        and plan.expected_response.sum() > bound - 1
    )


def test_offers_with_warnings_are_allocated_unless_flawless_only(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        offers=[("odd id", "bogo", 1, 1, 1.0, ["web"])],
        members=[(1, *[None] * 4)],
    )
    plans = (
        run_job("reward_budget_allocation", spark, data_dir, flawless_only=strict)
        for strict in (False, True)
    )
    allocated_offers = (plan.offer_id[0] for plan in plans)
    assert list(allocated_offers) == ["odd id", None]


@pytest.mark.parametrize("limit", [0.0, 3.0, 9.0, 1000.0])
def test_allocation_is_optimal_for_its_expected_cost(strained_spark, limit):
    members = list(enumerate([-3.0, -1.0, -1.0, 0.2, 2.5]))
    offers = [
        ("a", 1, -1.0),
        ("b", 2, -0.9),
        ("c", 3, 1.0),
        ("d", 4, 0.0),
        ("e", 9, 2.5),
    ]
    plan = budget.allocate(
        make_df(strained_spark, members, "user_id bigint, eagerness double"),
        make_df(strained_spark, offers, "offer_id string, reward bigint, pull double"),
        limit,
    ).collect()
    response = sum(row.expected_response for row in plan)
    cost = sum(row.expected_cost for row in plan)

    choices = [
        [(0, 0), *((sigmoid(e + p), sigmoid(e + p) * r) for _, r, p in offers)]
        for _, e in members
    ]
    totals = np.array(list(product(*choices))).sum(axis=1)
    assert sorted(row.user_id for row in plan) == list(range(5)) and cost <= limit
    assert response == pytest.approx(totals[totals[:, 1] <= cost + 1e-9, 0].max())
    assert response > totals[totals[:, 1] <= limit, 0].max() - 1


def test_allocation_uses_nearly_full_budget(spark, small_dir):
    plan = run_job("reward_budget_allocation", spark, small_dir, budget_per_member=0.5)
    assert len(plan) == Tables(spark, small_dir).members.count()
    assert 0.99 * 0.5 * len(plan) <= plan.expected_cost.sum() <= 0.5 * len(plan)
