"""Prepare features, fit and apply models, and evaluate scores. Splits and folds are grouped by user."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perkwise.functions.numbers import MONEY_TOTAL_TYPE, clipped_log1p
from perkwise.models import (
    budget,
    effects,
    evaluation,
    features,
    journeys,
    lapse,
    preparation,
    response,
    ridge_logistic,
    segments,
    trial,
    trial_uplift,
)
from perkwise.models.features import backtest_cutoff
from perkwise.models.pipelines import predict
from perkwise.models.preparation import filter_train_split
from perkwise.models.recommendations import recommend_offers
from perkwise.models.uplift import offer_uplift
from perkwise.operators.buyers import member_totals
from perkwise.operators.campaign import campaign_summary, offer_outcomes
from perkwise.plans.shared import load_campaign
from perkwise.session import run_concurrently
from perkwise.sources.storage import checkpoint, output_folder
from perkwise.sources.tables import Tables, create_literal_df

EXPOSURE_COLUMN_ALIASES = {"n": "n_exposures", "positives": "completions"}


def _split_by_user(df: DataFrame) -> DataFrame:
    """Assign a train/test split by user and checkpoint it, since fitting and scoring read it repeatedly."""
    return checkpoint(preparation.split_by_key(df, "user_id"))


def _with_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response features with a baseline score, ``headroom``: prior-month spend minus difficulty."""
    return response_features(spark, data_dir).withColumn(
        "headroom", col("prior_spend") - col("difficulty")
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features and labels for predicting completion, without target leakage."""
    return features.response_features(load_campaign(spark, data_dir))


def split_by_key(
    spark: SparkSession, data_dir: str, test_percent: int = 20
) -> DataFrame:
    """Assign each exposure to a deterministic train/test split by user."""
    exposures = (
        Tables(spark, data_dir).exposures.select("exposure_id", "user_id").distinct()
    )
    return preparation.split_by_key(exposures, "user_id", test_percent)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing member ages and incomes using statistics from the training split only."""
    members = preparation.split_by_key(Tables(spark, data_dir).members, "user_id")
    imputed = preparation.impute_missing(
        members, ["age"], "median", fit_on=filter_train_split(members)
    )
    imputed = preparation.impute_missing(
        imputed, ["income"], "mean", fit_on=filter_train_split(members)
    )
    return imputed.select(
        "user_id", "split", "age", "income", "age_missing", "income_missing"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert member age, income and spend to z-scores using statistics from the training split."""
    tables = Tables(spark, data_dir)
    members = _split_by_user(member_totals(tables.members, tables.purchases))
    scaled = preparation.standardize(
        members, ["age", "income", "spend"], fit_on=filter_train_split(members)
    )
    return scaled.select("user_id", "split", "age_z", "income_z", "spend_z")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts completion from low offer difficulty, at several thresholds."""
    outcomes = load_campaign(spark, data_dir).rewarded().measure("difficulty")
    scored = outcomes.withColumn("ease", (100 - col("difficulty")) / 100)
    metrics = evaluation.classification_metrics(
        scored, "completed", "ease", (0.5, 0.8, 0.9, 0.95)
    )
    return metrics.withColumn("threshold", col("threshold").cast("decimal(3,2)"))


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for the headroom score (prior spend minus difficulty)."""
    metrics = evaluation.ranking_metrics(
        _with_headroom(spark, data_dir), "label", "headroom"
    )
    return metrics.withColumnsRenamed(EXPOSURE_COLUMN_ALIASES)


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table of the completions captured by targeting the top deciles of the headroom score."""
    deciles = evaluation.decile_gains(
        _with_headroom(spark, data_dir), "label", "headroom", tie_break="exposure_id"
    )
    return deciles.withColumn(
        "min_score", col("min_score").cast(MONEY_TOTAL_TYPE)
    ).withColumnsRenamed(EXPOSURE_COLUMN_ALIASES)


def response_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic model on the training split, score every exposure, and save the model and test metrics."""
    output_dir = output_folder(spark, output, "response-model")
    features_df = _split_by_user(response_features(spark, data_dir))
    model = response.fit_response_model(filter_train_split(features_df))
    scored = predict(model, features_df).select(
        "exposure_id", "split", "label", "score"
    )
    test_metrics = evaluation.classification_metrics(
        scored.where(col("split") == "test"), "label", "score"
    )
    run_concurrently(
        spark,
        lambda: model.save(f"{output_dir}/model"),
        lambda: test_metrics.write.parquet(f"{output_dir}/test_metrics"),
    )
    return scored


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logistic model's calibration on the test split. Cost forecasts assume calibrated probabilities."""
    features_df = _split_by_user(response_features(spark, data_dir))
    scored = predict(
        response.fit_response_model(filter_train_split(features_df)),
        features_df.where(col("split") == "test"),
    )
    return evaluation.calibration_curve(scored, "label", "score").withColumnsRenamed(
        EXPOSURE_COLUMN_ALIASES
    )


def fit_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completion odds ratios for the offer terms and purchase history features."""
    design_matrix = checkpoint(
        ridge_logistic.build_design_matrix(response_features(spark, data_dir))
    )
    return create_literal_df(
        spark,
        ridge_logistic.odds_ratios(design_matrix).items(),
        "term string, odds_ratio double",
    )


def response_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
) -> DataFrame:
    """Cross-validate the logistic model's L2 penalty, then refit with the best one and save the model."""
    design_matrix = checkpoint(
        ridge_logistic.build_design_matrix(response_features(spark, data_dir))
    )
    cv_results = ridge_logistic.cross_validate(design_matrix, penalties)
    if (best_penalty := ridge_logistic.select_best_penalty(cv_results)) is not None:
        ridge_logistic.fit(design_matrix, best_penalty).save(
            f"{output_folder(spark, output, 'tuned-model')}/model"
        )
    return create_literal_df(
        spark,
        cv_results,
        "penalty decimal(4,3), fold int, n_exposures bigint, log_loss double",
    )


def response_tree_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every exposure with a random forest that also uses member attributes, and write its feature importances."""
    campaign = load_campaign(spark, data_dir)
    exposures = features.response_features(campaign, "channel", "start_ts")
    features_df = _split_by_user(
        campaign.with_users(exposures, Tables(spark, data_dir).members)
    )
    model, importances = response.fit_response_forest(filter_train_split(features_df))
    importances_df = create_literal_df(
        spark, importances.items(), "feature string, importance double"
    )
    importances_df.write.parquet(
        f"{output_folder(spark, output, 'response-forest')}/importances"
    )
    return predict(model, features_df).select("exposure_id", "split", "label", "score")


def score_open_exposures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the reward cost of the exposures that were open 30 days before the log ends.

    The model is trained on windows that had ended by that cutoff. ``label`` is included for backtesting.
    """
    output_dir = output_folder(spark, output, "open-exposures")
    campaign = load_campaign(spark, data_dir)
    cutoff = backtest_cutoff(campaign.purchases)
    started_by_cutoff = campaign.where(col("start_ts") <= cutoff)
    features_df = checkpoint(features.response_features(started_by_cutoff, "end_ts"))
    response.fit_response_model(features_df.where(col("end_ts") <= cutoff)).save(
        f"{output_dir}/model"
    )

    scored = predict(
        PipelineModel.load(f"{output_dir}/model"),
        features_df.where(col("end_ts") > cutoff),
    )
    expected_cost = (col("score") * col("reward")).alias("expected_cost")
    return _write_and_reload(
        scored.select("exposure_id", "reward", "label", "score", expected_cost),
        f"{output_dir}/scores",
    )


def window_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a user's log-transformed spend within each offer window."""
    exposures = features.exposure_features(
        load_campaign(spark, data_dir), "window_spend"
    )
    features_df = _split_by_user(
        exposures.withColumn("log_spend", clipped_log1p("window_spend"))
    )
    predictions = predict(
        response.fit_spend_model(filter_train_split(features_df)),
        features_df,
        "prediction",
    )
    return predictions.select("exposure_id", "split", "log_spend", "prediction")


def lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's churn probability (no purchase in the log's last 30 days) from earlier purchases."""
    purchases = Tables(spark, data_dir).purchases
    features_df = _split_by_user(
        lapse.lapse_features(purchases, backtest_cutoff(purchases))
    )
    return predict(
        lapse.fit_lapse_model(filter_train_split(features_df)), features_df
    ).select("user_id", "split", "label", "score")


def segment_users(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster buyers by purchase frequency and spend, and save the segments, scaling parameters and centroids."""
    output_dir = output_folder(spark, output, "segments")
    buyers = checkpoint(
        segments.build_purchase_features(Tables(spark, data_dir).purchases)
    )
    segmented = segments.segment_users(
        buyers, segments.PURCHASE_FEATURES, k, save_to=f"{output_dir}/model"
    )
    return _write_and_reload(
        segmented.drop(*segments.PURCHASE_FEATURES), f"{output_dir}/segments"
    )


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyer segmentations with two to six clusters."""
    buyers = checkpoint(
        segments.build_purchase_features(Tables(spark, data_dir).purchases)
    )
    return segments.compare_segment_counts(
        buyers, segments.PURCHASE_FEATURES, range(2, 7)
    )


def segment_response(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Summarize outcomes by buyer segment and offer type. Users with no purchases have a null segment."""
    campaign = load_campaign(spark, data_dir).rewarded()
    buyers = checkpoint(segments.build_purchase_features(campaign.purchases))
    segmented = segments.segment_users(buyers, segments.PURCHASE_FEATURES, k).select(
        "user_id", "segment"
    )
    outcomes = campaign.with_users(offer_outcomes(campaign, "offer_type"), segmented)
    return campaign_summary(outcomes, "segment", "offer_type")


def offer_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Recommend additional offers for each user, training on completions up to 30 days before the log ends."""
    campaign = load_campaign(spark, data_dir).rewarded()
    cutoff = backtest_cutoff(campaign.purchases)
    return recommend_offers(
        campaign.until(cutoff).measure("offer_id").where("completed"), k
    )


def adjusted_offer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's effect on completion, adjusted for the exposed users' propensity to complete."""
    return effects.offer_effects(
        load_campaign(spark, data_dir).rewarded().measure("offer_id")
    )


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to channels using removal effects in a Markov model of user journeys."""
    tables = Tables(spark, data_dir)
    return journeys.channel_removal_effects(tables.exposures, tables.purchases)


def offer_uplift_model(
    spark: SparkSession, data_dir: str, margin: float = 1.0
) -> DataFrame:
    """Estimate each user's incremental spend from an offer, and whether it justifies the reward cost."""
    return offer_uplift(
        load_campaign(spark, data_dir), Tables(spark, data_dir).members, margin
    )


def reward_budget_allocation(
    spark: SparkSession,
    data_dir: str,
    budget_per_member: float = 1.0,
    flawless_only: bool = False,
) -> DataFrame:
    """Allocate at most one offer per member to maximize the next campaign's completions within the budget.

    If ``flawless_only`` is set, usable offers with validation warnings are excluded.
    """
    tables = Tables(spark, data_dir)
    total_budget = budget_per_member * tables.members.count()
    return budget.plan_campaign(
        load_campaign(spark, data_dir),
        tables.offers,
        tables.members,
        total_budget,
        flawless_only,
    )


def _trial_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return trial.trial_outcomes(
        tables.read("trial_assignments"),
        tables.read("trial_purchases"),
        tables.purchases,
    )


def trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's incremental weekly spend in the holdout trial, with its uncertainty."""
    return trial.trial_readout(_trial_outcomes(spark, data_dir))


def trial_balance(
    spark: SparkSession, data_dir: str, planned_share: float = 0.4
) -> DataFrame:
    """Check each offer's treatment and holdout groups for sample ratio mismatch and covariate imbalance."""
    return trial.trial_balance(_trial_outcomes(spark, data_dir), planned_share)


def _trial_with_uplift(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    outcomes = checkpoint(_trial_outcomes(spark, data_dir))
    return outcomes, trial_uplift.user_uplift(
        outcomes, trial_uplift.build_user_features(tables.members, tables.purchases)
    )


def trial_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's incremental weekly spend from an offer, using a model trained on the holdout trial."""
    _, scored = _trial_with_uplift(spark, data_dir)
    return scored


def trial_uplift_gains(spark: SparkSession, data_dir: str, bands: int = 5) -> DataFrame:
    """Report observed uplift for test users by predicted uplift band, to find a profitable targeting cutoff."""
    return trial_uplift.uplift_gains(*_trial_with_uplift(spark, data_dir), bands)
