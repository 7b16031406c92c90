"""Fit a per-user uplift model on a randomized holdout trial and evaluate it on test users.

Incremental weekly spend is modelled as the offer's *strength* (its average treatment effect) times the
user's *responsiveness*. Treatment is re-randomized each week, so the slope of a user's spend on the
strength received is an unbiased but noisy estimate of responsiveness. A random forest pools these
slopes across users with similar features. It trains on one row per user, regardless of trial length.
"""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from perkwise.functions.numbers import money_sum, integer_divide
from perkwise.models.pipelines import (
    build_pipeline,
    fit_pipeline,
    repartition_deterministically,
    predict,
)
from perkwise.models.preparation import SEED, split_by_key, filter_train_split
from perkwise.models.response import GENDER_FLAGS, MEMBER_NUMERIC_INPUTS
from perkwise.models.trial import trial_readout
from perkwise.operators.buyers import filter_positive_purchases, distinct_purchases
from perkwise.scale.hot_keys import lookup_join, join_group_aggregates
from perkwise.scale.running import running, total_sum, cumulative_sum
from perkwise.sources.storage import checkpoint

_NUMERIC_INPUTS = MEMBER_NUMERIC_INPUTS | {
    name: f"double({name})" for name in ("n_purchases", "basket", "last_day")
}
# Encode missing values as a sentinel below the normal range so trees can split them off.
USER_FEATURE_INPUTS = GENDER_FLAGS | {
    name: f"coalesce({sql}, -1e0)" for name, sql in _NUMERIC_INPUTS.items()
}


def build_user_features(members: DataFrame, pretrial_purchases: DataFrame) -> DataFrame:
    """Build pre-trial features for each member or buyer: demographics and purchase recency, frequency and spend."""
    deduplicated = distinct_purchases(
        filter_positive_purchases(pretrial_purchases), "user_id", "ts", "amount"
    )
    purchase_stats = deduplicated.groupBy("user_id").agg(
        count("*").alias("n_purchases"),
        money_sum("amount").alias("paid"),
        unix_date(F.max("ts").cast("date")).alias("last_day"),
    )
    return members.select("user_id", "age", "gender", "income").join(
        purchase_stats, "user_id", "full"
    )


def user_uplift(outcomes: DataFrame, features: DataFrame) -> DataFrame:
    """Predict uplift per user in ``features`` or the stored ``trial_outcomes``, fitting on the ``train`` split only.

    ``responsiveness`` is the user's expected incremental spend as a multiple of an offer's average effect.
    ``uplift`` is the incremental weekly spend under the trial's offer mix. Either may be negative.
    Both are 0 if no training user's treatment varies across weeks. ``n_weeks`` is 0 for users outside the trial.
    """
    train = filter_train_split(split_by_key(outcomes, "user_id"))
    offers = checkpoint(
        trial_readout(train).withColumn("strength", zeroifnull("effect"))
    )
    n_assigned = col("n_offered") + col("n_held_out")
    mean_strength = (
        offers.agg(F.sum(n_assigned * col("strength")) / F.sum(n_assigned)).first()[0]
        or 0.0
    )

    users = checkpoint(
        features.join(
            outcomes.groupBy("user_id").agg(count("*").alias("n_weeks")),
            "user_id",
            "full",
        )
        .join(
            _fit_user_slopes(train, offers.select("offer_id", "strength")),
            "user_id",
            "left",
        )
        .fillna(0, ["n_weeks", "n_purchases", "paid"])
    )
    # Normalize slopes by each user's basket size so that high spenders do not dominate the fit.
    mean_basket = float(
        users.agg(try_divide(F.sum("paid"), F.sum("n_purchases"))).first()[0] or 1
    )
    smoothed_basket = (col("paid") + mean_basket) / (col("n_purchases") + 1)
    users = users.withColumns(
        {"basket": smoothed_basket, "label": col("slope") / smoothed_basket}
    )

    # A tree stops splitting when no candidate feature helps, so subsampling so few features would underfit.
    forest = RandomForestRegressor(
        weightCol="evidence",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=20,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    examples = repartition_deterministically(
        users.where(col("evidence") > 0), "user_id"
    )
    scored = predict(
        fit_pipeline(examples, build_pipeline(USER_FEATURE_INPUTS, forest)),
        users,
        "in_baskets",
    )
    responsiveness = col("in_baskets") * col("basket")
    return split_by_key(scored, "user_id").select(
        "user_id",
        "split",
        "n_weeks",
        responsiveness.alias("responsiveness"),
        (responsiveness * mean_strength).alias("uplift"),
    )


def _fit_user_slopes(outcomes: DataFrame, strengths: DataFrame) -> DataFrame:
    """Fit each user's ``slope`` of spend on treatment strength, with weight ``evidence``; null if strength is constant."""
    treatment = when(col("holdout"), 0.0).otherwise(col("strength"))
    return (
        join_group_aggregates(outcomes, strengths, ["offer_id"], scatter_by="user_id")
        .groupBy("user_id")
        .agg(
            regr_sxy("spend", treatment).alias("products"),
            when(
                F.min(treatment) < F.max(treatment), regr_sxx("spend", treatment)
            ).alias("evidence"),
        )
        .select(
            "user_id", try_divide("products", "evidence").alias("slope"), "evidence"
        )
    )


def uplift_gains(outcomes: DataFrame, scored: DataFrame, n_bands: int = 5) -> DataFrame:
    """Evaluate the trial's test users in quantile bands of descending ``uplift``, breaking ties by user ID.

    ``predicted_effect`` is the band's mean uplift. The metrics from ``trial_readout`` give the band's
    observed treatment effect. Empty bands are omitted.
    """
    if n_bands < 1:
        raise ValueError("there must be at least one band")
    test_users = scored.where((col("split") == "test") & (col("n_weeks") > 0))
    test_users = checkpoint(
        test_users.select("user_id", "uplift", (-col("uplift")).alias("best_first"))
    )
    ranked = running(
        test_users,
        [],
        ["best_first", "user_id"],
        place=cumulative_sum(lit(1)),
        total=total_sum(lit(1)),
    )
    band = (integer_divide(n_bands * (col("place") - 1), col("total")) + 1).cast("int")
    banded = checkpoint(ranked.select("user_id", "uplift", band.alias("band")))
    predicted = banded.groupBy("band").agg(
        count("*").alias("n_users"), avg("uplift").alias("predicted_effect")
    )
    band_outcomes = lookup_join(
        outcomes,
        banded.drop("uplift"),
        ["user_id"],
        "inner",
        scatter_by="assignment_id",
    )
    return predicted.join(trial_readout(band_outcomes, by="band"), "band")
