"""Analyze a randomized holdout trial in which each user is assigned a weekly offer that may be withheld."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    regr_slope,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from perkwise.functions.clock import interval
from perkwise.functions.numbers import clipped_log1p, money_sum
from perkwise.operators.buyers import distinct_purchases
from perkwise.operators.campaign import Campaign
from perkwise.scale.hot_keys import join_group_aggregates
from perkwise.sources.storage import checkpoint

TRIAL_WEEK = "7 days"


def trial_outcomes(
    assignments: DataFrame, trial_purchases: DataFrame, pretrial_purchases: DataFrame
) -> DataFrame:
    """Return each null-free assignment with the user's ``spend`` that week and total pre-trial ``earlier_spend``."""
    windows = assignments.dropna().withColumnRenamed("assignment_id", "exposure_id")
    placeholder_terms = {
        "offer_type": lit("informational"),
        "difficulty": lit(0).cast("long"),
    }
    windows = windows.withColumns(
        {"end_ts": col("start_ts") + interval(TRIAL_WEEK), **placeholder_terms}
    )
    trial = Campaign.from_windows(windows, trial_purchases)
    pretrial = distinct_purchases(pretrial_purchases, "user_id", "amount")
    pretrial = pretrial.groupBy("user_id").agg(
        money_sum("amount").alias("earlier_spend")
    )
    return trial.with_users(trial.measure("offer_id", "holdout"), pretrial).select(
        col("exposure_id").alias("assignment_id"),
        "offer_id",
        "user_id",
        "holdout",
        col("window_spend").cast("double").alias("spend"),
        zeroifnull("earlier_spend").cast("double").alias("earlier_spend"),
    )


def trial_readout(outcomes: DataFrame, by: str = "offer_id") -> DataFrame:
    """Compute arm sizes and the treatment effect on weekly spend for each ``by`` group (by default, each offer).

    ``raw_effect`` is the difference in arm means. ``effect`` adjusts for pre-trial spend by regression (CUPED),
    which reduces variance while preserving the treatment effect. Its ``std_error`` is clustered by user.
    All three are null if either arm is empty.
    """
    outcomes = checkpoint(outcomes)
    is_holdout = col("holdout")
    spend = col("spend")
    covariate = col("earlier_spend")

    def summarize_arm(in_arm: Column) -> Column:
        means = (
            avg(when(in_arm, col(name))).alias(name)
            for name in ("spend", "earlier_spend")
        )
        return struct(count_if(in_arm).alias("n"), *means)

    def adjust(values: Column) -> Column:
        return values["spend"] - col("slope") * values["earlier_spend"]

    slope = when(
        F.min(covariate) < F.max(covariate), regr_slope(spend, covariate)
    ).otherwise(0.0)
    arms = outcomes.groupBy(by).agg(
        summarize_arm(~is_holdout).alias("sent"),
        summarize_arm(is_holdout).alias("kept"),
        slope.alias("slope"),
    )
    treated = col("sent")
    control = col("kept")
    adj_spend = adjust(struct(spend, covariate))
    influence = when(
        is_holdout, (adjust(control) - adj_spend) / control["n"]
    ).otherwise((adj_spend - adjust(treated)) / treated["n"])
    effect = adjust(treated) - adjust(control)
    raw_effect = treated["spend"] - control["spend"]
    metrics = {
        "n_offered": treated["n"],
        "n_held_out": control["n"],
        "raw_effect": raw_effect,
        "effect": effect,
    }
    return (
        join_group_aggregates(outcomes, arms, [by], scatter_by="user_id")
        .withColumns(metrics)
        .groupBy(by, *metrics, "user_id")
        .agg(F.sum(influence).alias("influence"))
        .groupBy(by, *metrics)
        .agg(
            when(col("effect").isNotNull(), sqrt(F.sum(col("influence") ** 2))).alias(
                "std_error"
            )
        )
    )


def trial_balance(outcomes: DataFrame, planned_share: float) -> DataFrame:
    """Check each offer for sample ratio mismatch and covariate imbalance, which make the readout unreliable.

    ``share_z`` is the z-score of ``holdout_share`` against ``planned_share``. ``earlier_spend_gap`` is the
    standardized mean difference in pre-trial log spend; null if an arm is empty or both have zero variance.
    """
    if not 0 < planned_share < 1:
        raise ValueError("the planned holdout share must lie between 0 and 1")
    is_holdout, n = col("holdout"), count("*")
    treated, control = (
        when(in_arm, clipped_log1p("earlier_spend"))
        for in_arm in (~is_holdout, is_holdout)
    )
    share = count_if(is_holdout) / n
    pooled_stddev = sqrt((var_pop(treated) + var_pop(control)) / 2)
    has_variance = (F.min(treated) < F.max(treated)) | (F.min(control) < F.max(control))
    return outcomes.groupBy("offer_id").agg(
        n.alias("n_assignments"),
        share.alias("holdout_share"),
        ((share - planned_share) / sqrt(planned_share * (1 - planned_share) / n)).alias(
            "share_z"
        ),
        when(has_variance, (avg(treated) - avg(control)) / pooled_stddev).alias(
            "earlier_spend_gap"
        ),
    )
