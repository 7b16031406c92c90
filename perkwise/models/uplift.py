"""Estimate the incremental spend that an offer causes for each user.

Offers are not assigned at random, so the comparison is within-user: daily spend under a
rewarded offer against daily spend in the gaps between offers. That removes time-invariant differences
between users, but not the effect of timing offers to user or seasonal peaks; only a held-out
control group could.

A single user's contrast is noisy. A regression across users therefore provides a prior from member
and spend features, and the contrast is shrunk toward it according to the ratio of sampling noise to
between-user variance (empirical Bayes). Uplift is modelled relative to each user's average spend,
so that a very large account cannot dominate.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from perkwise.functions.clock import interval_to_days, timestamp_ntz_lit, interval
from perkwise.models.pipelines import build_pipeline, fit_pipeline, predict
from perkwise.models.preparation import standardize
from perkwise.models.response import GENDER_FLAGS, MEMBER_NUMERIC_INPUTS
from perkwise.operators.attribution import promoted_periods
from perkwise.operators.buyers import distinct_purchases
from perkwise.operators.campaign import Campaign, campaign_summary, offer_outcomes
from perkwise.sources.storage import checkpoint

NUMERIC_FEATURES = (*MEMBER_NUMERIC_INPUTS, "log_spend")
# Clip features to two standard deviations, so that the regression does not extrapolate to outliers.
_MAIN_EFFECT_INPUTS = GENDER_FLAGS | {
    name: f"least(greatest(coalesce({name}_z, 0), -2), 2)" for name in NUMERIC_FEATURES
}
# A feature's effect may be proportional to spend or a fixed amount, so add interaction terms with spend.
UPLIFT_INPUTS = _MAIN_EFFECT_INPUTS | {
    f"{name}_by_spend": f"{sql} * {_MAIN_EFFECT_INPUTS['log_spend']}"
    for name, sql in _MAIN_EFFECT_INPUTS.items()
}


def promotion_contrasts(campaign: Campaign) -> DataFrame:
    """Compare each user's spend with and without an offer, from the first offer to the last.

    ``contrast`` is daily spend under a rewarded offer minus daily spend in the gaps without any offer, and
    ``evidence_days`` is its weight; both are 0 unless there is at least a day of each. Time under only an
    informational offer is excluded from both sides. ``daily_spend`` and ``daily_squares`` are the sums of
    the amounts and of their squares, divided by the number of days in the whole log.
    """
    purchases = campaign.purchases.dropna(subset=["user_id", "ts", "amount"])
    last_ts, log_days = purchases.agg(
        F.max("ts"), greatest(interval_to_days(F.max("ts") - F.min("ts")), lit(1.0))
    ).first()
    log_end = timestamp_ntz_lit(last_ts) + interval("1 microsecond")
    period_end = least("period_end", log_end)

    def summarize_periods(subcampaign: Campaign, alias: str) -> DataFrame:
        stats = struct(
            F.min("period_start").alias("since"),
            F.max(period_end).alias("until"),
            interval_to_days(F.sum(period_end - col("period_start"))).alias("days"),
            F.sum("spend").alias("spend"),
        )
        return (
            promoted_periods(subcampaign.until(log_end))
            .groupBy("user_id")
            .agg(stats.alias(alias))
        )

    period_stats = summarize_periods(campaign, "promoted").join(
        summarize_periods(campaign.rewarded(), "rewarded"), "user_id"
    )
    rewarded_exprs = ("rewarded.days AS days_on", "rewarded.spend AS spend_on")
    spans = checkpoint(
        period_stats.selectExpr("user_id", "promoted.*", *rewarded_exprs)
    )
    amount, ts = col("amount"), col("ts")
    purchases = distinct_purchases(purchases, "user_id", "ts", "amount")
    spend_stats = (
        campaign.busy.salted_join(
            purchases, spans, ["user_id"], "left", scatter_by="purchase_id"
        )
        .groupBy("user_id")
        .agg(
            F.sum(when((ts >= col("since")) & (ts < col("until")), amount)).alias(
                "spend_in_span"
            ),
            (F.sum(amount) / log_days).alias("daily_spend"),
            (F.sum(amount**2) / log_days).alias("daily_squares"),
        )
    )
    days_on = col("days_on")
    spend_on = col("spend_on")
    days_off = interval_to_days(col("until") - col("since")) - col("days")
    spend_off = zeroifnull("spend_in_span") - col("spend")
    is_comparable = (days_on >= 1) & (days_off >= 1)
    return spans.join(spend_stats, "user_id", "full").select(
        "user_id",
        "days_on",
        "daily_spend",
        "daily_squares",
        when(is_comparable, spend_on / days_on - spend_off / days_off)
        .otherwise(0.0)
        .alias("contrast"),
        when(is_comparable, days_on * days_off / (days_on + days_off))
        .otherwise(0.0)
        .alias("evidence_days"),
    )


def offer_uplift(
    campaign: Campaign, members: DataFrame, margin: float = 1.0
) -> DataFrame:
    """Estimate uplift, with one row per member, buyer or user exposed to a rewarded offer.

    ``daily_uplift`` is the incremental spend per day under an offer, and ``evidence_days`` is how much of
    the user's own history supports it. ``uplift`` and ``expected_reward`` are for one offer of average
    length. ``worth_rewarding`` indicates whether the ``margin`` earned on the uplift exceeds that reward.
    """
    scale = col("scale")
    evidence_days = col("evidence_days")
    users = checkpoint(
        members.withColumns(
            {name: expr(sql) for name, sql in MEMBER_NUMERIC_INPUTS.items()}
        )
        .join(
            campaign_summary(offer_outcomes(campaign.rewarded()), "user_id"),
            "user_id",
            "full",
        )
        .join(promotion_contrasts(campaign), "user_id", "full")
        .fillna(0, ["n_exposures", "reward_paid", "contrast", "evidence_days"])
        .withColumn("scale", 1 + greatest("daily_spend", lit(0.0)))
        .withColumns({"own": col("contrast") / scale, "log_spend": log(scale)})
    )
    users = standardize(users, NUMERIC_FEATURES, fit_on=users.where(evidence_days > 0))
    estimator = LinearRegression(
        labelCol="own", weightCol="evidence_days", regParam=1e-3, solver="normal"
    )
    users = predict(
        fit_pipeline(
            users.where(evidence_days > 0), build_pipeline(UPLIFT_INPUTS, estimator)
        ),
        users,
        "usual",
    )

    # Assuming Poisson purchase arrivals, the variance of daily spend is daily_squares.
    residual = col("own") - col("usual")
    sampling_variance = when(
        evidence_days > 0, coalesce("daily_squares", lit(0.0)) / scale**2
    )
    pooled_stats = users.agg(
        try_divide(
            F.sum(evidence_days * residual**2 - sampling_variance), F.sum(evidence_days)
        ),
        F.sum("daily_squares") / F.sum(scale),
        *(
            try_divide(F.sum(column), F.sum("n_exposures"))
            for column in ("days_on", "reward_paid")
        ),
    )
    prior_variance, noise, days_per_offer, mean_reward = (
        max(value or 0.0, 0.0) for value in pooled_stats.first()
    )

    signal = prior_variance * evidence_days * scale
    daily_uplift = scale * (
        col("usual")
        + residual * when(signal > 0, signal / (signal + noise)).otherwise(0.0)
    )
    expected_reward = (col("reward_paid") + mean_reward) / (col("n_exposures") + 1)
    return users.select(
        "user_id",
        "n_exposures",
        "evidence_days",
        daily_uplift.alias("daily_uplift"),
        (daily_uplift * days_per_offer).alias("uplift"),
        expected_reward.alias("expected_reward"),
        (daily_uplift * days_per_offer * margin > expected_reward).alias(
            "worth_rewarding"
        ),
    )
