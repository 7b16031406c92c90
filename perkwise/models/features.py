"""Point-in-time features and outcome labels for exposures.

To prevent leakage, purchases at or after ``start_ts`` affect only the outcome columns, never the features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perkwise.functions.clock import timestamp_ntz_lit, interval
from perkwise.functions.terms import CHANNELS, NUMERIC_TERMS, offer_flags
from perkwise.operators.campaign import Campaign

FLAGGED_TYPES = ("bogo", "discount")
OFFER_FLAGS = (
    *(f"channel_{name}" for name in CHANNELS),
    *(f"type_{name}" for name in FLAGGED_TYPES),
)

HISTORY_DAYS = 30
HOLDOUT_DAYS = 30


def exposure_features(campaign: Campaign, *extra_cols: str) -> DataFrame:
    """Return each window's offer terms and flags, the user's prior 30-day purchase count and spend, and ``label``.

    ``extra_cols`` selects additional columns from the window or from ``Campaign.measure``.
    """
    lookbacks = {"prior": col("start_ts") - interval(f"{HISTORY_DAYS} days")}
    campaign = campaign.with_columns(offer_flags(types=FLAGGED_TYPES))
    passthrough_cols = [name for name in extra_cols if name in campaign.windows.columns]
    return campaign.measure(
        *NUMERIC_TERMS, *OFFER_FLAGS, *passthrough_cols, lookbacks=lookbacks
    ).select(
        "exposure_id",
        "user_id",
        *NUMERIC_TERMS,
        *OFFER_FLAGS,
        "prior_count",
        "prior_spend",
        col("completed").cast("int").alias("label"),
        *extra_cols,
    )


def response_features(campaign: Campaign, *extra_cols: str) -> DataFrame:
    """Return ``exposure_features`` for the offers that can be completed."""
    return exposure_features(campaign.rewarded(), *extra_cols)


def backtest_cutoff(purchases: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return the timestamp ``days`` days before the end of the purchase log. Later data is held out."""
    return timestamp_ntz_lit(purchases.agg(F.max("logged_ts")).first()[0]) - interval(
        f"{days} days"
    )
