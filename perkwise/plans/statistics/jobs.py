"""Compute column profiles, plot statistics, and association and drift tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perkwise.functions.clock import month_of
from perkwise.functions.terms import NUMERIC_TERMS
from perkwise.operators import associations, distributions, sketches
from perkwise.operators.buyers import distinct_purchases, member_totals
from perkwise.plans.shared import load_campaign
from perkwise.sources.tables import Tables


def _numeric_columns(tables: Tables) -> dict[str, DataFrame]:
    return {
        "purchases": tables.purchases.select("amount"),
        "members": tables.members.select("age", "income"),
        "offers": tables.offers.select(*NUMERIC_TERMS),
    }


def _monthly_amounts(tables: Tables) -> DataFrame:
    return distinct_purchases(
        tables.purchases, month_of("ts").alias("trade_month"), "amount"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables' numeric columns with exact counts, missing values, dispersion and quartiles."""
    return distributions.profile_tables(
        _numeric_columns(Tables(spark, data_dir)), exact=True
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables' numeric columns in one pass, with approximate distinct counts and quartiles."""
    return distributions.profile_tables(_numeric_columns(Tables(spark, data_dir)))


def histogram(
    spark: SparkSession,
    data_dir: str,
    low: float = 0.0,
    high: float = 50.0,
    bins: int = 20,
) -> DataFrame:
    """Compute an equal-width histogram of purchase amounts for each month."""
    amounts = _monthly_amounts(Tables(spark, data_dir))
    counts = distributions.histogram(
        amounts, "amount", low, high, bins, by=["trade_month"]
    )
    return counts.withColumnRenamed("n", "n_purchases")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of spend within the offer window, by offer type."""
    spend = load_campaign(spark, data_dir).measure("offer_type")
    stats = distributions.box_stats(spend, "window_spend", ["offer_type"], exact=True)
    stat_columns = (*distributions.QUARTILES, "whisker_low", "whisker_high")
    return stats.withColumns({name: col(name).cast("double") for name in stat_columns})


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of purchase amounts by month, using approximate quartiles."""
    return distributions.box_stats(
        _monthly_amounts(Tables(spark, data_dir)), "amount", ["trade_month"]
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of purchase amounts."""
    drift = distributions.monthly_drift(
        _monthly_amounts(Tables(spark, data_dir)), "amount", "trade_month"
    )
    return drift.withColumnsRenamed({"month": "trade_month", "at_value": "at_amount"})


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between offer terms, member attributes and spend within the offer window."""
    campaign = load_campaign(spark, data_dir)
    observations = campaign.with_users(
        campaign.measure(*NUMERIC_TERMS), Tables(spark, data_dir).members
    )
    return associations.correlations(
        observations, ["age", "income", *NUMERIC_TERMS, "window_spend"]
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations, which are robust to outliers, between member attributes and purchase totals."""
    tables = Tables(spark, data_dir)
    members = member_totals(tables.members, tables.purchases)
    return associations.rank_correlations(
        members, ["age", "income", "n_purchases", "spend"]
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between exposure channel and offer completion."""
    outcomes = load_campaign(spark, data_dir).rewarded().measure("channel")
    return associations.chi_square(outcomes, "channel", "completed")


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the hot keys that skew the logs, such as shared accounts and mass offers."""
    tables = Tables(spark, data_dir)
    keys_by_table = {
        "purchases": tables.purchases.select("user_id"),
        "exposures": tables.exposures.select("user_id", "offer_id"),
    }
    return sketches.frequent_values(keys_by_table, share)
