"""Track buyers, reach and revenue over time."""

from pyspark.sql import DataFrame, SparkSession

from perkwise.operators import buyers, sketches
from perkwise.sources.storage import output_folder
from perkwise.sources.tables import Tables


def user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM) for audience targeting."""
    return buyers.user_rfm(Tables(spark, data_dir).purchases)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for weekly cohorts of first-time buyers."""
    return buyers.cohort_retention(Tables(spark, data_dir).purchases)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize member counts, profile completeness and spend by signup year."""
    tables = Tables(spark, data_dir)
    return buyers.signup_cohorts(tables.members, tables.purchases)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its weekly average and change, alongside exposure counts."""
    tables = Tables(spark, data_dir)
    return buyers.daily_revenue_trend(tables.exposures, tables.purchases)


def rolling_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for each day."""
    return sketches.rolling_buyers(Tables(spark, data_dir).purchases)


def reach_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct users reached per month and channel."""
    path = f"{output_folder(spark, output, 'reach')}/daily_sketches"
    daily_sketches = sketches.daily_reach_sketches(Tables(spark, data_dir).exposures)
    daily_sketches.write.parquet(path)
    return sketches.reach(spark.read.schema(daily_sketches.schema).parquet(path))
