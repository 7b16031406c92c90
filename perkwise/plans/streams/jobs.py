"""Backfill each streaming table by replaying the archived logs, and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from perkwise.functions.terms import format_channels
from perkwise.sources.storage import output_folder
from perkwise.sources.tables import Tables
from perkwise.streaming.backfill import backfill
from perkwise.streaming.offers import (
    LiveCatalog,
    RewardLedger,
    UnansweredExposures,
    WeeklyExposures,
)
from perkwise.streaming.purchases import HourlyRevenue, PurchaseVisits, UserTotals


def stream_catalog_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the live catalog, with delivery counts and timestamps for each offer."""
    live_table = LiveCatalog(spark, output_folder(spark, output, "live-catalog"))
    catalog = backfill(live_table, offer_lines=Tables(spark, data_dir).offer_lines)
    return catalog.withColumn("channels", format_channels())


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate revenue by hour, handling duplicate and late-arriving events."""
    live_table = HourlyRevenue(spark, output_folder(spark, output, "hourly-revenue"))
    return backfill(live_table, purchases=Tables(spark, data_dir).purchases)


def stream_user_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate per-user purchase features for scoring."""
    live_table = UserTotals(spark, output_folder(spark, output, "user-totals"))
    return backfill(live_table, purchases=Tables(spark, data_dir).purchases)


def stream_purchase_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize purchases so that split payments and add-ons count as a single visit."""
    live_table = PurchaseVisits(spark, output_folder(spark, output, "visits"))
    return backfill(live_table, purchases=Tables(spark, data_dir).purchases)


def stream_exposure_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate exposures and promised rewards by offer type over a one-week sliding window."""
    tables = Tables(spark, data_dir)
    live_table = WeeklyExposures(
        tables.offers, output_folder(spark, output, "weekly-exposures")
    )
    return backfill(live_table, exposures=tables.exposures)


def stream_offer_completions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the reward ledger, with one entry per completed exposure."""
    tables = Tables(spark, data_dir)
    live_table = RewardLedger(
        tables.offers, output_folder(spark, output, "reward-ledger")
    )
    return backfill(live_table, exposures=tables.exposures, purchases=tables.purchases)


def stream_unanswered_exposures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the exposures that expired without a purchase, for follow-up."""
    tables = Tables(spark, data_dir)
    live_table = UnansweredExposures(
        tables.offers, output_folder(spark, output, "unanswered")
    )
    return backfill(live_table, exposures=tables.exposures, purchases=tables.purchases)
