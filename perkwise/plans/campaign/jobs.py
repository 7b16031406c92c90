"""Measure campaign performance: offer completions, reward cost and revenue attribution."""

from pyspark.sql import DataFrame, SparkSession

from perkwise.loads.activity import load_activity
from perkwise.loads.outcomes import MonthlyRefresh
from perkwise.operators import (
    attribution,
    audiences,
    campaign,
    campaign_reports,
    catalog,
    windows,
)
from perkwise.plans.shared import load_campaign
from perkwise.session import run_concurrently
from perkwise.sources.storage import checkpoint, output_folder
from perkwise.sources.tables import Tables


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    by: str = "offer_type",
    output: str | None = None,
) -> DataFrame:
    """Report the number of exposures that met the spend threshold before expiry, and their reward cost.

    ``by`` is the exposure or offer column to group by. Unusable exposures are quarantined
    in ``output/set_aside`` with a rejection reason.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, output, "campaign-report")
    deduplicated_offers = checkpoint(catalog.deduplicate_offers(tables.offers))
    _, validated_campaign = run_concurrently(
        spark,
        lambda: windows.unusable_exposures(
            tables.exposures, deduplicated_offers
        ).write.parquet(f"{output_dir}/set_aside"),
        lambda: campaign.Campaign.from_catalog(
            catalog.filter_usable_offers(deduplicated_offers),
            tables.exposures,
            tables.purchases,
        ),
    )
    return campaign.campaign_summary(
        campaign.offer_outcomes(validated_campaign, by), by
    )


def campaign_summary(
    spark: SparkSession, data_dir: str, by: str = "channel"
) -> DataFrame:
    """Aggregate completions and reward cost by the given column (exposure channel by default)."""
    return campaign.campaign_summary(
        campaign.offer_outcomes(load_campaign(spark, data_dir), by), by
    )


def activity_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exposure and purchase logs into clean tables partitioned by day, and audit every row."""
    tables = Tables(spark, data_dir)
    # Infer the schemas from the files so that the load can validate them.
    exposures, purchases = (
        spark.read.parquet(tables.path(table_name))
        for table_name in ("exposures", "purchases")
    )
    return load_activity(exposures, purchases, output_folder(spark, output, "activity"))


def outcomes_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored outcomes by month and return a report of each run."""
    tables = Tables(spark, data_dir)
    refresh = MonthlyRefresh(tables.offers, output_folder(spark, output, "outcomes"))
    refresh.catch_up(tables.exposures, tables.purchases)
    return refresh.report()


def offer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable exposure with its offer terms and expiry timestamp."""
    tables = Tables(spark, data_dir)
    return windows.offer_windows(tables.exposures, tables.offers)


def orphan_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposures that do not match a usable catalog offer, with the reason."""
    tables = Tables(spark, data_dir)
    return windows.orphan_exposures(tables.exposures, tables.offers)


def window_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each exposure to its user's purchases within the offer window."""
    return campaign.window_purchases(load_campaign(spark, data_dir))


def offer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure's window spend, completion status, completion time and reward paid."""
    outcomes = campaign.offer_outcomes(load_campaign(spark, data_dir))
    return outcomes.select(
        "exposure_id", "window_spend", "completed", "completed_ts", "reward_paid"
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the most recently shown offer that was still active."""
    return attribution.last_touch_attribution(load_campaign(spark, data_dir))


def shared_revenue_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per offer by linear attribution, splitting each purchase equally among active offers."""
    return attribution.shared_revenue_by_offer(load_campaign(spark, data_dir))


def promoted_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's offer windows into contiguous periods and sum the spend in each."""
    return attribution.promoted_periods(load_campaign(spark, data_dir))


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exposures at each funnel stage (purchased, halfway, completed) by offer type and channel."""
    return campaign_reports.offer_funnel(
        load_campaign(spark, data_dir), "offer_type", "channel"
    )


def windfall_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's rewards paid to users who would likely have met the spend threshold without it."""
    return campaign_reports.windfall_rewards(load_campaign(spark, data_dir))


def reward_liability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger of rewards promised, paid, expired and outstanding."""
    return campaign_reports.reward_liability_daily(load_campaign(spark, data_dir))


def completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-completion curve for each offer type."""
    return campaign_reports.completion_curve(load_campaign(spark, data_dir))


def offer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all offers by completion rate, adjusting for small sample sizes."""
    return campaign_reports.offer_leaderboard(load_campaign(spark, data_dir))


def audience_response_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completions and reward cost by channel, gender and age band, with all subtotals."""
    members = Tables(spark, data_dir).members
    return campaign_reports.audience_response_cube(
        load_campaign(spark, data_dir), members
    )


def exposure_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how completion varies with recent exposure count and repeat exposure to the same offer."""
    return campaign_reports.exposure_fatigue(
        load_campaign(spark, data_dir), Tables(spark, data_dir).exposures
    )


def completion_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completions and reward cost under alternative thresholds and a single-purchase rule."""
    return campaign_reports.completion_rule_comparison(load_campaign(spark, data_dir))


def before_after_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend in the offer window with the preceding period of equal length, by offer type."""
    return campaign_reports.before_after_spend(load_campaign(spark, data_dir))


def offer_audience_overlap(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each offer, return the top ``k`` other offers by audience overlap."""
    return audiences.offer_audience_overlap(Tables(spark, data_dir).exposures, k)
