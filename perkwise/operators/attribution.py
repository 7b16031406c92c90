"""Attribute purchases to overlapping offer windows without double counting.

These operators sweep each user's window boundaries and purchases in time order instead of joining them.
Boundaries have no purchase id, so they sort before purchases with the same timestamp: a window
includes a purchase at its start, but excludes one at its end.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, struct, when

from perkwise.functions.clock import interval, null_if_out_of_range
from perkwise.functions.numbers import from_cents, sum_or_zero, to_cents, integer_divide
from perkwise.operators.campaign import WINDOW_COLUMNS, Campaign
from perkwise.operators.islands import assign_island_ids
from perkwise.scale.lanes import KeySubset, apply_by_key_subset
from perkwise.scale.range_maxima import RangeMaxima
from perkwise.scale.running import cumulative_sum
from perkwise.sources.storage import checkpoint

SWEEP_ORDER = ("ts", "purchase_id", "exposure_id")


def _select_windows(
    campaign: Campaign, subset: KeySubset, *extra_cols: str
) -> DataFrame:
    return subset.distinct_rows(campaign.windows.select(*WINDOW_COLUMNS, *extra_cols))


def _select_purchases(campaign: Campaign, subset: KeySubset) -> DataFrame:
    valid_purchases = campaign.purchases.where(
        col("ts").isNotNull() & col("amount").isNotNull()
    )
    return subset.distinct_rows(
        valid_purchases.select(
            "purchase_id", "user_id", "ts", to_cents("amount").alias("cents")
        )
    )


def _build_timeline(windows: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union the purchases with two rows per window: ``step`` 1 at its start and -1 at its end."""
    boundaries = windows.select(
        "*", stack(lit(2), "start_ts", lit(1), "end_ts", lit(-1)).alias("ts", "step")
    )
    return purchases.unionByName(boundaries.drop("start_ts"), allowMissingColumns=True)


def last_touch_attribution(campaign: Campaign) -> DataFrame:
    """Return one row per purchase, attributed to the open window that started last, if there is one.

    Ties go to the greatest ``exposure_id``. ``open_windows`` counts all windows open at the time.
    """
    purchases = campaign.purchases.select("purchase_id", "user_id", "ts", "amount")
    is_attributable = col("user_id").isNotNull() & col("ts").isNotNull()

    def attribute_purchases(subset: KeySubset) -> DataFrame:
        windows = _select_windows(campaign, subset, "offer_id")
        attributable = subset.distinct_rows(purchases.where(is_attributable))
        return (
            _last_touch_by_search(subset, windows, attributable)
            if subset.is_hot
            else _last_touch(windows, attributable)
        )

    unattributable = (
        purchases.where(~is_attributable).select("purchase_id", "amount").distinct()
    )
    unattributable = unattributable.withColumn("open_windows", lit(0))
    return apply_by_key_subset(campaign.busy, attribute_purchases).unionByName(
        unattributable, allowMissingColumns=True
    )


def _last_touch(windows: DataFrame, purchases: DataFrame) -> DataFrame:
    windows = windows.withColumnRenamed("user_id", "viewer_id").hint("merge")
    is_open = (col("ts") >= col("start_ts")) & (col("ts") < col("end_ts"))
    return (
        purchases.join(windows, (col("user_id") == col("viewer_id")) & is_open, "left")
        .groupBy("user_id", "purchase_id", "amount")
        .agg(
            count("exposure_id").alias("open_windows"),
            F.max(struct("start_ts", "exposure_id", "offer_id")).alias("latest"),
        )
        .select(
            "purchase_id",
            "amount",
            "open_windows",
            "latest.exposure_id",
            "latest.offer_id",
        )
    )


def _last_touch_by_search(
    subset: KeySubset, windows: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Number the windows from newest to oldest, then find the first that ends after the purchase."""
    is_start = col("step") == 1
    timeline = checkpoint(
        subset.running(
            _build_timeline(windows, purchases),
            SWEEP_ORDER,
            open_windows=cumulative_sum("step"),
            position=cumulative_sum(when(is_start, -1)),
        )
    )
    window_starts = timeline.where(is_start).select(
        "user_id", "position", "exposure_id", "offer_id", "end_ts"
    )
    purchase_events = timeline.where(col("purchase_id").isNotNull())
    ranges = purchase_events.where(col("open_windows") > 0).select(
        col("purchase_id").alias("range_id"),
        "user_id",
        col("position").alias("first"),
        lit(-1).cast("bigint").alias("last"),
        (col("ts") + interval("1 microsecond")).alias("target"),
    )
    attributed = RangeMaxima(window_starts, ranges, "user_id", "end_ts").first_reaching(
        "end_ts"
    )
    attributed = attributed.select(
        col("range_id").alias("purchase_id"), "exposure_id", "offer_id"
    )
    return purchase_events.select("purchase_id", "amount", "open_windows").join(
        attributed, "purchase_id", "left"
    )


def shared_revenue_by_offer(campaign: Campaign) -> DataFrame:
    """Compute each offer's unsplit ``window_spend`` and the ``shared_spend`` that adds up to revenue.

    A purchase in n windows gives each a share of amount / n, rounded to six decimals. A window's
    total is the running total at its end minus the one at its start.
    """
    cents = col("cents")
    n_open = col("open_windows")
    abs_share_micros = integer_divide(F.abs(cents) * 20_000 + n_open, 2 * n_open)
    share = when(
        n_open > 0, when(cents < 0, -abs_share_micros).otherwise(abs_share_micros)
    ).cast("decimal(18,0)")

    def compute_boundary_totals(subset: KeySubset) -> DataFrame:
        timeline = _build_timeline(
            _select_windows(campaign, subset, "offer_id"),
            _select_purchases(campaign, subset),
        ).drop("end_ts")
        timeline = subset.running(
            timeline, SWEEP_ORDER, open_windows=cumulative_sum("step")
        )
        timeline = timeline.where(cents.isNull() | (n_open > 0))
        timeline = subset.running(
            timeline,
            SWEEP_ORDER,
            spent=cumulative_sum("cents"),
            shared=cumulative_sum(share),
        )
        return timeline.where(col("step").isNotNull()).select(
            "offer_id", "step", "spent", "shared"
        )

    sign = -col("step")
    shared_spend = F.sum(sign * col("shared")).cast("decimal(26,0)") * lit(
        Decimal("0.000001")
    )
    return (
        apply_by_key_subset(campaign.busy, compute_boundary_totals)
        .groupBy("offer_id")
        .agg(
            count_if(col("step") == 1).alias("n_exposures"),
            from_cents(F.sum(sign * col("spent").cast("decimal(20,0)"))).alias(
                "window_spend"
            ),
            shared_spend.cast("decimal(26,6)").alias("shared_spend"),
        )
    )


def promoted_periods(campaign: Campaign) -> DataFrame:
    """Merge each user's windows into contiguous periods, and aggregate the purchases in each."""

    def merge_windows(subset: KeySubset) -> DataFrame:
        windows = _select_windows(campaign, subset).withColumnRenamed("start_ts", "ts")
        timeline = _select_purchases(campaign, subset).unionByName(
            windows, allowMissingColumns=True
        )
        return (
            assign_island_ids(subset, timeline, SWEEP_ORDER, reach=col("end_ts"))
            .where(col("end_ts").isNotNull() | (col("ts") < col("covered_until")))
            .groupBy("user_id", "island")
            .agg(
                F.min("ts").alias("period_start"),
                null_if_out_of_range(F.max("end_ts")).alias("period_end"),
                count("exposure_id").alias("n_exposures"),
                count("cents").alias("n_purchases"),
                from_cents(sum_or_zero("cents")).alias("spend"),
            )
            .drop("island")
        )

    return apply_by_key_subset(campaign.busy, merge_windows)
