"""Buyer analytics: RFM scores, cohorts and the revenue trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    first,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from perkwise.functions.clock import day_of, interval, week_of
from perkwise.functions.numbers import (
    finite_or_null,
    from_cents,
    money_sum,
    sum_or_zero,
    to_cents,
)
from perkwise.operators.calendars import fill_missing_dates
from perkwise.operators.distributions import cumulative_counts
from perkwise.sources.storage import checkpoint

N_RFM_SCORES = 5


def distinct_purchases(purchases: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``purchase_id`` and the given columns, then deduplicate; only those columns are shuffled."""
    return purchases.select("purchase_id", *columns).distinct()


def filter_positive_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the purchases that have a user, a timestamp and a positive amount."""
    return purchases.where(
        col("user_id").isNotNull() & col("ts").isNotNull() & (col("amount") > 0)
    )


def user_totals(purchases: DataFrame) -> DataFrame:
    """Compute ``n_purchases`` and ``spend`` per user over the non-null amounts."""
    valid_purchases = distinct_purchases(
        purchases.dropna(subset=["user_id", "amount"]), "user_id", "amount"
    )
    return valid_purchases.groupBy("user_id").agg(
        count("*").alias("n_purchases"), money_sum("amount").alias("spend")
    )


def member_totals(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``n_purchases`` and ``spend`` to the members; both are 0 for those without purchases."""
    totals = members.join(user_totals(purchases), "user_id", "left")
    return totals.withColumns(
        {name: coalesce(name, lit(0)) for name in ("n_purchases", "spend")}
    )


def signup_cohorts(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Summarize each sign-up year: members, how many gave their age and income, buyers and spend."""
    has_profile = col("age").isNotNull() & finite_or_null("income").isNotNull()
    return (
        member_totals(members, purchases)
        .groupBy(year("joined_on").alias("joined_year"))
        .agg(
            count("*").alias("n_members"),
            count_if(has_profile).alias("n_with_profile"),
            count_if(col("n_purchases") > 0).alias("n_buyers"),
            money_sum("spend").alias("spend"),
        )
        .withColumn("spend_per_member", col("spend").cast("double") / col("n_members"))
    )


def user_rfm(purchases: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend.

    A score is ``1 + floor(5 * w / N)``, where ``w`` of the ``N`` buyers rank strictly lower, so equal
    values get equal scores. The exact threshold for each score is computed first, which
    avoids ranking the buyers three times.
    """
    buyers = checkpoint(
        distinct_purchases(
            filter_positive_purchases(purchases),
            "user_id",
            day_of("ts").alias("day"),
            "amount",
        )
        .groupBy("user_id")
        .agg(
            unix_date(F.max("day")).alias("last_day"),
            count("*").alias("n_purchases"),
            money_sum("amount").alias("spend"),
        )
    )
    score_cols = {"last_day": "r_score", "n_purchases": "f_score", "spend": "m_score"}
    counts = cumulative_counts(
        buyers.unpivot([], list(score_cols), "measure", "value"), ["measure"]
    )
    n_below = col("n_up_to") - col("n")
    thresholds = [
        F.min(when(n_below * N_RFM_SCORES >= col("n_all") * k, col("value")))
        for k in range(1, N_RFM_SCORES)
    ]
    measure_stats = counts.groupBy("measure").agg(
        array(*thresholds).alias("cuts"), F.max("value").alias("best")
    )
    stats_by_measure = {row.measure: row for row in measure_stats.collect()}

    def compute_score(measure: str) -> Column:
        valid_thresholds = (
            [
                threshold
                for threshold in stats_by_measure[measure].cuts
                if threshold is not None
            ]
            if stats_by_measure
            else []
        )
        return sum(
            ((col(measure) >= threshold).cast("int") for threshold in valid_thresholds),
            lit(1),
        )

    latest_day = int(stats_by_measure["last_day"].best) if stats_by_measure else 0
    return buyers.select(
        "user_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "n_purchases",
        "spend",
        *(compute_score(measure).alias(name) for measure, name in score_cols.items()),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for cohorts defined by the week of first purchase."""
    user_weeks = (
        distinct_purchases(
            filter_positive_purchases(purchases),
            "user_id",
            week_of("ts").alias("week"),
            "amount",
        )
        .groupBy("user_id", "week")
        .agg(F.sum(to_cents("amount")).alias("cents"))
    )
    # A user has at most one row per week by now, so this window partition is small even for hot keys.
    activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("n_users"), F.sum("cents").alias("cents"))
    )
    # One row per pair of weeks is left, so the remaining windows are bounded by the date range.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    last_week = F.max("week").over(Window.partitionBy())
    spans = activity.withColumns(
        {
            "cohort_users": first("n_users").over(cohort_window),
            "quiet_until": coalesce(
                date_sub(lead("week").over(cohort_window), 7), last_week
            ),
        }
    )
    is_active = col("listed_week") == col("week")
    return (
        spans.withColumn(
            "listed_week", explode(sequence("week", "quiet_until", interval("7 days")))
        )
        .select(
            "cohort_week",
            (datediff("listed_week", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since"),
            "cohort_users",
            when(is_active, col("n_users")).otherwise(0).alias("active_users"),
            from_cents(when(is_active, col("cents")).otherwise(0)).alias("spend"),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def daily_revenue_trend(exposures: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute daily revenue, buyers and exposures, with revenue's 7-day moving average and week-over-week change."""
    valid_purchases = purchases.dropna(subset=["ts", "amount"])
    user_days = (
        distinct_purchases(
            valid_purchases, "user_id", day_of("ts").alias("trade_day"), "amount"
        )
        .groupBy("trade_day", "user_id")
        .agg(count("*").alias("n_purchases"), F.sum(to_cents("amount")).alias("cents"))
    )
    distinct_exposures = exposures.select(
        "exposure_id", day_of("start_ts").alias("trade_day")
    ).distinct()
    daily_totals = (
        user_days.unionByName(distinct_exposures, allowMissingColumns=True)
        .groupBy("trade_day")
        .agg(
            sum_or_zero("n_purchases").alias("n_purchases"),
            sum_or_zero("cents").alias("cents"),
            count("user_id").alias("buyers"),
            count("exposure_id").alias("n_exposures"),
        )
    )
    date_window = Window.orderBy("trade_day")
    moving_avg = when(
        row_number().over(date_window) >= 7,
        F.sum("cents").over(date_window.rowsBetween(-6, 0)) / 700,
    )
    return (
        fill_missing_dates(daily_totals, "trade_day", counts=col("n_purchases") > 0)
        .fillna(0)
        .select(
            "trade_day",
            "n_purchases",
            from_cents(col("cents")).alias("revenue"),
            "buyers",
            "n_exposures",
            moving_avg.alias("revenue_avg_7d"),
            from_cents(col("cents") - lag("cents", 7).over(date_window)).alias(
                "week_change"
            ),
        )
    )
