"""Descriptive reports on offer performance. See ``models.uplift`` for causal estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    inline,
    least,
    lit,
    nullif,
    nvl2,
    product,
    sqrt,
    stack,
    stddev_samp,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from perkwise.functions.clock import (
    interval_to_days,
    timestamp_ntz_lit,
    interval,
    ceil_hours,
)
from perkwise.functions.numbers import sum_or_zero
from perkwise.functions.terms import NUMERIC_TERMS, null_as_false, is_rewarded
from perkwise.operators.calendars import fill_missing_dates
from perkwise.operators.campaign import (
    Campaign,
    campaign_summary,
    offer_outcomes,
    response_aggregates,
)
from perkwise.scale.lanes import KeySubset, apply_by_key_subset
from perkwise.scale.running import running, cumulative_sum

THRESHOLD_PERCENTS = (50, 75, 100, 125, 150, 200)


def offer_funnel(campaign: Campaign, *by: str) -> DataFrame:
    """Count exposures at each funnel stage: any purchase, half the difficulty reached, and completed.

    Each stage is a subset of the previous one. Informational offers can only reach the first stage.
    """
    reached_halfway = is_rewarded() & (col("peak_spend") * 2 >= col("difficulty"))
    return (
        campaign.measure("offer_type", "difficulty", *by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_exposures"),
            count_if(col("window_count") > 0).alias("n_active"),
            count_if(reached_halfway).alias("n_halfway"),
            count_if("completed").alias("completions"),
        )
    )


def windfall_rewards(campaign: Campaign, history_days: int = 30) -> DataFrame:
    """Sum, per offer, the rewards paid to users whose recent spend rate would have earned them anyway.

    A high ``windfall_share`` suggests raising the difficulty or narrowing the audience. Near the start of the
    purchase log, the spend rate is computed over only the days that the log covers.
    """
    lookbacks = {"prior": col("start_ts") - interval(f"{history_days} days")}
    log_start = timestamp_ntz_lit(campaign.purchases.agg(F.min("ts")).first()[0])
    observed_days = least(
        interval_to_days(col("start_ts") - log_start), lit(float(history_days))
    )
    on_pace = (observed_days > 0) & (
        col("prior_spend") * col("duration") >= col("difficulty") * observed_days
    )
    reward_paid = when(col("completed"), col("reward"))
    return (
        campaign.rewarded()
        .measure("offer_id", *NUMERIC_TERMS, lookbacks=lookbacks)
        .groupBy("offer_id")
        .agg(
            count(reward_paid).alias("completions"),
            sum_or_zero(reward_paid).alias("reward_paid"),
            sum_or_zero(when(on_pace, reward_paid)).alias("windfall_paid"),
        )
        .withColumn("windfall_share", try_divide("windfall_paid", "reward_paid"))
    )


def reward_liability_daily(campaign: Campaign) -> DataFrame:
    """Build a daily reward ledger from the first to the last promised reward, including days with no activity.

    A reward is promised when its offer is shown. It remains outstanding until it is paid on
    completion or expires at the end of the offer window.
    """

    def ledger_entry(entry_type: Column, ts: Column) -> Column:
        return struct(entry_type.alias("kind"), ts.cast("date").alias("ledger_day"))

    entry_types = ("promised", "paid", "expired")
    entries = array(
        ledger_entry(lit("promised"), col("start_ts")),
        ledger_entry(
            nvl2("completed_ts", lit("paid"), lit("expired")),
            coalesce("completed_ts", "end_ts"),
        ),
    )
    daily_totals = (
        offer_outcomes(campaign.rewarded())
        .select("reward", inline(entries))
        .groupBy("ledger_day")
        .agg(
            *(
                F.sum(when(col("kind") == name, col("reward"))).alias(name)
                for name in entry_types
            )
        )
    )
    net_change = col("promised") - col("paid") - col("expired")
    return (
        fill_missing_dates(
            daily_totals, "ledger_day", counts=col("promised").isNotNull()
        )
        .fillna(0, entry_types)
        .withColumn("outstanding", F.sum(net_change).over(Window.orderBy("ledger_day")))
    )


def completion_curve(campaign: Campaign, by: str = "offer_type") -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of exposures completed, by elapsed hours.

    Incomplete exposures are right-censored at the end of their window or of the purchase log, whichever is earlier.
    """
    log_end = campaign.purchases.agg(F.max("ts")).scalar()
    observed_until = coalesce("completed_ts", least("end_ts", log_end))
    hourly_counts = (
        campaign.measure(by)
        .withColumn("elapsed_hours", ceil_hours(observed_until - col("start_ts")))
        .groupBy(by, "elapsed_hours")
        .agg(count("*").alias("leaving"), count("completed_ts").alias("completions"))
    )
    # Each group now has one row per hour, so window partition size is bounded by the log's time span.
    window = Window.partitionBy(by)
    survival = product(1 - col("completions") / col("at_risk")).over(
        window.orderBy("elapsed_hours")
    )
    return (
        hourly_counts.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(desc("elapsed_hours")))
        )
        .where(col("completions") > 0)
        .select(
            by,
            "elapsed_hours",
            "at_risk",
            "completions",
            (1 - survival).alias("completed_share"),
        )
    )


def offer_leaderboard(campaign: Campaign, z: float = 1.96) -> DataFrame:
    """Rank all rewarded offers by the Wilson lower bound of their completion rate.

    The lower bound keeps small samples, such as two completions out of two exposures, from ranking first.
    """
    n = col("n_exposures").cast("double")
    p = col("completion_rate")
    wilson_bound = (
        p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    ) / (1 + z * z / n)
    offers = (
        campaign_summary(offer_outcomes(campaign.rewarded(), "offer_id"), "offer_id")
        .withColumn(
            "lower_bound", when(col("completions") > 0, wilson_bound).otherwise(0.0)
        )
        .withColumn("best_first", -F.round("lower_bound", 9))
    )
    ranked = running(
        offers, [], ["best_first", "offer_id"], place=cumulative_sum(lit(1))
    )
    return ranked.drop("completion_rate", "best_first")


def audience_response_cube(campaign: Campaign, members: DataFrame) -> DataFrame:
    """Aggregate response metrics by channel, gender and ten-year age band, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for channel, 2 for gender and 1 for age band.
    """
    dimensions = ["channel", "gender", "age_band"]
    audience = members.select(
        "user_id",
        nullif(upper(trim("gender")), lit("")).alias("gender"),
        (floor(col("age") / 10) * 10).try_cast("int").alias("age_band"),
    )
    outcomes = campaign.with_users(
        offer_outcomes(campaign.rewarded(), "channel"), audience
    )
    # Pre-aggregate to the finest grain so that the cube does not expand each exposure into eight rows.
    return (
        campaign_summary(outcomes, *dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("n_exposures").alias("n_exposures"),
            F.sum("completions").alias("completions"),
            (F.sum("completions") / F.sum("n_exposures")).alias("completion_rate"),
            F.sum("reward_paid").alias("reward_paid"),
        )
        .select(
            "level",
            *dimensions,
            "n_exposures",
            "completions",
            "completion_rate",
            "reward_paid",
        )
    )


def exposure_fatigue(
    campaign: Campaign, exposures: DataFrame, period: str = "30 days"
) -> DataFrame:
    """Report completion by the user's exposure count in the preceding period and whether the offer is a repeat.

    Prior exposures are counted from the raw log, usable or not. Simultaneous exposures are excluded.
    """
    shown = exposures.where(col("start_ts").isNotNull())
    shown = shown.select("exposure_id", "user_id", "offer_id", "start_ts")
    start = col("start_ts")
    # Sweep line: each exposure emits events to read the count (0), increment it (+1) and expire a period later (-1).
    deltas = stack(
        lit(3), start, lit(0), start, lit(1), start + interval(period), lit(-1)
    )
    order_by = ["ts", "changes_count", "exposure_id"]

    def count_recent_exposures(subset: KeySubset) -> DataFrame:
        events = subset.distinct_rows(shown).select(
            "exposure_id", "user_id", "offer_id", deltas.alias("ts", "step")
        )
        events = events.withColumn("changes_count", col("step") != 0)
        events = subset.running(
            events, order_by, recent_exposures=cumulative_sum("step")
        )
        events = subset.running(
            events, order_by, within=["offer_id"], repeats=cumulative_sum("step")
        )
        return events.where(~col("changes_count")).select(
            "exposure_id",
            "recent_exposures",
            (col("repeats") > 0).alias("seen_recently"),
        )

    return (
        offer_outcomes(campaign.rewarded())
        .join(
            apply_by_key_subset(campaign.busy, count_recent_exposures).hint("merge"),
            "exposure_id",
        )
        .groupBy("recent_exposures", "seen_recently")
        .agg(*response_aggregates())
        .drop("reward_paid")
    )


def completion_rule_comparison(
    campaign: Campaign, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Simulate completions and reward cost with the threshold set to different percentages of the difficulty.

    The ``cumulative`` rule requires the running total to reach the threshold; ``single`` requires one purchase to.
    """
    spend_col_by_rule = {"cumulative": "peak_spend", "single": "largest_amount"}

    def build_scenario(rule: str, percent: int) -> Column:
        threshold = col("difficulty").cast("decimal(19,0)") * percent
        completed = null_as_false(col(spend_col_by_rule[rule]) * 100 >= threshold)
        return struct(
            lit(rule).alias("rule"),
            lit(percent).alias("threshold_percent"),
            count("*").alias("n_exposures"),
            count_if(completed).alias("completions"),
            sum_or_zero(when(completed, col("reward"))).alias("reward_paid"),
        )

    scenarios = array(
        *(
            build_scenario(rule, percent)
            for rule in spend_col_by_rule
            for percent in percents
        )
    )
    return (
        campaign.rewarded()
        .measure("offer_type", "reward", "difficulty")
        .groupBy("offer_type")
        .agg(scenarios.alias("scenarios"))
        .select("offer_type", inline("scenarios"))
    )


def before_after_spend(campaign: Campaign, by: str = "offer_type") -> DataFrame:
    """Compare spend in each offer window with the preceding period of equal length, using a paired t statistic."""
    baseline_start = col("start_ts") - (col("end_ts") - col("start_ts"))
    change = (col("window_spend") - col("before_spend")).cast("double")
    n = count("*")
    mean_change = (F.sum("window_spend") - F.sum("before_spend")).cast("double") / n
    t_statistic = when(
        F.min(change) < F.max(change), mean_change / (stddev_samp(change) / sqrt(n))
    )
    return (
        campaign.measure(by, lookbacks={"before": baseline_start})
        .groupBy(by)
        .agg(
            n.alias("n_exposures"),
            (F.sum("before_spend").cast("double") / n).alias("mean_before"),
            (F.sum("window_spend").cast("double") / n).alias("mean_during"),
            mean_change.alias("mean_change"),
            t_statistic.alias("t_statistic"),
        )
    )
