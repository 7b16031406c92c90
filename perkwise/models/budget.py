"""Assign at most one offer to each member to maximize expected completions within a budget.

This is a multiple-choice knapsack problem. A member's efficient frontier is a sequence of upgrades with
increasing marginal cost (``price``), in expected reward per extra completion. Upgrades are selected
greedily by price across all members until the budget is exhausted. The optimality gap is less than
one completion.

The response model's log-odds are the sum of an offer term (``pull``) and a member term (``eagerness``). All
members therefore share one frontier: the lower convex hull of ``resistance = exp(-pull)`` against reward.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from perkwise.functions.clock import timestamp_ntz_lit, interval
from perkwise.functions.numbers import sum_or_zero
from perkwise.functions.terms import null_as_false, is_rewarded, offer_flags
from perkwise.models.features import FLAGGED_TYPES, HISTORY_DAYS, response_features
from perkwise.models.pipelines import (
    fit_logistic,
    has_fitted_estimator,
    margin_contribution,
)
from perkwise.models.response import BUYER_INPUTS, OFFER_INPUTS
from perkwise.operators.buyers import member_totals
from perkwise.operators.campaign import Campaign
from perkwise.operators.catalog import publishable_offers, usable_offers
from perkwise.scale.hot_keys import lookup_join
from perkwise.scale.lanes import repartition_by_key, required_partitions
from perkwise.scale.running import (
    last_before,
    max_before,
    next_value,
    running,
    cumulative_sum,
)
from perkwise.sources.storage import checkpoint

# Stop searching for the cutoff price once about this many undecided upgrades remain per member.
RANKED_PER_MEMBER = 16


def plan_campaign(
    campaign: Campaign,
    offers: DataFrame,
    members: DataFrame,
    budget: float,
    flawless_only: bool = False,
) -> DataFrame:
    """Fit a response model on closed windows and ``allocate`` the usable offers as of the latest purchase.

    With ``flawless_only``, offers with validation warnings are also excluded.
    """
    as_of_ts = timestamp_ntz_lit(campaign.purchases.agg(F.max("ts")).first()[0])
    train_df = checkpoint(response_features(campaign.where(col("end_ts") <= as_of_ts)))
    model = fit_logistic(train_df, OFFER_INPUTS | BUYER_INPUTS)
    offer_margin = member_margin = lit(0.0)
    if has_fitted_estimator(model):
        offer_margin = margin_contribution(model, OFFER_INPUTS)
        member_margin = model.stages[-1].intercept + margin_contribution(
            model, BUYER_INPUTS
        )

    recent = campaign.purchases.where(
        col("ts") > as_of_ts - interval(f"{HISTORY_DAYS} days")
    )
    audience = member_totals(members, recent).withColumnsRenamed(
        {"n_purchases": "prior_count", "spend": "prior_spend"}
    )
    catalog = publishable_offers(offers) if flawless_only else usable_offers(offers)
    catalog = catalog.where(is_rewarded()).withColumns(offer_flags(types=FLAGGED_TYPES))
    return allocate(
        checkpoint(audience.select("user_id", member_margin.alias("eagerness"))),
        catalog.select(
            col("id").alias("offer_id"), "reward", offer_margin.alias("pull")
        ),
        budget,
    )


def allocate(members: DataFrame, offers: DataFrame, budget: float) -> DataFrame:
    """Assign ``offers(offer_id, reward, pull)`` to ``members(user_id, eagerness)``.

    The completion probability is ``sigmoid(pull + eagerness)``. Returns one row per member, with a null
    ``offer_id`` if no offer is assigned. The total ``expected_cost`` does not exceed the budget.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    frontier = _build_efficient_frontier(offers)
    candidates = _bound_frontier_positions(members, frontier, budget).withColumn(
        "rung", explode(sequence("low", "high"))
    )
    is_guaranteed = col("rung") == col("low")
    option = _expected_outcome(col("offer"))
    fallback = _expected_outcome(when(~is_guaranteed, col("below")))
    upgrades = lookup_join(
        candidates, frontier, ["rung"], "left", scatter_by="user_id"
    ).select(
        "user_id",
        "rung",
        option.alias("option"),
        fallback.alias("fallback"),
        when(is_guaranteed, -1.0)
        .otherwise(col("base") + col("slope") * _odds("eagerness"))
        .alias("price"),
    )
    extra_cost = col("option.expected_cost") - col("fallback.expected_cost")
    # Size partitions by row count rather than bytes: upgrades repeat a few offers and compress very well.
    upgrades = checkpoint(upgrades)
    n_upgrades = upgrades.count()
    n_partitions = required_partitions(members.sparkSession, n_upgrades)
    ranked = running(
        upgrades,
        [],
        ["price", "rung", "user_id"],
        n_partitions,
        spent=cumulative_sum(extra_cost),
    )
    over_budget_fallback = min_by("fallback", when(col("spent") > budget, col("rung")))
    chosen = coalesce(over_budget_fallback, max_by("option", "rung")).alias("option")
    return (
        repartition_by_key(ranked, "user_id", n_upgrades)
        .groupBy("user_id")
        .agg(chosen)
        .select("user_id", "option.*")
    )


def _odds(margin: Column | str) -> Column:
    """Return ``exp(margin)``, clamping the margin so that downstream products do not overflow."""
    return exp(least(greatest(margin, lit(-200.0)), lit(200.0)))


def _expected_outcome(offer: Column) -> Column:
    """Return a member's expected response and cost for an offer. A null offer means nothing is sent."""
    probability = 1 / (1 + exp(-(offer["pull"] + col("eagerness"))))
    return struct(
        offer["offer_id"].alias("offer_id"),
        zeroifnull(offer["reward"]).alias("reward"),
        zeroifnull(probability).alias("expected_response"),
        zeroifnull(probability * offer["reward"]).alias("expected_cost"),
    )


def _build_efficient_frontier(offers: DataFrame) -> DataFrame:
    """Return the efficient offers with their position (``rung``, 1 is cheapest) and predecessor (``below``).

    The price of upgrading to a position is ``base + slope * exp(eagerness)``.
    """
    entry = struct(
        "offer_id", "reward", "pull", _odds(-col("pull")).alias("resistance")
    )
    best_per_reward = offers.groupBy("reward").agg(
        max_by(entry, struct("pull", "offer_id")).alias("offer")
    )
    offer = col("offer")
    prev_offer = col("below")
    next_offer = col("above")
    with_prior_best = running(
        best_per_reward, [], ["reward"], best=max_before(-offer["resistance"])
    )
    frontier = with_prior_best.where(
        ~null_as_false(-offer["resistance"] <= col("best"))
    )

    def slope(lower: Column, upper: Column) -> Column:
        return (upper["reward"] - lower["reward"]) / (
            lower["resistance"] - upper["resistance"]
        )

    is_non_convex = null_as_false(slope(prev_offer, offer) >= slope(offer, next_offer))
    window_columns = {
        "below": last_before("offer"),
        "above": next_value("offer"),
        "rung": cumulative_sum(lit(1)),
    }
    while True:
        frontier = running(
            frontier.select("reward", "offer"), [], ["reward"], **window_columns
        )
        if frontier.where(is_non_convex).isEmpty():
            break
        frontier = frontier.where(~is_non_convex)
    segment_slope = zeroifnull(slope(prev_offer, offer))
    base = offer["reward"] + segment_slope * offer["resistance"]
    return checkpoint(
        frontier.select(
            "rung", "offer", "below", base.alias("base"), segment_slope.alias("slope")
        )
    )


def _bound_frontier_positions(
    members: DataFrame, frontier: DataFrame, budget: float
) -> DataFrame:
    """Add ``low`` and ``high``, the inclusive bounds on each member's final frontier position.

    Bisection on the cutoff price narrows the bounds, which avoids cross joining members with the full frontier.
    """
    n_members, max_odds = members.agg(count("*"), F.max(_odds("eagerness"))).first()
    n_positions, max_price = frontier.agg(
        count("*"), F.max(col("base") + col("slope") * (max_odds or 0.0))
    ).first()
    members = members.withColumns(
        {"low": lit(0).cast("long"), "high": lit(n_positions).cast("long")}
    )
    n_undecided = n_members * n_positions
    low_price = 0.5
    high_price = 2 * (max_price or 1.0)
    while n_undecided > RANKED_PER_MEMBER * n_members and not math.isclose(
        low_price, high_price
    ):
        price = math.sqrt(low_price) * math.sqrt(high_price)
        allocation = checkpoint(_allocate_at_price(members, frontier, price))
        within_budget = allocation.agg(sum_or_zero("cost")).first()[0] <= budget
        low_price, high_price = (
            (price, high_price) if within_budget else (low_price, price)
        )
        members = allocation.withColumn(
            "low" if within_budget else "high", col("rung")
        ).drop("rung", "cost")
        n_undecided = members.agg(F.sum(col("high") - col("low"))).first()[0]
    return members


def _allocate_at_price(
    members: DataFrame, frontier: DataFrame, price: float
) -> DataFrame:
    """Add each member's position (``rung``) and expected ``cost`` if every upgrade below ``price`` is selected.

    A member reaches a position when their odds are below its threshold, so one sorted pass gives all positions.
    """
    odds_threshold = coalesce(try_divide(price - col("base"), "slope"), lit(math.inf))
    thresholds = frontier.where(col("base") < price).select(
        (-odds_threshold).alias("keenest_first"), lit(1).alias("step")
    )
    combined = members.withColumn("keenest_first", -_odds("eagerness")).unionByName(
        thresholds, allowMissingColumns=True
    )
    positions = running(
        combined, [], ["keenest_first", "user_id"], rung=cumulative_sum("step")
    ).where(col("step").isNull())
    cost = _expected_outcome(col("offer"))["expected_cost"].alias("cost")
    return lookup_join(
        positions, frontier, ["rung"], "left", scatter_by="user_id"
    ).select(*members.columns, "rung", cost)
