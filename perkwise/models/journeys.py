"""Attribute purchases to channels with a first-order Markov model of user journeys.

A journey is a sequence of a user's consecutive exposures. It ends in ``bought`` if a purchase follows and
in ``lost`` otherwise. The logs are aggregated to one transition count per channel pair, and the chain is
solved as a distributed matrix, so it scales to any number of channels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from perkwise.functions.numbers import sum_or_zero
from perkwise.operators.buyers import filter_positive_purchases
from perkwise.scale.block_matrix import BLOCK_SIZE, inverse
from perkwise.scale.hot_keys import find_hot_keys, lookup_join
from perkwise.scale.lanes import KeySubset, apply_by_key_subset
from perkwise.scale.running import next_value, running, cumulative_sum
from perkwise.sources.storage import checkpoint


def channel_transitions(exposures: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count exposures by ``channel`` and next event: an exposure (``next_channel``), ``bought``, or none."""
    touchpoints = exposures.select(
        "user_id", col("start_ts").alias("ts"), "exposure_id", "channel"
    ).dropna()
    events = touchpoints.unionByName(
        filter_positive_purchases(purchases).select("user_id", "ts"),
        allowMissingColumns=True,
    )
    events = events.withColumn("bought", col("channel").isNull())

    def build_transitions(subset: KeySubset) -> DataFrame:
        next_event = next_value(struct(col("channel").alias("next_channel"), "bought"))
        with_next = subset.running(
            subset.distinct_rows(events),
            ["ts", "bought", "exposure_id"],
            following=next_event,
        )
        return with_next.where(~col("bought")).select("channel", "following.*")

    return (
        apply_by_key_subset(find_hot_keys("user_id", events), build_transitions)
        .groupBy("channel", "next_channel", "bought")
        .count()
    )


def channel_removal_effects(
    exposures: DataFrame, purchases: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each channel's removal effect (the fraction of conversions lost without it) and attribution share.

    Both are null if no journey converts.
    """
    transitions = checkpoint(channel_transitions(exposures, purchases))
    n_bought = sum_or_zero(when(col("bought"), col("count"))).alias("n_bought")
    channels = transitions.groupBy("channel").agg(
        F.sum("count").alias("n_exposures"), n_bought
    )
    # Index the rarest channels first to reduce fill-in during elimination. State 0 is the purchase.
    states = checkpoint(
        running(channels, [], ["n_exposures", "channel"], i=cumulative_sum(lit(1)))
    )
    n_channels, conversions = states.agg(count("*"), sum_or_zero("n_bought")).first()

    targets = states.select(col("channel").alias("next_channel"), col("i").alias("j"))
    edges = lookup_join(
        transitions.where(col("bought").isNotNull()),
        states,
        ["channel"],
        "inner",
        "next_channel",
    )
    edges = lookup_join(edges, targets, ["next_channel"], "left", "channel")
    negated_probs = edges.select(
        "i",
        zeroifnull("j").alias("j"),
        (-col("count") / col("n_exposures")).alias("value"),
    )
    identity = exposures.sparkSession.range(n_channels + 1).select("id", "id", lit(1.0))
    expected_visits = inverse(
        negated_probs.union(identity), n_channels + 1, block_size
    ).where("j = i OR j = 0")

    # Removing a channel loses the journeys that reach it and would have converted from there. The number
    # that reach it is its exposure count divided by the expected visits to it once reached.
    conversion_prob, self_visits = (
        sum_or_zero(when(expr(condition), col("value")))
        for condition in ("j = 0", "j = i")
    )
    loss_per_exposure = expected_visits.groupBy("i").agg(
        (conversion_prob / self_visits).alias("lost")
    )
    effect = try_divide(col("n_exposures") * col("lost"), lit(conversions)).alias(
        "removal_effect"
    )
    effects = checkpoint(
        states.join(loss_per_exposure, "i").select("channel", "n_exposures", effect)
    )
    total = effects.agg(sum_or_zero("removal_effect")).first()[0]
    return effects.withColumn("credit_share", try_divide("removal_effect", lit(total)))
