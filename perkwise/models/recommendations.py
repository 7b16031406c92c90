"""Recommend offers based on what similar users completed.

Users are grouped into communities by label propagation over the offers they completed. Within a
community, an offer's score is the number of members who completed it plus a global popularity prior.
Every step is linear in the number of (user, offer) pairs: there are no user-offer cross joins or
pairwise offer comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    max_by,
    row_number,
    sequence,
    struct,
)

from perkwise.scale.hot_keys import find_hot_keys, lookup_join
from perkwise.scale.running import running, cumulative_sum
from perkwise.sources.storage import checkpoint

# Communities are seeded from offers with about this many users. Also the popularity prior's weight, in members.
TYPICAL_COMMUNITY_SIZE = 30
RANKS_PER_BLOCK = 1_024


class _Completions:
    """The distinct (user, offer) pairs, with salted joins to per-user and per-offer tables."""

    def __init__(self, completed: DataFrame):
        self.pairs = checkpoint(completed.select("user_id", "offer_id").distinct())
        self._hot = {key: find_hot_keys(key, self.pairs) for key in self.pairs.columns}

    def join(self, values: DataFrame, key: str) -> DataFrame:
        (salt_key,) = set(self._hot) - {key}
        return self._hot[key].salted_join(
            self.pairs, values, [key], "inner", scatter_by=salt_key
        )


def recommend_offers(
    completed: DataFrame, k: int = 5, n_iterations: int = 2
) -> DataFrame:
    """Return each user's top ``k`` offers among those completed only by other users, ranked by ``place``."""
    completions = _Completions(completed)
    popularity = completions.pairs.groupBy("offer_id").agg(count("*").alias("n_users"))
    popularity = _add_rank(popularity, [], score=col("n_users"))
    n_users = completions.pairs.select("user_id").distinct().count()
    users = _assign_communities(completions, popularity, n_users, n_iterations)

    # A user's top k new offers are within the community's top (n_offers + k). Each of those was either
    # completed in the community or is in the global top (n_offers + k) by popularity.
    users = users.withColumn("depth", col("n_offers") + k)
    depths = users.groupBy("community").agg(F.max("depth").alias("depth"))
    popular = lookup_join(
        _explode_ranks(depths), popularity, ["rank"], "inner", scatter_by="community"
    )
    candidates = checkpoint(
        completions.join(users, "user_id")
        .select("community", "offer_id", lit(1).alias("n_members"))
        .union(popular.select("community", "offer_id", lit(0)))
        .groupBy("community", "offer_id")
        .agg(F.sum("n_members").alias("n_members"))
    )
    candidates = lookup_join(
        candidates,
        popularity.drop("rank"),
        ["offer_id"],
        "inner",
        scatter_by="community",
    )
    score = col("n_members") + col("n_users") * TYPICAL_COMMUNITY_SIZE / max(n_users, 1)
    rankings = _add_rank(candidates, ["community"], score)

    return (
        lookup_join(
            _explode_ranks(users),
            rankings,
            ["community", "rank"],
            "inner",
            scatter_by="user_id",
        )
        .join(completions.pairs, ["user_id", "offer_id"], "anti")
        .withColumn(
            "place", row_number().over(Window.partitionBy("user_id").orderBy("rank"))
        )
        .where(col("place") <= k)
        .select("user_id", "place", "offer_id")
    )


def _assign_communities(
    completions: _Completions, popularity: DataFrame, n_users: int, n_iterations: int
) -> DataFrame:
    """Return each user's ``community``, identified by its seed offer, and number of completed offers."""

    def select_top_community(votes: DataFrame) -> DataFrame:
        top_community = max_by("community", struct("weight", "community")).alias(
            "community"
        )
        return checkpoint(
            votes.groupBy("user_id").agg(
                top_community, F.sum("n_offers").alias("n_offers")
            )
        )

    size_similarity = -F.abs(log(col("n_users") / TYPICAL_COMMUNITY_SIZE))
    seeds = popularity.select(
        "offer_id", col("offer_id").alias("community"), size_similarity.alias("weight")
    )
    users = select_top_community(
        completions.join(seeds, "offer_id").withColumn("n_offers", lit(1))
    )

    # Each offer votes for its users' most common community, weighted by that community's user count and
    # share. Popular offers say little about preference, so scale by the probability that a random community
    # would lack the offer. Integer weights keep the sums independent of row order.
    max_count, total = F.max("count"), F.sum("count")
    rarity = (1 - total / max(n_users, 1)) ** TYPICAL_COMMUNITY_SIZE
    weight = floor(1e6 * rarity * max_count * (max_count - 1) / total**1.5)
    for _ in range(n_iterations):
        offer_labels = (
            completions.join(users, "user_id")
            .groupBy("offer_id", "community")
            .count()
            .groupBy("offer_id")
            .agg(
                max_by("community", struct("count", "community")).alias("community"),
                weight.alias("weight"),
            )
        )
        votes = completions.join(offer_labels, "offer_id").groupBy(
            "user_id", "community"
        )
        users = select_top_community(
            votes.agg(F.sum("weight").alias("weight"), count("*").alias("n_offers"))
        )
    return users


def _add_rank(offers: DataFrame, within: list[str], score: Column) -> DataFrame:
    """Add a 1-based ``rank`` by descending score, breaking ties by offer ID."""
    with_sort_key = offers.withColumn("best_first", -score)
    return running(
        with_sort_key, within, ["best_first", "offer_id"], rank=cumulative_sum(lit(1))
    ).drop("best_first")


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one per ``rank`` from 1 to ``depth``, repartitioning in blocks to avoid skew."""
    block_starts = sequence(lit(1), "depth", lit(RANKS_PER_BLOCK))
    blocks = df.withColumn("rank", explode(block_starts))
    block_end = least(col("rank") + RANKS_PER_BLOCK - 1, "depth")
    return blocks.repartition(*blocks.columns).withColumn(
        "rank", explode(sequence("rank", block_end))
    )
