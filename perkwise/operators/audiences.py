"""Find offers with overlapping audiences using an exact top-k similarity join.

Counting shared users means pairing the offers of each user. That is cheap for a *narrow* user, who
saw a bounded number of offers, but not for a *wide* user who saw much of the catalog. The offers
of wide users are therefore never paired in full. Some likely pairs are counted first, and set the
similarity threshold (``bar``) that any other neighbour of an offer must reach. Only pairs whose upper
bound reaches it are then generated, by prefix filtering (Xiao, Wang, Lin and Shang,
"Top-k Set Similarity Joins", 2009).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    least,
    lit,
    posexplode,
    stack,
    struct,
    when,
    xxhash64,
)

from perkwise.scale.hot_keys import HotKeys, lookup_join, get_shuffle_partitions
from perkwise.scale.running import running, cumulative_sum
from perkwise.sources.storage import checkpoint

WIDE_USER_THRESHOLD = 128
WORD_BITS = 64

# Audience statistics are denormalized onto each offer to avoid joining them to every pair.
OFFER_COLUMNS = ("offer_id", "audience", "bits", "n_further")
OTHER_OFFER_COLUMNS = tuple(f"other_{name}" for name in OFFER_COLUMNS)


def offer_audience_overlap(
    exposures: DataFrame, k: int = 5, wide_above: int = WIDE_USER_THRESHOLD
) -> DataFrame:
    """Return each offer's ``k`` nearest offers by the Jaccard index of their audiences, breaking ties by id.

    ``wide_above`` only decides how a user's offers are counted, and does not change the result.
    """
    user_offers = checkpoint(
        exposures.select("user_id", "offer_id").dropna().distinct()
    )
    user_widths = (
        user_offers.groupBy("user_id")
        .agg(count("*").alias("width"))
        .where(col("width") > wide_above)
    )
    if wide_users := HotKeys.of(user_widths):
        overlaps = _WideUserNeighbourSearch(
            user_offers, user_widths, wide_users, k
        ).contenders()
    else:
        overlaps = _count_shared_narrow_users(
            user_offers,
            user_offers.groupBy("offer_id").agg(count("*").alias("audience")),
        )
    return _nearest(overlaps, k).select(
        "offer_id", "place", "other_offer_id", "shared_users", "jaccard"
    )


def _jaccard(shared_users: Column) -> Column:
    return shared_users / (col("audience") + col("other_audience") - shared_users)


def _top_n_per_group(
    df: DataFrame, n: int, partition_by: str, *order_by: Column | str
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(col("place") <= n)


def _nearest(overlaps: DataFrame, k: int) -> DataFrame:
    non_self_pairs = overlaps.where(col("offer_id") != col("other_offer_id"))
    scored = non_self_pairs.withColumn("jaccard", _jaccard(col("shared_users")))
    return _top_n_per_group(scored, k, "offer_id", desc("jaccard"), "other_offer_id")


def _with_other_prefix(offers: DataFrame) -> DataFrame:
    return offers.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in (*OFFER_COLUMNS, "remaining", "further_bits")
        }
    )


def _aggregate_by_pair(pairs: DataFrame, shared_users: Column) -> DataFrame:
    return pairs.groupBy(*OFFER_COLUMNS, *OTHER_OFFER_COLUMNS).agg(
        shared_users.alias("shared_users")
    )


def _repartition_for_fanout(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition to full parallelism before a step that multiplies rows, however small the input is."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), partition_by)


def _count_shared_narrow_users(user_offers: DataFrame, offers: DataFrame) -> DataFrame:
    """Count shared users once per pair of ``offers``, and emit each pair in both directions."""
    offer_cols = offers.columns
    other_cols = _with_other_prefix(offers).columns
    enriched = _repartition_for_fanout(
        lookup_join(user_offers, offers, ["offer_id"], "inner", scatter_by="user_id"),
        "user_id",
    )
    offers_by_user = enriched.groupBy("user_id").agg(
        collect_list(struct(*offer_cols)).alias("offers")
    )
    pairs = _with_other_prefix(
        offers_by_user.select("offers", inline("offers"))
    ).select(*other_cols, inline("offers"))
    counts = (
        pairs.where("offer_id < other_offer_id")
        .groupBy(*offer_cols, *other_cols)
        .agg(count("*").alias("shared_users"))
    )
    return counts.select(
        stack(lit(2), *offer_cols, *other_cols, *other_cols, *offer_cols).alias(
            *offer_cols, *other_cols
        ),
        "shared_users",
    )


class _WideUserNeighbourSearch:
    """Nearest-neighbour search for inputs that contain wide users.

    Offers seen by the same wide users form an equivalence *class*. To an offer that shares no narrow user
    with them, the members of a class differ only in audience size: the smaller, the more similar. So only
    the ``k + 1`` smallest, its *leaders*, can become an offer's neighbours through wide users alone.

    Wide users are numbered by descending offer count. Each offer stores the first 64 in the ``bits`` bitmask,
    so a pair counts those without a join. The rest are overflow (``further``) users, which are looked up
    only when both offers of a pair have some.
    """

    def __init__(
        self,
        user_offers: DataFrame,
        user_widths: DataFrame,
        wide_users: HotKeys,
        k: int,
    ):
        self._wide, self._k = wide_users, k
        widest_ids = [
            row.user_id
            for row in user_widths.orderBy(desc("width"), "user_id").take(WORD_BITS + 1)
        ]
        self._widest = lit(widest_ids[:WORD_BITS])
        self._further = (
            checkpoint(self._further_accounts(user_offers, user_widths))
            if len(widest_ids) > WORD_BITS
            else None
        )
        self._narrow = wide_users.select(user_offers, hot=False)
        self._offers = checkpoint(self._described_offers(user_offers))
        self._classed = self._offers.where("bits != 0 OR n_further > 0")
        leaders = _top_n_per_group(
            self._classed, k + 1, "class", "audience", "offer_id"
        )
        self._leaders = checkpoint(
            _with_other_prefix(self._by_account(leaders)).drop("place", "number")
        )

    def contenders(self) -> DataFrame:
        """Return at most ``3 * k`` candidate pairs per offer with their ``shared_users``, including its ``k`` nearest.

        The count for a pair found through wide users omits its narrow users. If it has any, it is either among
        the nearest of the narrow pairs, and counted in full there, or ``k`` of those are nearer.
        """
        narrow_pairs = _count_shared_narrow_users(
            self._narrow, self._offers.select(*OFFER_COLUMNS)
        )
        seed_pairs = checkpoint(
            self._nearest(narrow_pairs, col("shared_users")).union(
                self._nearest(self._likely_pairs())
            )
        )
        kth_nearest = _repartition_for_fanout(
            seed_pairs.where(col("place") == self._k), "offer_id"
        )
        extra_pairs = self._nearest(
            self._challengers(
                kth_nearest.groupBy(*OFFER_COLUMNS).agg(F.max("jaccard").alias("bar"))
            )
        )
        return _aggregate_by_pair(
            seed_pairs.union(extra_pairs).repartition("offer_id"), F.max("shared_users")
        )

    def _further_accounts(
        self, user_offers: DataFrame, user_widths: DataFrame
    ) -> DataFrame:
        """List the offers of overflow users as ``_by_account`` does, but without counting the first 64 users."""
        ranked = running(
            user_widths.withColumn("width", -col("width")),
            [],
            ["width", "user_id"],
            n=cumulative_sum(lit(1)),
        )
        user_indices = ranked.select("user_id", (col("n") - 1).alias("number")).where(
            col("number") >= WORD_BITS
        )
        indexed = self._wide.salted_join(
            user_offers, user_indices, ["user_id"], "inner", "offer_id"
        )
        return running(
            indexed, ["offer_id"], ["number"], remaining=cumulative_sum(lit(1))
        )

    def _described_offers(self, user_offers: DataFrame) -> DataFrame:
        """Compute ``OFFER_COLUMNS`` and the ``class`` key, in which a 128-bit digest represents the overflow users."""
        position = array_position(self._widest, col("user_id")).cast("int")
        wide_user_offers = self._wide.select(user_offers, hot=True).withColumn(
            "position", position
        )
        bitmask = expr("bit_or(if(position > 0, shiftleft(1L, position - 1), 0))")
        is_overflow = col("position") == 0
        digest = (
            bit_xor(when(is_overflow, xxhash64(lit(seed), "user_id")))
            for seed in (1, 2)
        )
        return (
            wide_user_offers.unionByName(self._narrow, allowMissingColumns=True)
            .groupBy("offer_id")
            .agg(
                count("*").alias("audience"),
                bitmask.alias("bits"),
                count_if(is_overflow).alias("n_further"),
                struct(bitmask, *digest).alias("class"),
            )
        )

    def _by_account(self, offers: DataFrame) -> DataFrame:
        """Return a row per offer and wide user. ``remaining`` counts the offer's wide users up to that ``number``."""
        exploded = offers.select(
            "*", posexplode(self._widest).alias("number", "user_id")
        )
        remaining = expr(f"bit_count(shiftleft(bits, {WORD_BITS - 1} - number))")
        bitmask_rows = exploded.where("getbit(bits, number) = 1").withColumn(
            "remaining", remaining
        )
        if self._further is None:
            return bitmask_rows
        overflow_rows = lookup_join(
            self._further, offers, ["offer_id"], "inner", scatter_by="user_id"
        )
        return bitmask_rows.unionByName(
            overflow_rows.withColumn("remaining", col("remaining") + bit_count("bits"))
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each offer with its class leaders and with the smallest-audience offers of each of its wide users.

        That gives an offer ``k`` neighbours, and so a threshold, unless its wide users saw too few offers.
        """
        distinct_leaders = self._leaders.where("other_remaining = 1")
        class_pairs = lookup_join(
            self._classed, distinct_leaders, ["class"], "inner", scatter_by="offer_id"
        )
        smallest_offers = _top_n_per_group(
            self._leaders, self._k + 1, "user_id", "other_audience", "other_offer_id"
        ).drop("class")
        user_offers = self._by_account(
            _repartition_for_fanout(self._classed, "offer_id")
        )
        shared_user_pairs = self._wide.salted_join(
            user_offers, smallest_offers, ["user_id"], "inner", "offer_id"
        )
        return (
            class_pairs.select(*OFFER_COLUMNS, *OTHER_OFFER_COLUMNS)
            .union(shared_user_pairs.select(*OFFER_COLUMNS, *OTHER_OFFER_COLUMNS))
            .distinct()
        )

    def _challengers(self, thresholds: DataFrame) -> DataFrame:
        """Return the distinct offer-leader pairs that could reach the offer's similarity threshold.

        Two offers share no more wide users than the smaller ``remaining`` at their narrowest common user. That
        bound is tested against each user's distinct sizes first, before any leader is joined. The bitmasks then
        prune pairs during the join: those below the threshold, and those that a narrower user generates.
        """
        join_keys = ["user_id", "other_audience", "other_remaining"]
        prefixes = self._by_account(thresholds).where("remaining / audience >= bar")
        with_sizes = self._wide.salted_join(
            prefixes,
            self._leaders.select(join_keys).distinct(),
            ["user_id"],
            "inner",
            "offer_id",
        )
        size_filtered = with_sizes.where(
            _jaccard(least("remaining", "other_remaining")) >= col("bar")
        )
        is_narrowest = expr(
            f"number >= {WORD_BITS} OR shiftrightunsigned(bits & other_bits, int(number)) = 1"
        )
        can_reach_threshold = _jaccard(
            _shared_bit_count() + _max_shared_further()
        ) >= col("bar")
        candidates = lookup_join(
            size_filtered,
            self._leaders.drop("class"),
            join_keys,
            "inner",
            scatter_by="offer_id",
        )
        pairs = candidates.where(is_narrowest & can_reach_threshold).select(
            *OFFER_COLUMNS, *OTHER_OFFER_COLUMNS
        )
        return pairs if self._further is None else pairs.distinct()

    def _nearest(self, pairs: DataFrame, n_narrow_users: Column | int = 0) -> DataFrame:
        """Return each offer's ``k`` nearest among distinct pairs, counting ``n_narrow_users`` plus all shared wide users."""
        overlaps = pairs.select(
            *OFFER_COLUMNS,
            *OTHER_OFFER_COLUMNS,
            (_shared_bit_count().cast("long") + n_narrow_users).alias("shared_users"),
        )
        return _nearest(
            overlaps if self._further is None else self._with_further_counts(overlaps),
            self._k,
        )

    def _with_further_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the overflow users that each pair shares to its ``shared_users``, comparing 64 at a time."""
        by_word = self._further.groupBy(
            "offer_id", expr(f"number div {WORD_BITS}").alias("word")
        )
        bitmasks = by_word.agg(
            expr(f"bit_or(shiftleft(1L, int(number % {WORD_BITS})))").alias(
                "further_bits"
            )
        )
        pairs = checkpoint(pairs)
        needs_lookup = _max_shared_further() > 0
        with_offer_mask = lookup_join(
            pairs.where(needs_lookup),
            bitmasks,
            ["offer_id"],
            "inner",
            scatter_by="other_offer_id",
        )
        with_both_masks = lookup_join(
            with_offer_mask,
            _with_other_prefix(bitmasks),
            ["other_offer_id", "word"],
            "inner",
            scatter_by="offer_id",
        )
        overflow_counts = with_both_masks.select(
            *OFFER_COLUMNS,
            *OTHER_OFFER_COLUMNS,
            expr("bit_count(further_bits & other_further_bits)"),
        )
        return pairs.where(~needs_lookup).union(
            _aggregate_by_pair(
                pairs.where(needs_lookup).union(overflow_counts), F.sum("shared_users")
            )
        )


def _shared_bit_count() -> Column:
    return expr("bit_count(bits & other_bits)")


def _max_shared_further() -> Column:
    return least("n_further", "other_n_further")
