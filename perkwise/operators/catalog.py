"""Validate, filter and summarize an offer catalog. All string comparisons are exact."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    greatest,
    grouping_id,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    try_subtract,
    when,
)

from perkwise.functions.numbers import finite_or_null
from perkwise.functions.terms import (
    CHANNELS,
    NUMERIC_TERMS,
    OFFER_TYPES,
    TERMS,
    has_valid_channels,
    has_valid_terms,
    offer_flags,
    has_channel,
)
from perkwise.scale.hot_keys import lookup_join

ID_PATTERN = r"\A[0-9a-f]{32}\z"
ERROR_RULES = ("R1", "R2", "R3")


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Return one row of terms per non-null id, flagged as ``conflicting`` if its duplicates differ."""
    terms = struct(*TERMS)
    return (
        offers.where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(terms).alias("least"), F.max(terms).alias("greatest"))
        .select("id", "least.*", (col("least") != col("greatest")).alias("conflicting"))
    )


def usable_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that can be applied to activity: those with a single, valid set of terms per id."""
    return filter_usable_offers(deduplicate_offers(offers))


def filter_usable_offers(deduplicated: DataFrame) -> DataFrame:
    """Filter the output of ``deduplicate_offers`` to offers with valid, non-conflicting terms."""
    return deduplicated.where(~col("conflicting") & has_valid_terms()).drop(
        "conflicting"
    )


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule to its row-level violation condition."""
    offer_type = col("offer_type")
    reward = col("reward")
    difficulty = col("difficulty")
    has_unknown_channel = exists("channels", lambda channel: ~channel.isin(*CHANNELS))
    return {
        "R1": greatest(*(col(name).isNull() for name in ("id", *TERMS))),
        "R2": ~has_valid_terms(),
        "R3": ~has_valid_channels(),
        "R4": ~offer_type.isin(*OFFER_TYPES)
        | has_unknown_channel
        | ~col("id").rlike(ID_PATTERN),
        "R5": (offer_type == "bogo") & (reward != difficulty),
        "R6": (offer_type == "discount") & ((reward <= 0) | (reward >= difficulty)),
        "R7": (offer_type == "informational") & ((reward != 0) | (difficulty != 0)),
    }


def publishable_offers(offers: DataFrame) -> DataFrame:
    """Return the usable offers that also have no validation warnings and can be published."""
    return usable_offers(offers).where(
        ~greatest(*_rule_violation_conditions().values())
    )


def validate_offers(offers: DataFrame) -> DataFrame:
    """Return one ``(id, rule, severity)`` row per catalog row and violated rule.

    Errors: R1 a null field or duplicate id; R2 a term out of range; R3 a channel list that is empty
    or contains nulls or duplicates. Warnings: R4 an unknown type, channel or id format; R5, R6 and
    R7 terms inconsistent with the bogo, discount and informational types, respectively.
    """
    rules = _rule_violation_conditions()
    flagged = offers.select(
        "id",
        spark_partition_id().alias("source"),
        *(violated.alias(rule) for rule, violated in rules.items()),
    )
    duplicate_ids = (
        offers.groupBy("id").agg((count("*") > 1).alias("repeated")).where("repeated")
    )
    return (
        lookup_join(flagged, duplicate_ids, ["id"], "left", scatter_by="source")
        .withColumn("R1", col("R1") | col("repeated"))
        .select(
            "id",
            explode(array(*(when(col(rule), rule) for rule in rules))).alias("rule"),
        )
        .where(col("rule").isNotNull())
        .withColumn(
            "severity",
            when(col("rule").isin(*ERROR_RULES), "error").otherwise("warning"),
        )
    )


def filter_offers(
    offers: DataFrame,
    types: Sequence[str] | None = None,
    any_channel: Sequence[str] | None = None,
    all_channels: Sequence[str] | None = None,
    max_difficulty: int | None = None,
) -> DataFrame:
    """Return the offers that match all given filters. A null field never matches a filter."""
    if types is not None:
        offers = offers.where(col("offer_type").isin(list(types)))
    if any_channel is not None:
        offers = offers.where(
            arrays_overlap("channels", lit(list(any_channel)).cast("array<string>"))
        )
    for channel in all_channels or ():
        offers = offers.where(has_channel(channel))
    if max_difficulty is not None:
        offers = offers.where(col("difficulty") <= max_difficulty)
    return offers


def offer_terms(offers: DataFrame) -> DataFrame:
    """Add derived metrics for comparing offers. Undefined metrics are null."""
    duration = finite_or_null("duration")
    return offers.withColumns(
        {
            "reward_ratio": try_divide("reward", "difficulty"),
            "net_spend": try_subtract("difficulty", "reward"),
            "spend_per_day": when(duration > 0, try_divide("difficulty", duration)),
            "n_channels": array_size("channels"),
        }
    )


def offer_channels(offers: DataFrame) -> DataFrame:
    """Return the distinct ``(id, channel)`` pairs. An offer without channels gets a null channel."""
    offers_with_id = offers.where(col("id").isNotNull())
    return offers_with_id.select(
        "id", explode_outer("channels").alias("channel")
    ).distinct()


def encode_offers(
    offers: DataFrame,
    channels: Sequence[str] = CHANNELS,
    types: Sequence[str] = OFFER_TYPES,
) -> DataFrame:
    """Add 0/1 model features ``channel_<name>`` and ``type_<name>`` over fixed vocabularies."""
    return offers.withColumns(offer_flags(channels, types))


def _grouping_ids(n_columns: int, totals: str | None) -> Sequence[int]:
    """Return the grouping ids as bitmasks, where a set bit marks a rolled-up column."""
    levels = {
        None: [0],
        "rollup": [2**n - 1 for n in range(n_columns + 1)],
        "cube": range(2**n_columns),
    }
    if totals not in levels:
        raise ValueError(f"totals must be None, 'rollup' or 'cube', not {totals!r}")
    return levels[totals]


def offer_summary(
    offers: DataFrame, by: Sequence[str], totals: str | None = None
) -> DataFrame:
    """Compute the distinct offer count and min, mean and max terms per group of deduplicated catalog rows.

    If ``by`` includes ``channel``, a row belongs to each channel it lists (or to the null channel),
    but counts only once in totals across channels. ``totals`` is ``"rollup"`` or ``"cube"``.
    ``level`` is a bitmask of the rolled-up columns, with the last column as the lowest bit.
    """
    masks = {name: 1 << i for i, name in enumerate(reversed(by))}
    grouping_sets = [
        [name for name in by if not level & masks[name]]
        for level in _grouping_ids(len(by), totals)
    ]
    df = offers.distinct().withColumn("duration", finite_or_null("duration"))
    if "channel" not in by:
        return _summarize(df, by, grouping_sets)

    exploded = df.withColumn(
        "channel", explode_outer(array_distinct(array_compact("channels")))
    )
    summary = _summarize(
        exploded, by, [group for group in grouping_sets if "channel" in group]
    )
    if cross_channel_sets := [
        group for group in grouping_sets if "channel" not in group
    ]:
        unexploded = df.withColumn("channel", lit(None).cast("string"))
        summary = summary.unionByName(_summarize(unexploded, by, cross_channel_sets))
    return summary


def _summarize(
    df: DataFrame, by: Sequence[str], grouping_sets: list[list[str]]
) -> DataFrame:
    agg_exprs = [
        agg_func(term).alias(f"{name}_{term}")
        for term in NUMERIC_TERMS
        for name, agg_func in (("min", F.min), ("mean", avg), ("max", F.max))
    ]
    summary = df.groupingSets(grouping_sets, *by).agg(
        count_distinct("id").alias("n_offers"),
        *agg_exprs,
        grouping_id().cast("int").alias("level"),
    )
    return summary.select("level", *summary.columns[:-1])


def _channel_presence(
    offers: DataFrame, keys: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Return one row per key with a flag per channel, true if any row with a non-null id lists that channel."""
    has_id = col("id").isNotNull()
    return offers.groupBy(*keys).agg(
        *(bool_or(has_id & has_channel(name)).alias(name) for name in channels)
    )


def channel_mix(offers: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Cross-tabulate distinct offers, with types as rows and channels as columns."""
    channel_flags = _channel_presence(offers, ["offer_type", "id"], channels)
    return channel_flags.groupBy("offer_type").agg(
        *(count_if(name).alias(name) for name in channels)
    )


def channel_overlap(offers: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """For each channel pair, count the offers on both, either or only one, and compute the Jaccard index."""
    pairs = [
        struct(
            lit(a).alias("channel_a"),
            lit(b).alias("channel_b"),
            count_if(col(a) & col(b)).alias("n_both"),
            count_if(col(a) | col(b)).alias("n_either"),
            count_if(col(a) & ~col(b)).alias("n_only_a"),
            count_if(~col(a) & col(b)).alias("n_only_b"),
        )
        for a, b in combinations(sorted(channels), 2)
    ]
    return (
        _channel_presence(offers, ["id"], channels)
        .agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
        .withColumn("jaccard", try_divide("n_both", "n_either"))
    )


def top_offers(
    offers: DataFrame, metric: str, k: int, by: str | None = None
) -> DataFrame:
    """Return the top ``k`` offers, overall or per group, with their rank in ``place``. Ties go to the lower id.

    Spark keeps only each task's top ``k`` rows per group before the shuffle.
    """
    order_by = [col(metric).desc_nulls_last(), col("id")]
    if by is None:
        offers = offers.orderBy(*order_by).limit(k)
    window = Window.partitionBy(*([by] if by else [])).orderBy(*order_by)
    return offers.withColumn("place", row_number().over(window)).where(
        col("place") <= k
    )
