"""Mix sources to target weights by pivotal dependent rounding, with built-in functions only.

A source's target gives each of its documents a fractional number of copies. Two fractions at a time
trade words at random until one of them is whole. A trade keeps both expectations and their sum, so
the draw is fair to every document and still lands on the target. The one fraction left over in a
group moves up a reduction tree, whose nodes are small however large a source is.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from perkwise.llm.columns import as_id, let, word_count
from perkwise.scale.hot_keys import join_group_aggregates
from perkwise.scale.running import running, total_sum, cumulative_sum
from perkwise.sources.storage import checkpoint

FAN_IN = 64

Weights = Sequence[float] | Mapping[str | None, float]


def _sampling_key() -> Column:
    """What identifies a document in the draw."""
    return struct(
        as_id("doc_id"),
        col("source").cast("string").alias("source"),
        word_count().alias("size"),
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, and ``copies``.

    The sources share ``budget`` times all words as ``source_targets`` describes. The words taken from a
    source miss its target by at most half of one document, as the last fraction goes to the nearest
    whole. The result depends on the rows and the seed, not on their layout.

    Null is a source and an id like any other. Null and blank texts have size 0 and get the whole part
    of their source's rate. Rows that agree in id, source and size are drawn together, as one document
    of their joint size, and each gets a result row. An empty table gives an empty plan.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "the budget must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    units = checkpoint(
        documents.select(_sampling_key().alias("unit"))
        .groupBy("unit")
        .count()
        .select("unit.*", "count")
    )
    words = col("size") * col("count")
    sources = checkpoint(
        units.groupBy("source").agg(
            F.sum(words).alias("source_size"), count("*").alias("n_units")
        )
    )
    targets = source_targets(sources, weights, budget, max_copies)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    lot = xxhash64(lit(seed), "doc_id", "size")
    fractions = join_group_aggregates(
        units, targets, ["source"], scatter_by="doc_id"
    ).select(
        pmod(lot, ceil(col("n_units") / fan_in)).alias("node"),
        struct(
            xxhash64(lot).alias("lot"),
            struct(
                *units.columns,
                "source_size",
                "target",
                floor(rate).alias("whole_copies")
            ).alias("unit"),
            words.cast("double").alias("words"),
            (words * (rate - floor(rate))).alias("mass"),
        ).alias("fraction"),
    )
    largest = sources.agg(F.max("n_units")).first()[0] or 0
    rounded = _tree_pivotal_round(
        fractions, n_leaves=-(-largest // fan_in), fan_in=fan_in
    )
    copies = col("unit.whole_copies") + (col("mass") > col("words") / 2).cast("long")
    repeated = rounded.select(
        "unit.*", copies.alias("copies"), explode(sequence(lit(1), "unit.count"))
    )
    return repeated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Each row, unchanged, as many times as ``plan_mix`` takes it: perhaps not at all."""
    plan = plan_mix(documents, weights, budget, max_copies, seed).where(
        col("copies") > 0
    )
    taken = plan.groupBy(struct("doc_id", "source", "size").alias("unit")).agg(
        F.max("copies").alias("copies")
    )
    rows = documents.select(
        _sampling_key().alias("unit"), struct("*").alias("row")
    ).join(taken, "unit")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``: a share by weight of ``budget`` times all sizes.

    No target exceeds ``max_copies`` times its source; the excess is shared among the others by weight.
    ``weights`` names the sources (others weigh 0), or is a pattern that repeats over the sources in
    code-point order, null last. There may be any number of sources.
    """
    weight = col("weight")
    cap = (col("source_size") * max_copies).cast("double")
    weighted = _with_source_weights(sources, weights)
    # Sources fill up in order of cap per weight. Supposing that just the earlier ones are full gives
    # each a level for the others, and the true level is the highest of these.
    filling = running(
        weighted.withColumn("full_at", try_divide(cap, weight)),
        [],
        ["full_at", "source"],
        all_sizes=total_sum("source_size"),
        all_weight=total_sum(weight),
        weight_so_far=cumulative_sum(weight),
        caps_so_far=cumulative_sum(when(weight > 0, cap)),
    )
    words_left = col("all_sizes") * budget - (col("caps_so_far") - cap)
    weight_left = col("all_weight") - col("weight_so_far") + weight
    level = (
        filling.where(weight > 0)
        .agg(F.max(try_divide(words_left, weight_left)))
        .first()[0]
        or 0.0
    )
    return weighted.select(*sources.columns, least(cap, weight * level).alias("target"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        named = (
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*named, lit(0.0)))
    ordered = sources.withColumn("unnamed", col("source").isNull())
    numbered = running(
        ordered, [], ["unnamed", "source"], number=cumulative_sum(lit(1))
    )
    return numbered.select(
        *sources.columns, lit(values)[(col("number") - 1) % len(values)].alias("weight")
    )


def _tree_pivotal_round(fractions: DataFrame, n_leaves: int, fan_in: int) -> DataFrame:
    """Trade until at most one ``mass`` per source is neither 0 nor its document's ``words``."""
    levels, n_nodes = [], n_leaves
    while True:
        members = sort_array(collect_list("fraction")).alias("members")
        nodes = fractions.groupBy("fraction.unit.source", "node").agg(members)
        traded = posexplode(_pivotal_round_group(col("members"), len(levels))).alias(
            "place", "fraction"
        )
        level = checkpoint(nodes.select("node", traded))
        if n_nodes <= 1:
            return reduce(DataFrame.union, [*levels, level]).select("fraction.*")
        levels.append(level.where("place > 0"))
        fractions = level.where("place = 0").select(
            floor(col("node") / fan_in).alias("node"), "fraction"
        )
        n_nodes = -(-n_nodes // fan_in)


def _pivotal_round_group(members: Column, depth: int) -> Column:
    """Let each member trade with the fraction left over so far. That leftover is first in the result."""

    def step(state: Column, challenger: Column) -> Column:
        def advance(pair: Column) -> Column:
            return struct(
                pair[0].alias("open"),
                array_append(state["settled"], pair[1]).alias("settled"),
            )

        return let(_pivotal_round_pair(state["open"], challenger, depth), advance)

    start = struct(members[0].alias("open"), F.slice(members, 1, 0).alias("settled"))
    others = F.slice(members, 2, size(members))
    return aggregate(
        others,
        start,
        step,
        lambda state: concat(array(state["open"]), state["settled"]),
    )


def _pivotal_round_pair(a: Column, b: Column, depth: int) -> Column:
    """Move mass one way or the other until a side is full or empty: ``[the other side, that side]``."""

    def room(taker: Column, giver: Column) -> Column:
        return least(taker["words"] - taker["mass"], giver["mass"])

    def move(taker: Column, giver: Column) -> Column:
        total = taker["mass"] + giver["mass"]
        filled = array(
            giver.withField("mass", total - taker["words"]),
            taker.withField("mass", taker["words"]),
        )
        emptied = array(
            taker.withField("mass", total), giver.withField("mass", lit(0.0))
        )
        return when(total >= taker["words"], filled).otherwise(emptied)

    uniform = shiftrightunsigned(xxhash64(b["lot"], lit(depth)), 11) / float(1 << 53)
    # Each move is as likely as the opposite one is large, so neither side gains on average.
    return when(uniform * (room(a, b) + room(b, a)) < room(b, a), move(a, b)).otherwise(
        move(b, a)
    )
