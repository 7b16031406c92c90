"""Answer many "greatest value" and "first value to reach" questions about long sequences.

Joining each range to all the values inside it is quadratic when a key has many of both. Instead the
values are grouped into blocks of 128, the blocks' maxima into further blocks, and so on. Any range is
then covered by at most two pieces of a block per level, and the pieces are fetched by an equi-join.
Where no key has many ranges the join is linear, so the ranges are broadcast and no row is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from perkwise.scale.hot_keys import MAX_BROADCAST_KEYS, PAIRS_PER_ROW, find_hot_keys
from perkwise.sources.storage import checkpoint

BLOCK_BITS = 7
LEVEL_BITS = 4
# Comparing a row with this many ranges costs about as much as the two shuffles that make blocks of it.
FEW_RANGES = 2 * PAIRS_PER_ROW


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits)


class RangeMaxima:
    """Maxima of the columns ``values`` over ranges of ``rows``.

    Each key's rows are numbered without gaps by ``position``. ``ranges`` has a ``range_id``, the key,
    and the inclusive positions ``first`` and ``last``. An empty range gets no answer. Both frames are
    read several times, so they should be checkpointed.
    """

    def __init__(self, rows: DataFrame, ranges: DataFrame, key: str, *values: str):
        self._rows = rows
        self._key = key
        self._pairs = None
        most, total = (
            ranges.groupBy(key).count().agg(F.max("count"), F.sum("count")).first()
        )
        if total is None or (most <= FEW_RANGES and total <= MAX_BROADCAST_KEYS):
            inside = col("position").between(col("first"), col("last"))
            self._pairs = rows.join(broadcast(ranges), key).where(inside)
            return
        furthest = rows.agg(F.max(F.abs("position"))).first()[0] or 1
        self._levels = range(-(-furthest.bit_length() // BLOCK_BITS))
        self._blocks = checkpoint(self._build_blocks(values))
        self._pieces = self._cover(ranges)
        # Most long ranges want the same few upper blocks, and ranges can start together.
        self._hot = find_hot_keys("block_hash", self._addressed(self._pieces, "first"))

    def greatest(self, value: str) -> DataFrame:
        """``range_id`` and, as ``greatest``, the maximum of ``value`` within the range."""
        if self._pairs is not None:
            return self._pairs.groupBy("range_id").agg(F.max(value).alias("greatest"))
        pieces = self._with_blocks(self._pieces, "inner")
        return pieces.groupBy("range_id").agg(
            F.max(self._piece_maximum(value)).alias("greatest")
        )

    def first_reaching(self, value: str) -> DataFrame:
        """``range_id`` with the first row of the range whose ``value`` is at least the range's ``target``."""
        target = col("target")
        level = col("level")
        first = col("first")
        if self._pairs is not None:
            earliest = (
                min_by(name, "position").alias(name) for name in self._rows.columns
            )
            return (
                self._pairs.where(col(value) >= target)
                .groupBy("range_id")
                .agg(*earliest)
            )
        # The answer lies in the earliest piece that reaches the target. A piece's start and level are
        # packed into one number, which keeps this a hash aggregate.
        packing = level * BLOCK_BITS + LEVEL_BITS
        searches = (
            self._with_blocks(self._pieces, "inner")
            .where(self._piece_maximum(value) >= target)
            .groupBy("range_id", self._key, "target")
            .agg(F.min(_shift_left(first, packing) + level).alias("earliest"))
            .withColumn("level", pmod("earliest", lit(1 << LEVEL_BITS)).cast("int"))
            .withColumn("first", _shift_right(col("earliest"), packing))
        )
        # A hit above the lowest level stands for a whole block, which the next step opens. A search that
        # has passed the lowest level finds no block and keeps its answer.
        start = F.greatest(first, "first_node")
        rest_of_block = F.slice(
            value, (start - col("first_node") + 1).cast("int"), 1 << BLOCK_BITS
        )
        hit = (
            start
            + array_position(transform(rest_of_block, lambda v: v >= target), True)
            - 1
        )
        below = (
            when(level > 0, shiftleft(hit, BLOCK_BITS))
            .when(level == 0, hit)
            .otherwise(first)
        )
        for _ in self._levels:
            searches = self._with_blocks(searches, "left").select(
                "range_id",
                self._key,
                "target",
                (level - 1).alias("level"),
                below.alias("first"),
            )

        found = searches.select("range_id", self._key, first.alias("position"))
        found, rows = (
            self._addressed(side.withColumn("level", lit(0)), "position")
            for side in (found, self._rows)
        )
        return self._join(found, rows, "inner", "position").select(
            "range_id", *self._rows.columns
        )

    def _build_blocks(self, values: tuple[str, ...]) -> DataFrame:
        """A node is a row on level 0, and above that the maximum of a block one level down."""
        node = _shift_right(col("position"), col("level") * BLOCK_BITS).alias("node")
        nodes = (
            self._rows.withColumn("level", explode(lit(list(self._levels))))
            .groupBy(self._key, "level", node)
            .agg(*(F.max(name).alias(name) for name in values))
        )
        return (
            self._addressed(nodes, "node")
            .groupBy(*self._address)
            .agg(sort_array(collect_list(struct("node", *values))).alias("nodes"))
            .select(
                *self._address,
                col("nodes")[0]["node"].alias("first_node"),
                *(f"nodes.{v}" for v in values),
            )
        )

    def _cover(self, ranges: DataFrame) -> DataFrame:
        """Replace each range by its pieces: the whole nodes at its two ends, on every level."""
        last_slot = (1 << BLOCK_BITS) - 1
        pieces = []
        for level in self._levels:
            first = shiftright(col("first") - 1, level * BLOCK_BITS) + 1
            last = shiftright(col("last") + 1, level * BLOCK_BITS) - 1
            head_end = least(last, first.bitwiseOR(last_slot))
            tail_start = F.greatest(head_end + 1, last.bitwiseAND(~last_slot))
            for start, end in ((first, head_end), (tail_start, last)):
                pieces.append(
                    struct(
                        lit(level).alias("level"),
                        start.alias("first"),
                        end.alias("last"),
                    )
                )
        others = [name for name in ranges.columns if name not in ("first", "last")]
        return ranges.select(*others, inline(array(*pieces))).where(
            col("first") <= col("last")
        )

    @property
    def _address(self) -> list[str]:
        return ["block_hash", self._key, "level", "block"]

    def _addressed(self, rows: DataFrame, node: str) -> DataFrame:
        block = shiftright(node, BLOCK_BITS)
        return rows.withColumns(
            {"block": block, "block_hash": xxhash64(self._key, "level", block)}
        )

    def _with_blocks(self, pieces: DataFrame, how: str) -> DataFrame:
        return self._join(self._addressed(pieces, "first"), self._blocks, how)

    def _join(
        self, asking: DataFrame, answering: DataFrame, how: str, *also_on: str
    ) -> DataFrame:
        return self._hot.salted_join(
            asking, answering, [*self._address, *also_on], how, scatter_by="range_id"
        )

    @staticmethod
    def _piece_maximum(value: str) -> Column:
        start = (col("first") - col("first_node") + 1).cast("int")
        return array_max(
            F.slice(value, start, (col("last") - col("first") + 1).cast("int"))
        )
