"""Pack token pieces into training sequences using best-fit decreasing bin packing.

The plan is built from the length histogram alone, so its size depends on the sequence capacity
rather than the corpus size. Pieces are then joined to their slots by length and rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from perkwise.scale.running import running, cumulative_sum
from perkwise.sources.storage import checkpoint


class Slots(NamedTuple):
    """Slots for ``n_slots`` equal-length pieces in consecutive sequences, ``per_sequence`` adjacent slots in each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same slot layout."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[Slots]:
    """Run best-fit decreasing on a length histogram, yielding the same packing as placing each piece individually.

    The output size is bounded regardless of the piece count: each length adds at most two sequence groups,
    and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    # A single group represents all empty sequences.
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_pieces - n_placed)
            n_used = min(n_sequences, (n_pieces - n_placed) // per_sequence)
            yield Slots(
                length,
                n_placed,
                n_used * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            n_placed += n_used * per_sequence
            insort(
                groups,
                _SequenceGroup(
                    free_space - per_sequence * length, first_sequence, n_used
                ),
            )
            if n_used < n_sequences:
                insort(
                    groups,
                    _SequenceGroup(
                        free_space, first_sequence + n_used, n_sequences - n_used
                    ),
                )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack pieces by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Each sequence is filled from offset 0 without gaps. Pieces of equal length are assigned slots in
    ``order``, nulls first; duplicate rows each get a slot. Empty input produces empty output. Rows whose
    length is null or outside 1 to ``capacity`` cannot be packed and get nulls in both columns.
    """
    row = struct("*").alias("row")
    sort_keys = [col(name).alias(f"key_{i}") for i, name in enumerate(order)]
    keyed_df = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            col("length").cast("long"), *sort_keys, row
        )
    )
    histogram = dict(
        keyed_df.where(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    schema = pa.schema([(name, pa.int64()) for name in Slots._fields])
    plan = pa.Table.from_pylist(
        [slots._asdict() for slots in plan_slots(histogram, capacity)], schema
    )
    slots = broadcast(pieces.sparkSession.createDataFrame(plan))

    ranked = running(
        keyed_df, ["length"], keyed_df.columns[1:-1], number=cumulative_sum(lit(1))
    )
    slot = col("number") - 1 - col("first_rank")
    joined = ranked.join(
        slots,
        (ranked["length"] == slots["length"]) & (slot >= 0) & (slot < col("n_slots")),
        "left",
    )
    return joined.select(
        "row.*",
        (col("first_sequence") + call_function("div", slot, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % col("per_sequence") * slots["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the piece ``ids`` for each ``sequence_id``, with the pieces' start offsets as ``boundaries``."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = (
        packed.where(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("boundaries")
    )
