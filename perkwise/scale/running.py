"""Ordered window functions that scale to keys of any size, including windows with no partition key.

A standard window sends all rows of a key to one task. ``running`` instead range-partitions the rows,
evaluates the window within each partition, and combines the result with summaries of the other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from perkwise.sources.storage import checkpoint, partition_count

_RANGE = "_range"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_NEXT_ROW_FRAME = (1, 1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the rules for merging its partial results across range partitions.

    ``reduce`` is evaluated over the ``own_rows`` frame within a partition, and again over the
    ``other_ranges`` frame of partition summaries; ``combine`` merges the two results. A partition's
    summary is ``reduce`` applied to its values or, if order matters, the value selected by ``pick``.
    """

    value: Column
    reduce: Callable[[Column], Column]
    own_rows: tuple[int, int]
    other_ranges: tuple[int, int]
    combine: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None

    def summary(self, sort_key: Column) -> Column:
        if self.pick is None:
            return self.reduce(self.value)
        return self.pick(self.value, when(self.value.isNotNull(), sort_key))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def cumulative_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        _coalesce_zero(value),
        F.sum,
        _CUMULATIVE_FRAME,
        _PRECEDING_FRAME,
        lambda local, carryover: local + _coalesce_zero(carryover),
    )


def total_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key, treating nulls as 0."""
    return WindowMeasure(
        _coalesce_zero(value),
        F.sum,
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
        lambda local, total: coalesce(total, local),
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return WindowMeasure(
        _to_column(value), F.max, _PRECEDING_FRAME, _PRECEDING_FRAME, greatest
    )


def last_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        _to_column(value),
        lambda v: last(v, True),
        _PRECEDING_FRAME,
        _PRECEDING_FRAME,
        coalesce,
        max_by,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value, like ``lead``. The column must not contain nulls."""
    return WindowMeasure(
        _to_column(value), first, _NEXT_ROW_FRAME, _NEXT_ROW_FRAME, coalesce, min_by
    )


def running_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure
) -> DataFrame:
    """Add the measures using a standard window. Use only when every key is known to have few rows."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: m.reduce(m.value).over(window.rowsBetween(*m.own_rows))
            for name, m in measures.items()
        }
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_tasks: int | None = None,
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending ``order``.

    Null is treated as a regular key. Range boundaries are sampled and could change on recomputation,
    so the partitions are checkpointed eagerly. Without ``n_tasks``, Spark sizes partitions by
    compressed bytes, which makes them too large when wide rows compress well.
    """
    partitioned_df = (
        rows.repartitionByRange(n_tasks, *keys, *order)
        if n_tasks
        else rows.repartitionByRange(*keys, *order)
    )
    partitioned_df = checkpoint(partitioned_df.withColumn(_RANGE, spark_partition_id()))
    window_keys = [_RANGE, *keys]
    n_partitions = partition_count(partitioned_df)
    if n_partitions <= 1:
        return running_in_place(partitioned_df, window_keys, order, **measures).drop(
            _RANGE
        )

    partial_df = running_in_place(
        partitioned_df.repartitionById(n_partitions, _RANGE),
        window_keys,
        order,
        **measures
    )
    # Only a partition's first and last keys can span partitions, so this has at most two rows per partition.
    carryover_df = broadcast(
        _compute_range_carryover(partitioned_df, keys, order, measures)
    )
    return (
        partial_df.withColumn("_piece", struct(*window_keys))
        .join(carryover_df, "_piece", "left")
        .withColumns(
            {
                name: m.combine(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop(_RANGE, "_piece", "_carried")
    )


def _compute_range_carryover(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """For keys that span multiple range partitions, compute the values carried over into each partition."""
    summaries = partitioned_df.groupBy(_RANGE, *keys).agg(
        *(m.summary(struct(*order)).alias(name) for name, m in measures.items())
    )
    window = Window.partitionBy(*keys).orderBy(_RANGE)
    carryover_cols = [
        m.reduce(col(name)).over(window.rowsBetween(*m.other_ranges)).alias(name)
        for name, m in measures.items()
    ]
    return (
        summaries.select(
            struct(_RANGE, *keys).alias("_piece"),
            struct(*carryover_cols).alias("_carried"),
            count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias("n_pieces"),
        )
        .where(col("n_pieces") > 1)
        .drop("n_pieces")
    )
