"""Merge overlapping or adjacent time intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from perkwise.functions.terms import null_as_false
from perkwise.scale.lanes import KeySubset
from perkwise.scale.running import max_before, cumulative_sum


def assign_island_ids(
    subset: KeySubset, intervals: DataFrame, order_by: Sequence[str], reach: Column
) -> DataFrame:
    """Add an ``island`` column that numbers each key's groups of overlapping or adjacent intervals.

    An interval starts at the first column of ``order_by`` and ends at ``reach``. A row with a null
    ``reach`` is a point event and never starts an island. ``covered_until`` is the latest interval
    end among the preceding rows.
    """
    intervals = subset.running(intervals, order_by, covered_until=max_before(reach))
    starts_island = reach.isNotNull() & ~null_as_false(
        col(order_by[0]) <= col("covered_until")
    )
    return subset.running(
        intervals, order_by, island=cumulative_sum(starts_island.cast("int"))
    )
