"""Run per-key transformations separately for regular keys and hot keys.

Rows with regular keys are shuffled by key once, and deduplication, joins, windows and aggregations
all reuse that partitioning. For hot keys, no step sends all rows of a key to a single task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perkwise.scale.hot_keys import HotKeys
from perkwise.scale.running import WindowMeasure, running, running_in_place

TASK_ROWS_SETTING = "spark.perkwise.taskRows"
DEFAULT_TASK_ROWS = 250_000


def required_partitions(spark: SparkSession, n_rows: float) -> int | None:
    """Return the partition count for ``n_rows``, or None to let Spark choose if one per core is enough."""
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    n_waves = math.ceil(n_rows / (n_cores * rows_per_task))
    return n_waves * n_cores if n_waves > 1 else None


def repartition_by_key(df: DataFrame, key: str, n_rows: float) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from ``n_rows``."""
    n_partitions = required_partitions(df.sparkSession, n_rows)
    return df.repartition(n_partitions, key) if n_partitions else df.repartition(key)


@dataclass(frozen=True)
class KeySubset:
    """Either the hot keys or the regular keys. Null keys belong to neither subset."""

    keys: HotKeys
    is_hot: bool

    def rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this subset."""
        return self.keys.select(df, self.is_hot)

    def gathered_rows(self, df: DataFrame) -> DataFrame:
        """Filter to this subset, repartitioning regular keys so partition size does not grow with the input.

        Spark sizes partitions by compressed shuffle bytes, but the steps that reuse this shuffle hold about
        30 times as much data. So once one partition per core is not enough, the row count sets their number.
        """
        subset_df = self.rows(df)
        return (
            subset_df
            if self.is_hot
            else repartition_by_key(subset_df, self.keys.column, self.keys.n_rows)
        )

    def distinct_rows(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated result of ``gathered_rows``."""
        return self.gathered_rows(df).distinct()

    def running(
        self,
        df: DataFrame,
        order: Sequence[str],
        within: Sequence[str] = (),
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add ordered window measures, partitioned by the key and any ``within`` columns."""
        add_measures = running if self.is_hot else running_in_place
        return add_measures(df, [self.keys.column, *within], order, **measures)


def apply_by_key_subset(
    hot_keys: HotKeys, transform: Callable[[KeySubset], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to both key subsets and union the results. Skip the hot subset if it is empty."""
    regular_df = transform(KeySubset(hot_keys, is_hot=False))
    return (
        regular_df.unionByName(transform(KeySubset(hot_keys, is_hot=True)))
        if hot_keys
        else regular_df
    )
