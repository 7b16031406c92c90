"""Two equivalent strategies for range-joining offer windows to their users' purchases.

``JoinedLedger`` handles typical users, whose low activity makes a join on the user id the cheapest
option. ``IndexedLedger`` handles hot keys, where that join would be quadratic and run in a single
task; its cost grows with the sum of windows and purchases instead of their product.

Both require deduplicated windows and purchases. ``measure`` expects purchases with non-null ``cents``
and windows with a ``target`` in cents, and adds to each window:

- ``window_count`` and ``window_cents``: the count and sum of the purchases inside it;
- ``<name>_count`` and ``<name>_cents``: the same from each lookback timestamp up to ``start_ts``;
- ``peak_cents`` and ``largest_cents``: the highest running total and the largest single purchase;
- ``reached_ts`` and ``reached_by``: the first purchase whose running total reaches the target.

Spark's column pruning skips computing any of these columns that the caller does not use.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    min_by,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    try_add,
    when,
)

from perkwise.functions.numbers import sum_or_zero
from perkwise.scale.hot_keys import lookup_join
from perkwise.scale.range_maxima import RangeMaxima
from perkwise.scale.running import WindowMeasure, running, cumulative_sum
from perkwise.sources.storage import checkpoint

# Purchases are joined in buckets of 32, so each window over-reads by at most two buckets.
RUN_BITS = 5


@dataclass(frozen=True)
class JoinedLedger:
    """Joins each offer window to its user's purchases, shuffling only by user."""

    windows: DataFrame
    purchases: DataFrame

    def pairs(self) -> DataFrame:
        """Return one row for each purchase in each offer window."""
        return self._join(self.windows, "start_ts", "inner")

    def measure(self, lookbacks: Mapping[str, Column]) -> DataFrame:
        """Return the offer windows with the measures listed in the module docstring."""
        ts = col("ts")
        start = col("start_ts")
        cents = col("cents")
        cents_by_period = {"window": when(ts >= start, cents)}
        cents_by_period |= {
            name: when((ts >= col(name)) & (ts < start), cents) for name in lookbacks
        }
        # Project the boundary timestamps as columns first to avoid re-evaluating them for every comparison.
        boundaries = {
            **lookbacks,
            "earliest": least(start, "end_ts", *lookbacks.values()),
        }
        window_spec = Window.partitionBy("user_id", "exposure_id").orderBy(
            "ts", "purchase_id"
        )
        running_total = F.sum(cents_by_period["window"]).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        reached_target = col("so_far") >= col("target")
        return (
            self._join(self.windows.withColumns(boundaries), "earliest", "left")
            .withColumns(
                {"so_far": running_total, "place": row_number().over(window_spec)}
            )
            .groupBy(*self.windows.columns)
            .agg(
                *(
                    count(values).alias(f"{name}_count")
                    for name, values in cents_by_period.items()
                ),
                *(
                    sum_or_zero(values).alias(f"{name}_cents")
                    for name, values in cents_by_period.items()
                ),
                F.max("so_far").alias("peak_cents"),
                F.max(cents_by_period["window"]).alias("largest_cents"),
                F.min(when(reached_target, ts)).alias("reached_ts"),
                # Ordering by row number rather than by a struct keeps this a hash aggregate.
                min_by("purchase_id", when(reached_target, col("place"))).alias(
                    "reached_by"
                ),
            )
        )

    def _join(self, windows: DataFrame, start_col: str, how: str) -> DataFrame:
        purchases = self.purchases.withColumnRenamed("user_id", "buyer_id").hint(
            "merge"
        )
        in_range = (col("ts") >= col(start_col)) & (col("ts") < col("end_ts"))
        same_user = col("user_id") == col("buyer_id")
        return windows.join(purchases, same_user & in_range, how).drop("buyer_id")


@dataclass(frozen=True)
class IndexedLedger:
    """Indexes each user's purchases in time order, so that an offer window maps to a range of positions."""

    windows: DataFrame
    purchases: DataFrame

    def pairs(self) -> DataFrame:
        """Return one row for each purchase in each offer window."""
        indexed_purchases, indexed_windows = self._locate({})
        first = col("start.position") + 1
        last = col("end.position")
        buckets = explode(
            sequence(shiftright(first, RUN_BITS), shiftright(last, RUN_BITS))
        )
        bucketed_windows = indexed_windows.where(first <= last).withColumn(
            "run", buckets
        )
        bucketed_purchases = indexed_purchases.withColumn(
            "run", shiftright("position", RUN_BITS)
        )
        return (
            lookup_join(
                bucketed_windows,
                bucketed_purchases,
                ["user_id", "run"],
                "inner",
                scatter_by="exposure_id",
            )
            .where(col("position").between(first, last))
            .drop("start", "end", "run", "position")
        )

    def measure(self, lookbacks: Mapping[str, Column]) -> DataFrame:
        """Return the offer windows with the measures listed in the module docstring."""
        indexed_purchases, indexed_windows = self._locate(
            lookbacks, balance=cumulative_sum("cents")
        )
        indexed_windows = checkpoint(indexed_windows).withColumn(
            "range_id", col("exposure_id")
        )
        ranges = indexed_windows.select(
            "range_id",
            "user_id",
            (col("start.position") + 1).alias("first"),
            col("end.position").alias("last"),
            try_add("start.balance", "target").alias("target"),
        )
        maxima = RangeMaxima(indexed_purchases, ranges, "user_id", "balance", "cents")
        # Grouping tells Spark that there is one row per window, so it can eliminate the join if unused.
        first_reached = (
            maxima.first_reaching("balance")
            .groupBy("range_id")
            .agg(
                F.min("ts").alias("reached_ts"),
                F.min("purchase_id").alias("reached_by"),
            )
        )
        periods = {"window": ("start", "end")} | {
            name: (name, "start") for name in lookbacks
        }
        period_totals = [
            (col(end_col)[field] - col(start_col)[field]).alias(f"{name}_{suffix}")
            for name, (start_col, end_col) in periods.items()
            for field, suffix in (("position", "count"), ("balance", "cents"))
        ]
        return (
            indexed_windows.join(
                maxima.greatest("balance").toDF("range_id", "peak_balance"),
                "range_id",
                "left",
            )
            .join(
                maxima.greatest("cents").toDF("range_id", "largest_cents"),
                "range_id",
                "left",
            )
            .join(first_reached, "range_id", "left")
            .select(
                *self.windows.columns,
                *period_totals,
                (col("peak_balance") - col("start.balance")).alias("peak_cents"),
                "largest_cents",
                "reached_ts",
                "reached_by",
            )
        )

    def _locate(
        self, lookbacks: Mapping[str, Column], **totals: WindowMeasure
    ) -> tuple[DataFrame, DataFrame]:
        """Interleave a marker row for each window boundary with the purchases and compute running totals.

        Returns the purchases with their 1-based ``position`` and ``totals``, and the windows with one
        struct per boundary that holds the same values as of just before that boundary.
        """
        boundaries = {"start": col("start_ts"), "end": col("end_ts"), **lookbacks}
        marker = col("mark")
        marker_rows = self.windows.select(
            "*", posexplode(array(*boundaries.values())).alias("mark", "ts")
        ).select(
            "user_id",
            "exposure_id",
            "mark",
            "ts",
            when(marker == 0, struct(*self.windows.columns)).alias("window"),
        )
        totals["position"] = cumulative_sum(marker.isNull().cast("int"))
        # Marker rows have a null purchase id, so they sort before purchases with the same timestamp.
        timeline = self.purchases.unionByName(marker_rows, allowMissingColumns=True)
        timeline = checkpoint(
            running(
                timeline, ["user_id"], ["ts", "purchase_id", "exposure_id"], **totals
            )
        )

        boundary_totals = [
            struct(
                *(F.max(when(marker == i, col(total))).alias(total) for total in totals)
            ).alias(name)
            for i, name in enumerate(boundaries)
        ]
        indexed_windows = (
            timeline.where(marker.isNotNull())
            .groupBy("exposure_id")
            .agg(F.first("window", ignorenulls=True).alias("window"), *boundary_totals)
            .select("window.*", *boundaries)
        )
        return (
            timeline.where(marker.isNull()).select(*self.purchases.columns, *totals),
            indexed_windows,
        )
