"""Estimate distinct counts and frequent values with mergeable sketches, in one pass with minimal shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
)

from perkwise.functions.clock import day_of, month_of
from perkwise.operators.buyers import filter_positive_purchases
from perkwise.operators.calendars import fill_missing_dates
from perkwise.operators.distributions import SKETCH_BITS


def daily_reach_sketches(exposures: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the users reached per ``shown_day`` and channel, each at most about 16 KB."""
    return (
        exposures.dropna(subset=["user_id", "start_ts"])
        .groupBy(day_of("start_ts").alias("shown_day"), "channel")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per month and channel, with all subtotals, by merging the daily sketches.

    ``level`` is a bitmask of the rolled-up dimensions: 2 for month and 1 for channel.
    """
    return (
        sketches.withColumn("shown_month", month_of("shown_day"))
        .cube("shown_month", "channel")
        .agg(
            grouping_id().cast("int").alias("level"),
            hll_sketch_estimate(hll_union_agg("users")).alias("reach"),
        )
        .select("level", "shown_month", "channel", "reach")
    )


def rolling_buyers(
    purchases: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers (``buyers_<n>d``) over the trailing n-day window ending on each day."""
    daily_sketches = (
        filter_positive_purchases(purchases)
        .groupBy(day_of("ts").alias("bought_on"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(day_offset < days, col("users")))).alias(
            f"buyers_{days}d"
        )
        for days in window_days
    ]
    rolling_counts = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("bought_on", day_offset).alias("trade_day"))
        .agg(*estimates, (F.min(day_offset) == 0).alias("traded"))
    )
    return (
        fill_missing_dates(rolling_counts, "trade_day", counts=col("traded"))
        .drop("traded")
        .fillna(0)
    )


def frequent_values(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of the non-null rows in each column of each table.

    The count error is less than 5% of that threshold. Values are reported from 90% of the
    threshold upward, so there are no false negatives.
    """
    k = int(1 / (0.8 * min_share)) + 1
    max_items_tracked = int(80 / min_share)

    def sketch_column(table: str, column: str) -> DataFrame:
        top_k = call_function(
            "approx_top_k", col(column), lit(k), lit(max_items_tracked)
        )
        # Filter out nulls first: the sketch would count them, and its error grows with the total count.
        non_null_rows = tables[table].where(col(column).isNotNull())
        return non_null_rows.agg(
            lit(f"{table}.{column}").alias("column_name"),
            count("*").alias("n_values"),
            top_k.cast("array<struct<key_value string, n_rows bigint>>").alias("top"),
        )

    return (
        reduce(
            DataFrame.union,
            (
                sketch_column(table, column)
                for table, df in tables.items()
                for column in df.columns
            ),
        )
        .select("column_name", "n_values", inline("top"))
        .where(col("n_rows") >= 0.9 * min_share * col("n_values"))
        .drop("n_values")
    )
