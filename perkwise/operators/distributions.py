"""Describe the distribution of numeric columns. Null, NaN and infinite values count as missing.

Spark's exact percentile holds all of a group's values in one task. This module instead derives
exact statistics from cumulative counts of the distinct values, which are distributed across the cluster.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    nanvl,
    percentile_approx,
    sequence,
    spark_partition_id,
    sqrt,
    stack,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from perkwise.functions.clock import month_of
from perkwise.functions.numbers import finite_or_null, sum_or_zero
from perkwise.scale.hot_keys import join_group_aggregates
from perkwise.scale.running import WindowMeasure, running, total_sum, cumulative_sum
from perkwise.sources.storage import checkpoint
from perkwise.sources.tables import create_literal_df

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.50"), "q3": Decimal("0.75")}

# Approximate quartiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# HyperLogLog sketches have 2 ** SKETCH_BITS registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def cumulative_counts(
    df: DataFrame,
    by: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
    **measures: WindowMeasure,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count ``n`` and any additional ``measures``.

    ``n_up_to`` is the group's cumulative count of non-null values, and ``n_all`` is its total non-null count.
    """
    order_by = ["value", *tiebreak_cols]
    n_non_null = when(col("value").isNotNull(), col("n"))
    counts = df.groupBy(*by, *order_by).agg(count("*").alias("n"))
    return running(
        counts,
        by,
        order_by,
        n_up_to=cumulative_sum(n_non_null),
        n_all=total_sum(n_non_null),
        **measures,
    )


def _exact_quartiles() -> list[Column]:
    """Build quartile aggregates over cumulative counts, interpolating linearly at position ``p * (n - 1)``."""

    def value_at(position: Column) -> Column:
        return F.min(when(col("n_up_to") > position, col("value")))

    def quantile(p: Decimal) -> Column:
        position = (col("n_all") - 1) * lit(p)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * ((F.max("n_all") - 1) * lit(p) % 1).cast(
            "decimal(2,2)"
        )

    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def _approximate_quartiles() -> list[Column]:
    """Build approximate quartile aggregates over raw values. Each quartile is an observed value."""
    quartiles = percentile_approx(
        "value", [float(p) for p in QUARTILES.values()], QUANTILE_ACCURACY
    )
    return [quartiles[i].alias(name) for i, name in enumerate(QUARTILES)]


def profile_columns(
    df: DataFrame, columns: Sequence[str], exact: bool = False
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and quartiles for each column.

    Unless ``exact`` is set, the distinct count and quartiles are estimated from sketches in a single pass.
    """
    return _profile_cells(_unpivot_columns(df, columns, prefix=""), columns, exact)


def profile_tables(tables: Mapping[str, DataFrame], exact: bool = False) -> DataFrame:
    """Profile all columns of several tables in one job, naming each ``table.column``. See ``profile_columns``."""
    unpivoted = (
        _unpivot_columns(df, df.columns, prefix=f"{name}.")
        for name, df in tables.items()
    )
    column_names = [
        f"{table}.{column}" for table, df in tables.items() for column in df.columns
    ]
    return _profile_cells(reduce(DataFrame.union, unpivoted), column_names, exact)


def _unpivot_columns(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Unpivot to one row per cell. ``whole`` distinguishes large integers that cast to the same double."""
    dtypes = dict(df.dtypes)
    cells = [
        struct(
            lit(prefix + name).alias("column_name"),
            finite_or_null(name).alias("value"),
            (col(name) if dtypes[name] == "bigint" else lit(0))
            .cast("bigint")
            .alias("whole"),
        )
        for name in columns
    ]
    return df.select(inline(array(*cells)))


def _profile_cells(
    cells: DataFrame, column_names: Sequence[str], exact: bool
) -> DataFrame:
    value = col("value")
    if exact:
        cells = cumulative_counts(
            cells, ["column_name"], ["whole"], total=total_sum(value * col("n"))
        )
        mean = try_divide("total", "n_all")
        n_values = F.max("n_all")
        agg_exprs = [
            n_values.alias("n_values"),
            (F.sum("n") - n_values).alias("n_missing"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(F.sum(col("n") * (value - mean) ** 2), n_values - 1)).alias(
                "stddev"
            ),
            count(value).alias("n_distinct"),
            *_exact_quartiles(),
        ]
    else:
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value, "whole")), SKETCH_BITS
        )
        agg_exprs = [
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            avg(value).alias("mean"),
            # A variance that overflows a double can yield NaN; report infinity to match the exact profile.
            nanvl(stddev_samp(value), lit(float("inf"))).alias("stddev"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
            *_approximate_quartiles(),
        ]
    min_max_exprs = F.min(value).alias("min_value"), F.max(value).alias("max_value")
    return (
        create_literal_df(cells.sparkSession, zip(column_names), "column_name string")
        .join(
            cells.groupBy("column_name").agg(*agg_exprs, *min_max_exprs),
            "column_name",
            "left",
        )
        .fillna(0, ["n_values", "n_missing", "n_distinct"])
        .select(
            "column_name",
            "n_values",
            "n_missing",
            "n_distinct",
            "mean",
            "stddev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def histogram(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` for equal-width bins numbered from 1, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Out-of-range values are excluded.
    """
    if not low < high or bins < 1:
        raise ValueError("a histogram needs low < high and at least one bin")

    def bin_edge(index: Column) -> Column:
        return low + (high - low) * index / bins

    value = col(column).cast("double")
    # The quotient can be off by one for a value on a bin edge, so correct it against the reported edges.
    estimate = floor((value - low) / (high - low) * bins)
    bin_number = (
        estimate
        + (value >= bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    counts = (
        df.where(value.between(low, high))
        .groupBy(*by, least(bin_number, lit(bins)).alias("bin"))
        .count()
    )
    return (
        counts.groupBy(*by)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            *by,
            "bin",
            bin_edge(col("bin") - 1).alias("bin_low"),
            bin_edge(col("bin")).alias("bin_high"),
            coalesce(col("counts")[col("bin")], lit(0)).alias("n"),
        )
    )


def box_stats(
    df: DataFrame, column: str, by: Sequence[str], exact: bool = False
) -> DataFrame:
    """Compute each group's quartiles, whiskers (the furthest values within 1.5 IQR of them) and outlier count.

    Decimal columns are compared with the fences in decimal arithmetic, so a value on a fence is never an outlier.
    """
    value = col("value")
    values = df.where(finite_or_null(column).isNotNull()).select(
        *by, col(column).alias("value")
    )
    counts = (
        cumulative_counts(values, by)
        if exact
        else checkpoint(values).withColumn("n", lit(1))
    )
    quartiles = counts.groupBy(*by).agg(
        *(_exact_quartiles() if exact else _approximate_quartiles())
    )
    counts = counts.withColumn("task", spark_partition_id())

    fence_offset = (col("q3") - col("q1")) * lit(Decimal("1.5"))
    within_fences = value.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        join_group_aggregates(counts, quartiles, by, scatter_by="task")
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("n").alias("n_values"),
            F.min(when(within_fences, value)).alias("whisker_low"),
            F.max(when(within_fences, value)).alias("whisker_high"),
            sum_or_zero(when(~within_fences, col("n"))).alias("n_outliers"),
        )
        .select(
            *by, "n_values", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )
    )


def monthly_drift(df: DataFrame, column: str, ts_col: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each ``month``'s values and the previous month's.

    ``at_value`` is the smallest value at which that distance is reached.
    """
    valid_rows = df.where(finite_or_null(column).isNotNull() & col(ts_col).isNotNull())
    counts = valid_rows.groupBy(
        month_of(ts_col).alias("month"), col(column).alias("value")
    ).count()
    stacked_counts = stack(
        lit(2), "month", "count", lit(None), add_months("month", 1), lit(None), "count"
    )
    paired_counts = (
        counts.select("value", stacked_counts.alias("month", "current", "previous"))
        .groupBy("month", "value")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    running_counts = running(
        paired_counts,
        ["month"],
        ["value"],
        current_up_to=cumulative_sum("current"),
        previous_up_to=cumulative_sum("previous"),
        n_current=total_sum("current"),
        n_previous=total_sum("previous"),
    )

    def decimal_product(a: str, b: str) -> Column:
        return col(a).cast("decimal(18,0)") * col(b).cast("decimal(18,0)")

    # Compare CDF differences over a common denominator so that equal differences tie exactly.
    cdf_diff = F.abs(
        decimal_product("current_up_to", "n_previous")
        - decimal_product("previous_up_to", "n_current")
    )
    return (
        running_counts.where((col("n_current") > 0) & (col("n_previous") > 0))
        .groupBy("month", "n_current", "n_previous")
        .agg(
            (
                F.max(cdf_diff).cast("double")
                / decimal_product("n_current", "n_previous")
            ).alias("ks_statistic"),
            min_by("value", struct(-cdf_diff, "value")).alias("at_value"),
        )
    )
