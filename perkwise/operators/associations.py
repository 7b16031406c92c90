"""Measures of association between two columns. Null, NaN and infinite values count as missing."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    covar_pop,
    greatest,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from perkwise.functions.numbers import finite_or_null, sum_or_zero
from perkwise.scale.hot_keys import lookup_join, join_group_aggregates
from perkwise.scale.running import running, total_sum, cumulative_sum
from perkwise.sources.storage import checkpoint
from perkwise.sources.tables import create_literal_df

# Above this magnitude a sum of squares can overflow, so the values are scaled down in a second pass.
MAX_SAFE_MAGNITUDE = 1e140


def _pairwise_observations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row ``(pair, x, y)`` for each input row and column pair where neither value is missing."""
    pairs = [
        struct(col(a).alias("x"), col(b).alias("y"))
        for a, b in combinations(sorted(columns), 2)
    ]
    return (
        rows.select([finite_or_null(name).alias(name) for name in columns])
        .select(posexplode(array(*pairs)).alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
    )


def _build_pair_results(
    spark: SparkSession, pair_stats: Sequence[Row], columns: Sequence[str], metric: str
) -> DataFrame:
    """Label ``(pair, n, <metric>)`` rows with their column names, and add the pairs without observations."""
    stats_by_pair = {row.pair: (row.n, row[metric]) for row in pair_stats}
    rows = (
        (*names, *stats_by_pair.get(pair, (0, None)))
        for pair, names in enumerate(combinations(sorted(columns), 2))
    )
    return create_literal_df(
        spark, rows, f"col_a string, col_b string, n bigint, {metric} double"
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` over the ``n`` complete rows of each column pair; null if either is constant."""
    observations = _pairwise_observations(rows, columns)
    pair_stats = _pearson(observations)
    if any(max(row.x_size, row.y_size) > MAX_SAFE_MAGNITUDE for row in pair_stats):
        magnitudes = (
            (row.pair, row.x_size or 1.0, row.y_size or 1.0) for row in pair_stats
        )
        magnitudes = create_literal_df(
            rows.sparkSession, magnitudes, "pair int, x_size double, y_size double"
        )
        scaled_cols = {axis: col(axis) / col(f"{axis}_size") for axis in "xy"}
        pair_stats = _pearson(
            observations.join(magnitudes, "pair").withColumns(scaled_cols)
        )
    return _build_pair_results(rows.sparkSession, pair_stats, columns, "r")


def _pearson(observations: DataFrame) -> list[Row]:
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = when(
        has_variance, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    magnitudes = (
        greatest(F.max(axis), -F.min(axis)).alias(f"{axis}_size") for axis in "xy"
    )
    return (
        observations.groupBy("pair")
        .agg(F.count("*").alias("n"), r.alias("r"), *magnitudes)
        .collect()
    )


def rank_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` over the complete rows of each column pair; ties get the average rank.

    Only distinct values are ranked. Ranks are centred on zero to avoid catastrophic cancellation.
    """
    n = col("n")
    cells = checkpoint(
        _pairwise_observations(rows, columns)
        .groupBy("pair", "x", "y")
        .agg(F.count("*").alias("n"))
    )
    counts = cells.unpivot(["pair", "n"], ["x", "y"], "axis", "value")
    counts = counts.groupBy("pair", "axis", "value").agg(F.sum(n).alias("n"))
    ranks = running(
        counts,
        ["pair", "axis"],
        ["value"],
        n_up_to=cumulative_sum(n),
        n_all=total_sum(n),
    )
    centred_rank = col("n_up_to") - (n + col("n_all")) / 2

    ranked = cells
    for axis, other_axis in ("xy", "yx"):
        axis_ranks = ranks.where(col("axis") == axis)
        axis_ranks = axis_ranks.select(
            "pair", col("value").alias(axis), centred_rank.alias(f"rank_{axis}")
        )
        ranked = lookup_join(
            ranked,
            axis_ranks,
            ["pair", axis],
            "inner",
            scatter_by=other_axis,
            sized_like=cells,
        )

    x, y = col("rank_x"), col("rank_y")
    rho = try_divide(F.sum(n * x * y), sqrt(F.sum(n * x * x) * F.sum(n * y * y)))
    pair_stats = (
        ranked.groupBy("pair").agg(F.sum(n).alias("n"), rho.alias("rho")).collect()
    )
    return _build_pair_results(rows.sparkSession, pair_stats, columns, "rho")


def chi_square(rows: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Run a chi-square test of independence on two categorical columns, without continuity correction.

    Returns one row ``(n, statistic, dof)``. Empty cells are included without being materialized: each
    adds its expected count, and those sum to ``n`` minus the expected counts of the non-empty cells.
    """
    cells = rows.select(col(col_a).alias("a"), col(col_b).alias("b")).dropna()
    cells = checkpoint(cells.groupBy("a", "b").agg(F.count("*").alias("observed")))
    contingency = cells.withColumn("n", cells.agg(F.sum("observed")).scalar())
    for axis, other_axis in ("ab", "ba"):
        marginals = cells.groupBy(axis).agg(F.sum("observed").alias(f"n_{axis}"))
        contingency = join_group_aggregates(
            contingency, marginals, [axis], scatter_by=other_axis, sized_like=cells
        )

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    marginal_product = to_decimal(col("n_a")) * to_decimal(col("n_b"))
    expected = marginal_product.cast("double") / col("n")
    n = F.sum("observed")
    empty_cells_term = (to_decimal(n) * to_decimal(n) - F.sum(marginal_product)).cast(
        "double"
    ) / n
    return contingency.agg(
        sum_or_zero("observed").alias("n"),
        (F.sum((col("observed") - expected) ** 2 / expected) + empty_cells_term).alias(
            "statistic"
        ),
        when(n > 0, (count_distinct("a") - 1) * (count_distinct("b") - 1)).alias("dof"),
    )
