"""Check the error bounds of approximate statistics and the handling of degenerate columns."""

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from perkwise.models import evaluation, preparation
from perkwise.operators import associations, distributions, sketches
from perkwise.plans.registry import JOBS
from tests.sample_data import make_df
from tests.sql_check import run_sql, run_named_query


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_values(data_dir, qualified_name) -> pd.Series:
    table, column = qualified_name.split(".")
    return run_sql(
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL", data_dir
    )[0].to_pandas()


def assert_close_count(estimate, expected):
    assert abs(estimate - expected) <= (max(2, 0.05 * expected) if expected else 0)


def assert_quartiles(row, values):
    for p, quartile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert (values == quartile).any()
        assert (values < quartile).mean() <= p + 0.001 and (
            values <= quartile
        ).mean() >= p - 0.001


def test_approximate_profile(spark, data_dir):
    exact = run_named_query("profile_columns", data_dir).set_index("column_name")
    rows = JOBS["profile_columns_approx"](spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(exact.index)
    for row in rows:
        expected = exact.loc[row.column_name]
        values = read_non_null_values(data_dir, row.column_name).astype(float)
        for name in (
            "n_values",
            "n_missing",
            "mean",
            "stddev",
            "min_value",
            "max_value",
        ):
            assert row[name] == pytest.approx(expected[name], rel=1e-9)
        assert_close_count(row.n_distinct, expected.n_distinct)
        assert_quartiles(row, values[np.isfinite(values)])


def test_approximate_box_plot_stats(any_spark, data_dir):
    sales = run_named_query("sales", data_dir).dropna(subset="amount")
    amounts_by_month = {
        month: df.amount
        for month, df in sales.groupby(sales.ts.dt.strftime("%Y-%m-01").fillna("None"))
    }
    rows = JOBS["box_stats_approx"](any_spark, data_dir).collect()
    assert sorted(str(row.trade_month) for row in rows) == sorted(amounts_by_month)
    for row in rows:
        amounts = amounts_by_month[str(row.trade_month)]
        fence_offset = Decimal("1.5") * (row.q3 - row.q1)
        inliers = amounts[amounts.between(row.q1 - fence_offset, row.q3 + fence_offset)]
        assert_quartiles(row, amounts)
        assert (row.whisker_low, row.whisker_high) == (inliers.min(), inliers.max())
        assert (row.n_values, row.n_outliers) == (
            len(amounts),
            len(amounts) - len(inliers),
        )


def test_approximate_reach(spark, data_dir):
    sql = """
        SELECT grouping(month, channel), month, channel, count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('month', start_ts)::DATE AS month FROM exposures)
        WHERE user_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY CUBE (month, channel)
    """
    expected = {
        tuple(group): n
        for *group, n in (row.values() for row in run_sql(sql, data_dir).to_pylist())
    }
    actual = {
        row[:3]: row.reach for row in JOBS["reach_approx"](spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group, reach in actual.items():
        assert_close_count(reach, expected[group])


def test_approximate_rolling_buyers(spark, data_dir):
    sales = run_named_query("sales", data_dir).dropna().query("amount > 0")
    days = sales.ts.dt.date
    rows = sorted(JOBS["rolling_buyers_approx"](spark, data_dir).collect())
    assert [row.trade_day for row in rows] == list(
        pd.date_range(days.min(), days.max()).date
    )
    for row in rows:
        for window_days in (1, 7, 30):
            buyers = sales.user_id[
                days.between(row.trade_day - timedelta(window_days - 1), row.trade_day)
            ]
            assert_close_count(row[f"buyers_{window_days}d"], buyers.nunique())


def assert_frequent_values(estimates: dict, values: pd.Series):
    counts = values.astype(str).value_counts()
    n = len(values)
    assert (
        set(counts[counts >= 0.01 * n].index)
        <= estimates.keys()
        <= set(counts[counts >= 0.008 * n].index)
    )
    assert all(
        abs(estimate - counts[value]) <= 0.002 * n
        for value, estimate in estimates.items()
    )


def test_approximate_hot_keys(spark, data_dir):
    rows = JOBS["hot_keys_approx"](spark, data_dir).collect()
    for name in ("purchases.user_id", "exposures.user_id", "exposures.offer_id"):
        estimates = {
            row.key_value: row.n_rows for row in rows if row.column_name == name
        }
        assert_frequent_values(estimates, read_non_null_values(data_dir, name))


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    df = spark.range(400_000).select(
        when(col("id") % 100 == 0, -1).otherwise(col("id")).alias("key")
    )
    values = df.toArrow()["key"].to_pandas()
    assert_frequent_values(
        dict(sketches.frequent_values({"t": df}).drop("column_name").collect()), values
    )
    (profile,) = distributions.profile_columns(df, ["key"]).collect()
    assert_close_count(profile.n_distinct, values.nunique())
    assert_quartiles(profile, values)


@pytest.fixture(scope="module")
def degenerate(spark):
    rows = [
        (0.1, None, 5.0, 1.0),
        (0.1, math.nan, None, 2.0),
        (0.1, math.inf, None, 4.0),
        (None, None, None, 9.0),
    ]
    return make_df(
        spark, rows, "constant double, missing double, single double, varied double"
    ).repartition(3)


@pytest.mark.parametrize("exact", [True, False])
def test_profiles_of_degenerate_columns(degenerate, exact):
    profile = distributions.profile_columns(degenerate, ["missing", "single"], exact)
    assert sorted(profile.collect()) == [
        ("missing", 0, 4, 0, *[None] * 7),
        ("single", 1, 3, 1, 5.0, None, *[5.0] * 5),
    ]


def test_large_integers_stay_distinct(spark):
    df = make_df(spark, [(2**60,), (2**60 + 1,)], "id bigint")
    assert distributions.profile_columns(df, ["id"], exact=True).first().n_distinct == 2


@pytest.mark.parametrize(
    "correlate", [associations.correlations, associations.rank_correlations]
)
def test_correlation_is_null_for_degenerate_columns(degenerate, correlate):
    rows = correlate(degenerate, degenerate.columns).collect()
    assert [row[2:] for row in rows] == [
        (0, None),
        (1, None),
        (3, None),
        (0, None),
        (0, None),
        (1, None),
    ]


def test_scaling_and_imputing_degenerate_columns(degenerate):
    scaled = preparation.standardize(degenerate, ["constant", "missing"]).orderBy(
        "varied"
    )
    assert scaled.select("constant_z", "missing_z").collect() == [(0.0, None)] * 3 + [
        (None, None)
    ]
    for strategy in ("mean", "median"):
        imputed = preparation.impute_missing(
            degenerate, ["single", "missing"], strategy
        )
        assert imputed.select("single", "missing").collect() == [(5.0, None)] * 4


def test_histogram_counts_match_bin_edges(spark):
    values = [0.1 + 0.6 * n / 7 for n in range(7)] + [n / 100 for n in range(80)]
    bins = distributions.histogram(
        make_df(spark, zip(values), "x double"), "x", 0.1, 0.7, 7
    ).collect()
    for row in bins:
        assert row.n == sum(
            row.bin_low <= x < row.bin_high or (row.bin == 7 and x == 0.7)
            for x in values
        )


def test_chi_square_includes_empty_cells(spark):
    df = make_df(spark, [("x", "p")] * 3 + [("y", "q")] * 5, "a string, b string")
    assert associations.chi_square(df, "a", "b").first() == pytest.approx((8, 8.0, 1))
    assert associations.chi_square(df.withColumn("b", lit("p")), "a", "b").first() == (
        8,
        0.0,
        0,
    )


def test_evaluation_metrics_match_hand_computed_values(spark):
    df = make_df(
        spark, [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.0), (1, None)], "y int, s double"
    )
    assert evaluation.ranking_metrics(df, "y", "s").first() == pytest.approx(
        (4, 2, 3.5 / 4, (1 + 2 / 3) / 2)
    )
    bands = (
        evaluation.calibration_curve(df, "y", "s", bands=2)
        .orderBy("band")
        .drop("gap")
        .collect()
    )
    assert bands == [(1, 1, 0.0, 0.0), (2, 3, 2 / 3, 2 / 3)]
