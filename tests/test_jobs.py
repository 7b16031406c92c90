"""Compare each job with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from perkwise.plans.registry import JOBS
from perkwise.plans.sql import has_sql, sql_for
from tests.plan_watch import JOB_PROPERTY, uses_python, watching_plans
from tests.sql_check import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# Fixture names for each scenario's Spark session and data directory.
SCENARIOS = {
    "realistic": ("spark", "tiny_dir"),
    "awkward": ("spark", "awkward_dir"),
    "skewed": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
CASES = [
    (scenario, name)
    for scenario in SCENARIOS
    for name in (JOBS if scenario == "empty" else JOBS_WITH_SQL)
]

CROSS_JOIN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin"}
# The only job that runs Python on executors, for block matrix multiplication.
MATRIX_JOB = "channel_removal_effects"


@pytest.fixture(scope="module")
def plans(spark):
    with watching_plans(spark) as operators_by_job:
        yield operators_by_job
    assert not any(
        CROSS_JOIN_OPERATORS & operators for operators in operators_by_job.values()
    )


@pytest.fixture(scope="module")
def runs(request, plans):
    """Run the selected cases concurrently, since query planning dominates runtime on small data."""

    def run_job(name, spark, data_dir):
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, name)
        return JOBS[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["scenario"], case["name"]): pool.submit(
                run_job,
                case["name"],
                *map(request.getfixturevalue, SCENARIOS[case["scenario"]])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job_output_and_query_plan(request, runs, plans, scenario, name):
    result = runs[scenario, name].result()
    operators = set(plans[name])
    assert operators and not operators & CROSS_JOIN_OPERATORS
    assert name == MATRIX_JOB or not uses_python(operators)
    if has_sql(name):
        assert_same_rows(
            result,
            run_sql(sql_for(name), request.getfixturevalue(SCENARIOS[scenario][1])),
        )
    else:
        assert result.num_rows == (6 if name == "profile_columns_approx" else 0)
