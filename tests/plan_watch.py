"""Capture the physical plans of a job's intermediate actions, which its final DataFrame no longer shows."""

from collections import defaultdict
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

JOB_PROPERTY = "perkwise.tests.job"
ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")


def get_physical_operators(df: DataFrame) -> set[str]:
    """Return the operator names in the DataFrame's physical plan."""
    lines = (
        df._jdf.queryExecution()
        .sparkPlan()
        .treeString(False, False, 1, False, False)
        .splitlines()
    )
    return {line.lstrip(" :+-!*").split(" ")[0].split("(")[0] for line in lines}


def uses_python(operators: set[str]) -> bool:
    """Return whether any of the operators processes rows in Python."""
    return any(
        keyword in name
        for name in operators
        for keyword in ("Python", "Pandas", "Arrow")
    )


@contextmanager
def watching_plans(spark: SparkSession):
    """Record the operators of each action and Parquet write, keyed by the calling thread's ``JOB_PROPERTY``."""
    operators_by_job = defaultdict(set)
    df_class = type(spark.range(0))

    def wrap_action(action, get_df):
        def wrapper(self, *args, **kwargs):
            result = action(self, *args, **kwargs)
            operators_by_job[spark.sparkContext.getLocalProperty(JOB_PROPERTY)].update(
                get_physical_operators(get_df(self))
            )
            return result

        return wrapper

    with ExitStack() as patches:
        for name in ACTIONS:
            patches.enter_context(
                patch.object(
                    df_class, name, wrap_action(getattr(df_class, name), lambda df: df)
                )
            )
        wrapped_write = wrap_action(DataFrameWriter.parquet, lambda writer: writer._df)
        patches.enter_context(patch.object(DataFrameWriter, "parquet", wrapped_write))
        yield operators_by_job


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by its file scans. The query must not shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
