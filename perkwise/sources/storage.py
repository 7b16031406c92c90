"""Shared storage for checkpoints and job output.

Executors can be lost at any time, so data that must outlive a task is written to the directory
configured in ``spark.checkpoint.dir``. Nothing here deletes or overwrites a file.
"""

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Approximate ratio of in-memory size to compressed checkpoint file size.
CHECKPOINT_EXPANSION = 5
_NON_EXPANDING_OPERATORS = {
    "Aggregate",
    "Filter",
    "Project",
    "Sort",
    "Union",
    "Window",
    "WindowGroupLimit",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="perkwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def estimate_max_bytes(df: DataFrame) -> float:
    """Estimate an upper bound on the size of ``df`` in bytes (infinity if unknown) without running a job.

    Spark's own estimate does not account for operators that multiply rows, and checkpoints inherit it.
    Checkpoints are therefore measured on disk, and a plan with such an operator is unbounded until materialized.
    """
    return _estimate_plan_max_bytes(
        df.sparkSession, df._jdf.queryExecution().optimizedPlan()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are known to fit ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_max_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_plan_max_bytes(spark: SparkSession, plan) -> float:
    def get_stats_size(node) -> int:
        return int(str(node.stats().sizeInBytes()))

    node_name = plan.nodeName()
    children = plan.children()
    child_plans = [children.apply(i) for i in range(children.size())]
    if (
        node_name == "LogicalRDD"
        and (checkpoint_file := plan.rdd().getCheckpointFile()).isDefined()
    ):
        return CHECKPOINT_EXPANSION * folder_size(spark, checkpoint_file.get())[0]
    if not child_plans:
        return get_stats_size(plan)
    if node_name not in _NON_EXPANDING_OPERATORS:
        return math.inf
    size_ratio = max(get_stats_size(plan), 1) / max(
        sum(map(get_stats_size, child_plans)), 1
    )
    return size_ratio * sum(
        _estimate_plan_max_bytes(spark, child) for child in child_plans
    )


def partition_count(checkpointed_df: DataFrame) -> int:
    """Return the number of partitions of a checkpointed DataFrame without running a job."""
    return checkpointed_df._jdf.queryExecution().toRdd().getNumPartitions()


def output_folder(
    spark: SparkSession, requested_path: str | None, job_name: str
) -> str:
    """Return the directory for a job's tables and models, defaulting to a new path in shared storage."""
    return (
        requested_path
        or f"{shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def _file_system(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _file_system(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def set_sequential_mtimes(spark: SparkSession, pattern: str) -> None:
    """Set the modification times of matching files 1 ms apart in path order, if the file system supports it."""
    fs, hadoop_path = _file_system(spark, pattern)
    statuses = sorted(
        fs.globStatus(hadoop_path) or (), key=lambda status: status.getPath().toString()
    )
    min_mtime = min((status.getModificationTime() for status in statuses), default=0)
    for mtime, status in enumerate(statuses, min_mtime):
        fs.setTimes(status.getPath(), mtime, -1)


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a directory."""
    fs, hadoop_path = _file_system(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()
