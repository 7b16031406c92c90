"""Load the raw exposure and purchase logs into clean tables, accounting for every row."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from perkwise.functions.clock import day_of, interval
from perkwise.functions.numbers import MONEY_TOTAL_TYPE
from perkwise.session import map_concurrently
from perkwise.sources.storage import checkpoint, exists
from perkwise.sources.tables import LOG_ID_COLUMNS, require_schema

LATE_AFTER = "24 hours"
LOADED_STATUSES = ("on_time", "late")


@dataclass(frozen=True)
class LogRules:
    """A log's event time column and the status assigned when each required column is null, checked in order."""

    time_column: str
    required: Mapping[str, str]


RULES = {
    "exposures": LogRules(
        "start_ts",
        {"user_id": "no_user", "start_ts": "no_time", "offer_id": "no_offer"},
    ),
    "purchases": LogRules(
        "ts", {"user_id": "no_user", "ts": "no_time", "amount": "no_amount"}
    ),
}


def is_late(time_column: str) -> Column:
    """Return whether the event was logged more than 24 hours after its event time."""
    return col("logged_ts") > col(time_column) + interval(LATE_AFTER)


def load_activity(
    exposures: DataFrame, purchases: DataFrame, output_dir: str
) -> DataFrame:
    """Append both logs to ``output_dir/clean/<log>`` and ``output_dir/quarantine/<log>``, and return the audit.

    Clean rows, including late arrivals, are partitioned by ``event_day``. Existing rows are skipped,
    so the load is idempotent and accepts overlapping input. The audit reports the distinct event
    count, dropped duplicate count and total amount per ``source``, ``logged_day`` and ``status``.
    """
    logs = {"exposures": exposures, "purchases": purchases}
    logs = {source: require_schema(df, source) for source, df in logs.items()}
    audits = map_concurrently(
        exposures.sparkSession,
        lambda source: _load(source, logs[source], output_dir),
        logs,
    )
    return reduce(DataFrame.union, audits)


def _load(source: str, df: DataFrame, output_dir: str) -> DataFrame:
    rules = RULES[source]
    status = coalesce(
        *(when(col(name).isNull(), status) for name, status in rules.required.items()),
        when(is_late(rules.time_column), "late").otherwise("on_time"),
    )
    events = checkpoint(df.groupBy(*df.columns).agg((count("*") - 1).alias("n_copies")))
    events = events.withColumns({"status": status, "logged_day": day_of("logged_ts")})

    is_valid = col("status").isin(*LOADED_STATUSES)
    clean = events.where(is_valid).select(
        *df.columns, "status", day_of(rules.time_column).alias("event_day")
    )
    _append_new_rows(
        clean, f"{output_dir}/clean/{source}", LOG_ID_COLUMNS[source], "event_day"
    )
    rejected = events.where(~is_valid).select(*df.columns, "status")
    _append_new_rows(
        rejected, f"{output_dir}/quarantine/{source}", LOG_ID_COLUMNS[source], "status"
    )

    amount = F.sum("amount") if "amount" in df.columns else lit(None)
    return events.groupBy(lit(source).alias("source"), "logged_day", "status").agg(
        count("*").alias("n_events"),
        F.sum("n_copies").alias("n_copies"),
        amount.cast(MONEY_TOTAL_TYPE).alias("amount"),
    )


def _append_new_rows(
    df: DataFrame, path: str, id_column: str, partition_column: str
) -> None:
    """Append rows whose ids are not already in the table, scanning only the affected partitions."""
    spark = df.sparkSession
    if exists(spark, path):
        affected_partitions = [
            value for (value,) in df.select(partition_column).distinct().collect()
        ]
        existing = (
            spark.read.schema(df.schema)
            .parquet(path)
            .where(col(partition_column).isin(affected_partitions))
        )
        df = df.join(existing, id_column, "anti")
    # Rebalance so that small partitions get a single file and large ones are split across tasks.
    df.hint("rebalance", partition_column).write.mode("append").partitionBy(
        partition_column
    ).parquet(path)
