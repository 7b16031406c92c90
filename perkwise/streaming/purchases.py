"""Live tables built from the purchase stream. Late purchases are counted at their event time, never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, window

from perkwise.functions.clock import interval
from perkwise.functions.numbers import money_sum
from perkwise.loads.activity import is_late
from perkwise.loads.vicinity import BatchScope
from perkwise.operators.islands import assign_island_ids
from perkwise.scale.hot_keys import find_hot_keys
from perkwise.scale.lanes import KeySubset, apply_by_key_subset
from perkwise.sources.storage import checkpoint
from perkwise.streaming.live_table import LogAggregate, LogSummary

VISIT_GAP = "30 minutes"


def _to_purchase_spans(purchases: DataFrame) -> DataFrame:
    """Convert each purchase with a non-null user, timestamp and amount to a single-purchase time span."""
    ts = col("ts")
    span_columns = {
        "first_ts": ts,
        "last_ts": ts,
        "n_purchases": lit(1),
        "spend": col("amount"),
    }
    valid_purchases = purchases.dropna(subset=["user_id", "ts", "amount"])
    return valid_purchases.withColumns(span_columns).select(
        "user_id", "purchase_id", *span_columns
    )


def _span_aggregates() -> dict[str, Column]:
    return {
        "first_ts": F.min("first_ts"),
        "last_ts": F.max("last_ts"),
        "n_purchases": F.sum("n_purchases"),
        "spend": money_sum("spend"),
    }


class HourlyRevenue(LogAggregate):
    """Purchases, revenue, refunds and late arrivals per hourly tumbling window, including anonymous sales."""

    LOG = "purchases"
    SCHEMA = "hour_start timestamp_ntz, n_purchases bigint, revenue decimal(22,2), n_refunds bigint, n_late bigint"
    KEYS = ("hour_start",)

    def _rows(self, events: DataFrame) -> DataFrame:
        return events.dropna(subset=["ts", "amount"]).select(
            window("ts", "1 hour")["start"].alias("hour_start"),
            lit(1).alias("n_purchases"),
            col("amount").alias("revenue"),
            (col("amount") < 0).cast("int").alias("n_refunds"),
            is_late("ts").cast("int").alias("n_late"),
        )

    def _aggregates(self) -> dict[str, Column]:
        counts = {name: F.sum(name) for name in ("n_purchases", "n_refunds", "n_late")}
        return counts | {"revenue": money_sum("revenue")}


class UserTotals(LogAggregate):
    """Per-user purchase count and spend (including refunds), first and last timestamps, and latest amount."""

    LOG = "purchases"
    SCHEMA = (
        "user_id bigint, n_purchases bigint, spend decimal(22,2), first_ts timestamp_ntz, "
        "last_ts timestamp_ntz, last_amount decimal(12,2), last_id bigint"
    )
    KEYS = ("user_id",)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_id")

    def _rows(self, events: DataFrame) -> DataFrame:
        return (
            _to_purchase_spans(events)
            .withColumn("last_amount", col("spend"))
            .withColumnRenamed("purchase_id", "last_id")
        )

    def _aggregates(self) -> dict[str, Column]:
        latest_values = {
            name: max_by(name, struct("last_ts", "last_id"))
            for name in ("last_amount", "last_id")
        }
        return _span_aggregates() | latest_values


class PurchaseVisits(LogSummary):
    """Each user's purchases sessionized into visits, which end after more than 30 minutes of inactivity.

    Spark's session windows would need a watermark, which drops late purchases, and would process a
    shared account (a hot key) in one task. Instead, each batch is merged with the adjacent stored visits.
    """

    LOG = "purchases"
    SCHEMA = "user_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_purchases bigint, spend decimal(22,2)"
    KEYS = ("user_id", "first_ts")
    SPAN = ("first_ts", "last_ts")

    def _add(self, batch_id: int, events: DataFrame) -> None:
        purchases = checkpoint(_to_purchase_spans(events))
        gap = interval(VISIT_GAP)
        scope = BatchScope(purchases, col("first_ts") - gap, col("last_ts") + gap)
        # A visit's time span only grows, so a filter that matches a stale version also matches the current one.
        existing_visits = checkpoint(scope.current_rows(self.table))
        spans = existing_visits.unionByName(purchases, allowMissingColumns=True)

        def sessionize(subset: KeySubset) -> DataFrame:
            return (
                assign_island_ids(
                    subset,
                    subset.gathered_rows(spans),
                    ["first_ts", "purchase_id"],
                    col("last_ts") + gap,
                )
                .groupBy("user_id", "island")
                .agg(*(expr.alias(name) for name, expr in _span_aggregates().items()))
            )

        self.table.replace(
            batch_id,
            existing_visits,
            apply_by_key_subset(find_hot_keys("user_id", spans), sessionize),
        )
