"""Match offers to purchases to compute the spend in each window and which offers were completed.

An offer is *completed* by the first purchase in its window, in ``(ts, purchase_id)`` order, at which
the running total reaches the difficulty. Refunds lower the total but never undo a completion, and
informational offers never complete. A purchase counts toward every window of its user that
contains it, so window spend adds up to more than revenue; see ``attribution`` to avoid double counting.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    try_multiply,
    when,
)

from perkwise.functions.numbers import from_cents, to_cents
from perkwise.functions.terms import null_as_false, is_rewarded
from perkwise.operators.catalog import usable_offers
from perkwise.operators.ledgers import IndexedLedger, JoinedLedger
from perkwise.operators.windows import attach_terms
from perkwise.scale.hot_keys import HotKeys, find_hot_keys
from perkwise.scale.lanes import KeySubset, apply_by_key_subset

WINDOW_COLUMNS = ("exposure_id", "user_id", "start_ts", "end_ts")


@dataclass(frozen=True)
class Campaign:
    """Offer windows together with the purchase log; the input to most campaign operators.

    Both DataFrames may still contain duplicates; they are removed in the shuffle that an operator needs anyway.
    ``busy`` holds the hot keys: users with too many rows for one task.
    """

    windows: DataFrame
    purchases: DataFrame
    busy: HotKeys

    @classmethod
    def from_logs(
        cls, offers: DataFrame, exposures: DataFrame, purchases: DataFrame
    ) -> "Campaign":
        """Validate the catalog and apply it to the raw logs, dropping the unusable exposures."""
        return cls.from_catalog(usable_offers(offers), exposures, purchases)

    @classmethod
    def from_catalog(
        cls, catalog: DataFrame, exposures: DataFrame, purchases: DataFrame
    ) -> "Campaign":
        """Apply a catalog of usable offers to the raw logs."""
        return cls(
            attach_terms(exposures, catalog),
            purchases,
            find_hot_keys("user_id", exposures, purchases),
        )

    @classmethod
    def from_windows(cls, windows: DataFrame, purchases: DataFrame) -> "Campaign":
        """Build a campaign from windows already produced by ``attach_terms``."""
        return cls(windows, purchases, find_hot_keys("user_id", windows, purchases))

    def where(self, condition: Column) -> "Campaign":
        """Return the campaign with only the windows that meet the condition."""
        return replace(self, windows=self.windows.where(condition))

    def until(self, cutoff: Column) -> "Campaign":
        """Return the campaign with only the exposures and purchases strictly before ``cutoff``."""
        started = self.where(col("start_ts") < cutoff)
        return replace(started, purchases=self.purchases.where(col("ts") < cutoff))

    def with_columns(self, columns: Mapping[str, Column]) -> "Campaign":
        """Return the campaign with additional columns on its windows."""
        return replace(self, windows=self.windows.withColumns(dict(columns)))

    def rewarded(self) -> "Campaign":
        """Return the campaign without its informational offers."""
        return self.where(is_rewarded())

    def with_users(self, df: DataFrame, users: DataFrame) -> DataFrame:
        """Left-join per-exposure rows to a per-user table, salting the hot keys."""
        return self.busy.salted_join(
            df, users, ["user_id"], "left", scatter_by="exposure_id"
        )

    def measure(
        self, *extra_cols: str, lookbacks: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return one row per window with ``exposure_id``, ``user_id``, its timestamps, ``extra_cols`` and:

        - ``window_count`` and ``window_spend``, over the non-null amounts in the window;
        - ``peak_spend`` and ``largest_amount``: the highest running total and amount, else null;
        - ``completed``, ``completed_ts`` and ``completed_by``, the id of the completing purchase;
        - ``<name>_count`` and ``<name>_spend`` from each ``lookbacks`` timestamp up to the window start.
        """
        lookbacks = lookbacks or {}
        target_cents = when(is_rewarded(), try_multiply("difficulty", lit(100))).alias(
            "target"
        )
        windows = self.windows.select(
            *dict.fromkeys((*WINDOW_COLUMNS, *extra_cols)), target_cents
        )
        purchases = self.purchases.where(col("amount").isNotNull()).select(
            "purchase_id", "user_id", "ts", to_cents("amount").alias("cents")
        )
        metrics = apply_by_key_subset(
            self.busy,
            lambda subset: _build_ledger(subset, windows, purchases).measure(lookbacks),
        )
        span_names = ["window", *lookbacks]
        return metrics.select(
            *windows.columns[:-1],
            *(f"{name}_count" for name in span_names),
            *(
                from_cents(col(f"{name}_cents")).alias(f"{name}_spend")
                for name in span_names
            ),
            from_cents(col("peak_cents")).alias("peak_spend"),
            from_cents(col("largest_cents")).alias("largest_amount"),
            null_as_false(col("peak_cents") >= col("target")).alias("completed"),
            col("reached_ts").alias("completed_ts"),
            col("reached_by").alias("completed_by"),
        )


def _build_ledger(
    subset: KeySubset, windows: DataFrame, purchases: DataFrame
) -> JoinedLedger | IndexedLedger:
    ledger_cls = IndexedLedger if subset.is_hot else JoinedLedger
    return ledger_cls(
        subset.distinct_rows(windows),
        subset.distinct_rows(purchases.where(col("ts").isNotNull())),
    )


def window_purchases(campaign: Campaign) -> DataFrame:
    """Return one row per window and purchase made by its user within it, regardless of amount."""
    windows = campaign.windows.select(*WINDOW_COLUMNS)
    purchases = campaign.purchases.select("purchase_id", "user_id", "ts", "amount")
    pairs = apply_by_key_subset(
        campaign.busy, lambda subset: _build_ledger(subset, windows, purchases).pairs()
    )
    return pairs.select("exposure_id", *purchases.columns)


def offer_outcomes(campaign: Campaign, *extra_cols: str) -> DataFrame:
    """Return the ``Campaign.measure`` columns plus ``reward`` and ``reward_paid``, paid once on completion."""
    metrics = campaign.measure("reward", *extra_cols)
    return metrics.withColumn(
        "reward_paid", when(col("completed"), col("reward")).otherwise(0)
    )


def response_aggregates() -> list[Column]:
    """Return aggregates over outcomes: ``n_exposures``, ``completions``, ``completion_rate``, ``reward_paid``."""
    return [
        count("*").alias("n_exposures"),
        count_if("completed").alias("completions"),
        try_divide(count_if("completed"), count("*")).alias("completion_rate"),
        F.sum("reward_paid").alias("reward_paid"),
    ]


def campaign_summary(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate exposures, completions and reward cost per group of outcomes."""
    return outcomes.groupBy(*group_cols).agg(*response_aggregates())
