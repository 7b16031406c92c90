"""Live tables for the offer catalog, exposures and user responses."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, window

from perkwise.functions.clock import day_of, timestamp_ntz_lit
from perkwise.functions.terms import TERMS, null_as_false
from perkwise.loads.archive import ActivityArchive
from perkwise.loads.arrivals import select_log_rows
from perkwise.loads.catalog import CatalogStore
from perkwise.loads.outcomes import OutcomeStore
from perkwise.operators.catalog import usable_offers
from perkwise.sources.batch_tables import BatchLog, KeyedTable
from perkwise.streaming.live_table import LiveTable, LogAggregate


class LiveCatalog(LiveTable):
    """The latest terms and delivery count of each offer; files may arrive out of order."""

    @cached_property
    def store(self) -> CatalogStore:
        return CatalogStore(self.spark, self.folder)

    @property
    def table(self) -> KeyedTable:
        return self.store.offers

    def read(self) -> DataFrame:
        offers = self.table.read().withColumnRenamed(
            "delivered_ts", "last_delivered_ts"
        )
        return offers.select(
            "id", "n_lines", "first_delivered_ts", "last_delivered_ts", *TERMS
        )

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.store.merge(batch_id, batch_df)


class WeeklyExposures(LogAggregate):
    """Valid exposure counts and promised rewards per offer type, in 7-day windows that slide daily at midnight."""

    LOG = "exposures"
    SCHEMA = "span_start timestamp_ntz, offer_type string, n_exposures bigint, reward_promised bigint"
    KEYS = ("span_start", "offer_type")

    def __init__(self, offers: DataFrame, folder: str, every: str | None = None):
        super().__init__(offers.sparkSession, folder, every)
        self._catalog = usable_offers(offers).withColumnRenamed("id", "offer_id")

    def _rows(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate to avoid join skew: even a high-volume offer has only one row per day.
        day_start = day_of("start_ts").cast("timestamp_ntz").alias("midnight")
        daily_counts = (
            events.dropna(subset=["user_id", "start_ts"])
            .groupBy("offer_id", day_start)
            .count()
        )
        return self._catalog.join(daily_counts, "offer_id").select(
            window("midnight", "7 days", "1 day")["start"].alias("span_start"),
            "offer_type",
            col("count").alias("n_exposures"),
            (col("count") * col("reward")).alias("reward_promised"),
        )

    def _aggregates(self) -> dict[str, Column]:
        return {name: F.sum(name) for name in ("n_exposures", "reward_promised")}


def _split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined batch into exposures and purchases."""
    return select_log_rows("exposures", events), select_log_rows("purchases", events)


class RewardLedger(LiveTable):
    """One reward per completed exposure, with the purchase that completed it. Consumes exposures and purchases.

    Progress on open offers is persisted in tables because a shared account would overflow per-user
    streaming state. Late purchases and refunds update the ledger retroactively.
    """

    def __init__(self, offers: DataFrame, folder: str, every: str | None = None):
        super().__init__(offers.sparkSession, folder, every)
        self.store = OutcomeStore(offers, folder)

    @property
    def table(self) -> KeyedTable:
        return self.store.outcomes

    def read(self) -> DataFrame:
        completed = (
            self.table.read()
            .where("completed")
            .withColumnRenamed("completed_by", "purchase_id")
        )
        return completed.select(
            "exposure_id", "user_id", "purchase_id", "completed_ts", "reward_paid"
        )

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.store.absorb(batch_id, *_split_events(batch_df))


class UnansweredExposures(LiveTable):
    """Exposures whose window expired without a positive purchase, for follow-up. Consumes exposures and purchases.

    Expiry is measured in event time, using the latest purchase timestamp seen. A late-arriving
    qualifying purchase removes its exposure from the table.
    """

    SCHEMA = "exposure_id bigint, user_id bigint, offer_id string, end_ts timestamp_ntz"
    KEYS = ("exposure_id",)

    def __init__(self, offers: DataFrame, folder: str, every: str | None = None):
        super().__init__(offers.sparkSession, folder, every)
        self._archive = ActivityArchive(offers, f"{folder}/archive")
        self._clock = BatchLog(self.spark, f"{folder}/clock", "latest_ts timestamp_ntz")

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        exposures, purchases = _split_events(batch_df)
        self._archive.add(batch_id, exposures, purchases.where(col("amount") > 0))
        previous_ts, current_ts = self._advance_clock(batch_id, purchases)

        was_expired = null_as_false(col("end_ts") <= timestamp_ntz_lit(previous_ts))
        is_expired = col("end_ts") <= timestamp_ntz_lit(current_ts)
        overlapping_windows = self._archive.windows.read(
            during=[(previous_ts or datetime.min, current_ts or datetime.min)]
        )
        reopened_windows = self._archive.touched_windows(self.table.last_batch()).where(
            was_expired
        )
        windows_to_evaluate = overlapping_windows.where(
            ~was_expired & is_expired
        ).unionByName(reopened_windows)
        has_purchase = col("window_count") > 0
        changes = (
            self._archive.campaign(windows_to_evaluate)
            .measure("offer_id")
            .where(~has_purchase | was_expired)
        )
        self.table.upsert(batch_id, changes, removed=has_purchase)

    def _advance_clock(
        self, batch_id: int, purchases: DataFrame
    ) -> tuple[datetime | None, datetime | None]:
        """Record the latest purchase timestamp and return its values before and after this batch."""

        def read_latest_ts(as_of_batch: int | None) -> datetime | None:
            return (
                None
                if as_of_batch is None
                else self._clock.read(as_of_batch, as_of_batch).first().latest_ts
            )

        previous_ts = read_latest_ts(self.table.last_batch())
        self._clock.append(
            batch_id,
            purchases.agg(
                greatest(F.max("ts"), timestamp_ntz_lit(previous_ts)).alias("latest_ts")
            ),
        )
        return previous_ts, read_latest_ts(batch_id)
