"""Incrementally maintain a table of exposure outcomes from new and late-arriving events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from perkwise.functions.clock import from_month_index
from perkwise.functions.numbers import sum_or_zero
from perkwise.loads.archive import WINDOW_SPAN, ActivityArchive
from perkwise.loads.arrivals import LandingZone, batch_number, select_log_rows
from perkwise.loads.vicinity import BatchScope
from perkwise.operators.campaign import offer_outcomes
from perkwise.sources.batch_tables import BatchLog, KeyedTable, never_void


class OutcomeStore:
    """Outcomes keyed by ``exposure_id``, equivalent to a full recomputation after every batch.

    Each batch recomputes only the windows it can affect and upserts only the outcomes that changed.
    ``changed_in``, ``is_new`` and ``earlier_completed_ts`` describe a row's latest change.
    """

    SCHEMA = (
        "exposure_id bigint, user_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, reward bigint, "
        "window_spend decimal(22,2), completed boolean, completed_ts timestamp_ntz, completed_by bigint, "
        "reward_paid bigint, changed_in bigint, is_new boolean, earlier_completed_ts timestamp_ntz"
    )

    def __init__(
        self,
        offers: DataFrame,
        folder: str,
        is_void: Callable[[int], bool] = never_void,
    ):
        self.outcomes = KeyedTable(
            offers.sparkSession,
            f"{folder}/outcomes",
            self.SCHEMA,
            ["exposure_id"],
            span=WINDOW_SPAN,
            is_void=is_void,
        )
        self._archive = ActivityArchive(offers, f"{folder}/archive", is_void)

    def absorb(self, batch_id: int, exposures: DataFrame, purchases: DataFrame) -> None:
        """Apply a batch of exposures and purchases. Replaying a committed batch is a no-op."""
        if self.outcomes.has(batch_id):
            return
        self._archive.add(batch_id, exposures, purchases)
        windows = self._archive.touched_windows(self.outcomes.last_batch())
        result = struct("window_spend", "completed_ts", "completed_by")
        scope = BatchScope(windows, *WINDOW_SPAN)
        stored = scope.current_rows(self.outcomes)
        changed = (
            offer_outcomes(self._archive.campaign(windows, scope))
            .join(
                stored.select("exposure_id", result.alias("earlier")),
                "exposure_id",
                "left",
            )
            .where(~result.eqNullSafe(col("earlier")))
        )
        audit_columns = {
            "changed_in": lit(batch_id),
            "is_new": col("earlier").isNull(),
            "earlier_completed_ts": col("earlier.completed_ts"),
        }
        self.outcomes.upsert(batch_id, changed.withColumns(audit_columns))


class MonthlyRefresh:
    """Loads one month of log rows per run into an ``OutcomeStore`` and records the completed runs.

    Late rows for an already processed month invalidate that run and all later ones. Those runs are
    reprocessed from the outcomes as of the end of the previous month. Each month therefore has one
    valid run, whose report does not depend on ingestion order.
    """

    RUN_SCHEMA = "run_month date, n_inserted bigint, n_revised bigint, completions bigint, reward_paid bigint"

    def __init__(self, offers: DataFrame, folder: str):
        self._inbox = LandingZone(
            offers.sparkSession, f"{folder}/inbox", ["exposures", "purchases"]
        )
        self._planned = self._plan()
        self.store = OutcomeStore(offers, folder, self._is_void)
        self._runs = BatchLog(
            offers.sparkSession,
            f"{folder}/runs",
            self.RUN_SCHEMA,
            is_void=self._is_void,
        )

    def catch_up(self, exposures: DataFrame, purchases: DataFrame) -> None:
        """Ingest new log rows and process all pending runs."""
        self._inbox.take_in(exposures=exposures, purchases=purchases)
        self._planned = self._plan()
        for batch_id, month in self._planned.items():
            if not self._runs.has(batch_id):
                events = self._inbox.arrived_in([month])
                self.store.absorb(
                    batch_id,
                    select_log_rows("exposures", events),
                    select_log_rows("purchases", events),
                )
                self._runs.append(batch_id, self._net_changes(batch_id, month))

    def report(self) -> DataFrame:
        """Return each run's cumulative table totals and its counts of inserted and revised outcomes."""
        cumulative_window = Window.orderBy("batch")
        return self._runs.read().select(
            "run_month",
            F.sum("n_inserted").over(cumulative_window).alias("n_exposures"),
            F.sum("completions").over(cumulative_window).alias("completions"),
            F.sum("reward_paid").over(cumulative_window).alias("reward_paid"),
            "n_inserted",
            "n_revised",
        )

    def _plan(self) -> dict[int, int]:
        """Map the batch ID of each valid run to its month, in ascending batch order."""
        ingestion_by_month: dict[int, int] = {}
        for ingestion_id, months in self._inbox.months().items():
            ingestion_by_month |= {
                month: ingestion_id
                for month in [*ingestion_by_month, *months]
                if months and month >= months[0]
            }
        return {
            batch_number(ingestion_id, month): month
            for month, ingestion_id in sorted(ingestion_by_month.items())
        }

    def _is_void(self, batch_id: int) -> bool:
        return batch_id not in self._planned

    def _net_changes(self, batch_id: int, month: int) -> DataFrame:
        def not_null_flag(name: str) -> Column:
            return col(name).isNotNull().cast("int")

        completion_delta = not_null_flag("completed_ts") - not_null_flag(
            "earlier_completed_ts"
        )
        is_revised = ~col("is_new") & ~col("completed_ts").eqNullSafe(
            col("earlier_completed_ts")
        )
        written = self.store.outcomes.written_after(batch_id - 1)
        changes = written.where(col("changed_in") == col("batch"))
        return changes.agg(
            lit(from_month_index(month)).alias("run_month"),
            count_if("is_new").alias("n_inserted"),
            count_if(is_revised).alias("n_revised"),
            sum_or_zero(completion_delta).alias("completions"),
            sum_or_zero(completion_delta * col("reward")).alias("reward_paid"),
        )
