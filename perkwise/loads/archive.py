"""Window and purchase history for incremental jobs that update earlier results as events arrive."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perkwise.loads.vicinity import BatchScope
from perkwise.operators.campaign import Campaign
from perkwise.operators.catalog import usable_offers
from perkwise.operators.windows import attach_terms
from perkwise.session import map_concurrently
from perkwise.sources.batch_tables import BatchLog, never_void
from perkwise.sources.storage import checkpoint

WINDOW_SCHEMA = (
    "exposure_id bigint, user_id bigint, offer_id string, offer_type string, reward bigint, "
    "difficulty bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"
)
WINDOW_SPAN = ("start_ts", "end_ts")
PURCHASE_SCHEMA = (
    "purchase_id bigint, user_id bigint, ts timestamp_ntz, amount decimal(12,2)"
)


class ActivityArchive:
    """Append-only logs of valid windows and of purchases. Duplicates are stored but ignored on read.

    Offer terms are fixed when a window is written, so the catalog may add offers but must not modify them.
    """

    def __init__(
        self,
        offers: DataFrame,
        base_dir: str,
        is_void: Callable[[int], bool] = never_void,
    ):
        self._spark = offers.sparkSession
        self._offers = offers
        self.windows = BatchLog(
            self._spark, f"{base_dir}/windows", WINDOW_SCHEMA, WINDOW_SPAN, is_void
        )
        self.purchases = BatchLog(
            self._spark, f"{base_dir}/purchases", PURCHASE_SCHEMA, ("ts", "ts"), is_void
        )

    @cached_property
    def _catalog(self) -> DataFrame:
        return checkpoint(usable_offers(self._offers).drop("channels"))

    def add(self, batch_id: int, exposures: DataFrame, purchases: DataFrame) -> None:
        """Append one batch to both logs."""
        batch = {
            self.windows: attach_terms(exposures, self._catalog),
            self.purchases: purchases.where(col("ts").isNotNull()),
        }
        map_concurrently(
            self._spark, lambda log: log.append(batch_id, batch[log]), batch
        )

    def touched_windows(self, last_batch_id: int | None) -> DataFrame:
        """Return windows added after ``last_batch_id``, plus earlier ones that may contain a purchase added since."""
        if last_batch_id is None:
            return self.windows.read()
        scope = BatchScope(self.purchases.read(first=last_batch_id + 1), "ts", "ts")
        return self.windows.read(first=last_batch_id + 1).unionByName(
            scope.rows(self.windows, last=last_batch_id)
        )

    def campaign(self, windows: DataFrame, scope: BatchScope | None = None) -> Campaign:
        """Build a campaign from the windows and all purchases within their scope."""
        scope = scope or BatchScope(windows, *WINDOW_SPAN)
        return Campaign.from_windows(windows, scope.rows(self.purchases))
