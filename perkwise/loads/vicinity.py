"""Prune stored history to the rows a new batch can affect, so batch cost does not grow with history size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from perkwise.functions.clock import clamp_timestamp, month_of
from perkwise.sources.batch_tables import BatchLog, KeyedTable
from perkwise.sources.storage import is_broadcastable

# Above this limit, adjacent time ranges are merged to keep the filter predicate short.
MAX_TIME_RANGES = 16


class BatchScope:
    """The time ranges and users affected by a batch.

    Ranges are tracked per start month, so one very late row does not force a scan of all history
    after it. The filters are conservative: they may keep extra rows but never drop required ones.
    """

    def __init__(self, batch: DataFrame, first: Column | str, last: Column | str):
        spans = batch.select(
            clamp_timestamp(first).alias("first"), clamp_timestamp(last).alias("last")
        )
        monthly_ranges = sorted(
            spans.groupBy(month_of("first"))
            .agg(F.min("first"), F.max("last"))
            .collect()
        )
        step = len(monthly_ranges) // MAX_TIME_RANGES + 1
        self.stretches = [
            (
                monthly_ranges[start][1],
                max(end_ts for *_, end_ts in monthly_ranges[start : start + step]),
            )
            for start in range(0, len(monthly_ranges), step)
        ]
        self._batch = batch

    def of_its_users(self, stored: DataFrame) -> DataFrame:
        """Filter ``stored`` to the batch's users if only they are broadcastable; otherwise return it unchanged."""
        users = self._batch.select("user_id")
        if is_broadcastable(stored) or not is_broadcastable(users):
            return stored
        return stored.join(broadcast(users), "user_id", "semi").select(*stored.columns)

    def rows(self, log: BatchLog, last: float = float("inf")) -> DataFrame:
        """Read the in-scope rows of a log, up to batch ``last``."""
        return self.of_its_users(log.read(last=last, during=self.stretches))

    def current_rows(self, table: KeyedTable) -> DataFrame:
        """Read the in-scope rows of a keyed table."""
        return table.read(self.of_its_users, self.stretches)
