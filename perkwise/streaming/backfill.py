"""Backfill a live table from archived logs, regardless of their file layout.

A log that only grows by complete new files needs no landing zone: pass it to ``read_log_stream``.
"""

from pyspark.sql import DataFrame

from perkwise.loads.arrivals import LandingZone
from perkwise.streaming.live_table import MAX_BATCH_BYTES, LiveTable

MONTHS_PER_BATCH = 2


def backfill(
    live_table: LiveTable, months: int = MONTHS_PER_BATCH, **logs: DataFrame
) -> DataFrame:
    """Replay the named logs by arrival time, about ``months`` months per batch, and return the updated table.

    Rerunning resumes an interrupted backfill and ingests all rows added to the logs since the last run.
    """
    landing_zone = LandingZone(
        live_table.spark, f"{live_table.folder}/inbox", list(logs)
    )
    landing_zone.take_in(months, **logs)
    n_periods = len(
        {
            month // months
            for load_months in landing_zone.months().values()
            for month in load_months
        }
    )
    if n_periods:
        live_table.start(
            landing_zone.stream(n_periods, MAX_BATCH_BYTES)
        ).awaitTermination()
    return live_table.read()
