"""Ingest rows from append-only logs exactly once, regardless of their arrival timestamps."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, split_part

from perkwise.sources.batch_tables import BatchLog
from perkwise.sources.storage import (
    checkpoint,
    set_sequential_mtimes,
    glob_paths,
    folder_size,
)
from perkwise.sources.tables import ARRIVAL_TIME_COLUMNS, LOG_ID_COLUMNS, SCHEMAS

# Larger than any month index, so batch IDs are unique and ordered by (ingestion, month).
_BATCHES_PER_INGESTION = 1_000_000


def batch_number(ingestion_id: int, month: int) -> int:
    """Return the batch ID for an ingestion and a month index."""
    return ingestion_id * _BATCHES_PER_INGESTION + month


def select_log_rows(table: str, events: DataFrame) -> DataFrame:
    """Filter a union of several logs to the rows from ``table``."""
    return events.where(col(LOG_ID_COLUMNS[table]).isNotNull())


class LandingZone:
    """A staging copy of source logs, partitioned by arrival month, that jobs read in batches.

    Each ingestion appends the rows with new IDs from all logs in a single commit. This fixes the contents
    and ID of every batch before any result is written, so a retry sees the same batch even if the logs
    have grown since.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[str]):
        (self._arrival,) = {ARRIVAL_TIME_COLUMNS[table] for table in tables}
        self._spark, self._folder = spark, folder
        self._schema = ", ".join(
            dict.fromkeys(
                column for table in tables for column in SCHEMAS[table].split(", ")
            )
        )
        self._log = BatchLog(
            spark, folder, self._schema, span=(self._arrival, self._arrival)
        )

    def take_in(self, months_per_batch: int = 1, **logs: DataFrame) -> None:
        """Append any rows from the given logs that have not been ingested yet."""
        if months_per_batch < 1:
            raise ValueError("a batch must cover at least one month")

        def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
            return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

        ingestion_id = len(self._log.batches())
        new_rows = union_all(logs.values())
        if ingestion_id:
            existing = self._log.read()
            new_rows = checkpoint(
                union_all(
                    log.join(existing, LOG_ID_COLUMNS[table], "anti")
                    for table, log in logs.items()
                )
            )
            if new_rows.isEmpty():
                return
        # Range-partition by arrival time so each micro-batch touches little of the history. The input
        # partition ID spreads out rows that share a timestamp, which avoids skew.
        ordered = new_rows.withColumn("split", spark_partition_id()).repartitionByRange(
            self._arrival, "split"
        )
        self._log.append(ingestion_id, ordered, f"by{months_per_batch}")
        # File streams read in modification-time order, but write tasks can finish in any order.
        set_sequential_mtimes(
            self._spark, f"{self._log.folder(ingestion_id)}/month=*/part-*"
        )

    def months(self) -> dict[int, list[int]]:
        """Map each ingestion ID to the arrival months of its rows."""
        return {
            ingestion_id: self._log.months(ingestion_id)
            for ingestion_id in self._log.batches()
        }

    def arrived_in(self, months: Collection[int]) -> DataFrame:
        """Return the rows that arrived in the given months, across all ingestions."""
        return self._log.read_months(months)

    def batches(self, after: int | None) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each batch after ``after``, ordered by ingestion and then by month."""
        for ingestion_id, label in self._log.batches().items():
            for _, period in groupby(
                self._log.months(ingestion_id),
                lambda month: month // int(label.removeprefix("by")),
            ):
                months = list(period)
                if after is None or batch_number(ingestion_id, months[-1]) > after:
                    batch_df = self._log.read_months(months, ingestion_id, ingestion_id)
                    yield batch_number(ingestion_id, months[-1]), batch_df.drop("batch")

    def stream(self, n_batches: int, max_bytes: int) -> DataFrame:
        """Stream the committed ingestions in about ``n_batches`` micro-batches, skipping files from failed writes."""
        n_bytes, n_files = folder_size(self._spark, self._folder)
        bytes_per_trigger = min(n_bytes // n_batches + n_bytes // n_files, max_bytes)
        reader = self._spark.readStream.schema(self._schema).option(
            "maxBytesPerTrigger", bytes_per_trigger
        )
        events = reader.parquet(self._folder, recursiveFileLookup=True)
        committed = [
            self._log.folder(ingestion_id).rpartition("/")[2]
            for ingestion_id in self._log.batches()
        ]
        # Skip the filter when possible: parsing each row's file path costs several times as much as reading the row.
        if len(glob_paths(self._spark, f"{self._folder}/batch=*/write=*")) == len(
            committed
        ):
            return events
        return events.where(
            split_part("_metadata.file_path", lit("/"), lit(-3)).isin(committed)
        ).select("*")
