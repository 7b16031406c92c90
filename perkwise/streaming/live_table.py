"""Shared components for streaming jobs: log ingestion, deduplication and exactly-once writes.

Spark's checkpoint ensures that a retried batch contains the same rows, and the stored tables skip
batch ids they have already committed. Together these prevent data loss and duplicates on restart.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from perkwise.functions.clock import day_of
from perkwise.loads.vicinity import BatchScope
from perkwise.session import run_concurrently
from perkwise.sources.batch_tables import BatchLog, KeyedTable
from perkwise.sources.tables import LOG_ID_COLUMNS, SCHEMAS

MAX_BATCH_BYTES = 64 << 30


def read_log_stream(
    spark: SparkSession, path: str, table: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # By default Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path, recursiveFileLookup=True)


class LiveTable(ABC):
    """A table under ``folder`` that is maintained by a streaming query.

    By default the query processes all available data and stops. Set ``every`` to a trigger interval
    (such as ``"1 minute"``) to keep it running.
    """

    SCHEMA: str
    KEYS: tuple[str, ...]
    SPAN: tuple[str, str] | None = None

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @cached_property
    def table(self) -> KeyedTable:
        """The target table. A batch is complete once it is committed here."""
        return KeyedTable(
            self.spark, f"{self.folder}/table", self.SCHEMA, self.KEYS, span=self.SPAN
        )

    def start(self, stream: DataFrame, *other_streams: DataFrame) -> StreamingQuery:
        """Start or resume the query. Multiple streams are unioned and share one checkpoint."""
        for other in other_streams:
            stream = stream.unionByName(other, allowMissingColumns=True)
        writer = stream.writeStream.trigger(**self._trigger).foreachBatch(
            self._apply_once
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch to ``table``."""

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch is replayed if the job stopped between the table's commit and Spark's.
        if not self.table.has(batch_id):
            self._apply(batch_id, batch_df)


class LogSummary(LiveTable):
    """A live table that processes each event of the log ``LOG`` exactly once.

    Events and duplicates may arrive arbitrarily late. The seen ids would outgrow the state store, so they are
    stored in Parquet by log date. Duplicates share that date, so a batch only reads ids for the dates it contains.
    """

    LOG: str

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        super().__init__(spark, folder, every)
        schema = f"{LOG_ID_COLUMNS[self.LOG]} bigint, logged_on timestamp_ntz"
        self._seen = BatchLog(
            spark, f"{folder}/seen", schema, span=("logged_on", "logged_on")
        )

    @abstractmethod
    def _add(self, batch_id: int, events: DataFrame) -> None:
        """Add new, already deduplicated events to ``table``."""

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        events = batch_df.withColumn(
            "logged_on", day_of("logged_ts").cast("timestamp_ntz")
        )

        def deduplicate() -> DataFrame:
            if self.table.last_batch() is None:
                return batch_df.distinct()
            date_ranges = BatchScope(events, "logged_on", "logged_on").stretches
            return batch_df.distinct().join(
                self._seen.read(last=batch_id - 1, during=date_ranges),
                LOG_ID_COLUMNS[self.LOG],
                "anti",
            )

        new_events, _ = run_concurrently(
            self.spark, deduplicate, lambda: self._seen.append(batch_id, events)
        )
        self._add(batch_id, new_events)


class LogAggregate(LogSummary):
    """An incremental aggregation that merges each batch's partial aggregates into the stored table."""

    @abstractmethod
    def _rows(self, events: DataFrame) -> DataFrame:
        """Convert events to partial aggregate rows with the table's columns."""

    @abstractmethod
    def _aggregates(self) -> dict[str, Column]:
        """Return each column's aggregate expression for merging rows with the same key."""

    def _add(self, batch_id: int, events: DataFrame) -> None:
        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.KEYS).agg(
                *(expr.alias(name) for name, expr in self._aggregates().items())
            )

        self.table.merge(batch_id, self._rows(events), aggregate_by_key)
