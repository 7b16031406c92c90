"""Parquet tables written in numbered batches, for jobs that must tolerate restarts and replays.

Each batch is written to its own directory and is committed once Spark writes the ``_SUCCESS`` marker.
Batch writes are therefore atomic and idempotent, and no file is ever overwritten. A table supports
one writer at a time and any number of readers.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, year
from pyspark.sql.types import StructType

from perkwise.functions.clock import clamp_timestamp, timestamp_ntz_lit, to_month_index
from perkwise.sources.storage import checkpoint, glob_paths, is_broadcastable
from perkwise.sources.tables import create_literal_df

SNAPSHOT_EVERY = 16
_COMPLETE_WRITE = re.compile(r".*/(?P<write>write=(?P<label>\w+)-\w+)/_SUCCESS")

# Inclusive (start, end) timestamp pairs.
TimeRanges = Sequence[tuple[datetime, datetime]]


def never_void(batch_id: int) -> bool:
    """Treat every committed batch as valid."""
    return False


class BatchLog:
    """An append-only table. Reads include an extra ``batch`` column.

    ``span`` names each row's start and end timestamp columns. If set, rows are partitioned by month and
    sorted by day, so that time range reads skip the rest of the history. Parquet predicate pushdown works
    on dates, but not on ``timestamp_ntz``. Batches for which ``is_void`` returns True are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        span: tuple[str, str] | None = None,
        is_void: Callable[[int], bool] = never_void,
    ):
        self._spark = spark
        self._path = path
        self._span = span
        self._is_void = is_void
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        # Committed batches are immutable, so their directory listings are cached.
        self._writes: dict[int, re.Match] = {}
        self._months: dict[int, list[int]] = {}

    def batches(self) -> dict[int, str]:
        """Return the label of each committed, non-void batch, ordered by batch ID."""
        batch_ids = sorted(
            int(batch_dir.rpartition("=")[2])
            for batch_dir in glob_paths(self._spark, f"{self._path}/batch=*")
        )
        return {
            batch_id: self._writes[batch_id]["label"]
            for batch_id in batch_ids
            if self.has(batch_id) and not self._is_void(batch_id)
        }

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        if batch_id not in self._writes:
            for marker in glob_paths(
                self._spark, f"{self._path}/batch={batch_id}/write=*/_SUCCESS"
            ):
                self._writes[batch_id] = _COMPLETE_WRITE.fullmatch(marker)
        return batch_id in self._writes

    def months(self, batch_id: int) -> list[int]:
        """Return the indices of a committed batch's month partitions, which are based on row end times."""
        if batch_id not in self._months:
            month_dirs = glob_paths(self._spark, f"{self.folder(batch_id)}/month=*")
            self._months[batch_id] = sorted(
                int(month_dir.rpartition("=")[2]) for month_dir in month_dirs
            )
        return self._months[batch_id]

    def append(self, batch_id: int, df: DataFrame, label: str = "rows") -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if self.has(batch_id):
            return
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in self._fields]
        )
        if self._span:
            first_day, last_day = (
                clamp_timestamp(name).cast("date") for name in self._span
            )
            month = year(last_day) * 12 + F.month(last_day) - 1
            date_cols = {"first_day": first_day, "last_day": last_day, "month": month}
            writer = (
                typed_df.withColumns(date_cols)
                .sortWithinPartitions("month", "last_day")
                .write.partitionBy("month")
            )
        else:
            writer = typed_df.write
        output_dir = f"{self._path}/batch={batch_id}/write={label}-{uuid.uuid4().hex}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(output_dir)

    def read(
        self,
        first: int = 0,
        last: float = float("inf"),
        during: TimeRanges | None = None,
    ) -> DataFrame:
        """Read batches ``first`` through ``last``, optionally only rows that overlap a range in ``during``."""
        if during is None:
            return self._scan(first, last)
        (start_col, end_col), partition_filter, overlap_filter = (
            self._span,
            lit(False),
            lit(False),
        )
        for start, end in during:
            # Rows are partitioned by end time, so a row with a duration may be in any later partition.
            last_month = to_month_index(end if start_col == end_col else datetime.max)
            partition_filter |= col("month").between(to_month_index(start), last_month)
            start_ts = timestamp_ntz_lit(start)
            end_ts = timestamp_ntz_lit(end)
            date_filter = (col("last_day") >= start_ts.cast("date")) & (
                col("first_day") <= end_ts.cast("date")
            )
            overlap_filter |= (
                date_filter & (col(end_col) >= start_ts) & (col(start_col) <= end_ts)
            )
        return self._scan(first, last, partition_filter & overlap_filter)

    def read_months(
        self, months: Collection[int], first: int = 0, last: float = float("inf")
    ) -> DataFrame:
        """Read the rows of batches ``first`` through ``last`` that end in one of ``months``."""
        return self._scan(first, last, col("month").isin([*months]))

    def folder(self, batch_id: int) -> str:
        """Return the data directory of a committed batch."""
        if not self.has(batch_id):
            raise KeyError(f"batch {batch_id} is not complete")
        return f"{self._path}/batch={batch_id}/{self._writes[batch_id]['write']}"

    def _scan(
        self, first: int, last: float, condition: Column | str = "true"
    ) -> DataFrame:
        batch_dirs = [
            self.folder(batch_id)
            for batch_id in self.batches()
            if first <= batch_id <= last
        ]
        schema = f"{self._schema}, batch bigint"
        if not batch_dirs:
            return create_literal_df(self._spark, [], schema).limit(0)
        if self._span:
            schema += ", first_day date, last_day date, month int"
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return (
            reader.parquet(*batch_dirs)
            .where(condition)
            .select(*self._fields.names, "batch")
        )


class KeyedTable:
    """A table with one row per key, stored as a changelog in which the latest batch takes precedence.

    Each batch writes only changed rows. Every ``snapshot_every`` batches, a full snapshot is written
    instead, and reads start from the latest snapshot. Null is treated as a regular key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
        span: tuple[str, str] | None = None,
        is_void: Callable[[int], bool] = never_void,
    ):
        self._log = BatchLog(spark, path, f"{schema}, removed boolean", span, is_void)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._log.has(batch_id)

    def last_batch(self) -> int | None:
        """Return the ID of the latest applied batch, if any."""
        return max(self._log.batches(), default=None)

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        during: TimeRanges | None = None,
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` can restrict the keys before the changes are shuffled.

        ``during`` works as in ``BatchLog.read``, and is only valid if a key's time span never shrinks.
        """
        active_batches = self._live_batches()
        changes = key_filter(
            self._log.read(
                first=active_batches[0] if active_batches else 0, during=during
            )
        )
        return self._current(changes, several_batches=len(active_batches) > 1).drop(
            "batch", "removed"
        )

    def written_after(self, batch_id: int | None) -> DataFrame:
        """Return the rows written by each later ``batch``: its upserts or, for a snapshot, the full table."""
        changes = self._log.read(first=0 if batch_id is None else batch_id + 1)
        return changes.where(~col("removed")).drop("removed")

    def upsert(
        self, batch_id: int, updates_df: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert ``updates_df``, which must have one row per key. Rows matching ``removed`` delete their key."""
        if not self._is_next(batch_id):
            return
        active_batches = self._live_batches()
        changes = updates_df.withColumn(
            "removed", lit(False) if removed is None else removed
        )
        if len(active_batches) < self._snapshot_every:
            self._log.append(batch_id, changes, "changes")
            return
        existing_df = self._log.read(first=active_batches[0])
        combined_df = existing_df.unionByName(
            changes.withColumn("batch", lit(batch_id)).select(*existing_df.columns)
        )
        self._log.append(
            batch_id, self._current(combined_df, several_batches=True), "snapshot"
        )

    def merge(
        self,
        batch_id: int,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``updates_df`` into the table using ``combine``, which aggregates to one row per key."""
        if not self._is_next(batch_id):
            return
        if is_broadcastable(current_df := self.read()):
            # Rewriting a small table is cheaper than finding the changed keys.
            self._log.append(
                batch_id,
                combine(current_df.unionByName(updates_df)).withColumn(
                    "removed", lit(False)
                ),
                "snapshot",
            )
            return
        key = struct(*self._keys)
        updates_df = checkpoint(combine(updates_df))
        updated_keys = updates_df.select(key.alias("_key"))
        existing_df = self.read(
            lambda changes: changes.join(updated_keys, key == col("_key"), "semi")
        )
        self.upsert(batch_id, combine(existing_df.unionByName(updates_df)))

    def replace(
        self, batch_id: int, existing_df: DataFrame, replacement_df: DataFrame
    ) -> None:
        """Replace the rows in ``existing_df`` with ``replacement_df``, writing only the differences."""
        record = struct(*existing_df.columns)
        old_df = existing_df.select(record.alias("old"))
        new_df = replacement_df.select(record.alias("new"))
        latest_record = coalesce("new", "old")
        join_condition = [
            col("old")[key].eqNullSafe(col("new")[key]) for key in self._keys
        ]
        changes = (
            old_df.join(new_df, join_condition, "full")
            .where(~col("old").eqNullSafe(col("new")))
            .select(latest_record.alias("record"), col("new").isNull().alias("is_gone"))
        )
        self.upsert(
            batch_id, changes.select("record.*", "is_gone"), removed=col("is_gone")
        )

    def _is_next(self, batch_id: int) -> bool:
        """Return False for a replayed batch. Raise if an unapplied batch is older than the latest one."""
        applied = self._log.batches()
        if batch_id not in applied and batch_id < max(applied, default=0):
            raise ValueError(
                f"batch {batch_id} is older than batch {max(applied)}, which is already applied"
            )
        return batch_id not in applied

    def _current(self, changes: DataFrame, several_batches: bool) -> DataFrame:
        if several_batches:
            recency_rank = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc("batch"))
            )
            changes = (
                changes.withColumn("_age", recency_rank)
                .where(col("_age") == 1)
                .drop("_age")
            )
        return changes.where(~col("removed"))

    def _live_batches(self) -> list[int]:
        """Return the IDs of the latest snapshot and all subsequent batches."""
        batches = self._log.batches()
        snapshot_id = max(
            (batch_id for batch_id, label in batches.items() if label == "snapshot"),
            default=0,
        )
        return [batch_id for batch_id in batches if batch_id >= snapshot_id]
