"""Test that streaming results do not depend on arrival order, batch boundaries or restarts."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from perkwise.functions.terms import format_channels
from perkwise.loads.arrivals import LandingZone
from perkwise.plans.sql import sql_for
from perkwise.sources.tables import Tables
from perkwise.streaming.live_table import read_log_stream
from perkwise.streaming.offers import (
    LiveCatalog,
    RewardLedger,
    UnansweredExposures,
    WeeklyExposures,
)
from perkwise.streaming.purchases import HourlyRevenue, PurchaseVisits, UserTotals
from tests.outages import outage_after
from tests.sample_data import arrow_table, at, edge_case_tables, make_df, purchase
from tests.sql_check import assert_same_rows, run_sql

STREAMING_JOBS = {
    "stream_catalog_ingest": (LiveCatalog, ["offer_lines"]),
    "stream_hourly_revenue": (HourlyRevenue, ["purchases"]),
    "stream_user_totals": (UserTotals, ["purchases"]),
    "stream_purchase_visits": (PurchaseVisits, ["purchases"]),
    "stream_exposure_counts": (WeeklyExposures, ["exposures"]),
    "stream_offer_completions": (RewardLedger, ["exposures", "purchases"]),
    "stream_unanswered_exposures": (UnansweredExposures, ["exposures", "purchases"]),
}


def ingest_log_batch(job, landing_dir, **logs):
    """Write one new Parquet file per log under ``landing_dir`` and run the job until all are processed."""
    for table, rows in logs.items():
        table_dir = landing_dir / table
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(rows, table),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    job.start(
        *(read_log_stream(job.spark, str(landing_dir / table), table) for table in logs)
    ).awaitTermination()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_events_and_failure_between_commits(
    spark, awkward_dir, tmp_path, name
):
    job_class, logs = STREAMING_JOBS[name]
    tables = {
        table: random.Random(4).sample(rows, len(rows))
        for table, rows in edge_case_tables().items()
    }

    def run_batch(batch_index):
        job = job_class(
            Tables(spark, awkward_dir).offers if "exposures" in logs else spark,
            str(tmp_path / "job"),
        )
        ingest_log_batch(
            job,
            tmp_path / "inbox",
            **{table: tables[table][batch_index::3] for table in logs},
        )
        return job.read()

    run_batch(0)
    with outage_after(1, only_results=True), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        run_batch(1)
    result_df = run_batch(2)
    if "channels" in result_df.columns:
        result_df = result_df.withColumn("channels", format_channels())
    assert_same_rows(result_df, run_sql(sql_for(name), awkward_dir))


def test_landing_zone_streams_in_arrival_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    landing_zone = LandingZone(session, str(tmp_path / "inbox"), ["purchases"])
    batches = []
    landing_zone.take_in(
        purchases=make_df(
            session, [purchase(n, 1, 10 * n, "1") for n in range(800)], "purchases"
        )
    )

    def record_batch(batch_df, _):
        batches.append(sorted(row.purchase_id for row in batch_df.collect()))

    writer = (
        landing_zone.stream(6, 1 << 30)
        .writeStream.trigger(availableNow=True)
        .foreachBatch(record_batch)
    )
    writer.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).start().awaitTermination()
    assert len(batches) > 3 and [n for batch in batches for n in batch] == list(
        range(800)
    )


def test_file_paths_are_checked_only_after_failed_ingestion(spark, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path), ["purchases"])
    landing_zone.take_in(
        purchases=make_df(spark, [purchase(1, 1, 10, "1")], "purchases")
    )

    def has_path_filter():
        return (
            "_metadata"
            in landing_zone.stream(1, 1 << 30)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert not has_path_filter()
    (tmp_path / "batch=1" / "write=by1-abandoned").mkdir(parents=True)
    assert has_path_filter()


def test_late_arriving_purchase_merges_two_visits(spark, tmp_path):
    job = PurchaseVisits(spark, str(tmp_path / "job"))
    ingest_log_batch(
        job,
        tmp_path / "inbox",
        purchases=[purchase(1, 1, 10, "1"), purchase(2, 1, 11, "2")],
    )
    assert job.read().count() == 2
    ingest_log_batch(
        job,
        tmp_path / "inbox",
        purchases=[purchase(3, 1, 10.5, "4"), purchase(1, 1, 10, "1")],
    )
    assert job.read().collect() == [(1, at(10), at(11), 3, Decimal(7))]


@pytest.mark.parametrize("kind", [HourlyRevenue, UserTotals, PurchaseVisits])
def test_stream_keeps_late_events_and_deduplicates_across_batches(
    spark, tmp_path, kind
):
    job = kind(spark, str(tmp_path / "job"))
    first = purchase(1, 1, 10, "1")
    ingest_log_batch(
        job, tmp_path / "inbox", purchases=[first, purchase(2, 1, 900, "2")]
    )
    ingest_log_batch(
        job,
        tmp_path / "inbox",
        purchases=[first, purchase(3, 1, 10, "4", logged=901), purchase(4, 1, 9, "8")],
    )
    assert sum(row.n_purchases for row in job.read().collect()) == 4
