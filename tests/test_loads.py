"""Test that stored tables stay correct after failures, batch replays and late-arriving data."""

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    month,
    raise_error,
    sequence,
    to_date,
)

from perkwise.loads.activity import load_activity
from perkwise.loads.archive import ActivityArchive
from perkwise.loads.catalog import CatalogHistory, CatalogStore, load_catalog
from perkwise.loads.outcomes import MonthlyRefresh
from perkwise.loads.vicinity import BatchScope
from perkwise.plans.registry import JOBS
from perkwise.plans.sql import sql_for
from perkwise.session import map_concurrently
from perkwise.sources.batch_tables import BatchLog, KeyedTable
from perkwise.sources.catalog_files import read_exported_offers, write_offers
from perkwise.sources.storage import (
    checkpoint,
    is_broadcastable,
    output_folder,
    shared_folder,
)
from perkwise.sources.tables import SCHEMAS, SchemaMismatchError, Tables
from tests.outages import Outage, outage_after
from tests.plan_watch import count_scanned_rows
from tests.sample_data import (
    arrow_table,
    at,
    edge_case_tables,
    exposure,
    make_df,
    offer_line,
    purchase,
    write_tables,
)
from tests.sql_check import assert_same_rows, run_sql

KEY_VALUE_SCHEMA = "key string, value bigint"


def list_paths(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_output_folder_defaults_to_checkpoint_dir(spark):
    assert output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster)


def test_result_does_not_depend_on_cached_executor_blocks(strained_spark, awkward_dir):
    result_df = JOBS["offer_leaderboard"](strained_spark, awkward_dir)
    for cached_rdd in strained_spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, run_sql(sql_for("offer_leaderboard"), awkward_dir))


@pytest.mark.parametrize("n_months", [2, 40])
def test_batch_scope_includes_affected_rows_and_skips_time_gaps(
    spark, tmp_path, n_months
):
    history_df = make_df(
        spark, [purchase(n, 1, 800 * n, "1") for n in range(2 * n_months)], "purchases"
    )
    log = BatchLog(spark, str(tmp_path), SCHEMAS["purchases"], span=("ts", "ts"))
    log.append(0, history_df)
    batch_df = history_df.where(col("purchase_id") % 2 == 0)
    scoped_rows = set(
        BatchScope(batch_df, "ts", "ts").rows(log).drop("batch").collect()
    )
    assert (
        set(batch_df.collect()) <= scoped_rows and len(scoped_rows) < 2 * n_months - 1
    )


def test_rows_scanned_for_one_day_batch_do_not_grow_with_history(spark, tmp_path):
    archive = ActivityArchive(
        make_df(spark, [("b", "bogo", 8, 8, 2.0, ["web"])], "offers"), str(tmp_path)
    )

    def archive_days(batch_id, days):
        exposures, purchases = zip(
            *(
                (exposure(day, 1, "b", 24 * day), purchase(day, 1, 24 * day, "1"))
                for day in days
            )
        )
        log_dfs = make_df(spark, exposures, "exposures"), make_df(
            spark, purchases, "purchases"
        )
        archive.add(batch_id, *(df.coalesce(1) for df in log_dfs))

    def count_rows_scanned_for_day(day):
        scope = BatchScope(
            make_df(spark, [purchase(0, 1, 24 * day, "1")], "purchases"), "ts", "ts"
        )
        return [
            count_scanned_rows(scope.rows(log))
            for log in (archive.windows, archive.purchases)
        ]

    archive_days(0, range(305, 366))
    two_month_counts = count_rows_scanned_for_day(350)
    archive_days(1, range(305))
    assert count_rows_scanned_for_day(350) == two_month_counts == [31, 31]
    assert count_rows_scanned_for_day(15) == [29, 31]


def test_batch_log_prunes_month_partitions(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMAS["purchases"], span=("ts", "ts"))
    log.append(0, make_df(spark, [], "purchases"))
    assert log.read_months([0]).isEmpty()
    log.append(
        1, make_df(spark, [purchase(n, 1, 800 * n, "1") for n in range(3)], "purchases")
    )
    for df in (
        log.read(during=[(at(790), at(810))]),
        log.read_months(log.months(1)[1:2]),
    ):
        assert [(row.purchase_id, row.batch) for row in df.collect()] == [(1, 1)]
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert "month" in scan.metadata().apply("PartitionFilters")
        assert scan.metrics().apply("numFiles").value() == 1
    assert log.read(during=[]).isEmpty() and log.read_months([]).isEmpty()


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "a log"), KEY_VALUE_SCHEMA)
    df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException):
        log.append(0, df.repartition(1).where(raise_error("executor lost").isNull()))
    assert log.read().collect() == []
    log.append(0, df)
    log.append(0, make_df(spark, [("replayed", 2)], KEY_VALUE_SCHEMA))
    assert log.read().collect() == [("a", 1, 0)]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_keyed_table_applies_upserts_and_deletes_in_batch_order(
    spark, tmp_path, snapshot_every
):
    table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every),
        {},
    )
    for batch_id, changes in enumerate(
        [{"a": 1, None: 2}, {"b": 3, "a": None}, {None: 4}, {"b": None}, {"a": 5}]
    ):
        table.upsert(
            batch_id * 5,
            make_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            removed=col("value").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected
    with pytest.raises(ValueError, match="older"):
        table.upsert(1, make_df(spark, [], KEY_VALUE_SCHEMA))


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    before = {None: 1, "same": None, "changed": 2, "gone": 3}
    after = {None: 1, "same": None, "changed": 4, "new": 5}
    table.upsert(0, make_df(spark, before.items(), KEY_VALUE_SCHEMA))
    table.replace(1, table.read(), make_df(spark, after.items(), KEY_VALUE_SCHEMA))
    assert dict(table.read().collect()) == after
    assert sorted(table.written_after(0).collect()) == [
        ("changed", 4, 1),
        ("new", 5, 1),
    ]


def test_catalog_load_quarantines_with_reasons_and_never_overwrites(spark, tmp_path):
    rows = [
        offer_line(1, 1, "a", "bogo", 5, 5, 7, ["web"]),
        offer_line(2, 2, "a", "bogo", -5, 5, 7, ["web"]),
        offer_line(3, 3, "a", "bogo", 5, 5, 7, ["web", "web"]),
        offer_line(4, 4, "a", "bogo"),
        (5, "catalog.json", at(5), "{"),
        (6, "catalog.json", at(6), " "),
    ]
    lines_df = make_df(spark, rows, "offer_lines")
    output_dir = str(tmp_path / "load")
    assert load_catalog(lines_df, output_dir).select("id", "line_id").collect() == [
        ("a", 1)
    ]
    reasons = dict(
        spark.read.parquet(f"{output_dir}/quarantine")
        .select("line_id", "reason")
        .collect()
    )
    assert reasons == {
        2: "bad_terms",
        3: "bad_channels",
        4: "missing_field",
        5: "malformed",
    }
    with pytest.raises(FileExistsError):
        load_catalog(lines_df, output_dir)


def make_offer_batch(spark, hour, reward):
    return make_df(
        spark,
        [offer_line(hour, hour, "a", "bogo", reward, 5, 7, ["web"])],
        "offer_lines",
    )


def test_catalog_merge_keeps_latest_valid_delivery(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    for batch_id, (hour, reward) in enumerate([(20, 2), (10, 1), (30, -3)]):
        store.merge(batch_id, make_offer_batch(spark, hour, reward))
    assert store.offers.read().select(
        "reward", "n_lines", "first_delivered_ts"
    ).collect() == [(2, 2, at(10))]
    assert store.quarantine.read().select("line_id").collect() == [(30,)]


def test_catalog_history_handles_late_and_duplicate_deliveries(spark, tmp_path):
    history = CatalogHistory(spark, str(tmp_path))
    for batch_id, (hour, reward) in enumerate([(10, 1), (30, 1), (20, 2), (10, 1)]):
        history.extend(batch_id, make_offer_batch(spark, hour, reward))
    versions_df = history.versions.read().select(
        "version", "reward", "valid_from", "valid_to"
    )
    assert sorted(versions_df.collect()) == [
        (1, 1, at(10), at(20)),
        (2, 2, at(20), at(30)),
        (3, 1, at(30), None),
    ]
    assert history.versions.written_after(2).isEmpty()


@pytest.mark.parametrize(
    ("job", "writes"),
    [("catalog_upsert", 4), ("catalog_history", 3), ("outcomes_refresh", 7)],
)
def test_job_resumes_after_failure_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, job, writes
):
    with outage_after(writes), pytest.raises(Outage):
        JOBS[job](spark, awkward_dir, output=str(tmp_path))
    expected = run_sql(sql_for(job), awkward_dir)
    assert_same_rows(JOBS[job](spark, awkward_dir, output=str(tmp_path)), expected)
    paths_before_rerun = list_paths(tmp_path)
    assert_same_rows(JOBS[job](spark, awkward_dir, output=str(tmp_path)), expected)
    assert list_paths(tmp_path) == paths_before_rerun


def write_filtered_logs(directory: Path, predicate) -> str:
    """Write the edge-case tables, keeping only log rows whose ID and arrival time satisfy ``predicate``."""
    tables = edge_case_tables()
    for table, arrival_index in (
        ("offer_lines", 2),
        ("exposures", -1),
        ("purchases", -1),
    ):
        tables[table] = [
            row for row in tables[table] if predicate(row[0], row[arrival_index])
        ]
    return write_tables(directory, **tables)


@pytest.mark.parametrize(
    ("job", "writes"),
    [
        ("catalog_upsert", None),
        ("outcomes_refresh", None),
        ("outcomes_refresh", 3),
        ("outcomes_refresh", 4),
        ("stream_user_totals", 1),
    ],
)
def test_rerun_ingests_remainder_of_partially_loaded_month(
    spark, awkward_dir, tmp_path, job, writes
):
    partial_dir = write_filtered_logs(
        tmp_path / "early", lambda _, arrival_ts: arrival_ts < at(1200)
    )
    output_dir = str(tmp_path / "output")
    with outage_after(writes), pytest.raises(Outage) if writes else nullcontext():
        JOBS[job](spark, partial_dir, output=output_dir)
    assert_same_rows(
        JOBS[job](spark, awkward_dir, output=output_dir),
        run_sql(sql_for(job), awkward_dir),
    )


def test_rerun_ingests_rows_with_equal_or_earlier_arrival_times(
    spark, awkward_dir, tmp_path
):
    """A third of the rows with arrival times from March onward are backfilled after the first run."""
    partial_dir = write_filtered_logs(
        tmp_path / "gaps",
        lambda row_id, arrival_ts: row_id % 3 or arrival_ts < at(1440),
    )

    def check_rerun(job):
        JOBS[job](spark, partial_dir, output=str(tmp_path / job))
        assert_same_rows(
            JOBS[job](spark, awkward_dir, output=str(tmp_path / job)),
            run_sql(sql_for(job), awkward_dir),
        )

    resumable = [
        "catalog_upsert",
        "catalog_history",
        "outcomes_refresh",
        *(j for j in JOBS if j.startswith("stream_")),
    ]
    assert len(map_concurrently(spark, check_rerun, resumable)) == 10


def test_stream_ignores_uncommitted_landing_zone_files(spark, tmp_path):
    line = offer_line(1, 1, "a", "bogo", 5, 5, 7, ["web"])
    output_dir = tmp_path / "output"
    uncommitted_dir = (
        output_dir / "inbox" / "batch=0" / "write=by2-abandoned" / "month=24288"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table([line], "offer_lines"), uncommitted_dir / "part-0.parquet"
    )
    catalog_df = JOBS["stream_catalog_ingest"](
        spark,
        write_tables(tmp_path / "data", offer_lines=[line]),
        output=str(output_dir),
    )
    assert catalog_df.select("id", "n_lines").collect() == [("a", 1)]


def test_restart_with_new_input_after_quarantine_write_creates_no_duplicates(
    spark, tmp_path
):
    lines = [
        (1, "catalog.json", at(1), "{"),
        offer_line(2, 2, "a", "bogo", 5, 5, 7, ["web"]),
    ]
    output_dir = str(tmp_path / "output")
    with outage_after(3), pytest.raises(Outage):
        JOBS["catalog_upsert"](
            spark,
            write_tables(tmp_path / "before", offer_lines=lines),
            output=output_dir,
        )
    store = CatalogStore(spark, output_dir)
    assert (store.quarantine.read().count(), store.offers.read().count()) == (1, 0)

    updated_dir = write_tables(
        tmp_path / "after",
        offer_lines=[*lines, offer_line(3, 900, "a", "bogo", 6, 6, 7, ["web"])],
    )
    JOBS["catalog_upsert"](spark, updated_dir, output=output_dir, months_per_batch=1)
    assert store.quarantine.read().select("line_id").collect() == [(1,)]
    assert store.offers.read().select("reward", "n_lines").collect() == [(6, 2)]


def test_offer_type_filter_reads_only_matching_partition(spark, tmp_path):
    offer_types = ["bogo", "bogo", "BOGO", "discount", None]
    offers_df = make_df(
        spark,
        [("a", offer_type, 1, 1, 1.0, []) for offer_type in offer_types],
        "offers",
    )
    write_offers(offers_df, str(tmp_path / "export"), "parquet")
    df = read_exported_offers(
        spark, str(tmp_path / "export"), "parquet", types=["BOGO"]
    )
    assert [row.offer_type for row in df.collect()] == ["BOGO"]
    assert (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 1
    )


def test_exploded_df_is_broadcastable_only_when_measured_size_is_small(spark):
    def make_exploded_df(n):
        return spark.range(1).select(explode(sequence(col("id"), lit(n))))

    assert not is_broadcastable(make_exploded_df(3)) and is_broadcastable(
        checkpoint(make_exploded_df(3))
    )
    assert not is_broadcastable(checkpoint(make_exploded_df(600_000)))


def test_late_arriving_refund_retracts_completion(spark, tmp_path):
    refresh = MonthlyRefresh(
        make_df(spark, [("b", "bogo", 8, 8, 2.0, ["web"])], "offers"), str(tmp_path)
    )
    purchases = [purchase(1, 1, 12, "8"), purchase(2, 1, 11, "-1", logged=2000)]
    refresh.catch_up(
        make_df(spark, [exposure(1, 1, "b", 10)], "exposures"),
        make_df(spark, purchases, "purchases"),
    )
    assert [row[1:] for row in sorted(refresh.report().collect())] == [
        (1, 1, 8, 1, 0),
        (1, 0, 0, 0, 1),
    ]


def test_activity_load_matches_audit_counts_without_duplicate_writes(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    in_first_load = month("logged_ts") <= 2
    load_activity(
        tables.exposures.where(in_first_load),
        tables.purchases.where(in_first_load),
        str(tmp_path),
    )
    audit_df = load_activity(tables.exposures, tables.purchases, str(tmp_path))
    for source, time_column in (("exposures", "start_ts"), ("purchases", "ts")):
        clean_df, rejected_df = (
            spark.read.parquet(str(tmp_path / zone / source))
            for zone in ("clean", "quarantine")
        )
        written_counts_df = (
            clean_df.select("status")
            .union(rejected_df.select("status"))
            .groupBy("status")
            .count()
        )
        audit_counts_df = (
            audit_df.where(col("source") == source).groupBy("status").sum("n_events")
        )
        assert dict(written_counts_df.collect()) == dict(audit_counts_df.collect())
        assert clean_df.where(col("event_day") != to_date(time_column)).isEmpty()


def test_activity_load_rejects_schema_mismatch_before_writing(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    purchases_df = tables.purchases.withColumn("amount", col("amount").cast("double"))
    with pytest.raises(SchemaMismatchError, match="amount"):
        load_activity(tables.exposures, purchases_df, str(tmp_path))
    assert not list_paths(tmp_path)
