"""Build catalog tables from delivered lines by full load, incremental merge, or SCD Type 2 history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct

from perkwise.functions.clock import timestamp_ntz_lit
from perkwise.functions.terms import TERMS
from perkwise.operators.catalog import deduplicate_offers
from perkwise.operators.deliveries import (
    accepted_lines,
    validate_files,
    latest_lines,
    offer_versions,
    rejected_lines,
    validate_lines,
)
from perkwise.scale.hot_keys import lookup_join
from perkwise.session import run_concurrently
from perkwise.sources.batch_tables import BatchLog, KeyedTable
from perkwise.sources.catalog_files import (
    parse_offer_lines,
    read_exported_offers,
    write_offers,
)
from perkwise.sources.storage import checkpoint, exists
from perkwise.sources.tables import SCHEMAS

ACCEPTED_SCHEMA = f"{SCHEMAS['offers']}, line_id bigint, delivered_ts timestamp_ntz"
QUARANTINE_SCHEMA = f"{SCHEMAS['offer_lines']}, reason string"


def load_catalog(lines: DataFrame, folder: str) -> DataFrame:
    """Write the latest accepted line for each ID to ``folder/catalog`` and read the result back.

    Rejected lines go to ``folder/quarantine`` with their reason. The folder must not exist yet.
    """
    spark = lines.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    validated = checkpoint(validate_lines(lines))
    run_concurrently(
        spark,
        lambda: rejected_lines(validated).write.parquet(f"{folder}/quarantine"),
        lambda: write_offers(
            latest_lines(accepted_lines(validated)), f"{folder}/catalog", "parquet"
        ),
    )
    return read_exported_offers(spark, f"{folder}/catalog", "parquet", ACCEPTED_SCHEMA)


def load_valid_files(lines: DataFrame, path: str) -> DataFrame:
    """Write the parsed records, skipping any file that contains a malformed line.

    Returns one row per file: the columns of ``validate_files``, plus ``n_loaded`` counted from the output.
    """
    parsed = checkpoint(
        parse_offer_lines(lines.select("file_name", "line_id", "line_text")).drop(
            "line_text"
        )
    )
    files = validate_files(lines, parsed)
    failed = files.where(~col("loaded")).select("file_name")
    records = lookup_join(
        parsed, failed, ["file_name"], "anti", scatter_by="line_id"
    ).drop("well_formed")
    records.write.parquet(path)

    written = lines.sparkSession.read.schema(records.schema).parquet(path)
    counts = written.groupBy("file_name").agg(count("*").alias("n_loaded"))
    return files.join(counts, "file_name", "left").fillna(0, "n_loaded")


class CatalogStore:
    """The current terms of each offer, with a quarantine table for rejected lines.

    The most recently delivered line takes precedence, regardless of batch order or batch boundaries.
    ``n_lines`` and ``first_delivered_ts`` summarize an offer's accepted lines, and ``seeded``
    indicates whether it was in the initial catalog.
    """

    SCHEMA = f"{ACCEPTED_SCHEMA}, seeded boolean, n_lines bigint, first_delivered_ts timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        self.offers = KeyedTable(spark, f"{folder}/catalog", self.SCHEMA, ["id"])
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def seed(self, offers: DataFrame) -> None:
        """Load an exported catalog as batch 0 without validation, skipping IDs with conflicting terms."""
        null_metadata = dict.fromkeys(
            ("line_id", "delivered_ts", "first_delivered_ts"), lit(None)
        )
        deduplicated = deduplicate_offers(offers).where(~col("conflicting"))
        self.offers.upsert(
            0,
            deduplicated.withColumns(
                {"seeded": lit(True), "n_lines": lit(0), **null_metadata}
            ),
        )

    def merge(self, batch_id: int, lines: DataFrame) -> None:
        """Merge a batch of delivered lines. Replaying a committed batch is a no-op."""
        if self.offers.has(batch_id):
            return
        validated = checkpoint(validate_lines(lines))
        self.quarantine.append(batch_id, rejected_lines(validated))
        updates = accepted_lines(validated).withColumns(
            {
                "seeded": lit(False),
                "n_lines": lit(1),
                "first_delivered_ts": col("delivered_ts"),
            }
        )
        self.offers.merge(batch_id, updates, self._combine)

    @staticmethod
    def _combine(records: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*TERMS, "line_id", "delivered_ts"), struct("delivered_ts", "line_id")
        )
        return (
            records.groupBy("id")
            .agg(
                latest.alias("latest"),
                bool_or("seeded").alias("seeded"),
                F.sum("n_lines").alias("n_lines"),
                F.min("first_delivered_ts").alias("first_delivered_ts"),
            )
            .select("id", "latest.*", "seeded", "n_lines", "first_delivered_ts")
        )


class CatalogHistory:
    """SCD Type 2 history of each offer's terms, with a validity period per version.

    Accepted lines are also stored, and each batch rebuilds versions only for its own offers, starting at its
    earliest delivery. Deliveries can therefore arrive out of order or be replayed under another batch ID.
    """

    SCHEMA = f"{SCHEMAS['offers']}, version int, valid_from timestamp_ntz, valid_to timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = KeyedTable(
            spark, f"{folder}/versions", self.SCHEMA, ["id", "version"]
        )
        self._lines = BatchLog(
            spark,
            f"{folder}/accepted_lines",
            ACCEPTED_SCHEMA,
            span=("delivered_ts",) * 2,
        )

    def extend(self, batch_id: int, lines: DataFrame) -> None:
        """Close the versions that a batch of delivered lines supersedes, and open the new ones."""
        if self.versions.has(batch_id):
            return
        self._lines.append(batch_id, accepted_lines(validate_lines(lines)))
        added = self._lines.read(batch_id, batch_id)
        affected_ids = added.select("id").distinct()
        since = added.agg(F.min("delivered_ts")).first()[0] or datetime.max
        stored = self.versions.read(
            lambda versions: versions.join(affected_ids, "id", "semi")
        )
        # Existing versions summarize the lines delivered before ``since``, so those lines need not be reread.
        prior_versions = stored.where(
            col("valid_from") < timestamp_ntz_lit(since)
        ).select(
            "id",
            *TERMS,
            col("version").cast("long").alias("line_id"),
            col("valid_from").alias("delivered_ts"),
        )
        recent = self._lines.read(last=batch_id, during=[(since, datetime.max)]).drop(
            "batch"
        )
        affected_lines = lookup_join(
            recent, affected_ids, ["id"], "semi", scatter_by="line_id"
        ).unionByName(prior_versions)
        self.versions.replace(
            batch_id, stored, offer_versions(checkpoint(affected_lines))
        )
