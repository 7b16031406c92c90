"""Load, validate and summarize the offer catalog. Channel lists are sorted and returned as strings."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from perkwise.functions.terms import NUMERIC_TERMS, format_channels, offer_flags
from perkwise.loads.arrivals import LandingZone
from perkwise.loads.catalog import (
    CatalogHistory,
    CatalogStore,
    load_catalog,
    load_valid_files,
)
from perkwise.operators import catalog, deliveries
from perkwise.session import map_concurrently
from perkwise.sources import catalog_files
from perkwise.sources.storage import checkpoint, output_folder
from perkwise.sources.tables import Tables


def _flatten_offers(offers: DataFrame, *leading_columns: str) -> DataFrame:
    return offers.select(
        *leading_columns,
        "offer_type",
        *NUMERIC_TERMS,
        format_channels().alias("channels"),
    )


def _read_delivered_records(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    """Read a directory of JSON Lines files, defaulting to the files archived in ``offer_lines``."""
    if files is None:
        files = output_folder(spark, None, "deliveries")
        catalog_files.unpack_deliveries(Tables(spark, data_dir).offer_lines, files)
    return catalog_files.read_offers(spark, files, mode="PERMISSIVE")


def _pending_delivery_batches(
    lines: DataFrame, output_dir: str, months_per_batch: int, last_batch_id: int | None
) -> Iterator[tuple[int, DataFrame]]:
    """Return the ``(batch_id, lines)`` pairs not yet applied by the job that writes to ``output_dir``."""
    landing_zone = LandingZone(
        lines.sparkSession, f"{output_dir}/inbox", ["offer_lines"]
    )
    landing_zone.take_in(months_per_batch, offer_lines=lines)
    return landing_zone.batches(after=last_batch_id)


def read_offers(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Parse each non-blank delivered line into a typed record, keeping malformed lines in ``corrupt_record``."""
    return _read_delivered_records(spark, data_dir, files).withColumn(
        "channels", format_channels()
    )


def read_offers_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered files that have no malformed lines, and report on every file."""
    output_dir = output_folder(spark, output, "sound-files")
    return load_valid_files(
        Tables(spark, data_dir).offer_lines, f"{output_dir}/records"
    )


def write_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalog as JSON Lines and partitioned Parquet, then read both back and return their union."""
    output_dir = output_folder(spark, output, "export")

    def export_and_reload(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        catalog_files.write_offers(Tables(spark, data_dir).offers, path, file_format)
        exported = catalog_files.read_exported_offers(spark, path, file_format)
        return _flatten_offers(
            exported.withColumn("file_format", lit(file_format)), "file_format", "id"
        )

    json_df, parquet_df = map_concurrently(
        spark, export_and_reload, ["json", "parquet"]
    )
    return json_df.union(parquet_df)


def catalog_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a validated catalog from all delivered lines, quarantining the invalid ones."""
    offers = load_catalog(
        Tables(spark, data_dir).offer_lines, output_folder(spark, output, "catalog")
    )
    return _flatten_offers(offers, "id", "line_id")


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months_per_batch: int = 2,
) -> DataFrame:
    """Upsert deliveries into the exported catalog in batches. A rerun resumes after the last applied batch."""
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, output, "merged-catalog")
    store = CatalogStore(spark, output_dir)
    store.seed(tables.offers)
    for batch_id, lines in _pending_delivery_batches(
        tables.offer_lines, output_dir, months_per_batch, store.offers.last_batch()
    ):
        store.merge(batch_id, lines)
    action = (
        when(col("line_id").isNull(), "kept")
        .when(col("seeded"), "replaced")
        .otherwise("inserted")
    )
    return _flatten_offers(
        store.offers.read().withColumn("action", action), "id", "action", "line_id"
    )


def catalog_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months_per_batch: int = 2,
) -> DataFrame:
    """Maintain every version of each offer's terms with its validity period (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, output, "catalog-history")
    history = CatalogHistory(spark, output_dir)
    for batch_id, lines in _pending_delivery_batches(
        tables.offer_lines, output_dir, months_per_batch, history.versions.last_batch()
    ):
        history.extend(batch_id, lines)
    return _flatten_offers(
        history.versions.read(), "id", "version", "valid_from", "valid_to"
    )


def terms_at_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the delivered offer terms as of each exposure's start time."""
    tables = Tables(spark, data_dir)
    accepted = checkpoint(
        deliveries.accepted_lines(deliveries.validate_lines(tables.offer_lines))
    )
    return deliveries.terms_at_exposure(tables.exposures, accepted)


def catalog_report(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    types: Sequence[str] | None = ("bogo", "discount"),
    any_channel: Sequence[str] | None = ("mobile", "social"),
    all_channels: Sequence[str] | None = ("web", "email"),
    max_difficulty: int | None = 15,
) -> DataFrame:
    """Summarize the delivered offers that match the filters, by type and in total.

    The defaults select low-difficulty, multichannel offers with a reward. Pass ``None`` to disable a filter.
    """
    records = _read_delivered_records(spark, data_dir, files).where(
        col("corrupt_record").isNull()
    )
    filtered = catalog.filter_offers(
        records.drop("corrupt_record"), types, any_channel, all_channels, max_difficulty
    )
    return catalog.offer_summary(filtered, ["offer_type"], totals="rollup").drop(
        "level"
    )


def filter_offers(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] | None = ("bogo", "discount"),
    any_channel: Sequence[str] | None = ("mobile", "social"),
    all_channels: Sequence[str] | None = ("email",),
    max_difficulty: int | None = 10,
) -> DataFrame:
    """Filter usable offers by type, channel and difficulty. Pass ``None`` to disable a filter."""
    usable_offers = catalog.usable_offers(Tables(spark, data_dir).offers)
    return _flatten_offers(
        catalog.filter_offers(
            usable_offers, types, any_channel, all_channels, max_difficulty
        ),
        "id",
    )


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each catalog row that violates a validation rule as an error or a warning."""
    return catalog.validate_offers(Tables(spark, data_dir).offers)


def offer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive reward ratio, net spend, spend per day and channel count for each distinct catalog row."""
    derived = catalog.offer_terms(Tables(spark, data_dir).offers.distinct())
    return derived.select(
        "id", "reward_ratio", "net_spend", "spend_per_day", "n_channels"
    )


def offer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer and delivery channel."""
    return catalog.offer_channels(Tables(spark, data_dir).offers)


def encode_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the channels and type of each distinct catalog row as binary features."""
    return catalog.encode_offers(Tables(spark, data_dir).offers.distinct()).select(
        "id", *offer_flags()
    )


def offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offer terms by offer type and channel, with all subtotals."""
    return catalog.offer_summary(
        Tables(spark, data_dir).offers, ["offer_type", "channel"], totals="cube"
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot offer counts with types as rows and channels as columns."""
    return catalog.channel_mix(Tables(spark, data_dir).offers)


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the offer overlap between each pair of channels."""
    return catalog.channel_overlap(Tables(spark, data_dir).offers)


def top_offers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` offers by reward, overall and within each type."""
    offers = Tables(spark, data_dir).offers.where(col("id").isNotNull())
    candidates = offers.select("id", "offer_type", "reward").distinct()
    by_type = catalog.top_offers(candidates, "reward", k, by="offer_type").withColumn(
        "scope", lit("type")
    )
    overall = catalog.top_offers(candidates, "reward", k).withColumn(
        "scope", lit("overall")
    )
    rankings = by_type.unionByName(overall.drop("offer_type"), allowMissingColumns=True)
    return rankings.select("scope", "offer_type", "place", "id", "reward")
