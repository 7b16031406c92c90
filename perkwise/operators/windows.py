"""Join exposures to the offer catalog.

An exposure is *usable* if it has a user ID, a start timestamp and a usable offer. Its *window* is the
interval in which the offer is valid: ``[start_ts, start_ts + duration days)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from perkwise.functions.clock import days_to_interval, null_if_out_of_range
from perkwise.functions.terms import has_valid_terms, null_as_false
from perkwise.operators.catalog import deduplicate_offers, usable_offers
from perkwise.scale.hot_keys import lookup_join


def attach_terms(exposures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join usable exposures to their terms in a validated catalog and add ``end_ts``. Does not deduplicate."""
    terms = catalog.withColumnRenamed("id", "offer_id").withColumn(
        "span", days_to_interval(col("duration"))
    )
    valid_exposures = exposures.where(
        col("user_id").isNotNull() & col("start_ts").isNotNull()
    )
    joined = lookup_join(
        valid_exposures, terms, ["offer_id"], "inner", scatter_by="exposure_id"
    )
    return joined.withColumn("end_ts", col("start_ts") + col("span")).drop("span")


def offer_windows(exposures: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per usable exposure, with its offer terms and expiry timestamp."""
    return (
        attach_terms(exposures, usable_offers(offers))
        .select(
            "exposure_id",
            "user_id",
            "offer_id",
            "offer_type",
            "reward",
            "difficulty",
            "duration",
            "start_ts",
            null_if_out_of_range(col("end_ts")).alias("end_ts"),
        )
        .distinct()
    )


def orphan_exposures(exposures: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the exposures that do not match a usable offer.

    ``reason`` is ``missing`` (null offer ID), ``unknown`` (not in the catalog), ``conflicting``
    (differing catalog rows) or ``bad_terms``.
    """
    return (
        _with_orphan_reason(exposures, deduplicate_offers(offers))
        .where(col("reason").isNotNull())
        .distinct()
    )


def unusable_exposures(
    exposures: DataFrame, deduplicated_offers: DataFrame
) -> DataFrame:
    """Return the exposures with no offer window: orphans, and those with reason ``no_user`` or ``no_time``."""
    missing_field_reason = when(col("user_id").isNull(), "no_user").when(
        col("start_ts").isNull(), "no_time"
    )
    flagged = _with_orphan_reason(exposures, deduplicated_offers).withColumn(
        "reason", coalesce("reason", missing_field_reason)
    )
    return flagged.where(col("reason").isNotNull()).distinct()


def _with_orphan_reason(
    exposures: DataFrame, deduplicated_offers: DataFrame
) -> DataFrame:
    columns = ["exposure_id", "user_id", "offer_id", "start_ts"]
    offer_validity = deduplicated_offers.select(
        col("id").alias("offer_id"),
        "conflicting",
        null_as_false(has_valid_terms()).alias("sound"),
    )
    reason = (
        when(col("offer_id").isNull(), "missing")
        .when(col("conflicting").isNull(), "unknown")
        .when(col("conflicting"), "conflicting")
        .when(~col("sound"), "bad_terms")
    )
    joined = lookup_join(
        exposures.select(*columns),
        offer_validity,
        ["offer_id"],
        "left",
        scatter_by="exposure_id",
    )
    return joined.select(*columns, reason.alias("reason"))
