"""Validate catalog deliveries and track the history of offer terms.

A delivered line is *accepted* if it is well-formed and has all six fields, valid terms and a valid
channel list. Unknown types, channels and id formats are allowed. Lines are applied in
``(delivered_ts, line_id)`` order, and a rejected line never overwrites an accepted one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from perkwise.functions.terms import (
    NUMERIC_TERMS,
    TERMS,
    has_valid_channels,
    has_valid_terms,
)
from perkwise.scale.hot_keys import find_hot_keys
from perkwise.scale.lanes import KeySubset, apply_by_key_subset
from perkwise.scale.running import last_before, next_value, cumulative_sum
from perkwise.sources.catalog_files import OFFER_FIELDS, is_blank, parse_offer_lines

LINE_COLUMNS = ("line_id", "file_name", "delivered_ts", "line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the non-blank lines.

    ``reason`` is null for an accepted line, and otherwise ``malformed``, ``missing_field``,
    ``bad_terms`` or ``bad_channels``. Only rejected lines keep their text.
    """
    rejection_reason = (
        when(~col("well_formed"), "malformed")
        .when(greatest(*(col(name).isNull() for name in OFFER_FIELDS)), "missing_field")
        .when(~has_valid_terms(), "bad_terms")
        .when(~has_valid_channels(), "bad_channels")
    )
    return (
        parse_offer_lines(lines.select(*LINE_COLUMNS))
        .withColumn("reason", rejection_reason)
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop("well_formed")
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the offers from accepted lines, with ``line_id`` and ``delivered_ts``."""
    return validated.where(col("reason").isNull()).select(
        "id", "line_id", "delivered_ts", *TERMS
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``reason``."""
    return validated.where(col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def latest_lines(accepted: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest accepted line for each combination of id and any ``extra_keys``."""
    value_cols = [name for name in accepted.columns if name not in ("id", *extra_keys)]
    latest = max_by(struct(*value_cols), struct("delivered_ts", "line_id"))
    return (
        accepted.groupBy("id", *extra_keys)
        .agg(latest.alias("latest"))
        .select("id", *extra_keys, "latest.*")
    )


def validate_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each file's non-blank line count, first malformed line and ``loaded`` flag (no malformed lines)."""
    blank_lines = lines.where(is_blank()).select("file_name")
    return (
        parsed.select("file_name", "line_id", "well_formed")
        .unionByName(blank_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("line_id").alias("n_lines"),
            F.min(when(~col("well_formed"), col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("loaded", col("first_bad_line_id").isNull())
    )


def offer_versions(accepted: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each offer's terms, numbered from 1, with ``valid_from`` and ``valid_to``.

    A delivery starts a new version if its terms differ from the previous delivery's, ignoring
    channel order. The current version has a null ``valid_to``.
    """
    terms = struct(*TERMS)
    deliveries = latest_lines(
        accepted.withColumn("channels", sort_array("channels")), "delivered_ts"
    )

    def build_versions(subset: KeySubset) -> DataFrame:
        with_previous = subset.running(
            subset.gathered_rows(deliveries),
            ["delivered_ts"],
            previous=last_before(terms),
        )
        changes = with_previous.where(~terms.eqNullSafe(col("previous"))).drop(
            "previous"
        )
        return subset.running(
            changes,
            ["delivered_ts"],
            version=cumulative_sum(lit(1)),
            valid_to=next_value("delivered_ts"),
        )

    return apply_by_key_subset(find_hot_keys("id", accepted), build_versions).select(
        "id",
        col("version").cast("int"),
        col("delivered_ts").alias("valid_from"),
        "valid_to",
        *TERMS
    )


def terms_at_exposure(exposures: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the latest line for each exposure's offer as of ``start_ts``, or nulls if there is none.

    This as-of join sorts lines and exposures together and forward-fills the terms, which avoids
    a row explosion for offers with both many exposures and many deliveries.
    """
    terms = struct("line_id", "offer_type", *NUMERIC_TERMS).alias("terms")
    lines = accepted.select(
        col("id").alias("offer_id"), col("delivered_ts").alias("ts"), "line_id", terms
    )
    exposure_events = exposures.select(
        "offer_id", col("start_ts").alias("ts"), "exposure_id"
    )
    timeline = lines.unionByName(exposure_events, allowMissingColumns=True)

    def forward_fill_terms(subset: KeySubset) -> DataFrame:
        # Nulls sort first: an exposure with a null start precedes every line, and a line precedes
        # exposures with the same timestamp.
        order_by = ["ts", "exposure_id", "line_id"]
        filled = subset.running(
            subset.distinct_rows(timeline), order_by, in_force=last_before("terms")
        )
        return filled.where(col("exposure_id").isNotNull()).select(
            "exposure_id", "in_force.*"
        )

    without_offer = (
        exposure_events.where(col("offer_id").isNull()).select("exposure_id").distinct()
    )
    matched = apply_by_key_subset(
        find_hot_keys("offer_id", timeline), forward_fill_terms
    )
    return matched.unionByName(without_offer, allowMissingColumns=True)
