"""The raw tables of a loyalty programme and their declared schemas.

The logs have at-least-once delivery: rows that share an ``exposure_id`` or ``purchase_id`` are
exact duplicates. All columns except ids and arrival times are nullable, and the catalog is unvalidated.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

SCHEMAS = {
    "offers": (
        "id string, offer_type string, reward bigint, difficulty bigint, duration double, "
        "channels array<string>"
    ),
    "offer_lines": "line_id bigint, file_name string, delivered_ts timestamp_ntz, line_text string",
    "members": "user_id bigint, joined_on date, age int, gender string, income double",
    "exposures": (
        "exposure_id bigint, user_id bigint, offer_id string, start_ts timestamp_ntz, channel string, "
        "logged_ts timestamp_ntz"
    ),
    "purchases": (
        "purchase_id bigint, user_id bigint, ts timestamp_ntz, amount decimal(12,2), logged_ts timestamp_ntz"
    ),
    "trial_assignments": (
        "assignment_id bigint, user_id bigint, offer_id string, start_ts timestamp_ntz, holdout boolean"
    ),
    "trial_purchases": "purchase_id bigint, user_id bigint, ts timestamp_ntz, amount decimal(12,2)",
}
LOG_ID_COLUMNS = {
    "exposures": "exposure_id",
    "purchases": "purchase_id",
    "offer_lines": "line_id",
}
ARRIVAL_TIME_COLUMNS = {
    "exposures": "logged_ts",
    "purchases": "logged_ts",
    "offer_lines": "delivered_ts",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has the wrong type."""


def require_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``table`` and select only the declared columns."""
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return df.select(*expected_schema.names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame (e.g. fitted parameters) from literals; ``createDataFrame`` would start Python workers."""
    row_type = StructType.fromDDL(schema)
    row_array = array(*(struct(*map(lit, row)).cast(row_type) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_array.cast(ArrayType(row_type)))
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the raw tables, stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    @property
    def offers(self) -> DataFrame:
        return self.read("offers")

    @property
    def offer_lines(self) -> DataFrame:
        return self.read("offer_lines")

    @property
    def members(self) -> DataFrame:
        return self.read("members")

    @property
    def exposures(self) -> DataFrame:
        return self.read("exposures")

    @property
    def purchases(self) -> DataFrame:
        return self.read("purchases")
