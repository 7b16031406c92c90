"""Read and write offer catalogs as JSON Lines or as Parquet partitioned by offer type.

A line is *well-formed* if it is exactly one JSON object whose six offer fields have their declared
types. Nulls and missing keys are read as null, unknown keys are ignored, keys are case-sensitive, and
the last value is used for duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    inline_outer,
    lit,
    md5,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from perkwise.sources.tables import SCHEMAS

# Each field's declared type and the variant types accepted for it in JSON.
FIELD_TYPES = {
    "id": ("string", ["STRING"]),
    "offer_type": ("string", ["STRING"]),
    "reward": ("bigint", ["BIGINT"]),
    "difficulty": ("bigint", ["BIGINT"]),
    "duration": ("double", ["BIGINT", "DECIMAL", "DOUBLE"]),
    "channels": ("array<string>", ["ARRAY<STRING>", "ARRAY<VOID>"]),
}
OFFER_FIELDS = tuple(FIELD_TYPES)

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
PLAIN_FOLDER_NAME = r"\A[a-z][a-z0-9_]{0,63}\z"


def is_blank(text_col: str = "line_text") -> Column:
    """Return a predicate that matches empty or whitespace-only lines."""
    return ~col(text_col).rlike(r"\S")


def parse_offer_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text``, adding the six offer fields and a ``well_formed`` flag.

    All fields of a malformed line are null. Spark's JSON reader is too lenient on its own: it coerces
    numbers to strings and ignores trailing text. Fields are therefore read as variants and type-checked,
    and each line is wrapped in an array, followed by a sentinel derived from the line's hash. The
    sentinel is parsed as the second element only if the line is exactly one complete JSON value.
    """
    line_hash = xxhash64("line_text")
    wrapped = concat(
        lit('{"items":['),
        "line_text",
        lit(',{"reward":'),
        line_hash.cast("string"),
        lit("}]}"),
    )
    item_schema = ", ".join(f"{name} variant" for name in OFFER_FIELDS)
    parsed = from_json(
        wrapped, f"items array<struct<{item_schema}>>, unreadable string", STRICT_JSON
    )

    offer = get("items", 0)
    sentinel = get("items", 1)
    well_formed = (
        col("unreadable").isNull()
        & offer.isNotNull()
        & try_variant_get(sentinel["reward"], "$", "bigint").eqNullSafe(line_hash)
    )
    for name, (_, accepted_types) in FIELD_TYPES.items():
        variant_type = substring_index(schema_of_variant(offer[name]), "(", 1)
        well_formed &= offer[name].isNull() | variant_type.isin("VOID", *accepted_types)
    fields = [
        try_variant_get(offer[name], "$", data_type).alias(name)
        for name, (data_type, _) in FIELD_TYPES.items()
    ]

    # Unlike projections, generators prevent downstream filters from re-parsing and re-validating the line.
    return (
        lines.where(~is_blank())
        .select("*", inline_outer(array(parsed)))
        .select(
            *lines.columns,
            explode_outer(array(when(well_formed, struct(*fields)))).alias("offer"),
        )
        .select(
            *lines.columns, "offer.*", col("offer").isNotNull().alias("well_formed")
        )
    )


def read_offers(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read a directory of delivered JSON Lines files using the declared offer schema.

    In ``FAILFAST`` mode, a malformed line fails the job. In ``PERMISSIVE`` mode, it produces a row of
    nulls with the raw line in an extra ``corrupt_record`` column.
    """
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError(f"mode must be 'FAILFAST' or 'PERMISSIVE', not {mode!r}")
    parsed_df = parse_offer_lines(spark.read.text(path, lineSep="\n").toDF("line_text"))
    corrupt_record = when(~col("well_formed"), col("line_text"))
    if mode == "PERMISSIVE":
        return parsed_df.select(*OFFER_FIELDS, corrupt_record.alias("corrupt_record"))
    error_message = concat(lit("malformed offer line: "), "line_text")
    return parsed_df.where(assert_true("well_formed", error_message).isNull()).select(
        *OFFER_FIELDS
    )


def unpack_deliveries(lines: DataFrame, path: str) -> None:
    """Write the archive table of delivered lines to a new directory of JSON Lines files."""
    lines.select("line_text").write.mode("errorifexists").text(path, lineSep="\n")


def write_offers(offers: DataFrame, path: str, file_format: str = "json") -> None:
    """Export offers losslessly as ``json``, or as ``parquet`` partitioned by offer type.

    Fails if the path exists. Partition directory names cannot distinguish empty strings from null, and
    some file systems do not preserve their case or length. Types that are unsafe as directory names are
    therefore partitioned by their hash, and the original value is stored in each row.
    """
    if _validate_format(file_format) == "json":
        offers.write.mode("errorifexists").json(path, ignoreNullFields=False)
        return
    export_df = offers.withColumns(
        {"exact_type": col("offer_type"), "offer_type": _folder_name(col("offer_type"))}
    )
    export_df.hint("rebalance", "offer_type").write.mode("errorifexists").partitionBy(
        "offer_type"
    ).parquet(path)


def read_exported_offers(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    schema: str = SCHEMAS["offers"],
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Read offers exported by ``write_offers``, preserving NaN and infinite durations.

    If ``types`` is set, only those offer types are returned, using partition pruning for Parquet exports.
    """
    if _validate_format(file_format) == "json":
        offers = spark.read.schema(schema).json(path, mode="FAILFAST")
    else:
        export_df = spark.read.schema(f"{schema}, exact_type string").parquet(path)
        if types is not None:
            export_df = export_df.where(
                col("offer_type").isin(
                    [_folder_name(lit(offer_type)) for offer_type in types]
                )
            )
        offers = export_df.withColumn("offer_type", col("exact_type")).select(
            *StructType.fromDDL(schema).names
        )
    return (
        offers if types is None else offers.where(col("offer_type").isin(list(types)))
    )


def _folder_name(offer_type: Column) -> Column:
    return when(offer_type.rlike(PLAIN_FOLDER_NAME), offer_type).otherwise(
        concat(lit("other-"), md5(offer_type))
    )


def _validate_format(file_format: str) -> str:
    if file_format not in ("json", "parquet"):
        raise ValueError(
            f"file_format must be 'json' or 'parquet', not {file_format!r}"
        )
    return file_format
