"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    forall,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

from perkwise.sources.storage import estimate_max_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_SPLIT_BYTES = 4 << 20


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def to_utf8(col_name: str = "text") -> Column:
    """Encode a text column as valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(text_or_empty(col_name)).cast("binary")


def word_count(col_name: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(col_name), lit(WORD_PATTERN)).cast("long")


def as_id(col_name: str) -> Column:
    """Cast an id column of any integer type to long."""
    return col(col_name).cast("long").alias(col_name)


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and that every element is non-null and finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return vector.isNotNull() & all_finite


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(log n) passes. ``combine`` must be associative."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(get_levels(array), array, scan_step))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for one split per core. Use before costly per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_max_bytes(df) < n_cores * MIN_SPLIT_BYTES
        else df
    )
