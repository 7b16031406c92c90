"""Money and other numeric helpers.

Amounts are summed as integer cents, which is exact and far cheaper than high-precision decimal arithmetic.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    when,
)

MONEY_TOTAL_TYPE = "decimal(22,2)"


def to_cents(amount_col: str) -> Column:
    """Convert a column of amounts with two decimal places to integer cents."""
    return (col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount of type ``MONEY_TOTAL_TYPE``."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def money_sum(amount_col: str) -> Column:
    """Sum a column of amounts exactly, returning 0 when there are no non-null values."""
    return from_cents(sum_or_zero(to_cents(amount_col)))


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = col(col_name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def clipped_log1p(col_name: str) -> Column:
    """Compute ``ln(1 + max(x, 0))`` to reduce the skew of long-tailed counts and amounts."""
    return log1p(greatest(col(col_name).cast("double"), lit(0.0)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, divisor)
