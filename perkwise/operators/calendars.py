"""Gap filling for time series. Tables with one row per day are bounded by the date range, not by data volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    when,
)


def fill_missing_dates(
    df: DataFrame, date_col: str, counts: Column | None = None
) -> DataFrame:
    """Add the missing dates to a table with one row per day; their other columns are null.

    The result runs from the first to the last date matching the ``counts`` predicate; by default all rows match.
    """
    matching_date = col(date_col) if counts is None else when(counts, col(date_col))
    date_window = Window.orderBy(date_col)
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = df.where(col(date_col).isNotNull()).withColumns(
        {
            "_until": coalesce(
                date_sub(lead(date_col).over(date_window), 1), col(date_col)
            ),
            "_first": F.min(matching_date).over(unbounded_window),
            "_last": F.max(matching_date).over(unbounded_window),
        }
    )
    is_original_row = col("_day") == col(date_col)
    return (
        spans.where(col(date_col).between(col("_first"), col("_last")))
        .withColumn("_day", explode(sequence(date_col, least("_until", "_last"))))
        .select(
            col("_day").alias(date_col),
            *(
                when(is_original_row, col(name)).alias(name)
                for name in df.columns
                if name != date_col
            ),
        )
    )
