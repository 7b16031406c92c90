"""Train/test splitting, imputation and scaling. Null, NaN and infinite values count as missing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    stddev_pop,
    substring,
    when,
)

from perkwise.functions.numbers import finite_or_null
from perkwise.operators.distributions import profile_columns

SEED = 42


def hash_bucket(key: str, n_buckets: int, seed: int = SEED) -> Column:
    """Return a deterministic bucket for the key: the first 32 bits of MD5("seed:key") modulo ``n_buckets``."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def split_by_key(
    df: DataFrame, key: str, test_percent: int = 20, seed: int = SEED
) -> DataFrame:
    """Add ``split`` (``test`` or ``train``). Rows with the same key share a split; null keys get null."""
    split = when(hash_bucket(key, 100, seed) < test_percent, "test").otherwise("train")
    return df.withColumn("split", when(col(key).isNotNull(), split))


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows that ``split_by_key`` assigned to the training split."""
    return df.where(col("split") == "train")


def impute_missing(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str = "mean",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Impute missing values with the ``mean`` or exact ``median`` of ``fit_on``, which defaults to ``df``.

    The columns are cast to double, and ``<column>_missing`` flags the missing values. These stay
    null if the column has no valid values in ``fit_on``.
    """
    fit_on = df if fit_on is None else fit_on
    if strategy == "mean":
        fill_values = (
            fit_on.agg(*(avg(finite_or_null(name)).alias(name) for name in columns))
            .first()
            .asDict()
        )
    elif strategy == "median":
        fill_values = dict(
            profile_columns(fit_on, columns, exact=True)
            .select("column_name", "median")
            .collect()
        )
    else:
        raise ValueError(f"strategy must be 'mean' or 'median', not {strategy!r}")
    flagged = df.withColumns(
        {f"{name}_missing": finite_or_null(name).isNull() for name in columns}
    )
    return flagged.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(fill_values[name]))
            for name in columns
        }
    )


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean and population standard deviation; both are ``None`` if it had no values."""

    column: str
    mean: float | None
    deviation: float | None

    def z_score(self) -> Column:
        """Return the standardized column. Non-missing values map to 0 if the column was constant."""
        value = finite_or_null(self.column)
        if self.deviation == 0:
            return when(value.isNotNull(), 0.0)
        return (value - lit(self.mean)) / lit(self.deviation).cast("double")


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> list[ScalerStats]:
    """Compute each column's mean and standard deviation in one pass."""

    def mean_and_stddev(value: Column) -> Column:
        # Merging partial aggregates can give a constant column a tiny nonzero standard deviation.
        return array(
            avg(value),
            when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value)),
        )

    stats_row = df.agg(
        *(mean_and_stddev(finite_or_null(name)) for name in columns)
    ).first()
    return [ScalerStats(name, *stats) for name, stats in zip(columns, stats_row)]


def apply_scalers(df: DataFrame, scalers: Sequence[ScalerStats]) -> DataFrame:
    """Add ``<column>_z`` for each scaler."""
    return df.withColumns(
        {f"{scaler.column}_z": scaler.z_score() for scaler in scalers}
    )


def standardize(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add z-scores as ``<column>_z`` using statistics from ``fit_on``, which defaults to ``df``."""
    return apply_scalers(df, fit_scalers(df if fit_on is None else fit_on, columns))
