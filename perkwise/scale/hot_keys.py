"""Detect hot keys, which are too large for one task, and salt them to avoid skewed joins.

Row counts per key are estimated from a sample. The estimate only selects the execution strategy:
every row is processed either way, and the result is the same.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from perkwise.sources.storage import checkpoint, is_broadcastable

HOT_KEY_ROWS_SETTING = "spark.perkwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Comparing two rows in a join costs about 1% as much as shuffling and sorting one row.
PAIRS_PER_ROW = 100
SAMPLED_ROWS_PER_HOT_KEY = 2_000
# Salt count for a key at the hot key threshold. Larger keys get proportionally more salts.
SALTS_PER_HOT_KEY = 8

MAX_LISTED_KEYS = 256
MAX_BROADCAST_KEYS = 200_000

SALT = "_salt"
_N_SALTS = "_n_salts"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of one column and their salt counts.

    Small sets are stored in ``listed`` as literals, so that filters can be pushed down to the file scan.
    Larger sets are stored in ``table``, which is broadcast only if its row count allows. ``n_rows`` is
    the estimated total row count across all keys, or 0 if unknown.
    """

    column: str
    listed: Mapping[object, int] = field(default_factory=dict)
    table: DataFrame | None = None
    n_rows: float = 0

    @classmethod
    def of(cls, key_counts: DataFrame) -> "HotKeys":
        """Materialize distinct keys and their row counts, so that all consumers see the same set.

        An optional row with a null key holds the total row count across all keys.
        """
        spark, (column, count_col) = key_counts.sparkSession, key_counts.columns
        n_salts = ceil(
            col(count_col) * SALTS_PER_HOT_KEY / get_hot_key_threshold(spark)
        )
        key_counts = key_counts.withColumn(
            _N_SALTS, least(n_salts, lit(4 * get_shuffle_partitions(spark))).cast("int")
        )
        head_rows = key_counts.take(MAX_LISTED_KEYS + 2)
        listed = sorted(
            (key, salt_count) for key, _, salt_count in head_rows if key is not None
        )
        if len(listed) <= MAX_LISTED_KEYS:
            return cls(
                column,
                dict(listed),
                n_rows=sum(count for key, count, _ in head_rows if key is None),
            )
        key_counts = checkpoint(key_counts)
        is_total = col(column).isNull()
        n_keys, total_rows = key_counts.agg(
            F.count(column), F.sum(when(is_total, col(count_col)))
        ).first()
        table = key_counts.where(~is_total).drop(count_col)
        return cls(
            column,
            table=broadcast(table) if n_keys <= MAX_BROADCAST_KEYS else table,
            n_rows=total_rows or 0,
        )

    def __bool__(self) -> bool:
        return bool(self.listed) or self.table is not None

    def select(self, df: DataFrame, hot: bool) -> DataFrame:
        """Return rows with hot keys if ``hot`` is true, otherwise rows with any other non-null key."""
        key = col(self.column)
        df = df.where(key.isNotNull())
        if self.table is not None:
            return df.join(self.table, self.column, "semi" if hot else "anti").select(
                *df.columns
            )
        is_listed = key.isin(list(self.listed))
        return df.where(is_listed if hot else ~is_listed)

    def scattered(self, fact_df: DataFrame, scatter_by: str) -> DataFrame:
        """Add a ``SALT`` column, derived from a hash of ``scatter_by`` for hot keys and 0 otherwise."""
        salt = pmod(F.hash(scatter_by), col(_N_SALTS))
        return self._with_salt_counts(fact_df).select(
            *fact_df.columns, salt.alias(SALT)
        )

    def copied(self, lookup_df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column, replicating each hot key's rows for every salt ``scattered`` can assign."""
        salts = explode(sequence(lit(0), col(_N_SALTS) - 1))
        return self._with_salt_counts(lookup_df).select(
            *lookup_df.columns, salts.alias(SALT)
        )

    def salted_join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        how: str,
        scatter_by: str,
    ) -> DataFrame:
        """Join ``fact_df`` to a lookup table with few rows per key, salting the hot keys.

        ``how`` must be inner, left, semi or anti. No broadcast is forced, so ``lookup_df`` can be any size.
        """
        if not self:
            return fact_df.join(lookup_df, list(join_keys), how)
        return (
            self.scattered(fact_df, scatter_by)
            .join(self.copied(lookup_df), [*join_keys, SALT], how)
            .drop(SALT)
        )

    def _with_salt_counts(self, df: DataFrame) -> DataFrame:
        if self.table is not None:
            return df.join(self.table, self.column, "left").fillna(1, _N_SALTS)
        if not self.listed:
            return df.withColumn(_N_SALTS, lit(1))
        salt_counts = map_from_arrays(
            lit(list(self.listed)), lit(list(self.listed.values()))
        )
        return df.withColumn(
            _N_SALTS, coalesce(try_element_at(salt_counts, col(self.column)), lit(1))
        )


def find_hot_keys(
    column: str, df: DataFrame, other_df: DataFrame | None = None
) -> HotKeys:
    """Find the values of ``column`` with too many rows for one task, and estimate the total row count.

    If ``df`` will be joined to ``other_df``, rows from both sides are counted, and a key is also hot
    when the join would compare too many row pairs.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    keys_df = df.select(column, lit(False).alias("partner"))
    if other_df is not None:
        keys_df = keys_df.union(other_df.select(column, lit(True)))
    n_pairs = (count_if("partner") / fraction) * (count_if(~col("partner")) / fraction)
    return HotKeys.of(
        keys_df.where(col(column).isNotNull())
        .sample(fraction, seed=0)
        .rollup(column)
        .agg((F.count("*") / fraction).alias("n_rows"), n_pairs.alias("n_pairs"))
        .where(
            col(column).isNull()
            | (col("n_rows") > threshold)
            | (col("n_pairs") > threshold * PAIRS_PER_ROW)
        )
        .drop("n_pairs")
    )


def _with_join_key(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Pack ``join_keys`` into a struct column on both sides for a null-safe join."""
    key = struct(*join_keys).alias("_key")
    return fact_df.select("*", key), lookup_df.select("*", key).drop(*join_keys)


def _broadcast_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    fact_df, lookup_df = _with_join_key(fact_df, lookup_df, join_keys)
    return fact_df.join(broadcast(lookup_df), "_key", how).drop("_key")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    scatter_by: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table of any size with few rows per key, using null-safe equality.

    If ``lookup_df`` is small enough it is broadcast, which makes skew harmless. Otherwise the hot keys
    of ``fact_df`` are salted. Detecting them scans ``fact_df``; if that is expensive, pass a cheaper
    DataFrame with similar row counts per key as ``sized_like``.
    """
    if is_broadcastable(lookup_df):
        return _broadcast_join(fact_df, lookup_df, join_keys, how)
    # Equal keys only have equal hashes if their data types match.
    common_schema = (
        fact_df.select(*join_keys).union(lookup_df.select(*join_keys)).schema
    )
    key_hash = xxhash64(
        *(col(key.name).cast(key.dataType) for key in common_schema)
    ).alias("_hash")
    hot_keys = find_hot_keys(
        "_hash", (fact_df if sized_like is None else sized_like).select(key_hash)
    )
    join_inputs = _with_join_key(
        fact_df.select("*", key_hash), lookup_df.select("*", key_hash), join_keys
    )
    return hot_keys.salted_join(*join_inputs, ["_hash", "_key"], how, scatter_by).drop(
        "_hash", "_key"
    )


def join_group_aggregates(
    fact_df: DataFrame,
    agg_df: DataFrame,
    join_keys: Sequence[str],
    scatter_by: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join each group's aggregates back to its rows.

    Spark cannot estimate the group count, so the aggregates are checkpointed, counted and broadcast if small.
    """
    agg_df = checkpoint(agg_df)
    if agg_df.count() <= MAX_BROADCAST_KEYS:
        return _broadcast_join(fact_df, agg_df, join_keys, "inner")
    return lookup_join(fact_df, agg_df, join_keys, "inner", scatter_by, sized_like)
