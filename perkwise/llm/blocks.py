"""Compare a set of queries against every row of a table using a block nested-loop join."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    queries_per_block: int,
    rows_per_shard: int,
) -> DataFrame:
    """Apply ``search(block, shard)`` to every pair of query block and candidate shard.

    Both sides are hash-partitioned on ``vec_id``, which must be unique. Neither is broadcast, so both
    may be of any size. Both are counted first, so they should be materialized to avoid recomputation.
    """
    n_blocks = queries.count() // queries_per_block + 1
    n_shards = candidates.count() // rows_per_shard + 1

    def replicate(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        replica = explode(sequence(lit(0), lit(n_replicas - 1)))
        # Both sides may come from the same table, so re-alias the columns to avoid self-join ambiguity.
        aliased = df.toDF(*df.columns)
        return aliased.withColumn(
            hash_col, pmod(F.hash("vec_id"), lit(n_buckets))
        ).withColumn(replica_col, replica)

    sides = replicate(queries, "block", n_blocks, "shard", n_shards), replicate(
        candidates, "shard", n_shards, "block", n_blocks
    )
    # Each block-shard pair is small but compute-heavy, so set the partition count to stop Spark coalescing them.
    n_tasks = min(
        n_blocks * n_shards,
        max(n_shards, 4 * candidates.sparkSession.sparkContext.defaultParallelism),
    )
    left, right = (
        side.repartition(n_tasks, "block", "shard").groupBy("block", "shard")
        for side in sides
    )
    return left.cogroup(right).applyInArrow(search, schema)
