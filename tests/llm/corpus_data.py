"""Synthetic test documents and vectors, and brute-force reference helpers."""

import random
from collections.abc import Callable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, source string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row key lot size count copies unit place node root first score spans redacted fingerprint digest length "
    "offset piece cell vector target label m fetch entry kept bucket shard block"
).split()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sé va ños dor pli".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def min_reachable_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """For each index, return the minimum non-null id in its connected component."""
    min_ids = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = [other for other in unvisited if has_edge(node, other)]
            unvisited.difference_update(neighbors)
            component += neighbors
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        for node in component:
            min_ids[node] = min_id
    return min_ids


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
