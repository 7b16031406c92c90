"""Distributed block-wise inversion of a sparse matrix of any size."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
)

from perkwise.sources.storage import checkpoint

BLOCK_SIZE = 512
_BLOCK_SCHEMA = "row int, column int, places array<int>, values array<double>"


def inverse(entries: DataFrame, size: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the non-zero entries ``(i, j, value)`` of the inverse, using block Gauss-Jordan elimination.

    Indices are zero-based, and entries with the same indices are summed. Blocks are never swapped, so every
    leading principal submatrix must be invertible, as is the case for an absorbing Markov chain. Each task
    holds three square blocks at a time, and all-zero blocks are not stored.
    """
    width = min(block_size, size)
    n_blocks = -(-size // width)
    i, j, row, column = map(col, ("i", "j", "row", "column"))
    padding = entries.sparkSession.range(size, n_blocks * width).select(
        "id", "id", lit(1.0)
    )
    padded = entries.select(i, j, "value").union(padding)
    blocks = padded.groupBy(
        (i / width).cast("int").alias("row"), (j / width).cast("int").alias("column")
    ).agg(
        collect_list(
            struct((i % width * width + j % width).cast("int").alias("place"), "value")
        ).alias("cells")
    )
    blocks = blocks.select(
        row,
        column,
        col("cells.place").alias("places"),
        col("cells.value").alias("values"),
    )

    def replicate_along(axis: str, df: DataFrame) -> DataFrame:
        return df.withColumn(axis, explode(sequence(lit(0), lit(n_blocks - 1))))

    def compute_multiplier(operands: dict[str, np.ndarray]) -> np.ndarray:
        return operands["own"] @ np.linalg.inv(operands["pivot"])

    def eliminate(operands: dict[str, np.ndarray]) -> np.ndarray:
        return (
            operands["own"] - operands["ratio"] @ operands["above"]
            if {"ratio", "above"} <= operands.keys()
            else operands["own"]
        )

    def build_diagonal_block(block: DataFrame, value: float) -> DataFrame:
        flat_indices = sequence(lit(0), lit(width * width - 1), lit(width + 1))
        return block.withColumns(
            {"places": flat_indices, "values": array_repeat(lit(value), width)}
        )

    for k in range(n_blocks):
        blocks = checkpoint(blocks)
        pivot = blocks.where((row == k) & (column == k))
        remaining = blocks.where((row != k) & (column != k))
        # Substituting -I and I for the pivot lets the same formula update the pivot row and column too.
        pivot_column = blocks.where((row != k) & (column == k)).union(
            build_diagonal_block(pivot, -1.0)
        )
        pivot_row = blocks.where((row == k) & (column != k)).union(
            build_diagonal_block(pivot, 1.0)
        )
        multipliers = _combine_blocks(
            compute_multiplier,
            width,
            own=pivot_column,
            pivot=replicate_along("row", pivot),
        )
        blocks = _combine_blocks(
            eliminate,
            width,
            own=remaining,
            ratio=replicate_along("column", multipliers),
            above=replicate_along("row", pivot_row),
        )

    cells = blocks.select(row, column, inline(arrays_zip("places", "values")))
    return cells.select(
        (row.cast("long") * width + floor(col("places") / width)).alias("i"),
        (column.cast("long") * width + col("places") % width).alias("j"),
        col("values").alias("value"),
    ).where(i < size)


def _combine_blocks(
    func: Callable[[dict[str, np.ndarray]], np.ndarray],
    width: int,
    **operands: DataFrame
) -> DataFrame:
    """Apply ``func`` to the blocks at each position, keyed by operand name. Missing blocks default to zero."""

    def compute_block(group: pa.Table) -> pa.Table:
        blocks = defaultdict(lambda: np.zeros((width, width)))
        for name, flat_indices, values in zip(
            group["name"].to_pylist(), group["places"], group["values"]
        ):
            np.add.at(
                blocks[name].reshape(-1),
                flat_indices.values.to_numpy(),
                values.values.to_numpy(),
            )
        result = func(blocks).ravel()
        flat_indices = np.flatnonzero(result).astype(np.int32)
        block = {
            "row": group["row"][:1],
            "column": group["column"][:1],
            "places": [flat_indices],
            "values": [result[flat_indices]],
        }
        return pa.table(block)[: min(len(flat_indices), 1)]

    combined_df, *other_dfs = (
        blocks.withColumn("name", lit(name)) for name, blocks in operands.items()
    )
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df)
    return combined_df.groupBy("row", "column").applyInArrow(
        compute_block, _BLOCK_SCHEMA
    )
