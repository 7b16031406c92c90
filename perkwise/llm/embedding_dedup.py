"""Cluster near-duplicate embeddings by cosine similarity, using an inverted multi-index to generate candidates.

Identical vectors are deduplicated first. Each vector is indexed in its nearest cell and probes the nearest
cells, where it is compared exactly with the vectors indexed there. Oversized cells are split into tiles.
Candidate pairs are never shuffled: each task emits only link counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from perkwise.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    rebatch_by_group,
)
from perkwise.llm.blocks import search_in_blocks
from perkwise.llm.columns import as_id, is_finite_vector
from perkwise.llm.components import propagate_component_min, build_star_forest
from perkwise.llm.multi_index import TRIAL_VECTORS, MultiIndex, normalize_rows
from perkwise.scale.hot_keys import lookup_join
from perkwise.sources.storage import checkpoint

VECTORS_PER_CELL = 32
SAMPLES_PER_CODEWORD = 32
MIN_SAMPLE = 2_000
MAX_SAMPLE = 65_536
TILE_VECTORS = 1_024
RECALL_QUERY_STEP = 50

_LINK_SCHEMA = "node long, root long, n_links long"


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, replacing empty, zero and non-finite vectors with null."""
    vector = col("embedding")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    return embeddings.select(as_id("vec_id"), when(is_valid, vector).alias("vector"))


def _to_unit_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` and return them as L2-normalized matrix rows."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), dim))
    value_indices = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.minimum(lengths, dim)
    )
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()[
        value_indices
    ]
    return normalize_rows(matrix)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.97,
    max_sample: int = MAX_SAMPLE,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Linked rows have a cosine similarity of at least ``threshold``. The probe count is tuned to reach ``recall``
    for pairs exactly at the threshold; recall is higher for more similar pairs. The index covers all vectors but
    is trained on at most ``max_sample`` of them, sampled by hash. The probe count is tuned on held-out vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links, and only
    vectors of the same dimension can be linked. Duplicate rows link to each other. A row with a null id
    can be linked, but never supplies a ``component_id`` and is not kept.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be above 0 and at most 1")
    rows = _prepare_vectors(embeddings)
    by_vector = rows.dropna(subset="vector").groupBy("vector")
    vector_counts = by_vector.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    distinct_vectors = checkpoint(
        vector_counts.withColumn("node", monotonically_increasing_id())
    )

    cells = _fit_probe_cells(distinct_vectors, threshold, recall, max_sample)
    tiles = _assign_tiles(
        distinct_vectors.select("node", "copies", "vector", cells.alias("cells")),
        tile_vectors,
    )
    links = checkpoint(
        tiles.mapInArrow(partial(_verify_candidates, threshold), _LINK_SCHEMA)
    )

    components = propagate_component_min(
        distinct_vectors, "node", "first", links.select("node", "root")
    )
    with_link_counts = components.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    component_id = coalesce("first", "vec_id")
    return lookup_join(
        rows, with_link_counts, ["vector"], "left", scatter_by="vec_id"
    ).select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _fit_probe_cells(
    distinct_df: DataFrame, threshold: float, recall: float, max_sample: int
) -> Column:
    """Fit an index sized to the input and return a column of the cells to probe for each ``vector``."""
    n_vectors = distinct_df.count()
    n_codewords = (
        min(
            math.isqrt(n_vectors // VECTORS_PER_CELL),
            max_sample // SAMPLES_PER_CODEWORD,
        )
        or 1
    )
    n_held_out = min(TRIAL_VECTORS, n_vectors // 2)
    n_sampled = (
        min(max(n_codewords * SAMPLES_PER_CODEWORD, MIN_SAMPLE), max_sample)
        + n_held_out
    )
    sample = (
        distinct_df.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(n_sampled)
        .toArrow()[0]
        .combine_chunks()
    )
    if not len(sample):
        return array().cast("array<long>")
    dim = int(np.median(sample.value_lengths()))
    train, held_out = np.split(_to_unit_matrix(sample, dim), [len(sample) - n_held_out])
    index = MultiIndex.fit(train, n_codewords)
    n_probes = index.cells_for_recall(held_out, threshold, recall)

    @arrow_udf("array<long>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        # Offset the cell ids so that vectors of different dimensions never share a cell.
        cell_offsets = (
            vectors.value_lengths().to_numpy().astype(np.int64) * index.n_cells
        )
        cells = cell_offsets[:, None] + index.nearest_cells(
            _to_unit_matrix(vectors, dim), n_probes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * n_probes, cells.ravel()
        )

    return nearest_cells("vector")


def _assign_tiles(vectors: DataFrame, tile_vectors: int) -> DataFrame:
    """Partition and sort by ``cell`` and ``tile``. Each query/indexed pair in a cell shares exactly one tile."""
    home_cell = get("cells", 0)
    assignments = vectors.select(
        "*", posexplode_outer(array_prepend("cells", home_cell)).alias("step", "cell")
    )
    is_indexed = col("step") == 0
    n_splits = [
        ceil(count_if(condition) / tile_vectors)
        for condition in (is_indexed, ~is_indexed)
    ]
    grid_sizes = assignments.groupBy("cell").agg(
        n_splits[0].alias("n_rows"), n_splits[1].alias("n_columns")
    )
    oversized_cells = checkpoint(grid_sizes.where(col("n_rows") * col("n_columns") > 1))

    n_rows, n_columns = (coalesce(name, lit(1)) for name in ("n_rows", "n_columns"))
    row, column = (pmod(xxhash64("node"), n) for n in (n_rows, n_columns))
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    tiled = lookup_join(
        assignments, oversized_cells, ["cell"], "left", scatter_by="node"
    ).select(
        "cell",
        explode(when(is_indexed, row_tiles).otherwise(column_tiles)).alias("tile"),
        is_indexed.alias("resident"),
        when(is_indexed, col("cells")).alias("cells"),
        home_cell.alias("home"),
        "node",
        "copies",
        "vector",
    )
    return tiled.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "resident"
    )


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "cell", "tile"):
        bounds = [
            *run_starts(*columns_to_numpy(batch, "cell", "tile")).tolist(),
            batch.num_rows,
        ]
        results = [
            links
            for start, end in pairwise(bounds)
            for links in _tile_links(batch[start:end], threshold)
        ]
        if results:
            yield pa.record_batch(
                [*map(np.concatenate, zip(*results))], ["node", "root", "n_links"]
            )


def _tile_links(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's linked nodes, the minimum node of each one's component in the tile, and their link counts."""
    node_ids, copies, home_cells, is_indexed = columns_to_numpy(
        tile, "node", "copies", "home", "resident"
    )
    n_queries = len(node_ids) - is_indexed.sum()
    vectors = normalize_rows(
        tile["vector"].flatten().to_numpy().reshape(len(node_ids), -1)
    )
    similarities = vectors[:n_queries] @ vectors[n_queries:].T
    is_match = (similarities >= threshold) & (
        node_ids[:n_queries, None] != node_ids[n_queries:]
    )
    if not is_match.any():
        return
    # Vectors that probe each other's cells are compared twice. Count the link only when the query is the smaller node.
    query_cells, cell_idx = np.unique(home_cells[:n_queries], return_inverse=True)
    probed_cells = (
        tile["cells"][n_queries:].flatten().to_numpy().reshape(is_match.shape[1], -1)
    )
    is_mutual = np.array([(probed_cells == cell).any(axis=1) for cell in query_cells])[
        cell_idx
    ]
    query_idx, match_idx = np.nonzero(
        is_match & (~is_mutual | (node_ids[:n_queries, None] < node_ids[n_queries:]))
    )
    match_idx += n_queries

    unique_nodes, node_idx = np.unique(node_ids, return_inverse=True)
    n_links = np.zeros(len(unique_nodes), np.int64)
    root_idx = np.arange(len(unique_nodes))
    np.add.at(n_links, node_idx[query_idx], copies[match_idx])
    np.add.at(n_links, node_idx[match_idx], copies[query_idx])
    leaves, roots = build_star_forest(node_idx[query_idx], node_idx[match_idx])
    root_idx[leaves] = roots
    has_links = n_links > 0
    yield unique_nodes[has_links], unique_nodes[root_idx[has_links]], n_links[has_links]


def evaluate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.95,
    query_step: int = RECALL_QUERY_STEP,
) -> DataFrame:
    """Compare ``embedding_groups`` with brute force, returning one row of ``n_found``, ``n_true`` and ``recall``.

    Rows whose id is divisible by ``query_step`` are compared with all rows, in blocks. Ids must be unique.
    """

    def count_links(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return pa.table({"n_true": [0]})
        vectors = [side["vector"].combine_chunks() for side in (block, shard)]
        lengths = [side.value_lengths().to_numpy() for side in vectors]
        left, right = (_to_unit_matrix(side, lengths[0].max()) for side in vectors)
        ids = [side["vec_id"].to_numpy() for side in (block, shard)]
        is_comparable = np.equal.outer(*lengths) & np.not_equal.outer(*ids)
        return pa.table(
            {
                "n_true": [
                    np.count_nonzero(is_comparable & (left @ right.T >= threshold))
                ]
            }
        )

    is_query = col("vec_id") % query_step == 0
    rows = checkpoint(_prepare_vectors(embeddings).dropna())
    exact = search_in_blocks(
        rows.where(is_query),
        rows,
        count_links,
        "n_true long",
        TILE_VECTORS,
        8 * TILE_VECTORS,
    )
    link_counts = exact.unionByName(
        groups.where(is_query).select("n_links"), allowMissingColumns=True
    )
    totals = link_counts.agg(
        F.sum("n_links").alias("n_found"), F.sum("n_true").alias("n_true")
    )
    return totals.withColumn("recall", try_divide("n_found", "n_true"))
