"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each shard has an inverted index. A query traverses only the posting lists of its essential terms, since
the other terms combined cannot reach the current top-k threshold. Non-essential terms are probed only for
the remaining candidates. The top hits from all shards are then merged. Weights may be negative.

Scores are summed as longs when the vector norms rule out overflow, and as Python integers otherwise.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    floor,
    map_entries,
    map_from_entries,
    row_number,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from perkwise.llm.arrays import run_starts
from perkwise.llm.blocks import search_in_blocks
from perkwise.llm.columns import as_id, is_finite_vector
from perkwise.sources.storage import checkpoint

SHARD_POSTINGS = 1 << 20
BLOCK_QUERIES = 2_048
# If the product of two L2 norms is below this limit, neither the inner product nor any partial sum overflows a long.
MAX_SAFE_NORM_PRODUCT = 9e18

_HIT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "width": pa.int64(),
        "digits": pa.binary(),
        "score": pa.int64(),
    }
)


def _l2_norms(table: pa.Table) -> np.ndarray:
    """Compute the L2 norm of each row's ``weights``."""
    weights = table["weights"].combine_chunks()
    squares = weights.flatten().to_numpy().astype(np.float64) ** 2
    return np.sqrt(
        np.bincount(weights.value_parent_indices().to_numpy(), squares, len(weights))
    )


def _encode_sortable_scores(scores: np.ndarray) -> list:
    """Encode arbitrarily large scores as the order-preserving columns ``width``, ``digits`` and ``score``.

    A score that fits in a long has width 0. Otherwise, ``digits`` holds its bytes and ``width`` holds the
    byte count, negated for negative scores.
    """

    def encode_score(score: int) -> tuple[int, bytes | None, int | None]:
        if -(2**63) <= score < 2**63:
            return 0, None, score
        width = score.bit_length() // 8 + 1
        return width if score > 0 else -width, score.to_bytes(width, signed=True), None

    if scores.dtype == object and len(scores):
        return [*map(list, zip(*map(encode_score, scores)))]
    return [
        np.zeros(len(scores), np.int64),
        pa.nulls(len(scores), pa.binary()),
        scores.astype(np.int64),
    ]


class Postings:
    """A term's posting list: the shard rows that contain the term and its impact in each."""

    def __init__(self, rows: np.ndarray, impacts: np.ndarray, n_rows: int):
        self._lowest = int(impacts.min())
        self._highest = int(impacts.max())
        self._rows, self._impacts = rows, impacts
        if 2 * len(rows) >= n_rows:
            # At this density, a dense array indexed by row uses less memory and avoids a binary search.
            self._rows = None
            self._impacts = np.zeros(n_rows, impacts.dtype)
            self._impacts[rows] = impacts

    def bound(self, weight: int) -> int:
        """Return an upper bound on this term's score contribution."""
        return max(weight * self._lowest, weight * self._highest, 0)

    def traverse(self, weight: int, scores: np.ndarray) -> None:
        """Add this term's contribution to ``scores`` in place for every row in the posting list."""
        scores[slice(None) if self._rows is None else self._rows] += (
            weight * self._impacts
        )

    def probe(self, weight: int, rows: np.ndarray) -> np.ndarray:
        """Return this term's score contribution for the given rows."""
        if self._rows is None:
            return weight * self._impacts[rows]
        positions = np.searchsorted(self._rows[:-1], rows)
        return weight * np.where(
            self._rows[positions] == rows, self._impacts[positions], 0
        )


class Shard:
    """An inverted index over rows of ``vec_id``, ``terms`` and ``weights``."""

    def __init__(self, table: pa.Table):
        self._table = table.sort_by("vec_id")
        self._ids = self._table["vec_id"].to_numpy()
        self._longest = float(_l2_norms(table).max(initial=1))
        self._postings: dict[type, dict[int, Postings]] = {}

    def _index(self, dtype: type) -> dict[int, Postings]:
        """Build each term's posting list, with impacts as longs, or as Python integers if ``dtype`` is ``object``."""
        term_lists = self._table["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        starts = run_starts(terms[order])
        rows = np.split(term_lists.value_parent_indices().to_numpy()[order], starts[1:])
        weights = self._table["weights"].combine_chunks().flatten().to_numpy()[order]
        impacts = np.split(
            (
                np.frompyfunc(int, 1, 1)(weights)
                if dtype is object
                else weights.astype(dtype)
            ),
            starts[1:],
        )
        return {
            term: Postings(*posting, len(self._ids))
            for term, *posting in zip(terms[order[starts]].tolist(), rows, impacts)
        }

    def search(
        self, query_id: int, terms: Sequence[int], weights: Sequence[int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding ``query_id`` and breaking ties by lowest id."""
        dtype = (
            np.int64
            if max(math.hypot(*weights), 1) * self._longest < MAX_SAFE_NORM_PRODUCT
            else object
        )
        if dtype not in self._postings:
            self._postings[dtype] = self._index(dtype)
        postings = self._postings[dtype]
        query = [
            (postings[term], int(weight))
            for term, weight in zip(terms, weights)
            if term in postings
        ]
        rows, scores = self._competitive(query, k + 1, dtype)
        top_indices = np.argsort(-scores, kind="stable")[: k + 1]
        top_indices = top_indices[self._ids[rows[top_indices]] != query_id][:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def _competitive(
        self, query: list[tuple[Postings, int]], k: int, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows in ascending order with their full scores, including the top ``k`` and all ties."""
        query.sort(key=lambda term: -term[0].bound(term[1]))
        # suffix_bounds[i] is an upper bound on the total contribution of query[i:] to any row's score.
        suffix_bounds = [
            *accumulate(
                (postings.bound(weight) for postings, weight in reversed(query)),
                initial=0,
            )
        ][::-1]
        scores = np.zeros(len(self._ids), dtype)
        threshold = None
        n_essential = 0
        while n_essential < len(query) and (
            threshold is None or suffix_bounds[n_essential] >= threshold
        ):
            postings, weight = query[n_essential]
            postings.traverse(weight, scores)
            n_essential += 1
            if (
                threshold is None
                and 2 * suffix_bounds[n_essential] <= suffix_bounds[0]
                and len(scores) > 2 * k
            ):
                threshold = self._score_reached(scores, query[n_essential:], k)
        if threshold is None:
            return np.arange(len(scores)), scores

        rows = np.flatnonzero(scores >= threshold - suffix_bounds[n_essential])
        scores = scores[rows]
        for (postings, weight), remaining_bound in zip(
            query[n_essential:], suffix_bounds[n_essential + 1 :]
        ):
            scores += postings.probe(weight, rows)
            candidate_indices = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[candidate_indices]
            scores = scores[candidate_indices]
        return rows, scores

    @staticmethod
    def _score_reached(
        partial_scores: np.ndarray, remaining: list[tuple[Postings, int]], k: int
    ) -> int:
        """Compute a lower bound on the k-th best score by fully scoring the rows with the highest partial scores."""
        top_rows = np.argpartition(partial_scores, -2 * k)[-2 * k :]
        full_scores = partial_scores[top_rows] + sum(
            postings.probe(weight, top_rows) for postings, weight in remaining
        )
        return int(np.sort(full_scores)[-k])


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` that maps each dimension of ``embedding`` to ``floor(scale * x)``.

    The weights are integers stored as doubles because they may overflow a long. Embeddings that are
    null, or contain a null or non-finite element, are dropped.
    """

    def safe_floor(x: Column) -> Column:
        # Spark's floor clamps to the long range. Doubles of magnitude 2**52 or more are already integers.
        return when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)

    embedding = col("embedding").cast("array<double>")
    entries = transform(
        embedding, lambda x, dimension: struct(dimension, safe_floor(x * scale))
    )
    valid_embeddings = embeddings.where(is_finite_vector(embedding))
    return valid_embeddings.select("vec_id", map_from_entries(entries).alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_postings: int = SHARD_POSTINGS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and a sparse or dense ``vector``, a map from integer terms to integer
    weights. Missing terms and null weights count as 0. A query never matches its own id, and ties are broken
    by lowest id. Rows are deduplicated by id, keeping the maximum vector. Rows with a null id or vector
    are ignored. A hit whose score overflows a long is still ranked exactly, but has a null ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(block: pa.Table, table: pa.Table) -> pa.Table:
        if not block.num_rows or not table.num_rows:
            return _HIT_SCHEMA.empty_table()
        shard = Shard(table)
        ids, scores = zip(
            *(
                shard.search(q["vec_id"], q["terms"], q["weights"], k)
                for q in block.to_pylist()
            )
        )
        query_ids = np.repeat(block["vec_id"].to_numpy(), [*map(len, ids)])
        return pa.table(
            [
                query_ids,
                np.concatenate(ids),
                *_encode_sortable_scores(np.concatenate(scores)),
            ],
            schema=_HIT_SCHEMA,
        )

    def search(block: pa.Table, table: pa.Table) -> pa.Table:
        # Index vectors with very large norms separately so that the rest can use fast int64 arithmetic.
        has_large_norm = _l2_norms(table) >= math.sqrt(MAX_SAFE_NORM_PRODUCT)
        return pa.concat_tables(
            search_shard(block, table.filter(mask))
            for mask in (~has_large_norm, has_large_norm)
        )

    rows = _to_sparse_vectors(candidates)
    shard_rows = (
        shard_postings // int(1 + (rows.agg(avg(size("terms"))).first()[0] or 0)) + 1
    )
    schema = "query_id long, vec_id long, width long, digits binary, score long"
    hits = search_in_blocks(
        _to_sparse_vectors(queries), rows, search, schema, block_queries, shard_rows
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        *map(desc, ("width", "digits", "score")), "vec_id"
    )
    rank = row_number().over(rank_window)
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_sparse_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per id with its nonzero ``weights`` and their ``terms``, dropping null ids and vectors."""
    dtype = (
        "double"
        if vectors.select("vector").schema[0].dataType.valueType == DoubleType()
        else "long"
    )
    entries = F.filter(
        map_entries(col("vector").cast(f"map<long,{dtype}>")),
        lambda entry: entry["value"] != 0,
    )
    valid_vectors = vectors.where(col("vec_id").isNotNull() & col("vector").isNotNull())
    entries_df = valid_vectors.select(as_id("vec_id"), entries.alias("entries"))
    vector = struct(
        col("entries.key").alias("terms"), col("entries.value").alias("weights")
    )
    return checkpoint(
        entries_df.groupBy("vec_id")
        .agg(F.max(vector).alias("vector"))
        .select("vec_id", "vector.*")
    )
