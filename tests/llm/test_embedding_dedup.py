"""Tests of embedding similarity links and duplicate groups against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from perkwise.llm import jobs
from perkwise.llm.embedding_dedup import embedding_groups, evaluate_link_recall
from perkwise.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.corpus_data import (
    EMBEDDING_SCHEMA,
    sort_rows,
    min_reachable_ids,
    table,
    with_clashing_columns,
)


def rotate_vectors(vectors, cosines, rng):
    """Randomly rotate each unit vector so that it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def exact_adjacency_matrix(vectors):
    normalized = normalize_rows(vectors.astype(np.float32))
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(normalized), dtype=bool)


def test_multi_sequence_visits_cells_in_distance_order():
    points = normalize_rows(np.random.default_rng(0).normal(size=(300, 9)))
    index = MultiIndex.fit(points, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected_cells = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    assert all(
        (index.nearest_cells(points, n_cells) == expected_cells[:, :n_cells]).all()
        for n_cells in (1, 4, 36)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.947, 0.956, 2000), rng)]
    )
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    groups = embedding_groups(embeddings)
    exact_counts = exact_adjacency_matrix(vectors).sum(axis=1)
    link_counts = groups.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.94 * exact_counts.sum() > 2000
    expected = link_counts[::50].sum(), exact_counts[::50].sum()
    assert evaluate_link_recall(embeddings, groups).first() == (
        *expected,
        pytest.approx(expected[0] / expected[1]),
    )


def test_high_recall_near_threshold_on_large_table(spark):
    rng, n_pairs = np.random.default_rng(3), 50_000
    originals = normalize_rows(rng.normal(size=(n_pairs, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.95, 0.96, n_pairs), rng)]
    ).astype(np.float32)
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    component_ids = (
        embedding_groups(embeddings)
        .toArrow()
        .sort_by("vec_id")["component_id"]
        .to_numpy()
    )
    assert (component_ids[:n_pairs] == np.arange(n_pairs)).all()
    assert (component_ids[n_pairs:] == component_ids[:n_pairs]).mean() >= 0.97


def test_dense_clusters_and_duplicates_are_counted_exactly_across_tiles(strained_spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(200, 16)))
    dense_cluster = rotate_vectors(
        originals[[0] * 150], rng.uniform(0.97, 0.999, 150), rng
    )
    vectors = rng.permutation(
        np.vstack([originals, dense_cluster, originals[[0, 1] * 60]])
    )
    adjacency = exact_adjacency_matrix(vectors)
    ids = range(len(vectors))
    groups = embedding_groups(
        table(strained_spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        recall=1,
        tile_vectors=40,
    )
    component_ids = min_reachable_ids(ids, lambda i, j: adjacency[i, j])
    assert sorted(groups.collect()) == [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i]) for i in ids
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (1, [3e38, 3e38]),
        (2, [1e-40, 1e-40]),
        (2, [1e-40, 1e-40]),
        (None, [1.0, 1.1]),
        (None, [-1.0, 1.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 0.0]),
        (4, [1.0, 1.0, 0.1]),
        (5, [7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (None, 0, None, False),
    ]
    expected += [
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((n, 0, n, True) for n in [5, *range(10, 22)]),
    ]
    groups = embedding_groups(
        with_clashing_columns(table(spark, rows, EMBEDDING_SCHEMA))
    )
    assert sort_rows(groups.collect()) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(table(spark, [], EMBEDDING_SCHEMA)).isEmpty()


def test_identical_vectors_form_one_group(spark):
    groups = embedding_groups(
        table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])], EMBEDDING_SCHEMA)
    )
    assert sorted(groups.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_job_keeps_vectors_without_near_duplicates(spark, tiny_dir):
    vectors = (
        jobs.read_table(spark, tiny_dir, "embeddings")
        .toArrow()
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    is_isolated = ~exact_adjacency_matrix(np.array(vectors)).any(axis=1)
    assert (
        jobs.embedding_groups(spark, tiny_dir)
        .toArrow()
        .sort_by("vec_id")["kept"]
        .to_numpy()[is_isolated]
        .all()
    )
