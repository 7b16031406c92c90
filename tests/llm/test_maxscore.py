"""Tests of MaxScore top-k search against brute-force scoring of all pairs."""

import math
import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkwise.llm import jobs
from perkwise.llm.maxscore import Postings, Shard, quantize, top_k
from perkwise.llm.sql import load_job_sql
from tests.llm.corpus_data import (
    EMBEDDING_SCHEMA,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.sql_check import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector map<long,long>"
sparse_vectors = st.dictionaries(st.integers(0, 9), st.integers(-4, 4))


def make_shard(vectors: dict[int, dict]) -> Shard:
    list_type = pa.list_(pa.int64())
    terms, weights = (
        pa.array([list(getter(v)) for v in vectors.values()], list_type)
        for getter in (dict.keys, dict.values)
    )
    return Shard(
        pa.table({"vec_id": list(vectors), "terms": terms, "weights": weights})
    )


def best(query_id, query, vectors, k):
    scores = {
        i: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for i, vector in vectors.items()
    }
    return sorted(
        ((i, score) for i, score in scores.items() if i != query_id),
        key=lambda hit: (-hit[1], hit[0]),
    )[:k]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(sparse_vectors, min_size=1, max_size=40), sparse_vectors, st.integers(1, 4)
)
def test_shard_returns_exact_top_k_with_negative_weights_and_ties(vectors, query, k):
    vectors = dict(enumerate(vectors))
    assert list(zip(*make_shard(vectors).search(0, query, query.values(), k))) == best(
        0, query, vectors, k
    )


def test_terms_with_low_upper_bounds_are_not_traversed():
    vectors = {
        i: {0: 1, 1: 2} | ({2: 100 + i} if i % 50 == 0 else {}) for i in range(1000)
    }
    with patch.object(
        Postings, "traverse", autospec=True, side_effect=Postings.traverse
    ) as traverse_spy:
        ids, _ = make_shard(vectors).search(-1, [0, 1, 2], [1, 1, 1], 3)
    assert ids.tolist() == [950, 900, 850] and traverse_spy.call_count == 1


def test_top_k_is_exact_across_shards_and_query_blocks(spark):
    rng = random.Random(1)
    vectors = {
        i: {
            term: rng.randint(-3, 3) for term in rng.sample(range(12), rng.randrange(9))
        }
        for i in range(-20, 160)
    }
    vectors |= dict.fromkeys(range(200, 290), vectors[5])
    edge_case_rows = [(5, vectors[5]), (None, {1: 9}), (999, None)]
    vectors_df = with_clashing_columns(
        table(spark, [*vectors.items(), *edge_case_rows], VECTOR_SCHEMA)
    )
    actual = top_k(
        vectors_df.where("vec_id % 7 = 5"),
        vectors_df,
        6,
        shard_postings=200,
        block_queries=15,
    )
    query_ids = [q for q in vectors if q > 0 and q % 7 == 5]
    expected = [
        (q, rank, *hit)
        for q in query_ids
        for rank, hit in enumerate(best(q, vectors[q], vectors, 6), 1)
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_skips_invalid_embeddings_and_returns_all_candidates_when_fewer_than_k(spark):
    edge_cases = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    embeddings = [
        (0, [0.5, -0.01]),
        (1, [0.0, 0.0]),
        (2, [-0.5]),
        (3, []),
        *enumerate(edge_cases, 4),
    ]
    vectors_df = quantize(
        with_clashing_columns(table(spark, embeddings, EMBEDDING_SCHEMA))
    )
    actual = top_k(vectors_df.where("vec_id IN (0, 5)"), vectors_df, 20)
    assert sorted(actual.collect()) == [
        (0, 1, 8, None),
        (0, 2, 1, 0),
        (0, 3, 3, 0),
        (0, 4, 2, -1024),
    ]


def brute_force_top_k(vectors, k):
    hits = [
        (q, rank, *hit)
        for q in vectors
        for rank, hit in enumerate(best(q, vectors[q], vectors, k), 1)
    ]
    return sorted(
        (*hit, score if -(2**63) <= score < 2**63 else None) for *hit, score in hits
    )


@pytest.mark.parametrize("k", [3, 60])
def test_large_magnitude_embeddings_are_ranked_exactly_as_queries_and_candidates(
    spark, k
):
    rng = random.Random(2)
    values = [
        [scale * rng.uniform(-1, 1) for _ in range(3)]
        for scale in [1] * 30 + [1e8, 1e12, 1e17, 1e30, 3e38] * 4
    ]
    values += [
        [1e30, 1.0, 0.0],
        [1e30, 2.0, 0.0],
        [-1e30, 1.0, 0.0],
        [-1e30, 2.0, 0.0],
        [0.0, 1.0, 0.0],
        [0.0],
        [],
    ]
    embeddings = table(spark, enumerate(values), EMBEDDING_SCHEMA)
    vectors = {
        i: {term: math.floor(64 * x) for term, x in enumerate(embedding)}
        for i, embedding in embeddings.collect()
    }
    vectors_df = quantize(embeddings)
    assert sorted(
        top_k(vectors_df, vectors_df, k, shard_postings=100).collect()
    ) == brute_force_top_k(vectors, k)


def test_scores_are_exact_at_int64_bounds(spark):
    vectors = dict(
        enumerate(
            [
                {0: 1, 1: 1},
                {0: 2**63 - 1},
                {0: 2**63 - 1, 1: 1},
                {0: -(2**63), 1: -1},
                {0: -(2**63)},
            ]
        )
    )
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    assert sorted(
        top_k(vectors_df, vectors_df, 4, shard_postings=1).collect()
    ) == brute_force_top_k(vectors, 4)


def test_empty_queries_or_candidates_return_no_hits(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, {1: 1})], VECTOR_SCHEMA)
    assert (
        top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k(empty_df, single_row_df, 3).isEmpty()
    )


def test_job_matches_reference_sql(spark, tiny_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, tiny_dir),
        run_sql(load_job_sql("nearest_embeddings"), tiny_dir),
    )
