"""Test SimHash fingerprints, links and near-duplicate groups against reference implementations."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from perkwise.llm import golay, jobs
from perkwise.llm.components import connected_components
from perkwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.corpus_data import (
    TEXT_SCHEMA,
    sort_rows,
    random_text,
    min_reachable_ids,
    table,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_each_word_has_one_or_six_nearby_codewords():
    indices = golay.nearby_codewords(
        np.random.default_rng(0).integers(1 << 23, size=3000)
    )
    assert {len(set(row)) for row in indices.tolist()} == {
        1,
        6,
    } and indices.max() < 4096


@pytest.mark.parametrize(("max_distance", "n_centres"), [(2, 32), (3, 4), (4, 1)])
def test_fingerprints_within_max_distance_share_a_key(max_distance, n_centres):
    bits = [1 << bit for bit in range(64)]
    error_patterns = [
        sum(subset)
        for weight in range(1, max_distance + 1)
        for subset in combinations(bits, weight)
    ]
    flip_masks = np.array(error_patterns, np.uint64).view(np.int64)
    for centre in [
        *np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 30),
        0,
        -1,
    ][:n_centres]:
        keys, source_indices = golay.fuzzy_keys(flip_masks ^ centre, max_distance)
        centre_keys, _ = golay.fuzzy_keys(np.array([centre]), max_distance)
        assert len(centre_keys) <= 6 * (max_distance + 1) and len(
            set(source_indices[np.isin(keys, centre_keys)])
        ) == len(flip_masks)


def test_connected_components_on_path_and_star_graphs(strained_spark):
    path = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *pairwise(path),
        *((leaf, 999) for leaf in range(500, 900)),
        (2000, 2000),
        (3001, 3000),
        (3000, 3001),
    ]
    actual = connected_components(
        table(strained_spark, edges, "a long, b long")
    ).collect()
    expected = [(node, -60) for node in range(-59, 60)] + [
        (node, 500) for node in [*range(501, 900), 999]
    ]
    expected.append((3001, 3000))
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 65), (2, 3), (1, 3), (3, None), (4, 30)]
)
def test_links_preserve_connectivity_in_dense_clusters(
    spark, max_distance, bucket_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_limit = max(5, 2 * max_distance)
    neighbours = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(flip_limit)))
        for centre in centres * 150
    }
    fingerprints = sorted(value - 2**63 for value in neighbours)
    links_df = fingerprint_links(
        table(spark, zip(fingerprints), "fingerprint long"), max_distance, bucket_size
    )
    roots = dict(connected_components(links_df).collect())
    expected = min_reachable_ids(
        fingerprints,
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance,
    )
    assert [roots.get(value, value) for value in fingerprints] == expected


def edge_case_texts():
    base_text = random_text(1, 900)
    rows = [(n, f"{base_text} {random_text(n, n % 9)}") for n in range(100, 140)] + [
        (n, random_text(2, 50)) for n in range(50, 80)
    ]
    rows += [(n, random_text(n, 30)) for n in range(200, 210)]
    rows += [
        (3, None),
        (2, ""),
        (4, " \t\x0b"),
        (5, "ONE two"),
        (6, "one\nTWO"),
        (7, "É\xa0x"),
        (8, "é\xa0x"),
    ]
    rows += [(9, random_text(9, 70_000)), rows[0], (2, None), (200, random_text(3, 30))]
    return [
        *rows,
        (None, random_text(2, 50)),
        (None, random_text(4, 30)),
        (None, random_text(4, 30)),
    ]


def test_groups_match_brute_force(any_spark):
    ids, fingerprints = zip(
        *((doc_id, reference_simhash(text)) for doc_id, text in edge_case_texts())
    )
    expected = zip(
        ids,
        fingerprints,
        min_reachable_ids(
            ids, lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 2
        ),
    )
    actual = near_duplicate_groups(
        with_clashing_columns(table(any_spark, edge_case_texts(), TEXT_SCHEMA))
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    ids, fingerprints = zip(
        *((doc_id, reference_simhash(text)) for doc_id, text in edge_case_texts())
    )
    groups, min_ids = (
        min_reachable_ids(
            labels, lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 2
        )
        for labels in (fingerprints, ids)
    )
    documents_df = with_clashing_columns(table(spark, edge_case_texts(), TEXT_SCHEMA))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    actual = (
        (groups[fingerprints.index(reference_simhash(row.text))], row.doc_id)
        for row in deduplicated_df.collect()
    )
    assert sort_rows(actual) == sort_rows(set(zip(groups, min_ids)))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [], TEXT_SCHEMA)).isEmpty()


def test_unsupported_max_distance_raises(spark):
    with pytest.raises(ValueError, match="distance"):
        near_duplicate_groups(table(spark, [], TEXT_SCHEMA), max_distance=5)


def test_job_formats_fingerprints_as_hex(spark, tiny_dir):
    texts = (
        jobs.read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    actual = (
        jobs.simhash_groups(spark, tiny_dir).select("doc_id", "fingerprint").collect()
    )
    assert sorted(actual) == sorted(
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts
    )
