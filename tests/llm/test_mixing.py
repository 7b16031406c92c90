"""Tests of source targets against an iterative reference allocation, and of the sampling guarantees."""

import random
from collections import Counter
from itertools import cycle

import pytest

from perkwise.llm.mixing import mix_documents, plan_mix, source_targets
from tests.llm.corpus_data import (
    DOCUMENT_SCHEMA,
    sort_rows,
    table,
    with_clashing_columns,
)
from tests.plan_watch import uses_python, watching_plans


def reference_allocation(sizes, weights, budget, max_copies):
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not capped:
            break
        targets |= {source: max_copies * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


@pytest.mark.parametrize(
    ("named", "budget"), [(None, 1.5), (None, 3.0), ({"a": 1, None: 2.5, "B": 0}, 0.2)]
)
def test_targets_match_reference_allocation(strained_spark, named, budget):
    sizes = {
        "": 40,
        "B": 900,
        "a": 10,
        "a10": 0,
        "a2": 300,
        "￮": 70,
        "😀": 500,
        None: 200,
    }
    sources = table(
        strained_spark, reversed(sizes.items()), "source string, source_size long"
    )
    actual = source_targets(sources, named or (5, 2, 1), budget, 2).select(
        "source", "target"
    )
    weights = named or dict(zip(sizes, cycle((5, 2, 1))))
    assert dict(actual.collect()) == pytest.approx(
        reference_allocation(sizes, weights, budget, 2)
    )


def edge_case_documents():
    rng = random.Random(2)
    rows = [
        (
            n,
            "w\t" * rng.choice([1, 5, 5, 40]),
            rng.choice(["hot", "hot", "a", "b", None]),
        )
        for n in range(600)
    ]
    rows += [rows[0], rows[0], (700, None, "a"), (701, " ", "void")]
    return [*rows, (None, "a\xa0b c", "b"), (702, "w " * 9000, "z")]


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rows = edge_case_documents()
    with watching_plans(spark) as query_plans:
        mix_plan = plan_mix(
            with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA)),
            (5, 2, 1),
            1.5,
            fan_in=8,
        ).collect()
    assert not any(map(uses_python, query_plans.values()))
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert sort_rows(row[:3] for row in mix_plan) == sort_rows(expected_sizes)
    for source in {row.source for row in mix_plan}:
        source_rows = [row for row in mix_plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - row.target / (row.source_size or 1)) < 1
            and row.copies <= 2
            for row in source_rows
        )
    repartitioned_plan = plan_mix(
        table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(3),
        (5, 2, 1),
        1.5,
        fan_in=8,
    )
    assert sort_rows(repartitioned_plan.collect()) == sort_rows(mix_plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1 if n % 2 else 30), "only") for n in range(6000)]
    sampling_rates = (
        plan_mix(table(spark, rows, DOCUMENT_SCHEMA), [1], budget=0.3)
        .groupBy("size")
        .avg("copies")
    )
    assert dict(sampling_rates.collect()) == pytest.approx({1: 0.3, 30: 0.3}, abs=0.03)


def test_mix_matches_planned_counts_and_preserves_columns(spark):
    documents = with_clashing_columns(
        table(spark, edge_case_documents(), DOCUMENT_SCHEMA)
    )
    mixed_df = mix_documents(documents, (5, 2, 1), 1.5)
    planned_counts = Counter()
    for row in plan_mix(documents, (5, 2, 1), 1.5).collect():
        planned_counts[row.doc_id] += row.copies
    mixed_rows = mixed_df.collect()
    assert mixed_df.dtypes == documents.dtypes and set(mixed_rows) <= set(
        documents.collect()
    )
    assert Counter(row.doc_id for row in mixed_rows) == planned_counts


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(table(spark, [], DOCUMENT_SCHEMA), (1,)).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        source_targets(
            table(spark, [], "source string, source_size long"), (1, -1), 1.0, 2
        )
