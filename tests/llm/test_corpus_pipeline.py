"""Tests that each pipeline stage consumes the previous stage's output. The toxic text and password are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.llm.corpus_data import random_text, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_on_texts(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in texts
    ]
    with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    packed = corpus_pipeline.run(spark, str(data_dir), output=str(data_dir / "stages"))
    return [
        *(
            spark.read.parquet(str(data_dir / "stages" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
        packed,
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [(n, random_text(n, 40), ["a", "b", None][n % 3]) for n in range(60)]
    texts += [
        (60, "You idiot. I will kill you, moron.", "a"),
        (61, random_text(0, 40).upper().lower(), "b"),
        texts[1],
    ]
    texts += [(62, f"{random_text(62, 4000)} password=hunter22", "a")]
    texts += [(63, None, "a"), (64, "", "a"), (None, random_text(65, 9), "a")]
    *stage_dfs, packed = run_pipeline_on_texts(spark, tmp_path, texts)
    assert all(
        df.dtypes == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        for df in stage_dfs
    )
    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        doc_id for doc_id, *_ in texts if doc_id != 60
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(60), 62, 63, None]
    )
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (
        len(redacted) == len(deduplicated)
        and changed_row.text.endswith(" [REDACTED]")
        and changed_row.n_chars == len(changed_row.text)
    )
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in rows) for rows in (redacted, mixed)
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert abs(words_after - 1.5 * words_before) < 2050
    assert Counter(
        row.doc_id for row in packed.where("piece = 0").collect()
    ) == Counter(row.doc_id for row in mixed)


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert all(df.isEmpty() for df in run_pipeline_on_texts(spark, tmp_path, []))


def test_restart_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_stage(name):
        def append_stage_name(spark, docs, data_dir):
            calls.append(name)
            should_fail = calls == ["a", "b"]
            return docs.withColumn(
                "text",
                concat("text", raise_error("stopped") if should_fail else lit(name)),
            )

        return name, append_stage_name

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    table(spark, [(1, "", None, None, 0)], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "stages")
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), output_dir).select(
            "text"
        ).collect() == [("abc",)]
    assert (
        calls == ["a", "b", "b", "c"]
        and corpus_pipeline.resolve_stage_dir(spark, output_dir, "b")
        == f"{output_dir}/b-retry1"
    )
