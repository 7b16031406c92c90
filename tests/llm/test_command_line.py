"""Tests for listing and running corpus jobs from the command line."""

from perkwise.cli import main
from perkwise.llm.jobs import JOBS


def test_lists_jobs_with_options(capsys):
    main(["list"], JOBS)
    assert "nearest_embeddings [query_step=20] [k=20]" in capsys.readouterr().out


def test_runs_job_with_options_and_saves_result(spark, tiny_dir, tmp_path):
    options = ["--set", "k=2", "--set", "query_step=1000000"]
    main(
        [
            "run",
            "nearest_embeddings",
            "--data",
            tiny_dir,
            *options,
            "--save",
            str(tmp_path / "hits"),
        ],
        JOBS,
    )
    assert sorted(
        spark.read.parquet(str(tmp_path / "hits")).select("query_id", "rank").collect()
    ) == [(0, 1), (0, 2)]
