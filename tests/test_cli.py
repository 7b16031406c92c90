import pytest

from perkwise.cli import main
from perkwise.plans.registry import JOBS


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(JOBS)


def test_run_passes_options_and_saves_the_result(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "top_offers",
            "--data",
            tiny_dir,
            "--set",
            "k=2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1, 2}


def test_run_rejects_unknown_option(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_offers", "--data", tiny_dir, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
