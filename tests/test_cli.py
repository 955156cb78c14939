"""Tests for the command-line interface."""

import json

import pytest

from hashmark import cli
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import table_path


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_spark", lambda master, settings: spark)

    def run_command(command_line):
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_list_and_config_options_are_passed_to_jobs(run, small_dir, tmp_path):
    plays_path = table_path(small_dir, "plays")
    run(
        f"build-features --source {plays_path} --output-folder {tmp_path} --seasons 2020 2021"
    )
    stdout = run(
        f"""train-model --feature-path {tmp_path}/features_2020-2021 --output-folder {tmp_path}
        --cutoff 2021 --n-estimators 2 --max-depth 1 --columns wind temp --upper 0.9 --register"""
    )
    assert json.loads(stdout)["model_version"] == "1"


def test_run_query_executes_and_publishes_named_query(spark, run, small_dir, tmp_path):
    stdout = run(
        f"run-query --name split_summary --data-dir {small_dir} --output-path {tmp_path}"
    )
    assert "train" in stdout
    assert read_dataset(spark, str(tmp_path)).count() == 2
    with pytest.raises(LookupError, match="split_summary"):
        run(f"run-query --name unknown --data-dir {small_dir}")


def test_naive_timestamp_is_parsed_as_utc():
    assert cli.instant("2024-11-01") == cli.instant("2024-11-01T02:00+02:00")
