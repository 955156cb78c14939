"""Tests for experiment run reports on a small tracking log with hand-computed results."""

import math
from datetime import UTC, datetime

import pandas as pd
import pytest

from hashmark.jobs.runs import export_runs, report_best_runs
from hashmark.operators import runs
from hashmark.sources.storage import load_table
from tests.awkward_tables import write_tables

# Run ID -> (parent run ID, lifecycle stage, start day, test_mae at steps 0, 1, ...)
LOGGED_RUNS = {
    "search": (None, "active", 1, [4.0]),
    "rerun": (None, "active", 9, [4.0]),
    "deleted": (None, "deleted", 2, [0.5]),
    "first": ("search", "active", 3, [1.0, 5.0]),
    "broken": ("search", "active", 4, [2.0, math.nan]),
    "best": ("search", "active", 5, [3.0]),
    "equal": ("search", "active", 6, [3.0]),
}


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    def make_timestamp(day):
        return datetime(2025, 1, day, tzinfo=UTC)

    tables = {
        "experiments": [
            dict(experiment_id=experiment_id, experiment_name=name)
            for experiment_id, name in enumerate(["unused", "points"])
        ],
        "tracked_runs": [
            dict(run_id=run_id, experiment_id=1, parent_run_id=parent_id)
            | dict(lifecycle_stage=stage, started_at=make_timestamp(start_day))
            for run_id, (parent_id, stage, start_day, _) in LOGGED_RUNS.items()
        ],
        "run_metrics": [
            dict(
                run_id=run_id,
                metric="test_mae",
                metric_value=value,
                step=step,
                logged_at=make_timestamp(9),
            )
            for run_id, (*_, values) in LOGGED_RUNS.items()
            for step, value in enumerate(values)
        ],
        "run_params": [dict(run_id="best", param="max_depth", param_value="7")],
    }
    return write_tables(tables, tmp_path_factory.mktemp("log"))


@pytest.fixture
def logged(spark, log_dir):
    return [
        load_table(spark, log_dir, name) for name in ("tracked_runs", "run_metrics")
    ]


@pytest.mark.parametrize(
    ("exclude_nested", "best"), [(False, ("equal", 3)), (True, ("rerun", 4))]
)
def test_best_active_run_breaks_ties_by_latest_start(
    spark, log_dir, exclude_nested, best
):
    report_df = report_best_runs(
        spark, log_dir, "test_mae", exclude_nested=exclude_nested
    )
    assert report_df.collect() == [(1, "points", *best, None, None)]


def test_empty_experiment_has_no_best_run_and_unknown_experiment_raises(spark, log_dir):
    assert report_best_runs(spark, log_dir, "test_mae", ["unused"]).collect() == []
    with pytest.raises(LookupError, match="other"):
        report_best_runs(spark, log_dir, "test_mae", ["other"])


def test_progress_counts_only_strict_improvements(logged):
    progress_df = runs.compute_tuning_progress(*logged).orderBy("trial_order")
    assert progress_df.select("run_id", "best_so_far", "improved").collect() == [
        ("first", 5, True),
        ("broken", 5, False),
        ("best", 3, True),
        ("equal", 3, False),
    ]


def test_earliest_best_trial_params_override_defaults(spark, log_dir, logged):
    params_df = load_table(spark, log_dir, "run_params")
    best_params_df = runs.get_best_trial_params(
        *logged, params_df, {"max_depth": 3, "gamma": 1.5}
    )
    assert sorted(best_params_df.collect()) == [
        ("search", "gamma", "1.5", True, "best", 3),
        ("search", "max_depth", "7", False, "best", 3),
    ]


def test_export_runs_is_idempotent(spark, log_dir, tmp_path):
    for _ in range(2):
        export_runs(spark, log_dir, f"{tmp_path}/runs")
    kinds = pd.read_parquet(tmp_path / "runs").kind
    assert kinds.value_counts().to_dict() == {"metric": 6, "param": 1}
