"""Queries that compare tracked experiment runs."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import runs as jobs
from hashmark.ml.settings import DEFAULT_SETTINGS, SEARCH_RANGES
from hashmark.operators import runs
from hashmark.sources.storage import load_table
from hashmark.workspace import scratch_path


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def best_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top-level run with the lowest test MAE, one row per parameter."""
    return jobs.report_best_runs(spark, data_dir, "test_mae", exclude_nested=True)


def runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parameters and latest metrics of all active runs in long format."""
    return jobs.export_runs(spark, data_dir, scratch_path(spark, "runs-table"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's ten best runs by test spread MAE, including tuning trials."""
    return runs.build_leaderboard(
        *_load_tables(spark, data_dir, "experiments", "tracked_runs", "run_metrics")
    )


def best_trial_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial's hyperparameters for each search, falling back to the defaults."""
    tables = _load_tables(spark, data_dir, "tracked_runs", "run_metrics", "run_params")
    return runs.get_best_trial_params(*tables, DEFAULT_SETTINGS.searched())


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's hyperparameters into one numeric row, or list those that fail to parse."""
    return runs.coerce_numeric(
        load_table(spark, data_dir, "run_params"), list(SEARCH_RANGES)
    )


def tuning_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running minimum test MAE across the trials of each hyperparameter search."""
    return runs.compute_tuning_progress(
        *_load_tables(spark, data_dir, "tracked_runs", "run_metrics")
    )


def param_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each booster hyperparameter with test MAE per experiment."""
    tables = _load_tables(spark, data_dir, "tracked_runs", "run_metrics", "run_params")
    return runs.compute_param_correlations(*tables, list(SEARCH_RANGES), "test_mae")
