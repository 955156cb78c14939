"""Jobs that build reports from the experiment run log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.operators.runs import get_best_runs, runs_to_long_format
from hashmark.sources.run_log import RunLog
from hashmark.sources.storage import publish


def report_best_runs(
    spark: SparkSession,
    log_folder: str,
    metric: str,
    experiments: Sequence[str] | None = None,
    exclude_nested: bool = False,
) -> DataFrame:
    """Return the run with the lowest `metric` in each experiment, with one row per parameter.

    Includes all experiments by default. Raises `LookupError` for an unknown experiment name.
    """
    log = RunLog(spark, log_folder)
    experiments_df, runs = log.table("experiments"), log.table("tracked_runs")
    if experiments is not None:
        experiments_df = experiments_df.filter(
            col("experiment_name").isin(list(experiments))
        )
        known = {
            name
            for (name,) in experiments_df.select("experiment_name").distinct().collect()
        }
        if unknown := sorted(set(experiments) - known):
            raise LookupError(f"There are no experiments named {unknown}.")
    if exclude_nested:
        runs = runs.filter("parent_run_id IS NULL")
    best_runs = get_best_runs(runs, log.table("run_metrics"), metric, ["experiment_id"])
    report = experiments_df.join(best_runs, "experiment_id").join(
        log.table("run_params"), "run_id", "left"
    )
    metric_col = col("score").alias(metric)
    return report.select(
        "experiment_id", "experiment_name", "run_id", metric_col, "param", "param_value"
    )


def export_runs(spark: SparkSession, log_folder: str, output_path: str) -> DataFrame:
    """Overwrite the output with the parameters and metrics of all active runs in long format."""
    tables = map(
        RunLog(spark, log_folder).table, ("tracked_runs", "run_metrics", "run_params")
    )
    return publish(runs_to_long_format(*tables), output_path)
