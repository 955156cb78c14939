"""Reports over logged runs, their metrics and their parameters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from hashmark.functions.numbers import finite, parse_decimal
from hashmark.functions.quoting import text_literal
from hashmark.functions.stats import pearson
from hashmark.operators.frames import aggregate, with_columns, top_per_key
from hashmark.operators.ordering import with_running_aggregates

# Structs compare field by field, so the max of this struct is a metric's latest entry.
_METRIC_ENTRY = "struct(step, logged_at, metric_value)"
_LATEST_START_FIRST = "-unix_micros(started_at)"


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest entry per run and metric, with non-finite values as null. Supports streaming."""
    latest_entries = aggregate(
        metrics,
        ["run_id", "metric"],
        entry=f"max({_METRIC_ENTRY})",
        n_logged="count(*)",
    )
    value_expr = f"{finite('entry.metric_value')} AS metric_value"
    return latest_entries.selectExpr(
        "run_id", "metric", value_expr, "entry.step", "entry.logged_at", "n_logged"
    )


def filter_active_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have not been deleted, regardless of status."""
    return runs.filter("lifecycle_stage = 'active'")


def with_metrics(runs: DataFrame, metrics: DataFrame, /, **columns: str) -> DataFrame:
    """Add a column with each run's latest value of each named metric, null where missing."""
    metric_exprs = {
        column: finite(
            f"max(if(metric = {text_literal(metric)}, {_METRIC_ENTRY}, NULL)).metric_value"
        )
        for column, metric in columns.items()
    }
    selected_metrics = metrics.filter(col("metric").isin(*columns.values()))
    return runs.join(
        aggregate(selected_metrics, ["run_id"], **metric_exprs), "run_id", "left"
    )


def get_best_runs(
    runs: DataFrame, metrics: DataFrame, metric: str, keys: Sequence[str]
) -> DataFrame:
    """Return the `run_id` and `score` of the active run with the lowest `metric` in each group.

    Runs without the metric rank last. Ties are broken by the most recent start time.
    """
    scored_runs = with_metrics(filter_active_runs(runs), metrics, score=metric)
    sort_key = f"struct(score IS NULL, score, {_LATEST_START_FIRST}, run_id)"
    return aggregate(scored_runs, keys, best=f"min({sort_key})").select(
        *keys, "best.run_id", "best.score"
    )


def build_leaderboard(
    experiments: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    rank_metric: str = "test_spread_mae",
    extra_metrics: Sequence[str] = ("test_mae", "train_mae"),
    top_n: int = 10,
) -> DataFrame:
    """Return each experiment's `top_n` active runs by `rank_metric`, including tuning trials."""
    metric_names = [rank_metric, *extra_metrics]
    scored_runs = with_metrics(
        filter_active_runs(runs), metrics, **{name: name for name in metric_names}
    )
    order_by = [rank_metric, desc("started_at"), "run_id"]
    top_runs = top_per_key(
        scored_runs.dropna(subset=[rank_metric]), ["experiment_id"], order_by, top_n
    )
    return top_runs.join(experiments, "experiment_id").selectExpr(
        *("experiment_id", "experiment_name", "rank_no", "run_id"),
        "parent_run_id IS NOT NULL AS is_nested",
        *metric_names,
    )


def runs_to_long_format(
    runs: DataFrame, metrics: DataFrame, params: DataFrame
) -> DataFrame:
    """Return one row per parameter and per latest metric value of every active run."""
    param_rows = params.selectExpr(
        "run_id", "'param' AS kind", "param AS name", "param_value AS value_text"
    )
    metric_rows = get_latest_metrics(metrics).selectExpr(
        "run_id", "'metric' AS kind", "metric AS name", "metric_value AS value_number"
    )
    active_runs = filter_active_runs(runs).select(
        "run_id", "experiment_id", "parent_run_id"
    )
    return active_runs.join(
        param_rows.unionByName(metric_rows, allowMissingColumns=True), "run_id"
    )


def _get_trials(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    trials = filter_active_runs(runs).filter("parent_run_id IS NOT NULL")
    return with_metrics(trials, metrics, test_mae="test_mae")


def get_best_trial_params(
    runs: DataFrame,
    metrics: DataFrame,
    params: DataFrame,
    defaults: Mapping[str, object],
) -> DataFrame:
    """Return the parameters of each tuning run's best trial as strings, falling back to `defaults`."""
    trials = _get_trials(runs, metrics).filter("test_mae IS NOT NULL")
    best_trials = aggregate(
        trials, ["parent_run_id"], best="min(struct(test_mae, started_at, run_id))"
    )
    map_args = ", ".join(
        text_literal(str(part)) for item in defaults.items() for part in item
    )
    trial_defaults = best_trials.selectExpr(
        "parent_run_id", "best.*", f"explode(map({map_args})) AS (param, default_value)"
    )
    return trial_defaults.join(params, ["run_id", "param"], "left").selectExpr(
        "parent_run_id",
        "param",
        "coalesce(param_value, default_value) AS param_value",
        "param_value IS NULL AS is_default",
        "run_id AS best_run_id",
        "test_mae AS best_mae",
    )


def compute_tuning_progress(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each trial with its position in its tuning run and the lowest test MAE so far."""
    ordered_trials = with_running_aggregates(
        _get_trials(runs, metrics).select(
            "parent_run_id", "started_at", "run_id", "test_mae"
        ),
        ["parent_run_id"],
        ["started_at", "run_id"],
        n_before=("sum", "1"),
        best_before=("min", "test_mae"),
    )
    return ordered_trials.selectExpr(
        "run_id",
        "parent_run_id",
        "int(n_before + 1) AS trial_order",
        "test_mae",
        "least(best_before, test_mae) AS best_so_far",
        "coalesce(test_mae < best_before, test_mae IS NOT NULL) AS improved",
    )


def _parse_numeric_params(params: DataFrame, param_names: Sequence[str]) -> DataFrame:
    return with_columns(
        params.filter(col("param").isin(*param_names)),
        number=parse_decimal("param_value"),
    )


def coerce_numeric(params: DataFrame, param_names: Sequence[str]) -> DataFrame:
    """Pivot parameters into one numeric row per run.

    Missing parameters default to 0. A non-numeric value marks the row as rejected.
    """
    value_exprs = {
        name: f"max(number) FILTER (WHERE param = {text_literal(name)})"
        for name in param_names
    }
    invalid_params_sql = ", ".join(
        f"CASE WHEN any(number IS NULL AND param = {literal}) THEN {literal} END"
        for literal in map(text_literal, sorted(param_names))
    )
    wide_df = aggregate(
        _parse_numeric_params(params, param_names),
        ["run_id"],
        faults=f"concat_ws(',', {invalid_params_sql})",
        **value_exprs,
    )
    return wide_df.selectExpr(
        "run_id",
        "faults = '' AS accepted",
        "nullif(faults, '') AS bad_params",
        *(
            f"CASE WHEN faults = '' THEN coalesce({name}, 0) END AS {name}"
            for name in param_names
        ),
    )


def compute_param_correlations(
    runs: DataFrame,
    metrics: DataFrame,
    params: DataFrame,
    param_names: Sequence[str],
    metric: str,
) -> DataFrame:
    """Compute each numeric parameter's range and Pearson correlation with `metric`, per experiment."""
    scored_runs = with_metrics(filter_active_runs(runs), metrics, score=metric).filter(
        "score IS NOT NULL"
    )
    return aggregate(
        scored_runs.join(
            _parse_numeric_params(params, param_names).filter("number IS NOT NULL"),
            "run_id",
        ),
        ["experiment_id", "param"],
        n_runs="count(*)",
        min_value="min(number)",
        max_value="max(number)",
        corr=pearson("number", "score"),
    )
