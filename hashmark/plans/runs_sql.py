"""DuckDB SQL for the experiment run reports."""

from hashmark.ml.settings import SEARCH_RANGES
from hashmark.plans.shared_sql import LATEST_METRICS, expand_template, finite_or_null

_ACTIVE_RUNS = f"""(
    SELECT * FROM tracked_runs LEFT JOIN (
        SELECT run_id, max(metric_value) FILTER (WHERE metric = 'test_mae') AS test_mae,
            max(metric_value) FILTER (WHERE metric = 'train_mae') AS train_mae,
            max(metric_value) FILTER (WHERE metric = 'test_spread_mae') AS test_spread_mae
        FROM ({LATEST_METRICS}) GROUP BY run_id) USING (run_id)
    WHERE lifecycle_stage = 'active')"""

_NUMERIC_PARAMS = f"""(
    SELECT *, CASE
        WHEN regexp_full_match(param_value,
            ' *[-+]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][-+]?[0-9]+)? *')
        THEN {finite_or_null("try_cast(param_value AS DOUBLE)")} END AS number
    FROM run_params WHERE param IN ({expand_template("'#'", SEARCH_RANGES)}))"""

BEST_RUN_REPORT = f"""
    SELECT experiment_id, experiment_name, run_id, test_mae, param, param_value
    FROM (
        SELECT * FROM {_ACTIVE_RUNS} WHERE parent_run_id IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY experiment_id ORDER BY test_mae NULLS LAST, started_at DESC, run_id) = 1)
    JOIN experiments USING (experiment_id) LEFT JOIN run_params USING (run_id)"""

RUNS_TABLE = f"""
    SELECT run_id, experiment_id, parent_run_id, kind, name, value_text, value_number
    FROM {_ACTIVE_RUNS} JOIN (
        SELECT run_id, 'param' AS kind, param AS name, param_value AS value_text,
            NULL::DOUBLE AS value_number FROM run_params
        UNION ALL SELECT run_id, 'metric', metric, NULL, metric_value FROM ({LATEST_METRICS})
    ) USING (run_id)"""

RUN_LEADERBOARD = f"""
    SELECT experiment_id, experiment_name, (row_number() OVER (
            PARTITION BY experiment_id ORDER BY test_spread_mae, started_at DESC, run_id))::INT
        AS rank_no,
        run_id, parent_run_id IS NOT NULL AS is_nested, test_spread_mae, test_mae, train_mae
    FROM {_ACTIVE_RUNS} JOIN experiments USING (experiment_id)
    WHERE test_spread_mae IS NOT NULL QUALIFY rank_no <= 10"""

BEST_TRIAL_PARAMS = f"""
    SELECT parent_run_id, param, coalesce(param_value, fallback) AS param_value,
        run_params.param_value IS NULL AS is_default, run_id AS best_run_id, test_mae AS best_mae
    FROM (
        SELECT *, unnest([{expand_template("'#'", SEARCH_RANGES)}]) AS param,
            unnest(['736', '0.010169447982817973', '3', '3', '4.640514341164363',
                '4.801569857474743', '4.428280402339789', '0.6046483846510212',
                '0.6354945532725483']) AS fallback
        FROM (
            SELECT * FROM {_ACTIVE_RUNS} WHERE parent_run_id IS NOT NULL AND test_mae IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY parent_run_id ORDER BY test_mae, started_at, run_id) = 1))
    LEFT JOIN run_params USING (run_id, param)"""

_PARAM_PIVOT_COLUMN = "CASE WHEN accepted THEN coalesce(sum(number) FILTER (WHERE param = '#'), 0) END AS #"
COERCE_NUMERIC = f"""
    SELECT run_id, count(number) = count(*) AS accepted,
        string_agg(param, ',' ORDER BY param) FILTER (WHERE number IS NULL) AS bad_params,
        {expand_template(_PARAM_PIVOT_COLUMN, SEARCH_RANGES)}
    FROM {_NUMERIC_PARAMS} GROUP BY run_id"""

TUNING_PROGRESS = f"""
    SELECT run_id, parent_run_id, (row_number() OVER search)::INT AS trial_order, test_mae,
        min(test_mae) OVER search AS best_so_far,
        coalesce(test_mae < coalesce(min(test_mae) OVER (
            search ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE), false)
        AS improved
    FROM {_ACTIVE_RUNS} WHERE parent_run_id IS NOT NULL
    WINDOW search AS (PARTITION BY parent_run_id ORDER BY started_at, run_id)"""

PARAM_METRIC_CORRELATION = f"""
    SELECT experiment_id, param, count(*) AS n_runs, min(number) AS min_value,
        max(number) AS max_value,
        CASE WHEN count(DISTINCT number) > 1 AND count(DISTINCT test_mae) > 1
            THEN corr(number, test_mae) END AS corr
    FROM {_ACTIVE_RUNS} JOIN {_NUMERIC_PARAMS} USING (run_id)
    WHERE number IS NOT NULL AND test_mae IS NOT NULL GROUP BY experiment_id, param"""
