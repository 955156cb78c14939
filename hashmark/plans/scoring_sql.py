"""DuckDB SQL for the scoring queries."""

from hashmark.plans.forecasts_sql import with_spreads_sql
from hashmark.plans.shared_sql import (
    INITIAL_LOAD_CUTOFF,
    POINTS,
    home_away_rows_sql,
    expand_template,
    game_features_sql,
    unpivot_sql,
    predictions_sql,
)

_SCORED_NEW_SEASON = with_spreads_sql(
    f"({predictions_sql('team_games WHERE season_year = 2025')})", "game_id"
)
_SCORED_BY_ALL_MODELS = predictions_sql("team_games", models="true")

BATCH_SCORE_SEASON = f"""
    SELECT game_id, posteam, predicted_points, pred_home, pred_away, predicted_spread,
        actual_spread, actual_total, prediction_error
    FROM ({_SCORED_NEW_SEASON})"""

_ERROR_METRICS = """
    SELECT '#' AS grain, count(*) AS n_rows, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
        1 - avg(miss ** 2) / nullif(var_pop(actual_spread), 0) AS r2,
        avg(abs(miss)) AS spread_mae, sqrt(avg(miss ** 2)) AS spread_rmse,
        avg(abs(total)) AS total_mae, sqrt(avg(total ** 2)) AS total_rmse,
        avg(abs(legacy)) AS legacy_total_mae, sqrt(avg(legacy ** 2)) AS legacy_total_rmse
    FROM by_#"""
INFERENCE_METRICS = f"""
    WITH by_team AS MATERIALIZED (
        SELECT game_id, actual_spread, prediction_error AS miss,
            predicted_total - actual_total AS total,
            best_home + predicted_spread - actual_total AS legacy
        FROM ({_SCORED_NEW_SEASON}) WHERE prediction_error IS NOT NULL),
    by_game AS (SELECT DISTINCT * FROM by_team)
    {expand_template(_ERROR_METRICS, ["team", "game"], " UNION ALL ")}"""

PREDICT_POINTS = f"SELECT model_version, game_id, posteam, predicted_points FROM ({_SCORED_BY_ALL_MODELS})"

_SCORED_FROM_PLAYS = predictions_sql(
    f"({game_features_sql('plays')}) WHERE season_year = 2025"
)
PLAYS_TO_SPREADS = f"""
    SELECT game_id, min(posteam) FILTER (WHERE home_away_flag = 'home') AS home_team,
        min(posteam) FILTER (WHERE home_away_flag != 'home') AS away_team,
        predicted_spread, predicted_total, actual_spread, actual_total, prediction_error
    FROM ({with_spreads_sql(f"({_SCORED_FROM_PLAYS})", "game_id")})
    WHERE predicted_spread IS NOT NULL GROUP BY ALL"""

_RETAINED_PREDICTIONS = predictions_sql(
    f"team_games WHERE season_year != 2024 AND stored_at < {INITIAL_LOAD_CUTOFF}"
)
_RESCORED_PREDICTIONS = predictions_sql(
    "team_games WHERE season_year = 2024",
    models="model_version = (SELECT max(model_version) FROM registered_models)",
)
BACKFILL_SEASON = f"""
    SELECT game_id, posteam, season_year, model_version, predicted_points
    FROM (SELECT * FROM ({_RETAINED_PREDICTIONS}) UNION ALL SELECT * FROM ({_RESCORED_PREDICTIONS}))"""

COMPARE_MODEL_VERSIONS = f"""
    WITH games AS (
        SELECT model_version, season_year, game_id,
            sum(predicted_points - final_home_score) FILTER (WHERE at_home) AS home_miss,
            sum(predicted_points - final_away_score) FILTER (WHERE NOT at_home) AS away_miss
        FROM ({home_away_rows_sql(f"({_SCORED_BY_ALL_MODELS})", "model_version, season_year, game_id")})
        GROUP BY ALL)
    SELECT *, (row_number() OVER (
        PARTITION BY season_year ORDER BY spread_mae, model_version))::INT AS rank_no
    FROM (
        SELECT model_version, season_year, count(*) AS n_games,
            avg(abs(home_miss - away_miss)) AS spread_mae,
            avg(abs(home_miss + away_miss)) AS total_mae
        FROM games WHERE home_miss + away_miss IS NOT NULL GROUP BY ALL)"""

_SEGMENTS = unpivot_sql(
    "misses", "miss", ["posteam", "home_away_flag", "roof_type", "surface"]
)
ERROR_BY_SEGMENT = f"""
    WITH misses AS MATERIALIZED (
        SELECT *, predicted_points - {POINTS} AS miss FROM ({predictions_sql("team_games")}))
    SELECT column_name, v AS segment, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
        sqrt(avg(miss ** 2)) AS rmse
    FROM ({_SEGMENTS}) WHERE miss IS NOT NULL GROUP BY column_name, v"""

IMPORTANCE_RANK = """
    SELECT *, (row_number() OVER (
        PARTITION BY model_version ORDER BY importance DESC, feature))::INT AS rank_no
    FROM (
        SELECT model_version, node.feature AS feature, count(*) AS n_splits,
            sum(node.gain) AS total_gain, avg(node.gain) AS importance
        FROM (SELECT model_version, unnest(nodes) AS node FROM model_trees)
        WHERE node.feature IS NOT NULL GROUP BY ALL)"""
