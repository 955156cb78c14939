"""DuckDB reference SQL for the forecast queries."""

from hashmark.plans.shared_sql import (
    LATEST_FORECASTS,
    POINTS,
    VALID_REQUEST,
    home_away_rows_sql,
)


def with_spreads_sql(source: str, game_keys: str) -> str:
    """Build SQL that adds spreads and totals to scored team rows, grouped into games by `game_keys`."""
    return f"""
        WITH team_rows AS MATERIALIZED (SELECT * FROM {source}),
        sides AS ({home_away_rows_sql("team_rows", game_keys)})
        SELECT *, pred_home - pred_away AS predicted_spread,
            pred_home + pred_away AS predicted_total,
            best_home - best_away AS actual_spread, best_home + best_away AS actual_total,
            pred_home - pred_away - (best_home - best_away) AS prediction_error
        FROM (
            SELECT *, max(final_home_score::BIGINT) OVER (PARTITION BY {game_keys}) AS best_home,
                max(final_away_score::BIGINT) OVER (PARTITION BY {game_keys}) AS best_away
            FROM team_rows)
        LEFT JOIN (SELECT {game_keys}, predicted_points AS pred_home FROM sides WHERE at_home)
            USING ({game_keys})
        LEFT JOIN (SELECT {game_keys}, predicted_points AS pred_away FROM sides WHERE NOT at_home)
            USING ({game_keys})"""


_MATCHED_FORECASTS = f"({LATEST_FORECASTS}) JOIN team_games USING (game_id, posteam)"

ATTACH_PREDICTIONS = f"""
    SELECT forecaster, game_id, posteam, forecast_id, season_year, predicted_points,
        {POINTS} AS points_scored, predicted_points - {POINTS} AS prediction_error
    FROM {_MATCHED_FORECASTS}"""

COMPUTE_SPREADS = f"""
    SELECT forecaster, game_id, posteam, predicted_points, pred_home, pred_away, predicted_spread,
        predicted_total, actual_spread, actual_total, prediction_error
    FROM ({with_spreads_sql(_MATCHED_FORECASTS, "forecaster, game_id")})"""

PAIR_GAMES = f"""
    WITH sides AS (
        SELECT * FROM ({home_away_rows_sql("team_games", "game_id")})
        JOIN ({LATEST_FORECASTS}) USING (game_id, posteam) WHERE predicted_points IS NOT NULL)
    SELECT forecaster, game_id, home.posteam AS home_team, away.posteam AS away_team,
        home.predicted_points AS home_pred, away.predicted_points AS away_pred,
        home.final_home_score AS home_actual, away.final_away_score AS away_actual
    FROM sides home JOIN sides away USING (forecaster, game_id)
    WHERE home.at_home AND NOT away.at_home
        AND home.final_home_score IS NOT NULL AND away.final_away_score IS NOT NULL"""

EVALUATE_TEAM = f"""
    SELECT forecaster, season_year, count(*) AS n_rows, avg(abs(prediction_error)) AS mae,
        sqrt(avg(prediction_error ** 2)) AS rmse,
        CASE WHEN count(DISTINCT points_scored) > 1
            THEN 1 - avg(prediction_error ** 2) / var_pop(points_scored) END AS r2
    FROM ({ATTACH_PREDICTIONS}) WHERE prediction_error IS NOT NULL
    GROUP BY forecaster, season_year"""

EVALUATE_GAME = f"""
    SELECT forecaster, count(*) AS n_games, avg(abs(at_home - away)) AS spread_mae,
        avg(abs(at_home - away)) AS spread_abs_mae, sqrt(avg((at_home - away) ** 2)) AS spread_rmse,
        avg(abs(at_home + away)) AS total_mae, sqrt(avg((at_home + away) ** 2)) AS total_rmse
    FROM (
        SELECT forecaster, home_pred - home_actual AS at_home, away_pred - away_actual AS away
        FROM ({PAIR_GAMES}))
    GROUP BY forecaster"""

SPREAD_VS_MARKET = f"""
    WITH lines AS (
        SELECT game_id, -spread AS market FROM spread_requests
        WHERE {VALID_REQUEST} AND spread IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY game_id ORDER BY received_at DESC, request_id DESC) = 1),
    margins AS (
        SELECT forecaster, market, home_pred - away_pred AS said, home_actual - away_actual AS was
        FROM ({PAIR_GAMES}) JOIN lines USING (game_id))
    SELECT forecaster, count(*) AS n_games, avg(abs(said - was)) AS forecast_mae,
        avg(abs(market - was)) AS market_mae,
        count(*) FILTER (WHERE least(said, was) > market OR greatest(said, was) < market) AS n_won,
        count(*) FILTER (WHERE least(said, was) < market
            AND greatest(said, was) > market) AS n_lost,
        count(*) FILTER (WHERE market IN (said, was)) AS n_even
    FROM margins GROUP BY forecaster"""
