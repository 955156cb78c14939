"""DuckDB reference queries for each stream's expected output after all rows are processed."""

from hashmark.plans.requests_sql import PARSE_REQUEST_BODIES, responses_sql
from hashmark.plans.shared_sql import (
    ANY_VIOLATION,
    HAS_PLAY_KEYS,
    LATEST_FORECASTS,
    LATEST_METRICS,
    POINTS,
    VALID_REQUEST,
    home_away_rows_sql,
    game_features_sql,
    predictions_sql,
    utc_date,
)

STREAM_INGEST_PLAYS = f"""
    SELECT file_year, {utc_date("received_at")} AS received_on, count(*) AS n_rows,
        count(DISTINCT game_id) AS n_games,
        count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(played_at) > 86400e6) AS n_late,
        count(*) - count(played_at) AS n_untimed
    FROM (SELECT DISTINCT * FROM plays) GROUP BY ALL"""

STREAM_VALIDATE_PLAYS = f"""
    SELECT {utc_date("received_at")} AS received_on,
        count(*) FILTER (WHERE NOT ({HAS_PLAY_KEYS})) AS n_dropped,
        count(*) FILTER (WHERE {HAS_PLAY_KEYS} AND {ANY_VIOLATION}) AS n_quarantined,
        count(*) FILTER (WHERE {HAS_PLAY_KEYS} AND NOT {ANY_VIOLATION}) AS n_accepted
    FROM plays GROUP BY ALL"""

STREAM_TEAM_GAME_FEATURES = game_features_sql("plays", "n_rows")

STREAM_SCORE_REQUESTS = responses_sql(
    f"""({PARSE_REQUEST_BODIES})
    JOIN (SELECT DISTINCT body_id, received_at FROM request_bodies) USING (body_id)
    WHERE verdict = 'ok'""",
    "body_id",
)

STREAM_REQUEST_STATS = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
        count(*) AS n_requests, count(*) FILTER (WHERE NOT valid) AS n_rejected,
        count(*) FILTER (WHERE valid AND NOT known) AS n_unknown_team,
        avg(abs(spread)) FILTER (WHERE valid) AS mean_abs_spread
    FROM (
        SELECT DISTINCT *, {VALID_REQUEST} AS valid,
            home_team IN (SELECT posteam FROM team_games)
            AND away_team IN (SELECT posteam FROM team_games) AS known
        FROM spread_requests)
    GROUP BY ALL"""

STREAM_GAME_SPREADS = f"""
    WITH sides AS MATERIALIZED ({home_away_rows_sql(f"({predictions_sql('team_games')})", "game_id")})
    SELECT game_id, home.posteam AS home_team, away.posteam AS away_team,
        home.predicted_points - away.predicted_points AS predicted_spread,
        home.predicted_points + away.predicted_points AS predicted_total,
        greatest(home.stored_at, away.stored_at) AS ready_at
    FROM sides home JOIN sides away USING (game_id) WHERE home.at_home AND NOT away.at_home"""

STREAM_FORECAST_ERRORS = f"""
    SELECT forecaster, date_trunc('month', {utc_date("stored_at")})::DATE AS month_start,
        count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
    FROM (
        SELECT *, predicted_points - {POINTS} AS miss
        FROM ({LATEST_FORECASTS}) JOIN team_games USING (game_id, posteam))
    WHERE miss IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_METRICS = LATEST_METRICS
