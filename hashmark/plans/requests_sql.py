"""DuckDB SQL for the request queries."""

from hashmark.plans.features_sql import LATEST_TEAM_FEATURES
from hashmark.plans.shared_sql import (
    MEASURES_OR_DEFAULTS,
    VALID_REQUEST,
    expand_template,
    predictions_sql,
    utc_date,
)

_REQUEST_FIELDS = ("home_team", "away_team", "game_id", "location", "spread")
_VALID_REQUESTS = f"(SELECT DISTINCT * FROM spread_requests WHERE {VALID_REQUEST})"


def responses_sql(requests: str, key: str) -> str:
    """Build SQL that predicts a spread for each row of `requests`, identified by column `key`."""
    side_template = f"""SELECT {key}, #_team AS posteam, '#' AS home_away_flag,
        year({utc_date("received_at")}) AS asked_in FROM asked"""
    team_features_sql = f"""(
        SELECT {key}, posteam, home_away_flag, asked_in AS season_year, 70 AS temp, 5 AS wind,
            'outdoors' AS roof_type, 'grass' AS surface, {MEASURES_OR_DEFAULTS}
        FROM ({expand_template(side_template, ["home", "away"], " UNION ALL ")})
        LEFT JOIN ({LATEST_TEAM_FEATURES}) USING (posteam))"""
    return f"""
        WITH asked AS MATERIALIZED (SELECT * FROM {requests}),
        spreads AS (
            SELECT {key}, model_version,
                sum(if(home_away_flag = 'home', 1, -1) * predicted_points) AS predicted_spread
            FROM ({predictions_sql(team_features_sql, [key, "home_away_flag"])}) GROUP BY ALL)
        SELECT {key}, predicted_spread, model_version, {", ".join(_REQUEST_FIELDS)}
        FROM asked JOIN spreads USING ({key})"""


VALIDATE_REQUESTS = """
    SELECT request_id,
        CASE WHEN home_team IS NULL THEN 'missing_home_team'
             WHEN away_team IS NULL THEN 'missing_away_team'
             WHEN isnan(spread) OR spread NOT BETWEEN -50 AND 50 THEN 'spread_out_of_range'
             ELSE 'ok' END AS verdict,
        count(*) AS n_copies
    FROM spread_requests GROUP BY ALL"""

# DuckDB's JSON parser is more lenient than the standard and keeps the first value of a duplicate
# key. Bodies that depend on either behavior are tested against Python's parser instead.
PARSE_REQUEST_BODIES = f"""
    WITH documents AS (
        SELECT DISTINCT body_id, CASE WHEN json_valid(body) THEN body END AS doc
        FROM request_bodies),
    fields AS (
        SELECT body_id, json_type(doc) AS kind,
            {expand_template("doc ->> '$.#' AS #, coalesce(json_type(doc, '$.#'), 'NULL') AS #_kind", _REQUEST_FIELDS)}
        FROM documents),
    judged AS (
        SELECT * REPLACE (try_cast(spread AS DOUBLE) AS spread), CASE
            WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN home_team_kind != 'VARCHAR' OR away_team_kind != 'VARCHAR' THEN 'bad_team'
            WHEN game_id_kind NOT IN ('NULL', 'VARCHAR')
              OR location_kind NOT IN ('NULL', 'VARCHAR') THEN 'bad_field'
            WHEN spread_kind = 'NULL' THEN 'ok'
            WHEN regexp_full_match(spread, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')
             AND try_cast(spread AS DOUBLE) BETWEEN -50 AND 50 THEN 'ok'
            ELSE 'bad_spread' END AS verdict
        FROM fields)
    SELECT body_id, verdict, {expand_template("CASE WHEN verdict = 'ok' THEN # END AS #", _REQUEST_FIELDS)}
    FROM judged"""

SCORE_REQUESTS = responses_sql(_VALID_REQUESTS, "request_id")

_REQUEST_SIDE = f"SELECT request_id, received_at, '#' AS side, #_team AS team FROM {_VALID_REQUESTS}"
REQUEST_FEATURES_ASOF = f"""
    SELECT request_id, side, team, game_id AS source_game_id, {MEASURES_OR_DEFAULTS}
    FROM ({expand_template(_REQUEST_SIDE, ["home", "away"], " UNION ALL ")})
    LEFT JOIN team_games ON posteam = team AND stored_at <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, side ORDER BY season_year DESC, game_id DESC) = 1"""

_REPLAYED_SIDES = f"""(
    SELECT *, team AS posteam, side AS home_away_flag,
        year({utc_date("received_at")}) AS season_year,
        70 AS temp, 5 AS wind, 'outdoors' AS roof_type, 'grass' AS surface
    FROM ({REQUEST_FEATURES_ASOF}) JOIN {_VALID_REQUESTS} USING (request_id))"""
BACKTEST_REQUESTS = f"""
    WITH answers AS (
        SELECT request_id, sum(if(side = 'home', 1, -1) * predicted_points) AS answer
        FROM ({predictions_sql(_REPLAYED_SIDES, ["request_id", "side"])}) GROUP BY ALL),
    settled AS (
        SELECT h.season_year, r.game_id, answer, spread,
            h.final_home_score::BIGINT - a.final_away_score AS actual
        FROM {_VALID_REQUESTS} r JOIN answers USING (request_id)
        JOIN team_games h ON h.game_id = r.game_id AND h.posteam = home_team
        JOIN team_games a ON a.game_id = r.game_id AND a.posteam = away_team
        WHERE h.home_away_flag = 'home' AND a.home_away_flag != 'home' AND actual IS NOT NULL
            AND h.stored_at > received_at AND a.stored_at > received_at)
    SELECT season_year, count(*) AS n_requests, count(DISTINCT game_id) AS n_games,
        avg(abs(answer - actual)) AS spread_mae, sqrt(avg((answer - actual) ** 2)) AS spread_rmse,
        count(spread) AS n_quoted,
        avg(abs(answer - actual)) FILTER (WHERE spread IS NOT NULL) AS quoted_mae,
        avg(abs(spread + actual)) AS market_mae
    FROM settled GROUP BY season_year"""
