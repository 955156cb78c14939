"""DuckDB reference SQL for the feature queries."""

from hashmark.plans.forecasts_sql import with_spreads_sql
from hashmark.plans.shared_sql import (
    ANY_VIOLATION,
    INITIAL_LOAD_CUTOFF,
    HAS_TEAM_AND_SEASON,
    MEASURES_OR_DEFAULTS,
    expand_template,
    finite_or_null,
    game_features_sql,
    play_measures_sql,
    predictions_sql,
)
from hashmark.schemas import MEASURES

_LATEST_VERSION = (
    "QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY received_at DESC) = 1"
)

TEAM_GAME_FEATURES = game_features_sql("plays")

CLEAN_FEATURE_BUILD = game_features_sql(
    f"(SELECT * FROM (SELECT * FROM plays {_LATEST_VERSION}) WHERE NOT {ANY_VIOLATION})",
    "n_plays",
)

_SEASON_COUNTS = "count(*) AS n_rows, count(DISTINCT game_id) AS n_games"
TEAM_SEASON_FEATURES = f"""
    SELECT season_year, posteam, n_rows, n_games, {", ".join(MEASURES)}
    FROM ({play_measures_sql("plays", "season_year, posteam", _SEASON_COUNTS)})"""

LATEST_TEAM_FEATURES = f"""
    SELECT posteam, game_id, season_year, count(*) OVER (PARTITION BY posteam) AS n_games,
        {MEASURES_OR_DEFAULTS}
    FROM team_games
    QUALIFY row_number() OVER (PARTITION BY posteam ORDER BY season_year DESC, game_id DESC) = 1"""

PREGAME_FORM = f"""
    SELECT game_id, posteam, season_year, (count(*) OVER history)::INT AS n_prior,
        {expand_template(f"avg({finite_or_null('#')}) OVER history AS #", MEASURES)}
    FROM team_games
    WINDOW history AS (
        PARTITION BY posteam ORDER BY season_year, game_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

UPSERT_PLAY_CORRECTIONS = f"""
    SELECT play_id, received_at, min(received_at) OVER (PARTITION BY play_id) AS first_received_at,
        file_year, game_id, posteam, {finite_or_null("success")} AS success, {finite_or_null("epa")} AS epa
    FROM plays {_LATEST_VERSION}"""

REFRESH_FEATURES = f"""
    WITH earlier AS (SELECT * FROM plays WHERE received_at < {INITIAL_LOAD_CUTOFF} {_LATEST_VERSION}),
    later AS (SELECT * FROM plays {_LATEST_VERSION}),
    earlier_sets AS (
        SELECT game_id, posteam, list([play_id, epoch_us(received_at)] ORDER BY play_id) AS was
        FROM earlier WHERE {HAS_TEAM_AND_SEASON} GROUP BY ALL),
    later_sets AS (
        SELECT game_id, posteam, list([play_id, epoch_us(received_at)] ORDER BY play_id) AS now
        FROM later WHERE {HAS_TEAM_AND_SEASON} GROUP BY ALL)
    SELECT game_id, posteam,
        CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
             WHEN was = now THEN 'kept' ELSE 'updated' END AS change,
        n_plays, avg_epa, total_epa, success_rate, turnover_count
    FROM (SELECT * FROM earlier_sets FULL JOIN later_sets USING (game_id, posteam))
    LEFT JOIN ({game_features_sql("later", "n_plays")}) USING (game_id, posteam)"""


def _spreads_sql(plays: str) -> str:
    latest_plays = f"(SELECT * FROM {plays} {_LATEST_VERSION})"
    team_spreads = with_spreads_sql(
        f"({predictions_sql(f'({game_features_sql(latest_plays)})')})", "game_id"
    )
    return f"""
        SELECT game_id, min(posteam) FILTER (WHERE home_away_flag = 'home') AS home_team,
            min(posteam) FILTER (WHERE home_away_flag != 'home') AS away_team,
            predicted_spread, predicted_total, actual_spread, actual_total, prediction_error
        FROM ({team_spreads}) WHERE predicted_spread IS NOT NULL GROUP BY ALL"""


REFRESH_SPREADS = f"""
    WITH old_spreads AS (
        SELECT game_id, predicted_spread AS old_spread
        FROM ({_spreads_sql(f"plays WHERE received_at < {INITIAL_LOAD_CUTOFF}")})),
    untouched AS (
        SELECT game_id, bool_and(change = 'kept') AS is_kept FROM ({REFRESH_FEATURES}) GROUP BY ALL)
    SELECT game_id,
        CASE WHEN old_spread IS NULL THEN 'inserted' WHEN predicted_spread IS NULL THEN 'deleted'
             WHEN is_kept THEN 'kept' ELSE 'updated' END AS change,
        * EXCLUDE (game_id, is_kept)
    FROM (SELECT * FROM old_spreads FULL JOIN ({_spreads_sql("plays")}) USING (game_id))
    JOIN untouched USING (game_id)"""
