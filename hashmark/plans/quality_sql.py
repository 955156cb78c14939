"""DuckDB SQL for the data quality checks."""

from hashmark.plans.shared_sql import (
    ANY_VIOLATION,
    VIOLATION_PREDICATES,
    HAS_PLAY_KEYS,
    HAS_TEAM_AND_SEASON,
    expand_template,
)
from hashmark.schemas import DECLARED_FEATURE_COLUMNS

VALIDATE_PLAYS = " UNION ALL ".join(
    f"""
    SELECT split_part('{reason}', ':', 1) AS column_name, split_part('{reason}', ':', 2) AS rule,
        count(*) AS n_checked, count(*) FILTER (WHERE {predicate}) AS n_failed,
        min(play_id) FILTER (WHERE {predicate}) AS first_play_id
    FROM plays WHERE {HAS_PLAY_KEYS}"""
    for reason, predicate in VIOLATION_PREDICATES.items()
)

_REASONS = ", ".join(
    f"CASE WHEN {predicate} THEN '{reason}' END"
    for reason, predicate in {
        **VIOLATION_PREDICATES,
        "game_id:format": f"NOT ({HAS_TEAM_AND_SEASON})",
    }.items()
)
QUARANTINE_PLAYS = f"""
    SELECT play_id, received_at, game_id, posteam,
        array_to_string(list_sort([{_REASONS}]), ',') AS reasons, count(*) AS n_copies
    FROM plays WHERE {HAS_PLAY_KEYS} AND ({ANY_VIOLATION} OR NOT ({HAS_TEAM_AND_SEASON})) GROUP BY ALL"""

SEASON_QUALITY_GATE = f"""
    SELECT file_year, n_checked, n_failed, n_failed = 0 AS published,
        if(n_failed = 0, n_team_games, 0) AS n_feature_rows
    FROM (
        SELECT file_year, count(*) FILTER (WHERE checked) AS n_checked,
            count(*) FILTER (WHERE checked AND ({ANY_VIOLATION} OR NOT ({HAS_TEAM_AND_SEASON}))) AS n_failed,
            count(DISTINCT [game_id, posteam]) FILTER (WHERE checked) AS n_team_games
        FROM (SELECT *, {HAS_PLAY_KEYS} AS checked FROM plays) GROUP BY file_year)"""

_MISSING_COUNTS = """
    SELECT season_year, '#' AS column_name, count(*) AS n_rows, count(*) - count(#) AS n_null,
        count(*) FILTER (WHERE typeof(#) = 'DOUBLE' AND isnan(try_cast(# AS DOUBLE))) AS n_nan
    FROM team_games GROUP BY season_year"""
VALIDATE_FEATURES = f"""
    SELECT *, n_null + n_nan = 0 AS passed
    FROM ({expand_template(_MISSING_COUNTS, DECLARED_FEATURE_COLUMNS, " UNION ALL ")})"""
