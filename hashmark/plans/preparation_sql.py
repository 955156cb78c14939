"""DuckDB reference SQL for the preparation queries."""

from hashmark.operators.winsor import CLIPPED_COLUMNS
from hashmark.plans.shared_sql import (
    POINTS,
    TEAM_GAME_NUMERIC_COLUMNS,
    expand_template,
    finite_or_null,
    unpivot_sql,
)
from hashmark.schemas import MEASURES

_TRAIN = "(SELECT * FROM team_games WHERE season_year < 2024)"
_SPLITS = """(
    SELECT *, if(season_year < 2024, 'train', 'test') AS split FROM team_games
    WHERE season_year <= 2024)"""

POINTS_TARGET = f"""
    SELECT game_id, posteam, season_year, (home_away_flag = 'home')::TINYINT AS is_home,
        {POINTS} AS points_scored
    FROM team_games"""

SPLIT_SUMMARY = f"""
    SELECT split, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
        count(DISTINCT posteam) AS n_teams, list_sort(list(DISTINCT season_year)) AS seasons,
        count(*) / sum(count(*)) OVER () AS row_share
    FROM {_SPLITS} GROUP BY split"""

TUNE_SPLIT = f"""
    SELECT game_id, posteam, season_year,
        if(place <= max(place) OVER () * 4 // 5, 'fit', 'validation') AS role
    FROM (SELECT *, dense_rank() OVER (ORDER BY season_year, game_id) AS place FROM {_TRAIN})"""

WINSOR_BOUNDS = f"""
    SELECT column_name, n_values, ordered[(n_values - 1 + 50) // 100 + 1] AS low,
        ordered[((n_values - 1) * 99 + 50) // 100 + 1] AS high
    FROM (
        SELECT column_name, count(v) AS n_values, list(v ORDER BY v NULLS LAST) AS ordered
        FROM ({unpivot_sql(_TRAIN, "season_year", CLIPPED_COLUMNS, finite_or_null("#"))})
        GROUP BY column_name)"""

_CLIPPED = """CASE WHEN isfinite(#::DOUBLE) THEN least(
    greatest(#::DOUBLE, (SELECT low FROM bounds WHERE column_name = '#')),
    (SELECT high FROM bounds WHERE column_name = '#')) END AS #"""

WINSORIZE = f"""
    WITH bounds AS MATERIALIZED ({WINSOR_BOUNDS})
    SELECT game_id, posteam, split, {expand_template(_CLIPPED, CLIPPED_COLUMNS)} FROM {_SPLITS}"""

ENCODE_CATEGORICALS = f"""
    SELECT game_id, posteam, split, (home_away_flag = 'home')::TINYINT AS is_home,
        (surface = 'turf')::TINYINT AS is_turf,
        (coalesce(list_position(teams, posteam), 0) - 1)::INT AS posteam_id,
        [if(roof = roof_type, 1, 0) FOR roof IN coalesce(roofs, [])] AS roof_flags
    FROM (
        SELECT *, (SELECT list_sort(list(DISTINCT posteam)) FROM {_TRAIN}) AS teams,
            (SELECT list_sort(list(DISTINCT roof_type)) FROM {_TRAIN}
                WHERE roof_type IS NOT NULL) AS roofs
        FROM {_SPLITS})"""

DISTINCT_CATEGORIES = f"""
    SELECT column_name, v AS category,
        (row_number() OVER (PARTITION BY column_name ORDER BY v) - 1)::INT AS code,
        count(*) AS n_rows
    FROM ({unpivot_sql(_TRAIN, "game_id", ["posteam", "roof_type"])})
    WHERE v IS NOT NULL GROUP BY column_name, v"""

UNSEEN_CATEGORIES = f"""
    SELECT column_name, v AS category, count(*) AS n_rows, count(DISTINCT game_id) AS n_games
    FROM ({unpivot_sql(_SPLITS, "split, game_id", ["posteam", "roof_type"])})
    WHERE v IS NOT NULL GROUP BY column_name, v HAVING bool_and(split = 'test')"""

_INPUTS = ", ".join(
    expand_template(
        _CLIPPED if name in CLIPPED_COLUMNS else f"{finite_or_null('#')} AS #", [name]
    )
    for name in (*MEASURES, "temp", "wind")
)
TRAINING_MATRIX = f"""
    WITH bounds AS MATERIALIZED ({WINSOR_BOUNDS})
    SELECT game_id, posteam, split, {POINTS} AS points_scored, season_year, {_INPUTS},
        is_home, is_turf, posteam_id, roof_flags
    FROM team_games JOIN ({ENCODE_CATEGORICALS}) USING (game_id, posteam)"""

ALIGN_FEATURES = f"""
    WITH models AS (
        SELECT model_version, coalesce(features, [{expand_template("'#'", TEAM_GAME_NUMERIC_COLUMNS)}]) AS expected
        FROM registered_models)
    SELECT model_version, game_id, posteam, [coalesce(cells[x], 0) FOR x IN expected] AS inputs,
        len([x FOR x IN expected IF NOT map_contains(cells, x)])::INT AS n_added,
        len([x FOR x IN expected IF map_contains(cells, x) AND cells[x] IS NULL])::INT AS n_filled
    FROM (
        SELECT game_id, posteam, MAP {{{expand_template("'#': " + finite_or_null("#"), TEAM_GAME_NUMERIC_COLUMNS)}}} AS cells,
            unnest((SELECT list(model_version) FROM models)) AS model_version
        FROM team_games)
    JOIN models USING (model_version)"""

FEATURE_DRIFT = f"""
    WITH cells AS ({unpivot_sql("team_games", "season_year", CLIPPED_COLUMNS, finite_or_null("#"))}),
    train AS (
        SELECT column_name, avg(v) AS centre, stddev_samp(v) AS deviation
        FROM cells WHERE season_year < 2024 GROUP BY column_name)
    SELECT season_year, column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing,
        count(*) FILTER (WHERE v < low) AS n_below, count(*) FILTER (WHERE v > high) AS n_above,
        (avg(v) - centre) / nullif(deviation, 0) AS mean_shift
    FROM cells JOIN train USING (column_name) JOIN ({WINSOR_BOUNDS}) USING (column_name)
    WHERE season_year >= 2024 GROUP BY season_year, column_name, centre, deviation"""
