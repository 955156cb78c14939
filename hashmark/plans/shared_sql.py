"""Shared DuckDB SQL fragments, implemented independently of the Spark expressions."""

import re
from collections.abc import Iterable

from hashmark.schemas import MEASURES, TABLE_SCHEMAS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for every `#` in `template` and join the results with `separator`."""
    return separator.join(template.replace("#", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Build SQL that casts `expr` to a double, replacing NaN and infinity with null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def unpivot_sql(
    table: str, id_columns: str, columns: Iterable[str], value_template: str = "#"
) -> str:
    """Build SQL that unpivots `columns` into (`column_name`, `v`) rows."""
    return expand_template(
        f"SELECT {id_columns}, '#' AS column_name, {value_template} AS v FROM {table}",
        columns,
        " UNION ALL ",
    )


def utc_date(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def home_away_rows_sql(relation: str, game_keys: str) -> str:
    """Build SQL that deduplicates to one home and one away row per game, flagged by `at_home`."""
    return f"""
        SELECT *, home_away_flag = 'home' AS at_home FROM {relation} WHERE home_away_flag IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {game_keys}, home_away_flag = 'home' ORDER BY posteam) = 1"""


def play_measures_sql(plays: str, keys: str, extra_aggs: str) -> str:
    """Build SQL for the 15 measures and `extra_aggs` by `keys`, over plays with team and season."""
    numeric_columns = """epa success yards_gained drive_ended_with_score drive_yards_penalized interception
        fumble_lost penalty_yards third_down_converted third_down_failed fourth_down_converted
        fourth_down_failed yardline_100 passing_yards rushing_yards complete_pass touchdown"""
    converted = expand_template(
        "coalesce(sum(#_down_converted), 0)", ["third", "fourth"], " + "
    )
    failed = expand_template(
        "coalesce(sum(#_down_failed), 0)", ["third", "fourth"], " + "
    )
    return f"""
        SELECT {keys},
            avg(epa) AS avg_epa,
            avg(success) AS success_rate,
            avg(drive_ended_with_score) AS pct_drives_scored,
            avg(drive_yards_penalized) AS avg_drive_yards_penalized,
            coalesce(sum(epa), 0) AS total_epa,
            coalesce(sum(penalty_yards), 0) AS penalty_yards_total,
            avg(epa) FILTER (WHERE pass_attempt = 1) AS pass_epa_mean,
            avg(passing_yards) FILTER (WHERE pass_attempt = 1) AS pass_yards_avg,
            avg(complete_pass) FILTER (WHERE pass_attempt = 1) AS comp_pct,
            avg(epa) FILTER (WHERE rush_attempt = 1) AS rush_epa_mean,
            avg(rushing_yards) FILTER (WHERE rush_attempt = 1) AS rush_yards_avg,
            avg(touchdown) FILTER (WHERE yardline_100 <= 20) AS td_rate_in_redzone,
            avg((yards_gained > 15)::INT) AS pct_plays_over_15yds,
            coalesce(sum(interception + fumble_lost), 0) AS turnover_count,
            CASE WHEN {converted} + {failed} > 0 THEN ({converted}) / ({converted} + {failed}) ELSE 0 END
                AS third_down_success_rate,
            {extra_aggs}
        FROM (
            SELECT * REPLACE ({expand_template(finite_or_null("#") + " AS #", numeric_columns.split())}),
                try_cast(game_id[1:4] AS INT) AS season_year
            FROM {plays} WHERE {HAS_TEAM_AND_SEASON})
        GROUP BY {keys}"""


def game_features_sql(plays: str, count_alias: str | None = None) -> str:
    """Build SQL for team-game features, appending a play count column if `count_alias` is set."""
    context_aggs = """
        first(posteam_type ORDER BY play_id, received_at) AS home_away_flag,
        first(roof ORDER BY play_id, received_at) AS roof_type,
        first(surface ORDER BY play_id, received_at) AS surface,
        max(home_score) AS final_home_score, max(away_score) AS final_away_score,
        max(temp) AS temp, max(wind) AS wind"""
    extra_aggs = (
        f"{context_aggs}, count(*) AS {count_alias}" if count_alias else context_aggs
    )
    return play_measures_sql(plays, "season_year, game_id, posteam", extra_aggs)


def predictions_sql(
    relation: str,
    key_columns: Iterable[str] = ("game_id", "posteam"),
    models: str = "model_version = '1'",
) -> str:
    """Build SQL that adds `predicted_points` for each selected model by traversing its trees."""
    keys = ", ".join(key_columns)
    numeric_cases = expand_template(
        "WHEN feature = '#' THEN " + finite_or_null("r.#"), NUMERIC_INPUTS, " "
    )
    return f"""
        WITH RECURSIVE to_score AS MATERIALIZED (SELECT * FROM {relation}),
        models AS (SELECT * FROM registered_models WHERE {models}),
        tree_nodes AS MATERIALIZED (
            SELECT model_version, tree_id, place, node.* FROM (
                SELECT model_version, tree_id, unnest(nodes) AS node,
                    unnest(range(len(nodes))) AS place
                FROM model_trees JOIN models USING (model_version))),
        limits AS (
            SELECT model_version, bound.*
            FROM (SELECT model_version, unnest(bounds) AS bound FROM models)),
        needs AS (
            SELECT list(DISTINCT {{'model_version': model_version, 'feature': feature}}) AS pairs
            FROM models LEFT JOIN tree_nodes USING (model_version)),
        raw_inputs AS (
            SELECT {keys}, model_version, feature, CASE {numeric_cases}
                WHEN feature = 'is_home' THEN (r.home_away_flag = 'home')::INT
                WHEN feature = 'is_turf' THEN (r.surface = 'turf')::INT
                WHEN feature = 'posteam_id' THEN coalesce(list_position(teams, r.posteam), 0) - 1
                WHEN feature = 'roof_type_' || r.roof_type THEN 1 ELSE 0 END AS x
            FROM (SELECT *, unnest((SELECT pairs FROM needs), recursive := true) FROM to_score) r
            JOIN models USING (model_version)),
        inputs AS MATERIALIZED (
            SELECT {keys}, model_version, feature,
                CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS x
            FROM raw_inputs LEFT JOIN limits USING (model_version, feature)),
        cases AS (SELECT DISTINCT {keys}, model_version FROM inputs),
        walk AS (
            SELECT {keys}, tree_id, 0 AS place FROM cases JOIN model_trees USING (model_version)
            UNION ALL
            SELECT {keys}, tree_id,
                CASE WHEN x IS NULL THEN on_missing WHEN x < threshold THEN on_less ELSE on_else END
            FROM walk JOIN tree_nodes USING (tree_id, place)
            JOIN inputs USING ({keys}, model_version, feature)),
        leaves AS (
            SELECT {keys}, model_version, sum(leaf) AS total
            FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY ALL)
        SELECT to_score.*, model_version, base_score + coalesce(total, 0) AS predicted_points
        FROM to_score JOIN cases USING ({keys}) JOIN models USING (model_version)
        LEFT JOIN leaves USING ({keys}, model_version)"""


# The int and double columns of team_games, in schema order.
TEAM_GAME_NUMERIC_COLUMNS = tuple(
    re.findall(r"(\w+) (?:int|double)", TABLE_SCHEMAS["team_games"])
)
NUMERIC_INPUTS = ("season_year", "temp", "wind", *MEASURES)
INITIAL_LOAD_CUTOFF = "TIMESTAMPTZ '2024-11-01 00:00:00+00'"
HAS_TEAM_AND_SEASON = "posteam IS NOT NULL AND regexp_matches(game_id, '^[0-9]{4}_')"
HAS_PLAY_KEYS = "game_id IS NOT NULL AND posteam IS NOT NULL"
POINTS = (
    "CASE WHEN home_away_flag = 'home' THEN final_home_score ELSE final_away_score END"
)
VALID_REQUEST = """home_team IS NOT NULL AND away_team IS NOT NULL
    AND (spread IS NULL OR (NOT isnan(spread) AND spread BETWEEN -50 AND 50))"""
MEASURES_OR_DEFAULTS = expand_template(
    f"coalesce({finite_or_null('#')}, if('#' = 'comp_pct', 0.5, 0)) AS #", MEASURES
)

_UNIT_INTERVAL_COLUMNS = """success drive_ended_with_score interception fumble_lost complete_pass
    third_down_converted third_down_failed fourth_down_converted fourth_down_failed"""

# Predicates that match invalid plays, keyed by "column:rule". DuckDB relies on Parquet statistics,
# which exclude NaN, so range comparisons alone can miss NaN values.
VIOLATION_PREDICATES = {
    "epa:not_null": "epa IS NULL",
    "success:not_null": "success IS NULL",
    "epa:in_range": "isnan(epa) OR epa NOT BETWEEN -10 AND 10",
    "temp:in_range": "temp NOT BETWEEN -20 AND 130",
    "wind:in_range": "wind NOT BETWEEN 0 AND 60",
    **{
        f"{name}:in_range": f"isnan({name}) OR {name} NOT BETWEEN 0 AND 1"
        for name in _UNIT_INTERVAL_COLUMNS.split()
    },
    "posteam_type:one_of": "posteam_type NOT IN ('home', 'away')",
}
ANY_VIOLATION = f"coalesce({' OR '.join(VIOLATION_PREDICATES.values())}, false)"

LATEST_FORECASTS = f"""
    SELECT * REPLACE ({finite_or_null("predicted_points")} AS predicted_points) FROM point_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY forecaster, game_id, posteam ORDER BY issued_at DESC, forecast_id DESC) = 1"""

LATEST_METRICS = f"""
    SELECT run_id, metric, {finite_or_null("entry.metric_value")} AS metric_value, step, logged_at,
        count(*) OVER (PARTITION BY run_id, metric) AS n_logged
    FROM run_metrics entry
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric
        ORDER BY step DESC, logged_at DESC, entry.metric_value DESC) = 1"""
