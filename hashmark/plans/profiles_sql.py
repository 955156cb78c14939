"""DuckDB SQL for the exact profiling queries."""

from hashmark.plans.shared_sql import (
    POINTS,
    TEAM_GAME_NUMERIC_COLUMNS,
    expand_template,
    finite_or_null,
    unpivot_sql,
)
from hashmark.schemas import DECLARED_PLAY_COLUMNS, MEASURES, TABLE_SCHEMAS

_PLAY_STRING_COLUMNS = [
    name for name, dtype in DECLARED_PLAY_COLUMNS.items() if dtype == "string"
]
_PLAY_NUMERIC_COLUMNS = [
    name for name, dtype in DECLARED_PLAY_COLUMNS.items() if dtype != "string"
]
_UNPIVOTED_NUMERICS = unpivot_sql(
    "plays", "file_year", _PLAY_NUMERIC_COLUMNS, finite_or_null("#")
)
_UNPIVOTED_STRINGS = unpivot_sql(
    "plays", "file_year", [*_PLAY_STRING_COLUMNS, "play_text"]
)
_UNPIVOTED_FEATURES = unpivot_sql(
    "team_games", "game_id, posteam", TEAM_GAME_NUMERIC_COLUMNS, finite_or_null("#")
)

_COUNTS = "count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct"
_SIGN_COUNTS = "count(*) FILTER (WHERE v = 0) AS n_zeros, count(*) FILTER (WHERE v < 0) AS n_negative"
_QUARTILES = (
    "quantile_cont(v, 0.25) AS q25, median(v) AS median, quantile_cont(v, 0.75) AS q75"
)
_BOTH_NON_CONSTANT = "count(DISTINCT x) > 1 AND count(DISTINCT y) > 1"

RAW_PROFILE_REPORT = f"""
    SELECT file_year, column_name, count(*) AS n_rows, {_COUNTS}, avg(v) AS mean,
        stddev_samp(v) AS std, min(v) AS min_value, {_QUARTILES}, max(v) AS max_value, {_SIGN_COUNTS}
    FROM ({_UNPIVOTED_NUMERICS}) GROUP BY file_year, column_name
    UNION ALL BY NAME
    SELECT file_year, column_name, count(*) AS n_rows, {_COUNTS}
    FROM ({_UNPIVOTED_STRINGS}) WHERE column_name != 'play_text' GROUP BY file_year, column_name"""

FEATURE_PROFILE_REPORT = f"""
    SELECT column_name, count(v) AS n_values, {_COUNTS}, {_SIGN_COUNTS}, avg(v) AS mean,
        stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.05) AS q05, {_QUARTILES},
        quantile_cont(v, 0.95) AS q95, max(v) AS max_value, mad(v) AS mad,
        CASE WHEN count(DISTINCT v) > 1 THEN skewness(v) END AS skewness,
        CASE WHEN count(DISTINCT v) > 1 THEN kurtosis(v) END AS kurtosis
    FROM ({_UNPIVOTED_FEATURES}) GROUP BY column_name"""

FEATURE_CORR_MATRIX = f"""
    WITH cells AS ({_UNPIVOTED_FEATURES})
    SELECT column_a, column_b, count(x) AS n_pairs,
        CASE WHEN {_BOTH_NON_CONSTANT} THEN corr(x, y) END AS corr
    FROM (
        SELECT a.column_name AS column_a, b.column_name AS column_b,
            a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
        FROM cells a JOIN cells b USING (game_id, posteam))
    GROUP BY column_a, column_b"""

_UNPIVOTED_TRAIN = unpivot_sql(
    "team_games WHERE season_year < 2024",
    f"{POINTS} AS y",
    ["temp", "wind", *MEASURES],
    finite_or_null("#"),
)
_MEAN_RANK = """rank() OVER (PARTITION BY feature ORDER BY #)
    + (count(*) OVER (PARTITION BY feature, #) - 1) / 2 AS rank_#"""
FEATURE_TARGET_CORRELATION = f"""
    WITH pairs AS (
        SELECT column_name AS feature, v AS x, y FROM ({_UNPIVOTED_TRAIN}) WHERE v + y IS NOT NULL)
    SELECT feature, count(x) AS n_pairs, CASE WHEN {_BOTH_NON_CONSTANT} THEN corr(x, y) END AS pearson,
        CASE WHEN {_BOTH_NON_CONSTANT} THEN corr(rank_x, rank_y) END AS spearman
    FROM (SELECT unnest(['temp', 'wind', {expand_template("'#'", MEASURES)}]) AS feature)
    LEFT JOIN (SELECT *, {expand_template(_MEAN_RANK, "xy")} FROM pairs) USING (feature) GROUP BY feature"""

TABLE_INFO = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS dtype,
        count(*) - count({name}) AS n_null, count(*) AS n_rows,
        (SELECT count(*)::INT FROM (DESCRIBE {table})) AS n_cols FROM {table}"""
    for table in ("plays", "team_games")
    for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(","))
)

PROFILE_TOP_VALUES = f"""
    SELECT file_year, column_name,
        (row_number() OVER (whole ORDER BY count(*) DESC, v))::INT AS rank_no,
        v AS value, count(*) AS n_rows, count(*) / sum(count(*)) OVER whole AS share
    FROM ({_UNPIVOTED_STRINGS}) WHERE v IS NOT NULL GROUP BY file_year, column_name, v
    WINDOW whole AS (PARTITION BY file_year, column_name) QUALIFY rank_no <= 10"""

PROFILE_HISTOGRAMS = f"""
    SELECT column_name,
        if(lo = hi, 0, least(floor((50 * (v - lo)) / (hi - lo)), 49))::INT AS bin_no,
        count(*) AS n_values, min(v) AS min_value, max(v) AS max_value
    FROM (
        SELECT *, min(v) OVER whole AS lo, max(v) OVER whole AS hi
        FROM ({_UNPIVOTED_NUMERICS}) WHERE v IS NOT NULL WINDOW whole AS (PARTITION BY column_name))
    GROUP BY ALL"""

PROFILE_TEXT = f"""
    SELECT file_year, column_name, count(v) AS n_values, min(length(v))::INT AS min_length,
        avg(length(v)) AS mean_length, max(length(v))::INT AS max_length,
        count(*) FILTER (WHERE v = '') AS n_empty,
        count(*) FILTER (WHERE v LIKE ' %' OR v LIKE '% ') AS n_padded,
        count(*) FILTER (WHERE regexp_matches(v, '[^[:ascii:]]')) AS n_non_ascii
    FROM ({_UNPIVOTED_STRINGS}) GROUP BY file_year, column_name"""

_MISSING_COLUMN_CASES = ", ".join(
    f"CASE WHEN {finite_or_null(name) if name in _PLAY_NUMERIC_COLUMNS else name} IS NULL THEN '{name}' END"
    for name in DECLARED_PLAY_COLUMNS
)
PROFILE_NULL_PATTERNS = f"""
    SELECT file_year, coalesce(array_to_string(pattern, ','), '') AS missing_columns,
        len(pattern)::INT AS n_missing, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY file_year) AS share
    FROM (SELECT file_year, list_sort(list_distinct([{_MISSING_COLUMN_CASES}])) AS pattern FROM plays)
    GROUP BY file_year, pattern"""

DUPLICATE_ROWS = f"""
    SELECT min(play_id) AS play_id,
        first(received_at ORDER BY plays.play_id, plays.received_at) AS received_at,
        game_id, posteam, count(*) AS n_rows, count(DISTINCT plays.play_id) AS n_plays
    FROM plays GROUP BY {", ".join(DECLARED_PLAY_COLUMNS)} HAVING count(*) > 1"""

_BIN_INDEX = """if(min(#) OVER pair = max(#) OVER pair, 0, least(49,
    floor(50 * (# - min(#) OVER pair) / (max(#) OVER pair - min(#) OVER pair))))::INT AS bin_#"""
PROFILE_INTERACTIONS = f"""
    WITH cells AS (SELECT * FROM ({_UNPIVOTED_FEATURES}) WHERE v IS NOT NULL),
    points AS (
        SELECT x.column_name AS column_a, y.column_name AS column_b, x.v AS a, y.v AS b
        FROM cells x JOIN cells y USING (game_id, posteam) WHERE x.column_name < y.column_name)
    SELECT column_a, column_b, bin_a, bin_b, count(*) AS n_rows,
        {expand_template("min(#) AS min_#, max(#) AS max_#", "ab")}
    FROM (
        SELECT *, {expand_template(_BIN_INDEX, "ab")} FROM points
        WINDOW pair AS (PARTITION BY column_a, column_b))
    GROUP BY ALL"""
