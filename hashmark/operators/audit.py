"""Data quality audits for the season files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from hashmark.functions.games import GAME_SEASON
from hashmark.functions.quoting import identifier, text_literal
from hashmark.functions.times import utc_date
from hashmark.operators.frames import aggregate, aggregate_records, with_columns
from hashmark.operators.prefilter import prefilter_duplicates
from hashmark.schemas import DECLARED_PLAY_COLUMNS, TEAM_GAME_KEY

LATE_AFTER_HOURS = 24


def season_row_counts(plays: DataFrame) -> DataFrame:
    """Count valid rows and rows with null keys, per file and season derived from the game id."""
    is_valid = "season_year IS NOT NULL AND posteam IS NOT NULL"
    team_game_counts = aggregate(plays, ["file_year", *TEAM_GAME_KEY], n="count(*)")
    return aggregate(
        with_columns(team_game_counts, season_year=GAME_SEASON),
        ["file_year", "season_year"],
        n_rows="sum(n)",
        n_null_game="sum(if(game_id IS NULL, n, 0))",
        n_null_team="sum(if(posteam IS NULL, n, 0))",
        n_kept=f"sum(if({is_valid}, n, 0))",
        n_games=f"count(DISTINCT CASE WHEN {is_valid} THEN game_id END)",
    )


def daily_deliveries(plays: DataFrame) -> DataFrame:
    """Count rows, games, late arrivals and null event times per file and UTC date received."""
    delay_micros = "unix_micros(received_at) - unix_micros(played_at)"
    return aggregate(
        with_columns(plays, received_on=utc_date("received_at")),
        ["file_year", "received_on"],
        n_rows="count(*)",
        n_games="count(DISTINCT game_id)",
        n_late=f"count_if({delay_micros} > {LATE_AFTER_HOURS * 3600 * 10**6})",
        n_untimed="count_if(played_at IS NULL)",
    )


def schema_differences(plays_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Validate each season file's schema, returning a `verdict` per expected or actual column.

    A file is accepted unless a column is missing or has the wrong type. Extra columns and a
    different column order are allowed.
    """
    reports = (
        _file_schema_differences(year, plays) for year, plays in plays_by_year.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _file_schema_differences(year: int, plays: DataFrame) -> DataFrame:
    expected = DECLARED_PLAY_COLUMNS
    actual = dict(plays.dtypes)
    is_accepted = expected.items() <= actual.items()

    def build_column_report(name: str) -> dict[str, str]:
        if name not in actual:
            verdict = "missing"
        elif name not in expected:
            verdict = "extra"
        else:
            verdict = "ok" if actual[name] == expected[name] else "wrong_type"
        return {
            "file_year": str(year),
            "column_name": text_literal(name),
            "expected_type": (
                text_literal(expected[name]) if name in expected else "NULL"
            ),
            "found_type": text_literal(actual[name]) if name in actual else "NULL",
            "verdict": text_literal(verdict),
            "n_filled": f"count({identifier(name)})" if name in actual else "NULL",
            "file_accepted": str(is_accepted),
        }

    return aggregate_records(plays, [], map(build_column_report, expected | actual))


def find_duplicate_plays(plays: DataFrame) -> DataFrame:
    """Find groups of duplicates on all declared columns, identified by their lowest `play_id`."""
    declared_cols = list(DECLARED_PLAY_COLUMNS)
    per_play = aggregate(
        prefilter_duplicates(plays, declared_cols),
        [*declared_cols, "play_id"],
        n="count(*)",
        earliest="min(received_at)",
    )
    groups = aggregate(
        per_play,
        declared_cols,
        first_play_id="min(play_id)",
        received_at="min_by(earliest, play_id)",
        n_rows="sum(n)",
        n_plays="count(*)",
    )
    return groups.filter("n_rows > 1").selectExpr(
        "first_play_id AS play_id", "received_at", *TEAM_GAME_KEY, "n_rows", "n_plays"
    )


def row_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with both row counts and the numbers of missing and extra rows in `actual`.

    Rows are matched one-to-one on all columns, including nulls and NaNs. Only a 128-bit hash of
    each row is shuffled, and duplicates are pre-aggregated within each task.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(identifier, expected.columns)
    )
    hash_exprs = [f"xxhash64({salt}, {hash_inputs}) AS half{salt}" for salt in (0, 1)]
    expected_hashes = expected.selectExpr(*hash_exprs, "true AS is_wanted")
    all_hashes = expected_hashes.union(actual.selectExpr(*hash_exprs, "false"))
    counts = aggregate(
        all_hashes,
        ["half0", "half1"],
        wanted="count_if(is_wanted)",
        found="count_if(NOT is_wanted)",
    )
    totals = {
        "n_wanted": "wanted",
        "n_found": "found",
        "n_lacking": "greatest(wanted - found, 0)",
        "n_surplus": "greatest(found - wanted, 0)",
    }
    return aggregate(
        counts, [], **{name: f"coalesce(sum({n}), 0)" for name, n in totals.items()}
    )
