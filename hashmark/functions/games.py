"""SQL expressions for a game's season, home and away teams, and points."""

from collections.abc import Collection

from hashmark.errors import SchemaError

TEAM_BUCKETS = 1000

# Game ids have the format SEASON_WEEK_AWAY_HOME_SERIAL.
HAS_SEASON = "game_id RLIKE '^[0-9]{4}_'"
GAME_SEASON = f"CASE WHEN {HAS_SEASON} THEN int(left(game_id, 4)) END"
GAME_WEEK_HASH = "xxhash64(left(game_id, 7))"


def home_indicator(columns: Collection[str]) -> str:
    """Build a flag that is 1 for the home team, null if the side is unknown and 0 otherwise."""
    if "is_home" in columns:
        return "tinyint(is_home)"
    if "home_away_flag" in columns:
        return "tinyint(home_away_flag = 'home')"
    raise SchemaError("The rows have neither is_home nor home_away_flag.")


def team_points(columns: Collection[str]) -> str:
    """Select the final score of the row's team, treating an unknown side as away."""
    return f"if({home_indicator(columns)} = 1, final_home_score, final_away_score)"


def team_bucket(team_col: str) -> str:
    """Hash a team name to a deterministic bucket in [0, `TEAM_BUCKETS`). Null maps to 0."""
    return f"if({team_col} IS NULL, 0, int(pmod(xxhash64({team_col}), {TEAM_BUCKETS})))"
