"""Team performance features, per game or per season.

Every measure is a sum or a ratio of two sums. Plays are first pre-aggregated with a hash aggregate
over fixed-width values; the few resulting rows are then rolled up to game or season level.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hashmark.functions.games import HAS_SEASON, GAME_SEASON
from hashmark.functions.numbers import is_finite
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.rules import HAS_KEYS
from hashmark.schemas import MEASURES, TEAM_GAME_KEY

HAS_VALID_KEYS = f"{HAS_KEYS} AND {HAS_SEASON}"


class Measure(NamedTuple):
    """An aggregate `amount`, optionally divided by an aggregate `weight`.

    Evaluates to `fallback` if a weight is given but is not positive.
    """

    amount: str
    weight: str | None = None
    fallback: str = "NULL"

    @property
    def sql(self) -> str:
        """The measure as a single SQL aggregate expression."""
        if self.weight is None:
            return self.amount
        return f"if({self.weight} > 0, {self.amount} / {self.weight}, {self.fallback})"


def _sum_if(value: str, condition: str) -> str:
    return f"sum(if({condition}, {value}, 0D))"


def _sum_finite(*columns: str) -> str:
    """Build a SQL expression that sums all finite values in the columns."""
    return (
        "(" + " + ".join(_sum_if(column, is_finite(column)) for column in columns) + ")"
    )


def _mean_finite(
    column: str, condition: str = "true", of: str | None = None
) -> Measure:
    """Average `column`, or the expression `of`, over matching rows where `column` is finite."""
    predicate = f"{condition} AND {is_finite(column)}"
    return Measure(_sum_if(of or column, predicate), f"count(if({predicate}, 1, NULL))")


_CONVERTED_DOWN_COLUMNS = ("third_down_converted", "fourth_down_converted")
_FAILED_DOWN_COLUMNS = ("third_down_failed", "fourth_down_failed")
_IN_RED_ZONE = f"yardline_100 <= 20 AND {is_finite('yardline_100')}"
_TURNOVERS = "interception + fumble_lost"

FEATURE_DEFINITIONS = {
    "avg_epa": _mean_finite("epa"),
    "success_rate": _mean_finite("success"),
    "pct_drives_scored": _mean_finite("drive_ended_with_score"),
    "avg_drive_yards_penalized": _mean_finite("drive_yards_penalized"),
    "total_epa": Measure(_sum_finite("epa")),
    "penalty_yards_total": Measure(_sum_finite("penalty_yards")),
    "pass_epa_mean": _mean_finite("epa", "pass_attempt = 1"),
    "pass_yards_avg": _mean_finite("passing_yards", "pass_attempt = 1"),
    "comp_pct": _mean_finite("complete_pass", "pass_attempt = 1"),
    "rush_epa_mean": _mean_finite("epa", "rush_attempt = 1"),
    "rush_yards_avg": _mean_finite("rushing_yards", "rush_attempt = 1"),
    "td_rate_in_redzone": _mean_finite("touchdown", _IN_RED_ZONE),
    "pct_plays_over_15yds": _mean_finite(
        "yards_gained", of="double(yards_gained > 15)"
    ),
    "turnover_count": Measure(_sum_if(_TURNOVERS, is_finite(_TURNOVERS))),
    # Includes fourth downs, despite the name.
    "third_down_success_rate": Measure(
        _sum_finite(*_CONVERTED_DOWN_COLUMNS),
        _sum_finite(*_CONVERTED_DOWN_COLUMNS, *_FAILED_DOWN_COLUMNS),
        "0",
    ),
}

# Feature-to-source column mappings, for values taken from a team's first play or as a maximum.
_FIRST_PLAY_COLUMNS = {
    "home_away_flag": "posteam_type",
    "roof_type": "roof",
    "surface": "surface",
}
_MAX_VALUE_COLUMNS = {
    "final_home_score": "home_score",
    "final_away_score": "away_score",
    "temp": "temp",
    "wind": "wind",
}

# Sort key on play_id, then received_at. A struct would force Spark to sort all plays.
_PLAY_ORDER = f"cast(play_id AS decimal(19, 0)) * {10**18} + unix_micros(received_at)"

# Neither column is in the declared schema. Plays without them fall back to read order.
_ORDER_COLUMN_DEFAULTS = {
    "play_id": "monotonically_increasing_id()",
    "received_at": "timestamp_micros(0)",
}

# Additive aggregates over plays, and the expressions that roll those subtotals up into measures.
_SUBTOTALS = {
    "n_rows": "count(*)",
    **{
        f"{name}_amount": measure.amount
        for name, measure in FEATURE_DEFINITIONS.items()
    },
    **{
        f"{name}_weight": measure.weight
        for name, measure in FEATURE_DEFINITIONS.items()
        if measure.weight
    },
}
_MEASURES_FROM_SUBTOTALS = {
    name: Measure(
        f"sum({name}_amount)",
        measure.weight and f"sum({name}_weight)",
        measure.fallback,
    ).sql
    for name, measure in FEATURE_DEFINITIONS.items()
}


def play_subtotals(plays: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate plays to about one row per team and game, dropping rows with missing keys."""
    defaults = {
        name: sql
        for name, sql in _ORDER_COLUMN_DEFAULTS.items()
        if name not in plays.columns
    }
    return aggregate(
        with_columns(plays, **defaults).filter(HAS_KEYS),
        [*TEAM_GAME_KEY, *_FIRST_PLAY_COLUMNS.values(), *extra_keys],
        **_SUBTOTALS,
        **{source: f"max({source})" for source in _MAX_VALUE_COLUMNS.values()},
        play_order=f"min({_PLAY_ORDER})",
        first_play_id="min(play_id)",
    )


def features_from_subtotals(
    subtotals: DataFrame, count_as: str | None = None, **extra_aggs: str
) -> DataFrame:
    """Compute `team_game_features` and any `extra_aggs` from the output of `play_subtotals`."""
    measures = {**_MEASURES_FROM_SUBTOTALS, "n_rows": "sum(n_rows)"}
    return _aggregate_features(
        subtotals, "play_order", count_as, measures, **extra_aggs
    )


def _aggregate_features(
    df: DataFrame,
    order_by: str,
    count_as: str | None,
    measures: Mapping[str, str],
    **extra_aggs: str,
) -> DataFrame:
    first_play_fields = ", ".join(
        f"{source} AS {name}" for name, source in _FIRST_PLAY_COLUMNS.items()
    )
    grouped = aggregate(
        df.filter(HAS_VALID_KEYS),
        TEAM_GAME_KEY,
        **measures,
        **extra_aggs,
        opening=f"min_by(struct({first_play_fields}), {order_by})",
        **{name: f"max({source})" for name, source in _MAX_VALUE_COLUMNS.items()},
    )
    season_expr = f"{GAME_SEASON} AS season_year"
    count_exprs = [f"n_rows AS {count_as}"] if count_as else []
    columns = (season_expr, *TEAM_GAME_KEY, *MEASURES, "opening.*", *_MAX_VALUE_COLUMNS)
    return grouped.selectExpr(*columns, *count_exprs, *extra_aggs)


def team_game_features(plays: DataFrame, count_as: str | None = None) -> DataFrame:
    """Compute one feature row per team and game, appending the play count as `count_as` if given.

    Uses every row with a team and a well-formed game id. Non-finite values are ignored like nulls.
    The home/away flag, roof and surface come from the team's first play, even if they are null.
    Streaming DataFrames allow only one aggregation, so they skip the pre-aggregation step.
    """
    if not plays.isStreaming:
        return features_from_subtotals(play_subtotals(plays), count_as)
    measures = {name: measure.sql for name, measure in FEATURE_DEFINITIONS.items()}
    return _aggregate_features(
        plays,
        "struct(play_id, received_at)",
        count_as,
        {**measures, "n_rows": "count(*)"},
    )


def team_season_features(plays: DataFrame) -> DataFrame:
    """Compute the measures over all of a team's plays in a season, not as means of game means."""
    game_subtotals = aggregate(
        plays.filter(HAS_VALID_KEYS), TEAM_GAME_KEY, **_SUBTOTALS
    )
    return aggregate(
        with_columns(game_subtotals, season_year=GAME_SEASON),
        ["season_year", "posteam"],
        n_rows="sum(n_rows)",
        n_games="count(*)",
        **_MEASURES_FROM_SUBTOTALS,
    )
