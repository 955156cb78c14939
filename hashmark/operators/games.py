"""Transform team-level rows into game-level targets, home/away pairs, spreads and totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, struct, when

from hashmark.functions.games import home_indicator, team_points
from hashmark.functions.quoting import identifier
from hashmark.operators.frames import aggregate, with_columns, require_columns
from hashmark.operators.joins import split_hot_keys
from hashmark.schemas import FINAL_SCORES, SCORE_COLUMNS, TARGET, TEAM_GAME_KEY

# Maximum number of salt buckets per game when joining game values back to team rows.
GAME_SALTS = 1024

GAME_EXPRESSIONS = {
    "pred_home": "home.predicted_points",
    "pred_away": "away.predicted_points",
    "predicted_spread": "pred_home - pred_away",
    "predicted_total": "pred_home + pred_away",
    "actual_spread": "bigint(final_home_score) - final_away_score",
    "actual_total": "bigint(final_home_score) + final_away_score",
    "prediction_error": "predicted_spread - actual_spread",
}
_ALIASED_GAME_EXPRESSIONS = [
    f"{sql} AS {name}" for name, sql in GAME_EXPRESSIONS.items()
]
_MAX_SCORE_AGGREGATES = {score: f"max({score})" for score in FINAL_SCORES}
HAS_BOTH_SIDES = "home IS NOT NULL AND away IS NOT NULL"


def require_side_columns(df: DataFrame) -> None:
    """Raise if the columns identifying the game, team and home/away side are missing."""
    require_columns(df, TEAM_GAME_KEY)
    home_indicator(df.columns)


def with_target(features_df: DataFrame) -> DataFrame:
    """Add `is_home` and `points_scored`, and drop the score columns to prevent target leakage."""
    require_columns(features_df, FINAL_SCORES)
    columns = features_df.columns
    labeled_df = with_columns(
        features_df, is_home=home_indicator(columns), **{TARGET: team_points(columns)}
    )
    return labeled_df.drop(*SCORE_COLUMNS)


def _side_aggregates(df: DataFrame, value_sql: str) -> dict[str, str]:
    is_home = home_indicator(df.columns)
    return {
        "home": f"min_by({value_sql}, CASE WHEN {is_home} = 1 THEN posteam END)",
        "away": f"min_by({value_sql}, CASE WHEN {is_home} = 0 THEN posteam END)",
    }


def pivot_game_sides(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Pivot to one row per game, with `posteam` and `columns` in `home` and `away` structs.

    If a side has several rows, the team name that sorts first is used. A missing side is null.
    """
    require_columns(df, [*keys, "posteam", *columns])
    side_struct = f"struct({', '.join(['posteam', *columns])})"
    return aggregate(df, keys, **_side_aggregates(df, side_struct), **aggregates)


def _compute_game_values(
    predictions_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    require_columns(predictions_df, FINAL_SCORES)
    games_df = pivot_game_sides(
        predictions_df,
        keys,
        ["predicted_points"],
        **_MAX_SCORE_AGGREGATES,
        **aggregates,
    )
    return games_df.selectExpr("*", *_ALIASED_GAME_EXPRESSIONS)


def game_spreads(
    predictions_df: DataFrame, keys: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Return the teams and the predicted and actual spread and total per game with both sides."""
    games_df = _compute_game_values(predictions_df, keys).filter(HAS_BOTH_SIDES)
    team_exprs = ("home.posteam AS home_team", "away.posteam AS away_team")
    return games_df.selectExpr(*keys, *team_exprs, *GAME_EXPRESSIONS)


def _spreads_by_join(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add game values with a join salted by team, replicating each game only for salts it uses."""
    salted_df = with_columns(predictions_df, _salt=f"pmod(hash(posteam), {GAME_SALTS})")
    games_df = _compute_game_values(salted_df, keys, salts="collect_set(_salt)")
    replicated_df = games_df.selectExpr(
        *keys, *GAME_EXPRESSIONS, "explode(salts) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def _spreads_by_window(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add game values with a window. Rows with a null key get nulls, matching join semantics."""
    has_keys = expr(" AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys))

    def over_game(sql: str) -> Column:
        return expr(sql).over(Window.partitionBy(*keys))

    side_columns = (
        struct(over_game(sql).alias("predicted_points")).alias(side)
        for side, sql in _side_aggregates(predictions_df, "predicted_points").items()
    )
    score_columns = (
        over_game(sql).alias(score) for score, sql in _MAX_SCORE_AGGREGATES.items()
    )
    # Repartition explicitly; the window's own shuffle would also include its aggregate arguments.
    df = predictions_df.repartition(*keys)
    df = df.withColumn("_game", when(has_keys, struct(*side_columns, *score_columns)))
    # Nest the row in a struct, since row-level and game-level score columns have the same names.
    games_df = df.selectExpr("struct(*) AS _row", "_game.*")
    return games_df.selectExpr("_row.*", *_ALIASED_GAME_EXPRESSIONS).drop("_game")


def with_game_spreads(
    predictions_df: DataFrame, keys: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Add each game's predicted and actual spread and total to all of its team rows.

    Keys are counted first to detect skew, so `predictions_df` should be cheap to re-read. Regular
    games use a window with a single shuffle. Hot keys are distributed over tasks by a salted join.
    """
    require_columns(predictions_df, [*keys, "posteam"])
    regular_df, skewed_df = split_hot_keys(predictions_df.drop(*GAME_EXPRESSIONS), keys)
    return _spreads_by_join(skewed_df, keys).unionByName(
        _spreads_by_window(regular_df, keys)
    )


def pair_predictions(
    predictions_df: DataFrame, keys: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Return one row per game where both sides have `predicted_points` and `points_scored`."""
    pairs_df = pivot_game_sides(
        predictions_df, keys, ["predicted_points", TARGET]
    ).selectExpr(
        *keys,
        "home.posteam AS home_team",
        "away.posteam AS away_team",
        "home.predicted_points AS home_pred",
        "away.predicted_points AS away_pred",
        f"home.{TARGET} AS home_actual",
        f"away.{TARGET} AS away_actual",
    )
    return pairs_df.dropna(
        subset=["home_pred", "away_pred", "home_actual", "away_actual"]
    )
