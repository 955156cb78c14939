"""External points forecasts, joined to feature rows by key."""

from pyspark.sql import DataFrame

from hashmark.functions.numbers import finite
from hashmark.functions.stats import mae
from hashmark.operators.evaluation import ACTUAL_MARGIN, PREDICTED_MARGIN
from hashmark.operators.frames import aggregate, with_columns, latest_per_key
from hashmark.operators.games import (
    HAS_BOTH_SIDES,
    pivot_game_sides,
    pair_predictions,
    with_target,
)
from hashmark.operators.requests import IS_VALID_REQUEST
from hashmark.schemas import TARGET, TEAM_GAME_KEY

FORECAST_KEY = ("forecaster", *TEAM_GAME_KEY)


def get_current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each forecaster, team and game.

    Non-finite predictions become null, with no fallback to an older forecast.
    """
    latest = latest_per_key(forecasts, FORECAST_KEY, ["issued_at", "forecast_id"])
    return with_columns(latest, predicted_points=finite("predicted_points"))


def join_forecasts_to_features(
    forecasts: DataFrame, features: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the latest forecasts to their feature rows on team and game."""
    return get_current_forecasts(forecasts).join(features, list(TEAM_GAME_KEY), how)


def pair_forecasts(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per forecaster and game with predicted and actual points for both teams.

    Home and away teams come from the feature rows only, so they are the same for all forecasters.
    """
    games = pivot_game_sides(with_target(features), ["game_id"], [TARGET]).filter(
        HAS_BOTH_SIDES
    )
    sides = games.selectExpr(
        "game_id", "posexplode(array(away, home)) AS (is_home, side)"
    )
    matched = join_forecasts_to_features(
        forecasts, sides.select("game_id", "is_home", "side.*")
    )
    return pair_predictions(matched, ["forecaster", "game_id"])


def market_margins(requests: DataFrame) -> DataFrame:
    """Return each game's home margin as implied by the latest market line in a valid request."""
    valid_quotes = requests.filter(
        f"{IS_VALID_REQUEST} AND spread IS NOT NULL AND game_id IS NOT NULL"
    )
    return aggregate(
        valid_quotes,
        ["game_id"],
        market_margin="-max_by(spread, struct(received_at, request_id))",
    )


def compare_to_market(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute forecast and market margin MAE and the record against the spread, per forecaster."""
    games = with_columns(
        pairs.join(market_margins(requests), "game_id"),
        outcome=f"sign({PREDICTED_MARGIN} - market_margin) * sign({ACTUAL_MARGIN} - market_margin)",
    )
    return aggregate(
        games,
        ["forecaster"],
        n_games="count(*)",
        forecast_mae=mae(f"{PREDICTED_MARGIN} - {ACTUAL_MARGIN}"),
        market_mae=mae(f"market_margin - {ACTUAL_MARGIN}"),
        n_won="count_if(outcome > 0)",
        n_lost="count_if(outcome < 0)",
        n_even="count_if(outcome = 0)",
    )
