"""Serve predictions for point spread requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hashmark.functions.quoting import text_literal
from hashmark.functions.times import utc_year
from hashmark.ml.model import PointsModel
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.history import features_as_of, measures_or_defaults
from hashmark.operators.joins import join_lookup
from hashmark.operators.requests import REQUEST_FIELDS
from hashmark.schemas import MEASURES
from hashmark.workspace import stage

# The conditions assumed for a requested game.
DEFAULT_GAME_CONDITIONS = {
    "temp": "70",
    "wind": "5",
    "roof_type": "'outdoors'",
    "surface": "'grass'",
}

_SIDE_KEY = ("posteam", "home_away_flag", "season_year")


def answer_requests(
    requests: DataFrame,
    passthrough_columns: Sequence[str],
    latest_features: DataFrame,
    model: PointsModel,
    version: str,
) -> DataFrame:
    """Compute `predicted_spread` for each valid request from both teams' latest features.

    A side's predicted points depend only on the team, the home/away flag and the year. Each
    distinct combination is scored once and joined back to the requests.
    """
    enriched_requests = with_columns(requests, season_year=utc_year("received_at"))
    side_keys = enriched_requests.selectExpr(
        "stack(2, home_team, 'home', away_team, 'away') AS (posteam, home_away_flag)",
        "season_year",
    ).distinct()
    side_features = side_keys.join(
        latest_features.select("posteam", *MEASURES), "posteam", "left"
    )
    sides = with_columns(
        side_features.selectExpr(*_SIDE_KEY, *measures_or_defaults()),
        **DEFAULT_GAME_CONDITIONS,
    )
    predictions = stage(model.score(sides).select(*_SIDE_KEY, "predicted_points"))
    for side in ("home", "away"):
        side_predictions = predictions.filter(f"home_away_flag = '{side}'").selectExpr(
            f"posteam AS {side}_team",
            "season_year",
            f"predicted_points AS {side}_points",
        )
        enriched_requests = join_lookup(
            enriched_requests,
            side_predictions,
            [f"{side}_team", "season_year"],
            passthrough_columns,
            "left",
        )
    return enriched_requests.selectExpr(
        *passthrough_columns,
        "home_points - away_points AS predicted_spread",
        f"{text_literal(version)} AS model_version",
        *REQUEST_FIELDS,
    )


def replay_requests(
    requests: DataFrame, features: DataFrame, model: PointsModel
) -> DataFrame:
    """Add `predicted_spread` to each valid request using features as of its arrival time."""
    sides = features_as_of(requests, features).selectExpr(
        *("request_id", "team AS posteam", "side AS home_away_flag", *MEASURES),
        f"{utc_year('received_at')} AS season_year",
    )
    scored = model.score(with_columns(sides, **DEFAULT_GAME_CONDITIONS))
    spread_expr = (
        "sum(if(home_away_flag = 'home', predicted_points, -predicted_points))"
    )
    return requests.join(
        aggregate(scored, ["request_id"], predicted_spread=spread_expr), "request_id"
    )
