"""Jobs that join external forecasts to actual results."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.games import home_indicator
from hashmark.operators.evaluation import POINTS_ERROR
from hashmark.operators.forecasts import FORECAST_KEY, join_forecasts_to_features
from hashmark.operators.frames import with_columns, require_columns
from hashmark.operators.games import GAME_EXPRESSIONS, with_game_spreads, with_target
from hashmark.schemas import FINAL_SCORES, TARGET, TEAM_GAME_KEY
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import publish
from hashmark.workspace import checkpoint


def attach_forecasts(
    spark: SparkSession, forecasts_path: str, feature_path: str, output_path: str
) -> DataFrame:
    """Write current forecasts with their actual results and errors, and return the matched rows.

    The output is partitioned by `is_matched`, which separates unmatched forecasts in the same pass.
    """
    actuals = with_columns(
        with_target(read_dataset(spark, feature_path)), is_matched="true"
    )
    joined = join_forecasts_to_features(
        read_dataset(spark, forecasts_path), actuals, "left"
    ).selectExpr(
        *(*FORECAST_KEY, "forecast_id", "season_year", "predicted_points", TARGET),
        f"{POINTS_ERROR} AS prediction_error",
        "is_matched IS TRUE AS is_matched",
    )
    return (
        publish(joined, output_path, ["is_matched"])
        .filter("is_matched")
        .drop("is_matched")
    )


def save_forecast_spreads(
    spark: SparkSession, forecasts_path: str, feature_path: str, output_path: str
) -> DataFrame:
    """Overwrite the output with each matched forecast and its game's spreads and totals."""
    features = read_dataset(spark, feature_path)
    require_columns(features, [*TEAM_GAME_KEY, *FINAL_SCORES])
    is_home = f"{home_indicator(features.columns)} AS is_home"
    actuals = features.selectExpr(*TEAM_GAME_KEY, *FINAL_SCORES, is_home)
    matched = join_forecasts_to_features(read_dataset(spark, forecasts_path), actuals)
    spread_inputs = checkpoint(
        matched.select(*FORECAST_KEY, "predicted_points", *FINAL_SCORES, "is_home")
    )
    spreads = with_game_spreads(spread_inputs, ["forecaster", "game_id"])
    return publish(
        spreads.select(*FORECAST_KEY, "predicted_points", *GAME_EXPRESSIONS),
        output_path,
    )
