"""Queries that evaluate the accuracy of external forecasters."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import forecasts as jobs
from hashmark.operators.evaluation import game_errors, team_errors
from hashmark.operators.forecasts import (
    compare_to_market,
    join_forecasts_to_features,
    pair_forecasts,
)
from hashmark.operators.games import with_target
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import scratch_path


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "point_forecasts"), table_path(data_dir, "team_games")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts to matching feature rows, adding actual points and prediction error."""
    return jobs.attach_forecasts(
        spark, *_input_paths(data_dir), scratch_path(spark, "attached")
    )


def compute_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched forecast with its game's predicted and actual spread and total."""
    return jobs.save_forecast_spreads(
        spark, *_input_paths(data_dir), scratch_path(spark, "spreads")
    )


def pair_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine home and away forecasts and scores into one complete row per forecaster and game."""
    forecasts = load_table(spark, data_dir, "point_forecasts")
    return pair_forecasts(forecasts, load_table(spark, data_dir, "team_games"))


def evaluate_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for predicted team points, per forecaster and season."""
    actuals = with_target(load_table(spark, data_dir, "team_games"))
    matched_df = join_forecasts_to_features(
        load_table(spark, data_dir, "point_forecasts"), actuals
    )
    return team_errors(matched_df, ["forecaster", "season_year"])


def evaluate_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for predicted spreads and totals, per forecaster."""
    return game_errors(pair_games(spark, data_dir), ["forecaster"])


def spread_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster with the latest market line quoted in each game's requests."""
    requests = load_table(spark, data_dir, "spread_requests")
    return compare_to_market(pair_games(spark, data_dir), requests)
