"""Streaming jobs, each of which runs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.audit import daily_deliveries
from hashmark.plans import SERVING_VERSION
from hashmark.sources.storage import table_path
from hashmark.streaming import games, plays, requests, runs
from hashmark.workspace import scratch_path


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streaming plays into the raw store and return counts per season file and day."""
    output_path = scratch_path(spark, "landed-plays")
    return daily_deliveries(
        plays.land_plays(spark, table_path(data_dir, "plays"), output_path)
    )


def stream_validate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streaming plays and return daily dropped, quarantined and accepted counts."""
    output_path = scratch_path(spark, "screened-plays")
    return plays.screen_plays(spark, table_path(data_dir, "plays"), output_path)


def stream_team_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the team-game feature table as plays arrive."""
    output_path = scratch_path(spark, "live-features")
    return plays.follow_features(spark, table_path(data_dir, "plays"), output_path)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of raw requests, returning one response per well-formed body."""
    responses = requests.answer_bodies(
        spark,
        bodies_path=table_path(data_dir, "request_bodies"),
        feature_path=table_path(data_dir, "team_games"),
        registry=data_dir,
        output_folder=scratch_path(spark, "responses"),
        model_version=SERVING_VERSION,
    )
    return responses.drop("received_at")


def stream_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, rejected and unknown-team requests per hour, including late arrivals."""
    return requests.count_requests(
        spark,
        requests_path=table_path(data_dir, "spread_requests"),
        feature_path=table_path(data_dir, "team_games"),
        output_folder=scratch_path(spark, "request-stats"),
    )


def stream_game_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each game's predicted spread and total once its home and away rows have arrived."""
    feature_path = table_path(data_dir, "team_games")
    output_path = scratch_path(spark, "live-spreads")
    return games.follow_spreads(
        spark, feature_path, data_dir, output_path, SERVING_VERSION
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics per forecaster from separate forecast and result streams."""
    return games.follow_forecast_errors(
        spark,
        forecasts_path=table_path(data_dir, "point_forecasts"),
        feature_path=table_path(data_dir, "team_games"),
        output_folder=scratch_path(spark, "forecast-errors"),
    )


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest metric values from the stream of logged metrics."""
    output_path = scratch_path(spark, "live-metrics")
    return runs.follow_metrics(spark, table_path(data_dir, "run_metrics"), output_path)
