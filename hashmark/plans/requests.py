"""Queries that validate, score and backtest spread prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import requests as jobs
from hashmark.operators.history import features_as_of
from hashmark.operators.requests import REQUEST_FIELDS, team_buckets, get_valid_requests
from hashmark.plans import SERVING_VERSION
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import scratch_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and number of copies of each request."""
    output_dir = scratch_path(spark, "screened-requests")
    validated_df = jobs.screen_requests(
        spark, table_path(data_dir, "spread_requests"), output_dir
    )
    return validated_df.select("request_id", "verdict", "n_copies")


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw JSON body into a validation status and, if it is 'ok', typed fields."""
    output_dir = scratch_path(spark, "decoded-requests")
    parsed_df = jobs.decode_requests(
        spark, table_path(data_dir, "request_bodies"), output_dir
    )
    return parsed_df.select("body_id", "verdict", *REQUEST_FIELDS)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the serving model and both teams' latest features."""
    return jobs.score_requests(
        spark,
        requests_path=table_path(data_dir, "spread_requests"),
        feature_path=table_path(data_dir, "team_games"),
        registry=data_dir,
        output_folder=scratch_path(spark, "responses"),
        model_version=SERVING_VERSION,
    )


def request_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both teams' features as of the time each valid request was received."""
    valid_df = get_valid_requests(load_table(spark, data_dir, "spread_requests"))
    return features_as_of(valid_df, load_table(spark, data_dir, "team_games")).drop(
        "received_at"
    )


def backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest historical requests against actual results and market spreads, per season."""
    return jobs.backtest_requests(
        spark,
        requests_path=table_path(data_dir, "spread_requests"),
        feature_path=table_path(data_dir, "team_games"),
        registry=data_dir,
        output_path=scratch_path(spark, "replayed-requests"),
        model_version=SERVING_VERSION,
    )


def team_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each requested home team a stable hash bucket and count the names per bucket."""
    return team_buckets(load_table(spark, data_dir, "spread_requests"))
