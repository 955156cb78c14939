"""Streaming jobs for spread prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.ml.serving import answer_requests
from hashmark.operators.frames import with_columns
from hashmark.operators.history import latest_features
from hashmark.operators.requests import REQUEST_FIELDS, hourly_totals, parse_bodies
from hashmark.sources.datasets import read_dataset
from hashmark.sources.merge_table import totals_table
from hashmark.sources.registry import ModelRegistry
from hashmark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)
from hashmark.streaming.sinks import ParquetBatchSink, deduplicate_across_batches
from hashmark.workspace import run_concurrently, stage

_RESPONSE_SCHEMA = """body_id bigint, received_at timestamp, predicted_spread double,
    model_version string, home_team string, away_team string, game_id string, location string,
    spread double"""
_HOURLY_SCHEMA = """hour_start timestamp, n_requests bigint, n_rejected bigint,
    n_unknown_team bigint, n_spreads bigint, sum_abs_spread double"""


def answer_bodies(
    spark: SparkSession,
    bodies_path: str,
    feature_path: str,
    registry: str,
    output_folder: str,
    model_version: str = "1",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each raw request body once into `responses`, or write it to `rejected` with a verdict.

    The model and team features are loaded when the stream starts. Returns the responses.
    """
    response_sink = ParquetBatchSink(spark, f"{output_folder}/responses")
    rejected_sink = ParquetBatchSink(spark, f"{output_folder}/rejected")
    model, features_df = run_concurrently(
        spark,
        lambda: ModelRegistry(spark, registry).load(model_version),
        lambda: stage(latest_features(read_dataset(spark, feature_path))),
    )

    def write_responses(parsed_df: DataFrame, batch_id: int) -> None:
        valid_df = parsed_df.filter("verdict = 'ok'")
        responses_df = answer_requests(
            valid_df, ["body_id", "received_at"], features_df, model, model_version
        )
        response_sink.append(responses_df, batch_id)

    def write_rejected(parsed_df: DataFrame, batch_id: int) -> None:
        rejected_sink.append(
            parsed_df.filter("verdict != 'ok'").drop(*REQUEST_FIELDS), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = stage(batch_df.dropDuplicates(["body_id"]))
        new_df = deduplicate_across_batches(
            deduped_df, ["body_id"], f"{output_folder}/_seen", batch_id
        )
        parsed_df = stage(parse_bodies(new_df))
        run_concurrently(
            spark,
            lambda: write_responses(parsed_df, batch_id),
            lambda: write_rejected(parsed_df, batch_id),
        )

    body_stream = read_table_stream(spark, bodies_path, "request_bodies", pace)
    run_stream(body_stream, process_batch, output_folder, pace)
    return response_sink.read(_RESPONSE_SCHEMA)


def count_requests(
    spark: SparkSession,
    requests_path: str,
    feature_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return deduplicated hourly counts of requests, rejections and unknown teams."""
    hourly_table = totals_table(spark, f"{output_folder}/hourly_totals", ["hour_start"])
    teams_df = stage(read_dataset(spark, feature_path).select("posteam").distinct())

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = stage(
            batch_df.drop("game_id", "location").dropDuplicates(["request_id"])
        )
        new_df = deduplicate_across_batches(
            deduped_df, ["request_id"], f"{output_folder}/_seen", batch_id
        )
        hourly_table.merge(hourly_totals(new_df, teams_df), batch_id)

    request_stream = read_table_stream(spark, requests_path, "spread_requests", pace)
    run_stream(request_stream, update_hourly_totals, output_folder, pace)
    totals_df = hourly_table.read(_HOURLY_SCHEMA)
    metrics_df = with_columns(
        totals_df, mean_abs_spread="try_divide(sum_abs_spread, n_spreads)"
    )
    return metrics_df.drop("sum_abs_spread", "n_spreads")
