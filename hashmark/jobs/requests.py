"""Jobs that validate and score spread prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.ml.serving import answer_requests, replay_requests
from hashmark.operators.history import latest_features
from hashmark.operators.requests import (
    REQUEST_FIELDS,
    validate_requests,
    parse_bodies,
    compute_backtest_errors,
    get_valid_requests,
    with_actual_results,
)
from hashmark.sources.datasets import read_dataset
from hashmark.sources.registry import ModelRegistry
from hashmark.sources.storage import publish
from hashmark.workspace import checkpoint, run_concurrently, stage


def _publish_by_verdict(
    accepted: DataFrame, rejected: DataFrame, output_folder: str
) -> list[DataFrame]:
    return run_concurrently(
        accepted.sparkSession,
        lambda: publish(accepted.filter("verdict = 'ok'"), f"{output_folder}/accepted"),
        lambda: publish(
            rejected.filter("verdict != 'ok'"), f"{output_folder}/rejected"
        ),
    )


def screen_requests(
    spark: SparkSession, requests_path: str, output_folder: str
) -> DataFrame:
    """Write each request once, to `accepted` or `rejected`, and return both with their verdicts."""
    validated = checkpoint(validate_requests(read_dataset(spark, requests_path)))
    return DataFrame.unionByName(
        *_publish_by_verdict(validated, validated, output_folder)
    )


def decode_requests(
    spark: SparkSession, bodies_path: str, output_folder: str
) -> DataFrame:
    """Parse JSON bodies, writing typed requests to `accepted` and invalid bodies to `rejected`."""
    parsed = checkpoint(
        parse_bodies(read_dataset(spark, bodies_path).dropDuplicates(["body_id"]))
    )
    accepted, rejected = _publish_by_verdict(
        parsed.drop("body"), parsed.drop(*REQUEST_FIELDS), output_folder
    )
    return accepted.unionByName(rejected.drop("body"), allowMissingColumns=True)


def score_requests(
    spark: SparkSession,
    requests_path: str,
    feature_path: str,
    registry: str,
    output_folder: str,
    model_version: str = "1",
) -> DataFrame:
    """Score each valid request into `responses`; write the rest to `rejected` with a verdict."""
    model, validated, features = run_concurrently(
        spark,
        lambda: ModelRegistry(spark, registry).load(model_version),
        lambda: checkpoint(validate_requests(read_dataset(spark, requests_path))),
        lambda: latest_features(read_dataset(spark, feature_path)),
    )

    def write_responses() -> DataFrame:
        valid_requests = validated.filter("verdict = 'ok'")
        responses = answer_requests(
            valid_requests, ["request_id"], features, model, model_version
        )
        return publish(responses, f"{output_folder}/responses")

    def write_rejected() -> None:
        publish(validated.filter("verdict != 'ok'"), f"{output_folder}/rejected")

    return run_concurrently(spark, write_responses, write_rejected)[0]


def backtest_requests(
    spark: SparkSession,
    requests_path: str,
    feature_path: str,
    registry: str,
    output_path: str,
    model_version: str = "1",
) -> DataFrame:
    """Score historical requests with point-in-time features, and return error metrics by season.

    Writes one response per valid request, including the actual spread when it is known.
    """
    features = read_dataset(spark, feature_path)
    model, requests = run_concurrently(
        spark,
        lambda: ModelRegistry(spark, registry).load(model_version),
        lambda: stage(get_valid_requests(read_dataset(spark, requests_path))),
    )
    responses = replay_requests(
        stage(with_actual_results(requests, features)), features, model
    )
    return compute_backtest_errors(publish(responses, output_path))
