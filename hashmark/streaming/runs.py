"""Streaming job for logged run metrics."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.runs import get_latest_metrics
from hashmark.sources.merge_table import UpsertTable
from hashmark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)


def follow_metrics(
    spark: SparkSession,
    metrics_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest value per run and metric into `current_metrics` and return the table."""
    table = UpsertTable(spark, f"{output_folder}/current_metrics", ["run_id", "metric"])
    latest_df = get_latest_metrics(
        read_table_stream(spark, metrics_path, "run_metrics", pace)
    )
    run_stream(
        latest_df, lambda updates_df, _: table.upsert(updates_df), output_folder, pace
    )
    return table.read(latest_df.schema)
