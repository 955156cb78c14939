"""Streaming jobs that ingest, validate and aggregate plays."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.times import utc_date
from hashmark.operators import rules
from hashmark.operators.features import team_game_features
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.prefilter import reduce_duplicates
from hashmark.operators.rules import HAS_KEYS, VALUE_RULES
from hashmark.schemas import PLAY_VERSION_KEY, TABLE_SCHEMAS, TEAM_GAME_KEY
from hashmark.sources.merge_table import UpsertTable, totals_table
from hashmark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)
from hashmark.streaming.sinks import ParquetBatchSink, deduplicate_across_batches
from hashmark.workspace import run_concurrently

_DAILY_SCHEMA = (
    "received_on date, n_dropped bigint, n_quarantined bigint, n_accepted bigint"
)


def land_plays(
    spark: SparkSession,
    plays_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated play versions to `plays`, partitioned by `file_year`, and return it."""
    sink = ParquetBatchSink(spark, f"{output_folder}/plays", partition_by="file_year")
    keys = list(PLAY_VERSION_KEY)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = reduce_duplicates(
            batch_df, keys, lambda df: df.dropDuplicates(keys)
        )
        sink.append(
            deduplicate_across_batches(
                deduped_df, keys, f"{output_folder}/_seen", batch_id
            ),
            batch_id,
        )

    run_stream(
        read_table_stream(spark, plays_path, "plays", pace),
        ingest_batch,
        output_folder,
        pace,
    )
    return sink.read(TABLE_SCHEMAS["plays"])


def screen_plays(
    spark: SparkSession,
    plays_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route plays to `accepted` or `quarantine` (with reasons) and return `daily_counts`."""
    accepted_sink = ParquetBatchSink(spark, f"{output_folder}/accepted")
    quarantine_sink = ParquetBatchSink(spark, f"{output_folder}/quarantine")
    daily_table = totals_table(spark, f"{output_folder}/daily_counts", ["received_on"])

    def compute_daily_counts(batch_df: DataFrame) -> DataFrame:
        flag_exprs = {
            "has_keys": HAS_KEYS,
            "is_bad": rules.any_violation_sql(VALUE_RULES),
        }
        return aggregate(
            with_columns(batch_df, received_on=utc_date("received_at"), **flag_exprs),
            ["received_on"],
            n_dropped="count_if(NOT has_keys)",
            n_quarantined="count_if(has_keys AND is_bad)",
            n_accepted="count_if(has_keys AND NOT is_bad)",
        )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: accepted_sink.append(
                rules.filter_valid_plays(batch_df, VALUE_RULES), batch_id
            ),
            lambda: quarantine_sink.append(
                rules.get_quarantined_plays(batch_df, VALUE_RULES), batch_id
            ),
            lambda: daily_table.merge(compute_daily_counts(batch_df), batch_id),
        )

    run_stream(
        read_table_stream(spark, plays_path, "plays", pace),
        route_batch,
        output_folder,
        pace,
    )
    return daily_table.read(_DAILY_SCHEMA)


def follow_features(
    spark: SparkSession,
    plays_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the team-games changed by each micro-batch into `features` and return the table.

    The state holds one row of sums per team and game, not the individual plays.
    """
    table = UpsertTable(spark, f"{output_folder}/features", TEAM_GAME_KEY)
    play_stream = read_table_stream(spark, plays_path, "plays", pace)
    features_df = team_game_features(play_stream, count_as="n_rows")
    run_stream(
        features_df, lambda updates_df, _: table.upsert(updates_df), output_folder, pace
    )
    return table.read(features_df.schema)
