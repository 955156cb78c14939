"""Streaming jobs that score feature rows and track forecast errors."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.games import GAME_WEEK_HASH
from hashmark.functions.times import utc_month_start
from hashmark.operators.evaluation import POINTS_ERROR
from hashmark.operators.forecasts import get_current_forecasts
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.games import HAS_BOTH_SIDES, pivot_game_sides, with_target
from hashmark.schemas import TARGET, TEAM_GAME_KEY
from hashmark.sources.bucket_table import BucketTable
from hashmark.sources.merge_table import UpsertTable
from hashmark.sources.registry import ModelRegistry
from hashmark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)

_MONTHLY_SCHEMA = """forecaster string, month_start date, n_rows bigint, bias double, mae double,
    rmse double"""


def follow_spreads(
    spark: SparkSession,
    feature_path: str,
    registry: str,
    output_folder: str,
    model_version: str = "1",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score streaming feature rows, then upsert and return `spreads` for games with both sides.

    The state holds one row per game side and never expires, so the opponent's row can arrive
    arbitrarily late, and a higher-priority row for either side still updates a published game.
    """
    table = UpsertTable(spark, f"{output_folder}/spreads", ["game_id"])
    model = ModelRegistry(spark, registry).load(model_version)
    scored_df = model.score(read_table_stream(spark, feature_path, "team_games", pace))
    games_df = pivot_game_sides(
        scored_df, ["game_id"], ["predicted_points", "stored_at"]
    )
    spreads_df = games_df.filter(HAS_BOTH_SIDES).selectExpr(
        "game_id",
        "home.posteam AS home_team",
        "away.posteam AS away_team",
        "home.predicted_points - away.predicted_points AS predicted_spread",
        "home.predicted_points + away.predicted_points AS predicted_total",
        "greatest(home.stored_at, away.stored_at) AS ready_at",
    )
    run_stream(
        spreads_df, lambda updates_df, _: table.upsert(updates_df), output_folder, pace
    )
    return table.read(spreads_df.schema)


def follow_forecast_errors(
    spark: SparkSession,
    forecasts_path: str,
    feature_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return each forecaster's `monthly_errors` from streaming forecasts and results.

    A stream-stream join cannot retract a forecast that is reissued, so both inputs are stored in a
    table bucketed by game week. Each micro-batch reads and rewrites only the affected weeks and
    their error sums, and the monthly metrics are rolled up from those small partial aggregates.
    """
    join_keys = list(TEAM_GAME_KEY)
    month_keys = ["forecaster", "month_start"]
    sums_table = UpsertTable(
        spark, f"{output_folder}/_weekly_sums", ["week", *month_keys]
    )
    errors_table = UpsertTable(spark, f"{output_folder}/monthly_errors", month_keys)

    def update_error_metrics(batch_df: DataFrame, _: int) -> None:
        state_table = BucketTable.open(
            spark, f"{output_folder}/_arrivals", GAME_WEEK_HASH
        )
        week_buckets = state_table.buckets_of(batch_df)
        combined_df = batch_df.unionByName(
            state_table.read(week_buckets, batch_df.schema)
        )
        forecasts_df = get_current_forecasts(combined_df.filter("NOT is_result"))
        results_df = combined_df.filter("is_result").dropDuplicates(join_keys)
        state_table = state_table.replaced(
            week_buckets, forecasts_df.unionByName(results_df)
        )
        state_table.commit()

        current_df = state_table.read(week_buckets)
        results_df = current_df.filter("is_result").select(result_stream.columns)
        joined_df = (
            current_df.filter("NOT is_result")
            .select(forecast_stream.columns)
            .join(results_df, join_keys)
        )
        sums_table.upsert(
            _aggregate_error_sums(
                with_columns(joined_df, week=state_table.bucket), ["week", *month_keys]
            )
        )
        errors_table.upsert(
            _compute_mean_errors(sums_table.read(), month_keys), delete="n_rows = 0"
        )

    forecast_stream = read_table_stream(spark, forecasts_path, "point_forecasts", pace)
    result_stream = with_target(
        read_table_stream(spark, feature_path, "team_games", pace)
    ).selectExpr(*join_keys, TARGET, f"{utc_month_start('stored_at')} AS month_start")
    combined_stream = with_columns(forecast_stream, is_result="false").unionByName(
        with_columns(result_stream, is_result="true"), allowMissingColumns=True
    )
    run_stream(combined_stream, update_error_metrics, output_folder, pace)
    return errors_table.read(_MONTHLY_SCHEMA)


def _aggregate_error_sums(joined_df: DataFrame, group_keys: list[str]) -> DataFrame:
    return aggregate(
        with_columns(joined_df, error=POINTS_ERROR),
        group_keys,
        n="count(error)",
        signed="sum(error)",
        absolute="sum(abs(error))",
        squared="sum(error * error)",
    )


def _compute_mean_errors(sums_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute bias, MAE and RMSE from error sums. Groups with only null errors have `n_rows` 0."""
    return aggregate(
        sums_df,
        group_keys,
        n_rows="sum(n)",
        bias="try_divide(sum(signed), sum(n))",
        mae="try_divide(sum(absolute), sum(n))",
        rmse="sqrt(try_divide(sum(squared), sum(n)))",
    )
