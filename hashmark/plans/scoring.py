"""Batch scoring and evaluation queries for registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.jobs import scoring as jobs
from hashmark.ml.model import error_curve, score_versions, split_importances
from hashmark.operators.evaluation import segment_errors, rank_model_versions
from hashmark.operators.games import with_target
from hashmark.operators.ordering import over
from hashmark.operators.splits import DEFAULT_CUTOFF
from hashmark.plans import INITIAL_LOAD_CUTOFF, SCORED_SEASON, SERVING_VERSION
from hashmark.schemas import TEAM_GAME_KEY
from hashmark.sources.datasets import read_dataset
from hashmark.sources.registry import ModelRegistry
from hashmark.sources.season_store import SeasonStore
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import scratch_path


def _score_season(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    return jobs.score_season(
        spark,
        input_path=table_path(data_dir, "team_games"),
        output_path=output_path,
        registry=data_dir,
        log_folder=scratch_path(spark, "runs"),
        model_version=SERVING_VERSION,
        season=SCORED_SEASON,
    )


def batch_score_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new season's team-game rows with predicted points, game spreads and errors."""
    output_path = scratch_path(spark, "predictions")
    _score_season(spark, data_dir, output_path)
    return read_dataset(spark, output_path).select(
        *(
            *TEAM_GAME_KEY,
            "predicted_points",
            "pred_home",
            "pred_away",
            "predicted_spread",
        ),
        *("actual_spread", "actual_total", "prediction_error"),
    )


def inference_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new season's spread and total error metrics at team-game and game grain."""
    return _score_season(spark, data_dir, scratch_path(spark, "predictions"))


def predict_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points for every feature row with each registered model."""
    feature_path = table_path(data_dir, "team_games")
    output_path = scratch_path(spark, "points")
    predictions_df = jobs.score_history(spark, feature_path, data_dir, output_path)
    return predictions_df.select("model_version", *TEAM_GAME_KEY, "predicted_points")


def plays_to_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted and actual spread of each game in the new season from raw plays."""
    plays_path = table_path(data_dir, "plays")
    output_path = scratch_path(spark, "season")
    return jobs.plays_to_spreads(
        spark, plays_path, data_dir, output_path, SCORED_SEASON, SERVING_VERSION
    )


def backfill_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the serving model's predictions, then backfill the test season with the last model."""
    store_path = scratch_path(spark, "points-by-season")
    team_games_df = load_table(spark, data_dir, "team_games")
    initial_load_df = team_games_df.filter(col("stored_at") < INITIAL_LOAD_CUTOFF)
    SeasonStore(spark, store_path).replace(
        jobs.predictions_of(initial_load_df, data_dir, SERVING_VERSION)
    )
    last_version = ModelRegistry(spark, data_dir).versions()[-1]
    feature_path = table_path(data_dir, "team_games")
    return jobs.backfill_season(
        spark, feature_path, data_dir, store_path, DEFAULT_CUTOFF, last_version
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all registered models by spread MAE on the same games, per season."""
    labeled_df = with_target(load_table(spark, data_dir, "team_games"))
    return rank_model_versions(
        score_versions(labeled_df, ModelRegistry(spark, data_dir).load_all())
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's error metrics by team, home/away, roof type and surface."""
    model = ModelRegistry(spark, data_dir).load(SERVING_VERSION)
    scored_df = model.score(with_target(load_table(spark, data_dir, "team_games")))
    return segment_errors(
        scored_df, ["posteam", "home_away_flag", "roof_type", "surface"]
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's test error per boosting round to help choose the tree count."""
    test_df = load_table(spark, data_dir, "team_games").filter(
        f"season_year = {DEFAULT_CUTOFF}"
    )
    curve_df = error_curve(
        with_target(test_df), ModelRegistry(spark, data_dir).load(SERVING_VERSION)
    )
    trees_df = load_table(spark, data_dir, "model_trees").filter(
        col("model_version") == SERVING_VERSION
    )
    n_trees_expr = f"row_number() {over(['model_version'], ['tree_no'])} AS n_trees"
    return (
        trees_df.selectExpr("tree_no", n_trees_expr)
        .join(curve_df, "n_trees")
        .drop("n_trees")
    )


def importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each registered model's features by mean split gain."""
    return split_importances(load_table(spark, data_dir, "model_trees"))
