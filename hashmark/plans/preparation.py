"""Queries for each preprocessing step from the feature table to model inputs."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import preparation as jobs
from hashmark.operators import encoding, splits, winsor
from hashmark.operators.games import with_target
from hashmark.operators.splits import DEFAULT_CUTOFF
from hashmark.operators.winsor import CLIPPED_COLUMNS
from hashmark.schemas import MEASURES, TARGET, TEAM_GAME_KEY
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import scratch_path

_ENCODED = ("is_home", "is_turf", "posteam_id", "roof_flags")


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.filter_train_rows(
        load_table(spark, data_dir, "team_games"), DEFAULT_CUTOFF
    )


def points_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home flag and points scored for each team and game."""
    labeled_df = with_target(load_table(spark, data_dir, "team_games"))
    return labeled_df.select(*TEAM_GAME_KEY, "season_year", "is_home", TARGET)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train and test splits at the default cutoff season."""
    return splits.split_summary(
        load_table(spark, data_dir, "team_games"), DEFAULT_CUTOFF
    )


def tune_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows a tuning role by game, holding out the last 20% of games for validation."""
    roles = splits.with_tuning_role(_load_train_rows(spark, data_dir))
    return roles.select(*TEAM_GAME_KEY, "season_year", "role")


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st and 99th percentiles of each clipped column in the training seasons."""
    return winsor.exact_bounds(_load_train_rows(spark, data_dir))


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `winsor_bounds` with a one-pass sketch, for when a full shuffle is too expensive."""
    return winsor.approximate_bounds(_load_train_rows(spark, data_dir))


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the train and test rows to bounds fitted on the training data only."""
    artifacts_path = scratch_path(spark, "fitted")
    clipped_df = jobs.winsorize_features(
        spark, table_path(data_dir, "team_games"), artifacts_path
    )
    return clipped_df.select(*TEAM_GAME_KEY, "split", *CLIPPED_COLUMNS)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode home/away, surface, team and roof type using categories from the training seasons."""
    artifacts_path = scratch_path(spark, "fitted")
    encoded_df = jobs.encode_features(
        spark, table_path(data_dir, "team_games"), artifacts_path
    )
    return encoded_df.select(*TEAM_GAME_KEY, "split", *_ENCODED)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams and roof types in the training data, with their codes and row counts."""
    return encoding.category_codes(
        _load_train_rows(spark, data_dir), ["posteam", "roof_type"]
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams and roof types that appear in the test season but not in the training data."""
    split_df = splits.filter_train_and_test_rows(
        load_table(spark, data_dir, "team_games"), DEFAULT_CUTOFF
    )
    return encoding.find_unseen_categories(split_df, ["posteam", "roof_type"])


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and all numeric model inputs for the train and test rows."""
    artifacts_path = scratch_path(spark, "fitted")
    matrix_df = jobs.prepare_matrix(
        spark, table_path(data_dir, "team_games"), artifacts_path
    )
    feature_columns = ("season_year", *MEASURES, "temp", "wind", *_ENCODED)
    return matrix_df.select(*TEAM_GAME_KEY, "split", TARGET, *feature_columns)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every feature row to the columns and column order each registered model expects."""
    features_path = table_path(data_dir, "team_games")
    report_path = scratch_path(spark, "alignment")
    return jobs.align_inputs(spark, features_path, data_dir, report_path)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each clipped column's drift from the training data, per season from the cutoff onward."""
    comparison_df = load_table(spark, data_dir, "team_games").filter(
        f"season_year >= {DEFAULT_CUTOFF}"
    )
    return winsor.compute_drift(_load_train_rows(spark, data_dir), comparison_df)
