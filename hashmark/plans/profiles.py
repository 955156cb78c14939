"""Data profiling queries for the plays and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.jobs import profiling as jobs
from hashmark.operators import alerts, audit, profile, sketches, splits
from hashmark.operators.associations import column_associations
from hashmark.operators.correlation import target_correlations
from hashmark.operators.frames import text_columns
from hashmark.operators.games import with_target
from hashmark.operators.splits import DEFAULT_CUTOFF
from hashmark.schemas import DECLARED_PLAY_COLUMNS, MEASURES, TARGET
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import scratch_path


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a profile of each declared play column per season file."""
    return jobs.profile_plays(
        spark, table_path(data_dir, "plays"), scratch_path(spark, "reports")
    )


def feature_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full profile of the feature table and return its distribution statistics."""
    feature_path = table_path(data_dir, "team_games")
    report_dir = scratch_path(spark, "reports")
    return jobs.profile_features(spark, feature_path, report_dir)


def feature_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the correlation matrix of the numeric feature columns."""
    feature_path = table_path(data_dir, "team_games")
    report_dir = scratch_path(spark, "reports")
    return jobs.correlate_features(spark, feature_path, report_dir)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with points scored in the training seasons (Pearson and Spearman)."""
    train_df = splits.filter_train_rows(
        load_table(spark, data_dir, "team_games"), DEFAULT_CUTOFF
    )
    return target_correlations(
        with_target(train_df), ["temp", "wind", *MEASURES], TARGET
    )


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that are constant, unique, imbalanced, often missing or highly correlated."""
    return alerts.profile_alerts(load_table(spark, data_dir, "team_games"), ["game_id"])


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise association strength across numeric and categorical features."""
    return column_associations(load_table(spark, data_dir, "team_games"), ["game_id"])


def profile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the joint distribution of each pair of numeric feature columns."""
    feature_path = table_path(data_dir, "team_games")
    report_dir = scratch_path(spark, "reports")
    return jobs.profile_interactions(spark, feature_path, report_dir)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, null counts and dimensions of the plays and feature tables."""

    def describe_table(table_name: str) -> DataFrame:
        info_df = profile.table_info(load_table(spark, data_dir, table_name))
        return info_df.select(lit(table_name).alias("table_name"), "*")

    return describe_table("plays").unionByName(describe_table("team_games"))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column per season file."""
    plays_df = load_table(spark, data_dir, "plays")
    return profile.top_values(plays_df, ["file_year"], text_columns(plays_df))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the declared numeric play columns."""
    numeric_columns = [
        name for name, dtype in DECLARED_PLAY_COLUMNS.items() if dtype != "string"
    ]
    return profile.histograms(load_table(spark, data_dir, "plays"), numeric_columns)


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string lengths and count empty, padded and non-ASCII values per season file."""
    plays_df = load_table(spark, data_dir, "plays")
    return profile.text_profile(plays_df, ["file_year"], text_columns(plays_df))


def profile_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of missing declared columns per season file."""
    plays_df = load_table(spark, data_dir, "plays")
    return profile.null_patterns(plays_df, ["file_year"], list(DECLARED_PLAY_COLUMNS))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of play rows that are identical in all declared columns."""
    return audit.find_duplicate_plays(load_table(spark, data_dir, "plays"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each declared play column, per season file and overall."""
    plays_df = load_table(spark, data_dir, "plays")
    return sketches.estimate_distinct_counts(
        plays_df, "file_year", list(DECLARED_PLAY_COLUMNS)
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate EPA and yardage quantiles for each team."""
    plays_df = load_table(spark, data_dir, "plays").filter("posteam IS NOT NULL")
    columns = ["epa", "yards_gained", "passing_yards", "rushing_yards"]
    return sketches.estimate_quantiles(plays_df, ["posteam"], columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values have a frequency of at least 1% in each string column of plays."""
    plays_df = load_table(spark, data_dir, "plays")
    return sketches.estimate_frequent_values(plays_df, text_columns(plays_df))
