"""Data quality checks for plays and features."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import quality as jobs
from hashmark.jobs.features import gate_seasons
from hashmark.operators.frames import aggregate
from hashmark.schemas import PLAY_VERSION_KEY, TEAM_GAME_KEY
from hashmark.sources.storage import table_path
from hashmark.workspace import scratch_path


def validate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and first failing play per null, range and allowed-values rule."""
    return jobs.validate_plays(
        spark, table_path(data_dir, "plays"), scratch_path(spark, "breaches")
    )


def quarantine_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined play version with its rule violations and row count."""
    output_dir = scratch_path(spark, "screened-plays")
    quarantined_df = jobs.quarantine_plays(
        spark, table_path(data_dir, "plays"), output_dir
    )
    return aggregate(
        quarantined_df,
        [*PLAY_VERSION_KEY, *TEAM_GAME_KEY, "reasons"],
        n_copies="count(*)",
    )


def season_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid plays per season file and publish features only for files with none."""
    return gate_seasons(
        spark, table_path(data_dir, "plays"), scratch_path(spark, "gated-seasons")
    )


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in each declared feature column per season."""
    return jobs.validate_features(spark, table_path(data_dir, "team_games"))
