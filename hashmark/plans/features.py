"""Queries that build features from plays and from each team's game history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.numbers import finite
from hashmark.functions.times import utc_year
from hashmark.jobs import features as jobs
from hashmark.jobs import incremental
from hashmark.operators import features, history
from hashmark.operators.frames import with_columns
from hashmark.plans import INITIAL_LOAD_CUTOFF, SERVING_VERSION
from hashmark.schemas import MEASURES, TEAM_GAME_KEY
from hashmark.sources.datasets import read_dataset
from hashmark.sources.seasons import collect_seasons
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import scratch_path


def team_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the feature table for all seasons, one row per team and game."""
    return jobs.build_features(
        spark, table_path(data_dir, "plays"), scratch_path(spark, "features")
    )


def clean_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features after applying corrections and removing duplicate and invalid plays."""
    output_path = scratch_path(spark, "clean-features")
    return jobs.build_clean_features(spark, table_path(data_dir, "plays"), output_path)


def team_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays into measures per team and season."""
    return features.team_season_features(load_table(spark, data_dir, "plays"))


def latest_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each team's latest measures for serving, filling missing values with defaults."""
    output_path = scratch_path(spark, "latest-features")
    return jobs.publish_latest_features(
        spark, table_path(data_dir, "team_games"), output_path
    )


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling averages over the five games preceding each game."""
    games = load_table(spark, data_dir, "team_games")
    return history.pregame_form(games.select(*TEAM_GAME_KEY, "season_year", *MEASURES))


def upsert_play_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plays in one batch per calendar year and return the latest version of each play.

    The last batch is merged twice to simulate a replay after a restart.
    """
    plays_path = table_path(data_dir, "plays")
    target_path = scratch_path(spark, "current-plays")
    plays_with_year = with_columns(
        load_table(spark, data_dir, "plays"), year=utc_year("received_at")
    )
    year_boundaries = [
        datetime(year, 1, 1, tzinfo=UTC)
        for year in collect_seasons(plays_with_year, "year")[1:]
    ]
    batches = list(zip([None, *year_boundaries], [*year_boundaries, None]))
    for since, until in [*batches, batches[-1]]:
        incremental.merge_plays(spark, plays_path, target_path, since, until)
    return read_dataset(spark, target_path).selectExpr(
        *("play_id", "received_at", "first_received_at", "file_year", *TEAM_GAME_KEY),
        *(f"{finite(name)} AS {name}" for name in ("success", "epa")),
    )


def _diff_snapshots(
    before: DataFrame, after: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Full outer join two snapshots on the columns of `affected_keys`, adding each row's `change` type."""
    join_keys = affected_keys.columns
    joined_df = with_columns(before, was_stored="true").join(
        with_columns(after, is_stored="true"), join_keys, "full"
    )
    return with_columns(
        joined_df.join(
            with_columns(affected_keys, is_touched="true"), join_keys, "left"
        ),
        change="""CASE WHEN was_stored IS NULL THEN 'inserted' WHEN is_stored IS NULL THEN 'deleted'
            WHEN is_touched THEN 'updated' ELSE 'kept' END""",
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then incrementally refresh the feature table, returning each team-game's `change`."""
    plays_path = table_path(data_dir, "plays")
    features_path = scratch_path(spark, "refreshed-features")
    incremental.refresh_features(
        spark, plays_path, features_path, until=INITIAL_LOAD_CUTOFF
    )
    before = read_dataset(spark, features_path).select(*TEAM_GAME_KEY)
    affected_keys = incremental.refresh_features(
        spark, plays_path, features_path, since=INITIAL_LOAD_CUTOFF
    )
    return _diff_snapshots(
        before, read_dataset(spark, features_path), affected_keys
    ).select(
        *(*TEAM_GAME_KEY, "change", "n_plays"),
        *("avg_epa", "total_epa", "success_rate", "turnover_count"),
    )


def refresh_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and then incrementally refresh the spreads, returning each game's `change`."""
    features_path = scratch_path(spark, "features")
    spreads_path = scratch_path(spark, "spreads")
    job_args = (
        spark,
        table_path(data_dir, "plays"),
        features_path,
        spreads_path,
        data_dir,
        SERVING_VERSION,
    )
    incremental.refresh_spreads(*job_args, until=INITIAL_LOAD_CUTOFF)
    before = read_dataset(spark, spreads_path).selectExpr(
        "game_id", "predicted_spread AS old_spread"
    )
    affected_keys = incremental.refresh_spreads(*job_args, since=INITIAL_LOAD_CUTOFF)
    after = read_dataset(spark, spreads_path)
    changes = _diff_snapshots(before, after, affected_keys)
    return changes.select(
        "game_id", "change", "old_spread", *after.drop("game_id").columns
    )
