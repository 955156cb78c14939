"""Jobs that write data profiling reports, named by source and run date."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators import profile
from hashmark.operators.alerts import profile_alerts
from hashmark.operators.correlation import correlation_matrix
from hashmark.operators.frames import numeric_columns, text_columns
from hashmark.schemas import DECLARED_PLAY_COLUMNS
from hashmark.sources.datasets import read_dataset
from hashmark.sources.seasons import YEAR_PLACEHOLDER, read_seasons, collect_seasons
from hashmark.sources.storage import publish
from hashmark.workspace import map_concurrently, stage


def report_path(report_folder: str, source: str, report_type: str) -> str:
    """Build a report path with the current UTC date, such as `features_2025_profile_2026-01-31`."""
    name = (
        PurePosixPath(source)
        .name.removesuffix(".parquet")
        .replace(YEAR_PLACEHOLDER, "")
    )
    parts = (name.strip("_."), report_type, datetime.now(UTC).date().isoformat())
    return f"{report_folder}/{'_'.join(filter(None, parts))}"


def profile_plays(
    spark: SparkSession,
    source: str,
    report_folder: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Profile every declared column of the season files, and write one report per season."""
    plays = read_seasons(spark, source, seasons)
    report = stage(
        profile.column_profile(plays, ["file_year"], list(DECLARED_PLAY_COLUMNS))
    )

    def write_season_report(season: int) -> DataFrame:
        path = report_path(report_folder, source, f"{season}_raw_profile")
        return publish(report.filter(f"file_year = {season}"), path)

    season_reports = map_concurrently(
        spark, write_season_report, collect_seasons(report)
    )
    return reduce(DataFrame.unionByName, season_reports, report.limit(0))


def profile_features(
    spark: SparkSession,
    feature_path: str,
    report_folder: str,
    with_alerts: bool = False,
) -> DataFrame:
    """Write the full profile of a table, one table per section, and return its `statistics`."""
    df = read_dataset(spark, feature_path)
    sections = {
        "statistics": lambda: profile.numeric_profile(df),
        "frequent_values": lambda: profile.top_values(df, [], text_columns(df)),
        "histograms": lambda: profile.histograms(df, numeric_columns(df)),
        "correlations": lambda: correlation_matrix(df, numeric_columns(df)),
        "duplicates": lambda: profile.count_duplicates(df),
    }
    if with_alerts:
        sections["alerts"] = lambda: profile_alerts(df, ["game_id"])
    path = report_path(report_folder, feature_path, "profile")

    def write_section(section: str) -> DataFrame:
        return publish(sections[section](), f"{path}/{section}")

    statistics, *_ = map_concurrently(spark, write_section, sections)
    return statistics


def correlate_features(
    spark: SparkSession, feature_path: str, output_folder: str
) -> DataFrame:
    """Write and return the correlation matrix of all numeric columns of a table."""
    df = read_dataset(spark, feature_path)
    matrix = correlation_matrix(df, numeric_columns(df))
    return publish(matrix, report_path(output_folder, feature_path, "correlations"))


def profile_interactions(
    spark: SparkSession, feature_path: str, report_folder: str
) -> DataFrame:
    """Write and return the joint histogram of every pair of numeric columns of a table."""
    df = read_dataset(spark, feature_path)
    histograms = profile.joint_histograms(df, numeric_columns(df))
    return publish(histograms, report_path(report_folder, feature_path, "interactions"))
