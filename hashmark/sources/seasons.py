"""Readers for play-by-play season files.

A source is either a path template with a `{year}` placeholder that resolves to one file per
season, or a single table whose `file_year` column identifies each row's season file.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hashmark.errors import SchemaError
from hashmark.operators.frames import require_columns, require_types
from hashmark.schemas import DECLARED_PLAY_COLUMNS
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import glob_paths, require_committed
from hashmark.workspace import collect_bounded, map_concurrently

YEAR_PLACEHOLDER = "{year}"
MAX_SEASONS = 10_000
# Dataset name template for a season in the raw store.
SEASON_NAME_TEMPLATE = f"play_by_play_{YEAR_PLACEHOLDER}"


def season_path(template: str, year: int) -> str:
    """Resolve a path template for the given season."""
    if YEAR_PLACEHOLDER not in template:
        raise ValueError(
            f"The path template {template} has no {YEAR_PLACEHOLDER} placeholder."
        )
    return template.replace(YEAR_PLACEHOLDER, str(year))


def season_label(seasons: Sequence[int]) -> str:
    """Format seasons as a range ('2020-2024') or a single year ('2025')."""
    if not seasons:
        raise ValueError("There are no seasons; the source holds no plays.")
    first, last = min(seasons), max(seasons)
    return str(first) if first == last else f"{first}-{last}"


def collect_seasons(df: DataFrame, column: str = "file_year") -> list[int]:
    """Collect the distinct non-null seasons in `column`, in ascending order."""
    years_df = df.select(column).dropna().distinct()
    return sorted(year for (year,) in collect_bounded(years_df, MAX_SEASONS, "seasons"))


def find_seasons(spark: SparkSession, template: str) -> list[int]:
    """Return the seasons with a file matching the path template, in ascending order."""
    paths = glob_paths(spark, template.replace(YEAR_PLACEHOLDER, "[0-9]" * 4))
    suffix_length = len(template.rstrip("/").rpartition(YEAR_PLACEHOLDER)[2])
    return sorted({int(path[-suffix_length - 4 :][:4]) for path in paths})


def read_season_files(
    spark: SparkSession, template: str, seasons: Sequence[int] | None = None
) -> dict[int, DataFrame]:
    """Read the files of the given seasons (all by default), each with its stored schema.

    Raises if a season in a raw store is uncommitted.
    """
    years = find_seasons(spark, template) if seasons is None else sorted(set(seasons))
    if not years:
        raise FileNotFoundError(f"There is no season to read from {template}.")
    paths = [season_path(template, year) for year in years]
    if template.rstrip("/").endswith(SEASON_NAME_TEMPLATE):
        for path in paths:
            require_committed(spark, path)
    return dict(
        zip(
            years,
            map_concurrently(spark, lambda path: read_dataset(spark, path), paths),
        )
    )


def read_seasons(
    spark: SparkSession, source: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Read seasons of plays into one DataFrame, with each row's source file year in `file_year`.

    Raises if a season is missing, a required column is missing or has the wrong type, or the
    schemas differ between files. Reads all seasons in the source by default.
    """
    if YEAR_PLACEHOLDER not in source:
        return _read_combined(spark, source, seasons)
    dfs_by_year = read_season_files(spark, source, seasons)
    first_year, first_df = next(iter(dfs_by_year.items()))
    for year, plays_df in dfs_by_year.items():
        require_types(plays_df, DECLARED_PLAY_COLUMNS, season_path(source, year))
        if mismatched_columns := sorted(
            {name for name, _ in set(plays_df.dtypes) ^ set(first_df.dtypes)}
        ):
            raise SchemaError(
                f"The files of {first_year} and {year} differ in {mismatched_columns}."
            )
    season_dfs = (
        plays_df.withColumn("file_year", lit(year))
        for year, plays_df in dfs_by_year.items()
    )
    return reduce(DataFrame.unionByName, season_dfs)


def _read_combined(
    spark: SparkSession, path: str, seasons: Sequence[int] | None
) -> DataFrame:
    plays_df = read_dataset(spark, path)
    require_columns(plays_df, ["file_year"])
    require_types(plays_df, DECLARED_PLAY_COLUMNS, path)
    if seasons is None:
        return plays_df
    plays_df = plays_df.filter(col("file_year").isin(list(seasons)))
    if missing_seasons := sorted(set(seasons) - set(collect_seasons(plays_df))):
        raise FileNotFoundError(f"{path} holds no plays of {missing_seasons}.")
    return plays_df
