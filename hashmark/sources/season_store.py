"""A season-partitioned table that is committed one partition at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.sources import storage


class SeasonStore:
    """A plain Parquet table partitioned by `season_year` into `season=<year>` directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace(self, df: DataFrame, seasons: Sequence[int] = ()) -> None:
        """Overwrite the season partitions in `df` and truncate any of `seasons` missing from it.

        Other partitions are unchanged, and readers never see a mix of old and new rows in a season.
        """
        with storage.hidden_temp_dir(self.spark, self.path) as staging_dir:
            output_df = df.withColumn("season", col("season_year"))
            storage.write_partitioned(output_df, staging_dir, "season")
            staged_partitions = storage.list_directory(self.spark, staging_dir)
            for name in staged_partitions:
                storage.commit_dataset(
                    self.spark,
                    f"{staging_dir}/{name}",
                    f"{self.path}/{name}",
                    replace=True,
                )
        for name in {f"season={season}" for season in seasons}.difference(
            staged_partitions
        ):
            storage.publish(df.limit(0), f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """Read all seasons, using the last committed data where an overwrite was interrupted."""
        folders = (self.path, f"{self.path}/{storage.REPLACED}")
        names = {
            name
            for folder in folders
            for name in storage.list_directory(self.spark, folder)
        }
        committed_paths = [
            storage.find_last_committed(self.spark, f"{self.path}/{name}")
            for name in sorted(names)
        ]
        if not any(committed_paths):
            raise FileNotFoundError(f"No season has been stored in {self.path}.")
        return self.spark.read.parquet(*filter(None, committed_paths))
