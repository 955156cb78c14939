"""Dataset readers that detect the table format, so any job's output can be another's input."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.frames import require_columns
from hashmark.sources import storage
from hashmark.sources.bucket_table import COMMITS_DIR, BucketTable
from hashmark.sources.merge_table import (
    LAYOUT_FILE,
    UpsertTable,
    totals_table,
    drop_tombstones_and_metadata,
)


def is_mutable_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a bucket or merge table rather than plain Parquet."""
    return not storage.is_file(spark, path) and any(
        storage.exists(spark, f"{path}/{marker}")
        for marker in (COMMITS_DIR, LAYOUT_FILE)
    )


def _read_mutable_table(spark: SparkSession, path: str) -> DataFrame:
    if storage.exists(spark, f"{path}/{COMMITS_DIR}"):
        return drop_tombstones_and_metadata(BucketTable.open(spark, path).read())
    layout = storage.read_json(spark, f"{path}/{LAYOUT_FILE}")
    table_factory = {"upserts": UpsertTable, "totals": totals_table}[layout["kind"]]
    return table_factory(spark, path, layout["keys"]).read()


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, or the current snapshot of a mutable table.

    Raises if a job started writing the dataset but did not commit it.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no dataset at {path}.")
    if is_mutable_table(spark, path):
        return _read_mutable_table(spark, path)
    if not storage.is_file(spark, path) and storage.exists(
        spark, f"{path}/{storage.STARTED}"
    ):
        storage.require_committed(spark, path)
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise OSError(f"{path} is not readable as Parquet.") from error


def read_features(
    spark: SparkSession,
    path: str,
    season_column: str | None = None,
    home_column: str | None = None,
) -> DataFrame:
    """Read a feature table, renaming the given columns to `season_year` and `is_home` (0/1)."""
    features_df = read_dataset(spark, path)
    column_mapping = {season_column: "season_year", home_column: "is_home"}
    renames = {old: new for old, new in column_mapping.items() if old and old != new}
    require_columns(features_df, renames)
    return features_df.drop(*renames.values()).withColumnsRenamed(renames)
