"""Idempotent streaming sinks that tolerate micro-batch replays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.sources import storage
from hashmark.sources.bucket_table import BucketTable

_WEEK_RECEIVED = f"unix_seconds(received_at) div {7 * 86_400}"


class ParquetBatchSink:
    """An append-only Parquet dataset with one `batch=N` directory per micro-batch.

    With `partition_by`, batch directories are nested under that column's partition directories.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, skipping any partitions committed by an earlier attempt."""
        if self.partition_by is None:
            storage.write_if_absent(df, f"{self.path}/batch={batch_id}")
            return
        with storage.hidden_temp_dir(self.spark, self.path) as staging_dir:
            storage.write_partitioned(df, staging_dir, self.partition_by)
            for partition in storage.list_directory(self.spark, staging_dir):
                target = f"{self.path}/{partition}/batch={batch_id}"
                if not storage.is_committed(self.spark, target):
                    storage.commit_dataset(
                        self.spark, f"{staging_dir}/{partition}", target, replace=True
                    )

    def read(self, schema: StructType | str) -> DataFrame:
        """Return all stored rows, or an empty DataFrame if nothing has been written yet."""
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).drop("batch")


def deduplicate_across_batches(
    df: DataFrame, keys: Sequence[str], path: str, batch_id: int
) -> DataFrame:
    """Drop rows whose keys appeared in an earlier batch. `df` must already be deduplicated.

    Duplicates share the original's `received_at`, so seen keys are stored at `path`, bucketed by
    that week. A batch reads only its own weeks, a few files each, however long the stream has run.
    """
    seen_table = BucketTable.open(df.sparkSession, path, _WEEK_RECEIVED)
    state_exprs = [*dict.fromkeys([*keys, "received_at"]), f"{batch_id}L AS batch"]
    if seen_table.version:
        seen_df = seen_table.read(seen_table.buckets_of(df)).filter(
            f"batch < {batch_id}"
        )
        df = df.join(seen_df, list(keys), "left_anti")
    if seen_table.notes.get("batch_id", -1) < batch_id:
        seen_table.appended(df.selectExpr(*state_exprs)).commit(batch_id=batch_id)
    return df
