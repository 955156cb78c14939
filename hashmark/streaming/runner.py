"""Helpers for reading file streams and running streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.frames import require_columns
from hashmark.schemas import (
    DECLARED_FEATURE_COLUMNS,
    DECLARED_PLAY_COLUMNS,
    TABLE_SCHEMAS,
)
from hashmark.sources.datasets import is_mutable_table, read_dataset
from hashmark.sources.storage import list_directory, is_file
from hashmark.workspace import temporary_workspace

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_DECLARED_COLUMNS = {
    "plays": DECLARED_PLAY_COLUMNS,
    "team_games": DECLARED_FEATURE_COLUMNS,
}

# Starting a query temporarily changes the session config, so queries start one at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: maximum files per micro-batch; defaults to all available files.
        every_seconds: processing-time trigger interval; by default the query stops once all
            available input is processed, which suits scheduled jobs.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read `path` as a file stream with the declared schema of a standard table.

    Rejects inputs that a stream would silently read as empty or as nulls: a mutable table, a
    directory that is not a Parquet dataset, or files missing the declared columns.
    """
    if is_mutable_table(spark, path):
        raise ValueError(
            f"A stream needs arriving files, but the rows of {path} change in place. "
            "Give it to a batch job, such as score-season or refresh-spreads."
        )
    if is_file(spark, path) or list_directory(spark, path):
        require_columns(
            read_dataset(spark, path), _DECLARED_COLUMNS.get(table_name, ())
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this block, unless already configured."""
    defaults = {STATE_STORE_SETTING: ROCKSDB_STATE_STORE}
    if spark.sparkContext.master.startswith("local"):
        # Each batch opens a state store per partition, and Spark's default is sized for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_folder: str,
    trigger: TriggerConfig,
) -> None:
    """Call `write_batch` on each micro-batch of new or updated rows until the query terminates.

    The last batch can be replayed after a restart, so `write_batch` must be idempotent. Any data it
    stages is deleted after each batch.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_workspace(df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch_with_cleanup)
    if trigger.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    with _STREAM_START_LOCK, _state_store_defaults(df.sparkSession):
        query = writer.option(
            "checkpointLocation", f"{output_folder}/_checkpoint"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
