"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from hashmark.errors import SizeLimitError
from hashmark.sources.storage import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Stage = Callable[[DataFrame], DataFrame]

_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initializing it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _get_local_dir(sc)
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _get_local_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="hashmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_workspace(spark: SparkSession) -> str:
    return _WORKSPACE.get() or get_shared_dir(spark).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{_get_workspace(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all staged tables and scratch paths created within the block."""
    with temporary_folder(spark, _get_workspace(spark), "workspace") as workspace_dir:
        token = _WORKSPACE.set(workspace_dir)
        try:
            yield
        finally:
            _WORKSPACE.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving its partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has accurate size
    statistics for planning broadcast joins.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "staged"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `stage` whose tables are deleted on exit."""
    with temporary_folder(spark, _get_workspace(spark), "temporary") as temp_dir:
        yield lambda rows: _write_and_read_back(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising `SizeLimitError` rather than truncating above `max_rows`."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise SizeLimitError(f"Found more than {max_rows} {description}.")
    return collected


def create_small_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    arrow_table = pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def create_literal_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Embed a few records of strings and finite numbers as a literal in the query plan."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    array_literal = from_json(lit(json.dumps(row_dicts)), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(array_literal))


def with_thread_context(
    spark: SparkSession, func: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap `func` to run in another thread with this thread's job properties and workspace."""
    return partial(copy_context().run, inheritable_thread_target(spark)(func))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(with_thread_context(spark, action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list:
    """Run one Spark action per item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
