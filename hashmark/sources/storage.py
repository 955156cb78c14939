"""Parquet dataset I/O with a commit protocol that works on any Hadoop file system.

Each write goes to a hidden staging directory, is renamed into place and is then committed with a
`_SUCCESS` marker. The marker is written last because object stores rename file by file and can fail
partway. Stored data is never deleted: replaced datasets move to a sibling `_replaced` directory.
"""

import json
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.quoting import identifier
from hashmark.schemas import TABLE_SCHEMAS

STARTED = "_STARTED"
FINISHED = "_SUCCESS"
REPLACED = "_replaced"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32

_PARQUET_END = b"PAR1"

# Concurrent writes each register their session here; a session's last write unsets the config.
_WRITING: list[SparkSession] = []
_WRITING_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Check a directory for its `_SUCCESS` marker, or a file for trailing Parquet magic bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return fs.exists(hadoop_path.suffix(f"/{FINISHED}"))
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(size_in_bytes(spark, path) - len(_PARQUET_END), 0))
        return stream.readAllBytes() == _PARQUET_END


def require_committed(spark: SparkSession, path: str) -> None:
    """Raise `OSError` if `path` exists but its write was never committed."""
    if exists(spark, path) and not is_committed(spark, path):
        raise OSError(f"{path} is unfinished; run the job that writes it again.")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _parent_path(spark: SparkSession, path: str) -> str:
    return _resolve_hadoop_path(spark, path)[1].getParent().toString() or "."


def _history_path(spark: SparkSession, path: str) -> str:
    return f"{_parent_path(spark, path)}/{REPLACED}/{_resolve_hadoop_path(spark, path)[1].getName()}"


def find_last_committed(spark: SparkSession, path: str) -> str | None:
    """Return `path` if committed, otherwise its latest committed archived version, if any."""
    if is_committed(spark, path):
        return path
    history_dir = _history_path(spark, path)
    versions = (
        f"{history_dir}/{name}" for name in reversed(list_directory(spark, history_dir))
    )
    return next((folder for folder in versions if is_committed(spark, folder)), None)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique directory path under `parent` and delete it recursively on exit."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def hidden_temp_dir(spark: SparkSession, parent: str) -> AbstractContextManager[str]:
    """Provide a temporary directory under `parent` that readers ignore."""
    return temporary_folder(spark, parent, "_writing")


def _move(spark: SparkSession, written: str, path: str) -> None:
    """Rename a file or directory, failing if another writer has already created the target."""
    fs, source = _resolve_hadoop_path(spark, written)
    _, target = _resolve_hadoop_path(spark, path)
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if fs.exists(target):
        raise FileExistsError(f"{path} exists already.")
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {written} to {path}.")
    # If the target appeared after the check above, Hadoop has moved the source directory inside it.
    _, nested_path = _resolve_hadoop_path(spark, f"{path}/{source.getName()}")
    if fs.exists(nested_path):
        fs.rename(nested_path, source)
        raise FileExistsError(f"{path} exists already.")


def commit_dataset(
    spark: SparkSession, written: str, path: str, replace: bool = False
) -> None:
    """Move this job's staging directory `written` to `path` and mark it as committed."""
    fs, source = _resolve_hadoop_path(spark, written)
    success_marker = source.suffix(f"/{FINISHED}")
    started_marker = source.suffix(f"/{STARTED}")
    if not (fs.exists(success_marker) and fs.rename(success_marker, started_marker)):
        fs.create(started_marker).close()
    _, target = _resolve_hadoop_path(spark, path)
    if replace and fs.exists(target):
        _, archive_path = _resolve_hadoop_path(
            spark, f"{_history_path(spark, path)}/{time.time_ns()}"
        )
        if not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(target, archive_path)
        ):
            raise OSError(f"Could not set {path} aside.")
    _move(spark, written, path)
    fs.create(target.suffix(f"/{FINISHED}")).close()


@contextmanager
def atomic_folder(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield a staging directory that is committed to `path` only if the block succeeds.

    An uncommitted dataset at `path` is replaced; a committed one is replaced only with `replace`.
    """
    existed = exists(spark, path)
    with hidden_temp_dir(spark, _parent_path(spark, path)) as staging_dir:
        yield staging_dir
        commit_dataset(
            spark,
            staging_dir,
            path,
            replace or (existed and not is_committed(spark, path)),
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow `OPEN_FILES` file writers per task, unless the session sets a limit."""
    with _WRITING_LOCK:
        if (
            uses_default := spark in _WRITING
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
            _WRITING.append(spark)
    try:
        yield
    finally:
        if uses_default:
            with _WRITING_LOCK:
                _WRITING.remove(spark)
                if spark not in _WRITING:
                    spark.conf.unset(OPEN_FILES_SETTING)


def write_partitioned(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write partitioned Parquet, using concurrent output writers to avoid a sort.

    By default, Spark sorts each task's rows by the partition columns, buffering them uncompressed.
    Here a task sorts its remaining rows only once it reaches `OPEN_FILES` partition values.
    """
    with _concurrent_output_writers(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(path)


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], replace: bool
) -> DataFrame:
    spark = df.sparkSession
    with atomic_folder(spark, path, replace) as staging_dir:
        write_partitioned(df, staging_dir, *partition_by)
        if partition_by and not list_directory(spark, staging_dir):
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            df.limit(0).write.mode("append").parquet(staging_dir)
    return (
        spark.read.schema(df.schema).parquet(path).select(*map(identifier, df.columns))
    )


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a dataset and read it back, failing if a committed one already exists."""
    return _write(df, path, partition_by, replace=False)


def write_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write a dataset unless a committed one exists, and return whether it was written."""
    if is_committed(df.sparkSession, path):
        return False
    write_new(df, path, partition_by)
    return True


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the entire dataset at `path` with plain Parquet and read it back.

    The old data stays in place until the new data is fully written, and the two are never mixed.
    """
    return _write(df, path, partition_by, replace=True)


def append_files(df: DataFrame, folder: str) -> None:
    """Append to a dataset. Unlike Spark's append mode, this is safe with concurrent writers."""
    spark = df.sparkSession
    with hidden_temp_dir(spark, folder) as staging_dir:
        df.write.parquet(staging_dir)
        for name in list_directory(spark, staging_dir):
            _move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def write_json(spark: SparkSession, document: object, path: str) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    with hidden_temp_dir(spark, _parent_path(spark, path)) as temp_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(document, indent=2, sort_keys=True).encode())
        _move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def table_path(folder: str, name: str) -> str:
    """Return the path of the standard table `name` under `folder`."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
