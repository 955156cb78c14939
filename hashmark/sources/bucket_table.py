"""Bucketed tables whose updates read and rewrite only the affected buckets.

Each update writes its buckets to new directories, then a small commit file listing the directories
of all buckets. Readers see the previous snapshot until that file exists. Assumes a single writer.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.operators.frames import with_columns
from hashmark.sources.storage import (
    list_directory,
    exists,
    read_json,
    write_json,
    write_partitioned,
)
from hashmark.workspace import collect_bounded

COMMITS_DIR = "_commits"
MAX_BUCKETS = 1 << 16
MAX_PARTS = 8

_BUCKET_COLUMN = "table_bucket"
# Partition value for staged rows awaiting processing. No commit references this partition.
_PENDING = "pending"


@dataclass(frozen=True)
class BucketTable:
    """An immutable snapshot of a bucketed table.

    Attributes:
        bucket: SQL expression for an integer bucket ID shared by rows that tend to change together.
        version: the number of updates applied up to this snapshot.
        parts: the part directories of each bucket, named by the version that wrote them.
        notes: arbitrary commit metadata that the writer needs on restart.
    """

    spark: SparkSession
    path: str
    bucket: str
    version: int = 0
    schema: dict | None = None
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, bucket_expr: str = "0"
    ) -> "BucketTable":
        """Load the latest committed snapshot. `bucket_expr` applies only if the table is new."""
        commits = list_directory(spark, f"{path}/{COMMITS_DIR}")
        if not commits:
            return cls(
                spark, path, f"string(pmod(coalesce({bucket_expr}, 0), {MAX_BUCKETS}))"
            )
        return cls(
            spark, path, **read_json(spark, f"{path}/{COMMITS_DIR}/{commits[-1]}")
        )

    def buckets_of(self, df: DataFrame, listed: str | None = None) -> list[str]:
        """Return the distinct bucket IDs of `df`, taken from the array column `listed` if given."""
        buckets_df = df.selectExpr(
            f"explode({listed})" if listed else self.bucket
        ).distinct()
        return [
            bucket for (bucket,) in collect_bounded(buckets_df, MAX_BUCKETS, "buckets")
        ]

    def changed_since(self, version: int) -> list[str]:
        """Return the buckets written after `version`."""
        latest_versions = {
            bucket: int(parts[-1].partition("-")[0])
            for bucket, parts in self.parts.items()
        }
        return [
            bucket for bucket, latest in latest_versions.items() if latest > version
        ]

    def folders(self, buckets: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the given buckets (all by default)."""
        return [
            f"{self.path}/{part}/{_BUCKET_COLUMN}={bucket}"
            for bucket in (self.parts if buckets is None else sorted(set(buckets)))
            for part in self.parts.get(bucket, ())
        ]

    def read(
        self,
        buckets: Iterable[str] | None = None,
        fallback_schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given buckets (all by default). A new table requires `fallback_schema`."""
        if self.schema is None and fallback_schema is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
        schema = StructType.fromJson(self.schema) if self.schema else fallback_schema
        return self.spark.read.schema(schema).parquet(*self.folders(buckets))

    def new_part(self) -> str:
        """Generate a unique part name for the next table version."""
        return f"{self.version + 1:012d}-{uuid.uuid4().hex[:8]}"

    def write_settled(
        self, part: str, df: DataFrame, existing_df: DataFrame, pending: str
    ) -> DataFrame:
        """Write `df` and `existing_df` to a new part and return the rows flagged by `pending`.

        Flagged rows are staged separately in the same pass, so using them does not rescan the
        input. `existing_df` is read from this table, so it is already bucketed and is not shuffled.
        """
        partition_exprs = {
            _BUCKET_COLUMN: f"if({pending}, '{_PENDING}', {self.bucket})"
        }
        rebalanced_df = (
            with_columns(df, **partition_exprs)
            .drop(pending)
            .hint("rebalance", _BUCKET_COLUMN)
        )
        bucketed_df = rebalanced_df.unionByName(
            with_columns(existing_df, **partition_exprs).drop(pending)
        )
        write_partitioned(bucketed_df, f"{self.path}/{part}", _BUCKET_COLUMN)
        pending_path = f"{self.path}/{part}/{_BUCKET_COLUMN}={_PENDING}"
        paths = [pending_path] if exists(self.spark, pending_path) else []
        return self.spark.read.schema(df.drop(pending).schema).parquet(*paths)

    def replaced(
        self, buckets: Iterable[str], df: DataFrame, settled: Sequence[str] = ()
    ) -> "BucketTable":
        """Clear `buckets`, add `df` and the `settled` parts, and return an uncommitted snapshot."""
        new_part = self.new_part()
        bucketed_df = with_columns(df, **{_BUCKET_COLUMN: self.bucket}).hint(
            "rebalance", _BUCKET_COLUMN
        )
        write_partitioned(bucketed_df, f"{self.path}/{new_part}", _BUCKET_COLUMN)
        parts = {
            bucket: self.parts[bucket] for bucket in self.parts.keys() - set(buckets)
        }
        for part in (*settled, new_part):
            names = list_directory(self.spark, f"{self.path}/{part}")
            for bucket in {
                name.removeprefix(f"{_BUCKET_COLUMN}=") for name in names
            } - {_PENDING}:
                parts[bucket] = [*parts.get(bucket, ()), part]
        return replace(
            self, version=self.version + 1, schema=df.schema.jsonValue(), parts=parts
        )

    def appended(self, df: DataFrame) -> "BucketTable":
        """Append `df` and return an uncommitted snapshot, compacting buckets at `MAX_PARTS`."""
        to_compact = [
            bucket for bucket, parts in self.parts.items() if len(parts) >= MAX_PARTS
        ]
        return self.replaced(
            to_compact, df.unionByName(self.read(to_compact, df.schema))
        )

    def commit(self, **metadata: object) -> None:
        """Write the commit file that makes this snapshot visible to readers."""
        snapshot = {
            name: getattr(self, name)
            for name in ("bucket", "version", "schema", "parts")
        }
        path = f"{self.path}/{COMMITS_DIR}/{self.version:012d}.json"
        write_json(self.spark, {**snapshot, "notes": metadata}, path)
