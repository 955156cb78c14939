"""Merge-on-read tables that are updated in batches.

Each batch is written to its own Parquet directory (a part), so merge cost scales with batch size
and an interrupted write leaves the previous snapshot readable. Reads combine rows by key. At the
part limit, the next merge compacts the smaller, newer parts into its own. Assumes a single writer.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from hashmark.operators.frames import aggregate, latest_per_key
from hashmark.sources import storage

MAX_PARTS = 16
LAYOUT_FILE = "_layout.json"


def drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    """Drop rows flagged `_deleted` and metadata columns prefixed with `_`."""
    active_df = df.filter("NOT _deleted") if "_deleted" in df.columns else df
    return active_df.drop(*(name for name in df.columns if name.startswith("_")))


class MergeTable:
    """A table that reduces rows by key with `combine`, such as a sum or last-write-wins.

    `combine` must accept its own output unioned with more rows of the same schema. A part's name
    encodes its batch ID and the number of older parts that remain active. `layout` is metadata
    stored with the table so readers can identify the table type.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        layout: Mapping[str, object],
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.path = path
        self.combine = combine
        self.layout = layout
        self.max_parts = max_parts

    def _names(self) -> list[str]:
        """List the committed part names. Only the last part can be incomplete."""
        names = storage.list_directory(self.spark, self.path)
        all_committed = not names or storage.is_committed(
            self.spark, f"{self.path}/{names[-1]}"
        )
        return names if all_committed else names[:-1]

    def next_batch_id(self) -> int:
        """Return the last merged batch ID plus one, or 0 for an empty table."""
        names = self._names()
        return int(names[-1].partition("-")[0]) + 1 if names else 0

    def parts(self) -> list[str]:
        """List the active part paths, oldest first, excluding those superseded by compaction."""
        active_parts: list[str] = []
        for name in self._names():
            active_parts[int(name.split("-")[1]) :] = [f"{self.path}/{name}"]
        return active_parts

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch with one row per key. An already processed `batch_id` is skipped."""
        next_id = self.next_batch_id()
        resolved_id = next_id if batch_id is None else batch_id
        if resolved_id < next_id:
            return
        parts = self.parts()
        n_retained = self._count_to_keep(parts)
        if to_compact := parts[n_retained:]:
            df = self.combine(self.spark.read.parquet(*to_compact).unionByName(df))
        if not storage.exists(self.spark, f"{self.path}/{LAYOUT_FILE}"):
            storage.write_json(self.spark, self.layout, f"{self.path}/{LAYOUT_FILE}")
        storage.write_new(df, f"{self.path}/{resolved_id:012d}-{n_retained}")

    def read(self, fallback_schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot, one row per key. Later merges do not affect the result.

        Before the first merge, return an empty DataFrame if `fallback_schema` is given, else raise.
        """
        parts = self.parts()
        if not parts and fallback_schema is None:
            raise FileNotFoundError(f"Nothing has been merged into {self.path}.")
        if not parts:
            return self.spark.createDataFrame([], fallback_schema)
        stored_df = self.spark.read.parquet(*parts)
        return stored_df if len(parts) == 1 else self.combine(stored_df)

    def _count_to_keep(self, parts: Sequence[str]) -> int:
        """Return how many of the oldest parts to exclude from compaction.

        Compaction starts at the first part no larger than all newer parts combined, or else at
        the newest part, so large parts are rarely rewritten.
        """
        if len(parts) < self.max_parts:
            return len(parts)
        sizes = [storage.size_in_bytes(self.spark, part) for part in parts]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(candidate_indices, len(parts) - 1)


class UpsertTable:
    """A table that applies batches of upserts and deletes by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        layout = {"kind": "upserts", "keys": list(keys)}
        self._table = MergeTable(
            spark,
            path,
            lambda df: latest_per_key(df, keys, ["_batch"]),
            layout,
            max_parts,
        )

    def upsert(self, df: DataFrame, delete: str = "false") -> None:
        """Upsert a batch with one row per key. Rows matching `delete` become tombstones."""
        batch_id_col = lit(self._table.next_batch_id()).cast("bigint")
        metadata_columns = {
            "_batch": batch_id_col,
            "_deleted": expr(f"({delete}) IS TRUE"),
        }
        self._table.merge(df.withColumns(metadata_columns))

    def read(self, fallback_schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot; see `MergeTable.read`."""
        return drop_tombstones_and_metadata(self._table.read(fallback_schema))


def totals_table(spark: SparkSession, path: str, keys: Sequence[str]) -> MergeTable:
    """Return a table that accumulates counts and sums per key across batches."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return aggregate(
            df, keys, **{name: f"sum({name})" for name in df.drop(*keys).columns}
        )

    return MergeTable(spark, path, sum_by_key, {"kind": "totals", "keys": list(keys)})
