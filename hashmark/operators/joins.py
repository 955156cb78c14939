"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hashmark.functions.quoting import identifier
from hashmark.workspace import create_literal_df

# Keys with fewer rows are not worth salting, however small the table.
MIN_ROWS_PER_SALT = 256
# Enough hash slots that one without a hot key stays well below the average rows per task.
SLOTS_PER_TASK = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _hash(columns: Sequence[str]) -> Column:
    return xxhash64(*map(identifier, columns))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for each key with more rows than an average shuffle partition.

    There cannot be more hot keys than shuffle partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.select(_hash(keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts_df.orderBy(desc("count")).limit(n_partitions + 1).collect()
    )
    rows_per_salt = max(top_counts.pop(None, 0) / n_partitions, MIN_ROWS_PER_SALT)
    return [
        (key, math.ceil(count / rows_per_salt))
        for key, count in top_counts.items()
        if count > rows_per_salt
    ]


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key fits in a single task and rows with hot keys.

    Rows are counted per hash slot, so the aggregation does not grow with key cardinality. The few
    keys that share a slot with a hot key are also treated as hot. If there are no hot keys, the
    second DataFrame scans no data.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.withColumn(
        "_slot", pmod(_hash(keys), lit(SLOTS_PER_TASK * n_partitions))
    )
    hot_slot_hashes = [
        slot_hash for slot_hash, _ in _find_hot_keys(hashed_df, ["_slot"])
    ]
    is_hot = _hash(["_slot"]).isin(hot_slot_hashes) if hot_slot_hashes else lit(False)
    return hashed_df.filter(~is_hot).drop("_slot"), hashed_df.filter(is_hot).drop(
        "_slot"
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    The lookup is broadcast if it is small enough. Otherwise the keys of `df` are counted, hot keys
    are salted by a hash of `salt_columns`, and only their lookup rows are replicated. This does not
    depend on adaptive query execution (AQE). The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    hot_keys = [] if df.isStreaming else _find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    hot_keys_df = broadcast(
        create_literal_df(df.sparkSession, hot_keys, "_hot bigint, _pieces bigint")
    )
    n_salts = coalesce("_pieces", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(hot_keys_df, _hash(keys) == col("_hot"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot", "_pieces")

    salted_df = add_salt(df, pmod(_hash(salt_columns), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
