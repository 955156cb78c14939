"""Convert texts to word shingle sets, sorted by ascending document frequency.

Frequencies are counted across the corpus without shuffling one row per shingle. Texts are
partitioned into blocks and the hash space into shards. Each block pre-aggregates its shingle counts
into one packed list per shard, so even a shingle that appears in every text costs only one entry
per block. Shards return only shingles that appear in multiple texts. The rest cannot be part of any
intersection, so they only contribute to the set size.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from hashmark.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    count_by_segment,
    lengths_to_offsets,
    run_offsets,
    sorted_distinct,
    split_words,
    slice_text_batches,
    hash_words,
)
from hashmark.operators.frames import with_columns

BLOCK_BYTES = 8 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A shingle ID is its grade (log-scale frequency bucket) followed by this many bits of its hash.
_HASH_BITS = 56
_GRADES_PER_DOUBLING, _TOP_GRADE = 4, 127


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    window_hashes = word_hashes[: max(len(word_hashes) - shingle_size + 1, 0)].copy()
    for step in range(1, shingle_size):
        window_hashes ^= window_hashes >> 29
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += word_hashes[step : step + len(window_hashes)]

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= shingle_size:
            return sorted_distinct(window_hashes[start : stop - shingle_size + 1])
        text_hash = xxhash.xxh3_64_intdigest(word_hashes[start:stop].tobytes())
        return np.array([text_hash] if stop > start else [], "uint64")

    return [get_shingles(start, stop) for start, stop in pairwise(offsets.tolist())]


def _shingle_block(block: pa.Table, shingle_size: int) -> list[np.ndarray]:
    batches = slice_text_batches(block.to_batches())
    return [
        shingles
        for batch in batches
        for shingles in compute_shingle_sets(batch["text"], shingle_size)
    ]


def _unpack(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(
        column.cast(pa.large_binary()).combine_chunks()
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _count_block_shingles(
    block: pa.Table, shingle_size: int, shard_bits: int
) -> pa.Table:
    """Count a block's shingles, keyed by the hash's shard bits plus a 32-bit fingerprint.

    Key collisions are harmless: they only overestimate the frequency of the colliding shingles.
    """
    keys = np.concatenate(_shingle_block(block, shingle_size)) >> (32 - shard_bits)
    keys.sort()
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    counts = np.diff(key_offsets)
    shard_offsets = run_offsets(keys >> 32)
    # Most counts are 1, so store only the others, each with its index in the shard's list.
    repeated_indices = np.flatnonzero(counts > 1)
    sparse_offsets = np.searchsorted(repeated_indices, shard_offsets)
    local_indices = repeated_indices - np.repeat(
        shard_offsets[:-1], np.diff(sparse_offsets)
    )
    return pa.table(
        {
            "shard": (keys[shard_offsets[:-1]] >> 32).astype("int64"),
            "block": np.full(len(shard_offsets) - 1, block["block"][0].as_py()),
            "fingerprints": to_binary_array(keys.astype("uint32"), shard_offsets),
            "places": to_binary_array(local_indices.astype("uint32"), sparse_offsets),
            "counts": to_binary_array(
                counts[repeated_indices].astype("uint32"), sparse_offsets
            ),
        }
    )


def _merge_shard_counts(shard: pa.Table) -> pa.Table:
    """Sum a shard's counts and return the frequency buckets of each block's shared shingles."""
    fingerprints, offsets = _unpack(shard["fingerprints"], "uint32")
    local_indices, sparse_offsets = _unpack(shard["places"], "uint32")
    counts = np.ones(len(fingerprints), "int64")
    sparse_counts, _ = _unpack(shard["counts"], "uint32")
    counts[local_indices + np.repeat(offsets[:-1], np.diff(sparse_offsets))] = (
        sparse_counts
    )

    sorted_keys = np.sort(
        fingerprints.astype("uint64") << 32 | np.arange(len(counts), dtype="uint64")
    )
    sort_order = sorted_keys.astype("uint32")
    key_offsets = run_offsets(sorted_keys >> 32)
    counts[sort_order] = np.repeat(
        np.add.reduceat(counts[sort_order], key_offsets[:-1]), np.diff(key_offsets)
    )

    is_shared = counts > 1
    frequency_buckets = np.minimum(
        np.log2(counts[is_shared]) * _GRADES_PER_DOUBLING, _TOP_GRADE
    )
    shared_offsets = lengths_to_offsets(count_by_segment(is_shared, offsets))
    return (
        shard.select(["block", "shard"])
        .append_column(
            "fingerprints", to_binary_array(fingerprints[is_shared], shared_offsets)
        )
        .append_column(
            "grades", to_binary_array(frequency_buckets.astype("uint8"), shared_offsets)
        )
        .filter(np.diff(shared_offsets) > 0)
    )


def _sort_block_shingles(
    block: pa.Table,
    frequencies: pa.Table,
    shingle_size: int,
    shard_bits: int,
    threshold: Fraction,
) -> pa.Table:
    frequencies = frequencies.sort_by("shard")
    fingerprints, offsets = _unpack(frequencies["fingerprints"], "uint32")
    shard_ids = np.repeat(frequencies["shard"].to_numpy(), np.diff(offsets)).astype(
        "uint64"
    )
    shared_keys = np.append(
        shard_ids << 32 | fingerprints, np.uint64(np.iinfo("uint64").max)
    )
    frequency_buckets = (
        _unpack(frequencies["grades"], "uint8")[0].astype("uint64") << _HASH_BITS
    )

    def get_shared_shingles(shingles: np.ndarray) -> np.ndarray:
        keys = shingles >> (32 - shard_bits)
        positions = np.searchsorted(shared_keys, keys)
        matched_indices = np.flatnonzero(shared_keys[positions] == keys)
        if (
            len(matched_indices) * threshold.denominator
            < len(keys) * threshold.numerator
        ):
            return shingles[:0]
        return np.sort(
            frequency_buckets[positions[matched_indices]]
            | shingles[matched_indices] >> (64 - _HASH_BITS)
        )

    shingle_sets = _shingle_block(block, shingle_size)
    shared_sets = list(map(get_shared_shingles, shingle_sets))
    list_offsets = lengths_to_offsets(list(map(len, shared_sets)))
    values = np.concatenate(shared_sets).view("int64")
    return (
        block.select(["doc_id", "digest"])
        .append_column("n_shingles", pa.array(map(len, shingle_sets), pa.int64()))
        .append_column("shared", pa.ListArray.from_arrays(list_offsets, values))
    )


def build_frequency_ordered_sets(
    texts: DataFrame,
    n_bytes: int,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each text's `n_shingles` and its `shared` shingles, sorted rarest first.

    `texts` must have `doc_id`, `digest` and `text` columns. `shared` is empty if a text shares too
    few shingles to reach `threshold` with any other text. `n_bytes` is the estimated total text
    size and only affects the number of blocks.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / block_bytes), 3 * parallelism)
    shard_bits = (n_blocks - 1).bit_length()
    # Both passes over the blocks reuse this shuffle.
    blocks = with_columns(
        texts, block=f"pmod(xxhash64(digest), {n_blocks})"
    ).repartition("block")
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, shingle_size, shard_bits),
        "shard bigint, block bigint, fingerprints binary, places binary, counts binary",
    )
    frequencies = partial_counts.groupBy("shard").applyInArrow(
        _merge_shard_counts,
        "block bigint, shard bigint, fingerprints binary, grades binary",
    )
    return (
        blocks.groupBy("block")
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(
            lambda block, block_frequencies: _sort_block_shingles(
                block, block_frequencies, shingle_size, shard_bits, threshold
            ),
            "doc_id bigint, digest binary, n_shingles bigint, shared array<bigint>",
        )
    )
