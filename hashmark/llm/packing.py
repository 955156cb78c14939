"""Pack documents into training sequences that each mix the sources in fixed proportions."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from hashmark.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    run_offsets,
    sorted_distinct,
    slice_text_batches,
)
from hashmark.llm.round_robin import RoundRobinSchedule
from hashmark.llm.texts import select_id_and_text
from hashmark.llm.tokenizing import SharedTokenizer
from hashmark.llm.weights import SOURCE, Weights, get_source_sizes, resolve_weights
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.ordering import over, with_running_aggregates
from hashmark.workspace import create_literal_df, stage

WINDOW = 1024
# Capped because the schedule stores every queue's state each time a queue is exhausted.
MAX_SOURCES = 2_000
# Approximate tokens per queue chunk (`stretch`), so that no task holds an entire source.
STRETCH_TOKENS = 1 << 17

_PIECES = """doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,
    sequence_id bigint, offset bigint, source string, queue_position bigint"""


def _tokenize_documents(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Tokenize documents using the narrowest id type that fits. `doc_tokens` includes EOS."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = tokenizer.encoder().encode(batch["text"])
            yield (
                batch.drop_columns("text")
                .append_column("doc_tokens", pa.array(np.diff(offsets) + 1))
                .append_column("ids", to_binary_array(ids, offsets))
            )

    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    return select_id_and_text(docs, SOURCE).mapInArrow(encode_batches, schema)


def _assign_queue_offsets(
    tokenized: DataFrame, source_sizes: dict[str | None, int], seed: int
) -> DataFrame:
    """Assign each document a `queue` and token offset in it, grouped by chunk (`stretch`)."""
    chunk_counts = [-(-size // STRETCH_TOKENS) for size in source_sizes.values()]
    queues = create_literal_df(
        tokenized.sparkSession,
        zip(
            source_sizes,
            range(len(source_sizes)),
            lengths_to_offsets(chunk_counts).tolist(),
            chunk_counts,
        ),
        "name string, queue int, first_stretch bigint, n_stretches bigint",
    )
    hashed = with_columns(
        tokenized.join(broadcast(queues), expr("source <=> name")),
        draw=f"shiftrightunsigned(xxhash64({seed:d}L, doc_id), 12)",
    )
    chunked = with_columns(
        hashed, stretch=f"first_stretch + floor(draw / {1 << 52}D * n_stretches)"
    )
    chunk_sizes = stage(
        aggregate(chunked, ["queue", "stretch"], tokens="sum(doc_tokens)")
    )
    chunk_offsets = with_running_aggregates(
        chunk_sizes, ["queue"], ["stretch"], ahead=("sum", "tokens")
    )
    preceding_tokens_sql = (
        f"sum(doc_tokens) {over(['stretch'], ['draw', 'doc_id', 'ids'], 'UNBOUNDED')}"
    )
    joined = chunked.join(
        chunk_offsets.select("stretch", "ahead").hint("shuffle_hash"), "stretch"
    )
    return (
        with_columns(
            joined, queue_position=f"ahead + coalesce({preceding_tokens_sql}, 0)"
        )
        .sortWithinPartitions("stretch", "draw", "doc_id", "ids")
        .select("stretch", "queue", "queue_position", *tokenized.columns)
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobinSchedule, eos_id: int
) -> pa.RecordBatch:
    """Split consecutive documents of one queue at document and round-robin turn boundaries."""
    positions = docs["queue_position"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    start = int(positions[0])
    stop = int(positions[-1] + sizes[-1])
    data = to_bytes_and_offsets(docs["ids"])[0]
    doc_ends = np.cumsum(sizes - 1)
    stored_ids = data.view("uint16" if len(data) == 2 * doc_ends[-1] else "uint32")
    ids = np.insert(stored_ids.astype("<u4"), doc_ends, eos_id)

    turn_starts, sequence_ids, offsets = schedule.turns(
        docs["queue"][0].as_py(), start, stop
    ).T
    boundaries = sorted_distinct(np.concatenate([positions, turn_starts[1:], [stop]]))
    piece_starts = boundaries[:-1]
    doc_idx = np.searchsorted(positions, piece_starts, "right") - 1
    turn_idx = np.searchsorted(turn_starts, piece_starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_starts - positions[doc_idx],
            "length": np.diff(boundaries),
            "ids": to_binary_array(ids, boundaries - start),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids[turn_idx],
            "offset": offsets[turn_idx] + piece_starts - turn_starts[turn_idx],
            "source": docs["source"].take(doc_idx),
            "queue_position": positions[doc_idx],
        }
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    weights: Weights | None = None,
    window: int = WINDOW,
    granule: int = 1,
    eos_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of `window` tokens by deficit round-robin over sources.

    Each source is a queue of its documents in a seeded order, each followed by `eos_id`. Every
    sequence reads from the queues in proportion to `weights` (by default their token counts), and
    rounding deficits carry over to the next sequence. An exhausted queue's share is redistributed
    to the others. Only the last sequence can be short. Queues emit multiples of `granule` tokens,
    so a larger value gives longer pieces, with proportions that even out over several sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, the `ids` as little-endian 32-bit integers, its `sequence_id` and `offset` in that
    sequence, and the document's `source` and `queue_position`. The result does not depend on the
    input partitioning.

    A null or empty text yields only the EOS token, and a long one spans as many sequences as
    needed. The null source is a queue like any other. Rows with a null or duplicate `doc_id` are
    all packed, and are distinguished by source and queue position. Other columns are ignored.
    Empty input gives an empty result.
    """
    spark = docs.sparkSession
    tokenized = stage(
        _tokenize_documents(docs, SharedTokenizer.read(spark, tokenizer_path))
    )
    source_sizes = get_source_sizes(tokenized, "doc_tokens", MAX_SOURCES)
    shares = (
        resolve_weights(
            list(source_sizes), source_sizes if weights is None else weights
        )
        if source_sizes
        else []
    )
    if not all(shares):
        raise ValueError(
            "Every source needs a positive weight, as all documents are packed."
        )
    broadcast_schedule = spark.sparkContext.broadcast(
        cloudpickle.dumps(
            RoundRobinSchedule(list(source_sizes.values()), shares, window, granule)
        )
    )

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = cloudpickle.loads(broadcast_schedule.value)
        for batch in batches:
            for start, stop in pairwise(run_offsets(batch["stretch"].to_numpy())):
                yield _split_into_pieces(
                    batch.slice(start, stop - start), schedule, eos_id
                )

    return _assign_queue_offsets(tokenized, source_sizes, seed).mapInArrow(
        split_chunks, _PIECES
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `input_ids`, `n_tokens` before padding, and piece offsets.

    A short sequence is padded to `window` tokens, unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def pad_sequences(packed: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(packed)
        lengths = np.diff(offsets) // 4
        pad_lengths = np.where(lengths & (lengths - 1), window - lengths, 0)
        ids = np.insert(
            data.view("<i4"), np.repeat(offsets[1:] // 4, pad_lengths), pad_id
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths + pad_lengths), ids)

    sorted_pieces_sql = "array_sort(collect_list(struct(offset, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], n_tokens="sum(length)", pieces=sorted_pieces_sql
    )
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids))"
    )
    return sequences.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("input_ids"),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
    )
