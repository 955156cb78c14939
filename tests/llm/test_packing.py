"""Test sequence packing against a per-window deficit round-robin simulation, and check round trips."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import packing
from hashmark.llm.packing import assemble_sequences, pack
from hashmark.llm.round_robin import RoundRobinSchedule
from hashmark.llm.tokenizing import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.llm.test_tokenizing import BY_BYTES, load_reference_encoder

WEIGHT_SCALE = 2**32


def simulate_token_positions(lengths, weights, window, granule):
    """Simulate deficit round-robin and return each queue's token positions in the output stream."""
    positions = [[] for _ in lengths]
    deficits = [0] * len(lengths)
    n_emitted = 0
    while active_queues := [
        queue
        for queue, emitted in enumerate(positions)
        if len(emitted) < lengths[queue]
    ]:
        capacity = window - n_emitted % window
        for turn, queue in enumerate(active_queues):
            share = Fraction(
                weights[queue], sum(weights[other] for other in active_queues[turn:])
            )
            credit = deficits[queue] + capacity * round(share * WEIGHT_SCALE)
            n_granules, deficits[queue] = divmod(credit, granule * WEIGHT_SCALE)
            count = min(
                n_granules * granule, capacity, lengths[queue] - len(positions[queue])
            )
            positions[queue] += range(n_emitted, n_emitted + count)
            n_emitted = n_emitted + count
            capacity = capacity - count
    return positions


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    queues=st.lists(
        st.tuples(st.integers(1, 300), st.integers(1, 60)), min_size=1, max_size=6
    ),
    granule=st.sampled_from([1, 4]),
    share=st.floats(0, 0.99),
)
def test_schedule_matches_simulation_from_any_start_offset(queues, granule, share):
    lengths, weights = zip(*queues)
    schedule = RoundRobinSchedule(lengths, list(map(Fraction, weights)), 16, granule)
    for queue, expected in enumerate(
        simulate_token_positions(lengths, weights, 16, granule)
    ):
        token_indices = np.arange(int(share * lengths[queue]), lengths[queue])
        positions, windows, offsets = schedule.turns(
            queue, int(token_indices[0]), lengths[queue]
        ).T
        turn = np.searchsorted(positions, token_indices, "right") - 1
        stream_positions = (
            16 * windows[turn] + offsets[turn] + token_indices - positions[turn]
        )
        assert stream_positions.tolist() == expected[token_indices[0] :]


def test_edge_case_documents_round_trip_without_gaps_regardless_of_partitioning(
    spark, monkeypatch
):
    rows = make_edge_case_documents()
    encode = load_reference_encoder(BY_BYTES)
    pieces = pack(documents(spark, rows), tokenizer_file(BY_BYTES), [5, 2, 1]).collect()
    stream, tokens_by_doc = [], defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids, doc_tokens = (
            np.frombuffer(piece.ids, "<u4").tolist(),
            tokens_by_doc[piece[0], *piece[-2:]],
        )
        assert divmod(len(stream), 1024) == (piece.sequence_id, piece.offset)
        assert (len(doc_tokens), len(ids)) == (piece.start, piece.length)
        assert (
            0 < piece.length <= min(1024 - piece.offset, piece.doc_tokens - piece.start)
        )
        stream += ids
        doc_tokens += ids
    expected = Counter((doc_id, *encode(text or ""), 0) for doc_id, text, *_ in rows)
    assert Counter((key[0], *ids) for key, ids in tokens_by_doc.items()) == expected

    monkeypatch.setattr(packing, "STRETCH_TOKENS", 300)
    repacked_df = pack(
        documents(spark, rows[::-1], 5), tokenizer_file(BY_BYTES), [5, 2, 1]
    )
    assert_same_rows(repacked_df.collect(), pieces)
    sequences = sorted(assemble_sequences(repacked_df, pad_id=-1).collect())
    assert [n for row in sequences for n in row.input_ids] == stream + [-1] * (
        -len(stream) % 1024
    )


def test_windows_match_target_proportions_until_a_source_is_exhausted(spark):
    rows = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(60)]
    weights = {"a": 0.7, "b": 0.2, "c": 0.1}
    pieces = pack(
        documents(spark, rows), tokenizer_file(BY_BYTES), weights, window=64
    ).toPandas()
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum"
    ).dropna()[:-1]
    assert len(token_counts) > 100
    for source, weight in weights.items():
        deviation = token_counts[source] - 64 * weight
        assert max(deviation.abs().max(), deviation.cumsum().abs().max()) < 2


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces = pack(
        documents(spark, [(1, "a"), (2, None), (3, "")]), tokenizer_file(BY_BYTES)
    )
    assert sorted(assemble_sequences(pieces).first().input_ids) == [0, 0, 0, 64]


def test_empty_input_returns_no_pieces_and_missing_source_weight_raises(spark):
    assert pack(documents(spark, []), tokenizer_file(BY_BYTES)).collect() == []
    with pytest.raises(ValueError, match="positive weight"):
        pack(
            documents(spark, [(1, "a", "en", "web")]),
            tokenizer_file(BY_BYTES),
            {"books": 1},
        )
