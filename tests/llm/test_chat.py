"""Test chat event replay against hand-written results, and template round trips. All turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.chat import ChatTemplate, audit_chats, format_chats
from hashmark.workspace import create_small_df

EVENT_SCHEMA = """conv_id bigint, turn bigint, message_id string, seq bigint, kind string, role string,
    text string"""
MARKERS = ["<turn>", "</turn>", "<say>", "[start]", "[end]"]
TEMPLATES = [ChatTemplate(), ChatTemplate("[start]", "[body]", "[end]")]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"\\<[/\n🏈", *MARKERS, "turn>", "assistant"])
).map("".join)


def make_events_df(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return (
        create_small_df(spark, shuffled, EVENT_SCHEMA)
        .selectExpr("*", "0 AS part")
        .repartition(3)
    )


@pytest.mark.parametrize("template", TEMPLATES)
@settings(deadline=None, database=None, derandomize=True)
@given(
    turns=st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT))
)
def test_turns_and_loss_spans_round_trip_with_embedded_markers(template, turns):
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    assert text.count(template.opening) == text.count(template.closing) == len(turns)
    loss_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, "q", 0, "message", "user", "Hallo"),
        (1, 1, "a", 1, "message", "assistant", None),
        (1, 1, "a", 2, "delta", None, "Wie bitte"),
        (1, 0, "q", 3, "edit", None, "Hello"),
        (1, 1, "a", 4, "regenerate", None, None),
        *[(1, 1, "a", 5, "delta", None, "Hi ")] * 2,
        (1, 1, "a", 6, "delta", None, "there"),
        (1, 1, "a", 6, "delta", None, "you"),
        (1, 1, "a", None, "delta", None, "!"),
        (1, 2, "x", 7, "message", "user", "Oops"),
        (1, 2, "x", 8, "delete", None, None),
        *[(1, 0, "q", 9, kind, None, "ignored") for kind in ("typing", None)],
        (None, None, None, None, "message", None, None),
        (None, 5, "b", 0, "message", "user", "b" * 300_000),
        (None, 5, "a", 0, "message", "user", "a"),
    ]
    parts = (
        format_chats(make_events_df(spark, events)).orderBy("conv_id", "part").collect()
    )
    assert [(part.conv_id, TEMPLATES[0].parse(part.text)) for part in parts] == [
        (None, [("user", "a"), ("user", "b" * 300_000)]),
        (None, [("", "")]),
        (1, [("user", "Hello"), ("assistant", "Hi there!")]),
    ]
    assert [parts[-1].text[start:end] for start, end in parts[-1].loss_spans] == [
        "Hi there!"
    ]


def test_splits_long_conversation_without_data_loss(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = [(["user", "assistant"][n % 2], f"🏈 {n} \\</turn>") for n in range(100)]
    events = [(7, n - 20, None, n, "message", *turn) for n, turn in enumerate(turns)]
    formatted_df = format_chats(make_events_df(spark, events), turns_per_part=8)
    assert formatted_df.count() > 10
    loss_text = "".join(text for _, text in turns[1::2])
    transcript_hash = digest("".join(f"{role}\n{text}\n" for role, text in turns))
    expected = (
        7,
        100,
        transcript_hash,
        len(loss_text),
        digest(loss_text),
        len(TEMPLATES[0].render(turns)[0]),
    )
    assert audit_chats(make_events_df(spark, events), turns_per_part=8).collect() == [
        expected
    ]


def test_splits_skewed_turns_into_bounded_pieces(spark):
    messages = [
        (n % 3, ["user", "assistant"][n % 2], f"text {n % 11}") for n in range(90)
    ]
    events = [
        (8, 0, "a", 0, "message", "user", "hi"),
        (None, 0, "gone", 0, "delete", None, None),
    ]
    for n, (turn, role, text) in enumerate(messages):
        steps = [
            ("message", role, "draft"),
            ("edit", None, text[:3]),
            ("delta", None, text[3:]),
        ]
        events += [(None, turn, str(n), seq, *step) for seq, step in enumerate(steps)]
    formatted_df = format_chats(make_events_df(spark, events), messages_per_piece=20)
    pieces = formatted_df.orderBy("conv_id", "part", "piece").collect()
    assert [piece.n_turns for piece in pieces] == [20, 20, 20, 20, 10, 1]
    expected_text, _ = TEMPLATES[0].render(
        (role, text) for _, role, text in sorted(messages)
    )
    assert "".join(piece.text for piece in pieces[:-1]) == expected_text
    split_df, unsplit_df = (
        audit_chats(make_events_df(spark, events), messages_per_piece=n)
        for n in (20, 999)
    )
    assert set(split_df.collect()) == set(unsplit_df.collect())


def test_empty_input_returns_no_rows_and_unsafe_markers_raise(spark):
    assert audit_chats(make_events_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate("### ", "#:", "#end")
