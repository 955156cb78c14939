"""Reconstruct conversations from event logs and render them as training text."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.operators.frames import aggregate, with_columns, require_columns
from hashmark.operators.ordering import with_running_aggregates
from hashmark.operators.prefilter import Sieve
from hashmark.workspace import stage

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
TURNS_PER_PART = 256
MESSAGES_PER_CHUNK = 4096

_MAX_BIGINT = (1 << 63) - 1
_TURN_SORT_KEY = f"coalesce(bigint(turn), {_MAX_BIGINT})"
_CHARS_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 10_000
# Log record fields, in order: conv_id, part, piece, seq, turn, message_id, kind, role, text.
_PIECE = itemgetter(0, 1, 2)
_MESSAGE = itemgetter(0, 1, 4, 5)
_DELIVERY = itemgetter(3, 4, 5)
_RENDERED_SCHEMA = """conv_id bigint, part bigint, piece bigint, n_turns bigint, text string,
    loss_spans array<struct<start bigint, end bigint>>"""
_AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint"""


class ChatTemplate:
    """Renders each turn as opening marker, role, separator, text, closing marker and newline.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every marker. The escaping is reversible and guarantees that the only markers in
    the output are those written by the template.
    """

    def __init__(
        self,
        opening: str = "<turn>",
        separator: str = "<say>",
        closing: str = "</turn>",
        learned_role: str = "assistant",
    ) -> None:
        markers = (opening, separator, closing)
        prefix = opening[:1]
        if len(set(markers)) < 3 or any(
            len(marker) < 2 or marker.rfind(prefix) != 0 or "\\" in marker
            for marker in markers
        ):
            raise ValueError(
                "Markers must differ, and start with a character found only there."
            )
        self.opening, self.separator, self.closing = markers
        self.learned_role = learned_role
        suffix_pattern = "|".join(re.escape(marker[1:]) for marker in markers)
        self._control = re.compile(rf"\\|{re.escape(prefix)}(?={suffix_pattern})")
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)) + "\n", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape backslashes and template markers in `text`."""
        return self._control.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse the escaping applied by `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs and return the text and the loss spans for `learned_role`."""
        lines, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role == self.learned_role:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            lines.append(f"{header}{body}{self.closing}\n")
            offset += len(lines[-1])
        return "".join(lines), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse rendered text back into (role, text) pairs."""
        turns = self._turn.findall(rendered)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


DEFAULT_TEMPLATE = ChatTemplate()


@dataclass
class _Message:
    role: str = ""
    chunks: list[str] = field(default_factory=list)
    is_deleted: bool = False

    def apply(self, kind: str, role: str | None, text: str) -> None:
        self.role = role or self.role
        if kind == "delta":
            self.chunks.append(text)
        else:
            self.chunks, self.is_deleted = [text], kind == "delete"


def _replay_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Replay events sorted by `seq` and return the role and text of each non-deleted message."""
    messages: dict[tuple, _Message] = {}
    for (_, turn, message_id), deliveries in groupby(events, _DELIVERY):
        *_, kind, role, text = next(deliveries)
        messages.setdefault((turn, message_id), _Message()).apply(kind, role, text)
    final_messages = (
        (turn, message.role, "".join(message.chunks))
        for (turn, _), message in messages.items()
        if not message.is_deleted
    )
    return [(role, text) for _, role, text in sorted(final_messages)]


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_batches(
    records: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, n_chars = [], 0
    for record in records:
        pending.append(record)
        n_chars += sum(len(value) for value in record if isinstance(value, str))
        if n_chars >= _CHARS_PER_BATCH or len(pending) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*pending)), schema=schema)
            pending, n_chars = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema=schema)


def _map_partition_records(
    df: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply `transform` to each partition's records, buffering one bounded batch at a time."""
    return df.mapInArrow(
        lambda batches: _iter_batches(
            transform(_iter_records(batches)), to_arrow_schema(schema)
        ),
        schema,
    )


def _prepare_event_log(
    events: DataFrame, turns_per_part: int, messages_per_piece: int
) -> DataFrame:
    """Filter to supported event kinds and select the normalized columns in sort key order."""
    require_columns(events, EVENT_COLUMNS)
    if min(turns_per_part, messages_per_piece) < 1:
        raise ValueError(
            "A part must cover at least one turn, and a piece one message."
        )
    return events.selectExpr(
        *(
            "bigint(conv_id) AS conv_id",
            f"{_TURN_SORT_KEY} div {turns_per_part:d} AS part",
            "0L AS piece",
        ),
        *(
            f"coalesce(bigint(seq), {_MAX_BIGINT}) AS seq",
            f"{_TURN_SORT_KEY} AS turn",
            "message_id",
        ),
        *(
            "string(kind) AS kind",
            "string(role) AS role",
            "coalesce(string(text), '') AS text",
        ),
    ).where(col("kind").isin("message", "delta", "edit", "regenerate", "delete"))


def _compact_event_log(event_log: DataFrame) -> DataFrame:
    """Compact the log to one event per non-deleted message, replaying one message at a time."""
    message_key = ["conv_id", "turn", "message_id"]

    def compact_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, part, turn, message_id), message_events in groupby(
            records, _MESSAGE
        ):
            for role, text in _replay_events(message_events):
                yield conv_id, part, 0, 0, turn, message_id, "message", role, text

    sorted_log = event_log.repartition(*message_key).sortWithinPartitions(
        *message_key, *event_log.columns
    )
    return _map_partition_records(sorted_log, compact_partition, event_log.schema)


def _assign_chunks(event_log: DataFrame, messages_per_piece: int) -> DataFrame:
    """Assign a chunk number (`piece`) within parts that exceed `messages_per_piece` events."""
    part_key = ["conv_id", "part"]
    oversized_filter = Sieve.of(
        aggregate(event_log, part_key, n="count(*)").where(f"n > {messages_per_piece}"),
        part_key,
    )
    if oversized_filter.words.isEmpty():
        return event_log
    messages = stage(_compact_event_log(oversized_filter.caught(event_log)))
    sort_columns = ["turn", "role", "text", "message_id"]
    numbered = with_running_aggregates(
        messages, part_key, sort_columns, place=("sum", "1")
    )
    chunked = with_columns(numbered, piece=f"place div {messages_per_piece:d}").drop(
        "place"
    )
    return oversized_filter.passed(event_log).unionByName(chunked)


def _render_event_log(event_log: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        for key, chunk_events in groupby(records, _PIECE):
            turns = _replay_events(chunk_events)
            yield *key, len(turns), *template.render(turns)

    sorted_log = event_log.repartition("conv_id", "part", "piece").sortWithinPartitions(
        *event_log.columns
    )
    return _map_partition_records(
        sorted_log, render_partition, StructType.fromDDL(_RENDERED_SCHEMA)
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
    messages_per_piece: int = MESSAGES_PER_CHUNK,
) -> DataFrame:
    """Replay an event log with the `EVENT_COLUMNS` and render the final messages.

    Messages are keyed by `conv_id`, `turn` and `message_id`, and events are applied in `seq` order.
    An event of `kind` 'message', 'edit' or 'regenerate' replaces the text, 'delta' appends to it
    and 'delete' removes the message. Events with any other or a null kind are ignored.

    Returns `conv_id`, `part`, `piece`, `n_turns`, the rendered `text` and its `loss_spans` as code
    point offsets. Ordering the rows by `part` and `piece` gives the full conversation, so no task
    has to hold it in memory. A part covers `turns_per_part` turn numbers. If duplicate or null
    turn numbers make it too large, it is split into chunks of `messages_per_piece` messages,
    numbered by `piece`. Only these oversized parts are shuffled more than once.

    Null texts and roles become empty strings, and long texts are not truncated. Null turns and
    sequence numbers sort last, and a null `conv_id` is treated as a regular key. When events of a
    message share a `seq`, only the first by kind, role and text is applied, which deduplicates
    redeliveries. Messages within a turn are sorted by role and text. Extra columns are ignored,
    and empty input produces empty output.
    """
    event_log = _prepare_event_log(events, turns_per_part, messages_per_piece)
    return _render_event_log(_assign_chunks(event_log, messages_per_piece), template)


def audit_chats(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
    messages_per_piece: int = MESSAGES_PER_CHUNK,
) -> DataFrame:
    """Render an event log as `format_chats` does, then parse and checksum each conversation.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Only conversations that may span
    multiple chunks are shuffled again, so that their chunks can be hashed incrementally in order.
    """

    def audit_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, chunks in groupby(records, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for *_, text, spans in chunks:
                turns = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[s["start"] : s["end"]]) for s in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                n_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    event_log = _prepare_event_log(events, turns_per_part, messages_per_piece)
    conv_stats = aggregate(
        event_log, ["conv_id"], has_parts="any(part != 0)", n="count(*)"
    )
    multi_chunk_filter = Sieve.of(
        conv_stats.where(f"has_parts OR n > {messages_per_piece}"), ["conv_id"]
    )
    single_chunk = _render_event_log(multi_chunk_filter.passed(event_log), template)
    multi_chunk = _render_event_log(
        _assign_chunks(multi_chunk_filter.caught(event_log), messages_per_piece),
        template,
    )
    sorted_chunks = multi_chunk.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return _map_partition_records(
        single_chunk.union(sorted_chunks),
        audit_partition,
        StructType.fromDDL(_AUDIT_SCHEMA),
    )
