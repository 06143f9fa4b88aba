"""Chat transcripts rebuilt from event logs and formatted for training.

Applications log a conversation as events: pieces of a reply as they are
streamed, later edits, and regenerations. Events are partitioned by
conversation, sorted by message and sequence, and folded in one pass into final
messages; each is rendered at once, so a task holds one message at a time,
however long the conversation.

A rendered message is ``<|role|>``, a line feed, the text, ``<|end|>`` and a
line feed. Control strings inside a text get a backslash after their first
character (and backslashes are doubled), so a text can neither end its turn nor
start another, and reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FORMATTED = "conv_id bigint, message bigint, role string, formatted string, loss_start bigint, loss_end bigint"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)

#: Openings of this template's marks and of those that common chat models react to.
_CONTROL = re.compile(r"<(?=\||/?s>|<SYS>>|</SYS>>|start_of_turn>|end_of_turn>)|\[(?=/?INST\])", re.IGNORECASE)
_MESSAGE = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
#: Stands for a bar in the name of a role.
_BAR = "\ue07c"


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """What was given to ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted message, and where its text starts and ends in it."""
    head = f"<|{escape(role).replace('|', _BAR)}|>\n"
    body = escape(text)
    return f"{head}{body}<|end|>\n", len(head), len(head) + len(body)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each message in a formatted text."""
    return [(unescape(m[1].replace(_BAR, "|")), unescape(m[2])) for m in _MESSAGE.finditer(formatted)]


def fold(events: Iterator[tuple]) -> Iterator[tuple[int, int, str, str]]:
    """Final (conversation, message, role, text) from events in order.

    An event is (conversation, message, sequence, kind, role, text). ``delta``
    appends, ``edit`` replaces the text so far, ``regenerate`` discards it;
    unknown kinds change nothing. A sequence number that comes again within its
    message is a repeated delivery and is skipped. NULL texts are empty.
    """
    now, role, parts, seen = None, "", [], object()
    for conv, message, sequence, kind, said_by, text in events:
        if (conv, message) != now:
            if now is not None:
                yield *now, role, "".join(parts)
            now, role, parts, seen = (conv, message), "", [], object()
        if sequence == seen:
            continue
        seen, role = sequence, said_by or role
        if kind in ("edit", "regenerate"):
            parts = []
        if kind in ("delta", "edit"):
            parts.append(text or "")
    if now is not None:
        yield *now, role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for a in range(0, batch.num_rows, 1000):
            yield from zip(*[c.to_pylist() for c in batch.slice(a, 1000).columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(x) for x in row if isinstance(x, str))
        if size > chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def format_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per final message, formatted; a conversation's text is its rows joined by ``message``.

    ``events`` has conv_id, message, sequence, kind, role and text; other
    columns are ignored. ``loss_start`` and ``loss_end`` mark the characters of
    ``formatted`` that a model learns from: the texts of ``trained_role``; they
    are equal for other roles. An empty log gives no rows. Rows without conv_id
    form one conversation.
    """
    schema = _schema(FORMATTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[tuple]:
            for conv, message, role, text in fold(_rows(batches)):
                formatted, start, end = render(role, text)
                yield conv, message, role, formatted, start, end if role == trained_role else start

        yield from _batches(messages(), schema)

    return (
        events.select("conv_id", "message", "sequence", "kind", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "sequence")
        .mapInArrow(run, FORMATTED)
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text reads back as.

    Turns and the text under the loss mask are parsed from ``formatted`` and
    hashed as they pass, so no conversation is held whole.
    """
    schema = _schema(DIGESTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            now, first = None, True
            for conv, _, _, text, start, end in _rows(batches):
                if first or conv != now:
                    if not first:
                        yield now, n, turns.hexdigest(), learned, loss.hexdigest(), chars
                    now, first = conv, False
                    n, learned, chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, said in parse(text):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode())
                masked = unescape(text[start:end])
                loss.update(masked.encode())
                learned += len(masked)
                chars += len(text)
            if not first:
                yield now, n, turns.hexdigest(), learned, loss.hexdigest(), chars

        yield from _batches(conversations(), schema)

    return (
        formatted.select("conv_id", "message", "role", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "message")
        .mapInArrow(run, DIGESTS)
    )
