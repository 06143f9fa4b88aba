"""Repair of conversations whose turns are lost, empty, doubled, cut off or under the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. A generalised LR parser reads the turns with a graph-structured
stack over that grammar: each turn may be kept, given another role or deleted,
and turns may be inserted before it, at a cost each. Equal stack tops merge into
the one of the smallest (cost, audit), the audit being the initials of its edits
in order. The parser looks at a turn's role and fault only, so it holds some
hundred bytes per turn, and texts stream past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.chat import _batches, _rows, _schema

USER, ASSISTANT = "user", "assistant"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)

#: Shifts of the LR automaton of  chat: | pairs | s pairs   pairs: u a | pairs u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
#: How many states a complete pair takes off the stack, and where the parser goes on from what is below.
REDUCE = {3: 2, 7: 3}
GOTO = {0: 4, 1: 5}
ACCEPTING = {0, 4, 5}

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
MESSAGES = "conv_id bigint, position bigint, role string, text string, edit string"
DIGESTS = "conv_id bigint, repaired_sha256 string"
WHITE_SPACE = " \t\n\v\f\r"


@cache
def push(stack: tuple[int, ...], initial: str) -> tuple[int, ...] | None:
    """The stack after a turn whose role has this initial; None if none may follow."""
    state = SHIFT.get((stack[-1], initial))
    if state is None:
        return None
    stack = (*stack, state)
    if state in REDUCE:
        stack = stack[: -REDUCE[state]]
        stack = (*stack, GOTO[stack[-1]])
    return stack


def _inserted(tops: dict) -> dict:
    """``tops`` and what turns inserted now lead to: stack to (cost, (rank of the audit so far, initials since), trail)."""
    found, open_ = dict(tops), list(tops)
    while open_:
        stack = open_.pop()
        cost, (rank, since), trail = found[stack]
        for initial in "ua":
            after = push(stack, initial)
            way = (cost + INSERT, (rank, since + "I"), trail)
            if after and (after not in found or way[:2] < found[after][:2]):
                found[after] = way
                open_.append(after)
    return found


def parse(turns: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of turns given as (initial of the role, fault).

    Among equally cheap repairs, that of the smallest audit. Keep costs nothing,
    Rerole 1, Delete 2, Insert 5; blank and doubled turns must be deleted, and a
    truncated turn that stays costs 5 more.
    """
    # Stacks are merged by their top: all that may follow depends on it alone. Audits are compared by rank, as no
    # audit up to a turn begins another up to the same turn.
    tops = {(0,): (0, (0, ""), None)}
    for initial, fault in turns:
        merged: dict[int, tuple] = {}
        for stack, (cost, (rank, since), trail) in _inserted(tops).items():
            ways = [(stack, DELETE, "D")]
            if fault in (SOUND, CUT_OFF):
                extra = TRUNCATED if fault == CUT_OFF else 0
                ways += [(push(stack, initial), extra, "K"), (push(stack, "u") or push(stack, "a"), extra + REROLE, "R")]
            for after, price, edit in ways:
                if after:
                    way = (cost + price, (rank, since + edit), trail, after)
                    if after[-1] not in merged or way[:2] < merged[after[-1]][:2]:
                        merged[after[-1]] = way
        ranks = {key: i for i, key in enumerate(sorted({way[1] for way in merged.values()}))}
        tops = {after: (cost, (ranks[key], ""), (key[1], trail)) for cost, key, trail, after in merged.values()}
    cost, (_, since), trail = min((w for s, w in _inserted(tops).items() if s[-1] in ACCEPTING), key=itemgetter(0, 1))
    edits = [since]
    while trail:
        edits.append(trail[0])
        trail = trail[1]
    return cost, "".join(reversed(edits))


def apply(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(role, text, edit) of the repaired conversation; inserted turns have an empty text."""
    stack, turns = (0,), iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = USER if push(stack, "u") else ASSISTANT
        stack = push(stack, role[:1])
        yield role, text, edit


def ordered(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with position, initial and fault, conversations together and in order.

    The order is by turn (NULL first), then role, then text. A NULL role or text
    is one space. The first fault that holds counts: no text, role and text seen
    earlier, last character no full stop, exclamation or question mark.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("position"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", BLANK).when(F.col("seen") > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    )
    return (
        filled.repartition("conv_id")
        .withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("bigint"))
        .withColumn("seen", seen)
        .select("conv_id", "position", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.cast("bigint").alias("fault"))
        .sortWithinPartitions("conv_id", "position")
    )


def reports(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of the cheapest repair per conversation of ``ordered`` turns.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``illegal`` counts neighbours that may not follow each other.
    """
    schema = _schema(REPORT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                numbers, faults, illegal = [None, None, 0], [0] * 4, 0

                def seen() -> Iterator[tuple[str, int]]:
                    nonlocal illegal
                    before = None
                    for _, turn, initial, fault in rows:
                        if turn is not None and turn != numbers[1]:
                            numbers[:] = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
                        faults[fault] += 1
                        illegal += before is not None and before + initial not in ("su", "ua", "au")
                        before = initial
                        yield initial, fault

                cost, audit = parse(seen())
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
                yield conv, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], illegal, cost, audit

        yield from _batches(conversations(), schema)

    return turns.select("conv_id", "turn", "initial", "fault").mapInArrow(run, REPORT)


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The messages of the repaired conversations, by position, with the edit that each comes from.

    ``turns`` are ``ordered`` ones and ``found`` their ``reports``. Of each
    conversation, the audit comes first and the texts follow, one at a time.
    """
    schema = _schema(MESSAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                audit = next(rows)[3]
                for position, message in enumerate(apply(audit, ((r[2], r[3]) for r in rows)), 1):
                    yield conv, position, *message

        yield from _batches(messages(), schema)

    audits = found.select("conv_id", F.lit(0).cast("bigint").alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return (
        turns.select("conv_id", "position", "role", "text").unionByName(audits)
        .repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, MESSAGES)
    )


def digests(messages: DataFrame) -> DataFrame:
    """Per conversation, the SHA-256 of its ``role:text`` lines."""
    schema = _schema(DIGESTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                digest = hashlib.sha256()
                for i, (_, role, text) in enumerate(rows):
                    digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield conv, digest.hexdigest()

        yield from _batches(conversations(), schema)

    return (
        messages.select("conv_id", "position", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "position").drop("position").mapInArrow(run, DIGESTS)
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """``reports`` of ``turns`` with the digest of each repaired conversation.

    Conversations of which nothing stays have the digest of an empty text. An
    empty table gives no rows; rows without conv_id form one conversation; extra
    columns are ignored.
    """
    rows = ordered(turns)
    found = reports(rows)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    hashed = digests(repaired(rows, found)).withColumnRenamed("conv_id", "_conv")
    return found.join(hashed, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *found.columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )
