"""Conversation repair against a search through all edits."""

import hashlib
import itertools
import random
import re

from tenderlake.llm import repair

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def _all_repairs(turns, inserts):
    """(cost, audit) of every way to edit ``turns`` into a sound conversation with at most ``inserts`` new turns."""

    def edits(i, left):
        if left:
            for role in "ua":
                yield from (((5, "I", role), *rest) for rest in edits(i, left - 1))
        if i == len(turns):
            yield ()
            return
        initial, fault = turns[i]
        ways = [(2, "D", "")]
        if fault in (repair.SOUND, repair.CUT_OFF):
            extra = 5 * (fault == repair.CUT_OFF)
            ways += [(extra, "K", initial or " "), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        for way in ways:
            yield from ((way, *rest) for rest in edits(i + 1, left))

    for found in edits(0, inserts):
        if re.fullmatch(r"(s?(ua)+)?", "".join(e[2] for e in found)):
            yield sum(e[0] for e in found), "".join(e[1] for e in found)


def test_parse_finds_the_cheapest_repair():
    rng = random.Random(5)
    cases = [[(i, f)] for i in "suax " for f in range(4)]
    cases += [[(rng.choice("suuuaaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 5))] for _ in range(250)]
    for turns in cases:
        assert repair.parse(turns) == min(_all_repairs(turns, 2)), turns


def test_long_conversations_stay_linear():
    turns = [("u", 0)] * 50_001
    cost, audit = repair.parse(turns)
    assert cost == 25_002 and len(audit) == 50_001 and audit[:3] == "DKR"


def _plain(rows):
    """The report of one conversation, written plainly; ``rows`` are (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns, counts, seen = [], [0, 0, 0, 0], set()
    for _, role, text in rows:
        full = text.rstrip(" \t\n\v\f\r")
        fault = 1 if not full else 2 if (role, text) in seen else 3 if full[-1] not in ".!?" else 0
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role[:1], fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit = min(_all_repairs(turns, 1))
    kept, left = [], iter(rows)
    for edit in audit:
        row = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        after_user = bool(kept) and kept[-1].startswith("u")
        kept.append(f"{row[1] if edit == 'K' else 'assistant' if after_user else 'user'}:{row[2]}")
    return gaps, counts[1], counts[2], counts[3], illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_report_matches_a_plain_version(spark):
    """Turns made up for the test: lost, empty, repeated and cut off ones, odd roles and NULLs."""
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", None, "Ends well. \n", "é" * 3000 + ".", "日本。", "a\x0b"]
    chats = {c: [(rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for c in [None, *range(60)]}
    rows = [(c, *r, "extra") for c, chat in chats.items() for r in chat]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, position string").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df).collect()}
    assert got == {c: _plain(chat) for c, chat in chats.items()}
    assert repair.repair_report(df.limit(0)).count() == 0
