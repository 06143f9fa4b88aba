"""Personal data in texts, also where it is disguised.

Plain identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form. People also write them so that simple patterns miss them: with
look-alike letters, digits as words, or "name (at) host (dot) org". Small
transducers undo each disguise and keep, for each character they write, the
source characters it came from. The same detectors read the plain text that
results, and what they find is mapped back to spans of the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "struct<base:array<struct<kind:string,start:int,end:int>>,disguised:array<struct<kind:string,start:int,end:int>>>"

_DIGIT = re.compile("[0-9]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ backwards and forwards, as a search for the local part alone is quadratic in long words."""
    free, at = 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at)
        start = at
        if host:
            while start > free and text[start - 1] in _LOCAL_CHARS:
                start -= 1
        if start < at:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four numbers in each chain of dotted numbers."""
    for chain in _DOTTED.finditer(text):
        numbers = list(_DIGITS.finditer(text, *chain.span())) if "." in chain[0] else []
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            if all(len(n := x[0].lstrip("0")) < 4 and int(n or 0) <= 255 for x in four):
                yield four[0].start(), four[3].end()


_DIGITS = re.compile("[0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


_DETECTORS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails, "ip": _ips, "card": _cards, "phone": _phones,
}


def plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised identifiers, by start."""
    kinds = [k for k, sign in zip(KINDS, ("@", ".", "", "+"), strict=True) if sign in text]
    if not _DIGIT.search(text):
        kinds = [k for k in kinds if k == "email"]
    found = [(kind, *span) for kind in kinds for span in _DETECTORS[kind](text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# -- disguises

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁɡһԛԝАВЕКМНОРСТХІЈЅοναΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdghqwABEKMHOPCTXIJSovaABEZHIKMNOPTYX", strict=True))
#: Signs without width that break words apart.
INVISIBLE = "​‌‍⁠﻿­"
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}

_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_SPELLED = re.compile(rf"\b(?:{_WORD}|[0-9]+)(?:[ -]+(?:{_WORD}|[0-9]+)){{3,}}\b", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"({_WORD})|[0-9]+|[ -]+", re.IGNORECASE)
_AT, _DOT = r"(?:at|arroba)", r"(?:dot|punkt|punto|point)"
_BRACKETED = re.compile(rf"\s?[(\[{{<]\s?(?:({_AT}|@)|{_DOT}|\.)\s?[)\]}}>]\s?|(&#64;|&commat;)|&#46;|&period;", re.IGNORECASE)
_SPOKEN = re.compile(
    rf"(?<![\w.+-])[\w.+-]{{1,64}}( {_AT} (?=[\w-]*[a-z])|@)[\w-]{{1,63}}(?:(?: {_DOT} |\.)[\w-]{{1,63}})* {_DOT} [a-z]{{2,63}}\b",
    re.IGNORECASE,
)
#: Words that stand before "at" and the name of a site, not of a mailbox.
_BEFORE_SITES = "|".join(
    "look looks looked looking see seen visit visited find found read reading more us me it them him her you this that these those "
    "here there online live available hosted published posted listed shown described documented explained located sold buy "
    "bought order ordered shop start started register registered sign up out in on off is are was were be been and or not "
    "work works worked working stay arrive arrived meet download downloaded details information page pages site website "
    "article articles store everything anything something one all only now today again directly free".split()
)
#: A spoken "at" before a host with a plain last dot. "home.Then" is the end of a sentence, no host.
_SPOKEN_AT = re.compile(
    rf"(?<![\w.+-])(?!(?:{_BEFORE_SITES}) at )(?:[\w.+-]{{0,63}}\w {_AT} |[\w.+-]{{1,64}}@)[\w-]{{1,63}}(?:(?: {_DOT} |\.)[\w-]{{1,63}})*"
    r"\.(?!(?-i:[A-Z][a-z]))[a-z]{2,63}\b",
    re.IGNORECASE,
)
_AT_HOST = re.compile(rf" {_AT} [\w.-]+\.[a-z]")
_NUMBER = rf"(?:[0-9]+|(?:{_WORD})(?:[ -](?:{_WORD})){{0,2}})"
#: Four numbers or more with dots between them, as in IP addresses.
_SPOKEN_NUMBERS = re.compile(rf"(?<![\w.]){_NUMBER}(?:(?: {_DOT} |\.){_NUMBER}){{3,}}\b", re.IGNORECASE)
_SPOKEN_NUMBERS_PART = re.compile(rf" {_DOT} |({_WORD})|[ -]", re.IGNORECASE)
_SPOKEN_SIGN = re.compile(rf" ({_AT}) | {_DOT} ", re.IGNORECASE)
_UNUSUAL = re.compile(f"[{''.join(LOOK_ALIKES)}{INVISIBLE}！-～①-⑨\U0001d400-\U0001d7ff]")
_BEYOND_LATIN = re.compile("[^\x00-\xac\xae-\u024f]")
#: This many digits or digit words in a row are taken for a spelled number.
_RUN = 4


def _may_be_disguised(text: str) -> bool:
    """A quick test that lets most texts go; none that ``_undisguised`` could turn into an identifier."""
    if not text.isascii() and _BEYOND_LATIN.search(text):
        return True
    if "&" in text or any(b in text for b in "([{<") and _BRACKETED.search(text):
        return True
    lower = text.lower()
    if any(f" {dot} " in lower for dot in ("dot", "punkt", "punto", "point")):
        return True
    if (" at " in lower or " arroba " in lower) and _AT_HOST.search(lower):
        return True
    words = lower.replace("-", " ").replace("+", " ").split()
    if DIGIT_WORDS.keys().isdisjoint(words):
        return False
    return "1" * _RUN in "".join(["1" if w in DIGIT_WORDS or w.isdigit() else "0" for w in words])


def _letter(sign: str) -> str:
    if sign in INVISIBLE:
        return ""
    wide = LOOK_ALIKES.get(sign) or unicodedata.normalize("NFKC", sign)
    return wide if len(wide) == 1 else sign


class _Tape:
    """A text under change, and the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.start = list(range(len(text)))
        self.end = list(range(1, len(text) + 1))
        self.changed = [False] * len(text)

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Put a new text of at most one character in place of each span; spans come in order.

        What follows a span that went counts as changed.
        """
        text, start, end, changed, upto = [], [], [], [], 0
        for a, b, new in changes:
            if not new and b < len(self.changed):
                self.changed[b] = True
            text += [self.text[upto:a], new]
            for own, old in ((start, self.start), (end, self.end), (changed, self.changed)):
                own.extend(old[upto:a])
            if new:
                start.append(self.start[a])
                end.append(self.end[b - 1])
                changed.append(True)
            upto = b
        text.append(self.text[upto:])
        for own, old in ((start, self.start), (end, self.end), (changed, self.changed)):
            own.extend(old[upto:])
        self.text, self.start, self.end, self.changed = "".join(text), start, end, changed


def _undisguised(text: str) -> _Tape:
    tape = _Tape(text)
    tape.rewrite([(*m.span(), _letter(m[0])) for m in _UNUSUAL.finditer(tape.text)])
    tape.rewrite([(*m.span(), "@" if m[1] or m[2] else ".") for m in _BRACKETED.finditer(tape.text)])
    for spoken in (_SPOKEN, _SPOKEN_AT):
        tape.rewrite([
            (*s.span(), "@" if s[1] else ".")
            for m in spoken.finditer(tape.text)
            for s in _SPOKEN_SIGN.finditer(tape.text, *m.span())
        ])
    tape.rewrite([
        (*p.span(), DIGIT_WORDS[p[1].lower()] if p[1] else "." if len(p[0]) > 1 else "")
        for m in _SPOKEN_NUMBERS.finditer(tape.text)
        for p in _SPOKEN_NUMBERS_PART.finditer(tape.text, *m.span())
    ])
    tape.rewrite([
        (*p.span(), DIGIT_WORDS[p[1].lower()] if p[1] else "")
        for m in _SPELLED.finditer(tape.text)
        for p in _SPELLED_PART.finditer(tape.text, *m.span())
        if not p[0].isdigit()
    ])
    return tape


def disguised(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers that appear only once disguises are undone, apart from those that overlap ``known``."""
    if not _may_be_disguised(text):
        return []
    tape, out = _undisguised(text), []
    for kind, a, b in plain(tape.text):
        start, end = tape.start[a], tape.end[b - 1]
        if any(tape.changed[a:b]) and not any(start < e and s < end for _, s, e in known):
            out.append((kind, start, end))
    return out


def find(text: Column) -> Column:
    """Struct of the arrays ``base`` and ``disguised`` with kind, start and end (characters, end exclusive).

    NULL and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def rows(spans: list[tuple[str, int, int]]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    def run(texts: pa.Array) -> pa.Array:
        base, more = [], []
        for value in texts:
            content = value.as_py() or ""
            found = plain(content)
            base.append(rows(found))
            more.append(rows(disguised(content, found)))
        return pa.StructArray.from_arrays([pa.array(base, kind), pa.array(more, kind)], ["base", "disguised"])

    return F.arrow_udf(run, SPANS).asNondeterministic()(text)


def _listed(spans: Column) -> Column:
    """kind:start:end, by start and then in the order of ``KINDS``, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of plain identifiers of each kind, and the spans of all, disguised ones included."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", find(F.col("text")).alias("m"))
    base = F.col("m.base")
    return docs.select(
        "doc_id",
        *[_count(base, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, F.col("m.disguised"))).alias("spans"),
        F.size("m.disguised").cast("bigint").alias("n_disguised"),
    )
