"""Removal of long substrings that occur more than once in the corpus.

Sorted suffixes show every repeated string as neighbours with a long common
prefix. Sorting the suffix at each byte would move the corpus many times over,
so only anchors are sorted: of each string of ``LENGTH`` bytes, the place in its
first half whose next bytes hash lowest. Equal strings have the same anchor, and
an anchor serves about a hundred strings.

1. Anchors whose following ``AHEAD`` bytes occur once are dropped by fingerprint.
2. Tasks sort the suffixes at the remaining anchors and exchange them as
   front-coded runs; a tree of losers merges these without comparing known
   prefixes again, and so knows how much neighbours share.
3. Neighbours that share enough to the right are matched to the left, too, which
   gives the exact bytes around each anchor that repeated strings cover.

Texts that are equal as a whole are one text throughout, with the number of its
copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import arrays, merging
from tenderlake.llm.similarity import shared
from tenderlake.session import scratch_path

LENGTH = 400
#: Places among which the anchor of a string is chosen; ``AHEAD`` bytes from any of them are in the string.
PLACES = 192
AHEAD = LENGTH - PLACES
_BLOCK = 1 << 21
_FACTORS = np.random.default_rng(11).integers(1, 2**63, AHEAD // 8, dtype=np.uint64) | np.uint64(1)


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text, and the first and last start of the strings that each serves.

    Long texts come in blocks; a block repeats the last starts of the one before,
    so an anchor may come twice.
    """
    found = []
    for begin in range(0, len(raw) - LENGTH + 1, _BLOCK):
        part = raw[begin : begin + _BLOCK + LENGTH - 1]
        starts = len(part) - LENGTH + 1
        eight = _eights(part)
        value = arrays.mix(eight[: starts + PLACES - 1] + arrays.mix(eight[8 : starts + PLACES + 7]))
        # The hash above, the place below: the least is the lowest hash, and of equal ones the leftmost.
        value = (value & ~np.uint64(0xFFFFFF)) | np.arange(len(value), dtype=np.uint64)
        place = (_least(value, PLACES)[:starts] & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], starts) - 1
        found.append(np.stack([place[first], first, last]) + begin)
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3


def _eights(part: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as a number."""
    out = np.zeros(len(part) - 7, np.uint64)
    for k in range(8):
        own = part[k : k + (len(part) - k) // 8 * 8]
        out[k::8] = np.ascontiguousarray(own).view(np.uint64)[: len(out[k::8])]
    return out


def _least(value: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place, from running minima within blocks of that width."""
    blocks = -(-len(value) // width)
    full = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(value)] = value
    square = full.reshape(blocks, width)
    before = np.minimum.accumulate(square, axis=1).ravel()
    after = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(value) - width + 1], before[width - 1 : len(value)])


def _fingerprints(raw: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of the ``AHEAD`` bytes from each place."""
    out = np.zeros(len(place), np.uint64)
    for a in range(0, len(place), 20_000):
        at = place[a : a + 20_000, None] + np.arange(AHEAD)
        out[a : a + 20_000] = arrays.mix((raw[at].view(np.uint64) * _FACTORS).sum(axis=1, dtype=np.uint64))
    return out


TEXTS = "doc_id bigint, content bigint, n_bytes bigint, sha256 string, marks array<bigint>, repeated array<bigint>"


def _texts(docs: DataFrame) -> DataFrame:
    """Per document its size and digest, and the fingerprints at its anchors.

    A task lists the fingerprints of equal texts once; ``repeated`` has those
    that a text holds several times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                data, at = arrays.utf8(batch["text"])
                digests, marks, repeated = [], [], []
                for content, i, j in zip(batch["content"].to_pylist(), at[:-1], at[1:], strict=True):
                    raw = data[i:j]
                    digests.append(hashlib.sha256(raw).hexdigest())
                    new = content not in seen and len(raw) >= LENGTH
                    seen.add(content)
                    own, times = np.unique(_fingerprints(raw, np.unique(anchors(raw)[0])) if new else [], return_counts=True)
                    marks.append(own.astype(np.uint64).view(np.int64))
                    repeated.append(own[times > 1].astype(np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.int64()), batch["content"], pa.array(np.diff(at)), pa.array(digests, pa.string()),
                     pa.array(marks, pa.list_(pa.int64())), pa.array(repeated, pa.list_(pa.int64()))],
                    ["doc_id", "content", "n_bytes", "sha256", "marks", "repeated"],
                )

    return docs.mapInArrow(run, TEXTS)


RUNS = "part int, shared array<int>, rest binary, lengths array<int>, content array<bigint>, place array<int>, before array<binary>"


def _runs(texts: DataFrame, parts: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at shared anchors, by part of the order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        seen, size = set(), 0
        for batch in batches:
            for text, content, marks in zip(*[batch[c] for c in ("text", "content", "marks")], strict=True):
                if (content := content.as_py()) in seen:
                    continue
                seen.add(content)
                raw = text.as_py().encode()
                data = np.frombuffer(raw, np.uint8)
                place, first, last = anchors(data)
                mark = _fingerprints(data, place)
                chosen = np.isin(mark, np.array(marks.as_py(), np.int64).view(np.uint64))
                part = (mark % np.uint64(parts)).astype(int)
                for p, a, b, k in zip(*[x[chosen].tolist() for x in (place, first, last, part)], strict=True):
                    held.setdefault(k, []).append((raw[p : b + LENGTH], content, p, raw[a:p][::-1]))
                    size += LENGTH + PLACES
                if size > 32 << 20:
                    yield from _coded(held)
                    held, size = {}, 0
        yield from _coded(held)

    return texts.select("text", "content", "marks").mapInArrow(run, RUNS)


def _coded(held: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.binary()), ("lengths", pa.list_(pa.int32())),
        ("content", pa.list_(pa.int64())), ("place", pa.list_(pa.int32())), ("before", pa.list_(pa.binary())),
    ])
    for part, entries in held.items():
        entries.sort()
        strings, content, place, before = map(list, zip(*entries, strict=True))
        row = (part, *merging.front_coded(strings), content, place, before)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)


COVERED = "content bigint, first int, last int"


def _covered(runs: DataFrame) -> DataFrame:
    """(content, first, last): bytes around each anchor that repeated strings cover, last exclusive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int]] = []
        for rows in _parts(batches):
            streams = [
                merging.decoded(r["shared"], r["rest"], r["lengths"], list(zip(r["content"], r["place"], r["before"], strict=True)))
                for r in rows
            ]
            group: list[merging.Entry] = []
            for entry in merging.merge(streams):
                if entry[1] < AHEAD and group:
                    out += _matched(group)
                    group = []
                group.append(entry)
                if len(out) > 100_000:
                    yield _spans(out)
                    out = []
            out += _matched(group)
        yield _spans(out)

    return runs.repartition("part").sortWithinPartitions("part").mapInArrow(run, COVERED)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    now: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if now and now[0]["part"] != row["part"]:
                yield now
                now = []
            now.append(row)
    if now:
        yield now


def _spans(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
    content, first, last = zip(*out, strict=True) if out else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(content, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
        ["content", "first", "last"],
    )


def _matched(group: list[merging.Entry]) -> list[tuple[int, int, int]]:
    """Spans for suffixes in order whose neighbours share ``AHEAD`` bytes or more.

    Two anchors lie in a common string if they share ``LENGTH`` bytes to both
    sides together. Entries that agree on both sides are taken together.
    """
    owners: dict[tuple[bytes, bytes], set[tuple[int, int]]] = {}
    right, low = [], LENGTH * 2  # what each distinct entry shares with the one before
    for string, shared, (content, place, before) in group:
        low = min(low, shared)
        known = owners.setdefault((string, before), set())
        if not known:
            right.append(low)
            low = LENGTH * 2
        known.add((content, place))
    entries = list(owners)
    if len(entries) == 1 and len(owners[entries[0]]) == 1:
        return []
    n = len(entries)
    order = sorted(range(n), key=lambda i: entries[i][1])
    left = np.array([0, *[merging.common(entries[i][1], entries[j][1]) for i, j in zip(order, order[1:], strict=False)]])
    right, place_of = np.array(right), np.argsort(order)
    out = []
    for i, (string, before) in enumerate(entries):
        copies = len(owners[string, before]) > 1
        after = _shares(right, i, len(string) if copies else 0)
        ahead = _shares(left, place_of[i], len(before) if copies else 0)[place_of]
        together = after + ahead >= LENGTH
        if together.any():
            reach = int(ahead[together].max()), int(after[together].max())
            out += [(content, place - reach[0], place + reach[1]) for content, place in owners[string, before]]
    return out


def _shares(neighbours: np.ndarray, i: int, own: int) -> np.ndarray:
    """What entry ``i`` shares with every entry, from what neighbours share; ``own`` with itself."""
    out = np.empty(len(neighbours), np.int64)
    out[i] = own
    out[i + 1 :] = np.minimum.accumulate(neighbours[i + 1 :])
    out[:i] = np.minimum.accumulate(neighbours[1 : i + 1][::-1])[::-1]
    return out


CUT = "struct<spans:array<struct<first:int,last:int>>,n_removed:bigint,kept_sha256:string>"


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Joined spans per text, the bytes they cover, and a digest of the others."""
    rows = []
    for text, own in zip(texts, spans, strict=True):
        raw, joined = text.as_py().encode(), []
        for first, last in sorted((s["first"], s["last"]) for s in own.as_py()):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(last, joined[-1][1])
            else:
                joined.append([first, last])
        kept, upto = hashlib.sha256(), 0
        for first, last in joined:
            kept.update(raw[upto:first])
            upto = last
        kept.update(raw[upto:])
        rows.append({
            "spans": [{"first": a, "last": b} for a, b in joined],
            "n_removed": sum(b - a for a, b in joined), "kept_sha256": kept.hexdigest(),
        })
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))


def repeats(docs: DataFrame) -> DataFrame:
    """Per document the spans of bytes that repeated strings of ``LENGTH`` bytes cover.

    A byte is covered if it lies in a string of that length that also starts at
    another place of any document, overlaps included. Returns doc_id, n_bytes,
    n_removed, spans (first and last byte, the latter exclusive) and the SHA-256
    of the other bytes. NULL is an empty text; short texts have no spans. One
    row per input row, repeated rows being copies; other columns are ignored.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("content"))
    texts = written(_texts(keyed), "texts")
    marks = texts.select(F.explode("marks").alias("fragment"), F.col("content").alias("node"))
    several = shared(marks).select(F.col("node").alias("content"), F.col("fragment").alias("mark")).union(
        texts.select("content", F.explode("repeated"))
    )
    first = texts.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes")
    )
    wanted = several.groupBy("content").agg(F.collect_set("mark").alias("marks")).join(first, "content").select(
        "content", "marks", F.col("doc_id").alias("_doc_id")
    )
    chosen = written(
        keyed.join(wanted, "content").filter(F.col("doc_id").eqNullSafe(F.col("_doc_id"))).select("content", "text", "marks"),
        "chosen",
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = _covered(_runs(chosen, parts)).groupBy("content").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    cut = F.arrow_udf(_cut, CUT).asNondeterministic()
    partly = written(
        chosen.select("content", "text").dropDuplicates(["content"]).join(spans, "content")
        .select("content", cut("text", "spans").alias("m")).select("content", "m.*"),
        "cut",
    )
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("n_bytes").cast("int").alias("last")))
    copied = first.filter((F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)).select(
        "content", whole.alias("spans"), F.col("n_bytes").alias("n_removed"), F.sha2(F.lit(""), 256).alias("kept_sha256")
    )
    found = partly.join(copied, "content", "left_anti").union(copied)
    return texts.select("doc_id", "content", "n_bytes", "sha256").join(found, "content", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it repeated strings of 400 bytes cover."""
    return repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256"
    )
