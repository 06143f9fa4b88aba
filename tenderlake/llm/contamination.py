"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of ten consecutive words,
normalised (ASCII letters in lower case, anything between words one space), and
put into one automaton. Each document is normalised the same way and read once;
the automaton reports every window that occurs, however many overlap. Word
positions lead back to character offsets in the original text.

Executors hold the automaton whole, so the benchmark is cut into blocks of a
fixed size. One block covers the usual benchmark; a larger one takes a scan for
each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.remembered import remember

WINDOW = 10
#: Characters of benchmark text in one automaton; about 60 nodes are kept per word.
BLOCK_CHARS = 500_000

FOUND = (
    "struct<n_words:bigint,hits:array<struct<first:int,last:int,start:int,end:int,item:string>>>"
)

#: Bytes of words stay (ASCII letters in lower case, digits, all else beyond ASCII); others become spaces.
_FOLD = bytes(
    b + 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def windows(text: str | None) -> list[bytes]:
    """Each run of ten words; the whole text where it has fewer, but not none."""
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return []
    return [b" ".join(words[i : i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))]


def _blocks(items: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    block, chars = [], 0
    for item, text in items:
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text)
    if block:
        yield block


def _automaton(items: Broadcast):
    """The automaton of a block of items. Values: (words in the window, item ids)."""
    import ahocorasick

    by_window: dict[bytes, set[str]] = {}
    for item, text in items.value:
        for w in windows(text):
            by_window.setdefault(w, set()).add(item)
    found = ahocorasick.Automaton()
    for w, ids in by_window.items():
        found.add_word(f" {w.decode('latin-1')} ", (w.count(b" ") + 1, sorted(ids)))
    if by_window:
        found.make_automaton()
    return found


def _hits(raw: bytes, words: list[bytes], found: list[tuple[int, tuple[int, list[str]]]]) -> list[dict]:
    """Per item the runs of hit words, with character offsets in the original text."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1)  # where in the normalised text the space after each word stands
    runs: dict[str, list[list[int]]] = {}
    for end, (size, items) in found:
        last = int(np.searchsorted(ends, end))
        first = last - size + 1
        for item in items:
            own = runs.setdefault(item, [])
            if own and first <= own[-1][1] + 1:
                own[-1] = [min(first, own[-1][0]), max(last, own[-1][1])]
            else:
                own.append([first, last])
    data = np.frombuffer(raw, np.uint8)
    chars = np.cumsum((data & 0xC0) != 0x80)
    inside = np.frombuffer(raw.translate(_FOLD), np.uint8) != 0x20
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    return [
        {
            "first": first, "last": last, "item": item,
            "start": int(chars[starts[first]]) - 1, "end": int(chars[starts[last] + lengths[last] - 1]),
        }
        for item, own in runs.items()
        for first, last in own
    ]


def find(text: Column, items: Broadcast) -> Column:
    """The number of words of a text, and the runs of its words inside benchmark windows.

    ``first`` and ``last`` count words, ``start`` and ``end`` characters of the
    original text (end exclusive). NULL and empty texts have no words.
    """
    name = f"automaton {hashlib.sha256(repr(items.value).encode()).hexdigest()}"

    def run(texts: pa.Array) -> pa.Array:
        automaton, counts, hits = remember(name, lambda: _automaton(items)), [], []
        for value in texts:
            raw = (value.as_py() or "").encode()
            words = raw.translate(_FOLD).split()
            counts.append(len(words))
            line = f" {b' '.join(words).decode('latin-1')} "
            found = list(automaton.iter(line)) if len(automaton) else []
            hits.append(_hits(raw, words, found) if found else [])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, _HITS)], ["n_words", "hits"]
        )

    return F.arrow_udf(run, FOUND).asNondeterministic()(text)


_HITS = pa.list_(
    pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
               ("item", pa.string())])
)


def scan(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_hit, items and hits.

    ``n_hit``: words inside any occurrence of a window; ``items``: the sorted
    ids of items with such windows. Items without an id or without words match
    nothing; items that repeat an id count once.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.col("item_id").cast("string"), F.col("text")).dropna()
    blocks = [spark.sparkContext.broadcast(b) for b in _blocks(map(tuple, wanted.toLocalIterator()))]
    blocks = blocks or [spark.sparkContext.broadcast([])]
    out = docs
    for i, block in enumerate(blocks):
        out = out.withColumn(f"_found{i}", find(F.col(text), block))
    hits = F.array_sort(F.concat(*[F.col(f"_found{i}.hits") for i in range(len(blocks))]))
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(-1).alias("upto")),
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(s["upto"], h["first"] - 1))).alias("n"),
            F.greatest(s["upto"], h["last"]).alias("upto"),
        ),
        lambda s: s["n"].cast("bigint"),
    )
    return (
        out.withColumn("n_words", F.col("_found0.n_words"))
        .withColumn("hits", hits)
        .withColumn("n_hit", covered)
        .withColumn("items", F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))))
        .drop(*[f"_found{i}" for i in range(len(blocks))])
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark windows, and of how many items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scan(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
