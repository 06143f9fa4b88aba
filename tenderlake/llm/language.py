"""Language identification with hyperdimensional profiles.

Each letter gets a random vector of +1 and -1. An n-gram's vector is the
product of its letters' vectors, each rotated by its place, so that "ab" and
"ba" differ; a text's vector is the sum over its n-grams, a language's the sum
over its sample texts. Unlike n-grams have almost orthogonal vectors, so the
cosine between a text and a language compares their n-gram counts, at a fixed
size for any alphabet and number of languages.

Letters are the bytes of UTF-8, which gives every script its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import arrays
from tenderlake.llm.remembered import forget

DIMENSIONS = 1024
UNKNOWN = "und"
#: Bytes of text that are counted together, and n-grams whose vectors are held at a time.
BLOCK, HELD = 1 << 20, 2048

PREDICTION = "struct<lang:string,score:double>"

#: Symbol per byte: 0 for all that separates words, 1 to 26 for letters, then one for each byte beyond ASCII.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x80:] = np.arange(27, 155)
_KINDS = 155
_LATIN = (_SYMBOL > 0) & (_SYMBOL < 27)

_letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (_KINDS, DIMENSIONS))
_ROTATED = [np.roll(_letters, k, axis=1) for k in range(3)]


def _ngram_vectors(codes: np.ndarray) -> np.ndarray:
    a, rest = np.divmod(codes, _KINDS * _KINDS)
    b, c = np.divmod(rest, _KINDS)
    out = _ROTATED[2][a]
    out *= _ROTATED[1][b]
    out *= _ROTATED[0][c]
    return out


def text_vectors(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A vector of length 1 per text, 0 for texts without letters."""
    out = np.zeros((len(at) - 1, DIMENSIONS), np.float32)
    column = np.zeros(_KINDS**3, np.int32)
    for a, b in arrays.groups(at, BLOCK):
        for begin in range(at[a], max(at[b], at[a] + 1), 16 * BLOCK):  # one long text comes in slices
            end = min(at[b], begin + 16 * BLOCK)
            edges = np.clip(at[a : b + 1], begin, end) - begin
            text = np.repeat(np.arange(b - a), np.diff(edges))
            # A space before and after each text, so that short ones have n-grams too.
            symbols = np.zeros(end - begin + 2 * (b - a), np.int32)
            symbols[np.arange(end - begin) + 2 * text + 1] = _SYMBOL[data[begin:end]]
            owner = np.repeat(np.arange(b - a), np.diff(edges) + 2)
            codes = (symbols[:-2] * _KINDS + symbols[1:-1]) * _KINDS + symbols[2:]
            inner = (owner[:-2] == owner[2:]) & (codes > 0)
            codes, owner = codes[inner], owner[:-2][inner]
            seen = np.zeros(_KINDS**3, bool)
            seen[codes] = True
            present = np.flatnonzero(seen)
            column[present] = np.arange(len(present))
            if not len(present):
                continue
            rows = max(1, (2 << 20) // len(present))
            for r in range(0, b - a, rows):
                n = min(rows, b - a - r)
                lo, hi = np.searchsorted(owner, (r, r + n))
                cells = (owner[lo:hi] - r) * len(present) + column[codes[lo:hi]]
                counts = np.bincount(cells, minlength=n * len(present)).reshape(n, -1)
                for k in range(0, len(present), HELD):
                    out[a + r : a + r + n] += counts[:, k : k + HELD].astype(np.float32) @ _ngram_vectors(present[k : k + HELD])
    size = np.linalg.norm(out, axis=1, keepdims=True)
    out /= np.maximum(size, 1e-9)
    return out


@dataclass(frozen=True)
class Profiles:
    """One vector of length 1 per language."""

    names: list[str]
    vectors: np.ndarray


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", per_language: int = 2000) -> Profiles:
    """Profiles from about ``per_language`` texts of each language, fewer where there are fewer.

    Rows without language or text are left out, and copies of a text count
    once. The sample is chosen by the hash of the text, so it does not depend on
    how the table is stored. The driver gets at most one vector per language and
    batch with sampled texts.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    known = known.withColumn("content", F.xxhash64("text"))
    spark = docs.sparkSession
    sizes = known.groupBy("lang").agg(F.count_distinct("content").alias("count")).collect()
    shares = [(r["lang"], min(1.0, per_language / r["count"])) for r in sizes]
    if not shares:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    # One row per language.
    share = F.broadcast(spark.createDataFrame(shares, "lang string, share double"))
    place = F.col("content") / 2.0**64 + 0.5

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            vectors = text_vectors(*arrays.utf8(batch["text"]))
            names, index = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            sums = [vectors[index == i].sum(axis=0).tolist() for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(sums, pa.list_(pa.float32()))], ["lang", "total"]
            )

    parts = (
        known.join(share, "lang").filter(place < F.col("share"))
        .dropDuplicates(["lang", "content"]).select("lang", "text")
        .mapInArrow(bundle, "lang string, total array<float>")
        .collect()
    )
    names = sorted({r["lang"] for r in parts})
    totals = np.zeros((len(names), DIMENSIONS), np.float32)
    for r in parts:
        totals[names.index(r["lang"])] += np.array(r["total"], np.float32)
    size = np.linalg.norm(totals, axis=1, keepdims=True)
    return Profiles(names, totals / np.maximum(size, 1e-9))


def identify(text: Column, profiles: Profiles) -> Column:
    """Struct of lang and score: the nearest profile and the cosine with it, from 0 to 1.

    NULL texts and texts without letters are ``und`` with score 0, as is every
    text where no language was learned.
    """
    if not profiles.names:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    names = np.array(profiles.names, object)

    def run(texts: pa.Array) -> pa.Array:
        forget()
        data, at = arrays.utf8(texts)
        # A part of the batch at a time, as counting takes many times the size of the text.
        parts = [at[a : a + 1001] for a in range(0, max(len(texts), 1), 1000)]
        cosines = np.concatenate([text_vectors(data, part) @ profiles.vectors.T for part in parts])
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        lang = names[best]
        letters = np.concatenate([arrays.per_text(_LATIN[data[part[0] : part[-1]]], part - part[0]) for part in parts])
        for i in np.flatnonzero(letters == 0).tolist():
            if not any(map(str.isalpha, texts[i].as_py() or "")):
                lang[i], score[i] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return F.arrow_udf(run, PREDICTION).asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy. NULL ids are not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = fit(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), profiles).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
