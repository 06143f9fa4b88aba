"""Quality rules from tokeniser fertility.

A public vocabulary was fitted to ordinary prose. On prose it spends few
tokens, needs no byte fallback, and spreads its tokens widely; on tables,
shouting, decorated or repeated text one of the three leaves its usual band:

* ``chars_per_token`` falls when words are broken into unusual pieces,
* ``fallback_share`` (tokens that stand for single bytes) rises with
  characters the vocabulary does not know, beyond what the script always needs,
* ``token_entropy``, as a share of what the same number of different tokens
  would have, falls when few tokens repeat.

Bands are learned from the corpus: the median of each measure per language
(per script where the language is not given) and length, as both differ more
between those than between texts. A text that stays clearly below the median (above
it for byte fallback) is rejected. Where a length has few texts, the nearest lengths of the language
count too; a language with hardly any texts is held to the medians of its
script, and a rare script to those of all texts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm import arrays
from tenderlake.llm.remembered import remember
from tenderlake.session import scratch_path

VOCABULARY = "piece_bpe_32k.model"
#: Words whose tokens a Python worker remembers.
REMEMBERED = 400_000
WINDOW = 5

MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "n_tokens:bigint,chars_per_token:double,fallback_share:double,token_entropy:double,script:string>"
)


@dataclass(frozen=True)
class Limits:
    """How far a text may lie from the median of its language and length."""

    least_chars_per_token: float = 0.93
    least_entropy: float = 0.93
    #: By how much the share of byte fallback may exceed the median; scripts that the vocabulary spells in bytes have a high one.
    most_extra_fallback: float = 0.2
    #: Neighbouring lengths are added to a band until so many texts shape it, or the language has no more.
    least_texts: int = 30
    #: Languages and scripts with fewer texts than these have no bands of their own.
    least_of_language: int = 5


_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Lead bytes of two-byte and three-byte UTF-8 letters, by script.
_SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "hebrew": [0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "armenian": [0xD4, 0xD5],
    "indic": [0xE0],
    "georgian_ethiopic": [0xE1],
    "cjk": [*range(0xE3, 0xEE)],
}


class _Vocabulary:
    """Token ids per word, remembered per worker."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.known: dict[bytes, bytes] = {}

    def tokens(self, words: list[bytes]) -> np.ndarray:
        new = list({w for w in words if w not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set(words))
        if new:
            ids = self.model.encode([w.decode() for w in new], num_threads=1)
            self.known.update(zip(new, [np.array(i, np.uint16).tobytes() for i in ids], strict=True))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint16)


def _vocabulary(path: str) -> _Vocabulary:
    return remember(f"vocabulary {path}", lambda: _Vocabulary(path))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of five words that the text holds twice or more."""
    out = np.zeros(len(first) - 1, np.int64)
    for a, b in arrays.groups(first, 1 << 20):
        words = hashes[first[a] : first[b]]
        if len(words) < WINDOW:
            continue
        at = first[a : b + 1] - first[a]
        text = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(at))
        window = text[: 1 - WINDOW].copy()
        for k in range(WINDOW):
            window = arrays.mix(window + words[k : len(words) - WINDOW + 1 + k])
        whole = np.flatnonzero(text[: 1 - WINDOW] == text[WINDOW - 1 :])
        window = window[whole]
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        twice = np.zeros(len(window), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        hit = np.zeros(len(words) + 1, np.int64)
        starts = whole[twice]
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + WINDOW, -1)
        out[a:b] = arrays.per_text(np.cumsum(hit[:-1]) > 0, at)
    return out


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _script(counts: np.ndarray) -> str:
    sums = {name: int(counts[lead].sum()) for name, lead in _SCRIPTS.items()}
    best = max(sums, key=sums.get)
    return best if sums[best] else "none"


def measures(text: Column, vocabulary: str) -> Column:
    """A struct of measures per text; see ``MEASURES``. A NULL or empty text measures 0.

    ``vocabulary`` is the path of a sentencepiece model that every executor can read.
    """

    def measure(texts: pa.Array) -> pa.Array:
        voc = _vocabulary(vocabulary)
        data, at = arrays.utf8(texts)
        hashes, first = arrays.word_hashes(data, at)
        rows = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            raw = data[a:b].tobytes()
            ids = voc.tokens(raw.split())
            n = len(ids)
            shares = np.bincount(ids)
            shares = shares[shares > 0] / max(n, 1)
            spread = float(-(shares * np.log(shares)).sum() / np.log(n)) if n > 1 else 1.0
            rows.append((n, float(voc.bytes[ids].mean()) if n else 0.0, spread, _repeated_lines(raw),
                         _script(np.bincount(data[a:b], minlength=256))))
        n_tokens, fallback, spread, lines, scripts = zip(*rows, strict=True) if rows else ([],) * 5
        chars = arrays.per_text(~arrays.ASCII_SPACE[data] & ((data & 0xC0) != 0x80), at)
        columns = [
            np.diff(first), chars, arrays.per_text(_SYMBOLS[data], at), np.array(lines, np.int64),
            _repeated_words(hashes, first), np.array(n_tokens, np.int64),
            chars / np.maximum(np.array(n_tokens, np.int64), 1), np.array(fallback, float), np.array(spread, float),
        ]
        names = [x.split(":")[0] for x in MEASURES[7:-1].split(",")]
        return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(scripts, pa.string())], names)

    return F.arrow_udf(measure, MEASURES).asNondeterministic()(text)


#: Whose medians a text is held to: the first of these with enough texts.
_GROUPS = ("_language", "script", "_all")


def _medians(measured: DataFrame, limits: Limits) -> DataFrame:
    """(group, name, _length, chars, entropy, fallback) for each language, each script and all texts, from texts near that length.

    Entropy is carried over to other lengths with care: a longer text has at
    least the same entropy, a shorter one at least the same share of the most
    it could have.
    """
    texts = measured.filter("not base_failed").select(
        F.explode(F.array(*[F.struct(F.lit(g).alias("group"), F.col(g).alias("name")) for g in _GROUPS])).alias("g"),
        F.col("_length").alias("_from"), "chars_per_token", "token_entropy", "fallback_share",
    ).select("g.*", "_from", "chars_per_token", "token_entropy", "fallback_share")
    counts = texts.groupBy("group", "name", "_from").count()
    pairs = counts.join(counts.select("group", "name", F.col("_from").alias("_length")), ["group", "name"])
    band = Window.partitionBy("group", "name", "_length")
    nearer = band.orderBy(F.abs(F.col("_from") - F.col("_length"))).rangeBetween(Window.unboundedPreceding, -1)
    wanted = (
        pairs.withColumn("nearer", F.coalesce(F.sum("count").over(nearer), F.lit(0)))
        .withColumn("texts", F.sum("count").over(band))
        .filter((F.col("nearer") < limits.least_texts) & ((F.col("texts") >= limits.least_of_language) | (F.col("group") == "_all")))
        .select("group", "name", "_from", "_length")
    )
    shorter = F.least(F.lit(1.0), (F.col("_from") + 0.5) / (F.col("_length") + 0.5))
    # A few rows per language and length.
    return texts.join(F.broadcast(wanted), ["group", "name", "_from"]).groupBy("group", "name", "_length").agg(
        F.percentile_approx("chars_per_token", 0.5, 1000).alias("chars"),
        F.percentile_approx(F.col("token_entropy") * shorter, 0.5, 1000).alias("entropy"),
        F.percentile_approx("fallback_share", 0.5, 1000).alias("fallback"),
    )


def quality(
    docs: DataFrame,
    vocabulary: str,
    limits: Limits | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str | None = "lang",
) -> DataFrame:
    """Measures and verdict per document.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    five-word windows. ``kept`` is false for those and for texts outside the
    band of their language (or script, where ``lang`` is None or NULL) and
    length. NULL and empty texts have no words, so they fail. One row per input
    row; other columns are ignored.

    The measures are written to the shared folder once, without the texts, and so are the medians.
    """
    limits = limits or Limits()
    spark = docs.sparkSession
    m = F.col("m")
    path = scratch_path(spark, "fertility")
    docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.col(lang) if lang else F.lit(None)).cast("string").alias("given"),
        measures(F.col(text), vocabulary).alias("m"),
    ).select(
        "doc_id", "m.*",
        F.coalesce("given", m["script"]).alias("_language"),
        F.lit("").alias("_all"),
        F.floor(F.log2(m["n_tokens"] + F.lit(1))).cast("int").alias("_length"),
        ((m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])).alias("base_failed"),
    ).write.parquet(path)
    measured = spark.read.parquet(path)
    path = scratch_path(spark, "medians")
    _medians(measured, limits).write.parquet(path)
    medians, placed = spark.read.parquet(path), measured
    for group in _GROUPS:
        own = medians.filter(F.col("group") == group).select(
            F.col("name").alias(group), "_length", F.struct("chars", "entropy", "fallback").alias(f"{group}_median")
        )
        placed = placed.join(F.broadcast(own), [group, "_length"], "left")
    median = F.coalesce(*[f"{group}_median" for group in _GROUPS])
    outside = (
        (F.col("chars_per_token") < limits.least_chars_per_token * median["chars"])
        | (F.col("token_entropy") < limits.least_entropy * median["entropy"])
        | (F.col("fallback_share") > limits.most_extra_fallback + median["fallback"])
    )
    return placed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"),
        "n_tokens", "chars_per_token", "fallback_share", "token_entropy", "script",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
