"""Spelling variants: words one edit apart, and the usual form that each belongs to.

Every pair of near words is found by asymmetric chunks. The longer word of a
pair (either one, if they are of equal length) gives its halves as two disjoint
chunks; one edit leaves one of them whole. The same holds for the halves of the
damaged half, so a key joins a whole half with the whole half of the other, and
only a quarter of the word is free. The other word gives its grams of the same
lengths, at the same place or one further left. Words that share a key are
compared. A common beginning or ending therefore does not bring all its words
together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.session import scratch_path

#: Runs of letters: ASCII and the Latin-1 block from À to ÿ.
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of ``text``, A to Z in lower case, with at least these lengths and counts.

    NULL and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{LETTERS}{{{min_length},}}+"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _bounds(length: Column) -> list[Column]:
    half = F.floor(length / 2)
    return [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]


def _keys(length: Column, shift: int) -> Column:
    """What a word keeps for each quarter that may be damaged, as (key, end of that quarter).

    ``length`` is that of the chunked word; behind the damage, this word's grams lie ``shift`` further left.
    """
    ends = [b.cast("int") for b in _bounds(length)]
    return F.array(*[
        F.struct(
            F.xxhash64(length, F.lit(part), F.substr("word", F.lit(1), ends[part]), F.substr("word", ends[part + 1] + 1 - shift)).alias("key"),
            ends[part + 1].alias("end"),
        )
        for part in range(4)
    ])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced code point.

    Each pair appears in both directions as (word, n, near, near_n). Words need
    at least four code points.
    """
    length = F.char_length("word")
    chunks = words.select("word", "n", F.explode(_keys(length, 0)).alias("k")).select("k.key", "k.end", "word", "n")
    grams = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(_keys(length, 0), _keys(length + 1, 1))).alias("k")
    ).select("k.key", "near", "near_n")
    same_length = F.char_length("word") == F.char_length("near")
    found = chunks.join(grams, "key").filter(
        (~same_length | (F.col("word") < F.col("near")))
        # The first difference lies in the damaged quarter, so that a pair with several keys counts once.
        & (F.substr("word", F.lit(1), F.col("end")) != F.substr("near", F.lit(1), F.col("end")))
        & (F.levenshtein("word", "near", 1) == 1)
    )
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.explode(both).alias("p")).select("p.*")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (word, n; each word once) with its form and the root of its group.

    A word's form is its most frequent near word (the first in code-point order
    among equals) if that is at least ``ratio`` times as frequent. The root is
    where following forms ends; it is the word itself if it has no form. Returns
    word, form, root, n, n_near and form_n. An empty table gives no rows.
    """
    spark = words.sparkSession
    path = scratch_path(spark, "words")
    words.select("word", "n").write.parquet(path)
    words = spark.read.parquet(path)
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    formed = (
        near_words(words).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("b"))
        .withColumn("usual", -F.col("b.less") >= ratio * F.col("n"))
        .select("word", "n", "n_near", F.expr("if(usual, b.form, NULL)").alias("form"), F.expr("if(usual, -b.less, NULL)").alias("form_n"))
    )
    path = scratch_path(spark, "forms")
    formed.write.parquet(path)
    formed = spark.read.parquet(path)
    # Counts grow by the ratio with each step, which bounds the steps; each pass doubles how many are taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, ratio)) if ratio > 1 else formed.count()
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(steps, 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
