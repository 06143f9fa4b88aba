"""Removal of line runs that occur earlier in the corpus.

A document is a sequence of line ids. By prefix doubling every position gets a
name for its next 1, 2, 4, ... lines: the name of 2k lines is made of the names
of k lines here and k lines further on. Positions with equal names stand
together in the suffix array, as an interval whose common prefix is at least
that long; its first position in corpus order is the original, all others start
copies. Doubling ends where every run holds enough words to be judged. A longer
repeated run is the union of the shortest such run from its first line and the
shortest ones that end at the lines after that, so removing these removes the
maximal runs, and short lines that repeat by chance stay.

All steps are DataFrame operations. Names are hashes, so doubling needs no
shuffle; one aggregation finds the original of each name, with partial minima
for lines that a third of the documents may share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.session import scratch_path

MIN_WORDS = 50


def _words(line: Column) -> Column:
    """Runs of characters that are no white space; 0 for a blank line."""
    return F.regexp_count(line, F.lit(r"\S+"))


def runs(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, content, name, line, lines): the shortest runs from and up to each line that have ``min_words`` words.

    ``line`` and the elements of ``lines`` are places in the text; blank lines
    are not part of runs.
    """
    every = F.transform(
        F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), F.xxhash64(x).alias("id"), _words(x).alias("words"))
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), F.filter(every, lambda x: x["words"] > 0).alias("s"))
    rows = rows.select("doc_id", "content", F.col("s.i").alias("i"), F.col("s.id").alias("n0"), F.col("s.words").alias("w"))
    levels = max(1, math.ceil(math.log2(min_words + 1)))
    for k in range(levels - 1):
        rows = rows.withColumn(f"n{k + 1}", _doubled(F.col(f"n{k}"), 2**k))

    def sizes(words: str) -> Column:
        """Per line, how many from it on have enough words; NULL if the text ends before."""
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))

        def length(at: Column) -> Column:
            return F.aggregate(
                F.slice(words, at + 1, min_words), start,
                lambda s, x: F.when(s["words"] >= min_words, s).otherwise(
                    F.struct((s["lines"] + 1).alias("lines"), (s["words"] + x).alias("words"))
                ),
                lambda s: F.when(s["words"] >= min_words, s["lines"]),
            )

        return F.transform(words, lambda w, at: F.when(w >= min_words, 1).otherwise(length(at)))

    sized = rows.withColumn("backwards", F.reverse("w")).select(
        "*", sizes("w").alias("ahead"), F.reverse(sizes("backwards")).alias("behind")
    )
    ahead = F.transform("ahead", lambda size, at: F.struct(at.alias("at"), size.alias("size")))
    behind = F.transform("behind", lambda size, at: F.struct((at - size + 1).alias("at"), size.alias("size")))
    # A run can be the shortest in both directions.
    behind = F.filter(behind, lambda x: F.get("ahead", x["at"]) != x["size"])
    spans = sized.withColumn("spans", F.concat(F.filter(ahead, lambda x: x["size"].isNotNull()), behind))

    def name(size: Column, at: Column) -> Column:
        """Two overlapping names of the largest power of two cover a run of any size."""
        found = F.lit(None).cast("bigint")
        for k in range(levels):
            both = F.xxhash64(size, F.get(F.col(f"n{k}"), at), F.get(F.col(f"n{k}"), at + size - 2**k))
            found = F.when((size >= 2**k) & (size < 2 ** (k + 1)), both).otherwise(found)
        return found

    named = F.transform(
        "spans",
        lambda x: F.struct(
            name(x["size"], x["at"]).alias("name"), F.get("i", x["at"]).alias("line"),
            F.slice("i", x["at"] + 1, x["size"]).alias("lines"),
        ),
    )
    return spans.select("doc_id", "content", F.explode(named).alias("r")).select("doc_id", "content", "r.*")


def _doubled(names: Column, step: int) -> Column:
    """Names of twice as many lines from names of ``step`` lines."""
    return F.transform(names, lambda x, i: F.xxhash64(x, F.get(names, i + step)))


def copied_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, content, copied): places of the lines that belong to later copies, per document with any."""
    path = scratch_path(docs.sparkSession, "runs")
    runs(docs, min_words).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    place = F.struct(F.col("doc_id"), F.col("content"), F.col("line"))
    firsts = (
        found.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter(~F.col("first").eqNullSafe(F.col("last"))).select("name", "first")
    )
    return (
        found.join(firsts, "name").filter(~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "content").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("copied"))
    )


def without_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut out of ``text``, and ``n_removed``.

    A line goes if it is part of a run of consecutive lines, ``min_words`` words
    or more in all, that occurs at an earlier place: in a document with a
    smaller doc_id, or further up in the same one. NULL, empty and blank texts
    have no runs and stay as they are. Rows that repeat doc_id and text are one
    document and get the same result. All columns are kept.
    """
    copied = copied_lines(docs, min_words).select(
        F.col("doc_id").alias("_doc_id"), F.col("content").alias("_content"), F.col("copied").alias("_copied")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_content"))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_copied"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The outer array of one binds the split text to a variable; else each line would split it again.
    cut = F.get(F.transform(F.array(F.split("text", "\n")), rest), F.lit(0))
    return (
        docs.join(copied, same, "left")
        .withColumn("text", F.when(F.col("_copied").isNotNull(), cut).otherwise(F.col("text")))
        .withColumn("n_removed", F.when(F.col("_copied").isNotNull(), F.size("_copied")).otherwise(0))
        .drop("_doc_id", "_content", "_copied")
    )


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of lines removed as later copies, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_copies(docs).select(
        "doc_id", F.col("n_removed").cast("bigint").alias("n_removed"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("kept_bytes"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
