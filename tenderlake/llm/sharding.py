"""Reproducible shuffling into shards by a permutation that is computed, not stored.

Every row gets its number in the order of the table's key. A Feistel network
permutes the numbers 0 to n-1; where it leads beyond n-1 it is applied again
("cycle walking") until it comes back. The permuted number modulo the shards is
the row's shard, the quotient its slot. So anyone who knows n and the seed can
tell the place of any row, and the row at any place, without a lookup table,
and shards differ by one row at most.

All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.session import scratch_path

ROUNDS = 4


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``row_no`` from 0 in the given order, and their number.

    Rows are dealt to ranges of the order and written once; a row's number is
    its place in its range plus the sizes of the ranges before. Rows that agree
    in all of ``order`` are dealt evenly, so a frequent key fills no range.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "numbered")
    keys = [*order, "_tie"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_id", F.monotonically_increasing_id())
        .drop("_tie")
        .write.parquet(path)
    )
    written = spark.read.parquet(path)
    span = F.shiftright("_id", 33)
    sizes = sorted(map(tuple, written.groupBy(span.alias("_range")).count().collect()))
    starts, n = [], 0
    for part, size in sizes:
        starts.append((part, n))
        n += size
    # One row per range, so no larger than the number of shuffle partitions.
    offsets = F.broadcast(spark.createDataFrame(starts, "_range bigint, _start bigint"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        written.withColumn("_range", span)
        .join(offsets, "_range")
        .withColumn("row_no", F.col("_start") + place)
        .drop("_range", "_start", "_id"),
        n,
    )


def _once(x: Column, width: int, height: int, seed: int) -> Column:
    """One pass of the network over 0 to width * height - 1."""
    halves = F.struct(F.floor(x / height).cast("bigint").alias("a"), F.pmod(x, F.lit(height)).alias("b"))

    def turn(s: Column, k: Column) -> Column:
        a = F.pmod(s["a"] + F.pmod(F.xxhash64(s["b"], k), F.lit(width)), F.lit(width))
        return F.struct(s["b"].alias("b"), a.alias("a"), k.alias("k"))

    def back(s: Column) -> Column:
        b = F.pmod(s["b"] + F.pmod(F.xxhash64(s["a"], -s["k"]), F.lit(height)), F.lit(height))
        return F.struct(s["a"].alias("a"), b.alias("b"))

    keys = F.array(*[F.lit(seed * ROUNDS + r + 1).cast("bigint") for r in range(ROUNDS)])
    return F.aggregate(keys, halves, lambda s, k: back(turn(s, k)), lambda s: s["a"] * height + s["b"])


def permuted(row_no: Column, n: int, seed: int, walk: int) -> Column:
    """The permuted row number. ``walk``: the longest way back, from ``longest_walk``."""
    width, height = _sides(n)
    again = F.sequence(F.lit(1), F.lit(walk))
    return F.aggregate(
        again, _once(row_no, width, height, seed),
        lambda x, _: F.when(x < n, x).otherwise(_once(x, width, height, seed)),
    )


def _sides(n: int) -> tuple[int, int]:
    """Sides of the smallest near-square that holds n numbers; fewer than ``width`` lie beyond."""
    width = max(1, math.isqrt(n - 1) + 1 if n else 1)
    return width, max(1, -(-n // width))


def longest_walk(spark: SparkSession, n: int, seed: int) -> int:
    """Enough passes to bring every number that left the table back; under the square root of n are to be tried.

    Some numbers beyond n-1 may lead only to each other. None below n leads
    there, so the walk is long enough when one more pass brings nobody back.
    """
    width, height = _sides(n)
    outside, walk = spark.range(n, width * height), 4
    while True:
        now, then = outside.agg(
            *[F.count_if(permuted(F.col("id"), n, seed, w) >= n) for w in (walk, walk + 1)]
        ).first()
        if now == then:
            return walk + 1
        walk *= 2


def shards(rows: DataFrame, order: list[str], count: int, seed: int = 0) -> DataFrame:
    """``rows`` with row_no, position (permuted row_no), shard and slot.

    The same rows, order and seed give the same places, however the table is
    stored. Rows that agree in all of ``order`` are interchangeable.
    """
    found, n = numbered(rows, order)
    walk = longest_walk(rows.sparkSession, n, seed)
    position = permuted(F.col("row_no"), n, seed, walk)
    return (
        found.withColumn("position", position)
        .withColumn("shard", F.pmod("position", F.lit(count)).cast("int"))
        .withColumn("slot", F.floor(F.col("position") / count).cast("bigint"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shards(docs, ["doc_id", "size", "text_crc32"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
