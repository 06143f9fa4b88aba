"""Connected components of a graph that only executors hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the component's smallest node.

    Each round hangs a node's larger neighbours below its smallest one, then its
    smaller ones; links become stars in a number of rounds that grows with the
    logarithm of the longest chain. Only minima are gathered per node, so a hub
    is no larger than a leaf. Every round is written to the shared folder.
    """
    spark = links.sparkSession
    now = _write(links.select("a", "b").filter("a <> b"))
    state = _state(now)
    while True:
        # Larger neighbours to the smallest of all neighbours and the node itself.
        both = now.union(now.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours and the node to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        now = _write(small.filter("a <> b").distinct())
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return spark.read.parquet(_save(roots.union(roots.select("root", "root").distinct())))


def _save(df: DataFrame) -> str:
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return path


def _write(df: DataFrame) -> DataFrame:
    return df.sparkSession.read.parquet(_save(df))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
