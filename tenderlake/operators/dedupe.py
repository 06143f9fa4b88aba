"""Newest version of each record across monthly snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "period", together: Sequence[str] | None = None
) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order`` value.

    Written as ``row_number() == 1`` over the key, which Spark plans as a
    window group limit: each map task first keeps only its newest row per key,
    so the shuffle carries at most one row per key and task, and the final
    sort per key is over a handful of versions (at most one per snapshot).
    Rows that tie on key and period are exact copies in staging; the remaining
    columns break any other tie, so the pick is deterministic.

    ``together`` names the keys by which the result is joined next, a part of
    ``keys``. Rows are then dealt by these alone, and a join on them (or on more
    keys, with a side dealt likewise) needs no second shuffle. Rows that share
    them must be few enough for one task.
    """
    keys = list(keys)
    if together:
        df = df.repartition(*together)
    rest = [c for c in df.columns if c not in keys and c != order]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
