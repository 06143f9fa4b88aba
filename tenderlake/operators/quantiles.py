"""Exact quantiles per group without gathering a group in one task.

Spark's ``percentile``/``median`` aggregates keep every distinct value of a
group in one map that a single task merges at the end: fine for a tender line
or a segment of days, fatal for a whole-table median or for the supplier that
submits a twelfth of all bids. This operator instead:

1. counts each distinct (group, value) pair (a partial aggregate);
2. range-partitions those pairs by (group, value) and checkpoints them, so a
   hot group spreads over many partitions;
3. totals the slices of groups that cross a partition border - at most two
   rows per partition - and turns the totals into per-slice offsets;
4. finishes the running count inside each slice, and keeps only the pairs that
   hold the order statistics a quantile needs (two per quantile and group);
5. interpolates linearly at position q x (n - 1), as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators.ordering import edge_slices
from tenderlake.session import shared_dir

_PID = "_qpid"


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group with ``n`` (non-NULL values) and one column per quantile.

    Groups whose values are all NULL are absent; join back with a left join to
    keep them as NULL.
    """
    shared_dir(df.sparkSession)
    group_cols = list(group_cols)
    names = list(names or [f"q{int(round(q * 1000))}" for q in quantiles])
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).alias("_v"))
        .agg(F.count("*").alias("_c"))
    )
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    range_keys = group_cols + ["_v"]
    placed = (
        counts.repartitionByRange(n_parts, *[F.col(c) for c in range_keys])
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slices = edge_slices(placed, _PID, group_cols, [F.sum("_c").alias("_slice")])
    by_group = Window.partitionBy(*group_cols)
    before = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {g: f"_og{i}" for i, g in enumerate(group_cols)}
    offsets = slices.select(
        F.col(_PID).alias("_opid"),
        *[F.col(g).alias(renamed[g]) for g in group_cols],
        F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_off"),
        F.sum("_slice").over(by_group).alias("_all"),
    )
    # NULL group keys must meet their own offsets: join NULL-safely.
    cond = F.col(_PID) == F.col("_opid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(renamed[g]))
    slice_ = Window.partitionBy(_PID, *group_cols)
    within = slice_.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", F.sum("_c").over(within).alias("_upto"), F.sum("_c").over(slice_).alias("_own"))
    cum = summed.join(F.broadcast(offsets), cond, "left").select(
        *group_cols,
        "_v",
        (F.coalesce("_off", F.lit(0)) + F.col("_upto")).alias("_hi"),
        (F.coalesce("_off", F.lit(0)) + F.col("_upto") - F.col("_c")).alias("_lo"),
        F.coalesce("_all", "_own").alias("_n"),
    )
    # Positions (0-based) each quantile needs: floor and ceil of q * (n - 1).
    picks = []
    conds = []
    for q, name in zip(quantiles, names):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_lo") <= lo_pos) & (lo_pos < F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_pos) & (hi_pos < F.col("_hi"))
        conds += [at_lo, at_hi]
        picks += [
            F.max(F.when(at_lo, F.col("_v"))).alias(f"{name}__lo"),
            F.max(F.when(at_hi, F.col("_v"))).alias(f"{name}__hi"),
            F.max(pos - lo_pos).alias(f"{name}__f"),
        ]
    needed = conds[0]
    for c in conds[1:]:
        needed = needed | c
    chosen = cum.where(needed).groupBy(*group_cols).agg(F.max("_n").alias("n"), *picks)
    out = [F.col(g) for g in group_cols] + [F.col("n").cast("bigint")]
    for name in names:
        lo, hi, f = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__f")
        out.append(F.when(f == 0, lo).otherwise(lo + f * (hi - lo)).cast("double").alias(name))
    return chosen.select(*out)


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact interpolated median per group (see ``exact_percentiles``)."""
    return exact_percentiles(df, group_cols, value, [0.5], [name])
