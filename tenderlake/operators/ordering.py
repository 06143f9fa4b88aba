"""Operations over a global order without funnelling rows into one task.

A window with no PARTITION BY runs in a single task. Instead the rows are
range-partitioned by the sort key, checkpointed (which pins which row landed in
which partition and cuts lineage, so a lost executor recomputes nothing
upstream), and only one total per partition travels to the driver. The small
table of partition offsets is broadcast and each partition finishes its
running sums on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.session import shared_dir

_PID = "_pid"


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: dict[str, Column],
) -> tuple[DataFrame, dict[str, float]]:
    """Inclusive running sums of ``values`` in the global ``order``.

    Returns the frame with one ``<name>`` column per running sum and the grand
    totals. Rows that tie on ``order`` are summed in an arbitrary but fixed
    order; pass a unique order (or pre-aggregate ties) when that matters.
    """
    shared_dir(df.sparkSession)  # fail early when no reliable checkpoint folder is set
    names = list(values)
    base = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    placed = base.orderBy(*order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    per_part = placed.groupBy(_PID).agg(*[F.sum(f"_v_{n}").alias(n) for n in names]).collect()
    per_part.sort(key=lambda r: r[_PID])
    offsets, running = [], {n: 0 for n in names}
    for r in per_part:
        offsets.append((int(r[_PID]), *[running[n] for n in names]))
        for n in names:
            running[n] += r[n] or 0
    spark = df.sparkSession
    schema = ", ".join([f"{_PID} int"] + [f"_o_{n} double" for n in names])
    offset_df = spark.createDataFrame(
        [tuple([o[0]] + [float(x) for x in o[1:]]) for o in offsets], schema
    )
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition: a table whose size is fixed by the partition count.
    out = placed.join(F.broadcast(offset_df), _PID, "inner")
    for n in names:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(within))
    out = out.drop(_PID, *[f"_v_{n}" for n in names], *[f"_o_{n}" for n in names])
    return out, {n: float(running[n]) for n in names}


def edge_slices(placed: DataFrame, pid: str, group_cols: Sequence[str], sums: Sequence[Column]) -> DataFrame:
    """``sums`` of the (partition, group) slices whose group may go on in another partition.

    Rows range-partitioned by group hold at most two such groups per partition,
    the first and the last, so the result is small however many groups there are.
    """
    if not group_cols:
        return placed.groupBy(pid).agg(*sums)
    group = F.struct(*group_cols)
    ends = placed.groupBy(pid).agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    ends = ends.select(F.col(pid).alias("_epid"), F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_end"))
    cond = F.col(pid) == F.col("_epid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col("_end")[g])
    return placed.join(F.broadcast(ends), cond, "left_semi").groupBy(pid, *group_cols).agg(*sums)


def row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> tuple[DataFrame, int]:
    """1-based position of each row in ``order`` (make the order unique)."""
    out, totals = running_totals(df, order, {name: F.lit(1)})
    return out.withColumn(name, F.col(name).cast("bigint")), int(totals[name])


def percent_rank(df: DataFrame, value: str, name: str = "pct_rank") -> DataFrame:
    """(rows with a strictly lower ``value``) / (n - 1), 0 when n = 1.

    Ties share a rank. Distinct values are counted first, the running count is
    taken over that (smaller) table, and the result joins back on the value.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("_c"))
    ranked, totals = running_totals(counts, [F.col(value).asc()], {"_cum": F.col("_c")})
    n = totals["_cum"]
    lower = ranked.select(value, (F.col("_cum") - F.col("_c")).alias("_lower"))
    pr = F.lit(0.0) if n <= 1 else F.col("_lower") / F.lit(n - 1)
    return df.join(lower, value, "left").withColumn(name, pr.cast("double")).drop("_lower")


def running_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    name: str = "running",
    total: str = "total",
) -> DataFrame:
    """Inclusive running sum of ``weight`` inside each group, and the group's total; see ``running_sums_within``."""
    out = running_sums_within(df, group_cols, order_cols, {name: weight})
    return out.withColumnRenamed(f"{name}_total", total)


def running_sums_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weights: dict[str, Column]
) -> DataFrame:
    """Inclusive running sums inside each group, as ``<name>`` with the group's ``<name>_total``.

    A window partitioned by the group would hand a hot group to one task.
    Here rows are range-partitioned by (group, order) and checkpointed, so a
    hot group spans many partitions; the slices of groups that cross a border
    are summed - at most two rows per partition - and become offsets that each
    partition adds to its own running sums. Rows tied on
    the order are summed in an arbitrary order. NULL group keys form their
    own group, as in ``groupBy``.
    """
    shared_dir(df.sparkSession)
    group_cols, order_cols = list(group_cols), list(order_cols)
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = (
        df.select("*", *[weight.alias(f"_rw_{n}") for n, weight in weights.items()])
        .repartitionByRange(n_parts, *[F.col(c) for c in group_cols + order_cols])
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slices = edge_slices(placed, _PID, group_cols, [F.sum(f"_rw_{n}").alias(f"_slice_{n}") for n in weights])
    by_group = Window.partitionBy(*group_cols)
    before = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {g: f"_rg{i}" for i, g in enumerate(group_cols)}
    offsets = slices.select(
        F.col(_PID).alias("_rpid"),
        *[F.col(g).alias(renamed[g]) for g in group_cols],
        *[F.coalesce(F.sum(f"_slice_{n}").over(before), F.lit(0)).alias(f"_roff_{n}") for n in weights],
        *[F.sum(f"_slice_{n}").over(by_group).alias(f"_rtot_{n}") for n in weights],
    )
    cond = F.col(_PID) == F.col("_rpid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(renamed[g]))
    slice_ = Window.partitionBy(_PID, *group_cols)
    within = slice_.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select(
        "*",
        *[F.sum(f"_rw_{n}").over(within).alias(f"_rsum_{n}") for n in weights],
        *[F.sum(f"_rw_{n}").over(slice_).alias(f"_rall_{n}") for n in weights],
    )
    joined = summed.join(F.broadcast(offsets), cond, "left")
    # Groups inside one partition have no offsets; a running sum of NULLs only stays NULL.
    crosses = F.col("_rpid").isNotNull()
    sums = {n: F.when(crosses, F.col(f"_roff_{n}") + F.col(f"_rsum_{n}")).otherwise(F.col(f"_rsum_{n}")) for n in weights}
    totals = {f"{n}_total": F.when(crosses, F.col(f"_rtot_{n}")).otherwise(F.col(f"_rall_{n}")) for n in weights}
    return joined.withColumns(sums | totals).drop(
        _PID, "_rpid", *[f"{c}_{n}" for n in weights for c in ("_roff", "_rtot", "_rsum", "_rall", "_rw")], *renamed.values()
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank: str = "rank",
    total: str = "total",
) -> DataFrame:
    """0-based position of each row inside its group, and the group's size.

    Built on ``running_within`` with a weight of one, so a hot group never
    lands in one task. Rows tied on every column they carry are
    interchangeable; give them a unique order otherwise.
    """
    counted = running_within(df, group_cols, order_cols, F.lit(1).cast("bigint"), "_rn", total)
    return counted.withColumn(rank, (F.col("_rn") - 1).cast("bigint")).withColumn(
        total, F.col(total).cast("bigint")
    ).drop("_rn")
