"""Per-line competition measures: bidder counts, price medians and rival price medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators.ordering import rank_within
from tenderlake.operators.quantiles import exact_median
from tenderlake.session import scratch_path

#: Rows of one line that may meet in one place.
CROWD = 1_000


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def line_competition(
    bids: DataFrame,
    line_keys: Sequence[str],
    supplier: str,
    unit: str | Column,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Bidder count and rival median unit price for every bid row.

    For each line (``line_keys``) this counts distinct non-NULL suppliers
    (``_bidders``) and, for each row, takes the median unit price over the rows
    of *other* suppliers on the same line (``_rival_median``; the row's own
    supplier is excluded entirely, rows with a NULL supplier or unit are never
    rivals). The rival median is NULL for a NULL supplier or when no rival has
    a price.

    Lines of up to ``CROWD`` rows see all their offers in a window, which takes
    one shuffle of the rows. Longer ones are ranked across tasks instead.
    ``crowded`` holds the line keys, or some of them, of all lines that may be
    longer; without it the rows are counted first.
    """
    keys = list(line_keys)
    unit = F.col(unit) if isinstance(unit, str) else unit
    if crowded is None:
        crowded = bids.groupBy(*keys).count().where(F.col("count") > CROWD).select(*keys)
    path = scratch_path(bids.sparkSession, "crowded")
    crowded.write.parquet(path)
    crowded = bids.sparkSession.read.parquet(path)
    if crowded.isEmpty():
        return _seen_in_line(bids, keys, supplier, unit)
    few = _join_null_safe(bids, crowded, crowded.columns, "left_anti")
    many = _join_null_safe(bids, crowded, crowded.columns, "left_semi")
    return _seen_in_line(few, keys, supplier, unit).unionByName(_ranked_in_line(many, keys, supplier, unit))


def line_median(rows: DataFrame, line_keys: Sequence[str], value: str) -> DataFrame:
    """Rows with how many rows their line has (``_n``) and its median of ``value`` (``_m``).

    Lines of up to ``CROWD`` rows are read in a window, which leaves the rows
    dealt by ``line_keys``. Rows without a line are dropped.
    """
    keys = list(line_keys)
    rows = rows.dropna(subset=keys)
    path = scratch_path(rows.sparkSession, "crowded")
    rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > CROWD).write.parquet(path)
    crowded = rows.sparkSession.read.parquet(path)
    few = rows if crowded.isEmpty() else rows.join(crowded, keys, "left_anti")
    line, n = Window.partitionBy(*keys), F.size("_values")
    low, high = F.get("_values", F.floor((n - 1) / 2).cast("int")), F.get("_values", F.floor(n / 2).cast("int"))
    seen = (
        few.repartition(*keys)
        .select("*", F.count("*").over(line).alias("_n"), F.collect_list(F.col(value).cast("double")).over(line).alias("_values"))
        .withColumn("_values", F.sort_array("_values"))
        .withColumn("_m", F.when(n % 2 == 1, low).when(n > 0, low + F.lit(0.5) * (high - low)))
        .drop("_values")
    )
    if crowded.isEmpty():
        return seen
    many = rows.join(crowded, keys)
    return seen.unionByName(many.join(exact_median(many, keys, value, "_m").drop("n"), keys, "left"))


def _seen_in_line(bids: DataFrame, keys: list[str], supplier: str, unit: Column) -> DataFrame:
    """The measures of lines whose offers fit in a row."""
    line = Window.partitionBy(*keys)
    offer = F.when(
        F.col(supplier).isNotNull() & unit.isNotNull(),
        F.struct(F.col(supplier).alias("s"), unit.cast("double").alias("u")),
    )
    seen = bids.repartition(*keys).select(
        "*",
        F.size(F.collect_set(supplier).over(line)).cast("long").alias("_bidders"),
        F.collect_list(offer).over(line).alias("_offers"),
    )
    rivals = F.transform(F.filter("_offers", lambda o: o["s"] != F.col(supplier)), lambda o: o["u"])
    n = F.size("_rivals")
    middle = (F.get("_rivals", F.floor((n - 1) / 2).cast("int")) + F.get("_rivals", F.floor(n / 2).cast("int"))) / 2
    return (
        seen.withColumn("_rivals", F.sort_array(rivals))
        .withColumn("_rival_median", F.when(F.col(supplier).isNotNull() & (n > 0), middle))
        .drop("_offers", "_rivals")
    )


def _ranked_in_line(bids: DataFrame, keys: list[str], supplier: str, unit: Column) -> DataFrame:
    """The measures of lines of any length.

    No line is gathered in one place, so a line that draws a third of all bids
    costs the same as many small ones. Every priced offer gets its position
    ``g`` in its line (ordered by price, then supplier) and its position ``j``
    among its own supplier's offers on that line; ``g - j`` is then the number
    of rival offers below it. Removing supplier s leaves ``rest`` offers whose
    median sits at rival positions ``r1 = floor((rest - 1) / 2)`` and
    ``r2 = floor(rest / 2)``; the rival offer at rival position r has line
    position ``r + #(own offers with g - j <= r)``. Those two positions are
    looked up with an equi-join on (line, position). Positions come from
    ``rank_within`` (range partitioning and slice offsets), the counts from
    ordinary partial aggregates.
    """
    priced = bids.where(F.col(supplier).isNotNull() & unit.isNotNull()).select(
        *keys, F.col(supplier).alias("_s"), unit.cast("double").alias("_u")
    )
    in_line = rank_within(priced, keys, ["_u", "_s"], "_g", "_N")
    in_own = rank_within(in_line, keys + ["_s"], ["_u", "_g"], "_j", "_m")

    rest = F.col("_N") - F.col("_m")
    below = in_own.select(
        *keys,
        "_s",
        (F.col("_g") - F.col("_j")).alias("_b"),
        F.floor((rest - 1) / 2).alias("_r1"),
        F.floor(rest / 2).alias("_r2"),
        "_m",
    )
    own_counts = below.groupBy(*keys, "_s").agg(
        F.max("_m").alias("_m"),
        F.count(F.when(F.col("_b") <= F.col("_r1"), 1)).alias("_c1"),
        F.count(F.when(F.col("_b") <= F.col("_r2"), 1)).alias("_c2"),
    )
    line_size = in_line.groupBy(*keys).agg(F.max("_N").alias("_N"))

    # Every (line, supplier) pair, priced or not: a supplier without a price
    # on the line still has rivals.
    pairs = bids.where(F.col(supplier).isNotNull()).select(*keys, F.col(supplier).alias("_s")).distinct()
    bidders = pairs.groupBy(*keys).agg(F.count("*").alias("_bidders"))

    with_sizes = _join_null_safe(pairs, line_size, keys, "left")
    with_sizes = _join_null_safe(with_sizes, own_counts, keys + ["_s"], "left")
    rest_all = F.coalesce(F.col("_N"), F.lit(0)) - F.coalesce(F.col("_m"), F.lit(0))
    targets = with_sizes.select(
        *keys,
        "_s",
        rest_all.alias("_rest"),
        (F.floor((rest_all - 1) / 2) + F.coalesce(F.col("_c1"), F.lit(0))).alias("_p1"),
        (F.floor(rest_all / 2) + F.coalesce(F.col("_c2"), F.lit(0))).alias("_p2"),
    )
    at = in_line.select(*keys, "_g", "_u")
    lo = at.withColumnRenamed("_g", "_p1").withColumnRenamed("_u", "_v1")
    hi = at.withColumnRenamed("_g", "_p2").withColumnRenamed("_u", "_v2")
    looked = _join_null_safe(targets, lo, keys + ["_p1"], "left")
    looked = _join_null_safe(looked, hi, keys + ["_p2"], "left")
    medians = looked.select(
        *keys,
        F.col("_s").alias("_ms"),
        F.when(F.col("_rest") > 0, (F.col("_v1") + F.col("_v2")) / 2).alias("_rival_median"),
    )

    out = _join_null_safe(bids, bidders, keys, "left").withColumn(
        "_bidders", F.coalesce(F.col("_bidders"), F.lit(0)).cast("long")
    )
    cond = F.col(supplier) == F.col("_ms")
    renamed = medians.select(*[F.col(k).alias(f"_mk_{k}") for k in keys], "_ms", "_rival_median")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_mk_{k}"))
    return out.join(renamed, cond, "left").drop("_ms", *[f"_mk_{k}" for k in keys])
