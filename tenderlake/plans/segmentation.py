"""Supplier segmentation: behaviour measures, features, clustering and its
diagnostics, profiles and benchmarks.

Every bidding supplier gets one behaviour row (volume, breadth, resolved and
won lines, rivals, relative price, awarded amount). Suppliers with enough
resolved lines are clustered on seven log-scaled, standardised features; the
clusters are named after their centroids and described for the dashboard.

Scale notes: the behaviour table is one grouped aggregate over bid lines; the
per-line figures it needs (bids, median price) come from a window on the
tender-line key. Everything after that works on one row per supplier, a table
that grows with the supplier registry, not with the feed. Pairwise distances
(silhouette) are computed block against block with JVM-side array functions,
so no row per pair of suppliers is ever produced.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import clean_code, code_segment
from tenderlake.operators.ordering import running_within
from tenderlake.operators.quantiles import exact_median, exact_percentiles
from tenderlake.operators.rival import line_median
from tenderlake.operators.shares import share_of_total
from tenderlake.plans.warehouse import LINE_KEY, Warehouse
from tenderlake.session import scratch_path

FEATURES = [
    "log_lines", "log_segments", "log_institutions", "win_rate", "log_rivals", "log_price",
    "log_ticket",
]
MEASURES = [
    "lines_bid", "tenders", "segments", "institutions", "resolved_lines", "lines_won",
    "mean_rivals", "median_relative_price", "awarded_amount",
]
PROFILE_NAMES = ["generalists", "no awards", "niche", "focused competitors"]
KNOWN_SIZES = ("Microemprendedor", "Pequeña", "Mediana", "Grande")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------ behaviour


def supplier_behaviour(wh: Warehouse) -> DataFrame:
    """One behaviour row per bidding supplier (a NULL supplier is one row)."""
    bids = wh.bid_lines.select(*LINE_KEY, "supplier_id", "product_code", "bid_unit_price")
    awarded_to = wh.award_lines.groupBy(*LINE_KEY).agg(F.collect_set("supplier_id").alias("_winners"))
    rel = F.when((F.col("_n") >= 2) & (F.col("_m") > 0), F.col("bid_unit_price") / F.col("_m"))
    # Read twice below, so the rows are kept instead of being joined again.
    path = scratch_path(wh.spark, "offers")
    (
        line_median(bids, LINE_KEY, "bid_unit_price")
        .join(awarded_to, LINE_KEY, "left")
        .select(
            "supplier_id",
            "tender_id",
            # The product dimension holds every valid code with this segment.
            code_segment(clean_code("product_code")).alias("_segment"),
            "_n",
            F.col("_winners").isNotNull().alias("_resolved"),
            F.coalesce(F.array_contains("_winners", F.col("supplier_id")), F.lit(False)).alias("_won"),
            rel.alias("_rel"),
        )
        .write.parquet(path)
    )
    detail = wh.spark.read.parquet(path)
    per_supplier = detail.groupBy("supplier_id").agg(
        F.count("*").cast("bigint").alias("lines_bid"),
        F.count_distinct("tender_id").cast("bigint").alias("tenders"),
        # There are fewer than a hundred segments.
        F.size(F.collect_set("_segment")).cast("bigint").alias("segments"),
        F.count_if("_resolved").cast("bigint").alias("resolved_lines"),
        F.count_if("_won").cast("bigint").alias("lines_won"),
        F.avg(F.col("_n") - 1).cast("double").alias("mean_rivals"),
    )
    # Exact median per supplier with the distributed operator: the busiest
    # supplier holds a twelfth of all bid lines.
    rel_median = exact_median(detail, ["supplier_id"], "_rel", "median_relative_price").select(
        F.col("supplier_id").alias("_rid"), "median_relative_price"
    )
    per_supplier = per_supplier.join(
        rel_median, per_supplier["supplier_id"].eqNullSafe(rel_median["_rid"]), "left"
    ).drop("_rid")
    tender_buyers = wh.tender_lines.select("tender_id", "institution_id").distinct()
    institutions = (
        detail.select("supplier_id", "tender_id")
        .distinct()
        .join(tender_buyers, "tender_id", "inner")
        .groupBy("supplier_id")
        .agg(F.count_distinct("institution_id").cast("bigint").alias("institutions"))
    )
    awarded = wh.award_lines.groupBy("supplier_id").agg(F.sum("award_amount").alias("_awarded"))
    registry = wh.suppliers.select("supplier_id", "size", "supplier_type", "zone")
    # Plain equality: the NULL supplier's row finds no buyers, awards or registry entry.
    out = (
        per_supplier.join(institutions, "supplier_id", "left")
        .join(awarded, "supplier_id", "left")
        .join(registry, "supplier_id", "left")
    )
    return out.select(
        "supplier_id", "size", "supplier_type", "zone", "lines_bid", "tenders", "segments",
        "institutions", "resolved_lines", "lines_won", "mean_rivals", "median_relative_price",
        F.coalesce(F.col("_awarded"), F.lit(0.0)).cast("double").alias("awarded_amount"),
    )


def cluster_population(behaviour: DataFrame, min_resolved: int = 5) -> DataFrame:
    """Counts of clustered and occasional suppliers and the clustered share of lines."""
    clustered = F.col("resolved_lines") >= min_resolved
    return behaviour.agg(
        F.count_if(clustered).cast("bigint").alias("clustered"),
        F.count_if(~clustered).cast("bigint").alias("occasional"),
        F.try_divide(
            F.sum(F.when(clustered, F.col("lines_bid"))).cast("double"),
            F.sum("lines_bid").cast("double"),
        ).alias("line_share"),
    )


def ticket_expr() -> Column:
    return F.when(F.col("lines_won") > 0, F.col("awarded_amount") / F.col("lines_won")).otherwise(
        F.lit(0.0)
    )


def clipped_price() -> Column:
    """Median relative price clipped to [0.25, 4], NULL taken as 1."""
    p = F.col("median_relative_price")
    return F.when(p.isNull(), F.lit(1.0)).otherwise(F.least(F.greatest(p, F.lit(0.25)), F.lit(4.0)))


def clustered_suppliers(behaviour: DataFrame, min_resolved: int = 5) -> DataFrame:
    """Clustered suppliers with the raw measures and the seven features."""
    pop = behaviour.where(F.col("resolved_lines") >= min_resolved)
    inst = F.coalesce(F.col("institutions"), F.lit(1)).cast("double")
    return pop.select(
        "*",
        F.log1p(F.col("lines_bid").cast("double")).alias("log_lines"),
        F.log(F.greatest(F.col("segments"), F.lit(1)).cast("double")).alias("log_segments"),
        F.log(F.greatest(inst, F.lit(1.0))).alias("log_institutions"),
        (F.col("lines_won") / F.col("resolved_lines")).cast("double").alias("win_rate"),
        F.log1p(F.col("mean_rivals")).alias("log_rivals"),
        F.log(clipped_price()).alias("log_price"),
        F.log1p(ticket_expr()).alias("log_ticket"),
        ticket_expr().alias("ticket"),
    )


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """z = (x - mean) / population deviation, 0 where the deviation is 0.

    The 2 x len(cols) moments come from one aggregate; only those numbers
    reach the driver.
    """
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = df
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{c}{suffix}", z.cast("double"))
    return out


def feature_matrix(behaviour: DataFrame, min_resolved: int = 5) -> DataFrame:
    """Clustered suppliers with the seven features and their z-scores (wide)."""
    return standardize(clustered_suppliers(behaviour, min_resolved), FEATURES)


def feature_matrix_long(wide: DataFrame) -> DataFrame:
    """One row per (supplier, feature): value and z."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(f"{f}_z").alias("z"))
                for f in FEATURES
            ]
        )
    ).alias("x")
    return wide.select("supplier_id", stacked).select(
        "supplier_id",
        F.col("x.feature").alias("feature"),
        F.col("x.value").cast("double").alias("value"),
        F.col("x.z").cast("double").alias("z"),
    )


# ------------------------------------------------------------------ statistics


def _long(df: DataFrame, cols: list[str], name: str = "measure") -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("x")
    ).select(f"x.{name}", "x.v")


def describe_features(behaviour: DataFrame, cols: list[str] = MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, p50, p90, p99 and max per measure."""
    long = _long(behaviour, cols)
    per = long.groupBy("measure").agg(
        F.count("v").cast("bigint").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    # Each measure spans every supplier: exact quantiles without one task per measure.
    q = exact_percentiles(long, ["measure"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).drop("n")
    return per.join(q, "measure", "left").select(
        "measure", "count", "mean", "std", "min", "p50", "p90", "p99", "max"
    )


def _bias_corrected_skew(col: str) -> Column:
    n = F.count(col)
    g1 = F.skewness(col)
    return F.when(
        (n >= 3) & (F.var_pop(col) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2)
    ).cast("double")


SKEW_PAIRS = [
    ("lines_bid", "log_lines"),
    ("segments", "log_segments"),
    ("_inst1", "log_institutions"),
    ("win_rate", "win_rate"),
    ("mean_rivals", "log_rivals"),
    ("_price", "log_price"),
    ("ticket", "log_ticket"),
]


def skew_report(clustered: DataFrame) -> DataFrame:
    """Bias-corrected skewness of each measure before and after its transform."""
    df = clustered.withColumn("_inst1", F.coalesce(F.col("institutions"), F.lit(1)).cast("double"))
    df = df.withColumn("_price", clipped_price())
    aggs = []
    for before, after in SKEW_PAIRS:
        aggs.append(_bias_corrected_skew(before).alias(f"b_{after}"))
        aggs.append(_bias_corrected_skew(after).alias(f"a_{after}"))
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(after).alias("feature"),
                        F.col(f"b_{after}").alias("skew_before"),
                        F.col(f"a_{after}").alias("skew_after"),
                    )
                    for _, after in SKEW_PAIRS
                ]
            )
        ).alias("x")
    ).select("x.*")


def feature_histograms(long: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins between each feature's minimum and maximum."""
    bounds = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per feature (seven): a fixed-size broadcast.
    j = long.join(F.broadcast(bounds), "feature")
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width * bins), F.lit(bins - 1))
    ).cast("int")
    per = j.groupBy("feature", b.alias("bin"), "lo", "hi").agg(F.count("*").cast("bigint").alias("rows"))
    return per.select(
        "feature", "bin", (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        "rows",
    )


def correlation_matrix(wide: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair, rounded to 2 decimals; NULL
    when either column is constant. One aggregate computes all pairs."""
    aggs = [F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.corr(a, b).alias(f"c_{a}__{b}"))
    row = wide.agg(*aggs)
    structs = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            const = (F.col(f"s_{a}") == 0) | (F.col(f"s_{b}") == 0)
            # Round twice: first away the last bits of floating noise, so a
            # value that is mathematically x.xx5 rounds the same on any engine.
            val = F.when(const, F.lit(None)).otherwise(F.round(F.round(F.col(f"c_{x}__{y}"), 10), 2))
            structs.append(
                F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), val.cast("double").alias("corr"))
            )
    return row.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


# ------------------------------------------------------------------ clustering


#: k-means runs until no centre moves; this bounds a fit that swings between two states.
MAX_ITERATIONS = 1_000

#: k-means restarts that the driver submits at the same time.
RESTARTS_AT_ONCE = 8


def z_vectors(wide: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"{f}_z" for f in FEATURES], outputCol="z").transform(wide)


def kmeans_best(wide: DataFrame, k: int = 4, n_init: int = 20, seed: int = 42):
    """k-means on the z vectors, keeping the restart with the lowest
    within-cluster sum of squares. Restarts run at the same time, each with a
    seed drawn from ``seed``, so different seeds share no restarts."""
    data = z_vectors(wide).select("supplier_id", "z").cache()

    def fit(restart: int):
        model = KMeans(k=k, seed=restart, maxIter=MAX_ITERATIONS, tol=0.0, featuresCol="z", predictionCol="cluster").fit(data)
        return model, model.summary.trainingCost

    try:
        with ThreadPoolExecutor(RESTARTS_AT_ONCE) as pool:
            return min(pool.map(fit, restart_seeds(seed, n_init)), key=lambda m: m[1])
    finally:
        data.unpersist()


def restart_seeds(seed: int, n: int) -> list[int]:
    """``n`` different seeds for the restarts of one fit."""
    return random.Random(seed).sample(range(2**31), n)


def assign(wide: DataFrame, model) -> DataFrame:
    return model.transform(z_vectors(wide)).drop("z").withColumn("cluster", F.col("cluster").cast("int"))


def centroids(wide: DataFrame, cluster: str = "cluster") -> list[dict]:
    """Mean z vector and size per non-empty cluster (k rows to the driver)."""
    rows = wide.groupBy(cluster).agg(
        F.count("*").alias("suppliers"), *[F.avg(f"{f}_z").alias(f) for f in FEATURES]
    ).collect()
    return sorted((r.asDict() for r in rows), key=lambda r: r[cluster])


def profile_names(cents: list[dict], cluster: str = "cluster") -> dict[int, str]:
    """Name clusters in turn from their centroids.

    Highest log_lines: generalists; of the rest, lowest win_rate: no awards;
    then lowest log_rivals: niche; the last: focused competitors. Ties go to
    the smaller cluster number. With more than four clusters the remaining
    ones are numbered.
    """
    left = sorted(cents, key=lambda r: r[cluster])
    names: dict[int, str] = {}
    rules = [("log_lines", True), ("win_rate", False), ("log_rivals", False)]
    for name, (feat, highest) in zip(PROFILE_NAMES, rules):
        if not left:
            break
        if highest:
            pick = min(left, key=lambda r: (-r[feat], r[cluster]))
        else:
            pick = min(left, key=lambda r: (r[feat], r[cluster]))
        names[pick[cluster]] = name
        left = [r for r in left if r[cluster] != pick[cluster]]
    if left:
        names[left[0][cluster]] = PROFILE_NAMES[3]
        for extra, r in enumerate(left[1:], start=1):
            names[r[cluster]] = f"profile {len(PROFILE_NAMES) + extra}"
    return names


def name_clusters(wide: DataFrame, cluster: str = "cluster") -> DataFrame:
    """cluster, profile, suppliers for each non-empty cluster."""
    cents = centroids(wide, cluster)
    names = profile_names(cents, cluster)
    rows = [(int(c[cluster]), names[c[cluster]], int(c["suppliers"])) for c in cents]
    return wide.sparkSession.createDataFrame(rows, "cluster int, profile string, suppliers bigint")


def with_profiles(wide: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Attach the profile name of each supplier's cluster (k-row broadcast)."""
    names = name_clusters(wide, cluster).select(F.col("cluster").alias(cluster), "profile")
    return wide.join(F.broadcast(names), cluster, "inner")


def profile_mart(profiled: DataFrame) -> DataFrame:
    """The supplier-profile mart read by the dashboard."""
    return profiled.select(
        "supplier_id", "profile", "size", "lines_bid", "segments", "institutions", "win_rate",
        "mean_rivals", "ticket", "awarded_amount",
    )


def inertia(wide: DataFrame, cluster: str = "cluster") -> float:
    """Within-cluster sum of squared distances to the cluster means."""
    sq = reduce(lambda a, b: a + b, [(F.col(f"{f}_z") - F.col(f"_c_{f}")) ** 2 for f in FEATURES])
    return float(_with_centroid(wide, cluster).select(sq.alias("d")).agg(F.sum("d")).first()[0] or 0.0)


def _with_centroid(wide: DataFrame, cluster: str) -> DataFrame:
    """Each row with its cluster's mean z-values as ``_c_<feature>``.

    The means are a grouped aggregate (partial per task) with one row per
    cluster - at most k rows - broadcast back, so no cluster is a single task.
    """
    means = wide.groupBy(F.col(cluster).alias("_ck")).agg(
        *[F.avg(f"{f}_z").alias(f"_c_{f}") for f in FEATURES]
    )
    return wide.join(F.broadcast(means), F.col(cluster).eqNullSafe(F.col("_ck")), "inner").drop("_ck")


def _block_distance_sums(clusters: list[int], zcols: list[str]):
    """Per probe and cluster: summed distance to, and count of, the other members of one block."""

    def run(pdf):
        import pandas as pd

        probe = pdf[pdf["_probe"]]
        member = pdf[~pdf["_probe"]]
        if probe.empty:
            return pd.DataFrame({"supplier_id": [], "c": [], "k": [], "d": [], "m": []})
        zq = member[zcols].to_numpy(dtype=float)
        qc = member["c"].to_numpy()
        q_null = member["supplier_id"].isna().to_numpy()
        q_sid = member["supplier_id"].fillna("").to_numpy(dtype=object)
        n_p = len(probe)
        d_out = np.zeros((n_p, len(clusters)))
        m_out = np.zeros((n_p, len(clusters)), dtype=np.int64)
        zp_all = probe[zcols].to_numpy(dtype=float)
        p_null = probe["supplier_id"].isna().to_numpy()
        p_sid = probe["supplier_id"].fillna("").to_numpy(dtype=object)
        masks = [qc == k for k in clusters]
        step = 256
        for lo in range(0, n_p, step):
            hi = min(n_p, lo + step)
            d = np.sqrt(((zp_all[lo:hi, None, :] - zq[None, :, :]) ** 2).sum(-1))
            other = ~((p_null[lo:hi, None] == q_null[None, :]) & (p_sid[lo:hi, None] == q_sid[None, :]))
            for j, mk in enumerate(masks):
                use = other & mk[None, :]
                d_out[lo:hi, j] = np.where(use, d, 0.0).sum(1)
                m_out[lo:hi, j] = use.sum(1)
        return pd.DataFrame(
            {
                "supplier_id": np.repeat(probe["supplier_id"].to_numpy(dtype=object), len(clusters)),
                "c": np.repeat(probe["c"].to_numpy(), len(clusters)),
                "k": np.tile(np.array(clusters, dtype=np.int64), n_p),
                "d": d_out.reshape(-1),
                "m": m_out.reshape(-1),
            }
        )

    return run


def silhouette(wide: DataFrame, cluster: str = "cluster", block_size: int = 2048) -> DataFrame:
    """Exact Euclidean silhouette per cluster and overall.

    Suppliers are split into blocks of at most ``block_size``. Each pair of
    blocks (probe block, member block) is one group: the probe block's
    suppliers sum their distances to the member block per cluster with numpy
    in that task. A group holds at most two blocks, and the rows produced are
    suppliers x blocks x clusters, never suppliers squared.
    """
    spark = wide.sparkSession
    zcols = [f"{f}_z" for f in FEATURES]
    pts = wide.select(
        F.col("supplier_id").cast("string").alias("supplier_id"),
        F.col(cluster).cast("int").alias("c"),
        *[F.col(z).cast("double").alias(z) for z in zcols],
    )
    n = pts.count()
    if n == 0:
        return spark.createDataFrame(
            [], "cluster int, suppliers bigint, mean_s double, share_negative double, overall double"
        )
    clusters = sorted(r[0] for r in pts.select("c").distinct().collect())
    nb = max(1, math.ceil(n / block_size))
    keyed = pts.withColumn("_blk", F.pmod(F.xxhash64("supplier_id"), F.lit(nb)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))
    cols = ["supplier_id", "c", *zcols]
    probes = keyed.select(F.lit(True).alias("_probe"), F.col("_blk").alias("_pb"), every.alias("_mb"), *cols)
    members = keyed.select(F.lit(False).alias("_probe"), every.alias("_pb"), F.col("_blk").alias("_mb"), *cols)
    partial = (
        probes.unionByName(members)
        .groupBy("_pb", "_mb")
        .applyInPandas(
            _block_distance_sums(clusters, zcols),
            "supplier_id string, c int, k int, d double, m long",
        )
        .groupBy("supplier_id", "c", "k")
        .agg(F.sum("d").alias("d"), F.sum("m").alias("m"))
    )
    mean_d = F.when(F.col("m") > 0, F.col("d") / F.col("m"))
    per = partial.groupBy("supplier_id", "c").agg(
        F.max(F.when(F.col("k") == F.col("c"), mean_d)).alias("a"),
        F.min(F.when((F.col("k") != F.col("c")) & (F.col("m") > 0), mean_d)).alias("b"),
        F.max(F.when(F.col("k") == F.col("c"), F.col("m"))).alias("own_others"),
    )
    s = F.when(
        (F.col("own_others") == 0) | F.col("b").isNull(), F.lit(0.0)
    ).otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    per = per.withColumn("s", s)
    overall = per.agg(F.avg("s")).first()[0]
    return per.groupBy(F.col("c").alias("cluster")).agg(
        F.count("*").cast("bigint").alias("suppliers"),
        F.avg("s").alias("mean_s"),
        F.avg((F.col("s") < 0).cast("double")).alias("share_negative"),
    ).withColumn("overall", F.lit(overall).cast("double"))


def davies_bouldin(wide: DataFrame, cluster: str = "cluster") -> tuple[int, float | None]:
    """(clusters, index): mean over clusters of the worst (S_i + S_j) / d(c_i, c_j)."""
    d = F.sqrt(reduce(lambda a, b: a + b, [(F.col(f"{f}_z") - F.col(f"_c_{f}")) ** 2 for f in FEATURES]))
    spread = _with_centroid(wide, cluster).select(cluster, d.alias("d")).groupBy(cluster).agg(F.avg("d").alias("S"))
    cents = {c[cluster]: c for c in centroids(wide, cluster)}
    S = {r[cluster]: r["S"] for r in spread.collect()}
    ks = sorted(cents)
    if len(ks) < 2:
        return len(ks), None
    vec = {k: np.array([cents[k][f] for f in FEATURES]) for k in ks}
    worst = []
    for i in ks:
        worst.append(max((S[i] + S[j]) / float(np.linalg.norm(vec[i] - vec[j])) for j in ks if j != i))
    return len(ks), float(np.mean(worst))


def adjusted_rand(df: DataFrame, a: str, b: str) -> tuple[int, float]:
    """(rows, adjusted Rand index) of two labelings; 1 when the denominator is 0."""
    def c2(x):
        return x * (x - 1) / 2.0

    cells = df.groupBy(a, b).agg(F.count("*").alias("n"))
    row = cells.agg(
        F.sum(F.col("n") * (F.col("n") - 1) / 2.0).alias("ij"), F.sum("n").alias("n")
    ).first()
    ai = df.groupBy(a).agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1) / 2.0)).first()[0]
    bj = df.groupBy(b).agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1) / 2.0)).first()[0]
    n = int(row["n"] or 0)
    if n == 0:
        return 0, 1.0
    sij, ai, bj = float(row["ij"] or 0), float(ai or 0), float(bj or 0)
    expected = ai * bj / c2(n) if c2(n) else 0.0
    denom = 0.5 * (ai + bj) - expected
    return n, 1.0 if denom == 0 else (sij - expected) / denom


def pca_projection(wide: DataFrame, k: int = 2) -> DataFrame:
    """Scores on the first k principal components of the z vectors, with each
    component's explained-variance ratio. Only the 7 x 7 covariance matrix
    reaches the driver."""
    zc = [f"{f}_z" for f in FEATURES]
    aggs = [F.avg(F.col(a) * F.col(b)).alias(f"{a}|{b}") for i, a in enumerate(zc) for b in zc[i:]]
    aggs += [F.avg(c).alias(f"m|{c}") for c in zc]
    row = wide.agg(*aggs).first()
    d = len(zc)
    cov = np.zeros((d, d))
    for i, a in enumerate(zc):
        for j in range(i, d):
            b = zc[j]
            v = row[f"{a}|{b}"] - row[f"m|{a}"] * row[f"m|{b}"]
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum())
    cols = []
    for c in range(k):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        cols.append(reduce(lambda x, y: x + y, [F.col(zc[i]) * F.lit(float(v[i])) for i in range(d)]).alias(f"pc{c + 1}"))
    ratios = [F.lit(float(vals[c] / total) if total else None).cast("double").alias(f"ratio{c + 1}") for c in range(k)]
    return wide.select("supplier_id", *cols, *ratios)


def cluster_profiles(profiled: DataFrame) -> DataFrame:
    """Per profile: size, medians of the raw measures, awarded total and share."""
    med = ["lines_bid", "segments", "institutions", "win_rate", "mean_rivals", "median_relative_price", "ticket"]
    per = profiled.groupBy("profile").agg(
        F.count("*").cast("bigint").alias("suppliers"),
        F.sum("awarded_amount").cast("double").alias("awarded"),
    )
    # A profile can hold most suppliers: exact medians from the distributed
    # operator over (profile, measure), turned back into one column per measure.
    long = profiled.select(
        "profile",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in med])
        ).alias("x"),
    ).select("profile", "x.measure", "x.v")
    medians = (
        exact_median(long, ["profile", "measure"], "v", "m")
        .groupBy("profile")
        .pivot("measure", med)
        .agg(F.first("m"))
    )
    out = per.join(medians, per["profile"].eqNullSafe(medians["profile"]), "left").select(
        per["profile"], "suppliers", *[medians[c].cast("double").alias(c) for c in med], "awarded"
    )
    return share_of_total(out, "awarded", "awarded_share")


def cluster_z_means(profiled: DataFrame) -> DataFrame:
    """Mean z-score per profile and feature."""
    per = profiled.groupBy("profile").agg(*[F.avg(f"{f}_z").alias(f) for f in FEATURES])
    return per.select(
        "profile",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_z")) for f in FEATURES])).alias("x"),
    ).select("profile", F.col("x.feature").alias("feature"), F.col("x.mean_z").cast("double").alias("mean_z"))


def size_composition(profiled: DataFrame) -> DataFrame:
    """Full profile x size grid of counts and each profile's shares."""
    grid = profiled.select("profile").distinct().select(
        "profile", F.explode(F.array(*[F.lit(x) for x in KNOWN_SIZES])).alias("size")
    )
    counts = profiled.where(F.col("size").isin(*KNOWN_SIZES)).groupBy("profile", "size").agg(
        F.count("*").alias("n")
    )
    cells = grid.join(counts, ["profile", "size"], "left").withColumn(
        "suppliers", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    total = F.sum("suppliers").over(Window.partitionBy("profile"))
    return cells.select(
        "profile", "size", "suppliers",
        F.when(total > 0, F.col("suppliers") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def chi2_sf(x: float, dof: int) -> float:
    """Upper-tail probability of a chi-square variable (regularised gamma Q)."""
    if dof <= 0:
        return float("nan")
    a, z = dof / 2.0, x / 2.0
    if z <= 0:
        return 1.0
    gln = math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000):
            ap += 1
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    b = z + 1 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - gln) * h


def size_independence(composition: DataFrame) -> DataFrame:
    """Chi-square test of profile against size, with Cramér's V."""
    cells = [(r["profile"], r["size"], int(r["suppliers"])) for r in composition.collect()]
    rows_t: dict[str, int] = {}
    cols_t: dict[str, int] = {}
    for p, s, n in cells:
        rows_t[p] = rows_t.get(p, 0) + n
        cols_t[s] = cols_t.get(s, 0) + n
    rows_k = [p for p, t in rows_t.items() if t > 0]
    cols_k = [s for s, t in cols_t.items() if t > 0]
    n = sum(rows_t[p] for p in rows_k)
    obs = {(p, s): c for p, s, c in cells}
    chi2 = 0.0
    for p in rows_k:
        for s in cols_k:
            e = rows_t[p] * cols_t[s] / n if n else 0.0
            if e:
                chi2 += (obs.get((p, s), 0) - e) ** 2 / e
    r, c = len(rows_k), len(cols_k)
    dof = (r - 1) * (c - 1)
    p_value = chi2_sf(chi2, dof) if dof > 0 else None
    m = min(r, c) - 1
    v = math.sqrt(chi2 / (n * m)) if n and m > 0 else None
    return composition.sparkSession.createDataFrame(
        [(chi2, dof, p_value, v)], "chi2 double, dof int, p_value double, cramers_v double"
    )


BOX_MEASURES = ["lines_bid", "segments", "institutions", "win_rate", "mean_rivals", "median_relative_price", "ticket"]
LOG_SCALE = ("lines_bid", "ticket")


def cluster_box_stats(profiled: DataFrame) -> DataFrame:
    """Quartiles and 1.5 x IQR whiskers per profile and measure."""
    long = profiled.select(
        "profile",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in BOX_MEASURES])).alias("x"),
    ).select("profile", "x.measure", "x.v").where(F.col("v").isNotNull())
    logm = F.col("measure").isin(*LOG_SCALE)
    pos_share = long.groupBy("profile", "measure").agg(
        F.avg((F.col("v") > 0).cast("double")).alias("_pos")
    )
    used = (
        long.join(pos_share, ["profile", "measure"])
        .where(~logm | ((F.col("_pos") >= 0.5) & (F.col("v") > 0)))
    )
    q = used.groupBy("profile", "measure").agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.count("*").cast("bigint").alias("values"),
    ).select("profile", "measure", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "values")
    iqr = F.col("q3") - F.col("q1")
    whiskers = used.join(q, ["profile", "measure"]).groupBy("profile", "measure").agg(
        F.min(F.when(F.col("v") >= F.col("q1") - 1.5 * iqr, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("q3") + 1.5 * iqr, F.col("v"))).alias("upper_whisker"),
    )
    return q.join(whiskers, ["profile", "measure"]).select(
        "profile", "measure", "q1", "median", "q3", "lower_whisker", "upper_whisker", "values"
    )


BENCHMARK_INDICATORS = ["lines_bid", "segments", "institutions", "win_rate", "mean_rivals", "ticket"]


def supplier_benchmark(profiled: DataFrame) -> DataFrame:
    """Each supplier against its profile's median and all clustered suppliers."""
    long = profiled.select(
        "supplier_id", "profile",
        F.explode(F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("value")) for c in BENCHMARK_INDICATORS])).alias("x"),
    ).select("supplier_id", "profile", "x.indicator", "x.value")
    medians = exact_median(long, ["profile", "indicator"], "value", "profile_median").drop("n")
    # Share at or below among non-NULL values: a running count over the
    # distinct values of each indicator, spread over many tasks.
    counts = long.where(F.col("value").isNotNull()).groupBy("indicator", "value").agg(
        F.count("*").alias("_c")
    )
    cum = running_within(counts, ["indicator"], ["value"], F.col("_c"), "_cum", "_tot").select(
        "indicator", "value", (F.col("_cum") / F.col("_tot")).alias("_share")
    )
    return (
        long.join(medians, ["profile", "indicator"], "left")
        .join(cum, ["indicator", "value"], "left")
        .select(
            "supplier_id", "indicator", "profile", "value", F.col("profile_median").cast("double"),
            F.col("_share").cast("double").alias("at_or_below"),
        )
    )


def opportunity_map(wh: Warehouse, min_lines: int = 100) -> DataFrame:
    """Per segment with enough demand: lines, bids per line, share without bids
    and whether it is a high-demand, low-competition opportunity."""
    tendered = wh.bid_lines.select("tender_id").distinct()
    per_line_bids = wh.bid_lines.groupBy(*LINE_KEY).agg(F.count("*").alias("_b"))
    prods = wh.products.select("product_id", "segment", "segment_name")
    lines = (
        wh.tender_lines.select(*LINE_KEY, "product_code")
        .join(tendered, "tender_id", "left_semi")
        .withColumn("_pid", clean_code("product_code").cast("bigint"))
        .join(prods, F.col("_pid") == F.col("product_id"), "inner")
        .join(per_line_bids, LINE_KEY, "left")
        .withColumn("_b", F.coalesce(F.col("_b"), F.lit(0)))
    )
    per = lines.groupBy("segment").agg(
        F.any_value("segment_name").alias("segment_name"),
        F.count("*").cast("bigint").alias("lines"),
        F.avg("_b").cast("double").alias("bids_per_line"),
        F.avg((F.col("_b") == 0).cast("double")).alias("share_without_bids"),
    ).where(F.col("lines") >= min_lines)
    # At most one row per segment (under a hundred): medians over a tiny table.
    whole = Window.partitionBy()
    med_lines = F.percentile(F.col("lines").cast("double"), 0.5).over(whole)
    med_bpl = F.percentile(F.col("bids_per_line"), 0.5).over(whole)
    return per.select(
        F.col("segment").cast("int"), "segment_name", "lines", "bids_per_line", "share_without_bids",
        ((F.col("lines") >= med_lines) & (F.col("bids_per_line") <= med_bpl)).alias("opportunity"),
    )
