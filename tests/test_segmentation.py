"""Cluster statistics against brute-force computations."""

from __future__ import annotations

import math
import random

import numpy as np

from tenderlake.plans import segmentation as seg

COLS = "supplier_id string, cluster int, " + ", ".join(f"{f}_z double" for f in seg.FEATURES)


def points(spark, n=30, k=3, seed=3):
    rng = random.Random(seed)
    rows = [(f"s{i}", i % k, *[rng.gauss(2.0 * (i % k), 1.0) for _ in seg.FEATURES]) for i in range(n)]
    return rows, spark.createDataFrame(rows, COLS)


def brute_silhouette(rows):
    X = np.array([r[2:] for r in rows])
    lab = np.array([r[1] for r in rows])
    out = []
    for i in range(len(X)):
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        own = (lab == lab[i]) & (np.arange(len(X)) != i)
        if own.sum() == 0:
            out.append(0.0)
            continue
        a = d[own].mean()
        b = min(d[lab == k].mean() for k in set(lab) if k != lab[i])
        out.append((b - a) / max(a, b))
    return out, lab


def test_silhouette_is_exact(spark):
    rows, df = points(spark)
    s, lab = brute_silhouette(rows)
    got = {r.cluster: r for r in seg.silhouette(df, block_size=7).collect()}
    assert abs(next(iter(got.values())).overall - float(np.mean(s))) < 1e-9
    for k in got:
        assert abs(got[k].mean_s - float(np.mean([v for v, c in zip(s, lab) if c == k]))) < 1e-9


def test_silhouette_keeps_a_null_supplier_and_spans_blocks(spark):
    rows, _ = points(spark, n=40, k=4, seed=5)
    rows = [(None, *rows[0][1:])] + rows[1:]
    s, lab = brute_silhouette(rows)
    got = {r.cluster: r for r in seg.silhouette(spark.createDataFrame(rows, COLS), block_size=6).collect()}
    assert sum(r.suppliers for r in got.values()) == 40
    assert abs(next(iter(got.values())).overall - float(np.mean(s))) < 1e-9
    for k in got:
        assert abs(got[k].mean_s - float(np.mean([v for v, c in zip(s, lab) if c == k]))) < 1e-9


def test_singleton_cluster_scores_zero(spark):
    rows, _ = points(spark, n=7)
    rows = rows[:6] + [("lonely", 9, *rows[6][2:])]
    s, _ = brute_silhouette(rows)
    got = {r.cluster: r.mean_s for r in seg.silhouette(spark.createDataFrame(rows, COLS)).collect()}
    assert got[9] == 0.0 and abs(s[-1]) == 0.0


def test_davies_bouldin_matches_formula(spark):
    rows, df = points(spark)
    X = np.array([r[2:] for r in rows])
    lab = np.array([r[1] for r in rows])
    ks = sorted(set(lab))
    cent = {k: X[lab == k].mean(0) for k in ks}
    S = {k: np.sqrt(((X[lab == k] - cent[k]) ** 2).sum(1)).mean() for k in ks}
    want = np.mean([max((S[i] + S[j]) / np.linalg.norm(cent[i] - cent[j]) for j in ks if j != i) for i in ks])
    n, got = seg.davies_bouldin(df)
    assert n == 3 and abs(got - want) < 1e-9


def test_inertia_matches_formula(spark):
    rows, df = points(spark)
    X = np.array([r[2:] for r in rows])
    lab = np.array([r[1] for r in rows])
    want = sum(((X[lab == k] - X[lab == k].mean(0)) ** 2).sum() for k in set(lab))
    assert abs(seg.inertia(df) - want) < 1e-9


def test_adjusted_rand_ignores_label_names(spark):
    df = spark.createDataFrame(
        [(i, i % 3, ["a", "b", "c"][i % 3]) for i in range(30)], "id int, x int, y string"
    )
    assert seg.adjusted_rand(df, "x", "y") == (30, 1.0)


def test_profile_names_follow_centroids():
    cents = [
        {"cluster": 0, "log_lines": 0.1, "win_rate": 0.5, "log_rivals": 0.0},
        {"cluster": 1, "log_lines": 2.0, "win_rate": 0.5, "log_rivals": 0.0},
        {"cluster": 2, "log_lines": 0.0, "win_rate": -1.0, "log_rivals": 0.0},
        {"cluster": 3, "log_lines": 0.0, "win_rate": 0.2, "log_rivals": -1.0},
    ]
    assert seg.profile_names(cents) == {1: "generalists", 2: "no awards", 3: "niche", 0: "focused competitors"}


def test_chi2_survival_function():
    # Known values: P(chi2_1 > 3.841) ~ 0.05; P(chi2_9 > 11.25) ~ 0.259.
    assert abs(seg.chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(seg.chi2_sf(11.249623284443132, 9) - 0.25898591) < 1e-6
    assert abs(seg.chi2_sf(30.0, 4) - 4.894437e-06) < 1e-10


def test_skew_correction(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)], "x double")
    got = df.agg(seg._bias_corrected_skew("x")).first()[0]
    assert abs(got - 1.4693) < 1e-3
    assert not math.isnan(got)


def test_restart_seeds_of_different_seeds_do_not_overlap():
    drawn = [s for seed in (1, 2, 3, 42) for s in seg.restart_seeds(seed, 20)]
    assert len(set(drawn)) == 80
