"""Newest-version pick, rival medians and distributed running totals."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tenderlake.operators.dedupe import latest_per_key
from tenderlake.operators.ordering import percent_rank, row_numbers, running_totals
from tenderlake.operators.rival import line_competition, line_median


def test_latest_per_key_keeps_newest_period(spark):
    df = spark.createDataFrame(
        [("a", "1", "old", "202501"), ("a", "1", "new", "202503"), ("a", "1", "new", "202503"),
         ("a", "2", "only", "202502"), ("b", "1", "x", "202501")],
        "k1 string, k2 string, v string, period string",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k1", "k2"]).collect())
    assert got == [("a", "1", "new", "202503"), ("a", "2", "only", "202502"), ("b", "1", "x", "202501")]


def test_rival_median_excludes_own_supplier(spark):
    df = spark.createDataFrame(
        [("L", "A", 10.0), ("L", "A", 12.0), ("L", "B", 20.0), ("L", "C", 40.0),
         ("M", "S", 5.0), ("L", None, 99.0)],
        "line string, supplier string, unit double",
    )
    out = line_competition(df, ["line"], "supplier", "unit").select(
        "line", "supplier", "unit", "_bidders", "_rival_median"
    )
    got = {(r.line, r.supplier, r.unit): (r._bidders, r._rival_median) for r in out.collect()}
    assert got[("L", "A", 10.0)] == (3, 30.0)
    assert got[("L", "A", 12.0)] == (3, 30.0)
    assert got[("L", "B", 20.0)] == (3, 12.0)
    assert got[("L", "C", 40.0)] == (3, 12.0)
    assert got[("M", "S", 5.0)] == (1, None)
    assert got[("L", None, 99.0)][1] is None


def test_rival_median_matches_brute_force_on_a_hot_line(spark):
    import statistics

    rng = random.Random(3)
    rows = []
    for i in range(1500):
        line = "hot" if i % 3 else f"l{rng.randint(0, 40)}"
        sup = None if rng.random() < 0.05 else f"s{rng.randint(0, 60)}"
        unit = None if rng.random() < 0.05 else float(rng.choice([1, 2, 2, 3, 5, 8, rng.randint(0, 99)]))
        rows.append((i, line, sup, unit))
    df = spark.createDataFrame(rows, "id int, line string, supplier string, unit double").repartition(6)
    out = line_competition(df, ["line"], "supplier", "unit")
    got = {r.id: (r._bidders, r._rival_median) for r in out.collect()}
    assert len(got) == len(rows)
    for i, line, sup, _ in rows:
        on_line = [r for r in rows if r[1] == line]
        bidders = len({r[2] for r in on_line if r[2] is not None})
        rivals = [r[3] for r in on_line if r[2] is not None and r[3] is not None and r[2] != sup]
        want = statistics.median(rivals) if sup is not None and rivals else None
        assert got[i][0] == bidders
        assert got[i][1] == want, (i, line, sup)


def test_line_median_on_short_and_hot_lines(spark):
    import statistics

    rng = random.Random(5)
    rows = [(i, "hot" if i % 3 else f"l{rng.randint(0, 90)}", None if i % 7 == 0 else float(rng.randint(0, 99))) for i in range(2100)]
    df = spark.createDataFrame([*rows, (-1, None, 1.0), (-2, "unpriced", None)], "id int, line string, price double").repartition(6)
    got = {r.id: (r._n, r._m) for r in line_median(df, ["line"], "price").collect()}
    assert len(got) == len(rows) + 1 and got[-2] == (1, None)
    for i, line, _ in rows:
        prices = [r[2] for r in rows if r[1] == line]
        priced = [x for x in prices if x is not None]
        assert got[i] == (len(prices), statistics.median(priced) if priced else None)


def test_supplier_behaviour_shuffles_offers_once(spark, sf_small):
    """The rows are read twice but joined once: the plan has no scan of the bid or award lines' keys left."""
    from tenderlake.jobs import supplier_behaviour

    plan = supplier_behaviour(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "offers-" in plan and "line_no" not in plan


def test_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g int, w double").repartition(7)
    out, totals = running_totals(df, [F.col("g").asc(), F.col("id").asc()], {"cw": F.col("w")})
    got = {r.id: r.cw for r in out.collect()}
    acc = 0.0
    for i, g, w in sorted(rows, key=lambda r: (r[1], r[0])):
        acc += w
        assert abs(got[i] - acc) < 1e-9
    assert abs(totals["cw"] - acc) < 1e-9


def test_running_within_matches_brute_force_per_group(spark):
    from tenderlake.operators.ordering import running_within

    rng = random.Random(5)
    rows = [(i, None if i % 11 == 0 else ("hot" if i % 2 else f"g{i % 5}"), rng.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, g string, w int").repartition(5)
    out = running_within(df, ["g"], ["w", "id"], F.col("w"), "cum", "tot")
    got = {r.id: (r.cum, r.tot) for r in out.collect()}
    for i, g, w in rows:
        same = [r for r in rows if r[1] == g]
        want = sum(r[2] for r in same if (r[2], r[0]) <= (w, i))
        assert got[i] == (want, sum(r[2] for r in same))


def test_rank_within_numbers_each_group_from_zero(spark):
    from tenderlake.operators.ordering import rank_within

    rng = random.Random(9)
    rows = [(i, None if i % 13 == 0 else ("hot" if i % 3 else f"g{i % 4}"), rng.randint(0, 5)) for i in range(700)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(4)
    out = rank_within(df, ["g"], ["v", "id"], "pos", "size").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.v, r.id, r.pos, r.size))
    assert sum(len(x) for x in by_group.values()) == len(rows)
    for g, items in by_group.items():
        items.sort()
        assert [pos for _, _, pos, _ in items] == list(range(len(items)))
        assert {size for *_, size in items} == {len(items)}


def test_row_numbers_are_a_permutation(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    out, n = row_numbers(df, [F.col("k").asc()])
    got = sorted((r.k, r.row_no) for r in out.collect())
    assert n == 1000
    assert [rn for _, rn in got] == list(range(1, 1001))


def test_percent_rank_ties_share(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, 0.2), (4, 0.9)], "id int, p double")
    got = {r.id: r.pct_rank for r in percent_rank(df, "p").collect()}
    assert got == {1: 0.0, 2: 1 / 3, 3: 1 / 3, 4: 1.0}


def test_percent_rank_single_row(spark):
    df = spark.createDataFrame([(1, 0.4)], "id int, p double")
    assert percent_rank(df, "p").first().pct_rank == 0.0


def test_exact_percentiles_match_numpy_per_group(spark):
    import numpy as np

    from tenderlake.operators.quantiles import exact_percentiles

    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 300))) for _ in range(3000)]
    rows += [(f"g{i % 40}", rng.random()) for i in range(400)]
    rows += [(None, 1.0), (None, 2.0), (None, 4.0), (None, 10.0), ("solo", 5.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    qs = [0.25, 0.5, 0.9]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", qs, ["a", "b", "c"]).collect()}
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.quantile(np.array(vals), qs)
        assert got[g].n == len(vals)
        for name, w in zip(["a", "b", "c"], want):
            assert abs(getattr(got[g], name) - w) < 1e-9
    assert got[None].b == 3.0


def test_exact_percentiles_without_groups(spark):
    from tenderlake.operators.quantiles import exact_median

    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)], "v double")
    assert exact_median(df, [], "v").first().median == 3.0


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_newest_rows_dealt_for_a_join_are_not_shuffled_again(spark):
    head = spark.range(50).selectExpr("string(id % 7) t", "string(id) h", "string(id % 3) period")
    line = spark.range(50).selectExpr("string(id % 7) t", "string(id % 5) l", "string(id) v", "string(id % 3) period")
    plain = latest_per_key(line, ["t", "l"]).join(latest_per_key(head, ["t"]).drop("period"), "t")
    dealt = latest_per_key(line, ["t", "l"], together=["t"]).join(latest_per_key(head, ["t"]).drop("period"), "t")
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, plain.collect()))
    assert _shuffles(dealt.hint("merge")) <= 2


def test_competition_of_ordinary_lines_takes_one_shuffle(spark):
    bids = spark.range(200).selectExpr("string(id % 40) line", "string(id % 9) supplier", "double(id) unit")
    none = spark.createDataFrame([], "line string")
    assert _shuffles(line_competition(bids, ["line"], "supplier", "unit", none)) == 1


def test_crowded_lines_are_ranked_with_the_same_result(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice(["s", "t", "u", None]), float(rng.randint(0, 9))) for i in range(90)]
    bids = spark.createDataFrame(rows, "id int, line string, supplier string, unit double")
    crowded = spark.createDataFrame([("a",), (None,)], "line string")
    seen, ranked = line_competition(bids, ["line"], "supplier", "unit"), line_competition(bids, ["line"], "supplier", "unit", crowded)
    assert sorted(ranked.collect(), key=lambda r: r.id) == sorted(seen.select(ranked.columns).collect(), key=lambda r: r.id)


def test_only_groups_at_partition_borders_get_offsets(spark):
    from tenderlake.operators.ordering import edge_slices

    placed = spark.range(5000).selectExpr("id div 5 g").repartitionByRange(4, "g").withColumn("p", F.spark_partition_id())
    assert edge_slices(placed, "p", ["g"], [F.count("*").alias("n")]).count() <= 8
