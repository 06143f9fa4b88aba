"""Point-in-time history, labels, pending bids, splits and folds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenderlake.plans import features
from tenderlake.plans.warehouse import Warehouse

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
BID_LINE_COLS = (
    "tender_id string, bid_id string, line_no string, supplier_id string, bid_on date, "
    "product_code string"
)
AWARD_COLS = "tender_id string, line_no string, bid_id string, supplier_id string"


def _history_warehouse(spark):
    bid_lines = spark.createDataFrame(
        [
            ("t1", "b1", "1", "s", D1, "x"),
            ("t2", "b2", "1", "s", D1, "y"),
            ("t3", "b3", "1", "s", D2, "x"),
            ("t4", "b4", "1", "s", D3, "z"),
            ("t5", "b5", "1", "s", None, "w"),
        ],
        BID_LINE_COLS,
    )
    awards = spark.createDataFrame([("t1", "1", "b1", "s")], AWARD_COLS)
    return Warehouse(tables={"bid_lines": bid_lines, "award_lines": awards})


def test_prior_win_rate_and_products_use_strictly_earlier_days(spark):
    wh = _history_warehouse(spark)
    rate = {r.bid_on: r.prior_win_rate for r in features.prior_win_rate(wh).collect()}
    prods = {r.bid_on: r.prior_distinct_products for r in features.prior_distinct_products(wh).collect()}
    assert rate == {D1: None, D2: 0.5, D3: 1 / 3}
    assert prods == {D1: 0.0, D2: 2.0, D3: 2.0}
    assert None not in rate and None not in prods


def test_later_bids_never_change_earlier_rows(spark):
    wh = _history_warehouse(spark)
    before = {r.bid_on: r.prior_win_rate for r in features.prior_win_rate(wh).collect()}
    later = spark.createDataFrame([("t9", "b9", "1", "s", dt.date(2026, 2, 1), "q")], BID_LINE_COLS)
    wh2 = Warehouse(tables={"bid_lines": wh.bid_lines.unionByName(later), "award_lines": wh.award_lines})
    after = {r.bid_on: r.prior_win_rate for r in features.prior_win_rate(wh2).collect()}
    assert all(after[d] == v for d, v in before.items())


def test_labels_and_pending(spark):
    as_of = dt.date(2026, 9, 30)
    feats = spark.createDataFrame(
        [
            ("t1", "1", "b1", "s1", as_of - dt.timedelta(days=10), as_of, False),
            ("t2", "1", "b2", "s1", as_of - dt.timedelta(days=90), as_of, False),
            ("t2", "1", "b3", "s2", as_of - dt.timedelta(days=91), as_of, False),
            ("t3", "1", "b4", "s3", as_of - dt.timedelta(days=200), as_of, True),
            ("t3", "2", "b5", "s4", None, as_of, True),
        ],
        "tender_id string, line_no string, bid_id string, supplier_id string, bid_on date, "
        "opens_on date, awarded boolean",
    )
    awards = spark.createDataFrame([("t3", "1", "b4", "s3")], AWARD_COLS)
    wh = Warehouse(tables={"award_lines": awards})
    got = {r.bid_id: r.label for r in features.label_outcomes(feats, wh, as_of).collect()}
    # b1 and b2 are undecided (no award on the tender, at most 90 days old).
    assert got == {"b3": False, "b4": True, "b5": False}

    openings = spark.createDataFrame(
        [(as_of + dt.timedelta(days=1),), (as_of,), (as_of - dt.timedelta(days=90),),
         (as_of - dt.timedelta(days=91),)],
        "opens_on date",
    ).withColumn("awarded", F.lit(False))
    kept = [r.opens_on for r in features.pending_bids(openings, as_of).collect()]
    assert sorted(kept) == [as_of - dt.timedelta(days=90), as_of]


def test_split_and_folds(spark):
    rows = [(f"b{i:02d}", "1", dt.date(2026, 1, 1) + dt.timedelta(days=i), i % 2 == 0) for i in range(15)]
    df = spark.createDataFrame(rows, "bid_id string, line_no string, bid_on date, label boolean")
    train, test, n_train = features.chronological_split(df)
    assert n_train == 12 and train.count() == 12 and test.count() == 3
    assert {r.bid_id for r in test.collect()} == {"b12", "b13", "b14"}
    folds = sorted(features.time_series_folds(train, n_train).collect(), key=lambda r: r.fold)
    assert [(r.train_rows, r.valid_rows) for r in folds] == [(2, 2), (4, 2), (6, 2), (8, 2), (10, 2)]
    assert folds[0].valid_first_bid_on == dt.date(2026, 1, 3)


def test_null_dates_sort_last_in_split(spark):
    rows = [("b1", "1", None, True)] + [
        (f"c{i}", "1", dt.date(2026, 1, 1) + dt.timedelta(days=i), False) for i in range(4)
    ]
    df = spark.createDataFrame(rows, "bid_id string, line_no string, bid_on date, label boolean")
    _, test, n_train = features.chronological_split(df)
    assert n_train == 4 and [r.bid_id for r in test.collect()] == ["b1"]


def test_training_split_sorts_only_the_named_columns(spark, sf_small):
    from tenderlake import jobs

    whole, _, n = jobs.training_split(spark, sf_small)
    narrow, _, same_n = jobs.training_split(spark, sf_small, columns=["label"])
    assert narrow.columns == ["bid_on", "bid_id", "line_no", "label", "row_no"] and same_n == n
    assert narrow.exceptAll(whole.select(narrow.columns)).isEmpty() and narrow.count() == whole.count()


def test_training_rows_are_those_of_the_split(spark):
    # Many bids on few days and some without a date, made up for the test.
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]
    for n, undated in ((17, False), (17, True), (1, False)):
        rows = [(f"b{i % 5}", str(i), None if undated else days[i % 3], True) for i in range(n)]
        df = spark.createDataFrame(rows, "bid_id string, line_no string, bid_on date, label boolean")
        want = features.chronological_split(df)[0].drop("row_no")
        assert sorted(r.line_no for r in features.training_rows(df).collect()) == sorted(r.line_no for r in want.collect())
