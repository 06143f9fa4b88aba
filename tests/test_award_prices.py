"""Usual prices are exact medians, also where a product has more prices than fit in one bunch."""

from __future__ import annotations

import random
from datetime import date, timedelta
from statistics import median

import pytest

from tenderlake.operators import quantiles
from tenderlake.plans import purchasing
from tenderlake.plans.warehouse import Warehouse


def test_usual_price_is_the_median_of_the_year_before(spark, monkeypatch):
    monkeypatch.setattr(purchasing, "BUNCH", 7)
    # A row per price and day would be ranked here.
    monkeypatch.setattr(quantiles, "exact_percentiles", lambda *a: 1 / 0)
    draw = random.Random(5)
    rows = []
    for code, n in (("4" * 16, 300), ("5" * 16, 9), ("6" * 16, 1)):
        for i in range(n):
            rows.append((f"{code[0]}-{i}", "1", "b", code, date(2025, 1, 1) + timedelta(draw.randrange(600)), float(draw.randrange(1, 60))))
    rows += [("x", "1", "b", "4" * 16, None, 5.0), ("y", "1", "b", None, date(2025, 5, 5), 5.0), ("z", "1", "b", "4" * 16, date(2025, 5, 5), 0.0)]
    lines = spark.createDataFrame(
        rows, "tender_id string, line_no string, bid_id string, product_code string, awarded_on date, award_unit_price double"
    )
    got = {r.tender_id: r for r in purchasing.award_prices(Warehouse(tables={"award_lines": lines})).collect()}
    assert len(got) == 310
    for tender, _, _, code, day, price in rows[:310]:
        before = [r[5] for r in rows[:310] if r[3] == code and 1 <= (day - r[4]).days <= 365]
        assert got[tender].earlier_awards == len(before)
        assert got[tender].usual_price == (pytest.approx(median(before)) if before else None)
        assert got[tender].price_ratio == (pytest.approx(price / median(before)) if before else None)
