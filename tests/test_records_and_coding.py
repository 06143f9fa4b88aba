"""Tender records, suggested segments and simulated prices."""

import pytest
from pyspark.sql import functions as F

from tenderlake import jobs
from tenderlake.plans import coding


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_hold_every_row_once(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    wh = jobs.warehouse(spark, path)
    records = jobs.export_tender_records(spark, path).collect()
    tenders = {r.tender_id for r in records}
    assert len(tenders) == len(records)
    names = {r.institution_id: r.name for r in wh.institutions.collect()}
    lines = [(r.tender_id, *x) for r in records for x in r.lines]
    bids = [(r.tender_id, *x) for r in records for x in r.bids]
    awards = [(r.tender_id, *x) for r in records for x in r.awards]

    def rows(table, *columns):
        return [tuple(r) for r in table.select("tender_id", *columns).collect() if r.tender_id in tenders]

    # The lists are in binary text order of their keys, and no row is lost or doubled.
    assert sorted(lines, key=str) == sorted(rows(wh.tender_lines, "line_no", "product_code", "description", "line_budget"), key=str)
    assert sorted(bids, key=str) == sorted(rows(wh.bid_lines, "bid_id", "line_no", "supplier_id", "bid_unit_price"), key=str)
    assert sorted(awards, key=str) == sorted(rows(wh.award_lines, "line_no", "bid_id", "supplier_id", "award_unit_price"), key=str)
    for r in records:
        assert r.institution_name == names.get(r.institution_id)
        for entries in (r.lines, r.bids, r.awards):
            keys = [(x[0].encode(), x[1].encode() if entries is not r.lines else b"") for x in entries]
            assert keys == sorted(keys)


def test_segments_are_learned_from_descriptions(spark, sf_small):
    wh = jobs.warehouse(spark, sf_small)
    found = coding.suggest_segments(wh, "2026-04-01")
    assert found.where("suggested_segment IS NULL").count() == 0
    known = found.where("segment IS NOT NULL")
    right, n = known.agg(F.count_if(F.col("segment") == F.col("suggested_segment")), F.count("*")).first()
    taught = wh.clean_tender_lines.where("segment IS NOT NULL AND published_on < '2026-04-01'")
    usual = taught.groupBy("segment").count().orderBy(F.desc("count"), "segment").first().segment
    assert n and right >= 2 * known.where(F.col("segment") == usual).count()
    assert coding.suggest_segments(wh, "1900-01-01").count() == 0
