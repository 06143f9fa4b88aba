"""Builds that break off stay unseen, and readers keep the last complete one."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tenderlake import versions
from tenderlake.plans import history
from tenderlake.sources.staging import STAGING_TABLES, Staging, staging_schema


def test_broken_build_is_not_seen(spark):
    root = tempfile.mkdtemp(prefix="run-versions-", dir="/tmp")

    def broken(path):
        spark.range(1).write.parquet(f"{path}/part")
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        versions.build(spark, root, broken)
    assert versions.current(spark, root) is None
    first = versions.build(spark, root, spark.range(3).write.parquet)
    with pytest.raises(RuntimeError):
        versions.build(spark, root, broken)
    assert versions.current(spark, root) == first and spark.read.parquet(first).count() == 3
    assert versions.current(spark, root) != versions.build(spark, root, spark.range(4).write.parquet)
    assert spark.read.parquet(versions.current(spark, root)).count() == 4


def _staging(spark, **rows):
    tables = {}
    for name in STAGING_TABLES:
        schema = staging_schema(name)
        filled = [tuple(r.get(c) for c in schema.names) for r in rows.get(name[4:], [])]
        tables[name[4:]] = spark.createDataFrame(filled, schema)
    return Staging(**tables)


def test_history_follows_every_change(spark):
    """A value that comes back starts a new version; copies and mere restatements do not."""
    told = [("202501", "A"), ("202501", "A"), ("202502", "A"), ("202503", None), ("202504", None), ("202505", "A"), ("202506", "a")]
    stg = _staging(spark, tenders=[{"tender_id": "t", "period": p, "status": s, "opens_on": "08/11/2025", "tender_estimate": "1,5"} for p, s in told])
    got = sorted(map(tuple, history.tender_history(stg).select("version", "valid_from", "valid_to", "status").collect()))
    assert got == [(1, "202501", "202503", "A"), (2, "202503", "202505", None), (3, "202505", "202506", "A"), (4, "202506", None, "a")]
    assert history.tender_history(_staging(spark)).count() == 0


def test_links_list_unmatched_keys(spark):
    stg = _staging(
        spark,
        tenders=[{"tender_id": "1", "institution_id": "x"}, {"tender_id": "1", "institution_id": None}],
        bids=[{"bid_id": "b", "tender_id": "01", "supplier_id": None}, {"bid_id": "c", "tender_id": "1"}],
    )
    keys = history.link_keys(stg).cache()
    assert {(r.child, r.parent, *r.key) for r in keys.where(~F.col("in_parent")).collect()} == {("tenders", "institutions", "x"), ("bids", "tenders", "01")}
    report = {(r.child, r.parent): tuple(r)[2:] for r in history.link_report(keys).collect()}
    assert len(report) == 10 and report["bids", "tenders"] == (2, 1, 0.5) and report["bids", "suppliers"] == (0, 0, None)


def test_known_at_leaves_out_later_snapshots(spark):
    stg = _staging(spark, tenders=[{"tender_id": "1", "period": p} for p in ("202512", "202601", None)])
    assert [r.period for r in stg.known_at("2025-12-31").tenders.collect()] == ["202512"]
