"""Large tables are moved between tasks, and worked out, as seldom as the jobs allow."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest

from tenderlake import jobs
from tenderlake.plans import features, warehouse
from tenderlake.plans.warehouse import Warehouse


@pytest.fixture
def no_broadcast(spark):
    """Plans as they are for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_tender_lines_stay_with_their_tender(spark, sf_small, no_broadcast):
    # Headers, lines and awards move once each.
    assert _shuffles(jobs.staging_warehouse(spark, sf_small).tender_lines) == 3


def test_features_move_once_for_their_labels(spark, no_broadcast):
    awards = spark.createDataFrame([("t", "1", "b", "s"), ("t", "1", "c", None)], "tender_id string, line_no string, bid_id string, supplier_id string")
    bids = awards.selectExpr("*", "date'2026-01-01' AS bid_on")
    labelled = features.label_outcomes(bids, Warehouse(tables={"award_lines": awards}), "2026-01-02")
    assert _shuffles(labelled) == 2
    # A bid without a supplier never wins.
    assert {r.bid_id: r.label for r in labelled.collect()} == {"b": True, "c": False}


def test_behaviour_is_worked_out_once_for_the_feature_table(spark, sf_small, monkeypatch):
    seen = []
    build = jobs.segmentation.feature_matrix
    monkeypatch.setattr(jobs.segmentation, "feature_matrix", lambda rows, least: seen.append(rows) or build(rows, least))
    jobs.feature_table(spark, sf_small)
    assert _shuffles(seen[0]) == 0


def test_reports_build_only_the_tables_they_read(spark, sf_small, monkeypatch):
    staging = tempfile.mkdtemp(prefix="run-staging-", dir="/tmp")
    for table in Path(sf_small).glob("stg_*.parquet"):
        shutil.copy(table, staging)
    built = []
    for name in ("build_tender_lines", "build_bid_lines", "build_award_lines", "build_products", "build_suppliers"):
        build = getattr(warehouse, name)
        monkeypatch.setattr(warehouse, name, lambda *a, name=name, build=build: built.append(name) or build(*a))
    lines = sorted(jobs.lines_by_procedure(spark, staging).collect())
    assert built == ["build_tender_lines"]
    # The next report finds them, and a complete warehouse says the same.
    jobs.largest_tenders(spark, staging).collect()
    assert built == ["build_tender_lines"]
    jobs.rebuild_warehouse(spark, staging)
    assert sorted(jobs.lines_by_procedure(spark, staging).collect()) == lines
