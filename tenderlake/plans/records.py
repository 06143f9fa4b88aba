"""Complete tender records for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.plans.warehouse import Warehouse


def tender_records(wh: Warehouse) -> DataFrame:
    """One record per tender with its buyer and the ordered lists of its lines, bids and awards.

    Tenders without bids or awards have empty lists. A record holds all that
    belongs to its tender, so the largest tender must fit in a task.
    """

    def listed(table: DataFrame, name: str, *fields: str) -> DataFrame:
        return table.groupBy("tender_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))

    headers = wh.tender_lines.groupBy("tender_id").agg(
        F.first(F.struct("institution_id", "title", "status", "published_on")).alias("header"),
        F.array_sort(F.collect_list(F.struct("line_no", "product_code", "description", "line_budget"))).alias("lines"),
    )
    bids = listed(wh.bid_lines, "bids", "bid_id", "line_no", "supplier_id", "bid_unit_price")
    awards = listed(wh.award_lines, "awards", "line_no", "bid_id", "supplier_id", "award_unit_price")
    buyers = wh.institutions.select("institution_id", F.col("name").alias("institution_name"))
    return (
        headers.select("tender_id", "header.*", "lines")
        .join(buyers, "institution_id", "left")
        .join(bids, "tender_id", "left")
        .join(awards, "tender_id", "left")
        .select(
            "tender_id", "institution_id", "institution_name", "title", "status", "published_on", "lines",
            F.coalesce("bids", F.array()).alias("bids"), F.coalesce("awards", F.array()).alias("awards"),
        )
    )
