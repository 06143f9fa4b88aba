"""Follow-up reports over the warehouse: how suppliers' success evolves, how
long buyers take to award after bids open, how often awards are split, and how
awarded prices move against the estimates over time.

All three are grouped aggregates over the facts; joins are on the tender-line
key (and supplier), so a hot line or supplier is split by AQE's skew handling
and partial aggregation, never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.parse import clean_code
from tenderlake.operators.quantiles import exact_median
from tenderlake.plans.warehouse import LINE_KEY, Warehouse


def supplier_win_rate_trend(wh: Warehouse) -> DataFrame:
    """Per supplier and month of bidding: bid lines, lines won and win rate.

    A bid line is won when its supplier is among the line's awarded
    suppliers. Bid lines without a supplier or a bid date form their own
    groups (a NULL supplier never wins).
    """
    winners = (
        wh.award_lines.select(*LINE_KEY, "supplier_id").distinct().withColumn("_won", F.lit(True))
    )
    bids = wh.bid_lines.select(*LINE_KEY, "supplier_id", F.trunc("bid_on", "month").alias("month"))
    per = (
        bids.join(winners, LINE_KEY + ["supplier_id"], "left")
        .groupBy("supplier_id", "month")
        .agg(
            F.count("*").cast("bigint").alias("lines_bid"),
            F.count_if(F.coalesce(F.col("_won"), F.lit(False))).cast("bigint").alias("lines_won"),
        )
    )
    return per.withColumn("win_rate", (F.col("lines_won") / F.col("lines_bid")).cast("double"))


def buyer_award_delay_by_procedure(wh: Warehouse) -> DataFrame:
    """Quartiles of days from bid opening to award per buyer and procedure type.

    One value per awarded tender line with both dates known and the award on
    or after the opening. Days take few distinct values (bounded by the
    calendar), so Spark's ``percentile`` keeps a small map per group.
    """
    awarded = wh.award_lines.groupBy(*LINE_KEY).agg(F.max("awarded_on").alias("awarded_on"))
    lines = wh.tender_lines.select(*LINE_KEY, "institution_id", "procedure_type", "opens_on")
    days = F.datediff(F.col("awarded_on"), F.col("opens_on"))
    joined = (
        lines.join(awarded, LINE_KEY, "inner")
        .where(F.col("awarded_on").isNotNull() & F.col("opens_on").isNotNull() & (days >= 0))
        .select("institution_id", "procedure_type", days.cast("double").alias("days"))
    )
    q = F.percentile("days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    per = joined.groupBy("institution_id", "procedure_type").agg(
        F.count("*").cast("bigint").alias("awarded_lines"), q.alias("_q")
    )
    return per.select(
        "institution_id",
        "procedure_type",
        "awarded_lines",
        F.col("_q")[0].cast("double").alias("p25_days"),
        F.col("_q")[1].cast("double").alias("median_days"),
        F.col("_q")[2].cast("double").alias("p75_days"),
    )


def split_award_share(wh: Warehouse) -> DataFrame:
    """Per product segment: awarded lines, lines split between 2+ winners, share.

    Split lines repeat the header amount on every winner, so amount totals
    over them double count; this report sizes that effect. The segment comes
    from the tender line's product code; lines with no known segment form the
    NULL segment.
    """
    winners = wh.award_lines.groupBy(*LINE_KEY).agg(
        F.count_distinct("supplier_id").alias("_winners")
    )
    prods = wh.products.select("product_id", "segment")
    lines = (
        wh.tender_lines.select(*LINE_KEY, "product_code")
        .join(winners, LINE_KEY, "inner")
        .withColumn("_pid", clean_code("product_code").cast("bigint"))
        .join(prods, F.col("_pid") == F.col("product_id"), "left")
    )
    per = lines.groupBy("segment").agg(
        F.count("*").cast("bigint").alias("awarded_lines"),
        F.count_if(F.col("_winners") >= 2).cast("bigint").alias("split_lines"),
    )
    return per.withColumn(
        "split_share", (F.col("split_lines") / F.col("awarded_lines")).cast("double")
    )


def segment_price_trend(wh: Warehouse) -> DataFrame:
    """Per product segment and award month: the median awarded unit price over
    the line's estimated unit price, and how many award lines it covers.

    Award lines with a positive unit price on tender lines with a positive
    estimate and a known segment count, over the whole history. A segment's
    month can hold many award lines, so the median comes from the distributed
    order-statistics operator.
    """
    lines = wh.clean_tender_lines.where(
        F.col("segment").isNotNull() & (F.col("est_unit_price") > 0)
    ).select(*LINE_KEY, "segment", "est_unit_price")
    ratios = (
        wh.award_lines.where(F.col("award_unit_price") > 0)
        .join(lines, LINE_KEY, "inner")
        .select(
            "segment",
            F.trunc("awarded_on", "month").alias("month"),
            (F.col("award_unit_price") / F.col("est_unit_price")).alias("ratio"),
        )
    )
    med = exact_median(ratios, ["segment", "month"], "ratio", "median_award_ratio")
    return med.select("segment", "month", F.col("n").alias("award_lines"), "median_award_ratio")
