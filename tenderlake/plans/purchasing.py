"""Reviews of how buyers purchase: prices against the year before, split purchases, and waiting times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import clean_code
from tenderlake.operators.ordering import rank_within
from tenderlake.operators.spread import spread_join
from tenderlake.plans.warehouse import Warehouse
from tenderlake.session import scratch_path

#: Neighbouring prices of a product that are looked through together.
BUNCH = 1_000
SMALL_PROCEDURE = "LICITACION REDUCIDA"


def award_prices(wh: Warehouse, days: int = 365) -> DataFrame:
    """Every priced award beside the median price of its product over the ``days`` before.

    All awards of a product on one day look back on the same prices, so medians
    are taken per product and day.
    """
    priced = wh.award_lines.select(
        "tender_id", "line_no", "bid_id", clean_code("product_code").alias("product_code"), "awarded_on", "award_unit_price"
    ).where(F.col("product_code").isNotNull() & F.col("awarded_on").isNotNull() & (F.col("award_unit_price") > 0))
    return priced.join(_usual_prices(priced, days), ["product_code", "awarded_on"], "left").select(
        "tender_id", "line_no", "bid_id", "product_code", "awarded_on", "award_unit_price",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("earlier_awards"), "usual_price",
        (F.col("award_unit_price") / F.col("usual_price")).alias("price_ratio"),
    )


def _usual_prices(priced: DataFrame, days: int) -> DataFrame:
    """Number (``n``) and median of a product's prices in the ``days`` before each day on which it was awarded.

    A product's prices are put in order and bunched. How many prices of each
    bunch a day looks back on tells which bunches hold its middle ones, and only
    these are looked through. So no row is made per price and day.
    """
    paid = priced.select("product_code", "awarded_on", F.col("award_unit_price").alias("price"))
    ranked = rank_within(paid, ["product_code"], ["price", "awarded_on"])
    path = scratch_path(priced.sparkSession, "prices")
    (
        ranked.groupBy("product_code", F.floor(F.col("rank") / BUNCH).alias("bunch"))
        .agg(F.sort_array(F.collect_list(F.struct("price", "awarded_on"))).alias("prices"))
        .write.parquet(path)
    )
    bunches = priced.sparkSession.read.parquet(path)
    asked = bunches.select("product_code", F.explode(F.array_distinct("prices.awarded_on")).alias("awarded_on")).distinct()
    earlier = F.filter("prices", lambda p: F.datediff("awarded_on", p["awarded_on"]).between(1, days))
    # Each pair of a bunch and a day looks at all prices of the bunch.
    seen = spread_join(bunches, asked, ["product_code"], pairs=20_000_000 // BUNCH).select(
        "product_code", "awarded_on", "bunch", F.size(earlier).cast("bigint").alias("here")
    ).where("here > 0")
    day = Window.partitionBy("product_code", "awarded_on")
    below = F.sum("here").over(day.orderBy("bunch")) - F.col("here")
    placed = seen.select("*", F.sum("here").over(day).alias("n"), below.alias("below"))
    low, high = (F.floor((F.col("n") - k) / 2) - F.col("below") for k in (1, 0))
    middle = placed.where((high >= 0) & (low < F.col("here"))).join(bunches, ["product_code", "bunch"])
    middle = middle.withColumn("prices", F.transform(earlier, lambda p: p["price"]))

    def at(place: Column) -> Column:
        return F.max(F.when(place.between(0, F.col("here") - 1), F.get("prices", place.cast("int"))))

    return (
        middle.groupBy("product_code", "awarded_on", "n").agg(at(low).alias("low"), at(high).alias("high"))
        .select("product_code", "awarded_on", "n", (F.col("low") + 0.5 * (F.col("high") - F.col("low"))).alias("usual_price"))
    )


def split_purchases(wh: Warehouse, gap_days: int = 30, least: int = 3) -> DataFrame:
    """Series of ``least`` or more small tenders of one buyer for one product, each at most ``gap_days`` after the last.

    Series are found over the distinct days of publication, which the calendar
    bounds however many tenders a buyer has.
    """
    key = ["institution_id", "product_code"]
    lines = (
        wh.clean_tender_lines.where(F.col("procedure_type") == SMALL_PROCEDURE)
        .select("institution_id", F.col("clean_code").alias("product_code"), "published_on", "tender_id", "line_budget")
        .dropna(subset=[*key, "published_on"])
    )
    in_order = Window.partitionBy(*key).orderBy("published_on")
    before = F.lag("published_on").over(in_order)
    starts = before.isNull() | (F.datediff("published_on", before) > gap_days)
    days = (
        lines.select(*key, "published_on").distinct()
        .withColumn("_start", F.when(starts, F.col("published_on")))
        .withColumn("first_published", F.max("_start").over(in_order))
        .drop("_start")
    )
    return (
        lines.join(days, [*key, "published_on"])
        .groupBy(*key, "first_published")
        .agg(
            F.max("published_on").alias("last_published"),
            F.count_distinct("tender_id").alias("tenders"),
            F.sum("line_budget").alias("budget"),
        )
        .where(F.col("tenders") >= least)
    )


def decision_time(wh: Warehouse, as_of: date | str) -> DataFrame:
    """Per quarter of bidding, the share of bids still undecided after so many days (a Kaplan-Meier estimate).

    Bids without an award by ``as_of`` count as undecided for as long as they
    were observed. Bids are counted per quarter and day first, so the windows
    run over days.
    """
    today = F.lit(str(as_of)).cast("date")
    bids = wh.bid_lines.where(F.col("bid_on") <= today).select("bid_id", "tender_id", "bid_on").distinct()
    awards = wh.award_lines.groupBy("tender_id").agg(F.min("awarded_on").alias("awarded_on"), F.lit(True).alias("_awarded"))
    known = bids.join(awards, "tender_id", "left").where(F.col("_awarded").isNull() | (F.col("awarded_on") >= F.col("bid_on")))
    decided = F.coalesce(F.col("awarded_on") <= today, F.lit(False))
    counts = known.groupBy(
        F.trunc("bid_on", "quarter").alias("quarter"),
        F.datediff(F.when(decided, F.col("awarded_on")).otherwise(today), "bid_on").alias("days"),
    ).agg(F.count("*").alias("_bids"), F.count_if(decided).alias("decided"))
    quarter = Window.partitionBy("quarter")
    at_risk = counts.withColumn("at_risk", F.sum("_bids").over(quarter.orderBy(F.desc("days")))).where("decided > 0")
    # Only a quarter's last day can decide all that are left; log(0) is NULL there.
    product = F.exp(F.sum(F.log(1 - F.col("decided") / F.col("at_risk"))).over(quarter.orderBy("days")))
    share = F.when(F.col("decided") == F.col("at_risk"), F.lit(0.0)).otherwise(product)
    return at_risk.select("quarter", "days", "at_risk", "decided", share.alias("undecided_share"))
