"""Segment demand reports: what one product segment buys, from whom, at what price.

Every report starts from the segment scope: tender lines whose clean product
code starts with the segment's two digits and that were published within the
last N months of the data. The reports then join bids or awards to the scope
on the tender-line key.

Scale notes: the scope is a filter on the tender-line fact plus a one-row
broadcast bound (the latest publication date), so no report scans more than
the facts it joins. Joins to the scope are left-semi joins on the tender-line
key. Headline figures that combine several sources are computed as one
aggregate over a tagged union instead of cross-joining one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators.ordering import running_within
from tenderlake.operators.quantiles import exact_median
from tenderlake.operators.shares import share_of_total, top_k
from tenderlake.plans.warehouse import LINE_KEY, Warehouse

KNOWN_SIZES = ("Microemprendedor", "Pequeña", "Mediana", "Grande")


def latest_bound(wh: Warehouse, months: int) -> DataFrame:
    """One row: the latest publication date minus ``months`` calendar months."""
    return wh.tender_lines.agg(
        F.add_months(F.max("published_on"), -months).alias("_since")
    )


def scope_lines(wh: Warehouse, segment: int | None, months: int = 12) -> DataFrame:
    """Tender lines of one segment (or of every segment when ``segment`` is None)
    published on or after the latest publication date minus ``months`` months.

    The returned frame keeps all tender-line columns plus ``segment``. The day of
    the bound is clamped to the end of its month.
    """
    lines = wh.clean_tender_lines.where(F.col("segment").isNotNull())
    if segment is not None:
        lines = lines.where(F.col("segment") == F.lit(int(segment)))
    bound = F.broadcast(latest_bound(wh, months))
    return lines.join(bound, lines["published_on"] >= bound["_since"], "inner").drop("_since")


def segment_scope(wh: Warehouse, segment: int = 42, months: int = 12) -> DataFrame:
    """The scope lines: tender_id, line_no, published_on, institution_id."""
    return scope_lines(wh, segment, months).select(
        *LINE_KEY, "published_on", "institution_id"
    )


def _scope_keys(scope: DataFrame) -> DataFrame:
    cols = LINE_KEY + (["segment"] if "segment" in scope.columns else [])
    return scope.select(*cols)


def scope_bids(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Bid lines on scope lines (carrying the scope's segment)."""
    return wh.bid_lines.join(_scope_keys(scope), LINE_KEY, "inner")


def scope_awards(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Award lines on scope lines (carrying the scope's segment)."""
    return wh.award_lines.join(_scope_keys(scope), LINE_KEY, "inner")


def _kpi_parts(wh: Warehouse, scope: DataFrame, group: list[str]) -> DataFrame:
    """Scope lines, scope bids and scope awards as one tagged frame."""
    cols = group + ["_kind", "tender_id", "line_no", "supplier_id", "award_amount"]
    lines = scope.select(
        *group, F.lit("s").alias("_kind"), *LINE_KEY,
        F.lit(None).cast("string").alias("supplier_id"),
        F.lit(None).cast("double").alias("award_amount"),
    )
    bids = scope_bids(wh, scope).select(
        *group, F.lit("b").alias("_kind"), *LINE_KEY, "supplier_id",
        F.lit(None).cast("double").alias("award_amount"),
    )
    awards = scope_awards(wh, scope).select(
        *group, F.lit("a").alias("_kind"), *LINE_KEY,
        F.lit(None).cast("string").alias("supplier_id"), "award_amount",
    )
    return lines.select(cols).unionByName(bids.select(cols)).unionByName(awards.select(cols))


def _kpi_aggs():
    kind = F.col("_kind")
    bid_rows = F.count_if(kind == "b")
    bid_lines = F.count_distinct(F.when(kind == "b", F.struct(*LINE_KEY)))
    return [
        F.count_distinct(F.when(kind == "s", F.col("tender_id"))).alias("tenders"),
        F.sum(F.when(kind == "a", F.col("award_amount"))).alias("awarded_amount"),
        F.count_distinct(F.when(kind == "b", F.col("supplier_id"))).alias("bidders"),
        F.try_divide(bid_rows.cast("double"), F.nullif(bid_lines, F.lit(0)).cast("double")).alias(
            "bids_per_line"
        ),
    ]


def segment_kpis(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """One row: tenders, awarded amount, distinct bidders, bids per line with bids."""
    parts = _kpi_parts(wh, scope, [])
    return parts.agg(*_kpi_aggs()).select(
        F.col("tenders").cast("bigint"),
        F.col("awarded_amount").cast("double"),
        F.col("bidders").cast("bigint"),
        F.col("bids_per_line").cast("double"),
    )


def _award_ratios(wh: Warehouse, scope: DataFrame) -> DataFrame:
    est = scope.where(F.col("est_unit_price") > 0).select(
        *LINE_KEY, *(["segment"] if "segment" in scope.columns else []), "est_unit_price"
    )
    return (
        wh.award_lines.where(F.col("award_unit_price") > 0)
        .join(est, LINE_KEY, "inner")
        .withColumn("ratio", F.col("award_unit_price") / F.col("est_unit_price"))
    )


def _offer_ratios(wh: Warehouse, scope: DataFrame) -> DataFrame:
    est = scope.where(F.col("est_unit_price") > 0).select(
        *LINE_KEY, *(["segment"] if "segment" in scope.columns else []), "est_unit_price"
    )
    return (
        wh.bid_lines.where(F.col("bid_unit_price") > 0)
        .join(est, LINE_KEY, "inner")
        .withColumn("ratio", F.col("bid_unit_price") / F.col("est_unit_price"))
    )


def price_ratio_medians(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Median awarded/estimated and offered/estimated unit-price ratios."""
    a = _award_ratios(wh, scope).select(F.lit("a").alias("_kind"), "ratio")
    o = _offer_ratios(wh, scope).select(F.lit("o").alias("_kind"), "ratio")
    per_kind = exact_median(a.unionByName(o), ["_kind"], "ratio")
    kind = F.col("_kind")
    # At most two rows (one per kind) are folded into the one-row answer.
    return per_kind.agg(
        F.max(F.when(kind == "a", F.col("median"))).cast("double").alias("median_award_ratio"),
        F.max(F.when(kind == "o", F.col("median"))).cast("double").alias("median_offer_ratio"),
        F.coalesce(F.max(F.when(kind == "a", F.col("n"))), F.lit(0)).cast("bigint").alias(
            "award_ratios"
        ),
    )


def _lead_days(wh: Warehouse, scope: DataFrame) -> DataFrame:
    lines = scope.select(
        *LINE_KEY, *(["segment"] if "segment" in scope.columns else []), "published_on"
    )
    days = F.datediff(F.col("awarded_on"), F.col("published_on"))
    return (
        wh.award_lines.join(lines, LINE_KEY, "inner")
        .withColumn("days", days)
        .where(F.col("days") >= 0)
    )


def award_lead_time(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Quartiles of days from publication to award over the scope's award rows."""
    q = F.percentile(F.col("days").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = _lead_days(wh, scope).agg(q.alias("_q"), F.count("*").alias("awards"))
    return out.select(
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        F.col("awards").cast("bigint"),
    )


def bids_per_line_histogram(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Scope lines with bids by number of bids: '1' to '7' and '8+'."""
    per_line = scope_bids(wh, scope).groupBy(*LINE_KEY).agg(F.count("*").alias("bids"))
    bucket = F.when(F.col("bids") >= 8, F.lit("8+")).otherwise(F.col("bids").cast("string"))
    hist = per_line.groupBy(bucket.alias("bucket")).agg(F.count("*").cast("bigint").alias("lines"))
    return share_of_total(hist, "lines")


def price_ratio_histogram(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Award/estimate ratios clipped to [0, 2], shifted to [-1, 1], in 0.1 bins."""
    x = F.least(F.greatest(F.col("ratio"), F.lit(0.0)), F.lit(2.0)) - F.lit(1.0)
    b = F.least(F.floor((x + F.lit(1.0)) * F.lit(10.0)), F.lit(19)).cast("int")
    ratios = _award_ratios(wh, scope).where(F.col("ratio").isNotNull())
    hist = ratios.groupBy(b.alias("bin")).agg(F.count("*").cast("bigint").alias("rows"))
    return hist.select(
        "bin", (F.lit(-1.0) + F.col("bin") / F.lit(10.0)).alias("lower"), "rows"
    )


def award_share_by_size(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Awarded amount and winners per known size class, with shares and SME share."""
    sized = (
        scope_awards(wh, scope)
        .join(wh.suppliers.select("supplier_id", "size"), "supplier_id", "inner")
        .where(F.col("size").isin(*KNOWN_SIZES))
    )
    per = sized.groupBy("size").agg(
        F.sum("award_amount").alias("amount"),
        F.count_distinct("supplier_id").cast("bigint").alias("winners"),
    )
    per = share_of_total(per, "amount")
    grande = F.sum(F.when(F.col("size") == "Grande", F.col("share"))).over(Window.partitionBy())
    return per.withColumn("sme_share", F.lit(1.0) - F.coalesce(grande, F.lit(0.0))).select(
        "size", F.col("amount").cast("double"), "winners", "share", "sme_share"
    )


def top_institutions(wh: Warehouse, scope: DataFrame, k: int = 20) -> DataFrame:
    """Buyers with most distinct tenders in scope, with median days to award.

    The date condition sits in the join, so a line without a qualifying award
    still counts as a tender of its buyer.
    """
    lines = scope.select(*LINE_KEY, "published_on", "institution_id").join(
        wh.institutions.select("institution_id", "name"), "institution_id", "inner"
    )
    aw = wh.award_lines.select(
        F.col("tender_id").alias("_a_tender"), F.col("line_no").alias("_a_line"), "awarded_on"
    )
    cond = (
        (F.col("tender_id") == F.col("_a_tender"))
        & (F.col("line_no") == F.col("_a_line"))
        & (F.col("awarded_on") >= F.col("published_on"))
    )
    paired = lines.join(aw, cond, "left").select(
        "institution_id", "name", "tender_id",
        F.datediff(F.col("awarded_on"), F.col("published_on")).alias("days"),
    )
    per = paired.groupBy("institution_id").agg(
        F.any_value("name").alias("name"),
        F.count_distinct("tender_id").cast("bigint").alias("tenders"),
        F.median(F.col("days").cast("double")).cast("double").alias("median_days"),
    )
    return top_k(per, [F.col("tenders").desc(), F.col("institution_id").asc()], k)


def top_suppliers(wh: Warehouse, scope: DataFrame, k: int = 15) -> DataFrame:
    """Suppliers with the largest awarded amount in scope (NULL amounts last)."""
    sup = wh.suppliers.select("supplier_id", "name", "size")
    per = (
        scope_awards(wh, scope)
        .join(sup, "supplier_id", "inner")
        .groupBy("supplier_id")
        .agg(
            F.any_value("name").alias("name"),
            F.any_value("size").alias("size"),
            F.count_distinct("tender_id").cast("bigint").alias("tenders_won"),
            F.sum("award_amount").cast("double").alias("amount"),
        )
    )
    return top_k(per, [F.col("amount").desc_nulls_last(), F.col("supplier_id").asc()], k)


def top_product_prices(wh: Warehouse, scope: DataFrame, k: int = 15) -> DataFrame:
    """Most tendered products of the scope with median estimated, offered and
    awarded unit prices and the awarded/estimated ratio."""
    lines = scope.select(*LINE_KEY, "product_code", "est_unit_price", "clean_code")
    positive = lines.where(F.col("est_unit_price") > 0)
    tenders = positive.groupBy("product_code").agg(
        F.count_distinct("tender_id").cast("bigint").alias("tenders")
    )
    # Exact medians per product: one product can carry a tenth of all lines.
    estimated = exact_median(positive, ["product_code"], "est_unit_price", "estimated").drop("n")
    est = tenders.join(estimated, "product_code", "left").where(F.col("tenders") >= 1)
    keys = lines.select(*LINE_KEY, "product_code")
    offered = exact_median(
        wh.bid_lines.where(F.col("bid_unit_price") > 0)
        .select(*LINE_KEY, "bid_unit_price")
        .join(keys, LINE_KEY, "inner"),
        ["product_code"], "bid_unit_price", "offered",
    ).drop("n")
    awarded = exact_median(
        wh.award_lines.where(F.col("award_unit_price") > 0)
        .select(*LINE_KEY, "award_unit_price")
        .join(keys, LINE_KEY, "inner"),
        ["product_code"], "award_unit_price", "awarded",
    ).drop("n")
    codes = lines.select("product_code", "clean_code").distinct()
    described = codes.join(
        wh.products.select(F.col("product_id"), "description"),
        F.col("clean_code").cast("bigint") == F.col("product_id"),
        "left",
    ).select("product_code", "description")
    top = top_k(est, [F.col("tenders").desc(), F.col("product_code").asc()], k)
    # Enrich only the k chosen products, so the joins below stay tiny.
    out = (
        top.join(offered, "product_code", "left")
        .join(awarded, "product_code", "left")
        .join(described, "product_code", "left")
    )
    label = F.substring(F.coalesce(F.col("description"), F.col("product_code")), 1, 40)
    return out.select(
        "product_code",
        label.alias("label"),
        "tenders",
        "estimated",
        "offered",
        "awarded",
        F.try_divide(F.col("awarded"), F.col("estimated")).alias("ratio"),
    )


def latest_tenders(wh: Warehouse, scope: DataFrame, k: int = 30) -> DataFrame:
    """Most recently published tenders of the scope, each shown by its first line
    in text order of line number."""
    lines = scope.join(
        wh.institutions.select("institution_id", F.col("name").alias("institution_name")),
        "institution_id",
        "inner",
    )
    first = lines.groupBy("tender_id").agg(
        F.min_by(
            F.struct(
                "title", "institution_name", "published_on", "opens_on", "tender_estimate", "status"
            ),
            F.col("line_no"),
        ).alias("_l")
    )
    flat = first.select(
        "tender_id",
        F.col("_l.title").alias("title"),
        F.col("_l.institution_name").alias("institution_name"),
        F.col("_l.published_on").alias("published_on"),
        F.col("_l.opens_on").alias("opens_on"),
        F.col("_l.tender_estimate").alias("tender_estimate"),
        F.col("_l.status").alias("status"),
    )
    return top_k(flat, [F.col("published_on").desc(), F.col("tender_id").asc()], k)


def monthly_activity(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Distinct tenders published and awarded per month, in long form."""
    published = scope.groupBy(F.trunc("published_on", "month").alias("month")).agg(
        F.count_distinct("tender_id").alias("tenders")
    )
    awarded = (
        scope_awards(wh, scope)
        .groupBy(F.trunc("awarded_on", "month").alias("month"))
        .agg(F.count_distinct("tender_id").alias("tenders"))
    )
    return published.select(
        F.lit("published").alias("kind"), "month", F.col("tenders").cast("bigint")
    ).unionByName(
        awarded.select(F.lit("awarded").alias("kind"), "month", F.col("tenders").cast("bigint"))
    )


def winner_price_rank(wh: Warehouse, scope: DataFrame) -> DataFrame:
    """Price position of winning suppliers' bids on lines with 2+ priced bids."""
    priced = scope_bids(wh, scope).where(F.col("bid_unit_price") > 0).select(
        *LINE_KEY, "supplier_id", "bid_unit_price"
    )
    # Rank = 1 + bids on the line with a strictly lower price; ties share it.
    # A running count over (line, price) counts, spread over many tasks, so a
    # line that draws most bids is not ranked in one task.
    counts = priced.groupBy(*LINE_KEY, "bid_unit_price").agg(F.count("*").alias("_c"))
    positions = running_within(counts, LINE_KEY, ["bid_unit_price"], F.col("_c"), "_cum", "_n").select(
        *LINE_KEY, "bid_unit_price", (F.col("_cum") - F.col("_c") + 1).alias("_rank"), "_n"
    )
    ranked = priced.join(positions, LINE_KEY + ["bid_unit_price"], "inner")
    winners = wh.award_lines.select(*LINE_KEY, "supplier_id").distinct()
    counted = ranked.where(F.col("_n") >= 2).join(
        winners, LINE_KEY + ["supplier_id"], "left_semi"
    )
    hist = counted.groupBy(F.least(F.col("_rank"), F.lit(4)).cast("int").alias("position")).agg(
        F.count("*").cast("bigint").alias("bids")
    )
    return share_of_total(hist, "bids")


def market_overview(wh: Warehouse, months: int = 12) -> DataFrame:
    """Headline figures of every segment at once, each equal to its own report.

    All segments share one scan of the facts: the scope keeps its segment
    column and every aggregate is grouped by it.
    """
    scope = scope_lines(wh, None, months)
    kpis = _kpi_parts(wh, scope, ["segment"]).groupBy("segment").agg(*_kpi_aggs())
    ratios = exact_median(_award_ratios(wh, scope), ["segment"], "ratio", "median_award_ratio").drop(
        "n"
    )
    days = _lead_days(wh, scope).groupBy("segment").agg(
        F.median(F.col("days").cast("double")).cast("double").alias("median_days")
    )
    return (
        kpis.join(ratios, "segment", "left")
        .join(days, "segment", "left")
        .select(
            F.col("segment").cast("int"),
            F.col("tenders").cast("bigint"),
            F.col("awarded_amount").cast("double"),
            F.col("bidders").cast("bigint"),
            F.col("bids_per_line").cast("double"),
            "median_award_ratio",
            "median_days",
        )
    )
