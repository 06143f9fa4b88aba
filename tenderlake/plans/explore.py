"""Data profiling and exploration reports over the warehouse and staging.

These answer the questions an analyst asks before modelling: how big and how
complete each table is, how buyers, products and suppliers are distributed,
and how many texts failed to parse.

Scale notes: every report is a grouped aggregate with partial (map-side)
aggregation; distinct counts are planned by Spark as an expand plus two
aggregates, so a hot buyer or product never has its rows gathered in one task.
Top-k reports use ``orderBy().limit()`` (per-task top k, then a k-row merge).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import clean_code, code_segment, parse_date, parse_number
from tenderlake.operators.quantiles import exact_median
from tenderlake.operators.shares import top_k
from tenderlake.plans.warehouse import LINE_KEY, WAREHOUSE_TABLES, Warehouse
from tenderlake.sources.staging import STAGING_TABLES, Staging


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dataset_extent(wh: Warehouse) -> DataFrame:
    """Publication range, active buyers, award count and award date range."""
    tl = wh.tender_lines.select(
        F.lit("t").alias("_k"), "published_on", "institution_id",
        F.lit(None).cast("date").alias("awarded_on"),
    )
    al = wh.award_lines.select(
        F.lit("a").alias("_k"), F.lit(None).cast("date").alias("published_on"),
        F.lit(None).cast("string").alias("institution_id"), "awarded_on",
    )
    k = F.col("_k")
    return tl.unionByName(al).agg(
        F.min("published_on").alias("first_published"),
        F.max("published_on").alias("last_published"),
        F.count_distinct(F.when(k == "t", F.col("institution_id"))).cast("bigint").alias(
            "active_institutions"
        ),
        F.count_if(k == "a").cast("bigint").alias("awards"),
        F.min("awarded_on").alias("first_awarded"),
        F.max("awarded_on").alias("last_awarded"),
    )


def with_product(df: DataFrame, wh: Warehouse, code_col: str = "product_code") -> DataFrame:
    """Attach description and segment of the row's clean code (NULL when unknown)."""
    prods = wh.products.select("product_id", "description", F.col("segment").alias("_segment"))
    keyed = df.withColumn("_pid", clean_code(code_col).cast("bigint"))
    return keyed.join(prods, keyed["_pid"] == prods["product_id"], "left").drop("_pid", "product_id")


def segment_volume(wh: Warehouse) -> DataFrame:
    """Tender lines per segment of a known product."""
    lines = wh.tender_lines.withColumn("_pid", clean_code("product_code").cast("bigint"))
    prods = wh.products.select("product_id", "segment")
    return (
        lines.join(prods, lines["_pid"] == prods["product_id"], "inner")
        .groupBy("segment")
        .agg(F.count("*").cast("bigint").alias("lines"))
    )


def profile_tables(wh: Warehouse) -> DataFrame:
    """Per warehouse table and column: type, rows, NULL count and column count.

    One pass per table: a single aggregate counts rows and NULLs of every
    column, then ``unpivot`` turns that one row into one row per column.
    """
    frames = []
    for t in WAREHOUSE_TABLES:
        df = wh.table(t)
        types = dict(df.dtypes)
        counted = df.agg(
            F.count("*").alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        long = counted.unpivot("_rows", list(df.columns), "column", "nulls")
        type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
        frames.append(
            long.select(
                F.lit(t).alias("table"),
                "column",
                type_map[F.col("column")].alias("type"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col("nulls").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
        )
    return _union(frames)


def institution_monthly_activity(wh: Warehouse) -> DataFrame:
    """Mean distinct tenders per active month, active months and total tenders."""
    monthly = (
        wh.tender_lines.where(F.col("published_on").isNotNull())
        .groupBy("institution_id", F.trunc("published_on", "month").alias("month"))
        .agg(F.count_distinct("tender_id").alias("n"))
    )
    per = monthly.groupBy("institution_id").agg(
        F.count("*").cast("bigint").alias("active_months"),
        F.sum("n").cast("bigint").alias("total_tenders"),
    )
    names = wh.institutions.select("institution_id", "name")
    # Round half away from zero on an exact decimal quotient, not on a double.
    mean = F.round(
        F.col("total_tenders").cast("decimal(38,0)") / F.col("active_months").cast("decimal(38,0)"), 2
    ).cast("double")
    return per.join(names, "institution_id", "left").select(
        "institution_id", "name", mean.alias("mean_per_month"), "active_months", "total_tenders"
    )


def institution_award_stats(wh: Warehouse) -> DataFrame:
    """Distinct suppliers and products awarded, and award lines, per buyer."""
    per = wh.award_lines.groupBy("institution_id").agg(
        F.count_distinct("supplier_id").cast("bigint").alias("suppliers"),
        F.count_distinct("product_code").cast("bigint").alias("products"),
        F.count("*").cast("bigint").alias("award_lines"),
    )
    names = wh.institutions.select("institution_id", "name")
    return per.join(names, "institution_id", "left").select(
        "institution_id", "name", "suppliers", "products", "award_lines"
    )


def institution_summary(wh: Warehouse, k: int = 30) -> DataFrame:
    """Activity and award statistics merged per buyer; the k with most tenders.

    A full outer join with a NULL-safe key, so the NULL buyer of both sides is
    one row, as in a key-preserving merge.
    """
    act = institution_monthly_activity(wh).withColumnRenamed("name", "_name_a")
    aw = institution_award_stats(wh).select(
        F.col("institution_id").alias("_id_b"), F.col("name").alias("_name_b"),
        "suppliers", "products", "award_lines",
    )
    merged = act.join(aw, act["institution_id"].eqNullSafe(aw["_id_b"]), "full_outer").select(
        F.coalesce(F.col("institution_id"), F.col("_id_b")).alias("institution_id"),
        F.coalesce(F.col("_name_a"), F.col("_name_b")).alias("name"),
        "mean_per_month", "active_months", "total_tenders", "suppliers", "products", "award_lines",
    )
    order = [F.col("total_tenders").desc_nulls_last(), F.col("institution_id").asc_nulls_last()]
    return top_k(merged, order, k).drop("rank")


def _label(description: Column, code: Column) -> Column:
    return F.substring(F.coalesce(description, code), 1, 40)


def product_bid_stats(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k products with most bid lines, with distinct lines and bidders."""
    per = wh.bid_lines.groupBy("product_code").agg(
        F.count("*").cast("bigint").alias("bids"),
        F.count_distinct(F.struct(*LINE_KEY)).cast("bigint").alias("lines"),
        F.count_distinct("supplier_id").cast("bigint").alias("bidders"),
    )
    top = top_k(per, [F.col("bids").desc(), F.col("product_code").asc_nulls_last()], k)
    # Describe only the k chosen codes.
    described = with_product(top, wh)
    return described.select(
        "product_code",
        _label(F.col("description"), F.col("product_code")).alias("label"),
        F.col("_segment").alias("segment"),
        "bids", "lines", "bidders", "rank",
    )


def segment_bid_stats(wh: Warehouse) -> DataFrame:
    """Bid lines, distinct lines and bidders per segment (unknown products: NULL)."""
    rows = with_product(wh.bid_lines.select(*LINE_KEY, "supplier_id", "product_code"), wh)
    return rows.groupBy(F.col("_segment").alias("segment")).agg(
        F.count("*").cast("bigint").alias("bids"),
        F.count_distinct(F.struct(*LINE_KEY)).cast("bigint").alias("lines"),
        F.count_distinct("supplier_id").cast("bigint").alias("bidders"),
    )


POPULARITY_BUCKETS = (("1-2", 1, 2), ("3-5", 3, 5), ("6-25", 6, 25), ("25+", 26, None))


def product_popularity(wh: Warehouse) -> DataFrame:
    """Products by how many bid lines they drew: 1-2, 3-5, 6-25, 25+."""
    per = wh.bid_lines.groupBy("product_code").agg(F.count("*").alias("n"))
    bucket = None
    order = None
    for i, (name, lo, hi) in enumerate(POPULARITY_BUCKETS, start=1):
        cond = (F.col("n") >= lo) if hi is None else F.col("n").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return per.groupBy(bucket.alias("bucket"), order.cast("int").alias("sort_order")).agg(
        F.count("*").cast("bigint").alias("products")
    ).select("bucket", "products", "sort_order")


def suppliers_by_size(wh: Warehouse) -> DataFrame:
    """Registered suppliers per size text as stored."""
    return wh.suppliers.groupBy("size").agg(F.count("*").cast("bigint").alias("suppliers"))


def lines_by_procedure(wh: Warehouse) -> DataFrame:
    """Tender lines per procedure type."""
    return wh.tender_lines.groupBy("procedure_type").agg(F.count("*").cast("bigint").alias("lines"))


def lines_per_bid(wh: Warehouse) -> DataFrame:
    """Minimum, maximum and mean lines per bid, and the number of bids."""
    per = wh.bid_lines.groupBy("bid_id").agg(F.count("*").alias("n"))
    return per.agg(
        F.min("n").cast("bigint").alias("min_lines"),
        F.max("n").cast("bigint").alias("max_lines"),
        F.avg("n").cast("double").alias("mean_lines"),
        F.count("*").cast("bigint").alias("bids"),
    )


def bid_amount_stats(wh: Warehouse) -> DataFrame:
    """Minimum, maximum, mean and median bid-line amount."""
    a = F.col("bid_amount")
    # The median is a whole-table order statistic: computed by the distributed
    # exact operator, then attached as one number.
    median = exact_median(wh.bid_lines.select("bid_amount"), [], "bid_amount").first()
    return wh.bid_lines.agg(
        F.min(a).alias("min_amount"), F.max(a).alias("max_amount"), F.avg(a).alias("mean_amount"),
    ).withColumn("median_amount", F.lit(median["median"] if median else None).cast("double"))


def lines_without_bids(wh: Warehouse) -> DataFrame:
    """Tender lines, lines without any bid, and their percentage."""
    bid_keys = wh.bid_lines.select(*LINE_KEY).distinct().withColumn("_has", F.lit(True))
    flagged = wh.tender_lines.select(*LINE_KEY).join(bid_keys, LINE_KEY, "left")
    out = flagged.agg(
        F.count("*").cast("bigint").alias("total_lines"),
        F.count_if(F.col("_has").isNull()).cast("bigint").alias("without_bids"),
    )
    pct = F.round(
        F.lit(100).cast("decimal(38,0)") * F.col("without_bids").cast("decimal(38,0)")
        / F.nullif(F.col("total_lines"), F.lit(0)).cast("decimal(38,0)"),
        1,
    ).cast("double")
    return out.withColumn("pct_without_bids", pct)


def bid_coverage(wh: Warehouse) -> DataFrame:
    """Per publication month: tenders, tenders with bids, coverage; overall ratio."""
    with_bids = wh.bid_lines.select("tender_id").distinct().withColumn("_has", F.lit(True))
    tenders = wh.tender_lines.select(
        "tender_id", F.date_format("published_on", "yyyy-MM").alias("month")
    ).distinct()
    per = (
        tenders.join(with_bids, "tender_id", "left")
        .groupBy("month")
        .agg(
            F.count_distinct("tender_id").cast("bigint").alias("tenders"),
            F.count_distinct(F.when(F.col("_has"), F.col("tender_id"))).cast("bigint").alias(
                "with_bids"
            ),
        )
    )
    whole = Window.partitionBy()
    return per.select(
        "month", "tenders", "with_bids",
        (F.col("with_bids") / F.col("tenders")).alias("coverage"),
        (F.sum("with_bids").over(whole) / F.sum("tenders").over(whole)).alias("overall"),
    )


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table in key order."""
    return df.orderBy(*[F.col(k).asc() for k in keys]).limit(n)


def largest_tenders(wh: Warehouse, since: str, k: int = 10) -> DataFrame:
    """Tenders published since a date with the largest estimate, with line counts."""
    grouped = (
        wh.tender_lines.where(F.col("published_on") >= F.to_date(F.lit(since)))
        .groupBy("tender_id", "title", "published_on", "tender_estimate")
        .agg(F.count("*").cast("bigint").alias("lines"))
    )
    order = [
        F.col("tender_estimate").desc_nulls_last(),
        F.col("tender_id").asc(),
        F.col("tender_estimate").asc(),
    ]
    return top_k(grouped, order, k)


# --------------------------------------------------------------- staging audits

DATE_COLUMNS = ("joined_on", "registered_on", "published_on", "opens_on", "bid_on", "awarded_on")
NUMBER_COLUMNS = (
    "tender_estimate", "requested_qty", "est_unit_price", "fx_rate", "line_budget", "bid_qty",
    "bid_unit_price", "award_amount", "award_qty", "award_unit_price",
)


def parse_failure_counts(stg: Staging) -> DataFrame:
    """Staged date and number texts that do not parse, per table and column.

    One aggregate per table counts every audited column at once.
    """
    frames = []
    for t in STAGING_TABLES:
        df = stg.table(t)
        cols = [c for c in df.columns if c in DATE_COLUMNS or c in NUMBER_COLUMNS]
        if not cols:
            continue
        aggs = []
        for c in cols:
            parsed = parse_date(c) if c in DATE_COLUMNS else parse_number(c)
            aggs.append(F.count(c).alias(f"{c}__n"))
            aggs.append(F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__f"))
        one = df.agg(*aggs)
        stacked = [
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__f").alias("f"))
            for c in cols
        ]
        frames.append(
            one.select(F.explode(F.array(*stacked)).alias("x")).select(
                F.lit(t).alias("table"),
                F.col("x.column").alias("column"),
                F.col("x.n").cast("bigint").alias("non_null"),
                F.col("x.f").cast("bigint").alias("failures"),
            )
        )
    return _union(frames)


def currency_mix(stg: Staging) -> DataFrame:
    """Rows per stored currency in the priced staging tables, with shares and
    how many lack a usable exchange rate."""
    frames = []
    for t in ("stg_tender_lines", "stg_bid_lines", "stg_award_lines"):
        df = stg.table(t)
        rate = parse_number("fx_rate")
        frames.append(
            df.groupBy("currency").agg(
                F.count("*").alias("rows"),
                F.count_if(F.coalesce(rate > 0, F.lit(False)) == F.lit(False)).alias("no_rate"),
            ).withColumn("table", F.lit(t))
        )
    per = _union(frames)
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("table"))
    return per.select(
        "table", "currency", F.col("rows").cast("bigint"), share.alias("share"),
        F.col("no_rate").cast("bigint"),
    )


# --------------------------------------------------------------- approximate


def approx_price_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of offered unit price per product.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error 1/accuracy) and merges summaries across tasks, so a product with
    hundreds of millions of offers costs the same memory as a small one.
    """
    rows = wh.bid_lines.where(F.col("bid_unit_price") > 0).withColumn(
        "product_id", clean_code("product_code").cast("bigint")
    ).where(F.col("product_id").isNotNull())
    q = F.percentile_approx("bid_unit_price", [0.25, 0.5, 0.75], accuracy)
    per = rows.groupBy("product_id").agg(F.count("*").cast("bigint").alias("offers"), q.alias("_q"))
    return per.select(
        "product_id", "offers",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_distinct_bidders(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """Approximate distinct bidders per segment and month (HyperLogLog sketches of 2^lg_k registers)."""
    rows = wh.bid_lines.where(F.col("bid_on").isNotNull() & F.col("supplier_id").isNotNull())
    return rows.groupBy(
        code_segment(clean_code("product_code")).alias("segment"),
        F.trunc("bid_on", "month").alias("month"),
    ).agg(
        F.count("*").cast("bigint").alias("bid_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("supplier_id", F.lit(lg_k))).cast("bigint").alias("bidders"),
    )
