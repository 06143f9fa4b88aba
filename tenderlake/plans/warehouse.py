"""Curate staging into the typed star schema.

Three facts (tender lines, bid lines, award lines) and three dimensions
(products, institutions, suppliers). Each builder takes the staging tables and
returns a DataFrame; nothing is computed until an action or a write. The
``Warehouse`` object builds each table once per session object and shares it,
so a report that needs bid lines and tender lines plans them only once.

Scale notes: each staged row is shuffled once to find its newest version, dealt
by the key of the join that follows, so that the join needs no shuffle of its
own. Bid lines are shuffled a second time, from their bid to their tender line;
the competition measures and the line's budget are added there.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.parse import (
    clean_code,
    code_segment,
    currency_factor,
    parse_date,
    parse_number,
)
from tenderlake.functions.segments import SEGMENT_NAMES
from tenderlake.operators.dedupe import latest_per_key
from tenderlake.operators.rival import CROWD, line_competition
from tenderlake.sources.staging import Staging

LINE_KEY = ["tender_id", "line_no"]

WAREHOUSE_TABLES = ("products", "tender_lines", "bid_lines", "award_lines", "institutions", "suppliers")


def segment_names(spark: SparkSession) -> DataFrame:
    """The fixed segment-name lookup as a small DataFrame (57 rows)."""
    return spark.createDataFrame(
        sorted(SEGMENT_NAMES.items()), "segment int, segment_name string"
    )


def build_products(stg: Staging) -> DataFrame:
    """Product dimension: one row per valid 16-digit code found anywhere.

    Codes come from all four staged code columns, every row and period
    (duplicates included). The description is the most frequent trimmed,
    non-empty tender-line description of the code, ties to the smallest text,
    cut to 500 characters.
    """
    spark = stg.tenders.sparkSession
    codes = (
        stg.tender_lines.select(clean_code("product_code").alias("code"))
        .unionByName(stg.bid_lines.select(clean_code("product_code").alias("code")))
        .unionByName(stg.award_lines.select(clean_code("product_code").alias("code")))
        .unionByName(stg.awards.select(clean_code("product_code").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    described = (
        stg.tender_lines.select(
            clean_code("product_code").alias("code"),
            F.nullif(F.trim("description"), F.lit("")).alias("descr"),
        )
        .where(F.col("code").isNotNull() & F.col("descr").isNotNull())
        .groupBy("code", "descr")
        .count()
    )
    # Most frequent description per code; ties go to the smallest text. Two
    # aggregates instead of a window, so a hot code never sorts in one task.
    top = described.groupBy("code").agg(F.max("count").alias("top"))
    modal = (
        described.join(top, "code")
        .where(F.col("count") == F.col("top"))
        .groupBy("code")
        .agg(F.min("descr").alias("descr"))
    )
    return (
        codes.join(modal, "code", "left")
        .withColumn("segment", code_segment("code"))
        .join(F.broadcast(segment_names(spark)), "segment", "left")
        .select(
            F.col("code").cast("bigint").alias("product_id"),
            F.substring("descr", 1, 500).alias("description"),
            "segment",
            "segment_name",
        )
    )


def build_tender_lines(stg: Staging) -> DataFrame:
    """Tender-line fact: newest header joined to newest line, typed and in colones."""
    header = latest_per_key(stg.tenders, ["tender_id"]).drop("period")
    line = latest_per_key(stg.tender_lines, LINE_KEY, together=["tender_id"]).drop("period")
    # One row per tender, so that lines stay dealt by their tender.
    awarded = stg.award_lines.groupBy("tender_id").agg(F.collect_set("line_no").alias("_awarded"))
    factor = currency_factor("currency", "fx_rate")
    return (
        line.join(header, "tender_id", "inner")
        .join(awarded, "tender_id", "left")
        .select(
            "tender_id",
            "line_no",
            "lot_no",
            "institution_id",
            parse_date("published_on").alias("published_on"),
            "procedure_no",
            "procedure_type",
            "procedure_mode",
            "status",
            "title",
            parse_date("opens_on").alias("opens_on"),
            "tender_class",
            "product_code",
            "currency",
            parse_number("fx_rate").alias("fx_rate"),
            (parse_number("tender_estimate") * factor).alias("tender_estimate"),
            parse_number("requested_qty").alias("requested_qty"),
            (parse_number("est_unit_price") * factor).alias("est_unit_price"),
            (parse_number("line_budget") * factor).alias("line_budget"),
            "description",
            F.coalesce(F.array_contains("_awarded", F.col("line_no")), F.lit(False)).alias("awarded"),
        )
    )


def build_bid_lines(stg: Staging, tender_lines: DataFrame) -> DataFrame:
    """Bid-line fact with amounts in colones and competition measures.

    budget_ratio is the tender line's budget over the bid amount; bidder_count
    the distinct suppliers on the line; rival_price_ratio the own unit price
    over the median unit price of the other suppliers on the line.
    """
    bid = latest_per_key(stg.bids, ["bid_id"]).drop("period")
    line = latest_per_key(stg.bid_lines, ["bid_id", "line_no"], together=["bid_id"]).drop("period")
    typed = line.join(bid, "bid_id", "inner").select(
        "tender_id",
        "bid_id",
        "line_no",
        "supplier_id",
        parse_date("bid_on").alias("bid_on"),
        "bid_type",
        "product_code",
        parse_number("bid_qty").alias("bid_qty"),
        "currency",
        parse_number("fx_rate").alias("fx_rate"),
        parse_number("bid_unit_price").alias("_price"),
    )
    # Amounts follow from these columns, so they are not shuffled along.
    factor = F.when(F.col("currency") == "CRC", F.lit(1.0)).otherwise(F.col("fx_rate"))
    amount = F.col("bid_qty") * F.col("_price") * factor
    unit = F.try_divide(amount, F.nullif(F.col("bid_qty"), F.lit(0.0)))
    # A bid has one row per line, so no line has more rows than its tender has bids.
    crowded = stg.bids.groupBy("tender_id").count().where(F.col("count") > CROWD).select("tender_id")
    competed = line_competition(typed, LINE_KEY, "supplier_id", unit, crowded)
    budgets = tender_lines.select(*LINE_KEY, F.col("line_budget").alias("_budget"))
    return (
        competed.join(budgets, LINE_KEY, "left")
        .select(
            "tender_id",
            "bid_id",
            "line_no",
            "supplier_id",
            "bid_on",
            "bid_type",
            "product_code",
            "bid_qty",
            "currency",
            "fx_rate",
            (F.col("_price") * factor).alias("bid_unit_price"),
            amount.alias("bid_amount"),
            F.try_divide(F.col("_budget"), F.nullif(amount, F.lit(0.0))).alias("budget_ratio"),
            F.col("_bidders").cast("bigint").alias("bidder_count"),
            F.try_divide(unit, F.nullif(F.col("_rival_median"), F.lit(0.0))).alias("rival_price_ratio"),
        )
    )


def build_award_lines(stg: Staging) -> DataFrame:
    """Award-line fact: newest header joined to newest award line, in colones.

    The amount is the header's line total, converted with the award line's
    currency; for a line split between winners it repeats on each winner.
    """
    header = latest_per_key(stg.awards, LINE_KEY).drop("period")
    line = latest_per_key(stg.award_lines, LINE_KEY + ["bid_id"], together=LINE_KEY).drop("period")
    h = header.select(
        *LINE_KEY,
        "institution_id",
        "procedure_no",
        "procedure_desc",
        "awarded_on",
        "award_amount",
    )
    factor = currency_factor("currency", "fx_rate")
    return line.join(h, LINE_KEY, "inner").select(
        "tender_id",
        "line_no",
        "bid_id",
        "institution_id",
        "procedure_no",
        "procedure_desc",
        parse_date("awarded_on").alias("awarded_on"),
        "supplier_id",
        "product_code",
        parse_number("award_qty").alias("award_qty"),
        "currency",
        parse_number("fx_rate").alias("fx_rate"),
        (parse_number("award_amount") * factor).alias("award_amount"),
        (parse_number("award_unit_price") * factor).alias("award_unit_price"),
    )


def build_institutions(stg: Staging, award_lines: DataFrame) -> DataFrame:
    """Buyer dimension with the number of distinct suppliers each has awarded."""
    reg = latest_per_key(stg.institutions, ["institution_id"])
    suppliers = award_lines.groupBy("institution_id").agg(
        F.count_distinct("supplier_id").alias("_n")
    )
    return reg.join(suppliers, "institution_id", "left").select(
        "institution_id",
        "name",
        "zone",
        parse_date("joined_on").alias("joined_on"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("distinct_suppliers"),
    )


def build_suppliers(stg: Staging, bid_lines: DataFrame, award_lines: DataFrame) -> DataFrame:
    """Supplier dimension with bids submitted, bids won, win rate and product range."""
    reg = latest_per_key(stg.suppliers, ["supplier_id"])
    bids = bid_lines.select("supplier_id", "bid_id").distinct()
    won = award_lines.select("supplier_id", "bid_id").distinct().withColumn("_won", F.lit(1))
    per_supplier = (
        bids.join(won, ["supplier_id", "bid_id"], "left")
        .groupBy("supplier_id")
        .agg(F.count("*").alias("_bids"), F.count("_won").alias("_won"))
    )
    products = bid_lines.groupBy("supplier_id").agg(
        F.count_distinct("product_code").alias("_products")
    )
    submitted = F.coalesce(F.col("_bids"), F.lit(0)).cast("bigint")
    won_n = F.coalesce(F.col("_won"), F.lit(0)).cast("bigint")
    return (
        reg.join(per_supplier, "supplier_id", "left")
        .join(products, "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            "supplier_type",
            "size",
            "zone",
            parse_date("registered_on").alias("registered_on"),
            submitted.alias("bids_submitted"),
            won_n.alias("bids_won"),
            F.when(submitted > 0, won_n / submitted).alias("win_rate"),
            F.coalesce(F.col("_products"), F.lit(0)).cast("bigint").alias("distinct_products"),
        )
    )


class Warehouse:
    """The six warehouse tables, each built at most once per instance.

    Built from staging (``Warehouse.from_staging``) the tables are lazy
    DataFrames; read from a published folder (``Warehouse.read``) they are
    Parquet scans with pushdown. ``stored`` takes the name and the builder of a
    table that is asked for, and returns the table from where it keeps it.
    """

    def __init__(
        self,
        stg: Staging | None = None,
        tables: dict[str, DataFrame] | None = None,
        stored: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None,
    ):
        self.stg = stg
        self._tables = dict(tables or {})
        self._stored = stored or (lambda name, build: build())

    @classmethod
    def from_staging(cls, stg: Staging) -> "Warehouse":
        return cls(stg=stg)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(tables={t: spark.read.parquet(f"{root}/{t}") for t in WAREHOUSE_TABLES})

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            if self.stg is None:
                raise KeyError(f"warehouse table {name} is not available")
            self._tables[name] = self._stored(name, build)
        return self._tables[name]

    @property
    def spark(self) -> SparkSession:
        source = self.stg.tenders if self.stg else next(iter(self._tables.values()))
        return source.sparkSession

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: build_products(self.stg))

    @property
    def tender_lines(self) -> DataFrame:
        return self._get("tender_lines", lambda: build_tender_lines(self.stg))

    @property
    def bid_lines(self) -> DataFrame:
        return self._get("bid_lines", lambda: build_bid_lines(self.stg, self.tender_lines))

    @property
    def award_lines(self) -> DataFrame:
        return self._get("award_lines", lambda: build_award_lines(self.stg))

    @property
    def institutions(self) -> DataFrame:
        return self._get("institutions", lambda: build_institutions(self.stg, self.award_lines))

    @property
    def suppliers(self) -> DataFrame:
        return self._get(
            "suppliers", lambda: build_suppliers(self.stg, self.bid_lines, self.award_lines)
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def clean_tender_lines(self) -> DataFrame:
        """Tender lines with the clean code and its segment attached."""
        return self.tender_lines.withColumn("clean_code", clean_code("product_code")).withColumn(
            "segment", code_segment("clean_code")
        )


def write_table(table: DataFrame, path: str) -> None:
    """Write one warehouse table, replacing any earlier version."""
    table.write.mode("overwrite").parquet(path, compression="zstd")


def _write_all(builders: dict[str, Callable[[], DataFrame]], paths: dict[str, str]) -> None:
    """Build and write independent tables as concurrent Spark jobs; wait for all.

    Builders run in the worker threads too, so eager steps inside them (such
    as checkpoints) overlap with the other tables' jobs.
    """

    def run(build: Callable[[], DataFrame], path: str) -> None:
        write_table(build(), path)

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        pending = [pool.submit(run, build, paths[name]) for name, build in builders.items()]
        for job in pending:
            job.result()


def write_warehouse(wh: Warehouse, root: str) -> dict[str, str]:
    """Write the six tables under ``root``, each replacing any earlier version.

    Facts are written before the dimensions that summarise them, and tender
    lines before bid lines; each later table reads back the already written
    ones, so no table is computed twice and lineage stays short. Tables that
    do not depend on each other are written as concurrent jobs, so one job's
    last tasks do not leave the cluster's slots idle.
    """
    spark = wh.spark
    paths = {t: f"{root}/{t}" for t in WAREHOUSE_TABLES}
    write_table(wh.tender_lines, paths["tender_lines"])
    tender_lines = spark.read.parquet(paths["tender_lines"])
    _write_all(
        {
            "bid_lines": lambda: build_bid_lines(wh.stg, tender_lines),
            "award_lines": lambda: wh.award_lines,
            "products": lambda: wh.products,
        },
        paths,
    )
    bid_lines = spark.read.parquet(paths["bid_lines"])
    award_lines = spark.read.parquet(paths["award_lines"])
    _write_all(
        {
            "institutions": lambda: build_institutions(wh.stg, award_lines),
            "suppliers": lambda: build_suppliers(wh.stg, bid_lines, award_lines),
        },
        paths,
    )
    return paths
