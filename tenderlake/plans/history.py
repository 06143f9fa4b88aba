"""How records changed over the monthly snapshots, and whether they find each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import parse_date, parse_number
from tenderlake.sources.staging import Staging


def tender_history(stg: Staging) -> DataFrame:
    """One row per version of a tender header, with the periods in which it applied.

    A version starts where any staged column but the period differs from the
    tender's row before, compared as text. ``valid_to`` is where the next version
    starts, NULL for the current one. A tender has at most one version per
    snapshot, so the window over it stays small.
    """
    told = [c for c in stg.tenders.columns if c not in ("tender_id", "period")]
    in_order = Window.partitionBy("tender_id").orderBy("period", *told)
    content = F.struct(*told)
    # The first row has none before it, which no struct equals.
    starts = stg.tenders.withColumn("_same", content.eqNullSafe(F.lag(content).over(in_order))).where(~F.col("_same"))
    return starts.select(
        "tender_id",
        F.row_number().over(in_order).alias("version"),
        F.col("period").alias("valid_from"),
        F.lead("period").over(in_order).alias("valid_to"),
        "status",
        parse_date("opens_on").alias("opens_on"),
        parse_number("tender_estimate").alias("tender_estimate"),
    )


#: Which records should find a counterpart where, and by which columns: (child, parent, key).
LINKS = [
    ("tenders", "institutions", ("institution_id",)),
    ("tender_lines", "tenders", ("tender_id",)),
    ("bids", "tenders", ("tender_id",)),
    ("bids", "suppliers", ("supplier_id",)),
    ("award_lines", "suppliers", ("supplier_id",)),
    ("bid_lines", "bids", ("bid_id",)),
    ("award_lines", "awards", ("tender_id", "line_no")),
    ("awards", "award_lines", ("tender_id", "line_no")),
    ("awards", "tender_lines", ("tender_id", "line_no")),
    ("award_lines", "bid_lines", ("bid_id", "line_no")),
]


def link_keys(stg: Staging) -> DataFrame:
    """(child, parent, key, in_parent): every distinct key of a child table, and whether its parent table has it.

    Each table is read once and states all keys that it has to find or to offer;
    one aggregation, partly done before the shuffle, brings both sides together.
    Keys with a NULL part are left out.
    """
    stated = None
    for table in dict.fromkeys(t for child, parent, _ in LINKS for t in (child, parent)):
        roles = [
            F.struct(F.lit(child).alias("child"), F.lit(parent).alias("parent"), F.array(*key).alias("key"), F.lit(table == parent).alias("offered"))
            for child, parent, key in LINKS
            if table in (child, parent)
        ]
        keys = getattr(stg, table).select(F.explode(F.array(*roles)).alias("k")).select("k.*")
        stated = keys if stated is None else stated.unionByName(keys)
    return (
        stated.where(~F.exists("key", lambda part: part.isNull()))
        .groupBy("child", "parent", "key")
        .agg(F.max("offered").alias("in_parent"), F.min("offered").alias("_only_parent"))
        .where(~F.col("_only_parent"))
        .drop("_only_parent")
    )


def link_report(keys: DataFrame) -> DataFrame:
    """Per link, the distinct keys of its child table, how many are unmatched and their share; see ``link_keys``."""
    links = keys.sparkSession.createDataFrame([link[:2] for link in LINKS], "child string, parent string")
    counts = keys.groupBy("child", "parent").agg(F.count("*").alias("keys"), F.count_if(~F.col("in_parent")).alias("unmatched"))
    zero = F.lit(0).cast("bigint")
    return links.join(counts, ["child", "parent"], "left").select(
        "child", "parent", F.coalesce("keys", zero).alias("keys"), F.coalesce("unmatched", zero).alias("unmatched"),
        (F.col("unmatched") / F.col("keys")).alias("share"),
    )
