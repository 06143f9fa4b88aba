"""Point-in-time features, outcome labels and time-ordered splits for the
win-probability model.

A bid line's features may only use what was known before the day it was
submitted: the supplier's win rate and product range are taken over strictly
earlier days, so later bids never change an earlier row.

Scale notes: history is first reduced to one row per (supplier, day); the
running sums then run per supplier over at most one row per calendar day, so
even the busiest supplier's window is bounded by the length of the history,
not by its bid count.
"""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators.ordering import row_numbers
from tenderlake.plans.warehouse import LINE_KEY, Warehouse

CATEGORICAL = ["size", "procedure_type"]
NUMERIC = [
    "distinct_suppliers",
    "prior_win_rate",
    "budget_ratio",
    "prior_distinct_products",
    "requested_qty",
    "bid_qty",
    "bidder_count",
    "rival_price_ratio",
]
FEATURE_COLUMNS = [
    "tender_id", "line_no", "bid_id", "supplier_id", "bid_on", "opens_on", "awarded", "size",
    "procedure_type", *NUMERIC,
]


def won_bids(wh: Warehouse) -> DataFrame:
    """Distinct (supplier, bid, day) with whether the bid won any award line."""
    bids = (
        wh.bid_lines.where(F.col("supplier_id").isNotNull() & F.col("bid_on").isNotNull())
        .select("supplier_id", "bid_id", "bid_on")
        .distinct()
    )
    won = wh.award_lines.select("supplier_id", "bid_id").distinct().withColumn("_won", F.lit(1))
    return bids.join(won, ["supplier_id", "bid_id"], "left").withColumn(
        "won", F.coalesce(F.col("_won"), F.lit(0))
    ).drop("_won")


def prior_win_rate(wh: Warehouse) -> DataFrame:
    """Per (supplier, day): won / submitted bids on strictly earlier days."""
    daily = won_bids(wh).groupBy("supplier_id", "bid_on").agg(
        F.count("*").alias("_bids"), F.sum("won").alias("_won")
    )
    before = Window.partitionBy("supplier_id").orderBy("bid_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily.select(
        "supplier_id",
        "bid_on",
        F.try_divide(F.sum("_won").over(before), F.sum("_bids").over(before))
        .cast("double")
        .alias("prior_win_rate"),
    )


def prior_distinct_products(wh: Warehouse) -> DataFrame:
    """Per (supplier, day): distinct products offered on strictly earlier days.

    Each (supplier, product) counts once, on the first day it was offered;
    the running sum of those first appearances before a day is the answer.
    """
    dated = wh.bid_lines.where(F.col("supplier_id").isNotNull() & F.col("bid_on").isNotNull())
    first_seen = (
        dated.where(F.col("product_code").isNotNull())
        .groupBy("supplier_id", "product_code")
        .agg(F.min("bid_on").alias("bid_on"))
        .groupBy("supplier_id", "bid_on")
        .agg(F.count("*").alias("_new"))
    )
    days = dated.select("supplier_id", "bid_on").distinct()
    before = Window.partitionBy("supplier_id").orderBy("bid_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        days.join(first_seen, ["supplier_id", "bid_on"], "left")
        .withColumn("_new", F.coalesce(F.col("_new"), F.lit(0)))
        .select(
            "supplier_id",
            "bid_on",
            F.coalesce(F.sum("_new").over(before), F.lit(0)).cast("double").alias(
                "prior_distinct_products"
            ),
        )
    )


def model_features(wh: Warehouse) -> DataFrame:
    """One feature row per bid line that answers a known tender line."""
    lines = wh.tender_lines.select(
        *LINE_KEY, "opens_on", "awarded", "procedure_type", "requested_qty", "institution_id"
    )
    sizes = wh.suppliers.select("supplier_id", "size")
    buyers = wh.institutions.select("institution_id", "distinct_suppliers")
    history = prior_win_rate(wh).join(prior_distinct_products(wh), ["supplier_id", "bid_on"], "full")
    # Size and history come in one join; undated bids find the size under the missing day.
    undated = sizes.withColumn("bid_on", F.lit(None).cast("date"))
    known = history.join(sizes, "supplier_id", "left").unionByName(undated, allowMissingColumns=True)
    known = known.withColumnsRenamed({"supplier_id": "_supplier", "bid_on": "_day"})
    rows = (
        wh.bid_lines.select(
            *LINE_KEY, "bid_id", "supplier_id", "bid_on", "budget_ratio", "bid_qty",
            "bidder_count", "rival_price_ratio",
        )
        .join(lines, LINE_KEY, "inner")
        .join(buyers, "institution_id", "left")
        .join(known, (F.col("supplier_id") == F.col("_supplier")) & F.col("bid_on").eqNullSafe(F.col("_day")), "left")
    )
    return rows.select(
        "tender_id", "line_no", "bid_id", "supplier_id", "bid_on", "opens_on", "awarded", "size",
        "procedure_type",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
    )


def with_outcomes(
    features: DataFrame, wh: Warehouse, as_of: date | str, buffer_days: int = 90
) -> DataFrame:
    """Feature rows with their ``label``: won (true), lost (false) or undecided (NULL).

    True when the bid line's supplier was awarded that line with that bid;
    otherwise false when the tender has any award, or when the bid is more than
    ``buffer_days`` old at ``as_of``; otherwise undecided.
    """
    offer = F.struct("line_no", "bid_id", "supplier_id")
    # One row per tender with its winning offers, so that the features move once.
    awards = wh.award_lines.groupBy("tender_id").agg(F.collect_set(offer).alias("_won"))
    age = F.datediff(F.lit(str(as_of)).cast("date"), F.col("bid_on"))
    label = (
        F.when(F.col("supplier_id").isNotNull() & F.array_contains("_won", offer), F.lit(True))
        .when(F.col("_won").isNotNull(), F.lit(False))
        .when(age > buffer_days, F.lit(False))
    )
    return features.join(awards, "tender_id", "left").withColumn("label", label).drop("_won")


def label_outcomes(
    features: DataFrame, wh: Warehouse, as_of: date | str, buffer_days: int = 90
) -> DataFrame:
    """Feature rows that are won (true) or lost (false); see ``with_outcomes``."""
    return with_outcomes(features, wh, as_of, buffer_days).where(F.col("label").isNotNull())


def pending_bids(features: DataFrame, as_of: date | str, buffer_days: int = 90) -> DataFrame:
    """Bids on unawarded lines whose opening was 0 to ``buffer_days`` days ago."""
    age = F.datediff(F.lit(str(as_of)).cast("date"), F.col("opens_on"))
    return features.where(~F.col("awarded") & age.between(0, buffer_days))


def split_order() -> list:
    """Bid date ascending with undated bids last, then bid and line."""
    return [F.col("bid_on").asc_nulls_last(), F.col("bid_id").asc(), F.col("line_no").asc()]


def chronological_split(labelled: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame, int]:
    """Order by bid date (NULLs last), bid and line; the first floor(0.8 n) rows
    train, the rest test. Returns (train, test, n_train), both with ``row_no``."""
    numbered, n = row_numbers(labelled, split_order())
    # floor((1 - share) * n) in exact arithmetic: n minus the rounded-up test size.
    n_train = n - math.ceil(n * Fraction(str(test_share)))
    train = numbered.where(F.col("row_no") <= n_train)
    test = numbered.where(F.col("row_no") > n_train)
    return train, test, n_train


def training_rows(labelled: DataFrame, test_share: float = 0.2) -> DataFrame:
    """The training rows of ``chronological_split``, without their numbers.

    Bids are counted per day to find the day on which training ends; only the
    keys of that day are put in order.
    """
    days = sorted(labelled.groupBy("bid_on").count().collect(), key=lambda r: (r["bid_on"] is None, r["bid_on"]))
    n = sum(r["count"] for r in days)
    left = n - math.ceil(n * Fraction(str(test_share)))
    for day, count in days:
        if left <= count:
            break
        left -= count
    if not left:
        return labelled.limit(0)
    on_day = F.col("bid_on").eqNullSafe(F.lit(day).cast("date"))
    numbered, _ = row_numbers(labelled.where(on_day).select("bid_on", "bid_id", "line_no"), split_order())
    last = numbered.where(F.col("row_no") == left).first()
    upto = F.struct("bid_id", "line_no") <= F.struct(F.lit(last["bid_id"]).alias("bid_id"), F.lit(last["line_no"]).alias("line_no"))
    earlier = F.col("bid_on").isNotNull() if day is None else F.coalesce(F.col("bid_on") < F.lit(day), F.lit(False))
    return labelled.where(earlier | (on_day & upto))


def time_series_folds(train: DataFrame, n_train: int, n_splits: int = 5) -> DataFrame:
    """Expanding folds: fold i validates on the i-th of the last ``n_splits``
    blocks of floor(n / (n_splits + 1)) rows and trains on all earlier rows.

    Expects the training split with its 1-based ``row_no``.
    """
    t = n_train // (n_splits + 1)
    first_valid = n_train - n_splits * t + 1
    fold = (F.floor((F.col("row_no") - F.lit(first_valid)) / F.lit(max(t, 1))) + 1).cast("int")
    valid = train.where(F.col("row_no") >= first_valid).withColumn("fold", fold)
    per = valid.groupBy("fold").agg(
        F.count("*").cast("bigint").alias("valid_rows"),
        F.min("bid_on").alias("valid_first_bid_on"),
        F.max("bid_on").alias("valid_last_bid_on"),
    )
    train_rows = (F.lit(n_train) - (F.lit(n_splits + 1) - F.col("fold")) * F.lit(t)).cast("bigint")
    return per.select(
        "fold", train_rows.alias("train_rows"), "valid_rows", "valid_first_bid_on",
        "valid_last_bid_on",
    )


def fold_bounds(n_train: int, n_splits: int = 5) -> list[tuple[int, int, int]]:
    """(fold, last training row, last validation row) for each fold, 1-based."""
    t = n_train // (n_splits + 1)
    out = []
    for i in range(1, n_splits + 1):
        start = n_train - (n_splits + 1 - i) * t + 1
        out.append((i, start - 1, start + t - 1))
    return out
