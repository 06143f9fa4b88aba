"""Runnable jobs: each takes a Spark session and the folder holding the staging
tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters that the
dashboard or the modelling run would pass (segment, months, dates, thresholds)
are keyword arguments with the production defaults.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import versions
from tenderlake.plans import (
    coding,
    demand,
    evaluation,
    explore,
    features,
    history,
    market,
    metrics,
    model,
    monitoring,
    predictions,
    purchasing,
    records,
    search,
    segmentation,
    trends,
    updating,
)
from tenderlake.plans.warehouse import WAREHOUSE_TABLES, Warehouse, write_table, write_warehouse
from tenderlake.session import publish_dir, scratch_path, shared_dir
from tenderlake.sources.staging import STAGING_TABLES, Staging

DEFAULT_SEGMENT = 42
DEFAULT_MONTHS = 12


def publish_root(spark: SparkSession, staging_dir: str) -> str:
    """Folder where the jobs publish tables built from ``staging_dir``."""
    tag = hashlib.sha1(staging_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{publish_dir(spark)}/tenderlake/{tag}"


def staging_warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    """The star schema as lazy DataFrames over the staging tables."""
    return Warehouse.from_staging(Staging.read(spark, staging_dir))


def warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    """The published star schema for the current contents of ``staging_dir``.

    Reports read the warehouse the way a dashboard reads its curated tables:
    each table is written once per version of the staging files (named by a
    fingerprint of their paths, sizes and modification times) and then scanned
    as Parquet, with filter pushdown and column pruning. Without a complete
    warehouse, a table is built when a report first asks for it, so that a
    report on tenders does not wait for the bids. A change to any staging file
    yields a new fingerprint and a fresh build. Builds that broke off are not
    seen.
    """
    stg = Staging.read(spark, staging_dir)
    root = warehouse_root(spark, staging_dir)
    complete = versions.current(spark, root)
    if complete:
        wh = Warehouse.read(spark, complete)
        wh.stg = stg
        return wh

    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        at = f"{root}/tables/{name}"
        path = versions.current(spark, at) or versions.build(spark, at, lambda path: write_table(build(), path))
        return spark.read.parquet(path)

    return Warehouse(stg, stored=stored)


def _build_warehouse(spark: SparkSession, staging_dir: str, stg: Staging) -> str:
    wh = Warehouse.from_staging(stg)
    return versions.build(spark, warehouse_root(spark, staging_dir), lambda path: write_warehouse(wh, path))


def warehouse_root(spark: SparkSession, staging_dir: str) -> str:
    """Where the warehouses of the current staging files are published."""
    return f"{publish_root(spark, staging_dir)}/warehouse-{staging_fingerprint(spark, staging_dir)}"


def staging_fingerprint(spark: SparkSession, staging_dir: str) -> str:
    """Hash of the staging files' paths, sizes and modification times, from one listing per table."""
    parts = []
    for path in (f"{staging_dir}/{t}{ending}" for t in STAGING_TABLES for ending in (".parquet", "")):
        folder, fs = versions.hadoop_path(spark, path)
        if fs.exists(folder):
            files = fs.listFiles(folder, True)
            while files.hasNext():
                f = files.next()
                parts.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def update_warehouse(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Apply the newest month to the warehouse of all months before, and report the rows it added or changed.

    The result becomes the warehouse that all reports on these staging files read.
    """
    stg = Staging.read(spark, staging_dir)
    month = stg.newest_month() or ""
    earlier = scratch_path(spark, "earlier")
    write_warehouse(Warehouse.from_staging(stg.before(month)), earlier)
    before = Warehouse.read(spark, earlier)
    path = versions.build(
        spark, warehouse_root(spark, staging_dir), lambda root: updating.apply_month(before, stg, month, root)
    )
    return updating.changes(before, Warehouse.read(spark, path))


def _publish(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- warehouse


def _publish_table(spark: SparkSession, staging_dir: str, table: str) -> DataFrame:
    wh = staging_warehouse(spark, staging_dir)
    return _publish(wh.table(table), f"{publish_root(spark, staging_dir)}/warehouse/{table}")


def build_products(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the product dimension."""
    return _publish_table(spark, staging_dir, "products")


def build_tender_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the tender-line fact."""
    return _publish_table(spark, staging_dir, "tender_lines")


def build_bid_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the bid-line fact."""
    return _publish_table(spark, staging_dir, "bid_lines")


def build_award_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the award-line fact."""
    return _publish_table(spark, staging_dir, "award_lines")


def build_institutions(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the buyer dimension."""
    return _publish_table(spark, staging_dir, "institutions")


def build_suppliers(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the supplier dimension."""
    return _publish_table(spark, staging_dir, "suppliers")


def rebuild_warehouse(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rebuild all six tables from the whole of staging; report their sizes."""
    root = _build_warehouse(spark, staging_dir, Staging.read(spark, staging_dir))
    counts = None
    for t in WAREHOUSE_TABLES:
        one = spark.read.parquet(f"{root}/{t}").agg(F.count("*").alias("rows")).select(
            F.lit(t).alias("table"), F.col("rows").cast("bigint")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def build_tender_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build and write the versions of all tender headers with their periods."""
    versions = history.tender_history(Staging.read(spark, staging_dir))
    return _publish(versions, f"{publish_root(spark, staging_dir)}/warehouse/tender_history")


def check_staging_links(spark: SparkSession, staging_dir: str) -> DataFrame:
    """How many staged keys have no counterpart in the tables they refer to; writes those keys."""
    path = scratch_path(spark, "links")
    history.link_keys(Staging.read(spark, staging_dir)).write.parquet(path)
    keys = spark.read.parquet(path)
    unmatched = keys.where(~F.col("in_parent")).drop("in_parent")
    unmatched.write.mode("overwrite").parquet(f"{publish_root(spark, staging_dir)}/unmatched_keys")
    return history.link_report(keys)


# ---------------------------------------------------------------- segment reports


def _scope(spark: SparkSession, staging_dir: str, segment: int, months: int):
    wh = warehouse(spark, staging_dir)
    return wh, demand.scope_lines(wh, segment, months)


def segment_scope(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Tender lines of a segment within the last ``months`` months of data."""
    return demand.segment_scope(warehouse(spark, staging_dir), segment, months)


def segment_kpis(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Headline figures of a segment."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.segment_kpis(wh, scope)


def price_ratio_medians(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Median award and offer price relative to the estimate."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.price_ratio_medians(wh, scope)


def award_lead_time(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Quartiles of days from publication to award."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.award_lead_time(wh, scope)


def bids_per_line_histogram(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Lines by number of bids received."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.bids_per_line_histogram(wh, scope)


def price_ratio_histogram(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Award/estimate ratios in 0.1-wide bins around parity."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.price_ratio_histogram(wh, scope)


def award_share_by_size(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Awarded amount by supplier size class."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.award_share_by_size(wh, scope)


def top_institutions(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS, k=20):
    """Buyers with most tenders in a segment."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.top_institutions(wh, scope, k)


def top_suppliers(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS, k=15):
    """Suppliers with the largest awarded amount in a segment."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.top_suppliers(wh, scope, k)


def top_product_prices(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS, k=15):
    """Most tendered products of a segment with their median prices."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.top_product_prices(wh, scope, k)


def latest_tenders(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS, k=30):
    """Most recently published tenders of a segment."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.latest_tenders(wh, scope, k)


def monthly_activity(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Tenders published and awarded per month in a segment."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.monthly_activity(wh, scope)


def winner_price_rank(spark, staging_dir, segment=DEFAULT_SEGMENT, months=DEFAULT_MONTHS):
    """Price position of the winning supplier on contested lines."""
    wh, scope = _scope(spark, staging_dir, segment, months)
    return demand.winner_price_rank(wh, scope)


def market_overview_by_segment(spark, staging_dir, months=DEFAULT_MONTHS):
    """Headline figures of every segment at once."""
    return demand.market_overview(warehouse(spark, staging_dir), months)


def recommend_open_tenders(spark, staging_dir, as_of="2026-09-30", k=10):
    """Open tenders per supplier that ask for products it has offered before."""
    return market.recommend_open_tenders(warehouse(spark, staging_dir), as_of, k)


def supplier_rivals(spark, staging_dir):
    """Per pair of suppliers: lines on which both bid, who was cheaper and who won."""
    return market.supplier_rivals(warehouse(spark, staging_dir))


def buyer_spend_dollar_only(spark, staging_dir):
    """Awarded spend per buyer that counts only amounts with a valid conversion."""
    return market.buyer_spend_dollar_only(warehouse(spark, staging_dir))


def check_award_prices(spark, staging_dir):
    """Every priced award beside what its product usually cost in the year before."""
    return purchasing.award_prices(warehouse(spark, staging_dir))


def find_split_purchases(spark, staging_dir, gap_days=30):
    """Series of small tenders of a buyer for the same product shortly after one another."""
    return purchasing.split_purchases(warehouse(spark, staging_dir), gap_days).select(
        "institution_id", "product_code", "first_published", "last_published", "tenders", "budget"
    )


def review_decision_time(spark, staging_dir, as_of="2026-09-30"):
    """How long bids wait for an award, counting those still open."""
    return purchasing.decision_time(warehouse(spark, staging_dir), as_of)


def classify_uncoded_lines(spark, staging_dir, taught_before="2026-04-01"):
    """Suggested product segments for tender lines without a valid code."""
    return coding.suggest_segments(warehouse(spark, staging_dir), taught_before)


def export_tender_records(spark, staging_dir):
    """Write one complete JSON record per tender for other systems, and return the records as written."""
    found = records.tender_records(warehouse(spark, staging_dir))
    path = versions.build(spark, f"{publish_root(spark, staging_dir)}/exports/tenders", found.write.json)
    # The mark of a complete export is set by now; only the records are read.
    return spark.read.schema(found.schema).json(path)


def as_date(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


# ---------------------------------------------------------------- exploration


def dataset_extent(spark, staging_dir):
    """Publication and award date ranges, active buyers and award count."""
    return explore.dataset_extent(warehouse(spark, staging_dir))


def segment_volume(spark, staging_dir):
    """Tender lines per product segment."""
    return explore.segment_volume(warehouse(spark, staging_dir))


def profile_tables(spark, staging_dir):
    """Types, rows and NULL counts of every warehouse column."""
    return explore.profile_tables(warehouse(spark, staging_dir))


def institution_monthly_activity(spark, staging_dir):
    """Per buyer: mean tenders per active month, active months, total tenders."""
    return explore.institution_monthly_activity(warehouse(spark, staging_dir))


def institution_award_stats(spark, staging_dir):
    """Per buyer: distinct suppliers and products awarded, award lines."""
    return explore.institution_award_stats(warehouse(spark, staging_dir))


def institution_summary(spark, staging_dir, k=30):
    """Buyer activity and award statistics merged; the most active buyers."""
    return explore.institution_summary(warehouse(spark, staging_dir), k)


def product_bid_stats(spark, staging_dir, k=20):
    """Products with most bid lines."""
    return explore.product_bid_stats(warehouse(spark, staging_dir), k)


def segment_bid_stats(spark, staging_dir):
    """Bid lines, lines and bidders per segment."""
    return explore.segment_bid_stats(warehouse(spark, staging_dir))


def product_popularity(spark, staging_dir):
    """Products by number of bid lines drawn."""
    return explore.product_popularity(warehouse(spark, staging_dir))


def suppliers_by_size(spark, staging_dir):
    """Registered suppliers per size class."""
    return explore.suppliers_by_size(warehouse(spark, staging_dir))


def lines_by_procedure(spark, staging_dir):
    """Tender lines per procedure type."""
    return explore.lines_by_procedure(warehouse(spark, staging_dir))


def lines_per_bid(spark, staging_dir):
    """Lines per bid: minimum, maximum, mean; number of bids."""
    return explore.lines_per_bid(warehouse(spark, staging_dir))


def bid_amount_stats(spark, staging_dir):
    """Bid-line amount: minimum, maximum, mean, median."""
    return explore.bid_amount_stats(warehouse(spark, staging_dir))


def lines_without_bids(spark, staging_dir):
    """Share of tender lines without any bid."""
    return explore.lines_without_bids(warehouse(spark, staging_dir))


def bid_coverage(spark, staging_dir):
    """Per publication month: tenders with any recorded bid."""
    return explore.bid_coverage(warehouse(spark, staging_dir))


def preview_table(spark, staging_dir, n=5):
    """First rows of the bid-line fact in key order."""
    return explore.preview(warehouse(spark, staging_dir).bid_lines, ["bid_id", "line_no"], n)


def largest_tenders(spark, staging_dir, since="2026-01-01", k=10):
    """Largest tenders by estimate published since a date."""
    return explore.largest_tenders(warehouse(spark, staging_dir), since, k)


def parse_failure_counts(spark, staging_dir):
    """Staged date and number texts that fail to parse."""
    return explore.parse_failure_counts(Staging.read(spark, staging_dir))


def currency_mix(spark, staging_dir):
    """Rows per currency in the priced staging tables."""
    return explore.currency_mix(Staging.read(spark, staging_dir))


def approx_price_quantiles(spark, staging_dir):
    """Approximate quartiles of offered unit price per product."""
    return explore.approx_price_quantiles(warehouse(spark, staging_dir))


def approx_distinct_bidders(spark, staging_dir):
    """Approximate distinct bidders per segment and month."""
    return explore.approx_distinct_bidders(warehouse(spark, staging_dir))


# ---------------------------------------------------------------- win-probability model

AS_OF = "2026-09-30"
BUFFER_DAYS = 90


def build_model_features(spark, staging_dir):
    """One point-in-time feature row per bid line."""
    return features.model_features(warehouse(spark, staging_dir))


def _labelled(spark, staging_dir, as_of=AS_OF, buffer_days=BUFFER_DAYS):
    wh = warehouse(spark, staging_dir)
    feats = features.model_features(wh)
    return wh, feats, features.label_outcomes(feats, wh, as_of, buffer_days)


def label_training_rows(spark, staging_dir, as_of=AS_OF, buffer_days=BUFFER_DAYS):
    """Decided bid lines with their won/lost label as of a date."""
    _, _, labelled = _labelled(spark, staging_dir, as_of, buffer_days)
    return labelled.select("tender_id", "line_no", "bid_id", "bid_on", "label")


def training_split(spark, staging_dir, as_of=AS_OF, buffer_days=BUFFER_DAYS, columns=None):
    """(train, test, n_train) of the chronological split of labelled rows.

    ``columns`` names what is needed besides the columns that order the rows, so
    that no others are sorted along; by default all are kept.
    """
    _, _, labelled = _labelled(spark, staging_dir, as_of, buffer_days)
    if columns is not None:
        labelled = labelled.select("bid_on", "bid_id", "line_no", *columns)
    return features.chronological_split(labelled)


FITS = {"forest": model.fit_forest, "boosting": model.fit_boosting}


def model_path(spark, staging_dir, name="forest"):
    """Where the fitted models of a family are kept, each in a folder of its own."""
    return f"{publish_root(spark, staging_dir)}/models/{name}"


def train_or_reuse(spark, staging_dir, train, retrain=False, settings=None, family="forest"):
    """Load the saved model, or fit and save one when asked or when none exists.

    A model is found only once it is saved completely.
    """
    root = model_path(spark, staging_dir, family)
    saved = None if retrain else versions.current(spark, root)
    if saved:
        return model.load_model(f"{saved}/model")
    fitted = FITS[family](train, *([settings] if settings else []))
    versions.build(spark, root, lambda path: model.save_model(fitted, f"{path}/model"))
    return fitted


def train_award_model(spark, staging_dir, retrain=False, settings=None):
    """Train (or reuse) the forest on the chronological split; report hold-out quality."""
    train, test, _ = training_split(spark, staging_dir)
    fitted = train_or_reuse(spark, staging_dir, train, retrain, settings)
    return model.holdout_report(fitted, {"train": train, "test": test})


def train_boosting_model(spark, staging_dir, settings=None):
    """Gradient-boosted trees on the same split and preprocessing."""
    train, test, _ = training_split(spark, staging_dir)
    fitted = model.fit_boosting(train, settings or model.BoostingSettings())
    return model.holdout_report(fitted, {"train": train, "test": test})


def feature_importance(spark, staging_dir, k=15):
    """Impurity importance of the saved forest's encoded features, top k."""
    train, _, _ = training_split(spark, staging_dir)
    fitted = train_or_reuse(spark, staging_dir, train)
    rows = model.feature_importance(fitted, k)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def class_balance(spark, staging_dir):
    """Class shares of the training split and the majority baseline."""
    train, _, _ = training_split(spark, staging_dir, columns=["label"])
    return metrics.class_balance(train)


def time_series_folds(spark, staging_dir, n_splits=5):
    """Expanding time-ordered validation folds over the training split."""
    train, _, n_train = training_split(spark, staging_dir, columns=[])
    return features.time_series_folds(train, n_train, n_splits)


def model_search(spark, staging_dir, n_iter=20, n_splits=5, seed=42):
    """Random search of forest and boosting settings over time-ordered folds.

    Finished folds are kept per version of the staging files, so a search that
    was stopped goes on where it was.
    """
    train, _, n_train = training_split(spark, staging_dir)
    tag = f"{staging_fingerprint(spark, staging_dir)}-{n_iter}-{n_splits}-{seed}"
    store = f"{publish_root(spark, staging_dir)}/search/{tag}"
    return search.random_search(train, n_train, store, n_iter=n_iter, n_splits=n_splits, seed=seed)


def score_pending_bids(spark, staging_dir, as_of=AS_OF, buffer_days=BUFFER_DAYS, retrain=False):
    """Score every pending bid line and publish the predictions table."""
    wh, feats, labelled = _labelled(spark, staging_dir, as_of, buffer_days)
    pending = features.pending_bids(feats, as_of, buffer_days)
    train, _, _ = features.chronological_split(labelled)
    fitted = train_or_reuse(spark, staging_dir, train, retrain)
    scored = model.score(fitted, pending, "probability").select(*predictions.PREDICTION_COLUMNS)
    path = f"{publish_root(spark, staging_dir)}/marts/predictions"
    return _publish(scored, path)


def compare_award_models(spark, staging_dir):
    """ROC and precision-recall curves of the forest and the boosted trees on the same test rows."""
    train, test, _ = training_split(spark, staging_dir)
    path = scratch_path(spark, "scored")
    for family in FITS:
        fitted = train_or_reuse(spark, staging_dir, train, family=family)
        scored = model.score(fitted, test, "score").select(F.lit(family).alias("model"), "label", "score")
        scored.write.mode("append").parquet(path)
    return metrics.model_curves(spark.read.parquet(path))


def calibrate_award_model(spark, staging_dir, as_of=AS_OF, buffer_days=BUFFER_DAYS):
    """Turn the forest's scores into win probabilities, and report how well both match the outcomes.

    Every other row of the test split teaches the correction, the others check
    it. It is saved with the model, and all pending predictions are published
    again with their score and the corrected probability.
    """
    wh, feats, labelled = _labelled(spark, staging_dir, as_of, buffer_days)
    train, test, n_train = features.chronological_split(labelled)
    fitted = train_or_reuse(spark, staging_dir, train)
    path = scratch_path(spark, "scored")
    model.score(fitted, test, "score").select("label", "score", (F.col("row_no") - n_train).alias("place")).write.parquet(path)
    scored = spark.read.parquet(path)
    correction = evaluation.fit_correction(scored.where("place % 2 = 1"))
    evaluation.save_correction(correction, f"{versions.current(spark, model_path(spark, staging_dir))}/correction")
    pending = model.score(fitted, features.pending_bids(feats, as_of, buffer_days), "score")
    published = evaluation.corrected(pending, correction).select(*predictions.PREDICTION_COLUMNS, "score")
    _publish(published, f"{publish_root(spark, staging_dir)}/marts/predictions")
    return evaluation.reliability(evaluation.corrected(scored.where("place % 2 = 0"), correction))


def backtest_predictions(spark, staging_dir, cutoffs=("2025-12-31", "2026-03-31", "2026-06-30"), as_of=AS_OF, settings=None):
    """Replay the prediction run at past dates with what was known then, and compare it with the later outcomes."""
    stg = Staging.read(spark, staging_dir)
    outcomes = label_training_rows(spark, staging_dir, as_of)
    path = scratch_path(spark, "backtest")
    for cutoff in cutoffs:
        wh_path = scratch_path(spark, "known")
        write_warehouse(Warehouse.from_staging(stg.known_at(cutoff)), wh_path)
        scored = evaluation.replay(Warehouse.read(spark, wh_path), cutoff, BUFFER_DAYS, settings)
        scored.withColumn("cutoff", F.lit(cutoff).cast("date")).write.mode("append").parquet(path)
    return evaluation.backtest_report(spark.read.parquet(path), outcomes, cutoffs)


def simulate_bid_prices(spark, staging_dir, percents=(80, 90, 100, 110, 120), as_of=AS_OF, buffer_days=BUFFER_DAYS):
    """Win probability of every pending bid line at lower and higher prices; publish the simulated prices."""
    wh, feats, labelled = _labelled(spark, staging_dir, as_of, buffer_days)
    fitted = train_or_reuse(spark, staging_dir, features.chronological_split(labelled)[0])
    priced = monitoring.at_other_prices(features.pending_bids(feats, as_of, buffer_days), wh.bid_lines, percents)
    scored = model.score(fitted, priced, "probability").select(
        "tender_id", "bid_id", "line_no", "supplier_id", "price_percent", "bid_unit_price", "probability"
    )
    return _publish(scored, f"{publish_root(spark, staging_dir)}/marts/simulated_prices")


def monitor_feature_drift(spark, staging_dir, as_of=AS_OF, buffer_days=BUFFER_DAYS):
    """How far the features of pending bids have moved from those the model learned from."""
    wh = warehouse(spark, staging_dir)
    # Both sides come from the same rows, which are joined once and kept.
    path = scratch_path(spark, "features")
    features.with_outcomes(features.model_features(wh), wh, as_of, buffer_days).write.parquet(path)
    rows = spark.read.parquet(path)
    train = features.training_rows(rows.where(F.col("label").isNotNull()))
    return monitoring.feature_drift(train, features.pending_bids(rows, as_of, buffer_days))


def search_suppliers(spark, staging_dir, text="  DISTRIBUIDORA ", k=50):
    """Suppliers whose name or id contains a text, most active first."""
    return predictions.search_suppliers(warehouse(spark, staging_dir), text, k)


# ---------------------------------------------------------------- supplier segmentation

MIN_RESOLVED = 5


def supplier_behaviour(spark, staging_dir):
    """One behaviour row per bidding supplier."""
    return segmentation.supplier_behaviour(warehouse(spark, staging_dir))


def cluster_population(spark, staging_dir, min_resolved=MIN_RESOLVED):
    """Clustered and occasional suppliers and the clustered share of bid lines."""
    return segmentation.cluster_population(supplier_behaviour(spark, staging_dir), min_resolved)


def feature_table(spark, staging_dir, min_resolved=MIN_RESOLVED) -> DataFrame:
    """Clustered suppliers with raw measures, features and z-scores, checkpointed
    (one row per supplier) so the many diagnostics below do not recompute it."""
    shared_dir(spark)
    # Means and deviations are taken first, so the behaviour is read twice.
    behaviour = supplier_behaviour(spark, staging_dir).checkpoint(eager=True)
    wide = segmentation.feature_matrix(behaviour, min_resolved)
    return wide.checkpoint(eager=True)


def supplier_feature_matrix(spark, staging_dir, min_resolved=MIN_RESOLVED):
    """Seven features and their z-scores per clustered supplier, long form."""
    return segmentation.feature_matrix_long(feature_table(spark, staging_dir, min_resolved))


def describe_features(spark, staging_dir):
    """Summary statistics of each behaviour measure."""
    shared_dir(spark)
    return segmentation.describe_features(supplier_behaviour(spark, staging_dir).checkpoint(eager=True))


def skew_report(spark, staging_dir, min_resolved=MIN_RESOLVED):
    """Skewness of each clustering measure before and after its transform."""
    return segmentation.skew_report(feature_table(spark, staging_dir, min_resolved))


def feature_histograms(spark, staging_dir, bins=40):
    """Equal-width histograms of the clustering features."""
    return segmentation.feature_histograms(
        segmentation.feature_matrix_long(feature_table(spark, staging_dir)), bins
    )


def correlation_matrix(spark, staging_dir):
    """Pairwise Pearson correlations of the clustering features."""
    return segmentation.correlation_matrix(feature_table(spark, staging_dir))


def pca_projection(spark, staging_dir):
    """First two principal components of the standardised features."""
    return segmentation.pca_projection(feature_table(spark, staging_dir))


def supplier_profiles(spark, staging_dir, k=4, n_init=20, seed=42) -> DataFrame:
    """Clustered suppliers with their k-means profile name (all measures kept)."""
    wide = feature_table(spark, staging_dir)
    model, _ = segmentation.kmeans_best(wide, k, n_init, seed)
    return segmentation.with_profiles(segmentation.assign(wide, model))


def supplier_profiles_mart(spark, staging_dir, k=4, n_init=20, seed=42):
    """Cluster suppliers into named profiles and publish the profile mart."""
    mart = segmentation.profile_mart(supplier_profiles(spark, staging_dir, k, n_init, seed))
    return _publish(mart, f"{publish_root(spark, staging_dir)}/marts/supplier_profiles")


def select_k(spark, staging_dir, ks=range(2, 9), n_init=20, seeds=(1, 2, 3), seed=42):
    """Compare k for supplier clustering: inertia, silhouette, Davies-Bouldin,
    mean adjusted Rand index against other seeds, smallest cluster."""
    wide = feature_table(spark, staging_dir)
    rows = []
    for k in ks:
        model, cost = segmentation.kmeans_best(wide, k, n_init, seed)
        assigned = segmentation.assign(wide, model).checkpoint(eager=True)
        sil = segmentation.silhouette(assigned).select("overall").first()
        _, db = segmentation.davies_bouldin(assigned)
        aris = []
        for s in seeds:
            other, _ = segmentation.kmeans_best(wide, k, n_init, s)
            both = assigned.select("supplier_id", "cluster").join(
                segmentation.assign(wide, other).select(
                    "supplier_id", F.col("cluster").alias("other")
                ),
                "supplier_id",
            )
            aris.append(segmentation.adjusted_rand(both, "cluster", "other")[1])
        smallest = assigned.groupBy("cluster").count().agg(F.min("count")).first()[0]
        rows.append(
            (int(k), float(cost), sil[0] if sil else None, db, sum(aris) / len(aris) if aris else None,
             int(smallest or 0))
        )
    return spark.createDataFrame(
        rows,
        "k int, inertia double, silhouette double, davies_bouldin double, mean_ari double, "
        "smallest_cluster bigint",
    )


def opportunity_map(spark, staging_dir, min_lines=100):
    """Segments with enough demand, their competition and opportunity flag; publish the mart."""
    mart = segmentation.opportunity_map(warehouse(spark, staging_dir), min_lines)
    return _publish(mart, f"{publish_root(spark, staging_dir)}/marts/opportunity_map")


def supplier_win_rate_trend(spark, staging_dir):
    """Per supplier and bid month: bid lines submitted, lines won and win rate."""
    return trends.supplier_win_rate_trend(warehouse(spark, staging_dir))


def buyer_award_delay_by_procedure(spark, staging_dir):
    """Quartiles of days from bid opening to award per buyer and procedure type."""
    return trends.buyer_award_delay_by_procedure(warehouse(spark, staging_dir))


def split_award_share(spark, staging_dir):
    """Per segment: awarded lines, lines split between two or more winners, share."""
    return trends.split_award_share(warehouse(spark, staging_dir))


def segment_price_trend(spark, staging_dir):
    """Per segment and award month: median awarded-to-estimated unit price ratio."""
    return trends.segment_price_trend(warehouse(spark, staging_dir))
