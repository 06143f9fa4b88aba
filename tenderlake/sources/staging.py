"""The eight all-text staging tables and how to read them.

Each monthly snapshot of the feed holds eight files. Staging keeps one table per
file with every column as a nullable string plus the snapshot ``period``
(``yyyymm``). Records repeat across periods; the newest period holds the current
version of a record.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Staging table -> its columns in file order (period is appended on load).
STAGING_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_institutions": ("institution_id", "name", "zone", "joined_on"),
    "stg_suppliers": ("supplier_id", "name", "supplier_type", "size", "zone", "registered_on"),
    "stg_tenders": (
        "tender_id", "institution_id", "published_on", "procedure_no", "procedure_type",
        "procedure_mode", "status", "title", "opens_on", "tender_class", "tender_estimate",
    ),
    "stg_tender_lines": (
        "tender_id", "line_no", "lot_no", "requested_qty", "est_unit_price", "currency",
        "fx_rate", "product_code", "line_budget", "description",
    ),
    "stg_bids": ("tender_id", "bid_id", "supplier_id", "bid_on", "bid_type"),
    "stg_bid_lines": (
        "bid_id", "line_no", "product_code", "bid_qty", "bid_unit_price", "currency", "fx_rate",
    ),
    "stg_awards": (
        "tender_id", "institution_id", "procedure_no", "procedure_desc", "line_no",
        "product_code", "awarded_on", "award_amount",
    ),
    "stg_award_lines": (
        "tender_id", "bid_id", "line_no", "product_code", "supplier_id", "award_qty",
        "award_unit_price", "currency", "fx_rate",
    ),
}

# Record key of each staging table: rows sharing key and period are copies.
STAGING_KEYS: dict[str, tuple[str, ...]] = {
    "stg_institutions": ("institution_id",),
    "stg_suppliers": ("supplier_id",),
    "stg_tenders": ("tender_id",),
    "stg_tender_lines": ("tender_id", "line_no"),
    "stg_bids": ("bid_id",),
    "stg_bid_lines": ("bid_id", "line_no"),
    "stg_awards": ("tender_id", "line_no"),
    "stg_award_lines": ("tender_id", "line_no", "bid_id"),
}

STAGING_TABLES: tuple[str, ...] = tuple(STAGING_COLUMNS)


def staging_schema(table: str) -> T.StructType:
    """All-text schema of a staging table, period last."""
    cols = STAGING_COLUMNS[table] + ("period",)
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])


def read_staging_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one staging table under ``root``.

    Accepts either a single Parquet dataset ``root/<table>.parquet`` or a
    period-partitioned dataset ``root/<table>/period=yyyymm/``. The schema is
    always passed, so a partition value such as 202501 stays text.
    """
    schema = staging_schema(table)
    for path in (f"{root}/{table}.parquet", f"{root}/{table}"):
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            continue
    raise FileNotFoundError(f"no staging data for {table} under {root}")


@dataclass(frozen=True)
class Staging:
    """The eight staging tables as DataFrames."""

    institutions: DataFrame
    suppliers: DataFrame
    tenders: DataFrame
    tender_lines: DataFrame
    bids: DataFrame
    bid_lines: DataFrame
    awards: DataFrame
    award_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Staging":
        return cls(**{t[len("stg_"):]: read_staging_table(spark, root, t) for t in STAGING_TABLES})

    def known_at(self, day: str) -> "Staging":
        """The snapshots that had arrived by the end of the month of ``day`` (yyyy-mm-dd)."""
        month = day[:4] + day[5:7]
        return Staging(**{f.name: getattr(self, f.name).where(F.col("period") <= month) for f in fields(self)})

    def before(self, month: str) -> "Staging":
        """The snapshots older than ``month`` (yyyymm)."""
        return Staging(**{f.name: getattr(self, f.name).where(F.col("period") < month) for f in fields(self)})

    def newest_month(self) -> str | None:
        """The greatest period of any table."""
        newest = [getattr(self, f.name).agg(F.max("period")).first()[0] for f in fields(self)]
        return max((m for m in newest if m), default=None)

    def table(self, name: str) -> DataFrame:
        """Staging table by its staging name, e.g. ``stg_bids``."""
        return getattr(self, name[len("stg_"):])
