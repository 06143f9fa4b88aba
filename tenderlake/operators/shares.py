"""Small helpers for report-sized results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, value: str, alias: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` over the whole frame.

    Only for already aggregated, report-sized frames (a handful of buckets or
    classes): the total is an unpartitioned window, i.e. one task.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(alias, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only k rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(
        rank_col, F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int")
    )
