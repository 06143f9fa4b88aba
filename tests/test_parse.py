"""Lenient parsers: dates, numbers, product codes and currency factors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenderlake.functions.parse import (
    clean_code,
    currency_factor,
    parse_date,
    parse_number,
    usd_only_factor,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    got = one_col(
        spark,
        ["2017-11-08 00:00:00.0000000", "5/3/2024", "08/11/2025", "31/02/2024", "2024",
         "0000-00-00", "N/D", "", None, "2024/03/05"],
        parse_date,
    )
    assert got == [
        dt.date(2017, 11, 8), dt.date(2024, 3, 5), dt.date(2025, 11, 8), None, None, None, None,
        None, None, dt.date(2024, 3, 5),
    ]


def test_numbers(spark):
    got = one_col(
        spark,
        ["1234.5", "12", "-3", "1e3", ".5", "1234,50", "1,234.50", "N/A", "", None, "nan", "1d",
         "12.0\n"],
        parse_number,
    )
    assert got == [1234.5, 12.0, -3.0, 1000.0, 0.5, None, None, None, None, None, None, None, None]


def test_product_codes(spark):
    got = one_col(
        spark,
        ["421415030000001", "4214150300000017", "421415030000001700000001", "42141503000000A7",
         " 4214150300000017 ", "SIN-CODIGO", None],
        clean_code,
    )
    assert got == [None, "4214150300000017", "4214150300000017", None, "4214150300000017", None, None]


def test_currency_factors(spark):
    df = spark.createDataFrame(
        [("CRC", "500"), ("USD", "500"), ("EUR", "500"), ("USD", None), (None, "500")],
        "cur string, rate string",
    )
    any_rate = [r[0] for r in df.select(F.lit(10.0) * currency_factor("cur", "rate")).collect()]
    usd_only = [r[0] for r in df.select(F.lit(10.0) * usd_only_factor("cur", "rate")).collect()]
    assert any_rate == [10.0, 5000.0, 5000.0, None, 5000.0]
    assert usd_only == [10.0, 5000.0, None, None, None]
