"""Month, amount and time expressions on small rows, odd values included (all made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spanlake.functions import (
    amount_is_valid,
    amount_value,
    clean_month,
    month_index,
    month_is_valid,
    month_label,
    version_time,
)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "raw, cleaned",
    [(" 202401.0", "202401"), ("202401", "202401"), ("202401\t", "202401\t"), ("202401.0\n", "202401.0\n"),
     ("202401.0.0", "202401.0"), (None, None), ("  ", ""), (".0", "")],
)
def test_clean_month(spark, raw, cleaned):
    assert _one(spark, raw, clean_month) == cleaned


@pytest.mark.parametrize(
    "month, valid",
    [("202401", True), ("196001", True), ("195912", False), ("202612", True), ("202701", False),
     ("202400", False), ("202413", False), ("2014-07", False), ("20180", False), ("202401\n", False),
     (None, None), ("abcdef", False)],
)
def test_month_is_valid(spark, month, valid):
    assert _one(spark, month, lambda c: month_is_valid(c, 2026)) == valid


@pytest.mark.parametrize(
    "raw, value, valid",
    [("1,000", "1000.00", True), ("1,5", "15.00", True), ("2000.505", "2000.51", True), ("abc", None, False),
     ("-5", "-5.00", False), ("1e3", "1000.00", False), (".5", "0.50", False), ("+2.5", "2.50", False), ("   ", None, False), ("", None, False),
     (None, None, True), (" 0 ", "0.00", True), ("5.200.000", None, False), ("9999999999999999.99", "9999999999999999.99", True),
     ("99999999999999999", None, False), ("9999999999999999.995", None, False), ("5000\n", "5000.00", False),
     ("-5000000", "-5000000.00", False), ("1e6", "1000000.00", False), ("\t5\n", "5.00", False), ("1E-3", "0.00", False),
     ("-0.005", "-0.01", False), ("1e16", None, False), ("1e9999", None, False), ("1 2", None, False), ("e5", None, False), (".", None, False)],
)
def test_amounts(spark, raw, value, valid):
    got = _one(spark, raw, amount_value)
    assert (None if got is None else str(got)) == value
    assert _one(spark, raw, amount_is_valid) is valid


@pytest.mark.parametrize(
    "text, parses",
    [("2026-01-01 10:00:00", True), ("2026-01-01 10:00:00.5", True), ("2026-01-01 10:00:00.123456", True),
     ("2026-02-30 10:00:00", False), ("N/A", False), ("", False), (None, False), ("2026-01-01", False),
     ("2026-01-01T10:00:00", False), ("2026-01-01 10:00:00.1234567", False), ("00/00/0000 00:00:00", False)],
)
def test_version_time(spark, text, parses):
    assert (_one(spark, text, version_time) is not None) == parses


def test_month_index_round_trip(spark):
    df = spark.range(1960 * 12, 2027 * 12).select(F.col("id").cast("int").alias("i"))
    back = df.select("i", month_index(month_label(F.col("i"))).alias("j")).where("i != j")
    assert back.count() == 0
