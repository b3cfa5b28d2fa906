"""Column functions over text: totals, amounts, dates, registration, tokens."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import text


def one(spark, value, expr, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,num", [
    ("12.50", 12.5), (" 12.50 ", 12.5), ("60.000", 60.0), ("-46.22", -46.22), ("1e3", 1000.0), (".5", 0.5),
    ("45,500", None), ("RM12.50", None), ("12.50d", None), ("N/A", None), ("", None), (None, None),
    ("nan", None), ("1e999", None),
])
def test_total_value(spark, raw, num):
    assert one(spark, raw, text.total_value) == num


def test_amounts(spark):
    assert one(spark, "A 1,234.56 B -46.22 C 3,50", text.amounts) == [234.56, 46.22, 3.5]


@pytest.mark.parametrize("raw,once,repeated", [
    ("ACME SDN BHD (123456-X)", "ACME SDN BHD", "ACME SDN BHD"),
    ("ACME (12)", "ACME (12)", "ACME (12)"),
    ("ACME (1234) (5678-X)", "ACME (1234)", "ACME"),
    ("(123456)", None, None),
])
def test_strip_registration(spark, raw, once, repeated):
    assert one(spark, raw, text.strip_registration_once) == once
    assert one(spark, raw, text.strip_registration_repeated) == repeated


def test_tokenize(spark):
    assert one(spark, "  Total: RM12.50\nCafé (x)  ", text.tokenize) == ["total:", "rm12.50", "café", "x"]


def test_clean_lines_idempotent(spark):
    lines = ["  a ", "", "\t", "b\r", None]
    df = spark.createDataFrame([(lines,)], "l array<string>")
    once = df.select(text.clean_lines(text.normalized_lines(F.col("l"))).alias("c"))
    twice = once.select(text.clean_lines(F.col("c")).alias("c"))
    assert once.first()["c"] == ["a", "b"] == twice.first()["c"]
