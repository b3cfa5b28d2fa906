"""Field extraction from OCR lines, on hand-traced receipts."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import lines as L


def extract(spark, lines):
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    out = L.fields_from_lines(df, "lines")
    v = L.vendor_from_lines(F.col("lines"))
    row = out.select("vendor", "date", "total", v["score"].alias("score")).first()
    return row


@pytest.mark.parametrize("lines,vendor,date,total", [
    (["VENDOR NAME", "Date: 01/01/2024", "Total: 15.00"], "VENDOR NAME", "01/01/2024", "15.00"),
    (["TAX INVOICE", "ACME TRADING SDN BHD (123456-X)", "TOTAL 9.50"], "ACME TRADING SDN BHD", None, "9.50"),
    (["KEDAI A", "SUBTOTAL 12.00", "TOTAL 10.60", "CASH 20.00"], "KEDAI A", None, "10.60"),
    (["KEDAI A", "TOTAL INCL GST 10,60", "CASH 20.00"], "KEDAI A", None, "10.60"),
])
def test_hand_traced(spark, lines, vendor, date, total):
    row = extract(spark, lines)
    assert (row["vendor"], row["date"], row["total"]) == (vendor, date, total)


def test_vendor_scores(spark):
    df = spark.createDataFrame([(["TAX INVOICE", "ACME TRADING SDN BHD (123456-X)"],)], "lines array<string>")
    scores = df.select(F.transform("lines", lambda t, i: L.vendor_line_score(t, i)).alias("s")).first()["s"]
    assert scores[0] == pytest.approx(3.32)
    assert scores[1] == pytest.approx(20.72)


def test_pattern_order_beats_position(spark):
    assert extract(spark, ["01/02/2024", "2023-12-31"])["date"] == "2023-12-31"


@pytest.mark.parametrize("lines,total", [
    (["TOTAL INC GST 10.60", "CASH 20.00"], "20.00"),
    (["TOTAL 1,234.56"], "234.56"),
    (["CABINET 99.00", "GRAND TOTAL 80.00"], "99.00"),
])
def test_total_quirks(spark, lines, total):
    assert extract(spark, lines)["total"] == total


def test_blank_and_padded_lines(spark):
    # Made-up receipt lines with padding and blanks.
    row = extract(spark, ["   ", "\tSHOP ONE SDN BHD  ", "", "TOTAL   5.00  "])
    assert row["vendor"] == "SHOP ONE SDN BHD"
    assert row["total"] == "5.00"


def test_no_lines_gives_nulls(spark):
    row = extract(spark, [])
    assert (row["vendor"], row["date"], row["total"]) == (None, None, None)
