"""Cases that once gave wrong results."""

import math

from pyspark.sql import functions as F

from ledgerlens.operators import rules
from ledgerlens.functions.text import strip_registration_once, strip_registration_repeated
from ledgerlens.plans import models
from ledgerlens.sources import records


def test_only_a_single_object_is_a_record(spark):
    # Made-up batch lines, most of them broken.
    lines = {
        '{"id":"a"}': "a", ' {"id":"b"} ': "b", '{"id":"a"} {"id":"b"}': None, '{"id":"a"} xyz': None, '{"id":"a"},{"id":"b"}': None,
        '{"id":"a"}] [{"id":"b"}': None, '{"id":"a"}} {{"id":"b"}': None, '[{"id":"a"}]': None, '{"id":"a","id":"c"}': "c", '"a"': None,
    }
    raw = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no int, line string")
    got = {r.line_no: (r.status, r.id) for r in records.parse_receipt_json(raw).collect()}
    assert got == {i: ("ok", v) if v else ("malformed", None) for i, v in enumerate(lines.values())}


def test_number_keeps_its_own_digits(spark):
    raw = spark.createDataFrame([("f", 1, '{"fields":{"total":5.0},"total":5.00}'), ("f", 2, '{"total":"7.10"}'), ("f", 3, '{"total":null}')],
                                "file string, line_no int, line string")
    assert [r.total for r in records.parse_receipt_json(raw).orderBy("line_no").collect()] == ["5.00", "7.10", None]


def test_very_large_total_has_a_verdict(spark):
    row = spark.createDataFrame([(1e18, 9, 10.0, 1.0, 10.0, 1.0), (1e300, 9, 10.0, 1.0, 10.0, 1.0)],
                                "total_num double, vendor_count long, vendor_median double, vendor_mad double, "
                                "global_median double, global_mad double")
    got = rules.rule_verdicts(row).collect()
    assert all(r.is_forged == 1 and r.reasons[0].startswith("vendor_z=") and r.reasons[0][-3] == "." for r in got)


def test_no_break_space_around_registration_number(spark):
    df = spark.createDataFrame([("SHOP (12345-X) ",)], "v string")
    assert df.select(strip_registration_once(F.col("v")), strip_registration_repeated(F.col("v"))).first()[:] == ("SHOP", "SHOP")


def test_false_alarms_add_up(spark, small_dir):
    rows = {r.reason: r for r in models.false_alarm_reasons(spark, small_dir).collect()}
    assert rows[None].n > 0 and all(r.n == rows[None].n and r.flagged <= rows[None].flagged for r in rows.values())
    assert not any("=" in r for r in rows if r)
