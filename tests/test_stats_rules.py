"""Vendor statistics, rule probability, rule verdicts and evaluation."""

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import profiling, rules, stats


@pytest.fixture
def totals(spark):
    rows = [("A", float(x)) for x in (10, 11, 12, 13, 14)] + [("B", 400.0), (None, 5.0), ("C", None)]
    return spark.createDataFrame(rows, "vendor string, total_num double")


def as_dict(df):
    return {(r["vendor"], r["is_global"]): (r["count"], r["median"], r["mad"]) for r in df.collect()}


def test_vendor_total_stats(totals):
    got = as_dict(stats.vendor_total_stats(totals))
    assert got == {("A", False): (5, 12.0, 1.0), ("B", False): (1, 400.0, 20.0), (None, True): (6, 12.5, 1.5)}


def test_empty_stats_have_no_global_row(spark):
    empty = spark.createDataFrame([], "vendor string, total_num double")
    assert stats.vendor_total_stats(empty).count() == 0


def test_unit_floor(spark):
    rows = [("A", 0.0)] * 3 + [("B", 7.0)]
    got = as_dict(stats.vendor_stats_unit_floor(spark.createDataFrame(rows, "vendor string, total_num double")))
    assert got[("A", False)][2] == 1.0
    assert got[("B", False)][2] == pytest.approx(0.35)


def scored(spark, totals, probes):
    st = stats.vendor_total_stats(totals)
    df = spark.createDataFrame(probes, "id string, vendor string, total_num double")
    joined = stats.join_vendor_stats(df, st)
    return {r["id"]: r for r in rules.rule_verdicts(rules.rule_probability(joined)).collect()}


def test_rule_probability_examples(spark, totals):
    got = scored(spark, totals, [("a12", "A", 12.0), ("a20", "A", 20.0), ("u", "Z", 12.5), ("an", "A", None)])
    assert round(got["a12"]["rule_prob"], 4) == 0.1480
    assert round(got["a20"]["rule_prob"], 4) == 0.7207
    assert round(got["u"]["rule_prob"], 4) == 0.1480
    assert got["an"]["rule_prob"] == 0.8


def test_rule_verdict_examples(spark, totals):
    got = scored(spark, totals, [("a20", "A", 20.0), ("b", "B", 400.0), ("m", "A", None), ("z", "Z", 12.5)])
    assert got["a20"]["score"] == pytest.approx(1.5417, abs=1e-4)
    assert got["a20"]["is_forged"] == 1
    assert got["a20"]["reasons"] == ["vendor_z=5.40", "vendor_total_outlier"]
    assert got["b"]["score"] == pytest.approx(3.0)
    assert got["b"]["reasons"][1:] == ["global_total_outlier", "rare_vendor_high_total"]
    assert got["m"]["reasons"] == ["missing_total"] and got["m"]["score"] == 2.0
    assert got["z"]["reasons"] == ["global_z=0.00", "unknown_vendor"]


def test_sanity_rules(spark):
    # Made-up receipt fields with placeholder vendor text.
    df = spark.createDataFrame([
        ("r1", "UNKNOWN TEST", "", "10,00", "SUBTOTAL 9.00 TOTAL 10.00 PAID 50.00 X 12.00 Y 11.00"),
        ("r2", "SHOP", "1/1/2024", "RM5", "TOTAL RM5"),
    ], "id string, vendor string, date string, total string, text string")
    got = {r["id"]: r for r in rules.sanity_rules(df, k=2).collect()}
    assert got["r1"]["reasons"] == ["missing_date", "amount_above_total", "synthetic_vendor"]
    assert got["r1"]["larger_amounts"] == [50.0, 12.0, 11.0]
    assert got["r2"]["reasons"] == ["total_not_number"] and got["r2"]["is_forged"] == 0


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    total = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_global_robust_z_constant(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,)], "total_num double")
    assert [r["robust_z"] for r in stats.global_robust_z(df).collect()] == [0.0, 0.0, None]


def test_score_does_not_depend_on_partitioning(spark, totals):
    base = scored(spark, totals, [("a20", "A", 20.0), ("b", "B", 400.0)])
    st = stats.vendor_total_stats(totals.repartition(7))
    df = spark.createDataFrame([("a20", "A", 20.0), ("b", "B", 400.0)], "id string, vendor string, total_num double")
    again = {r["id"]: r["score"] for r in rules.rule_verdicts(stats.join_vendor_stats(df.repartition(3), st)).collect()}
    assert again == {k: v["score"] for k, v in base.items()}


def test_hot_vendor_medians_span_partitions_and_match_percentile(spark):
    # One vendor holds most rows and most distinct values; others are small, with repeats and odd sizes.
    hot = [("hot", float(v % 997) + 0.25 * (v % 3)) for v in range(3000)]
    small = [("one", 7.0), ("pair", 1.0), ("pair", 4.0), ("even", 2.0), ("even", 2.0), ("even", 9.0), ("even", 11.0)]
    df = spark.createDataFrame(hot + small, "vendor string, total_num double")
    counts = df.groupBy("vendor", F.col("total_num").alias("x")).agg(F.count(F.lit(1)).alias("c"))
    spread = stats._running_counts(counts, ["vendor"], "x", "c").where(F.col("vendor") == "hot").select(
        "__blk").distinct().count()
    assert spread > 1
    got = {r["vendor"]: (r["n"], r["median"]) for r in stats.weighted_median(counts, ["vendor"], "x", "c").collect()}
    want = {r["vendor"]: (r["n"], r["m"]) for r in df.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("total_num", 0.5).alias("m")).collect()}
    assert got == want


def test_quantiles_match_percentile_in_every_group(spark):
    # Made-up values over several blocks, with ties, negative ones and groups of one to four rows.
    rows = [("big", (i * 37 % 101) / 4 - 9) for i in range(500)] + [("four", v) for v in (3.0, -1.5, 8.25, 3.0)]
    rows += [("two", 1.0), ("two", 2.0), ("one", 7.0), (None, 5.0), (None, 6.0), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    shares = {"low": 0.0, "q1": 0.25, "odd": 0.9, "high": 1.0}
    expected = df.where("v is not null").groupBy("k").agg(F.percentile("v", F.array(*[F.lit(s) for s in shares.values()])).alias("q"))
    got = {r.k: list(r)[1:] for r in profiling.group_quantiles(df, ["k"], "v", shares).collect()}
    assert got == {r.k: pytest.approx(r.q) for r in expected.collect()}
