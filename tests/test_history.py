"""Receipts over time: reused receipts and the monthly replay of the rules."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerlens.operators import reuse, rules, stats
from ledgerlens.operators.backtest import backtest

RECEIPT = "id string, received_at timestamp, ocr_lines array<string>, fields map<string,string>, total string"


def test_similarity_of_exactly_four_fifths_counts(spark):
    # Made-up receipts: nine lines against the same nine with changes, in other order and case.
    lines = [f"item {i}" for i in range(9)]
    day = datetime(2024, 5, 1)
    rows = [
        ("a", day, lines, None, "5.00"), ("b", day, [" ITEM 8 ", *lines[:8], None, "", "item 1"], None, "5.00"),
        ("c", day + timedelta(1), lines[:8] + ["other"], {"total": "6.00"}, "1.00"),  # 8 of 10 lines
        ("d", day + timedelta(2), lines[:7] + ["x", "y"], None, None),  # 7 of 11 with a
        ("a", day + timedelta(3), lines, None, "7.00"), ("a", day, lines, None, "5.00"), ("e", day, [" ", None], None, None),
    ]
    got = {(r.earlier_id, r.id, r.earlier_total, r.total): r.similarity
           for r in reuse.reused_receipts(spark.createDataFrame(rows, RECEIPT)).collect()}
    assert got == {
        ("a", "b", "5.00", "5.00"): 1.0, ("a", "c", "5.00", "6.00"): 0.8, ("b", "c", "5.00", "6.00"): 0.8,
        ("a", "a", "5.00", "7.00"): 1.0, ("b", "a", "5.00", "7.00"): 1.0, ("c", "a", "6.00", "7.00"): 0.8,
    }


def by_hand(spark, versions, month):
    """A month's verdicts against the latest versions of all receipts before it, one month at a time."""
    start = datetime.combine(month, datetime.min.time())
    before = {}
    for row in sorted((r for r in versions if r[1] < start), key=lambda r: r[1]):
        before[row[0]] = row
    schema = "id string, received_at timestamp, vendor string, total_num double, label int"
    known = stats.vendor_total_stats(spark.createDataFrame(list(before.values()), schema))
    if known.isEmpty():
        return None
    rows = spark.createDataFrame([r for r in versions if r[1] >= start and (r[1].year, r[1].month) == (month.year, month.month)], schema)
    judged = rules.rule_verdicts(stats.join_vendor_stats(rows, known)).select("is_forged", "label").collect()
    return len(judged), *[sum(cond(r) for r in judged) for cond in (
        lambda r: r.is_forged == 1, lambda r: r.is_forged == 1 == r.label, lambda r: r.is_forged == 1 and r.label == 0,
        lambda r: r.is_forged == 0 == r.label, lambda r: r.is_forged == 0 and r.label == 1)]


def test_backtest_knows_only_the_past(spark):
    rng, rows, seen = random.Random(4), [], set()
    for _ in range(400):
        at = datetime(2024, 1, 15) + timedelta(hours=rng.randrange(24 * 150))
        key = (f"r{rng.randrange(250)}", at)
        if key not in seen:
            seen.add(key)
            rows.append((*key, rng.choice(["A", "A", "B", "C", None]), rng.choice([None, *[10.0 + i for i in range(8)], 400.0]),
                         rng.choice([0, 0, 1, None])))
    schema = "id string, received_at timestamp, vendor string, total_num double, label int"
    got = {r.month: tuple(r)[1:7] for r in backtest(spark.createDataFrame(rows, schema)).collect()}
    months = sorted({r[1].date().replace(day=1) for r in rows})
    assert got == {m: expected for m in months if (expected := by_hand(spark, rows, m)) is not None} and len(got) >= 4
    early = [r for r in rows if r[1] < datetime(2024, 4, 1)]
    fewer = {r.month: tuple(r)[1:7] for r in backtest(spark.createDataFrame(early, schema)).collect()}
    assert fewer == {m: v for m, v in got.items() if m.month < 4}


def test_sets_that_differ_are_not_shuffled_as_pairs(spark):
    # Made-up sets: all share one rare line that is looked up, and nothing else.
    sets = spark.createDataFrame([(i, sorted(["shared", *[f"{i} {j}" for j in range(8)]])) for i in range(60)], "key long, lines array<string>")
    found = reuse.similar_sets(sets)
    assert found.isEmpty()
    # Lines are joined with their uses on both sides, and the sides with each other; no join follows for the pairs.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 3
