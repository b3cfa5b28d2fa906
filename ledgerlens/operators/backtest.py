"""Replay of the statistical rules, month by month, with what was known at the time.

Statistics as of a month's start come from the latest version of each receipt
until then.  A version adds its total to its vendor's value counts in the month
after it arrived, and a newer version takes it out again, so a month's counts
are a running sum of such changes.  Later arrivals can't change an earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import rules, stats


def counts_by_month(versions: DataFrame, last: DataFrame) -> DataFrame:
    """``month, vendor, x, c``: value counts as of each month's start.

    ``versions`` has one row per version: id, received_at, vendor, total_num;
    ``last`` one row with the last ``month`` of interest.  Work grows with the
    distinct values of a vendor and the months in which their counts change.
    """
    newer = F.lead("received_at").over(Window.partitionBy("id").orderBy("received_at"))
    spans = versions.select("vendor", F.col("total_num").alias("x"), F.trunc("received_at", "month").alias("came"),
                            F.trunc(newer, "month").alias("replaced"))
    spans = spans.where("vendor is not null and x is not null and not came <=> replaced")
    changes = (spans.select("vendor", "x", F.explode(F.array(
        F.struct(F.add_months("came", 1).alias("month"), F.lit(1).alias("change")),
        F.struct(F.add_months("replaced", 1).alias("month"), F.lit(-1).alias("change")))).alias("at"))
        .select("vendor", "x", "at.*").where("month is not null")
        .groupBy("vendor", "x", "month").agg(F.sum("change").alias("change")))
    # One row per vendor, value and month of change: at most as many in a window as there are months.
    value = Window.partitionBy("vendor", "x").orderBy("month")
    running = changes.select("vendor", "x", "month", F.sum("change").over(value).alias("c"),
                             F.add_months(F.lead("month").over(value), -1).alias("until"))
    running = running.where("c > 0").crossJoin(F.broadcast(last.select(F.col("month").alias("last"))))
    until = F.coalesce("until", "last")
    return running.where(F.col("month") <= until).select(
        F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "vendor", "x", "c")


def backtest(versions: DataFrame) -> DataFrame:
    """Per month with earlier statistics: arrivals, flags and their quality.

    ``versions`` has one row per arrival: id, received_at, vendor, total_num and
    label (null if unknown).
    """
    judged = versions.withColumn("month", F.trunc("received_at", "month")).where("month is not null")
    counts = counts_by_month(versions, judged.agg(F.max("month").alias("month")))
    known = stats.floored(stats.stats_from_counts(counts, ("month",)))
    vendors, overall = (known.where(F.col("is_global") == side).select(
        "month", *["vendor"] * (not side), *[F.col(c).alias(f"{name}_{c}") for c in ("count", "median", "mad")])
        for side, name in ((False, "vendor"), (True, "global")))
    # One row per month; months before any statistics have none and drop out.
    rows = rules.rule_verdicts(judged.join(F.broadcast(overall), "month").join(vendors, ["month", "vendor"], "left"))

    def cases(flag: int, label: int):
        return F.count_if((F.col("is_forged") == flag) & (F.col("label") == label))

    found = rows.groupBy("month").agg(
        F.count("*").alias("arrivals"), F.count_if(F.col("is_forged") == 1).alias("flagged"),
        cases(1, 1).alias("tp"), cases(1, 0).alias("fp"), cases(0, 0).alias("tn"), cases(0, 1).alias("fn"))
    precision = F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))
    recall = F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))
    f1 = 2 * precision * recall / F.greatest(precision + recall, F.lit(1e-9))
    return found.withColumns({"precision": F.bround(precision, 4), "recall": F.bround(recall, 4), "f1": F.bround(f1, 4)})
