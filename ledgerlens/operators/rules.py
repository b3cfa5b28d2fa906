"""Explainable forgery rules over receipt totals and fields.

* :func:`rule_probability` turns the robust z-score of a total into a
  probability, using vendor statistics when the vendor has enough history and
  the global statistics otherwise.
* :func:`rule_verdicts` gives a flag, a score and ordered reason codes.
* :func:`sanity_rules` needs no training: it checks the fields and text of a
  single receipt.

All three are projections over rows that already carry the joined
statistics (see :func:`ledgerlens.operators.stats.join_vendor_stats`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.text import AMOUNT_PATTERN, amounts, nonempty, strip_ws
from .stats import robust_z

MIN_VENDOR_COUNT = 5


def rule_probability(df: DataFrame, value: str = "total_num", z_threshold: float = 3.5,
                     min_vendor_count: int = MIN_VENDOR_COUNT, out: str = "rule_prob") -> DataFrame:
    """Forgery probability from the robust z-score of the total.

    A missing total gives 0.8.  A vendor with at least ``min_vendor_count``
    rows uses its own median and MAD; any other uses the global median and
    1.5 × the global MAD, or 0.1 when there are no global statistics.
    """
    x = F.col(value)
    use_vendor = F.col("vendor_count").isNotNull() & (F.col("vendor_count") >= min_vendor_count)
    z_vendor = robust_z(x, F.col("vendor_median"), F.col("vendor_mad"))
    z_global = robust_z(x, F.col("global_median"), F.lit(1.5) * F.col("global_mad"))

    def sigmoid(z: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-0.5) * (F.abs(z) - F.lit(z_threshold))))

    prob = (
        F.when(x.isNull(), F.lit(0.8))
        .when(use_vendor, sigmoid(z_vendor))
        .when(F.col("global_median").isNull(), F.lit(0.1))
        .otherwise(sigmoid(z_global))
    )
    return df.withColumn(out, prob)


def _z_text(z: Column) -> Column:
    # Two decimals, half away from zero; a decimal never prints as -0.00.
    return F.coalesce(z.try_cast("decimal(18,2)").cast("string"), F.format_string("%.2f", z))


def rule_verdicts(df: DataFrame, value: str = "total_num", z_threshold: float = 3.5,
                  rare_vendor_count: int = 2, rare_vendor_high_total: float = 300.0,
                  min_vendor_count: int = MIN_VENDOR_COUNT) -> DataFrame:
    """Flag, score and ordered reasons from vendor and global robust z-scores."""
    t = z_threshold
    x = F.col(value)
    missing = x.isNull()
    use_vendor = ~missing & F.col("vendor_count").isNotNull() & F.col("vendor_median").isNotNull() \
        & F.col("vendor_mad").isNotNull() & (F.col("vendor_count") >= min_vendor_count)
    use_global = ~missing & ~use_vendor & F.col("global_median").isNotNull()
    zv = robust_z(x, F.col("vendor_median"), F.col("vendor_mad"))
    zg = robust_z(x, F.col("global_median"), F.col("global_mad"))
    vendor_flag = use_vendor & (F.abs(zv) >= t)
    global_flag = use_global & (F.abs(zg) >= 1.5 * t)
    unknown = use_global & F.col("vendor_count").isNull()
    rare = ~missing & F.col("vendor_count").isNotNull() & (F.col("vendor_count") <= rare_vendor_count) \
        & (x >= rare_vendor_high_total)

    score = (
        F.when(missing, F.lit(2.0)).otherwise(F.lit(0.0))
        + F.when(use_vendor, F.least(F.abs(zv) / t, F.lit(3.0))).otherwise(F.lit(0.0))
        + F.when(use_global, F.least(F.abs(zg) / (1.5 * t), F.lit(2.0))).otherwise(F.lit(0.0))
        + F.when(unknown, F.lit(0.5)).otherwise(F.lit(0.0))
        + F.when(rare, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    reasons = F.array_compact(F.array(
        F.when(missing, F.lit("missing_total")),
        F.when(use_vendor, F.concat(F.lit("vendor_z="), _z_text(zv))),
        F.when(vendor_flag, F.lit("vendor_total_outlier")),
        F.when(use_global, F.concat(F.lit("global_z="), _z_text(zg))),
        F.when(global_flag, F.lit("global_total_outlier")),
        F.when(unknown, F.lit("unknown_vendor")),
        F.when(rare, F.lit("rare_vendor_high_total")),
    ))
    flagged = missing | vendor_flag | global_flag | rare | (score >= 2.5)
    return (
        df.withColumn("score", score)
        .withColumn("reasons", reasons)
        .withColumn("is_forged", flagged.cast("int"))
    )


def sanity_rules(df: DataFrame, k: int = 2, vendor: str = "vendor", date: str = "date",
                 total: str = "total", text: str = "text",
                 placeholder_words: Sequence[str] = vocab.PLACEHOLDER_VENDOR_WORDS,
                 high_total: float = 5000.0, amount_slack: float = 1.05) -> DataFrame:
    """Training-free checks; a receipt is forged when ``k`` or more fail.

    Reason codes, in order: missing_vendor, missing_date, missing_total,
    total_not_number, high_total, non_positive_total, amount_above_total,
    synthetic_vendor.  ``larger_amounts`` lists the first three text amounts
    above ``amount_slack`` × total.
    """
    if not 1 <= k <= 5:
        raise ValueError("k must be between 1 and 5")
    v, d, tot = F.col(vendor), F.col(date), F.col(total)
    has_total = nonempty(tot)
    t_text = strip_ws(F.translate(tot, ",", "."))
    t_num = (t_text).try_cast("double")
    t_ok = has_total & t_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$") & t_num.isNotNull()
    text_amounts = amounts(F.col(text), AMOUNT_PATTERN)
    larger = F.filter(text_amounts, lambda a: a > F.lit(amount_slack) * t_num)
    larger = F.when(t_ok, larger).otherwise(F.array().cast("array<double>"))
    low_vendor = F.lower(F.coalesce(v, F.lit("")))
    synthetic = F.exists(F.array(*[F.lit(w) for w in placeholder_words]), lambda w: F.contains(low_vendor, w))
    reasons = F.array_compact(F.array(
        F.when(~nonempty(v), F.lit("missing_vendor")),
        F.when(~nonempty(d), F.lit("missing_date")),
        F.when(~has_total, F.lit("missing_total")),
        F.when(has_total & ~t_ok, F.lit("total_not_number")),
        F.when(t_ok & (t_num > high_total), F.lit("high_total")),
        F.when(t_ok & (t_num <= 0), F.lit("non_positive_total")),
        F.when(F.size(larger) > 0, F.lit("amount_above_total")),
        F.when(synthetic, F.lit("synthetic_vendor")),
    ))
    return (
        df.withColumn("reasons", reasons)
        .withColumn("larger_amounts", F.slice(larger, 1, 3))
        .withColumn("is_forged", (F.size(F.col("reasons")) >= k).cast("int"))
    )
