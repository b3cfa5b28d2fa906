"""Robust per-vendor statistics of receipt totals and their joins.

Statistics are the count, the exact median and the median absolute deviation
(MAD) of numeric totals per vendor, plus one global row over all kept rows.
The MAD needs the median first, so each level is two aggregates with a join
back on the vendor in between; both aggregates partially combine map-side.

Scale notes: a vendor may hold a large share of all receipts.  The exact
median keeps one count per distinct value of the group, which is bounded by
the number of distinct amounts rather than by rows.  For groups where even
that is too much, :func:`approx_vendor_total_stats` uses a fixed-size sketch.
The join back to the vendor medians is planned by adaptive execution, which
broadcasts the statistics only when their measured size is small and splits
a skewed vendor partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import running_sum_within, value_block

STATS_COLUMNS = ("vendor", "is_global", "count", "median", "mad")


def _kept(rows: DataFrame, vendor: str, value: str) -> DataFrame:
    return rows.where(F.col(vendor).isNotNull() & F.col(value).isNotNull()).select(
        F.col(vendor).alias("vendor"), F.col(value).alias("x")
    )


def _running_counts(counts: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Running counts of ``weight`` over ``value`` sorted within each key.

    No group has to fit in one task: the values of a key are cut into unit
    blocks (``floor(value)``), each block gets the count of the blocks below
    it, and the window runs per (key, block).  Adds ``__cum`` (running
    count), ``__n`` (the key's total weight) and ``__blk``.
    """
    return running_sum_within(counts, keys, value, weight, block=value_block(F.col(value)))


def weighted_quantiles(counts: DataFrame, keys: list[str], value: str, weight: str,
                       quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per key from (value, count) pairs.

    ``quantiles`` maps result columns to shares.  Running counts over the
    values sorted within each key locate the one or two positions around a
    share, between which the result is interpolated as ``percentile`` does.
    Work grows with distinct values, not rows, and a key with many distinct
    values is split over tasks.  Returns keys, ``n`` (total weight) and quantiles.
    """
    w = _running_counts(counts, keys, value, weight)
    before = F.col("__cum") - F.col(weight)
    grouped = w.groupBy(*keys) if keys else w.groupBy()

    def at(position: Column) -> Column:
        return F.min(F.when((before < position) & (position <= F.col("__cum")), F.col(value)))

    picked, results = [F.max("__n").alias("n")], []
    for i, (name, share) in enumerate(quantiles.items()):
        position = (F.col("__n") - 1) * F.lit(share) + 1
        picked += [at(F.floor(position)).alias(f"__a{i}"), at(F.ceil(position)).alias(f"__b{i}")]
        low, high, above = F.col(f"__a{i}"), F.col(f"__b{i}"), (F.col("n") - 1) * F.lit(share) % 1
        results.append(F.when(low == high, low).otherwise((1 - above) * low + above * high).cast("double").alias(name))
    return grouped.agg(*picked).select(*keys, "n", *results)


def weighted_median(counts: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Exact median per key from (value, count) pairs: keys, ``n`` (total weight) and ``median``."""
    return weighted_quantiles(counts, keys, value, weight, {"median": 0.5})


def stats_from_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Vendor and global count, median and unfloored MAD from (vendor, x, c).

    ``c`` counts the rows with the value ``x``, so a vendor holding a large share
    of all rows only contributes its distinct amounts.  With ``by`` columns every
    combination of their values has statistics of its own.
    """
    by = list(by)

    def medians(values: DataFrame, keys: list[str]) -> DataFrame:
        med = weighted_median(values, keys, "x", "c").where("n > 0")
        middle = med.select(*keys, F.col("median").alias("m"))
        joined = values.join(middle, keys) if keys else values.crossJoin(F.broadcast(middle))
        apart = joined.groupBy(*keys, F.abs(F.col("x") - F.col("m")).alias("d")).agg(F.sum("c").alias("c"))
        mad = weighted_median(apart, keys, "d", "c").select(*keys, F.col("median").alias("mad"))
        return med.join(mad, keys) if keys else med.crossJoin(F.broadcast(mad))

    vendors = medians(counts, [*by, "vendor"]).select(
        *by, "vendor", F.lit(False).alias("is_global"), F.col("n").alias("count"), "median", "mad")
    overall = medians(counts.groupBy(*by, "x").agg(F.sum("c").alias("c")), by).select(
        *by, F.lit(None).cast("string").alias("vendor"), F.lit(True).alias("is_global"), F.col("n").alias("count"), "median", "mad")
    return vendors.unionByName(overall).withColumn("count", F.col("count").cast("bigint"))


def value_counts(kept: DataFrame) -> DataFrame:
    """(vendor, x, c): how often each vendor has each value, combined map-side."""
    return kept.groupBy("vendor", "x").agg(F.count(F.lit(1)).alias("c"))


def floored(raw: DataFrame) -> DataFrame:
    """Every MAD raised to max(MAD, 0.05 |median|, 0.01)."""
    return raw.withColumn("mad", F.greatest(F.col("mad"), F.lit(0.05) * F.abs(F.col("median")), F.lit(0.01)))


def raw_vendor_stats(rows: DataFrame, vendor: str = "vendor", value: str = "total_num",
                     approx_accuracy: int | None = None) -> DataFrame:
    """Count, median and unfloored MAD per vendor and overall.

    Rows with a null vendor or value are dropped from both levels.  Exact
    medians come from :func:`weighted_median` over distinct values; with
    ``approx_accuracy`` they come from fixed-size ``percentile_approx``
    sketches instead.
    """
    kept = _kept(rows, vendor, value)
    if not approx_accuracy:
        return stats_from_counts(value_counts(kept))

    def med(c: Column) -> Column:
        if approx_accuracy:
            return F.percentile_approx(c, 0.5, approx_accuracy).cast("double")
        return F.median(c).cast("double")

    per_vendor = kept.groupBy("vendor").agg(F.count(F.lit(1)).alias("count"), med(F.col("x")).alias("median"))
    vendor_mad = (
        kept.join(per_vendor.select("vendor", F.col("median").alias("m")), "vendor")
        .groupBy("vendor")
        .agg(med(F.abs(F.col("x") - F.col("m"))).alias("mad"))
    )
    vendors = per_vendor.join(vendor_mad, "vendor").select(
        "vendor", F.lit(False).alias("is_global"), "count", "median", "mad"
    )
    glob = kept.agg(F.count(F.lit(1)).alias("count"), med(F.col("x")).alias("median")).where(F.col("count") > 0)
    glob_mad = (
        kept.crossJoin(F.broadcast(glob.select(F.col("median").alias("m"))))
        .agg(med(F.abs(F.col("x") - F.col("m"))).alias("mad"))
    )
    global_row = glob.crossJoin(F.broadcast(glob_mad)).select(
        F.lit(None).cast("string").alias("vendor"), F.lit(True).alias("is_global"), "count", "median", "mad"
    )
    return vendors.unionByName(global_row)


def vendor_total_stats(rows: DataFrame, vendor: str = "vendor", value: str = "total_num",
                       approx_accuracy: int | None = None) -> DataFrame:
    """Statistics with every MAD raised to max(MAD, 0.05 |median|, 0.01)."""
    return floored(raw_vendor_stats(rows, vendor, value, approx_accuracy)).select(*STATS_COLUMNS)


def vendor_stats_unit_floor(rows: DataFrame, vendor: str = "vendor", value: str = "total_num") -> DataFrame:
    """Statistics with the floors the rule verdicts expect.

    Vendor rows: max(MAD, 0.05 |median|), a zero then becomes 1.0, at least
    0.01.  Global row: max(MAD, 0.05 median, 0.01), the median's sign kept.
    """
    raw = raw_vendor_stats(rows, vendor, value)
    vendor_mad = F.greatest(F.col("mad"), F.lit(0.05) * F.abs(F.col("median")))
    vendor_mad = F.greatest(F.when(vendor_mad == 0, F.lit(1.0)).otherwise(vendor_mad), F.lit(0.01))
    global_mad = F.greatest(F.col("mad"), F.lit(0.05) * F.col("median"), F.lit(0.01))
    return raw.withColumn(
        "mad", F.when(F.col("is_global"), global_mad).otherwise(vendor_mad)
    ).select(*STATS_COLUMNS)


def approx_vendor_total_stats(rows: DataFrame, vendor: str = "vendor", value: str = "total_num",
                              accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and MAD, for vendors too large for exact medians.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the group; with accuracy ``a`` the rank error is at most
    count / a.  The floor of :func:`vendor_total_stats` is applied.
    """
    stats = vendor_total_stats(rows, vendor, value, approx_accuracy=accuracy)
    return stats.select(
        "vendor", "is_global", "count",
        F.col("median").alias("median_approx"), F.col("mad").alias("mad_approx"),
    )


def join_vendor_stats(receipts: DataFrame, stats: DataFrame, vendor: str = "vendor") -> DataFrame:
    """Attach each receipt's vendor statistics (exact match) and the global row.

    The vendor side is an equi-join planned adaptively.  The global side is
    at most one row (an ungrouped aggregate), so broadcasting it is bounded.
    """
    vend = stats.where(~F.col("is_global")).select(
        F.col("vendor").alias("__sv"),
        F.col("count").alias("vendor_count"),
        F.col("median").alias("vendor_median"),
        F.col("mad").alias("vendor_mad"),
    )
    glob = stats.where(F.col("is_global")).select(
        F.col("count").alias("global_count"),
        F.col("median").alias("global_median"),
        F.col("mad").alias("global_mad"),
    )
    joined = receipts.join(vend, receipts[vendor] == vend["__sv"], "left").drop("__sv")
    return joined.join(F.broadcast(glob), F.lit(True), "left")


def robust_z(x: Column, median: Column, mad: Column) -> Column:
    return F.try_divide(F.lit(0.6745) * (x - median), mad)


def global_robust_z(rows: DataFrame, value: str = "total_num") -> DataFrame:
    """Robust z of every value against the exact median and MAD of all values.

    No floor: when the MAD is 0 every row gets 0.  Both medians come from
    distinct-value counts with distributed running counts; the two global
    numbers are one row, joined back by broadcast.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("c"))
    med = weighted_median(counts, [], "x", "c").select(F.col("median").alias("__med"))
    dev = counts.crossJoin(F.broadcast(med)).groupBy(F.abs(F.col("x") - F.col("__med")).alias("d")).agg(
        F.sum("c").alias("c"))
    mad = weighted_median(dev, [], "d", "c").select(F.col("median").alias("__mad"))
    both = med.crossJoin(mad)
    out = rows.join(F.broadcast(both), F.lit(True), "left")
    z = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(
        F.col("__mad") == 0, F.lit(0.0)
    ).otherwise(robust_z(F.col(value), F.col("__med"), F.col("__mad")))
    return out.withColumn("robust_z", z).drop("__med", "__mad")
