"""Profiling aggregates: missing rates, label counts, descriptive statistics,
histograms, per-vendor summaries, integrity checks and top-k reports.

Every profile is one or two aggregates with map-side partial combination;
results are small (one row per column, group, bin or vendor).  Top-k reports
use a global ``orderBy().limit()`` (each partition keeps only its own top k)
or a per-group ``row_number`` filter, which Spark turns into a map-side group
limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.records import normalize_records
from .stats import weighted_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def group_quantiles(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, null keys included, without a task that holds a whole group."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("__x")).agg(
        F.count(F.lit(1)).alias("__c"))
    return weighted_quantiles(counts, keys, "__x", "__c", quantiles).drop("n")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` within each ``group``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def missing_rates(df: DataFrame) -> DataFrame:
    """Share of nulls per column, ranked highest first (ties by name)."""
    cols = df.columns
    agg = df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("missing_rate")) for c in cols
    ])).alias("s")).select("s.column", "s.missing_rate")
    w = Window.orderBy(F.desc("missing_rate"), F.asc("column"))
    return stacked.withColumn("rank", F.row_number().over(w).cast("int"))


def label_counts(norm: DataFrame) -> DataFrame:
    """Rows per is_forged value and per fraud type (null included)."""
    by_class = norm.groupBy(F.col("is_forged").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.lit("is_forged").alias("dimension"), "value", "count")
    by_type = norm.groupBy(F.col("fraud_type").alias("value")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("fraud_type").alias("dimension"), "value", "count"
    )
    return by_class.unionByName(by_type)


def describe_by_class(rows: DataFrame, value: str, cls: str, classes: Sequence[str] = ("0", "1")) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max; overall and per class.

    Every class in ``classes`` appears, with count 0 and nulls when empty.
    """
    kept = rows.where(F.col(value).isNotNull())
    tagged = kept.select(
        F.explode(F.array(F.lit("all"), F.col(cls).cast("string"))).alias("group"), F.col(value).alias("x")
    )
    agg = tagged.groupBy("group").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").cast("double").alias("min"),
        F.max("x").cast("double").alias("max"),
    )
    spark = rows.sparkSession
    groups = spark.createDataFrame([(g,) for g in ("all", *classes)], "group string")
    out = groups.join(agg, "group", "left").join(group_quantiles(tagged, ["group"], "x", QUARTILES), "group", "left")
    return out.select(
        "group",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        *QUARTILES,
        "max",
    )


def histograms(rows: DataFrame, specs: Sequence[tuple[str, Column, str, int]]) -> DataFrame:
    """Equal-width histograms, each group over its own [min, max].

    ``specs`` holds ``(histogram name, group column, value column, bins)``.
    Bin i covers [lower, upper); the last bin also holds the maximum.  When
    min equals max every value falls in bin 1 and all bins are [min, min].
    """
    parts = []
    for name, group, value, n in specs:
        parts.append(rows.where(F.col(value).isNotNull()).select(
            F.lit(name).alias("histogram"), group.cast("string").alias("group"),
            F.col(value).cast("double").alias("x"), F.lit(n).alias("n"),
        ))
    data = parts[0]
    for p in parts[1:]:
        data = data.unionByName(p)
    ranges = data.groupBy("histogram", "group", "n").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))

    def edge(i: Column) -> Column:
        """Lower edge of bin ``i``; the same formula labels the bins."""
        return F.col("lo") + (F.col("hi") - F.col("lo")) * (i - 1) / F.col("n")

    guess = F.least(F.greatest(
        F.floor((F.col("x") - F.col("lo")) * F.col("n") / (F.col("hi") - F.col("lo"))).cast("int") + 1,
        F.lit(1)), F.col("n"))
    # Correct a guess that float rounding put one bin off its reported edges.
    fixed = (F.when((guess > 1) & (F.col("x") < edge(guess)), guess - 1)
             .when((guess < F.col("n")) & (F.col("x") >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(fixed)
    counts = (
        data.join(F.broadcast(ranges), ["histogram", "group", "n"])
        .groupBy("histogram", "group", idx.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins = ranges.select("histogram", "group", "n", "lo", "hi", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin"))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(edge(F.col("bin")))
    upper = F.when((F.col("hi") == F.col("lo")) | (F.col("bin") == F.col("n")), F.col("hi")).otherwise(
        edge(F.col("bin") + 1)
    )
    return bins.join(counts, ["histogram", "group", "bin"], "left").select(
        "histogram", "group", F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def vendor_summary(rows: DataFrame, vendor: str = "vendor", value: str = "total_num") -> DataFrame:
    """Per vendor: count, mean, sample std, min, max and exact median."""
    kept = rows.where(F.col(vendor).isNotNull() & F.col(value).isNotNull()).select(F.col(vendor).alias("vendor"), value)
    medians = group_quantiles(kept, ["vendor"], value, {"median": 0.5})
    return kept.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    ).withColumn("std", F.when(F.col("count") >= 2, F.col("std"))).join(medians, "vendor")


def comparable(df: DataFrame) -> DataFrame:
    """Replace map columns by their sorted entries so rows can be compared."""
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            out = out.withColumn(f.name, F.array_sort(F.map_entries(F.col(f.name))))
    return out


def integrity_report(receipts: DataFrame) -> DataFrame:
    """Rows, distinct ids, repeated ids, exact repeats, null paths, null lines, empty text."""
    norm = normalize_records(receipts)
    main = norm.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("image_path").isNull()).alias("null_image_path"),
        F.count_if(F.col("text") == "").alias("empty_text"),
    )
    nulls = receipts.agg(F.count_if(F.col("ocr_lines").isNull()).alias("null_lines"))
    distinct_rows = comparable(receipts).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    return main.crossJoin(nulls).crossJoin(distinct_rows).select(
        "n_rows", "n_ids",
        (F.col("n_rows") - F.col("n_ids")).alias("repeated_ids"),
        (F.col("n_rows") - F.col("n_distinct")).alias("exact_repeats"),
        "null_image_path", "null_lines", "empty_text",
    )
