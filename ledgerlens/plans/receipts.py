"""Jobs over the receipts table: normalisation, extraction, statistics,
rules, features and profiling.

Each public function takes a session and the folder holding the input tables
and returns a lazy DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.dates import date_parts
from ..functions.text import (
    amounts,
    array_mean,
    clean_lines as clean_lines_expr,
    normalized_lines,
    strip_registration_once,
    strip_registration_repeated,
    strip_ws,
    tokenize,
    total_value,
    word_count,
)
from ..operators import features as feat
from ..operators import lines as line_ops
from ..operators import backtest, profiling, reuse, rules, stats
from ..session import checkpointed
from ..sources import records


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "receipts")


def normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.normalize_records(receipts(spark, tables_dir))


def resolve_fields(norm: DataFrame) -> DataFrame:
    """Supplied fields when the record has a fields map, else line extraction.

    Records with neither a fields map nor lines get null fields.
    """
    extracted = line_ops.fields_from_lines(norm, "lines", prefix="__x_")
    has_lines = F.size(F.col("lines")) > 0

    def pick(name: str):
        return (
            F.when(F.col("has_fields"), F.col(name))
            .when(has_lines, F.col(f"__x_{name}"))
        )

    return extracted.withColumns({n: pick(n) for n in ("vendor", "date", "total")}).drop(
        "__x_vendor", "__x_date", "__x_total"
    )


def train_stats(norm_resolved: DataFrame) -> DataFrame:
    """vendor_total_stats over the train split of resolved rows."""
    train = norm_resolved.where(F.col("split") == "train").withColumn("total_num", total_value(F.col("total")))
    return stats.vendor_total_stats(train)


def scored_by_rules(norm_resolved: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join statistics and apply rule probability and verdicts."""
    rows = norm_resolved.withColumn("total_num", total_value(F.col("total")))
    joined = stats.join_vendor_stats(rows, stats_df)
    return rules.rule_verdicts(rules.rule_probability(joined))


# ---------------------------------------------------------------------------
# Record forms
# ---------------------------------------------------------------------------

def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir).select(
        "id", "lines", "text", "vendor", "date", "total", "is_forged", "has_fields", "split"
    )


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = normalized_lines(F.col("ocr_lines"))
    return receipts(spark, tables_dir).select(
        "id", clean_lines_expr(lines).alias("clean_lines"), F.size(lines).alias("__n")
    ).select("id", "clean_lines", (F.col("__n") - F.size("clean_lines")).cast("int").alias("n_removed"))


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.flatten_records(receipts(spark, tables_dir))


def latest_receipt_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.latest_receipt_versions(receipts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Field extraction from lines
# ---------------------------------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts(spark, tables_dir).select(
        "id", clean_lines_expr(normalized_lines(F.col("ocr_lines"))).alias("cl")
    )


def vendor_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = line_ops.vendor_from_lines(F.col("cl"))
    return _clean(spark, tables_dir).select("id", v["vendor"].alias("vendor"), v["score"].alias("score"))


def date_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("id", line_ops.date_from_lines(F.col("cl")).alias("date"))


def total_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("id", line_ops.total_from_lines(F.col("cl")).alias("total"))


def fields_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = receipts(spark, tables_dir).select("id", normalized_lines(F.col("ocr_lines")).alias("lines"))
    return line_ops.fields_from_lines(df, "lines").select("id", "vendor", "date", "total")


def strip_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir).where(F.col("vendor").isNotNull()).select(
        "id", "vendor",
        strip_registration_once(F.col("vendor")).alias("vendor_once"),
        strip_registration_repeated(F.col("vendor")).alias("vendor_repeated"),
    )


def total_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir).select("id", "total", total_value(F.col("total")).alias("total_num"))


def amounts_in_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = amounts(F.col("text"))
    return normalized(spark, tables_dir).select("id", a.alias("amounts")).select(
        "id", "amounts",
        F.size("amounts").cast("int").alias("amount_count"),
        F.coalesce(F.array_max("amounts"), F.lit(0.0)).alias("max_amount"),
        array_mean(F.col("amounts")).alias("mean_amount"),
    )


def parse_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = date_parts(F.col("date"))
    return normalized(spark, tables_dir).select(
        "id", "date",
        *[parts[k].alias(k) for k in ("parsed_date", "date_valid", "year", "month", "day")],
    )


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir).select("id", tokenize(F.col("text")).alias("tokens"))


# ---------------------------------------------------------------------------
# Statistics and rules
# ---------------------------------------------------------------------------

def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir).where(F.col("split") == "train").withColumn(
        "total_num", total_value(F.col("total"))
    )


def vendor_total_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.vendor_total_stats(_train_rows(spark, tables_dir))


def vendor_stats_unit_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.vendor_stats_unit_floor(_train_rows(spark, tables_dir))


def approx_vendor_total_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_vendor_total_stats(_train_rows(spark, tables_dir))


def _with_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    norm = normalized(spark, tables_dir).withColumn("total_num", total_value(F.col("total")))
    st = stats.vendor_total_stats(norm.where(F.col("split") == "train"))
    return stats.join_vendor_stats(norm, st)


def join_vendor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_stats(spark, tables_dir).select(
        "id", "vendor", "total_num", "vendor_count", "vendor_median", "vendor_mad",
        "global_count", "global_median", "global_mad",
    )


def rule_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_probability(_with_stats(spark, tables_dir)).select("id", "vendor", "total_num", "rule_prob")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_verdicts(_with_stats(spark, tables_dir)).select("id", "is_forged", "score", "reasons")


def flag_vendor_total_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose total is abnormal for their vendor, with the reasons.

    Fields are the supplied ones when the record has a fields map, else
    extracted from its lines; statistics come from the train split.
    """
    # Extraction is the expensive step and its result is used twice (for the
    # statistics and for scoring); a narrow checkpoint evaluates it once and
    # keeps later filters from re-running it.
    resolved = checkpointed(
        resolve_fields(normalized(spark, tables_dir)).select("id", "vendor", "date", "total", "split"))
    scored = scored_by_rules(resolved, train_stats(resolved))
    return scored.select("id", "vendor", "date", "total", "rule_prob", "score", "is_forged", "reasons")


def sanity_rules(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return rules.sanity_rules(normalized(spark, tables_dir), k=k).select(
        "id", "reasons", "larger_amounts", "is_forged"
    )


def global_robust_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = normalized(spark, tables_dir).select("id", total_value(F.col("total")).alias("total_num"))
    return stats.global_robust_z(rows).select("id", "total_num", "robust_z")


def top_outlier_totals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    z = global_robust_z(spark, tables_dir).where(F.col("robust_z").isNotNull())
    return profiling.top_k(z, [F.desc("robust_z"), F.asc("id"), F.asc("total_num")], k).select(
        "rank", "id", "total_num", "robust_z"
    )


# ---------------------------------------------------------------------------
# Features
# ---------------------------------------------------------------------------

def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.text_features(normalized(spark, tables_dir)).select("id", *feat.TEXT_FEATURES)


def field_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.field_features(normalized(spark, tables_dir)).select("id", *feat.FIELD_FEATURES)


def length_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.length_features(normalized(spark, tables_dir)).select(
        "id", "n_lines", "n_chars", "n_words", "avg_line_len"
    )


def basic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.basic_features(normalized(spark, tables_dir)).select(
        "id", "total_num", "log_total", "vendor_freq", "year", "month", "day"
    )


def vendor_aware_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    norm = normalized(spark, tables_dir)
    st = stats.vendor_stats_unit_floor(_train_rows(spark, tables_dir))
    joined = stats.join_vendor_stats(norm, st)
    return feat.vendor_aware_feature_columns(joined).select(
        "id", "total_num", "log_total", "date_valid", "year", "month", "day", "vendor_len",
        "vendor_has_digit", "missing_vendor", "missing_date", "missing_total", "missing_count",
        "vendor_count", "vendor_median", "vendor_mad", "vendor_total_robust_z",
    )


# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = receipts(spark, tables_dir)
    extra = {f"fields_{k}": records.field_value(F.col("fields"), k) for k in ("vendor", "date", "total")}
    return profiling.missing_rates(r.withColumns(extra))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.label_counts(normalized(spark, tables_dir))


def describe_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = normalized(spark, tables_dir).withColumn("total_num", total_value(F.col("total")))
    return profiling.describe_by_class(rows, "total_num", "is_forged")


def total_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = normalized(spark, tables_dir).select(
        total_value(F.col("total")).alias("total_num"),
        F.col("is_forged").cast("string").alias("cls"),
        F.length("text").cast("double").alias("text_len"),
    )
    return profiling.histograms(rows, [
        ("total", F.lit("all"), "total_num", 30),
        ("total_by_class", F.col("cls"), "total_num", 20),
        ("length_by_class", F.col("cls"), "text_len", 30),
    ])


def vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = normalized(spark, tables_dir).withColumn("total_num", total_value(F.col("total")))
    return profiling.vendor_summary(rows)


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.integrity_report(receipts(spark, tables_dir))


def top_vendors(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    counts = normalized(spark, tables_dir).where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("count")
    )
    return profiling.top_k(counts, [F.desc("count"), F.asc("vendor")], k).select("rank", "vendor", "count")


def short_text_receipts(spark: SparkSession, tables_dir: str, max_words: int = 3) -> DataFrame:
    n = word_count(F.col("text"))
    return normalized(spark, tables_dir).where(n <= max_words).select(
        "id", "split", "is_forged", n.cast("int").alias("n_words"),
        (strip_ws(F.col("text")) == "").alias("empty_text"),
    )


def approx_monthly_distinct_vendors(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct vendors per scan month from HyperLogLog++ sketches.

    Each partition keeps one fixed-size sketch per month, so the shuffle and
    memory stay small however many receipts a month holds.
    """
    norm = normalized(spark, tables_dir).where(F.col("vendor").isNotNull())
    return norm.groupBy(F.trunc("scanned_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("vendor", rsd).alias("vendors_approx"),
    )


# ---------------------------------------------------------------------------
# Receipts over time
# ---------------------------------------------------------------------------

def find_reused_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of receipts that are the same or nearly so, to find expenses claimed twice."""
    return reuse.reused_receipts(receipts(spark, tables_dir))


def backtest_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the rules would have done in each month with what was known when it began."""
    rows = receipts(spark, tables_dir).where(~F.coalesce(F.col("id").startswith("cord_"), F.lit(False)))
    rows = rows.withColumn("given", F.coalesce("is_forged", "label.is_forged"))
    resolved = resolve_fields(records.normalize_records(rows, keep=("given",)))
    arrivals = resolved.groupBy("id", "received_at").agg(F.min(F.struct(
        "vendor", total_value(F.col("total")).alias("total_num"), F.col("given").alias("label"))).alias("row"))
    return backtest.backtest(checkpointed(arrivals.select("id", "received_at", "row.*")))
