"""Numeric feature columns for forgery detection and profiling.

Every feature is a built-in Column expression over one row, so feature
building is a narrow projection.  The only exception is the vendor frequency
of :func:`basic_features`, which needs a count per vendor; it is computed as
an aggregate joined back (planned adaptively) rather than a window, so a
vendor holding a large share of rows is combined map-side instead of being
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_parts, parse_date
from ..functions.text import (
    AMOUNT_PATTERN,
    NUMERIC_DATE_PATTERN,
    amounts,
    array_mean,
    count_matches,
    digit_count,
    has_word,
    line_count,
    total_value,
    word_count,
)

TEXT_FEATURES = (
    "n_chars", "n_lines", "n_words", "digit_count", "amount_count", "date_count",
    "has_total", "has_tax", "has_date_kw", "has_cash", "digit_ratio",
    "max_amount", "mean_amount", "log_max_amount",
)
FIELD_FEATURES = (
    "missing_vendor", "missing_date", "missing_total", "missing_count", "total_num",
    "log_total", "total_is_null", "vendor_len", "vendor_has_digit", "date_valid",
    "date_year", "date_month",
)
DETECTOR_FEATURES = TEXT_FEATURES + FIELD_FEATURES
LEXICAL_FEATURES = (
    "n_lines", "n_chars", "n_words", "avg_line_len", "avg_word_len", "digit_count",
    "amount_like_count", "date_like_count", "has_total_word", "has_tax_word",
    "has_invoice_word", "has_cash_word", "has_change_word", "has_subtotal_word",
    "empty_text", "very_short_text",
)


def text_feature_columns(text: Column, amts: Column | None = None) -> dict[str, Column]:
    """The detector's fourteen text features of ``text``."""
    t = F.coalesce(text, F.lit(""))
    n_chars = F.length(t)
    digits = digit_count(t)
    if amts is None:
        amts = amounts(t, AMOUNT_PATTERN)
    max_amount = F.coalesce(F.array_max(amts), F.lit(0.0))
    return {
        "n_chars": n_chars.cast("int"),
        "n_lines": line_count(t).cast("int"),
        "n_words": word_count(t).cast("int"),
        "digit_count": digits.cast("int"),
        "amount_count": F.size(amts).cast("int"),
        "date_count": count_matches(t, NUMERIC_DATE_PATTERN).cast("int"),
        "has_total": has_word(t, "total"),
        "has_tax": F.greatest(has_word(t, "tax"), has_word(t, "gst")),
        "has_date_kw": has_word(t, "date"),
        "has_cash": has_word(t, "cash"),
        "digit_ratio": digits / F.greatest(n_chars, F.lit(1)),
        "max_amount": max_amount,
        "mean_amount": array_mean(amts),
        "log_max_amount": F.log1p(max_amount),
    }


def text_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the fourteen text features.

    The amount list is computed once in its own projection and then read by
    the features that need it, instead of re-extracted for each of them.
    """
    staged = df.withColumn("__amts", amounts(F.coalesce(F.col(text), F.lit("")), AMOUNT_PATTERN))
    cols = text_feature_columns(F.col(text), F.col("__amts"))
    return staged.withColumns(cols).drop("__amts")


def _vendor_shape(vendor: Column) -> dict[str, Column]:
    v = F.coalesce(vendor, F.lit(""))
    return {
        "vendor_len": F.length(v).cast("int"),
        "vendor_has_digit": v.rlike(r"(?U)\d").cast("int"),
    }


def _missing_flags(vendor: Column, date: Column, total: Column) -> dict[str, Column]:
    mv, md, mt = (vendor.isNull().cast("int"), date.isNull().cast("int"), total.isNull().cast("int"))
    return {"missing_vendor": mv, "missing_date": md, "missing_total": mt, "missing_count": mv + md + mt}


def _log_total(t: Column) -> Column:
    return F.when(t > -1, F.log1p(t))


def field_feature_columns(vendor: Column, date: Column, total: Column,
                          parsed: Column | None = None) -> dict[str, Column]:
    """The detector's twelve field features; none is null or non-finite."""
    t = total_value(total)
    total_num = F.coalesce(t, F.lit(0.0))
    parts = date_parts(date, parsed)
    cols = _missing_flags(vendor, date, total)
    cols.update({
        "total_num": total_num,
        "log_total": F.coalesce(_log_total(total_num), F.lit(0.0)),
        "total_is_null": t.isNull().cast("int"),
    })
    cols.update(_vendor_shape(vendor))
    cols.update({
        "date_valid": parts["date_valid"],
        "date_year": parts["year"],
        "date_month": parts["month"],
    })
    return cols


def field_features(df: DataFrame, vendor: str = "vendor", date: str = "date", total: str = "total") -> DataFrame:
    """Add the twelve field features; the date is parsed once per row."""
    staged = df.withColumn("__pd", parse_date(F.col(date)))
    cols = field_feature_columns(F.col(vendor), F.col(date), F.col(total), F.col("__pd"))
    return staged.withColumns(cols).drop("__pd")


def detector_features(df: DataFrame) -> DataFrame:
    """Text then field features, in the detector's column order."""
    return field_features(text_features(df))


def length_features(df: DataFrame, lines: str = "lines", text: str = "text") -> DataFrame:
    """Lines (array size), characters, words and mean line length."""
    n_lines = F.size(F.col(lines))
    n_chars = F.length(F.coalesce(F.col(text), F.lit("")))
    return df.withColumns({
        "n_lines": n_lines.cast("int"),
        "n_chars": n_chars.cast("int"),
        "n_words": word_count(F.col(text)).cast("int"),
        "avg_line_len": F.when(n_lines > 0, n_chars / n_lines).otherwise(F.lit(0.0)),
    })


def lexical_features(df: DataFrame, lines: str = "lines", text: str = "text") -> DataFrame:
    """The baseline models' sixteen lexical features."""
    t = F.coalesce(F.col(text), F.lit(""))
    n_lines = F.size(F.col(lines))
    n_chars = F.length(t)
    n_words = word_count(t)
    low = F.lower(t)
    return df.withColumns({
        "n_lines": n_lines.cast("int"),
        "n_chars": n_chars.cast("int"),
        "n_words": n_words.cast("int"),
        "avg_line_len": F.when(n_lines > 0, n_chars / n_lines).otherwise(F.lit(0.0)),
        "avg_word_len": F.when(n_words > 0, n_chars / n_words).otherwise(F.lit(0.0)),
        "digit_count": digit_count(t).cast("int"),
        "amount_like_count": count_matches(t, AMOUNT_PATTERN).cast("int"),
        "date_like_count": count_matches(t, NUMERIC_DATE_PATTERN).cast("int"),
        "has_total_word": has_word(low, "total"),
        "has_tax_word": has_word(low, "tax"),
        "has_invoice_word": has_word(low, "invoice"),
        "has_cash_word": has_word(low, "cash"),
        "has_change_word": has_word(low, "change"),
        "has_subtotal_word": has_word(low, "subtotal"),
        "empty_text": (n_chars == 0).cast("int"),
        "very_short_text": (n_words <= 3).cast("int"),
    })


def basic_features(df: DataFrame, vendor: str = "vendor", date: str = "date", total: str = "total") -> DataFrame:
    """Total, its log, the vendor's frequency in the table and date parts.

    Missing stays missing: a null vendor has a null frequency and an invalid
    date null parts.
    """
    t = total_value(F.col(total))
    parts = date_parts(F.col(date))
    valid = parts["date_valid"] == 1
    freq = df.where(F.col(vendor).isNotNull()).groupBy(F.col(vendor).alias("__fv")).agg(
        F.count(F.lit(1)).alias("vendor_freq")
    )
    out = df.join(freq, df[vendor] == freq["__fv"], "left").drop("__fv")
    return out.withColumns({
        "total_num": t,
        "log_total": _log_total(t),
        "year": F.when(valid, parts["year"]),
        "month": F.when(valid, parts["month"]),
        "day": F.when(valid, parts["day"]),
    })


def vendor_aware_feature_columns(df: DataFrame, vendor: str = "vendor", date: str = "date",
                                 total: str = "total") -> DataFrame:
    """Field features plus joined vendor statistics and a signed robust z.

    Expects ``vendor_count``, ``vendor_median``, ``vendor_mad`` joined already
    (null when the vendor is unseen).
    """
    t = total_value(F.col(total))
    parts = date_parts(F.col(date))
    cols = {
        "total_num": t,
        "log_total": _log_total(t),
        "date_valid": parts["date_valid"],
        "year": parts["year"],
        "month": parts["month"],
        "day": parts["day"],
    }
    cols.update(_vendor_shape(F.col(vendor)))
    cols.update(_missing_flags(F.col(vendor), F.col(date), F.col(total)))
    z = F.try_divide(F.lit(0.6745) * (t - F.col("vendor_median")), F.col("vendor_mad"))
    cols["vendor_count"] = F.coalesce(F.col("vendor_count"), F.lit(0)).cast("bigint")
    cols["vendor_total_robust_z"] = F.coalesce(F.when(~F.isnan(z), z), F.lit(0.0))
    return df.withColumns(cols)
