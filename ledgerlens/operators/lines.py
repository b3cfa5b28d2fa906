"""Field extraction from OCR text lines: vendor, date and total.

The extractors are pure Column expressions over one receipt's cleaned lines
(an ``array<string>``), built from higher-order array functions.  They need
no shuffle: a receipt's result depends only on its own lines, so extraction
is a narrow projection that scales with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.text import (
    LINE_AMOUNT_PATTERN,
    clean_lines,
    count_contained,
    contains_any,
    decimal_amounts,
    digit_count,
    strip_registration_once,
)


def vendor_line_score(line: Column, rank: Column,
                      business_words: Sequence[str] = vocab.BUSINESS_WORDS_LINES,
                      not_vendor: Sequence[str] = vocab.NOT_VENDOR_LINES) -> Column:
    """Score of one candidate vendor line at 0-based ``rank``; terms added in order."""
    low = F.lower(line)
    n = F.length(line)
    digits = digit_count(line)
    position = F.greatest(F.lit(0.0), F.lit(18.0) - F.lit(3.0) * rank)
    business = F.when(low.rlike("|".join(_quote(w) for w in business_words)), F.lit(12.0)).otherwise(F.lit(0.0))
    penalty = F.lit(-8.0) * count_contained(low, not_vendor)
    length = (
        F.when((n >= 5) & (n <= 60), F.lit(0.12) * n)
        .when(n > 60, F.lit(-0.15) * (n - F.lit(60)))
        .when(n < 3, F.lit(-100.0))
        .otherwise(F.lit(0.0))
    )
    digit_term = F.when(digits >= 5, F.lit(-10.0)).when(digits >= 3, F.lit(-4.0)).otherwise(F.lit(0.0))
    postcode = F.when(line.rlike(r"(?U)\b\d{5}\b"), F.lit(-15.0)).otherwise(F.lit(0.0))
    only_digits = F.when(line.rlike(r"(?U)\A[\d\s.\-/]+\z"), F.lit(-30.0)).otherwise(F.lit(0.0))
    return position + business + penalty + length + digit_term + postcode + only_digits


def vendor_from_lines(lines: Column, max_lines: int = 10) -> Column:
    """struct<vendor, score> of the best of the first ``max_lines`` lines.

    The highest score wins even when negative; a tie goes to the earlier
    line.  One registration suffix is then removed; an empty name is null.
    """
    head = F.slice(lines, 1, max_lines)
    scored = F.transform(
        head,
        lambda t, i: F.struct(vendor_line_score(t, i).alias("score"), (-i).alias("neg_rank"), t.alias("text")),
    )
    best = F.array_max(scored)
    return F.struct(
        strip_registration_once(best["text"]).alias("vendor"),
        best["score"].alias("score"),
    )


DATE_PATTERNS_LINES = (
    r"(?U)\b\d{4}[-/]\d{2}[-/]\d{2}\b",
    r"(?U)\b\d{2}[-/]\d{2}[-/]\d{4}\b",
    r"(?U)\b\d{1,2}[-/ ]\w{3,9}[-/ ]\d{4}\b",
    r"(?U)\b\d{2}[-/]\d{2}[-/]\d{2}\b",
    r"(?U)\b\d{1,2}/\d{1,2}/\d{2,4}\b",
)


def date_from_lines(lines: Column, patterns: Sequence[str] = DATE_PATTERNS_LINES) -> Column:
    """The leftmost match of the first pattern that matches the joined lines."""
    text = F.array_join(lines, "\n")
    return F.coalesce(*[F.regexp_substr(text, F.lit(p)) for p in patterns])


def total_from_lines(lines: Column,
                     inclusive: Sequence[str] = vocab.TOTAL_KEYWORDS_INCLUSIVE,
                     ordinary: Sequence[str] = vocab.TOTAL_KEYWORDS_ORDINARY,
                     not_total: Sequence[str] = vocab.NOT_TOTAL_LINES,
                     amount_pattern: str = LINE_AMOUNT_PATTERN) -> Column:
    """The total as text with two decimals, or null.

    For each keyword the last line containing it (and, unless the keyword is
    tax-inclusive, no not-a-total word) gives its largest amount.  The total
    is the largest of these; with none, the largest amount anywhere.
    """
    keywords = F.array(
        *[F.struct(F.lit(k).alias("kw"), F.lit(True).alias("incl")) for k in inclusive],
        *[F.struct(F.lit(k).alias("kw"), F.lit(False).alias("incl")) for k in ordinary],
    )
    bad_pattern = "|".join(_quote(w) for w in not_total)
    # Per line, once: lower-cased text, the not-a-total test and the largest
    # amount.  Keywords then only test containment.
    described = F.transform(lines, lambda ln: let(F.lower(ln), lambda low: F.struct(
        low.alias("low"),
        low.rlike(bad_pattern).alias("bad"),
        F.array_max(decimal_amounts(ln, amount_pattern)).alias("best"),
    )))

    def choose(desc: Column) -> Column:
        def keyword_candidate(k: Column) -> Column:
            hits = F.filter(desc, lambda d: F.contains(d["low"], k["kw"]) & (k["incl"] | ~d["bad"]))
            return F.try_element_at(hits, F.lit(-1))["best"]

        best = F.array_max(F.array_compact(F.transform(keywords, keyword_candidate)))
        anywhere = F.array_max(F.transform(desc, lambda d: d["best"]))
        return F.coalesce(best, anywhere)

    value = let(described, choose)
    return F.when(value.isNotNull(), value.cast("string"))


def _quote(word: str) -> str:
    """A regular expression matching ``word`` literally."""
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in word)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (one-element transform)."""
    return F.transform(F.array(value), body)[0]


def fields_from_lines(df: DataFrame, lines_col: str = "lines", prefix: str = "") -> DataFrame:
    """Add vendor, date and total extracted from ``lines_col`` (cleaned first)."""
    cleaned = clean_lines(F.coalesce(F.col(lines_col), F.array().cast("array<string>")))
    tmp = f"__clean_{prefix}"
    out = df.withColumn(tmp, cleaned)
    c = F.col(tmp)
    out = out.withColumn(f"{prefix}vendor", vendor_from_lines(c)["vendor"])
    out = out.withColumn(f"{prefix}date", date_from_lines(c))
    out = out.withColumn(f"{prefix}total", total_from_lines(c))
    return out.drop(tmp)
