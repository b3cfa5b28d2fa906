"""Column expressions over receipt text.

All functions take and return :class:`pyspark.sql.Column` objects built from
built-in Spark functions, so they stay inside whole-stage code generation and
never call Python per row.  Regular expressions use ``(?U)`` so that digits,
word characters, word boundaries and white space are Unicode-aware.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money amount written with two decimals; a comma may be the decimal mark.
AMOUNT_PATTERN = r"(?U)\b\d+[.,]\d{2}\b"
# The line extractor's amount: at most six integer digits.
LINE_AMOUNT_PATTERN = r"(?U)\b\d{1,6}[.,]\d{2}\b"
# A numeric date such as 1/2/24 or 01-02-2024.
NUMERIC_DATE_PATTERN = r"(?U)\b\d{1,2}[/-]\d{1,2}[/-]\d{2,4}\b"
# A plain decimal number: sign, digits with optional fraction, exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lit_pattern(pattern: str) -> Column:
    return F.lit(pattern)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def is_blank(c: Column) -> Column:
    return strip_ws(c) == F.lit("")


def nonempty(c: Column) -> Column:
    """True when the value is non-null and not the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def normalized_lines(ocr_lines: Column) -> Column:
    """OCR lines without null elements; ``[]`` when the array is null."""
    return F.when(ocr_lines.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(ocr_lines, lambda x: x.isNotNull())
    )


def clean_lines(lines: Column) -> Column:
    """Strip every line and drop the blank ones, keeping order."""
    return F.filter(F.transform(lines, strip_ws), lambda x: x != F.lit(""))


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring."""
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(text, w))


def count_contained(text: Column, words: Sequence[str]) -> Column:
    """Number of entries of ``words`` that occur in ``text``."""
    return F.size(F.filter(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(text, w)))


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\S+")), F.lit(0))


def digit_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\d")), F.lit(0))


def amounts(text: Column, pattern: str = AMOUNT_PATTERN) -> Column:
    """Every amount in ``text`` as a double, left to right, comma read as point."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0),
        lambda m: F.translate(m, ",", ".").try_cast("double"),
    )


def decimal_amounts(text: Column, pattern: str = LINE_AMOUNT_PATTERN) -> Column:
    """Every amount in ``text`` as ``decimal(18,2)``, comma read as point."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0),
        lambda m: F.translate(m, ",", ".").try_cast("decimal(18,2)"),
    )


def array_mean(values: Column) -> Column:
    """Mean of a numeric array, 0 when it is empty (sum left to right)."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))


def total_value(total: Column) -> Column:
    """A total's text as a number, or null unless it is a plain decimal number.

    ``45,500`` and ``RM12.50`` are null; ``60.000`` is 60; non-finite values
    are null.
    """
    t = strip_ws(total)
    v = (t).try_cast("double")
    ok = t.rlike(PLAIN_NUMBER_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v)


# A trailing registration suffix: "(123456-X)" with at least four digits.
REGISTRATION_SUFFIX = r"(?U)\s*\([^)]*\d{4,}[^)]*\)\s*\z"


def strip_registration_once(name: Column) -> Column:
    """Remove one trailing registration suffix; empty results become null."""
    out = F.regexp_replace(name, REGISTRATION_SUFFIX, "")
    return F.when(out != F.lit(""), out)


def strip_registration_repeated(name: Column) -> Column:
    """Remove trailing registration suffixes until none is left."""
    out = F.regexp_replace(name, r"(?U)(?:\s*\([^)]*\d{4,}[^)]*\)\s*)+\z", "")
    return F.when(out != F.lit(""), out)


def tokenize(text: Column) -> Column:
    """Lower-case tokens split on white space, keeping letters, digits and ./-:"""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+")
    kept = F.transform(pieces, lambda p: F.regexp_replace(p, r"(?U)[^\p{L}\p{Nd}./:\-]", ""))
    return F.filter(kept, lambda p: p != F.lit(""))


def has_word(text: Column, word: str) -> Column:
    """1 when ``word`` occurs as a whole word, ignoring case."""
    return F.coalesce(text.rlike(r"(?iU)\b" + word + r"\b").cast("int"), F.lit(0))


def line_count(text: Column) -> Column:
    """Newlines plus one (1 for empty text)."""
    return F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0)) + F.lit(1)


def two_decimals(value: Column) -> Column:
    """Format a number with exactly two decimals, half away from zero."""
    return F.when(value.isNotNull(), value.cast("decimal(18,2)").cast("string"))
