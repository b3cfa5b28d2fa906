"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes the same table as the job of that
name over views named like the input tables.  ``{normalized}`` inside a file
is replaced by the shared common table expression that unifies receipt
record forms, and ``{train_stats}`` by the train-split vendor statistics
joined to every normalised receipt.  Tests compare the Spark jobs with these
statements.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


SHARED = {"{normalized}": "_normalized", "{train_stats}": "_train_stats", "{labelled}": "_labelled",
          "{extracted}": "_extracted", "{boxes}": "_boxes", "{money}": "_money", "{clusters}": "_clusters",
          "{stats}": "_stats_only", "{latest}": "_latest", "{tuned}": "_tuned", "{verdicts}": "_verdicts",
          "{tokens}": "_tokens", "{dated}": "_dated", "{regions}": "_regions", "{detections}": "_detections",
          "{review}": "_review"}
# Parts may use later parts ({tuned} uses {verdicts}), so they are replaced in this order.


def sql_for(name: str) -> str:
    text = _read(name)
    for marker, part in SHARED.items():
        if marker in text:
            shared = "\n".join(line for line in _read(part).splitlines() if not line.startswith("--"))
            text = text.replace(marker, shared)
    return text


def all_sql() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
    return {name: sql_for(name) for name in names}


# Results that agree with the jobs only up to floating-point rounding: means
# and deviations summed in a different order, a different exp(), and
# ln(1 + x) in place of log1p(x).
ROUNDING_ONLY = frozenset({
    "class_length_summary", "describe_totals", "vendor_summary", "rule_probability",
    "flag_vendor_total_outliers", "rules_only_scores", "worst_errors", "basic_features", "text_features",
    "field_features", "tfidf_vectors",
})


def exact_sql() -> dict[str, str]:
    """Statements whose results equal the jobs' value for value."""
    return {name: text for name, text in all_sql().items() if name not in ROUNDING_ONLY}
