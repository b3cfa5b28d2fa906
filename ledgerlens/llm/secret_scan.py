"""Secrets in versioned texts, scanned once per content and rule set.

Every version of every path is addressed by the SHA-256 of its text.  A ledger
records which contents were scanned with which version of the rules and what
was found; only contents that the ledger does not know are scanned, and the
findings are joined back to every path that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table
from ledgerlens.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
RULES_VERSION = "1"


def addressed(versions: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return versions.select("path", "version", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules=RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows for contents of ``versions`` (path, version, text) not yet scanned with these rules.

    Rows are ``blob, rules_version, spans``; a span has ``start, rank, kind,
    end`` in code points, end exclusive, and spans are sorted by start, then
    rule.  Matches of one rule never overlap and are taken from the left.  A
    null text is an empty one; null paths and repeated rows are allowed.
    """
    texts = addressed(versions).select("blob", "text", F.xxhash64("path", "version").alias("place"))
    # One place per content: only hashes are grouped, so copies never meet in one task.
    unseen = texts.groupBy("blob").agg(F.min("place").alias("place"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules_version") == rules_version).select("blob"), "blob", "left_anti")
    pieces = []
    for rank, rule in enumerate(rules):
        # Text between matches and the matches themselves alternate, so their lengths give the positions.
        parts = F.arrays_zip(
            F.split("text", rule.pattern, -1).alias("gap"),
            F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("hit"),
            F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
        sizes = F.transform(parts, lambda p, i: F.struct(
            F.lit(rank).alias("rank"), i.alias("i"), F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("hit"),
            (F.length(p["value"]) >= rule.least).alias("counts")))
        pieces.append(F.when(F.col("text").rlike(rule.pattern), sizes))
    found = texts.join(unseen, ["blob", "place"]).select("blob", F.explode_outer(
        F.flatten(F.array_compact(F.array(*pieces)))).alias("piece")).select("blob", "piece.*")
    so_far = (Window.partitionBy("blob", "rank").orderBy("i")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    ends = found.distinct().withColumn("end", F.sum(F.col("gap") + F.coalesce("hit", F.lit(0))).over(so_far))
    span = F.when(F.col("counts"), F.struct(
        (F.col("end") - F.col("hit")).alias("start"), "rank", F.get(kinds, F.col("rank")).alias("kind"), "end"))
    return (ends.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .select("blob", F.lit(rules_version).alias("rules_version"), "spans"))


def update_ledger(versions: DataFrame, path: str, known: bool = False, rules=RULES,
                  rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, append it there, and return the ledger.

    ``known`` tells that the ledger exists; otherwise it is begun.
    """
    spark = versions.sparkSession
    ledger = spark.read.parquet(path) if known else None
    scan_unseen(versions, ledger, rules, rules_version).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """Every row of ``versions`` as ``path, version, spans``."""
    scanned = ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    return addressed(versions).select("path", "version", "blob").join(scanned, "blob").drop("blob")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind and all spans as ``kind:start:end``."""
    versions = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("path"), F.lit(1).alias("version"), "text")
    found = findings_by_path(versions, update_ledger(versions, scratch_path(spark, "secret-ledger")))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
