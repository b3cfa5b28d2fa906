"""Lines that repeat across documents, dropped everywhere but in one document.

Lines travel as hashes with their document and position.  They are
range-partitioned by hash and sorted by document and position, and the first
occurrence in each run is picked from the stream.  A run is cut into blocks of
documents, so a line found in a third of all documents is read by many tasks;
the blocks' few summary rows are then combined per line.  The result per
document is a run-length compressed keep bitmap, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import ASCII_SPACE, ascii_lower, read_table, written

#: Blocks of documents that the occurrences of one line are spread over.
BLOCKS = 256


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``id, text_mark, keep_runs``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents is dropped everywhere except in the largest
    id that holds it.  ``keep_runs`` alternates numbers of kept and dropped
    lines, kept first; lines after its end are kept.

    Rows that repeat an id count as one document; ``text_mark`` (a hash of the
    text) tells their bitmaps apart.  Rows with a null id are one document
    that sorts before all others.  A null text is one empty line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = F.transform(F.split(text, "\n"), line_key)
    marks = F.transform(keys, lambda k: F.when(
        F.length(k) >= min_chars, F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))
    lines = written(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_mark"), F.posexplode(marks))
        .where("col is not null")
        .select("id", "text_mark", "pos", "col.a", "col.b",
                F.pmod(F.xxhash64("id"), F.lit(BLOCKS)).cast("short").alias("block")),
        "line-hashes")

    run = Window.partitionBy("a", "b", "block").orderBy(F.col("id").desc_nulls_last(), "text_mark", "pos")
    opens = (F.row_number().over(run) == 1) | ~F.col("id").eqNullSafe(F.lag("id").over(run))
    repeated = (
        lines.repartitionByRange("a", "b", "block")
        .select("a", "b", "id", opens.alias("opens")).where("opens")
        .groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = (
        lines.join(repeated, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_mark").agg(F.sort_array(F.collect_set("pos")).alias("lost"))
    )
    # Runs of neighbouring positions become [gap before, length] pairs.
    starts = F.filter("lost", lambda p, i: (i == 0) | (F.get("lost", i - 1) != p - 1))
    ends = F.filter("lost", lambda p, i: (i == F.size("lost") - 1) | (F.get("lost", i + 1) != p + 1))
    runs = dropped.select("id", "text_mark", starts.alias("starts"), ends.alias("ends"))
    pairs = F.transform("starts", lambda s, i: F.array(
        s - F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1), F.get("ends", i) - s + 1))
    return runs.select("id", "text_mark", F.flatten(pairs).alias("keep_runs"))


def kept_lines(lines: Column, keep_runs: Column) -> Column:
    """The lines that a keep bitmap leaves; a null bitmap keeps all."""
    flags = F.flatten(F.transform(keep_runs, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    chosen = F.filter(F.arrays_zip(lines.alias("line"), flags.alias("keep")),
                      lambda x: F.coalesce(x["keep"], F.lit(True)))
    return F.when(keep_runs.isNull(), lines).otherwise(F.transform(chosen, lambda x: x["line"]))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmaps = repeated_line_bitmaps(docs)
    joined = docs.join(
        bitmaps, docs["doc_id"].eqNullSafe(bitmaps["id"]) & (F.xxhash64(docs["text"]) == bitmaps["text_mark"]), "left")
    dropped = F.aggregate(F.filter("keep_runs", lambda n, i: i % 2 == 1), F.lit(0), lambda a, n: a + n)
    return joined.select(
        "doc_id", F.split("text", "\n").alias("lines"), "keep_runs",
    ).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.array_join(kept_lines(F.col("lines"), F.col("keep_runs")), "\n"), 256).alias("kept_sha256"),
        "keep_runs")
