"""Exact duplicate documents by sorting their content.

Sampled splitters range-partition the normalised texts by their first
characters and a 64-bit mark, each partition is sorted externally, and equal
texts end up next to each other, where whole texts are compared.

A text with very many copies would fill one partition.  Copies are therefore
counted first, in 8-byte marks that combine before the shuffle, and the copies
of a frequent text are spread over slices by their id.  Slices are put
together again by the text's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import ascii_lower, read_table, written

#: A text is spread over slices when it holds more copies than this and more than this share of all rows.
FREQUENT_COPIES = 1_000
FREQUENT_SHARE = 1e-5
SLICES = 64


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise=ascii_lower) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when ``normalise`` makes them identical; a null text counts
    as empty.  The largest id of a group stays.  Of rows that repeat both id
    and text one stays.  Null ids stay only in groups without any other id.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("raw"))
    text: Column = normalise(F.col("raw"))
    # At most 1 / FREQUENT_SHARE texts can hold that share of the rows, so this table is safe to broadcast.
    least = max(FREQUENT_COPIES, int(rows.count() * FREQUENT_SHARE) + 1)
    frequent = (rows.groupBy(F.xxhash64(text).alias("mark")).count()
                .where(F.col("count") >= least).select("mark", F.lit(True).alias("frequent")))
    sliced = (
        rows.select("id", text.alias("text"))
        .select("id", "text", F.substring("text", 1, 16).alias("head"), F.xxhash64("text").alias("mark"))
        .join(F.broadcast(frequent), "mark", "left")
        .withColumn("slice", F.when(F.col("frequent"), F.pmod(F.xxhash64("id"), F.lit(SLICES))).otherwise(0))
    )
    same = Window.partitionBy("head", "mark", "slice", "text").orderBy(F.col("id").desc_nulls_last())
    compared = written(
        sliced.repartitionByRange("head", "mark", "slice")
        .select("id", F.unhex(F.sha2("text", 256)).alias("sha"),
                F.first("id").over(same).alias("largest"),
                (F.row_number().over(same) == 1).alias("leads")),
        "content-sorted")
    groups = compared.groupBy("sha").agg(F.max("largest").alias("keep_id"), F.count("*").alias("group_size"))
    return compared.join(groups, "sha").select(
        "id", "keep_id", "group_size",
        (F.col("leads") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays (A-Z in either case are equal)."""
    return duplicate_groups(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
