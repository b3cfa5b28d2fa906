"""Exact vendor statistics that are kept current as receipts arrive.

What is kept is how often each vendor had each total.  A batch adds its own
counts to the saved ones, so earlier receipts are never read again, and medians
are worked out from the counts.

The counts lie in two folders in turn: a batch reads one and writes the other,
with the statistics beside them.  A batch that runs again after a stop finds the
folder that it read before unchanged, so nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import total_value
from ..operators import stats
from ..sources import records
from .jobs import run_available_now, stream_table

COUNTS = "vendor string, x double, c bigint, last_received_at timestamp, batch bigint"
STATS = "vendor string, is_global boolean, count bigint, median double, mad double, last_received_at timestamp, batch bigint"
SLOTS = (0, 1)


def _slot(spark: SparkSession, store_dir: str, name: str, slot: int, schema: str) -> DataFrame:
    path = os.path.join(store_dir, f"{name}-{slot}")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as absent:
        if absent.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _newest(spark: SparkSession, store_dir: str, before: int | None = None) -> int | None:
    """The slot with the newest statistics, or with the newest ones from before a batch.

    Statistics are written after their counts, so they vouch for both.
    """
    found = []
    for slot in SLOTS:
        batch = _slot(spark, store_dir, "stats", slot, STATS).agg(F.max("batch")).first()[0]
        if batch is not None and (before is None or batch < before):
            found.append((batch, slot))
    return max(found)[1] if found else None


def countable(receipts: DataFrame) -> DataFrame:
    """``vendor, x, c, last_received_at`` of the training receipts with a vendor and a numeric total."""
    rows = records.normalize_records(receipts).where("split = 'train'").select("vendor", total_value(F.col("total")).alias("x"), "received_at")
    return rows.where("vendor is not null and x is not null").groupBy("vendor", "x").agg(
        F.count("*").alias("c"), F.max("received_at").alias("last_received_at"))


def merge_batch(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Add a batch of receipts to the saved counts and renew the statistics."""
    spark = batch.sparkSession
    new = countable(batch)
    if new.isEmpty():
        return
    known = _newest(spark, store_dir, batch_id)
    target = 1 - known if known is not None else 0
    counts = new if known is None else new.unionByName(_slot(spark, store_dir, "counts", known, COUNTS).drop("batch"))
    merged = counts.groupBy("vendor", "x").agg(F.sum("c").alias("c"), F.max("last_received_at").alias("last_received_at"))
    merged.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(os.path.join(store_dir, f"counts-{target}"))

    saved = _slot(spark, store_dir, "counts", target, COUNTS)
    last = saved.groupBy(F.col("vendor").alias("of")).agg(F.max("last_received_at").alias("last_received_at"))
    last = last.unionByName(last.select(F.lit(None).cast("string").alias("of"), "last_received_at").groupBy("of").agg(
        F.max("last_received_at").alias("last_received_at")))
    current = stats.floored(stats.stats_from_counts(saved.select("vendor", "x", "c")))
    current.join(last, current["vendor"].eqNullSafe(last["of"])).select(
        *stats.STATS_COLUMNS, "last_received_at", F.lit(batch_id).cast("long").alias("batch")).write.mode("overwrite").parquet(
        os.path.join(store_dir, f"stats-{target}"))


def maintain(spark: SparkSession, receipts_path: str, store_dir: str, checkpoint: str,
             max_files_per_trigger: int | None = 64) -> StreamingQuery:
    """Take in all receipts that have arrived since the last run, batch by batch."""
    writer = stream_table(spark, receipts_path, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, store_dir)).option("checkpointLocation", checkpoint)
    return run_available_now(writer)


def saved_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest statistics, with the time of the latest receipt behind each row."""
    newest = _newest(spark, store_dir)
    return _slot(spark, store_dir, "stats", newest or 0, STATS).drop("batch")
