"""Structured Streaming jobs: ingest, rule flags, daily counts and an upsert store.

All jobs read their input with ``readStream`` and keep progress in a
checkpoint folder, so a stopped job resumes where it left off.  Sinks are
either the exactly-once file sink (append) or ``foreachBatch`` writers that
overwrite one folder per batch id, which makes a replayed batch replace its
own earlier output instead of duplicating it.

``run_available_now`` drains all input that exists and stops, which is how
the batch-style entry points below produce their final tables; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import total_value
from ..operators import rules, stats
from ..sources import records


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with the schema of the data.

    A table stored as a single local file is streamed from its folder with
    a file-name filter, since the file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_available_now(writer) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` on all available input and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_writer(out_dir: str, split_by_status: bool = False):
    """foreachBatch sink that overwrites ``batch_id=N`` folders (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if split_by_status:
            for status, name in (("ok", "records"), ("malformed", "quarantine")):
                part = batch.where(F.col("status") == status)
                part.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))
        else:
            batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    return write


# ---------------------------------------------------------------------------
# Ingest raw JSON Lines
# ---------------------------------------------------------------------------

def ingest_receipt_json(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving JSON lines into a records table and a quarantine table."""
    parsed = records.parse_receipt_json(stream_table(spark, source_path)).select(*records.PARSED_COLUMNS)
    writer = parsed.writeStream.foreachBatch(_batch_writer(out_dir, split_by_status=True)).option(
        "checkpointLocation", checkpoint)
    return run_available_now(writer)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records and quarantined lines written by :func:`ingest_receipt_json`."""
    parts = []
    for name in ("records", "quarantine"):
        path = os.path.join(out_dir, name)
        parts.append(spark.read.parquet(path).drop("batch_id"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Rule flags against fixed statistics
# ---------------------------------------------------------------------------

def flag_stream(receipts_stream: DataFrame, vendor_stats: DataFrame) -> DataFrame:
    """Rule verdict per arriving receipt (stream-static join on the vendor)."""
    norm = records.normalize_records(receipts_stream).withColumn("total_num", total_value(F.col("total")))
    joined = stats.join_vendor_stats(norm, vendor_stats)
    return rules.rule_verdicts(joined).select("id", "received_at", "is_forged", "score", "reasons")


def stream_rule_flags_to(spark: SparkSession, receipts_path: str, vendor_stats: DataFrame, out_dir: str,
                         checkpoint: str) -> StreamingQuery:
    flags = flag_stream(stream_table(spark, receipts_path), vendor_stats)
    writer = flags.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint).outputMode("append")
    return run_available_now(writer)


# ---------------------------------------------------------------------------
# Daily vendor counts with late data
# ---------------------------------------------------------------------------

LATE_DAYS = 90


def daily_vendor_counts_stream(receipts_stream: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Arrivals per (scan day, vendor), resends dropped, late rows bounded.

    A row arriving more than ``late_days`` after the end of its scan day is
    dropped by a per-row test; the watermark on the scan time (one day
    longer) lets the engine evict finished days from state.  Evictable
    one-day windows follow UTC, so a scan day of another zone has two rows.
    """
    norm = records.normalize_records(receipts_stream).withColumn(
        "event_time", F.col("scanned_at").cast("timestamp"))
    scan_day = F.to_date("scanned_at")
    day_end = F.date_add(scan_day, 1).cast("timestamp")
    on_time = F.col("received_at").cast("timestamp") <= day_end + F.expr(f"INTERVAL {late_days} DAYS")
    arrivals = (
        norm.where(on_time)
        .withWatermark("event_time", f"{late_days + 1} days")
        .dropDuplicatesWithinWatermark(["id", "received_at"])
    )
    counts = arrivals.groupBy(F.window("event_time", "1 day"), scan_day.alias("scan_day"), "vendor").agg(
        F.count(F.lit(1)).alias("arrivals"))
    return counts.select(F.col("window.start").alias("window_start"), "scan_day", "vendor", "arrivals")


def daily_vendor_counts_to(spark: SparkSession, receipts_path: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    counts = daily_vendor_counts_stream(stream_table(spark, receipts_path))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out_dir)).option(
        "checkpointLocation", checkpoint)
    return run_available_now(writer)


def read_latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per scan day and vendor, from the latest batch that updated each window."""
    changes = spark.read.parquet(out_dir)
    latest = changes.groupBy("window_start", "scan_day", "vendor").agg(F.max_by("arrivals", "batch_id").alias("arrivals"))
    return latest.groupBy("scan_day", "vendor").agg(F.sum("arrivals").alias("arrivals"))


# ---------------------------------------------------------------------------
# Upsert store keyed by id
# ---------------------------------------------------------------------------

def _latest_per_id(df: DataFrame) -> DataFrame:
    return records.latest_receipt_versions(df).drop("n_versions")


def upsert_batches_to(spark: SparkSession, receipts_path: str, store_dir: str, checkpoint: str) -> StreamingQuery:
    """Merge arriving receipts into a keyed store, merge-on-read.

    Each batch writes its own latest version per id to ``batch_id=N``
    (overwritten on replay).  Reading the store keeps the latest arrival per
    id across all batches, so re-merging a batch changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        _latest_per_id(batch).write.mode("overwrite").parquet(os.path.join(store_dir, f"batch_id={batch_id}"))

    writer = stream_table(spark, receipts_path).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    return run_available_now(writer)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return _latest_per_id(spark.read.parquet(store_dir).drop("batch_id"))


def compact_store(spark: SparkSession, store_dir: str, out_dir: str) -> None:
    """Write one compacted snapshot of the store, partitioned by id hash."""
    read_store(spark, store_dir).repartition(F.col("id")).write.mode("overwrite").parquet(out_dir)
