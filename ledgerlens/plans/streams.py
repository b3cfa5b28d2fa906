"""Streaming jobs run to completion over the tables of a folder.

Each job streams its input with an available-now trigger into a fresh
folder below the session's checkpoint root, then returns the final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import total_value
from ..operators import stats
from ..session import scratch_path
from ..sources import records
from ..streaming import jobs, vendor_totals


def stream_ingest_receipt_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "ingest")
    jobs.ingest_receipt_json(spark, tables.table_path(tables_dir, "receipt_json"),
                             os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return jobs.read_ingested(spark, os.path.join(run, "out"))


def stream_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "rule-flags")
    train = records.normalize_records(tables.load(spark, tables_dir, "receipts")).where(F.col("split") == "train")
    vstats = stats.vendor_total_stats(train.withColumn("total_num", total_value(F.col("total"))))
    fixed = os.path.join(run, "vendor_stats")
    vstats.write.mode("overwrite").parquet(fixed)
    jobs.stream_rule_flags_to(spark, tables.table_path(tables_dir, "receipts"), spark.read.parquet(fixed),
                              os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return spark.read.parquet(os.path.join(run, "out"))


def stream_daily_vendor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "daily-counts")
    jobs.daily_vendor_counts_to(spark, tables.table_path(tables_dir, "receipts"),
                                os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return jobs.read_latest_counts(spark, os.path.join(run, "out"))


def upsert_receipt_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "store")
    jobs.upsert_batches_to(spark, tables.table_path(tables_dir, "receipts"),
                           os.path.join(run, "store"), os.path.join(run, "checkpoint"))
    return jobs.read_store(spark, os.path.join(run, "store"))


def maintain_vendor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor statistics kept current batch by batch as receipts arrive."""
    run = scratch_path(spark, "vendor-stats")
    vendor_totals.maintain(spark, tables.table_path(tables_dir, "receipts"), os.path.join(run, "store"), os.path.join(run, "checkpoint"))
    return vendor_totals.saved_stats(spark, os.path.join(run, "store"))
