"""Streaming jobs: final tables equal the batch jobs; restarts add nothing."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.plans import datasets, receipts, streams
from ledgerlens.sources import records
from ledgerlens.streaming import jobs


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_ingest_equals_batch_and_restart_is_exactly_once(spark, small_dir):
    run = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(run, "in")
    os.makedirs(src)
    shutil.copy(tables.table_path(small_dir, "receipt_json"), os.path.join(src, "part-0.parquet"))
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    jobs.ingest_receipt_json(spark, src, out, ckpt)
    jobs.ingest_receipt_json(spark, src, out, ckpt)
    got = jobs.read_ingested(spark, out)
    want = datasets.parse_receipt_json(spark, small_dir)
    cols = ["file", "line_no", "status", "id", "total"]
    assert rows(got, cols) == rows(want, cols)


def test_rule_flags_match_batch(spark, small_dir):
    got = streams.stream_rule_flags(spark, small_dir)
    want = receipts.rule_verdicts(spark, small_dir)
    assert rows(got, ["id", "is_forged", "score"]) == rows(want, ["id", "is_forged", "score"])


def test_upsert_store_equals_latest_versions(spark, odd_dir):
    got = streams.upsert_receipt_store(spark, odd_dir)
    want = records.latest_receipt_versions(tables.load(spark, odd_dir, "receipts"))
    assert rows(got, ["id", "received_at", "total"]) == rows(want, ["id", "received_at", "total"])


def test_daily_counts_equal_batch(spark, odd_dir):
    got = streams.stream_daily_vendor_counts(spark, odd_dir)
    norm = records.normalize_records(tables.load(spark, odd_dir, "receipts"))
    want = norm.dropDuplicates(["id", "received_at"]).groupBy(
        F.to_date("scanned_at").alias("scan_day"), "vendor").agg(F.count(F.lit(1)).alias("arrivals"))
    assert rows(got, ["scan_day", "vendor", "arrivals"]) == rows(want, ["scan_day", "vendor", "arrivals"])
