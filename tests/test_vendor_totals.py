"""Statistics kept batch by batch equal those of all receipts at once."""

import os
import random

from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.functions.text import total_value
from ledgerlens.operators import stats
from ledgerlens.sources import records
from ledgerlens.streaming import vendor_totals


def at_once(receipts):
    train = records.normalize_records(receipts).where("split = 'train'").withColumn("total_num", total_value(F.col("total")))
    last = {r.vendor: r.last for r in train.where("vendor is not null and total_num is not null").groupBy("vendor").agg(
        F.max("received_at").alias("last")).collect()}
    return sorted(((*r, max(last.values()) if r.is_global else last[r.vendor]) for r in stats.vendor_total_stats(train).collect()), key=str)


def saved(spark, store):
    return sorted(map(tuple, vendor_totals.saved_stats(spark, store).collect()), key=str)


def test_batches_in_any_order_and_repeated(spark, small_dir, tmp_path):
    receipts = tables.load(spark, small_dir, "receipts").where("vendor is not null or fields is not null").cache()
    expected, store = at_once(receipts), str(tmp_path)
    part = F.pmod(F.xxhash64("id", "received_at"), F.lit(3))
    batches = [receipts.where(part == i) for i in random.Random(2).sample(range(3), 3)]
    assert saved(spark, store) == []
    vendor_totals.merge_batch(batches[0], 0, store)
    vendor_totals.merge_batch(batches[1].where("false"), 1, store)  # changes nothing
    vendor_totals.merge_batch(batches[1], 2, store)
    vendor_totals.merge_batch(batches[1], 2, store)  # runs again after a stop
    vendor_totals.merge_batch(batches[2], 3, store)
    assert saved(spark, store) == expected


def test_stream_resumes(spark, small_dir, tmp_path):
    receipts = tables.load(spark, small_dir, "receipts")
    source, store, progress = (str(tmp_path / name) for name in ("receipts", "store", "progress"))
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    receipts.where(half).coalesce(1).write.parquet(source)
    vendor_totals.maintain(spark, source, store, progress)
    assert saved(spark, store) == at_once(receipts.where(half))
    receipts.where(~half).coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):  # the second run finds nothing new
        vendor_totals.maintain(spark, source, store, progress, max_files_per_trigger=1)
    assert saved(spark, store) == at_once(receipts)
