"""Jobs over the labelled forgery dataset, image listings, nested receipts,
raw JSON batches and raw OCR detections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import tokenize, word_count
from ..operators import features as feat
from ..operators import lines as line_ops
from ..operators import rules
from ..operators.profiling import group_quantiles, top_k_per_group
from ..session import checkpointed, scratch_path
from ..sources import datasets as ds
from ..sources import records
from ..sources.raw_folder import read_images
from ..sources.sinks import skipped_images, write_detection_dataset

MEASURES = ("n_lines", "n_chars", "n_words", "avg_line_len")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.labelled_receipts(
        tables.load(spark, tables_dir, "split_manifest"),
        tables.load(spark, tables_dir, "split_texts"),
        tables.load(spark, tables_dir, "image_files"),
    )


def union_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir).select("id", "image_path", "lines", "is_forged", "split")


def load_labelled_split(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    return union_splits(spark, tables_dir).where(F.col("split") == split)


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.array_join(F.col("lines"), "\n"))


def lexical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.lexical_features(_with_text(union_splits(spark, tables_dir))).select(
        "id", "split", "is_forged", *feat.LEXICAL_FEATURES
    )


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_text(union_splits(spark, tables_dir))
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_forged") == 1).alias("forged"),
        F.avg(F.size("lines").cast("double")).alias("mean_lines"),
        F.avg(F.length("text").cast("double")).alias("mean_chars"),
        F.avg(word_count(F.col("text")).cast("double")).alias("mean_words"),
    ).select("split", "n", "forged", (F.col("forged") / F.col("n")).alias("forged_rate"),
             "mean_lines", "mean_chars", "mean_words")


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_splits(spark, tables_dir).groupBy("split").agg(
        F.count_if(F.col("is_forged") == 0).alias("genuine"),
        F.count_if(F.col("is_forged") == 1).alias("forged"),
    )


def _length_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feat.length_features(_with_text(union_splits(spark, tables_dir)))
    return df.select("is_forged", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in MEASURES
    ])).alias("m")).select("is_forged", "m.measure", "m.v")


def _same_class_and_measure(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on class and measure; receipts without a class are a class of their own."""
    other = right.withColumnsRenamed({"is_forged": "__class", "measure": "__measure"})
    same = F.col("is_forged").eqNullSafe(F.col("__class")) & (F.col("measure") == F.col("__measure"))
    return left.join(other, same).drop("__class", "__measure")


def class_length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    vals = _length_measures(spark, tables_dir)
    summary = vals.groupBy("is_forged", "measure").agg(
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.count(F.lit(1)).alias("__n"),
    ).withColumn("std", F.when(F.col("__n") >= 2, F.col("std")))
    medians = group_quantiles(vals, ["is_forged", "measure"], "v", {"median": 0.5})
    return _same_class_and_measure(summary, medians).select("is_forged", "measure", "mean", "median", "std", "min", "max")


def class_length_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    vals = _length_measures(spark, tables_dir)
    q = group_quantiles(vals, ["is_forged", "measure"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = vals.join(q, ["is_forged", "measure"])
    return joined.groupBy("is_forged", "measure", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )


def _token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_text(union_splits(spark, tables_dir))
    return df.select("is_forged", F.explode(tokenize(F.col("text"))).alias("token"))


def token_contrast(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    counts = _token_counts(spark, tables_dir).groupBy("token").agg(
        F.count_if(F.col("is_forged") == 1).alias("forged_count"),
        F.count_if(F.col("is_forged") == 0).alias("genuine_count"),
    )
    return counts.where(F.col("forged_count") + F.col("genuine_count") >= min_count).withColumn(
        "diff", F.col("forged_count") - F.col("genuine_count")
    )


def top_tokens_by_class(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    counts = _token_counts(spark, tables_dir).where(F.col("is_forged").isNotNull()).groupBy(
        "is_forged", "token").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, "is_forged", [F.desc("count"), F.asc("token")], k).select(
        "is_forged", "rank", "token", "count"
    )


def sample_by_class(spark: SparkSession, tables_dir: str, seed: int = 42, per_class: int = 3) -> DataFrame:
    """A seeded, repeatable sample per class: the rows of smallest seeded hash."""
    df = union_splits(spark, tables_dir).where(F.col("is_forged").isNotNull())
    h = F.xxhash64(F.col("id"), F.lit(seed))
    one_per_id = df.withColumn("__h", h).withColumn(
        "__k", F.row_number().over(Window.partitionBy("id").orderBy("__h", "split", "image_path"))
    ).where(F.col("__k") == 1)
    picked = top_k_per_group(one_per_id, "is_forged", [F.asc("__h"), F.asc("id")], per_class, "__r")
    return picked.select("is_forged", "id", "split", F.slice("lines", 1, 20).alias("first_lines"))


def image_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.image_manifest(tables.load(spark, tables_dir, "image_files"))


def resolve_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = tables.load(spark, tables_dir, "receipts").select("id").distinct()
    cands = F.array(*[F.concat(F.lit("images/"), F.col("id"), F.lit(ext))
                      for ext in (".png", ".jpg", ".jpeg", ".tif", ".tiff")])
    default = F.concat(F.lit("images/"), F.col("id"), F.lit(".png"))
    out = ds.first_existing_path(ids, "id", cands, tables.load(spark, tables_dir, "image_files"), default)
    return out.select("id", F.col("resolved_path").alias("image_path"), "exists")


def missing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = tables.load(spark, tables_dir, "image_files").select(F.col("path").alias("image_path"))
    return union_splits(spark, tables_dir).join(listing, "image_path", "left_anti").select("id", "split", "image_path")


def explode_forgery_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.forgery_regions(tables.load(spark, tables_dir, "split_manifest"))


def _detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.detection_summary(tables.load(spark, tables_dir, "split_manifest"), tables.load(spark, tables_dir, "image_files"))


def build_detection_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            images_dir: str | None = None) -> DataFrame:
    """Export the annotated images for object detection; returns the summary of the images exported.

    Each run writes a new folder below ``out_dir`` (by default in the shared
    checkpoint folder) with label files, the summary and the list of skipped
    images, and copies the images themselves if ``images_dir`` holds them.
    """
    summary = checkpointed(_detection_summary(spark, tables_dir))
    images = read_images(spark, images_dir) if images_dir else None
    folder = write_detection_dataset(summary, out_dir or scratch_path(spark, "detection-dataset"), images)
    skipped_images(tables.load(spark, tables_dir, "split_manifest"), summary).write.option("header", "true").csv(f"{folder}/skipped")
    return summary.drop("src_path")


def annotation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detection_summary(spark, tables_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum("forged").cast("bigint").alias("forged_sum"),
        F.avg("forged").alias("forged_mean"),
        F.sum("num_boxes").cast("bigint").alias("boxes_sum"),
        F.avg("num_boxes").alias("boxes_mean"),
    )


def convert_nested_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.nested_receipt_records(tables.load(spark, tables_dir, "nested_samples"))


def parse_receipt_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = records.parse_receipt_json(tables.load(spark, tables_dir, "receipt_json"))
    return parsed.select(*records.PARSED_COLUMNS)


# ---------------------------------------------------------------------------
# Raw OCR detections and review records
# ---------------------------------------------------------------------------

def normalize_ocr_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.normalize_ocr_detections(tables.load(spark, tables_dir, "ocr_detections"))


def _reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image: ordered boxes, lines, extracted fields and sanity verdict."""
    boxes = normalize_ocr_detections(spark, tables_dir)
    per_image = boxes.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("box_no", "text"))).alias("boxes")
    ).withColumn("lines", F.transform("boxes", lambda b: F.coalesce(b["text"], F.lit(""))))
    fields = line_ops.fields_from_lines(per_image, "lines")
    checked = rules.sanity_rules(fields.withColumn("text", F.array_join("lines", "\n")), k=2)
    terms = F.concat(
        F.when(~(F.col("vendor").isNotNull() & (F.col("vendor") != "")), F.slice("lines", 1, 5)).otherwise(
            F.array().cast("array<string>")),
        F.when(F.col("total").isNotNull() & (F.col("total") != ""), F.array("total")).otherwise(
            F.array().cast("array<string>")),
    )
    return checked.withColumn("terms", terms)


def _suspicious(reviewed: DataFrame) -> DataFrame:
    flagged = reviewed.select("image_id", F.explode(F.transform("boxes", lambda b: F.struct(
        b["box_no"].alias("box_no"),
        F.try_element_at(F.filter(F.col("terms"), lambda t: F.contains(F.lower(b["text"]), F.lower(t))),
                         F.lit(1)).alias("term"),
    ))).alias("b"))
    return flagged.where(F.col("b.term").isNotNull()).select(
        "image_id", F.col("b.box_no").alias("box_no"), F.col("b.term").alias("matched_term"))


def flag_suspicious_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _suspicious(_reviewed(spark, tables_dir))


def review_scanned_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    suspicious = F.array_sort(F.filter(F.transform("boxes", lambda b: F.when(
        F.exists(F.col("terms"), lambda t: F.contains(F.lower(b["text"]), F.lower(t))), b["box_no"])),
        lambda x: x.isNotNull()))
    return _reviewed(spark, tables_dir).select(
        "image_id", "vendor", "date", "total", "is_forged", F.col("reasons").alias("anomaly_reasons"),
        suspicious.alias("suspicious_boxes"),
    )
