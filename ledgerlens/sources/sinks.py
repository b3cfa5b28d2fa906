"""Writers: JSON Lines outputs, per-split exports and the detection dataset.

All writers overwrite their target, so re-running a job after a stop
replaces its output instead of appending to it.  JSON output keeps null
fields, because downstream readers distinguish a missing field from a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .datasets import stem
from .files import write_files

PREDICTION_COLUMNS = ("id", "vendor", "date", "total", "is_forged")
SUMMARY_COLUMNS = ("image", "image_path", "split", "forged", "num_boxes", "digital_annotation",
                   "handwritten_annotation")


def write_json_lines(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write JSON Lines with explicit nulls, replacing ``path``."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def write_predictions(predictions: DataFrame, path: str, with_probability: bool = False) -> None:
    """One JSON object per scored record: id, vendor, date, total, is_forged."""
    cols = list(PREDICTION_COLUMNS) + (["forged_prob"] if with_probability else [])
    write_json_lines(predictions.select(*cols), path)


def write_review_records(reviews: DataFrame, path: str) -> None:
    """One JSON review record per scanned image, with its anomaly reasons."""
    write_json_lines(reviews.select("image_id", "vendor", "date", "total", "is_forged", "anomaly_reasons",
                                    "suspicious_boxes"), path)


def write_records_by_split(records: DataFrame, path: str) -> DataFrame:
    """One JSON Lines folder per split (``split=<name>``); returns empty counts per split."""
    write_json_lines(records.drop("empty"), path, partition_by="split")
    return records.groupBy("split").agg(F.count_if(F.col("empty")).alias("empty_records"),
                                        F.count(F.lit(1)).alias("records"))


def write_detection_dataset(summary: DataFrame, out_dir: str, images: DataFrame | None = None) -> str:
    """Export labels, summary and images for object detection; returns the export's own new folder.

    ``summary`` has ``label_lines`` and ``src_path``; each image gets
    ``labels/<split>/<stem>.txt``, empty when it has no region.  ``images`` (path,
    content) holds the bytes of the source images, as read by Spark; they go to
    ``images/<split>/``.  The summary is a CSV file per task in ``summary``,
    written last.  A failed job leaves nothing behind.
    """
    lines = F.concat_ws("", F.transform("label_lines", lambda line: F.concat(line, F.lit("\n"))))
    out = summary.select(F.concat(F.lit("labels/"), "split", F.lit("/"), stem(F.col("image")), F.lit(".txt")).alias("path"),
                         F.encode(lines, "utf-8").alias("content"))
    if images is not None:
        out = out.unionByName(summary.select(F.col("src_path").alias("path"), "image_path").join(images, "path").select(
            F.col("image_path").alias("path"), "content"))
    folder = write_files(out, out_dir)
    summary.select(*SUMMARY_COLUMNS).write.option("header", "true").csv(f"{folder}/summary")
    return folder


def skipped_images(manifest: DataFrame, summary: DataFrame) -> DataFrame:
    """Manifest rows that were not exported (image missing or unreadable)."""
    return manifest.join(summary.select("image"), "image", "left_anti").select("image", "split")
