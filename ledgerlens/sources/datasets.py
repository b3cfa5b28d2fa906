"""Readers for labelled receipt datasets and their side files.

* A labelled forgery dataset: a CSV-like manifest per split, one OCR text
  file per receipt and a listing of the image files that exist.
* Region annotations written as Python literals (``True``/``None``, single
  quotes), read by Python's own literal parser in Arrow batches.
* A third-party receipt set with nested ground truth, flattened to lines.

Every reader is a projection or an equi-join on file names; no file is read
on the driver.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import strip_ws


def stem(name: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(name, r"\.[^./]*$", "")


def forged_flag(cell: Column) -> Column:
    """1 for '1'/'True', 0 for '0'/'False', else null."""
    c = strip_ws(cell)
    return F.when(c.isin("1", "True"), F.lit(1)).when(c.isin("0", "False"), F.lit(0))


def split_text_lines(content: Column) -> Column:
    """Lines of a text file, each stripped, blank ones dropped."""
    parts = F.split(F.coalesce(content, F.lit("")), r"\r\n|\r|\n")
    return F.filter(F.transform(parts, strip_ws), lambda x: x != "")


def first_existing_path(rows: DataFrame, key: str, candidates: Column, listing: DataFrame,
                        default: Column) -> DataFrame:
    """For each row, the first candidate path present in ``listing.path``.

    ``candidates`` is an array of paths in preference order.  The candidates
    are exploded and equi-joined to the listing (a shuffle on path, planned
    adaptively), then the best rank per ``key`` is kept.
    """
    exploded = rows.select(key, F.posexplode(candidates).alias("pref", "cand"))
    present = exploded.join(listing.select(F.col("path").alias("cand")).distinct(), "cand")
    best = present.groupBy(key).agg(F.min_by("cand", "pref").alias("found"))
    out = rows.join(best, key, "left")
    return out.withColumn("exists", F.col("found").isNotNull()).withColumn(
        "resolved_path", F.coalesce(F.col("found"), default)
    ).drop("found")


def labelled_receipts(manifest: DataFrame, texts: DataFrame, images: DataFrame) -> DataFrame:
    """Manifest rows with id, label, resolved image path and cleaned lines.

    The image path is the first of ``findit/<split>/<id>.png|.jpg|.jpeg`` that
    exists, else the manifest's own file name in that folder.  Lines come from
    ``<id>.txt`` of the same split, ``[]`` when there is no text file.
    """
    m = manifest.select(
        F.col("image"), F.col("split"), F.col("forged"),
        stem(strip_ws(F.col("image"))).alias("id"),
    )
    folder = F.concat(F.lit("findit/"), F.col("split"), F.lit("/"))
    cands = F.array(*[F.concat(folder, F.col("id"), F.lit(ext)) for ext in (".png", ".jpg", ".jpeg")])
    # The manifest's image names are unique, so they key the resolution.
    with_path = first_existing_path(m, "image", cands, images, F.concat(folder, F.col("image")))
    t = texts.select(
        F.col("split").alias("t_split"), F.col("file_name").alias("t_name"),
        split_text_lines(F.col("content")).alias("t_lines"),
    )
    joined = with_path.join(
        t, (with_path["split"] == t["t_split"]) & (F.concat(with_path["id"], F.lit(".txt")) == t["t_name"]), "left"
    )
    return joined.select(
        "id",
        F.col("resolved_path").alias("image_path"),
        F.coalesce(F.col("t_lines"), F.array().cast("array<string>")).alias("lines"),
        forged_flag(F.col("forged")).alias("is_forged"),
        "split",
    )


def image_manifest(images: DataFrame) -> DataFrame:
    """Folder, name, stem, extension, split and readability of each image file."""
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return images.select(
        "path",
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
        name.alias("file_name"),
        stem(name).alias("stem"),
        F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias("ext"),
        F.when(path.rlike(r"^findit/[^/]+/"), F.regexp_extract(path, r"^findit/([^/]+)/", 1)).alias("split"),
        "width", "height", "length",
        ((F.col("width") > 0) & (F.col("height") > 0)).alias("readable"),
    )


# ---------------------------------------------------------------------------
# Python-literal annotations
# ---------------------------------------------------------------------------

REGION_SCHEMA = (
    "array<struct<region_no: int, x: double, y: double, w: double, h: double, "
    "entity_type: string, mod_types: array<string>>>"
)


def _as_double(number: int | float) -> float:
    """The number as a double; integers beyond its range are infinite."""
    try:
        return float(number)
    except OverflowError:
        return math.copysign(math.inf, number)


def rectangle_regions(literal: str | None) -> list[dict]:
    """Complete rectangles of one annotation, a Python literal; none if it isn't a valid dict."""
    try:
        value = ast.literal_eval(literal or "")
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return []
    regions = value.get("regions") if isinstance(value, dict) else None
    found = []
    for number, region in enumerate(regions if isinstance(regions, list) else []):
        region = region if isinstance(region, dict) else {}
        shape, attributes = (part if isinstance(part, dict) else {} for part in (
            region.get("shape_attributes"), region.get("region_attributes")))
        sides = [shape.get(side) for side in ("x", "y", "width", "height")]
        if shape.get("name") != "rect" or any(type(side) not in (int, float) for side in sides):
            continue
        entity, changes = attributes.get("Entity type", "Unknown"), attributes.get("Modified area")
        found.append(dict(zip("xywh", map(_as_double, sides))) | {
            "region_no": number,
            "entity_type": None if entity is None else str(entity),
            "mod_types": [str(k) for k, v in changes.items() if v is True] if isinstance(changes, dict) else [],
        })
    return found


@F.pandas_udf(StringType())
def _regions_json(literals: pd.Series) -> pd.Series:
    return literals.map(lambda literal: json.dumps(rectangle_regions(literal)))


def forgery_regions(manifest: DataFrame) -> DataFrame:
    """One row per complete rectangle region of the manifest's annotations."""
    regions = F.from_json(_regions_json(strip_ws(F.col("forgery_annotations"))), REGION_SCHEMA)
    return manifest.select("image", "split", F.inline(regions))


def yolo_label_line(x: Column, y: Column, w: Column, h: Column, img_w: Column, img_h: Column) -> Column:
    """'0 cx cy w h' normalised by the image size, six decimals, no clipping."""
    def fmt(v: Column) -> Column:
        return F.format_string("%.6f", v)

    cx = (x + w / 2.0) / img_w
    cy = (y + h / 2.0) / img_h
    return F.concat_ws(" ", F.lit("0"), fmt(cx), fmt(cy), fmt(w / img_w), fmt(h / img_h))


def detection_summary(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Summary rows of the detection export: images that exist and are readable."""
    regions = forgery_regions(manifest)
    path = F.concat(F.lit("findit/"), F.col("split"), F.lit("/"), F.col("image"))
    m = manifest.withColumn("src_path", path)
    img = images.where((F.col("width") > 0) & (F.col("height") > 0)).select(
        F.col("path").alias("src_path"), F.col("width").alias("img_w"), F.col("height").alias("img_h"))
    exported = m.join(img, "src_path")
    labels = regions.join(exported.select("image", "img_w", "img_h"), "image").groupBy("image").agg(
        F.array_sort(F.collect_list(F.struct(
            "region_no",
            yolo_label_line(F.col("x"), F.col("y"), F.col("w"), F.col("h"), F.col("img_w"), F.col("img_h")).alias("line"),
        ))).alias("ls")
    )
    out = exported.join(labels, "image", "left")
    return out.select(
        "image",
        F.concat(F.lit("images/"), F.col("split"), F.lit("/"), F.col("image")).alias("image_path"),
        "split",
        F.coalesce(forged_flag(F.col("forged")), F.lit(0)).alias("forged"),
        F.coalesce(F.size("ls"), F.lit(0)).cast("int").alias("num_boxes"),
        strip_ws(F.col("digital_annotation")).try_cast("int").alias("digital_annotation"),
        strip_ws(F.col("handwritten_annotation")).try_cast("int").alias("handwritten_annotation"),
        F.coalesce(F.transform("ls", lambda e: e["line"]), F.array().cast("array<string>")).alias("label_lines"),
        "src_path",
    ).withColumn("num_boxes", F.when(F.col("num_boxes") < 0, F.lit(0)).otherwise(F.col("num_boxes")))


# ---------------------------------------------------------------------------
# Nested third-party receipts
# ---------------------------------------------------------------------------

MENU_KEYS = ("nm", "cnt", "price", "unitprice", "discountprice")
SUB_TOTAL_KEYS = ("subtotal_price", "discount_price", "service_price", "othersvc_price", "tax_price", "etc")
TOTAL_KEYS = ("total_price", "cashprice", "changeprice", "creditcardprice", "emoneyprice")

NESTED_SCHEMA = (
    "struct<gt_parse: struct<menu: array<struct<" + ", ".join(f"{k}: string" for k in MENU_KEYS) + ">>, "
    "sub_total: struct<" + ", ".join(f"{k}: string" for k in SUB_TOTAL_KEYS) + ">, "
    "total: struct<" + ", ".join(f"{k}: string" for k in TOTAL_KEYS) + ">>>"
)


def nested_receipt_records(samples: DataFrame) -> DataFrame:
    """Genuine receipt records from nested ground truth, lines de-duplicated."""
    gt = F.from_json(F.col("ground_truth"), NESTED_SCHEMA)["gt_parse"]
    word_lines = F.transform(
        F.filter(F.coalesce(F.col("valid_line"), F.array().cast("array<struct<words:array<struct<text:string>>>>")),
                 lambda ln: F.size(F.filter(F.transform(ln["words"], lambda w: strip_ws(w["text"])), lambda t: t != "")) > 0),
        lambda ln: F.array_join(F.filter(F.transform(ln["words"], lambda w: strip_ws(w["text"])), lambda t: t != ""), " "),
    )
    # A menu written as one object counts as a one-item list.
    menu_type = "array<struct<" + ", ".join(f"{k}: string" for k in MENU_KEYS) + ">>"
    menu_json = F.get_json_object(F.col("ground_truth"), "$.gt_parse.menu")
    menu_items = F.when(gt.isNotNull(), F.from_json(
        F.when(strip_ws(menu_json).startswith("{"), F.concat(F.lit("["), menu_json, F.lit("]"))).otherwise(menu_json),
        menu_type))
    menu = F.flatten(F.transform(F.coalesce(menu_items, F.array().cast(menu_type)),
                                 lambda item: F.array(*[strip_ws(item[k]) for k in MENU_KEYS])))
    sub = F.array(*[strip_ws(gt["sub_total"][k]) for k in SUB_TOTAL_KEYS])
    tot = F.array(*[strip_ws(gt["total"][k]) for k in TOTAL_KEYS])
    leaves = F.filter(F.concat(menu, sub, tot), lambda v: v.isNotNull() & (v != ""))
    lines = F.array_distinct(F.concat(word_lines, leaves))
    total = strip_ws(gt["total"]["total_price"])
    return samples.select(
        F.concat(F.lit("cord_"), F.col("split"), F.lit("_"), F.format_string("%05d", F.col("sample_index"))).alias("id"),
        "split",
        lines.alias("ocr_lines"),
        F.lit(None).cast("string").alias("vendor"),
        F.lit(None).cast("string").alias("date"),
        F.when(total != "", total).alias("total"),
        F.lit(0).alias("is_forged"),
        (F.size(lines) == 0).alias("empty"),
    )


# ---------------------------------------------------------------------------
# Raw OCR detections
# ---------------------------------------------------------------------------

def normalize_ocr_detections(detections: DataFrame) -> DataFrame:
    """Integer boxes from polygon or word-rectangle detections, numbered per image.

    Polygon rows keep their text; word rows are trimmed and dropped when
    blank.  ``box_no`` numbers the kept rows of an image by ``det_no``.
    """
    from pyspark.sql import Window

    poly = F.col("points").isNotNull()
    xs = F.transform(F.col("points"), lambda p: p[0])
    ys = F.transform(F.col("points"), lambda p: p[1])
    text = F.when(poly, F.col("text")).otherwise(strip_ws(F.col("text")))
    kept = detections.where(poly | (strip_ws(F.col("text")) != ""))
    boxed = kept.select(
        "image_id", "det_no", text.alias("text"),
        F.when(poly, F.array_min(xs).cast("int")).otherwise(F.col("left")).alias("x"),
        F.when(poly, F.array_min(ys).cast("int")).otherwise(F.col("top")).alias("y"),
        F.when(poly, (F.array_max(xs) - F.array_min(xs)).cast("int")).otherwise(F.col("width")).alias("w"),
        F.when(poly, (F.array_max(ys) - F.array_min(ys)).cast("int")).otherwise(F.col("height")).alias("h"),
    )
    w = Window.partitionBy("image_id").orderBy("det_no")
    return boxed.withColumn("box_no", F.row_number().over(w).cast("int")).select(
        "image_id", "box_no", "text", "x", "y", "w", "h"
    )
