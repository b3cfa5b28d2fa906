"""Jobs over OCR box files and their truth files.

Box lines are parsed once into a long boxes table.  Lines, neighbours and amounts
next to a box come from joins on page heights.  The rules for whole fields
(vendor, date, total) pack a scan's boxes into an ordered array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import strip_ws, total_value
from ..operators import layout, page_lines
from ..operators import lines as line_ops
from ..operators.profiling import top_k
from ..sources import records


def box_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "box_lines")


def boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.parse_box_files(box_lines(spark, tables_dir))


def scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.box_scans(boxes(spark, tables_dir))


def parse_box_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boxes(spark, tables_dir).select(
        "id", "box_no", "text", "x_min", "x_max", "y_min", "y_max", "x_mid", "y_mid"
    )


def bad_box_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.bad_box_files(box_lines(spark, tables_dir))


def reading_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.reading_order(boxes(spark, tables_dir)).select("id", "box_no", "reading_rank")


def group_boxes_into_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_lines.seeded_lines(boxes(spark, tables_dir))


def cluster_boxes_into_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_lines.clustered_lines(boxes(spark, tables_dir))


def total_line_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered lines mentioning a total or amount due, with the next three."""
    down = Window.partitionBy("id").orderBy("line_no")
    lines = page_lines.clustered_lines(boxes(spark, tables_dir)).select(
        "id", "line_no", "text", *[F.lead("text", k).over(down).alias(f"next_{k}") for k in (1, 2, 3)])
    low = F.lower("text")
    return lines.where(F.contains(low, F.lit("total")) | F.contains(low, F.lit("amount due")))


def same_line_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = layout.same_line_members(layout.reading_order(boxes(spark, tables_dir)))
    return lines.select(
        "id", "box_no",
        F.transform("line", lambda m: m["box_no"]).alias("line_box_nos"),
        F.array_join(F.transform("line", lambda m: m["text"]), " ").alias("line_text"),
    )


def money_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per box: its money token and whether its scan uses a dollar sign.

    Per-box expressions plus one map-side combined flag per scan, joined
    back on the scan id; no scan is gathered into one row.
    """
    parsed = boxes(spark, tables_dir)
    dollar = parsed.groupBy("id").agg(F.bool_or(F.contains(F.col("text"), F.lit("$"))).alias("file_has_dollar"))
    tokens = parsed.select("id", "box_no", layout.money_clean(F.col("text")).alias("cleaned")).withColumn(
        "is_money", layout.is_money(F.col("cleaned")))
    return tokens.select(
        "id", "box_no", "cleaned", "is_money",
        F.when(F.col("is_money"), F.col("cleaned").try_cast("decimal(18,2)")).alias("amount"),
    ).join(dollar, "id")


def amount_right_of_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_box = layout.nearest_money_right(layout.reading_order(boxes(spark, tables_dir)))
    return per_box.select(
        "id", "box_no", F.col("m.box_no").alias("right_box_no"), F.col("m.cleaned").alias("right_amount"),
    )


def amount_below_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_lines.money_below(boxes(spark, tables_dir))


def date_from_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans(spark, tables_dir).select("id", layout.date_from_boxes(F.col("boxes")).alias("date"))


def _expand(df: DataFrame, value, fields: list[str]) -> DataFrame:
    """Compute a struct once per row, then select its fields.

    Selecting fields of an inline struct expression would copy the whole
    expression per field; a separate projection keeps one evaluation.
    """
    return df.select("id", value.alias("__v")).select("id", *[F.col(f"__v.{f}").alias(f) for f in fields])


def vendor_from_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _expand(scans(spark, tables_dir), layout.vendor_from_boxes(F.col("boxes")),
                   ["vendor", "score", "merged_lines"])


def merge_vendor_continuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning header line of each scan and the name after merging."""
    boxes_col = F.col("boxes")
    value = layout.let(F.array_max(F.array_compact(layout.vendor_candidates(boxes_col))), lambda best: F.when(
        best.isNotNull(),
        layout.let(layout.merge_vendor_continuation(boxes_col, best["text"], best["y0"]), lambda m: F.struct(
            best["text"].alias("base_text"), m["text"].alias("merged_text"), m["merged"].alias("merged_lines"),
        )),
    ))
    return _expand(scans(spark, tables_dir), value, ["base_text", "merged_text", "merged_lines"])


def total_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = layout.total_candidates(F.col("boxes"), F.col("max_y_mid"))
    return scans(spark, tables_dir).select("id", F.explode(F.array_compact(c)).alias("c")).select(
        "id", F.col("c.box_no").alias("box_no"), F.col("c.keyword").alias("keyword"),
        F.col("c.base").alias("base_score"), F.col("c.method").alias("method"),
        F.col("c.value").alias("amount"), F.col("c.score").alias("score"),
    )


def total_from_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = layout.total_from_boxes(F.col("boxes"), F.col("max_y_mid"))
    return _expand(scans(spark, tables_dir), t, ["total", "source", "correction"])


def tax_corrected_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = layout.total_from_boxes(F.col("boxes"), F.col("max_y_mid"))
    return _expand(scans(spark, tables_dir), t, ["best", "total", "correction"]).withColumnRenamed(
        "best", "pre_tax_total")


def fields_from_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.fields_from_boxes(scans(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt: box-file fields when its box file exists and parses,
    else fields from its OCR lines, else nulls (chosen per receipt)."""
    rec = tables.load(spark, tables_dir, "receipts")
    norm = records.normalize_records(rec).select("id", "lines")
    from_lines = line_ops.fields_from_lines(norm, "lines", prefix="l_")
    from_boxes = fields_from_boxes(spark, tables_dir).select(
        F.col("id").alias("bid"), F.col("vendor").alias("b_vendor"), F.col("date").alias("b_date"),
        F.col("total").alias("b_total"),
    )
    joined = from_lines.join(from_boxes, from_lines["id"] == from_boxes["bid"], "left")
    use_boxes = F.col("bid").isNotNull()
    has_lines = F.size("lines") > 0
    return joined.select(
        "id",
        F.when(use_boxes, F.lit("boxes")).when(has_lines, F.lit("lines")).alias("source"),
        *[F.when(use_boxes, F.col(f"b_{f}")).when(has_lines, F.col(f"l_{f}")).alias(f) for f in ("vendor", "date", "total")],
    )


# ---------------------------------------------------------------------------
# Truth files and evaluation
# ---------------------------------------------------------------------------

def read_entity_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truth per scan from JSON (company, else vendor) or the four-line form."""
    records.accept_repeated_keys(spark)
    et = tables.load(spark, tables_dir, "entity_truth")
    content = strip_ws(F.col("content"))
    v = records.json_object(content)
    is_obj = v.isNotNull()
    lines = F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(content, r"\r\n|\r|\n"))

    def jget(key: str):
        return F.try_variant_get(v, f"$.{key}", "string")

    def line(i: int):
        return strip_ws(F.try_element_at(lines, F.lit(i)))

    company = jget("company")
    return et.select(
        layout.scan_id(F.col("file_name")).alias("id"),
        F.when(is_obj, F.when(company.isNotNull() & (company != ""), company).otherwise(jget("vendor")))
        .otherwise(line(1)).alias("vendor"),
        F.when(is_obj, jget("date")).otherwise(line(2)).alias("date"),
        F.when(is_obj, jget("total")).otherwise(line(4)).alias("total"),
    )


def _norm_text(c):
    return F.when(c.isNotNull(), F.regexp_replace(strip_ws(F.lower(c)), r"(?U)\s+", " "))


def _cents(total):
    """A total without currency mark and thousands commas, rounded to two decimals."""
    plain = F.replace(F.replace(F.lower(total), F.lit("rm"), F.lit("")), F.lit(","), F.lit(""))
    return F.round(total_value(plain), 2).try_cast("decimal(38,2)")


def box_extraction_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truth file: extracted and true fields and whether they match, small differences aside."""
    truth = read_entity_truth(spark, tables_dir).select("id", *[F.col(c).alias(f"true_{c}") for c in ("vendor", "date", "total")])
    both = truth.join(fields_from_boxes(spark, tables_dir).select("id", "vendor", "date", "total"), "id", "left")

    def same_text(field: str):
        return _norm_text(F.col(field)).eqNullSafe(_norm_text(F.col(f"true_{field}"))).alias(f"{field}_match")

    near = F.abs(_cents(F.col("total")) - _cents(F.col("true_total"))) <= F.lit("0.05").cast("decimal(3,2)")
    return both.select("id", "vendor", "true_vendor", same_text("vendor"), "date", "true_date", same_text("date"),
                       "total", "true_total", F.coalesce(near, F.lit(False)).alias("total_match"))


def evaluate_box_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant per-field accuracy of box extraction against all truth files."""
    m = box_extraction_matches(spark, tables_dir)
    return m.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg(F.col(f"{f}_match").cast("double")).alias(f"{f}_accuracy") for f in ("vendor", "date", "total")])


def extraction_errors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` field mismatches by id, then vendor, date, total."""
    m = box_extraction_matches(spark, tables_dir)
    rows = m.select("id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(i).alias("fo"), F.col(f"true_{f}").alias("truth"),
                 F.col(f).alias("predicted"), F.col(f"{f}_match").alias("ok"))
        for i, f in enumerate(("vendor", "date", "total"))]))).where(~F.col("ok"))
    return top_k(rows, [F.asc("id"), F.asc("fo")], k).select("rank", "field", "id", "truth", "predicted")
