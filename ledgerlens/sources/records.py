"""Receipt records: reading raw JSON Lines, unifying record forms, versions.

Receipts arrive in two forms.  OCR records carry ``ocr_lines``; structured
records carry a ``fields`` map (or top-level ``vendor``/``date``/``total``)
and a nested ``label``.  :func:`normalize_records` turns both into one
canonical row.  Everything here is a projection or a key-grouped aggregate,
so it runs unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import nonempty, normalized_lines, strip_ws

RECORD_COLUMNS = (
    "id", "ocr_lines", "fields", "vendor", "date", "total",
    "is_forged", "label", "image_path", "split", "scanned_at", "received_at",
)


def field_value(fields: Column, key: str) -> Column:
    """The value of ``key`` in a fields map, null when the map or key is absent."""
    return F.try_element_at(fields, F.lit(key))


def resolved_field(fields: Column, top_level: Column, key: str) -> Column:
    """The map value when non-null and non-empty, else the top-level value."""
    v = field_value(fields, key)
    return F.when(nonempty(v), v).otherwise(top_level)


def record_text(lines: Column, vendor: Column, date: Column, total: Column) -> Column:
    """Lines joined by newlines; without lines, 'vendor V date D total T'."""
    parts = F.concat_ws(
        " ",
        F.when(nonempty(vendor), F.concat(F.lit("vendor "), vendor)),
        F.when(nonempty(date), F.concat(F.lit("date "), date)),
        F.when(nonempty(total), F.concat(F.lit("total "), total)),
    )
    return F.when(F.size(lines) > 0, F.array_join(lines, "\n")).otherwise(parts)


def normalize_records(receipts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One canonical row per record: lines, text, fields, label, has_fields.

    Fields come from the map when present and non-empty, else from the
    top-level columns.  The label is the top-level flag, else the nested
    label's, else 0.  Times, image path and the ``keep`` columns are kept.
    """
    lines = normalized_lines(F.col("ocr_lines"))
    fields = F.col("fields")
    vendor = resolved_field(fields, F.col("vendor"), "vendor")
    date = resolved_field(fields, F.col("date"), "date")
    total = resolved_field(fields, F.col("total"), "total")
    cols = receipts.columns
    extra = [c for c in ("image_path", "scanned_at", "received_at", *keep) if c in cols]
    label_flag = F.col("label.is_forged") if "label" in cols else F.lit(None).cast("int")
    fraud_type = F.col("label.fraud_type") if "label" in cols else F.lit(None).cast("string")
    return receipts.select(
        "id",
        lines.alias("lines"),
        vendor.alias("vendor"),
        date.alias("date"),
        total.alias("total"),
        F.coalesce(F.col("is_forged"), label_flag, F.lit(0)).cast("int").alias("is_forged"),
        (fields.isNotNull() & (F.size(fields) > 0)).alias("has_fields"),
        "split",
        fraud_type.alias("fraud_type"),
        *extra,
    ).withColumn("text", record_text(F.col("lines"), F.col("vendor"), F.col("date"), F.col("total")))


def flatten_records(receipts: DataFrame) -> DataFrame:
    """Flat label and field columns from the structured form, no fallback."""
    from ..functions.text import total_value

    fields = F.col("fields")
    total = field_value(fields, "total")
    return receipts.select(
        "id",
        field_value(fields, "vendor").alias("vendor"),
        field_value(fields, "date").alias("date"),
        total.alias("total"),
        total_value(total).alias("total_num"),
        F.col("label.is_forged").alias("is_forged"),
        F.col("label.fraud_type").alias("fraud_type"),
        "image_path",
        "split",
    )


def latest_receipt_versions(receipts: DataFrame) -> DataFrame:
    """One row per id: its latest arrival, with the number of versions seen.

    Exact resends share ``(id, received_at)`` and are collapsed first, with a
    map-side partial aggregate, so an id with very many copies never lands
    whole in one task; the second aggregate keeps the latest version per id.
    """
    payload = [c for c in receipts.columns if c not in ("id", "received_at")]
    versions = receipts.groupBy("id", "received_at").agg(
        F.any_value(F.struct(*payload)).alias("row")
    )
    latest = versions.groupBy("id").agg(
        F.max_by(F.struct("received_at", "row"), F.col("received_at")).alias("v"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
    )
    return latest.select(
        "id",
        *[F.col(f"v.row.{c}").alias(c) for c in payload],
        F.col("v.received_at").alias("received_at"),
        "n_versions",
    ).select("id", *[c for c in receipts.columns if c != "id"], "n_versions")


def write_current_versions(current: DataFrame, path: str) -> None:
    """Write the current-version table keyed by id (overwrites ``path``)."""
    current.repartition("id").sortWithinPartitions("id").write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------
# Raw JSON Lines
# ---------------------------------------------------------------------------

PARSED_COLUMNS = (
    "file", "line_no", "status", "id", "ocr_lines", "fields", "vendor", "date",
    "total", "is_forged", "fraud_type", "image_path",
)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, else null.

    A parser stops at the end of the first value, so the text is also parsed
    inside brackets and inside braces: whatever follows the object breaks one
    of the two.
    """
    value = F.try_parse_json(text)
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[1]", "variant").isNull()
             & F.try_parse_json(F.concat(F.lit('{"only":'), text, F.lit("}"))).isNotNull())
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def _own_members(line: Column) -> Column:
    """The keys and plain numbers of an object, without string values and anything nested.

    Each pass removes the innermost objects and lists, so as many passes as
    there are opening brackets leave none, however deep they are.
    """
    members = F.regexp_replace(strip_ws(line), r'("(?:[^"\\]++|\\.)*+"\s*:)|"(?:[^"\\]++|\\.)*+"', "$1")
    members = F.regexp_replace(members, r"^\{|\}$", "")
    brackets = F.length(members) - F.length(F.translate(members, "{[", ""))
    return F.when(brackets == 0, members).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(brackets, F.lit(1))), members,
        lambda left, _: F.regexp_replace(left, r"\{[^{}\[\]]*\}|\[[^{}\[\]]*\]", "")))


def _json_text(members: Column, key: str) -> Column:
    """A top-level value as text; a JSON number keeps the digits as written."""
    as_text = F.expr(f"try_variant_get(__v, '$.{key}', 'string')")
    kind = F.expr(f"schema_of_variant(try_variant_get(__v, '$.{key}', 'variant'))")
    numbers = F.regexp_extract_all(members, F.lit('"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'), 1)
    written = F.try_element_at(numbers, F.lit(-1))
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.coalesce(written, as_text)).otherwise(as_text)


def parse_receipt_json(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw JSON Lines into typed receipt records.

    Blank lines are skipped.  A line that is one JSON object gets status
    ``ok``; any other line is quarantined with status ``malformed`` and null
    parsed columns, keeping ``file`` and ``line_no``.  With ``strict=True``
    the job fails on a malformed line instead.
    """
    accept_repeated_keys(raw.sparkSession)
    kept = raw.where(~(strip_ws(F.col("line")) == F.lit("")) & F.col("line").isNotNull())
    with_v = kept.withColumns({"__v": json_object(F.col("line")), "__members": _own_members(F.col("line"))})
    ok = F.col("__v").isNotNull()
    status = F.when(ok, F.lit("ok")).otherwise(F.lit("malformed"))
    if strict:
        status = F.when(ok, F.lit("ok")).otherwise(
            F.raise_error(F.concat(F.lit("malformed JSON line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string")))
        )

    def get(path: str, typ: str) -> Column:
        return F.when(ok, F.expr(f"try_variant_get(__v, '$.{path}', '{typ}')"))

    out = with_v.select(
        "file",
        F.col("line_no").cast("long").alias("line_no"),
        status.alias("status"),
        get("id", "string").alias("id"),
        get("ocr_lines", "array<string>").alias("ocr_lines"),
        get("fields", "map<string,string>").alias("fields"),
        F.when(ok, _json_text(F.col("__members"), "vendor")).alias("vendor"),
        F.when(ok, _json_text(F.col("__members"), "date")).alias("date"),
        F.when(ok, _json_text(F.col("__members"), "total")).alias("total"),
        get("is_forged", "int").alias("is_forged"),
        get("label", "struct<is_forged:int,fraud_type:string>").alias("label"),
        get("image_path", "string").alias("image_path"),
    )
    return out.select(
        "file", "line_no", "status", "id", "ocr_lines", "fields", "vendor", "date", "total",
        "is_forged", F.col("label.fraud_type").alias("fraud_type"), "label", "image_path",
    )


def parsed_as_records(parsed: DataFrame) -> DataFrame:
    """The ``ok`` rows of :func:`parse_receipt_json` in the receipts layout."""
    return parsed.where(F.col("status") == "ok").select(
        "id", "ocr_lines", "fields", "vendor", "date", "total", "is_forged", "label",
        "image_path", F.lit(None).cast("string").alias("split"), "file", "line_no",
    )
