"""Record forms, raw JSON Lines, versions, sampling and dataset readers."""

import pytest
from pyspark.sql import functions as F
from ledgerlens.sources import datasets, records

RAW_SCHEMA = "file string, line_no long, line string"


def test_parse_receipt_json_odd_lines(spark):
    # Made-up JSON Lines batch with blank, truncated and non-object lines.
    lines = [
        '{"id": "in1", "total": 12.50, "is_forged": "1", "fields": {"vendor": "X", "total": 3}}',
        "   ",
        '{"id": "in2", "ocr_lines": "a\\nb", "fields": {}, "label": {"is_forged": 1, "fraud_type": "t"}}',
        "NaN",
        '{"id": "in3", "vendor": "trunc',
        "[1, 2]",
        '{"id": "in4", "ocr_lines": ["x", null], "vendor": "\\u00c9COLE"}',
    ]
    df = spark.createDataFrame([("f.jsonl", i + 1, ln) for i, ln in enumerate(lines)], RAW_SCHEMA)
    out = {r["line_no"]: r for r in records.parse_receipt_json(df).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6, 7]
    assert out[1]["status"] == "ok" and out[1]["total"] == "12.50" and out[1]["is_forged"] == 1
    assert out[1]["fields"] == {"vendor": "X", "total": "3"}
    assert out[3]["ocr_lines"] is None and out[3]["fields"] == {} and out[3]["fraud_type"] == "t"
    assert [out[i]["status"] for i in (4, 5, 6)] == ["malformed"] * 3
    assert out[4]["id"] is None
    assert out[7]["ocr_lines"] == ["x", None] and out[7]["vendor"] == "ÉCOLE"


def test_unquoted_nan_value_is_malformed(spark):
    # Made-up line whose nested label holds an unquoted NaN, which is not JSON.
    line = '{"id": "in9", "label": {"is_forged": NaN, "fraud_type": null}}'
    df = spark.createDataFrame([("f", 1, line)], RAW_SCHEMA)
    assert records.parse_receipt_json(df).first()["status"] == "malformed"


def test_strict_mode_fails(spark):
    df = spark.createDataFrame([("f", 1, "{oops")], RAW_SCHEMA)
    with pytest.raises(Exception):
        records.parse_receipt_json(df, strict=True).collect()


def test_normalize_records_forms(spark):
    schema = ("id string, ocr_lines array<string>, fields map<string,string>, vendor string, date string, "
              "total string, is_forged int, label struct<is_forged:int,fraud_type:string>, split string")
    rows = [
        ("a", ["L1", None, "L2"], None, None, None, None, None, None, "train"),
        ("b", None, {"vendor": "", "total": "5"}, "TOP", "D", None, None, (1, "x"), "test"),
        ("c", None, {}, None, None, None, 0, None, "test"),
    ]
    out = {r["id"]: r for r in records.normalize_records(spark.createDataFrame(rows, schema)).collect()}
    assert out["a"]["lines"] == ["L1", "L2"] and out["a"]["text"] == "L1\nL2" and not out["a"]["has_fields"]
    assert (out["b"]["vendor"], out["b"]["date"], out["b"]["total"]) == ("TOP", "D", "5")
    assert out["b"]["is_forged"] == 1 and out["b"]["text"] == "vendor TOP date D total 5"
    assert out["c"]["text"] == "" and out["c"]["has_fields"] is False


def test_latest_versions_idempotent(spark, odd_dir):
    r = spark.read.parquet(f"{odd_dir}/receipts.parquet")
    once = records.latest_receipt_versions(r)
    twice = records.latest_receipt_versions(r.unionByName(r))
    cols = ["id", "received_at", "n_versions"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
    assert once.count() == r.select("id").distinct().count()


def test_python_literal_regions(spark):
    # Made-up annotation cells, including literal words inside strings.
    cells = [
        ("a.png", "train", "{'regions': [{'shape_attributes': {'name': 'rect', 'x': 1, 'y': 2, 'width': 3, "
         "'height': 4}, 'region_attributes': {'Entity type': 'True story', 'Modified area': "
         "{'digital': True, 'handwritten': False, 'None': True}}}, {'shape_attributes': {'name': 'polygon'}}]}"),
        ("b.png", "train", "{'regions': [{'shape_attributes': {'name': 'rect', 'x': 1, 'y': 2, 'width': 3, "
         "'height': None}}]}"),
        ("c.png", "val", "nan"),
        ("d.png", "val", "{'regions': [{'shape_attributes': {'name': 'rect', 'x': 5"),
        ("e.png", "val", "{'regions': [{'shape_attributes': {'name': 'rect', 'x': 5, 'y': 6, 'width': 7, "
         "'height': 8}, 'region_attributes': {}}]}"),
    ]
    df = spark.createDataFrame(cells, "image string, split string, forgery_annotations string")
    out = datasets.forgery_regions(df).collect()
    got = {(r["image"], r["region_no"]): r for r in out}
    assert set(got) == {("a.png", 0), ("e.png", 0)}
    assert got[("a.png", 0)]["entity_type"] == "True story"
    assert got[("a.png", 0)]["mod_types"] == ["digital", "None"]
    assert got[("e.png", 0)]["entity_type"] == "Unknown" and got[("e.png", 0)]["mod_types"] == []


def test_only_valid_literals_and_numbers_make_regions():
    # Made-up annotations with one fault each.
    def regions(x="1", changes="{'digital': True}", after=""):
        return datasets.rectangle_regions(
            "{'regions': [{'shape_attributes': {'name': 'rect', 'x': " + x + ", 'y': 2, 'width': 3, 'height': 4.5}, "
            "'region_attributes': {'Entity type': None, 'Modified area': " + changes + "}}]}" + after)

    whole = [{"x": 1.0, "y": 2.0, "w": 3.0, "h": 4.5, "region_no": 0, "entity_type": None, "mod_types": ["digital"]}]
    assert regions() == regions(changes="{'digital': True,}") == whole
    assert regions(changes="{'digital': true}") == regions(after=" {}") == regions(x="'1'") == regions(x="True") == []
    assert regions(changes="{'digital': 'True', 'other': 1}")[0]["mod_types"] == []
    assert datasets.rectangle_regions(None) == datasets.rectangle_regions("[1]") == []


def test_yolo_line(spark):
    df = spark.createDataFrame([(10.0, 20.0, 30.0, 40.0, 100, 200)], "x double, y double, w double, h double, "
                                                                    "img_w int, img_h int")
    cols = ("x", "y", "w", "h", "img_w", "img_h")
    line = df.select(datasets.yolo_label_line(*[F.col(c) for c in cols]).alias("l"))
    assert line.first()["l"] == "0 0.250000 0.200000 0.300000 0.200000"


def test_nested_receipt_lines(spark):
    gt = ('{"gt_parse": {"menu": {"nm": " TEA ", "cnt": "1", "price": "5,000"}, '
          '"sub_total": {"etc": ["a", "b"]}, "total": {"total_price": "5,000"}}}')
    words = [{"words": [{"text": "TEA"}, {"text": " "}]}, {"words": [{"text": " "}]}]
    df = spark.createDataFrame([(7, "train", gt, words), (8, "test", '{"gt_parse": {"menu": [', None)],
                               "sample_index long, split string, ground_truth string, "
                               "valid_line array<struct<words:array<struct<text:string>>>>")
    out = {r["id"]: r for r in datasets.nested_receipt_records(df).collect()}
    assert out["cord_train_00007"]["ocr_lines"] == ["TEA", "1", "5,000", '["a","b"]']
    assert out["cord_train_00007"]["total"] == "5,000"
    assert out["cord_test_00008"]["empty"] is True


def test_nested_numbers_of_any_depth_are_not_top_level(spark):
    # Made-up records: a total ten levels down, after and before the record's own.
    deep = '{"total": 7.5}'
    for level in range(10):
        deep = f'{{"level{level}": [{deep}]}}'
    lines = [f'{{"total": 5.00, "extra": {deep}}}', f'{{"extra": {deep}, "total": 5.00}}', f'{{"extra": {deep}}}']
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    got = records.parse_receipt_json(raw).orderBy("line_no").collect()
    assert [(r.status, r.total) for r in got] == [("ok", "5.00"), ("ok", "5.00"), ("ok", None)]
