"""Writers: explicit nulls, overwrite on re-run, per-split folders, label files."""

import json
import os
import tempfile

import pytest
from ledgerlens.sources import sinks


def read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_predictions_keep_nulls_and_replace(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "pred")
    df = spark.createDataFrame([("a", None, "1/1/24", "5.00", 1)], "id string, vendor string, date string, "
                                                                  "total string, is_forged int")
    sinks.write_predictions(df, path)
    sinks.write_predictions(df, path)
    rows = read_lines(path)
    assert rows == [{"id": "a", "vendor": None, "date": "1/1/24", "total": "5.00", "is_forged": 1}]


def test_records_by_split(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "nested")
    df = spark.createDataFrame([("cord_train_00001", "train", ["x"], False), ("cord_test_00002", "test", [], True)],
                               "id string, split string, ocr_lines array<string>, empty boolean")
    counts = {r["split"]: r["empty_records"] for r in sinks.write_records_by_split(df, path).collect()}
    assert counts == {"train": 0, "test": 1}
    assert sorted(n for n in os.listdir(path) if n.startswith("split=")) == ["split=test", "split=train"]


SUMMARY = ("image string, image_path string, split string, forged int, num_boxes int, digital_annotation int, "
           "handwritten_annotation int, label_lines array<string>, src_path string")


def files_below(folder):
    found = {}
    for root, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(root, name), "rb") as fh:
                found[os.path.relpath(os.path.join(root, name), folder)] = fh.read()
    return found


def test_detection_dataset(spark, tmp_path):
    summary = spark.createDataFrame([
        ("a.png", "images/train/a.png", "train", 1, 1, 0, 0, ["0 0.5 0.5 0.1 0.1", "0 0.2 0.2 0.1 0.1"], "findit/train/a.png"),
        ("b.jpg", "images/val/b.jpg", "val", 0, 0, 0, 0, [], "findit/val/b.jpg"),
    ], SUMMARY)
    images = spark.createDataFrame([("findit/train/a.png", b"\x89 made up"), ("findit/val/b.jpg", b"")], "path string, content binary")
    folder = sinks.write_detection_dataset(summary, str(tmp_path), images)
    got = {k: v for k, v in files_below(folder).items() if not k.startswith(("summary", "_", "."))}
    assert got == {"labels/train/a.txt": b"0 0.5 0.5 0.1 0.1\n0 0.2 0.2 0.1 0.1\n", "labels/val/b.txt": b"",
                   "images/train/a.png": b"\x89 made up", "images/val/b.jpg": b""}
    assert spark.read.option("header", True).csv(f"{folder}/summary").count() == 2
