"""Jobs over small tables that each test builds."""
from ledgerlens.plans import boxes


def test_box_matches_tolerate_small_differences(spark, tmp_path, monkeypatch):
    truth = [("a", "Tea  House", "1/2/24", "RM1,012.50"), ("b", None, "", "x"), ("c", "Shop", None, "5.00"), ("d", "Shop", None, "5")]
    found = [("a", " tea house", "1/2/24", "1012.55"), ("b", None, None, "x"), ("c", "Shop", None, "5.06")]
    columns = "id string, vendor string, date string, total string"
    monkeypatch.setattr(boxes, "read_entity_truth", lambda *_: spark.createDataFrame(truth, columns))
    monkeypatch.setattr(boxes, "fields_from_boxes", lambda *_: spark.createDataFrame(found, columns))
    rows = {r["id"]: (r["vendor_match"], r["date_match"], r["total_match"])
            for r in boxes.box_extraction_matches(spark, "").collect()}
    assert rows == {"a": (True, True, True), "b": (True, False, False), "c": (True, True, False), "d": (False, True, False)}
    rates = boxes.evaluate_box_extraction(spark, "").first()
    assert (rates["n"], rates["vendor_accuracy"], rates["total_accuracy"]) == (4, 0.75, 0.25)
