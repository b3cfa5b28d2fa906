import math

from ledgerlens.operators import feature_runs


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_kept_weights_need_no_shuffle(spark):
    receipts = spark.createDataFrame(
        [("a", "train", "tea milk", "Shop", "01/02/2020", "3.00")],
        "id string, split string, text string, vendor string, date string, total string")
    vocabulary = spark.createDataFrame([("milk", 0, 1.0)], "term string, term_no int, idf double")
    rows = feature_runs.feature_rows(receipts, vocabulary)
    assert [(r["terms"], r["weights"]) for r in rows.collect()] == [(["milk"], [1.0])]
    assert "Exchange" not in _plan(rows)
