from pyspark.ml.linalg import Vectors

from ledgerlens.plans import models


def test_large_forests_are_fitted_in_parts(spark, monkeypatch):
    rows = [(i, Vectors.dense(float(i % 10), float(i % 3)), int(i % 10 > 5), "val" if i % 4 == 0 else "train") for i in range(80)]
    lex = spark.createDataFrame(rows, ["__row", "features", "is_forged", "split"])
    monkeypatch.setattr(models, "ROWS_OF_TREES_AT_ONCE", 4 * 60)
    parts = list(models._forest_parts(lex.where("split = 'train'"), trees=10))
    assert [p.getNumTrees for p in parts] == [4, 4, 2]

    scored = models._forest_scores(lex, lex.where("split = 'val'"), trees=10).collect()
    assert sorted(r["__row"] for r in scored) == list(range(0, 80, 4))
    assert all(0 <= r["forged_prob"] <= 1 and r["prediction"] == r["is_forged"] for r in scored)
