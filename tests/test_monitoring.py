"""Kept feature runs, feature drift and cross-validated detector scores."""

import pytest
from ledgerlens.operators import drift
from ledgerlens.sources.records import normalize_records


def gap(a, b):
    """Largest difference of two cumulative distributions, tried at every value."""
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_drift_agrees_with_trying_every_value(spark):
    # Made-up features: equal, shifted, disjoint and rounded-together values; -0.0 equals 0.0.
    train = [(0.0, 1.0), (1.0, 1.0), (2.5, -3.0), (2.5, 1e12), (7.0, 0.1234561)]
    days = {"d1": [(-0.0, 1.0), (2.5, 1.0), (9.0, 1.0)], "d2": train * 2, "d3": [(100.0, 0.1234564)], "": [(1.5, -9.0)]}
    got = drift.feature_drift(
        spark.createDataFrame(train, "f double, g double"),
        spark.createDataFrame([(d, *r) for d, rows in days.items() for r in rows], "day string, f double, g double"),
        ("f", "g"), "day").collect()
    assert len(got) == 8
    for r in got:
        at = "fg".index(r.feature)
        a, b = ([row[at] for row in rows] for rows in (train, days[r.day]))
        assert (r.n_train, r.n_incoming) == (len(a), len(b))
        assert r.distance == pytest.approx(gap([round(v, 6) for v in a], [round(v, 6) for v in b]))
        assert r.mean_train == pytest.approx(sum(a) / len(a)) and r.mean_incoming == pytest.approx(sum(b) / len(b))


def test_drift_without_training_rows_is_empty(spark):
    rows = spark.createDataFrame([("d", 1.0)], "day string, f double")
    assert drift.feature_drift(rows.where("false"), rows, ("f",), "day").isEmpty()
    assert drift.feature_drift(rows, rows.where("false"), ("f",), "day").isEmpty()
