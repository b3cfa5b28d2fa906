"""Random forests: growth over several tasks, scores, importances and rows that can't be told apart."""

import numpy as np
import pytest

from ledgerlens.operators import forests

SCHEMA = "row_key long, numbers array<double>, is_forged int, weight double"


@pytest.fixture(scope="module")
def rows():
    """Made-up features: the first decides with the second, the third is noise; a third of the rows are alike."""
    draw = np.random.default_rng(5)
    out = []
    for key in range(1500):
        a, b, c = (0.0, 0.0, 0.0) if key % 3 == 0 else draw.normal(size=3)
        out.append((key, [float(a), float(b), float(c)], int(a > 0.3 and b > 0), 2.0 if a > 0.3 else 1.0))
    return out


def chances(spark, rows, trees=20):
    table = spark.createDataFrame(rows, SCHEMA)
    forest = forests.fit(*forests.training_table(table), trees, seed=42)
    return {r.row_key: r.votes / trees for r in forest.votes(table, "row_key").collect()}, forest


def test_upper_splits_over_all_rows_give_the_same_trees(spark, rows, monkeypatch):
    whole, forest = chances(spark, rows)
    assert not any(top.nodes for top in forest.tops)
    monkeypatch.setattr(forests, "ROWS_IN_TASK", 100)
    apart, forest_apart = chances(spark, rows[::-1])
    assert all(top.nodes for top in forest_apart.tops) and any(top.leaves for top in forest_apart.tops)
    assert apart == pytest.approx(whole)
    assert forest_apart.importances() == pytest.approx(forest.importances())


def test_scores_and_importances(spark, rows):
    got, forest = chances(spark, rows)
    assert len(got) == len(rows)
    assert np.mean([(got[key] >= 0.5) == label for key, _, label, _ in rows]) > 0.98
    shares = forest.importances()
    assert shares.sum() == pytest.approx(1) and shares[2] < min(shares[:2])


def test_best_cut_by_brute_force():
    draw = np.random.default_rng(1)
    sums = draw.integers(0, 9, size=(20, forests.PARTS, 2)).astype(float)
    cuts, gains = forests.best_cuts(sums)

    def impurity(s):
        return s.sum() - (s ** 2).sum() / s.sum()

    for node, cut, gain in zip(sums, cuts, gains):
        tried = [impurity(node.sum(0)) - impurity(node[:i].sum(0)) - impurity(node[i:].sum(0)) for i in range(1, forests.PARTS)]
        assert cut == int(np.argmax(tried)) and gain == pytest.approx(max(tried))
