"""Row numbers within groups computed per block plus an offset."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import rank_within


def test_rank_within_matches_window_with_a_hot_key(spark):
    # One key holds most rows; a null key and single-row keys are included.
    rows = [("hot", (v * 7919) % 2003, v) for v in range(2000)]
    rows += [("a", 5, 0), ("a", 1, 1), ("b", 3, 0), (None, 2, 0), (None, 1, 1)]
    df = spark.createDataFrame(rows, "k string, y int, n int")
    got = rank_within(df, ["k"], ["y", "n"], "rank", block=F.floor(F.col("y") / 100))
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("y", "n")))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    assert got.count() == df.count()


def test_rank_within_one_block_per_row_and_one_block_in_all(spark):
    rows = [("hot", v) for v in range(500)] + [("cold", 1), ("cold", 1)]
    df = spark.createDataFrame(rows, "k string, y int")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("y")))
    for block in (F.col("y"), F.lit(0)):
        got = rank_within(df, ["k"], ["y"], "rank", block=block)
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_running_sum_puts_nan_and_infinities_in_order(spark):
    from ledgerlens.operators.ranking import running_sum_within, value_block

    inf = float("inf")
    rows = [(v, 1) for v in (float("nan"), inf, -inf, 2.5, 0.1, -3.0, 1e300, 7.0, 7.0)]
    df = spark.createDataFrame(rows, "x double, c int")
    got = running_sum_within(df, [], "x", "c", block=value_block(F.col("x"), 4)).select("x", "__cum", "__n")
    want = df.withColumn("__cum", F.sum("c").over(Window.orderBy("x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
    # Equal values may share their running count in either order; compare as multisets per value.
    def by_value(rows):
        out = {}
        for r in rows:
            out.setdefault(repr(r["x"]), []).append(r["__cum"])
        return {k: sorted(v) for k, v in out.items()}
    assert by_value(got.collect()) == by_value(want.collect())
    assert {r["__n"] for r in got.collect()} == {9}
