"""How far the features of incoming receipts have moved from those of the training receipts.

The distance of a feature is the largest gap between two cumulative
distributions (the Kolmogorov-Smirnov distance), exact over all rows.  Between
two values that occur in a batch, the batch's share stands still while the
training share only rises, so the largest gap lies at a value of the batch or
just below one.  That is why each batch only looks at its own values, and the
training side is counted once, however many batches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import running_sum_within, value_block

DECIMALS = 6


def _value_counts(rows: DataFrame, names: tuple[str, ...], batch: Column) -> DataFrame:
    """(batch, feature, x, c, total): rows and sum per rounded value, combined map-side."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("raw")) for n in names]))
    return (rows.select(batch.alias("batch"), pairs.alias("pair")).select("batch", "pair.*")
            .groupBy("batch", "feature", F.round("raw", DECIMALS).alias("x"))
            .agg(F.count(F.lit(1)).alias("c"), F.sum("raw").alias("total")))


def feature_drift(train: DataFrame, incoming: DataFrame, names: tuple[str, ...], batch: str) -> DataFrame:
    """Per batch of ``incoming`` and feature: rows and means of both sides, and their distance.

    Both tables hold the numeric columns ``names`` without nulls.  Empty when
    either table is.
    """
    known = checkpointed(_value_counts(train, names, F.lit(None).cast("string")).drop("batch"))
    arrived = checkpointed(_value_counts(incoming, names, F.col(batch)))

    # Training rows up to every value that occurs on either side.
    everywhere = (known.select("feature", "x", "c").unionByName(arrived.select("feature", "x", F.lit(0).cast("long").alias("c")))
                  .groupBy("feature", "x").agg(F.sum("c").alias("c")))
    trained = running_sum_within(everywhere, ["feature"], "x", "c", value_block(F.col("x"))).where("__n > 0").select(
        "feature", "x", (F.col("__cum") / F.col("__n")).alias("share"),
        ((F.col("__cum") - F.col("c")) / F.col("__n")).alias("share_below"))
    seen = running_sum_within(arrived, ["batch", "feature"], "x", "c", value_block(F.col("x")))
    gap = F.greatest(F.abs(F.col("__cum") / F.col("__n") - F.col("share")),
                     F.abs((F.col("__cum") - F.col("c")) / F.col("__n") - F.col("share_below")))
    distances = seen.join(trained, ["feature", "x"]).groupBy("batch", "feature").agg(
        F.sum("c").alias("n_incoming"), (F.sum("total") / F.sum("c")).alias("mean_incoming"), F.max(gap).alias("distance"))
    # One row per feature.
    before = known.groupBy("feature").agg(F.sum("c").alias("n_train"), (F.sum("total") / F.sum("c")).alias("mean_train"))
    return distances.join(F.broadcast(before), "feature").select(
        F.col("batch").alias(batch), "feature", "n_train", "n_incoming", "mean_train", "mean_incoming", "distance")
