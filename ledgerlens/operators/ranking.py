"""Row numbers and running sums within groups without one task per group.

A window partitioned by a group key sorts every row of that group in one
task.  When one key may hold a large share of all rows (one huge box file,
one hot scan, one busy vendor), the group is cut into blocks instead: a
coarse bucket of the sort value that never decreases along the sort order
(for example ``floor(line_no / 4096)``).  Each (key, block) counts its rows
with a map-side combined aggregate, a small table of per-block offsets
(one row per key and block) turns a position inside a block into a position
inside the whole group, and the window runs per (key, block).

Blocks are values, not partition ids, so every pass over the input sees the
same blocks, and a recomputed task after a lost executor gives the same
answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LAST_BLOCK = 2**63 - 1


def value_block(value: Column, per_unit: float = 1.0) -> Column:
    """``floor(value · per_unit)`` as a block, with NaN in the last block.

    Spark sorts NaN above every number (and infinities clamp to the end
    blocks), so the blocks never decrease along the value order.
    """
    return F.when(F.isnan(value), F.lit(LAST_BLOCK)).otherwise(F.floor(value * F.lit(per_unit)))


def _block_offsets(blocked: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    """(keys, block) with the total weight of earlier blocks of the key
    (``__off``) and of the whole key (``__n``)."""
    sizes = blocked.groupBy(*keys, "__blk").agg(F.sum(weight).alias("__sz"))
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return sizes.select(
        *[F.col(k).alias(f"__ok_{i}") for i, k in enumerate(keys)],
        F.col("__blk").alias("__oblk"),
        F.coalesce(F.sum("__sz").over(per_key.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"),
        F.sum("__sz").over(per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__n"),
    )


def _with_offsets(df: DataFrame, keys: list[str], block: Column, weight: Column) -> DataFrame:
    blocked = df.withColumn("__blk", block)
    offsets = _block_offsets(blocked, keys, weight)
    cond = F.col("__blk").eqNullSafe(F.col("__oblk"))
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__ok_{i}"))
    # The offset table grows with keys and blocks; adaptive execution
    # broadcasts it only when its measured size is small and otherwise
    # splits a skewed (key, block) partition of the join.
    return blocked.join(offsets, cond).drop("__oblk", *[f"__ok_{i}" for i in range(len(keys))])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                block: Column) -> DataFrame:
    """Add ``name``: the 1-based row number of each row within its ``keys``
    group, ascending by ``order`` (nulls first, as in a window).

    ``block`` must not decrease along ``order`` within a group; it is
    usually a coarse bucket of the first order column.
    """
    keys, order = list(keys), list(order)
    joined = _with_offsets(df, keys, block, F.lit(1))
    inside = Window.partitionBy(*keys, "__blk").orderBy(*order)
    return joined.withColumn(name, (F.col("__off") + F.row_number().over(inside)).cast("int")).drop(
        "__blk", "__off", "__n")


def running_sum_within(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                       block: Column) -> DataFrame:
    """Add ``__cum`` (running sum of ``weight`` ascending by ``value``, the
    current row included), ``__n`` (the key's total weight) and ``__blk``.

    ``block`` must not decrease with ``value``.
    """
    keys = list(keys)
    joined = _with_offsets(df, keys, block, F.col(weight))
    inside = Window.partitionBy(*keys, "__blk").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    return joined.withColumn("__cum", F.col("__off") + F.sum(weight).over(inside)).drop("__off")
