"""Receipts handed in again, found by an exact similarity join of their lines.

Similarity is the share of lines that two receipts have in common.  Lines are
ordered from rare to frequent; two sets that are similar enough share one of
their first few lines, so only those are joined, and only between sets of
comparable size.  Receipts with equal lines are one set until the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import checkpointed
from ..sources.records import resolved_field

#: Least similarity as a fraction, compared in whole numbers so that exactly 4/5 counts.
LEAST, OF = 4, 5


def line_set(lines: Column) -> Column:
    """Distinct lines without outer white space, in lower case, sorted."""
    plain = F.transform(lines, lambda x: F.lower(strip_ws(x)))
    return F.array_sort(F.array_distinct(F.filter(plain, lambda x: x.isNotNull() & (x != ""))))


def arrivals(receipts: DataFrame) -> DataFrame:
    """One row per (id, received_at) with ``lines`` and ``total``; without lines a receipt is left out."""
    rows = receipts.select("id", "received_at", line_set(F.col("ocr_lines")).alias("lines"),
                           resolved_field(F.col("fields"), F.col("total"), "total").alias("total"))
    return (rows.where(F.size("lines") > 0).groupBy("id", "received_at")
            .agg(F.min(F.struct("lines", "total")).alias("row")).select("id", "received_at", "row.lines", "row.total"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs (a, b, similarity) with a < b of the sets (key, lines) that are similar enough.

    Sets travel as numbers of their lines, once per line that is looked up, and
    are compared where two of them meet: what is shuffled grows with the sets,
    not with the pairs that turn out to differ.
    """
    lines = sets.select("key", F.size("lines").alias("size"), F.explode("lines").alias("line"))
    # Kept, as the numbers must stay the same.
    uses = checkpointed(lines.groupBy("line").agg(F.count("*").alias("uses")).withColumn("no", F.monotonically_increasing_id()))
    ranked = lines.join(uses, "line").groupBy("key", "size").agg(
        F.array_sort(F.collect_list(F.struct("uses", "no")))["no"].alias("nos"))
    # Similar sets have at least LEAST/OF of either in common, so they can't differ in all of these.
    prefix = F.col("size") - F.ceil(F.col("size") * LEAST / OF).cast("int") + 1
    heads = ranked.select("key", "size", "nos", F.posexplode(F.slice("nos", F.lit(1), prefix)).alias("place", "head"))
    a, b = (heads.select("head", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "size", "place", "nos")]) for side in "ab")
    # The first common line and all that follow it must be enough.
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    enough = (LEAST + OF) * left >= LEAST * (F.col("size_a") + F.col("size_b"))
    sizes = OF * F.least("size_a", "size_b") >= LEAST * F.greatest("size_a", "size_b")
    total = F.col("size_a") + F.col("size_b")

    def similar(common: Column) -> Column:
        # A pair meets at each common line that is looked up; the first one counts.
        return (F.get(common, F.lit(0)) == F.col("head")) & ((LEAST + OF) * F.size(common) >= LEAST * total)

    met = a.join(b, "head").where((F.col("key_a") < F.col("key_b")) & sizes & enough
                                  & F.exists(F.array(F.array_intersect("nos_a", "nos_b")), similar))
    common = F.size(F.array_intersect("nos_a", "nos_b"))
    return met.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), (common / (total - common)).alias("similarity"))


def reused_receipts(receipts: DataFrame) -> DataFrame:
    """One row per pair of different arrivals whose lines are similar enough, the later one first."""
    rows = checkpointed(arrivals(receipts).withColumn("digest", F.unhex(F.sha2(F.to_json("lines"), 256))))
    sets = checkpointed(rows.groupBy("digest").agg(F.first("lines").alias("lines"), F.count("*").alias("n"))
                        .withColumn("key", F.monotonically_increasing_id()))
    same = sets.where("n > 1").select(F.col("key").alias("a"), F.col("key").alias("b"), F.lit(1.0).alias("similarity"))
    one = F.struct("received_at", "id", "total")
    members = rows.join(sets.select("digest", "key"), "digest")
    first, second = (members.select(F.col("key").alias(side), one.alias(f"of_{side}")) for side in "ab")
    pairs = (similar_sets(sets.select("key", "lines")).unionByName(same).join(first, "a").join(second, "b")
             .where((F.col("a") != F.col("b")) | (F.col("of_a") < F.col("of_b"))))
    early, late = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    return pairs.select(late.alias("late"), early.alias("early"), "similarity").select(
        F.col("late.id").alias("id"), F.col("late.received_at").alias("received_at"),
        F.col("early.id").alias("earlier_id"), F.col("early.received_at").alias("earlier_received_at"),
        F.col("late.id").eqNullSafe(F.col("early.id")).alias("same_id"), "similarity",
        F.col("late.total").alias("total"), F.col("early.total").alias("earlier_total"))
