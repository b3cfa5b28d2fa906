"""Text lines of scans with any number of boxes.

Which boxes form a line depends on their heights alone: boxes at one height
always share a line.  So the rules that walk down a page only see its distinct
heights with their box counts, combined map-side, and cut wherever two heights
are further apart than a line reaches, as nothing connects the parts.  The boxes
themselves meet their line in a join on the height, so a scan that holds a large
share of all boxes is spread over its lines.

``boxes`` is always the output of :func:`.layout.parse_box_files`.  Heights are
middles of whole pixels; ``half`` counts them in half pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .layout import is_money, money_clean

REACH = 16  # 8 pixels


def _half(y: Column) -> Column:
    return (y * 2).cast("long")


def _page_parts(boxes: DataFrame) -> DataFrame:
    """(id, part, heights): runs of heights without a gap that no line bridges; heights are (half, n), ascending."""
    heights = boxes.groupBy("id", _half(F.col("y_mid")).alias("half")).agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("id").orderBy("half")
    gap = F.coalesce(F.col("half") - F.lag("half").over(down) > REACH, F.lit(False)).cast("int")
    return (heights.withColumn("gap", gap).withColumn("part", F.sum("gap").over(down))
            .groupBy("id", "part").agg(F.array_sort(F.collect_list(F.struct("half", "n"))).alias("heights")))


def _line_seeds(halves: Column) -> Column:
    """Of ascending heights, each that lies too far below the seed before it."""
    return F.aggregate(halves, F.array().cast("array<long>"), lambda seeds, h: F.when(
        (F.size(seeds) == 0) | (h - F.element_at(seeds, -1) > REACH), F.array_append(seeds, h)).otherwise(seeds))


def _spread(low: Column, high: Column) -> Column:
    """The height bands that a range touches; a box is in the band ``half`` // (2 * REACH)."""
    return F.explode(F.sequence(F.floor(low / (2 * REACH)), F.floor(high / (2 * REACH))))


def _in_range(ranges: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each range (id, low, high) of at most a few lines' height with the boxes inside it."""
    spread = ranges.withColumn("band", _spread(F.col("low"), F.col("high")))
    placed = boxes.withColumn("half", _half(F.col("y_mid"))).withColumn("band", F.floor(F.col("half") / (2 * REACH)))
    return spread.join(placed, ["id", "band"]).where(F.col("half").between(F.col("low"), F.col("high")))


def _members(separator: str) -> list[Column]:
    """Box numbers and texts of a grouped line from left to right, ties in reading order."""
    line = F.array_sort(F.collect_list(F.struct("x_mid", "y_mid", "box_no", "text")))
    return [F.transform(line, lambda m: m["box_no"]).alias("box_nos"),
            F.array_join(F.transform(line, lambda m: m["text"]), separator).alias("text")]


def seeded_lines(boxes: DataFrame) -> DataFrame:
    """Lines around seed boxes: ``id, line_no, seed_box_no, y, box_nos, text``.

    In reading order, a box that is in no line yet seeds a line of every box
    within 8 pixels of its height, so a box may belong to two lines.
    """
    seeds = _page_parts(boxes).select("id", F.explode(_line_seeds(F.col("heights.half"))).alias("seed"))
    lines = seeds.select(
        "id", "seed", (F.col("seed") - REACH).alias("low"), (F.col("seed") + REACH).alias("high"),
        F.row_number().over(Window.partitionBy("id").orderBy("seed")).alias("line_no"))
    first = F.min(F.when(F.col("half") == F.col("seed"), F.struct("x_mid", "box_no")))
    return (_in_range(lines, boxes).groupBy("id", "line_no", "seed").agg(first.alias("first"), *_members(" "))
            .select("id", "line_no", F.col("first.box_no").alias("seed_box_no"), (F.col("seed") / 2).alias("y"), "box_nos", "text"))


def clustered_lines(boxes: DataFrame) -> DataFrame:
    """Disjoint lines: ``id, line_no, y, box_nos, text``.

    In reading order, a box joins the first line whose mean height so far is
    within 8 pixels, else it starts one.  Boxes at one height stay together, as
    each draws the mean towards it.  ``y`` is the final mean.
    """
    def near(line: Column, h: Column) -> Column:
        return F.abs(line["total"] / line["n"] - h["half"]) <= REACH

    def grown(line: Column, h: Column) -> Column:
        return F.struct((line["total"] + h["half"] * h["n"]).alias("total"), (line["n"] + h["n"]).alias("n"),
                        F.array_append(line["halves"], h["half"]).alias("halves"))

    def place(lines: Column, h: Column) -> Column:
        at = F.array_position(F.transform(lines, lambda line: near(line, h)), True)
        new = F.struct((h["half"] * h["n"]).alias("total"), h["n"].alias("n"), F.array(h["half"]).alias("halves"))
        return F.transform(F.array(at), lambda pos: F.when(pos == 0, F.array_append(lines, new)).otherwise(
            F.transform(lines, lambda line, i: F.when(i + 1 == pos, grown(line, h)).otherwise(line))))[0]

    empty = F.array().cast("array<struct<total:bigint,n:bigint,halves:array<bigint>>>")
    found = _page_parts(boxes).select("id", "part", F.posexplode(F.aggregate("heights", empty, place)).alias("created", "line"))
    down = Window.partitionBy("id").orderBy("y", "part", "created")
    numbered = found.withColumn("y", F.col("line.total") / F.col("line.n") / 2).withColumn("line_no", F.row_number().over(down))
    where = numbered.select("id", "line_no", "y", F.explode("line.halves").alias("half"))
    return (boxes.withColumn("half", _half(F.col("y_mid"))).join(where.withColumnRenamed("y", "mean"), ["id", "half"])
            .groupBy("id", "line_no", "mean").agg(*_members(" | "))
            .select("id", "line_no", F.col("mean").alias("y"), "box_nos", "text"))


def money_below(boxes: DataFrame, most_lines: int = 4, line_height: int = 30) -> DataFrame:
    """Per box, the rightmost money box on the first usable line below: ``id, box_no, below_amount``.

    Of at most ``most_lines`` lines within ``most_lines * line_height`` pixels,
    one that mentions cash or change is skipped, and so is the one after it.
    Boxes at one height share the lines below them, so these are found once per
    height, from the limited number of heights that fit into that range.
    """
    deep = 2 * most_lines * line_height
    halves = boxes.select("id", _half(F.col("y_mid")).alias("half")).distinct()
    below = F.array_sort(F.collect_list("half").over(Window.partitionBy("id").orderBy("half").rangeBetween(1, deep)))
    starts = F.slice(_line_seeds(F.col("below")), 1, most_lines)
    looked = (halves.withColumn("below", below).select("id", F.col("half").alias("anchor"), F.posexplode(starts).alias("nth", "low"))
              .withColumn("high", F.least(F.col("low") + REACH, F.col("anchor") + deep)))

    text = F.lower("text")
    described = _in_range(looked.select("id", "low", "high").distinct(), boxes.withColumn("cleaned", money_clean(F.col("text")))).groupBy(
        "id", "low", "high").agg(
            F.bool_or(F.contains(text, F.lit("cash")) | F.contains(text, F.lit("change"))).alias("paid"),
            F.max(F.when(is_money(F.col("cleaned")), F.struct("x_mid", "y_mid", "box_no", "cleaned")))["cleaned"].alias("money"))
    lines = (looked.join(described, ["id", "low", "high"]).groupBy("id", "anchor")
             .agg(F.array_sort(F.collect_list(F.struct("nth", "paid", "money"))).alias("lines")))
    usable = F.filter("lines", lambda line, i: ~line["paid"] & line["money"].isNotNull()
                      & ~F.coalesce(F.get(F.col("lines"), i - 1)["paid"], F.lit(False)))
    picked = lines.select("id", F.col("anchor").alias("half"), F.get(usable, 0)["money"].alias("below_amount"))
    return boxes.select("id", "box_no", _half(F.col("y_mid")).alias("half")).join(picked, ["id", "half"], "left").select(
        "id", "box_no", "below_amount")
