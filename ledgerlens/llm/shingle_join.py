"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

A parity sketch XORs the hashes of a set's shingles into bits, so two sketches
differ in at most as many places as the sets differ in shingles.  At a given
similarity, sets of a size band differ in at most ``d`` shingles.  Cut into
``d + 1`` sections, the sketches of a similar pair agree in at least one
(pigeonhole), and sections are joined by equality.  Pairs found that way are
verified on their whole shingle sets.

Sections agree more often than the worst case says: each one with a chance of
at least 1/e.  Sets of up to about 140 shingles are joined on all sections;
larger ones on the first ``SECTIONS`` unless told otherwise, which misses a pair exactly at the
threshold with a chance below 2e-8, and more similar pairs far less often.
A section without shingles says nothing about a set, so sets that have one are
joined on their smallest shingles instead: similar sets have one of them in
common.

Sets of up to ``SHORT`` shingles are joined on what is left of them without the
few shingles that a similar set can lack.  Such a core tells how similar the
sets around it are, so a group of any size is linked without comparing pairs.

Copies and near-copies come in groups of any size.  Equal sets are joined as
one; each set is compared with its most frequent partner first, then with its
closest one, and with all others only if that left them unconnected.  Large
groups are compared in blocks, which are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, written
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import constants, mix, shingle_sets, slices

#: Sections that a set is joined on in each of its two size bands.
SECTIONS = 40
#: Empty sections only matter where there are few sections to agree in.
FEW_SECTIONS = 24
#: Shingles of sets that are joined on their cores.
SHORT = 11
#: Members of a section's group that one task compares with as many others; larger groups are cut into blocks.
GROUP = 4096
#: Few shingles fall on the same bit of a sketch this long, so sketches of dissimilar sets differ clearly.
SKETCH_BITS = 4


@lru_cache(maxsize=None)
def _places(sections: int) -> np.ndarray:
    return constants(sections + 1, 7000)


class Bands:
    """Size bands such that similar sets lie in the same or in neighbouring bands."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        lower = [1]
        while lower[-1] < largest:
            lower.append(lower[-1] * 100 // percent + 1)
        self.lower = np.array(lower)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.lower, size, side="right")) - 1

    def sections(self, band: int) -> int:
        """One more than the shingles in which two similar sets of the band can differ."""
        return self.most_apart(2 * (int(self.lower[band + 1]) - 1)) + 1

    def most_apart(self, sizes: int) -> int:
        """Largest symmetric difference of similar sets whose sizes add up to ``sizes``."""
        return sizes * (100 - self.percent) // (100 + self.percent)


def section_keys(shingles: np.ndarray, bands: Bands, sections: int | None = SECTIONS) -> np.ndarray:
    """The set's first ``sections`` sections, or all, as join keys in its own size band and in the next one."""
    own, out = bands.of(len(shingles)), []
    for band in (own, own + 1):
        count = bands.sections(band)
        used = min(count, sections or count)
        places = _places(1 << used.bit_length())
        # The sorted hashes are cut at equal steps of the hash range.
        edges = np.array([i * (1 << 64) // count for i in range(used)] + [min(used * (1 << 64) // count, (1 << 64) - 1)],
                         dtype=np.uint64)
        cuts = np.searchsorted(shingles, edges)
        if used == count:
            cuts[-1] = len(shingles)
        filled = cuts[1:] > cuts[:-1]
        parity = np.zeros(used, dtype=np.uint64)
        if filled.any():
            parity[filled] = np.bitwise_xor.reduceat(shingles[:cuts[-1]], cuts[:-1][filled])
        out.append(mix(parity + places[1:used + 1] * np.uint64(2 * band + 1))[filled])
        if count <= FEW_SECTIONS and not filled.all():
            # Similar sets lack so few of each other's shingles that one of these is in both.
            smallest = shingles[:len(shingles) * (100 - bands.percent) // 100 + 1]
            out.append(mix(smallest + places[:1] * np.uint64(2 * band + 1)))
    return np.concatenate(out)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """At least ``SKETCH_BITS`` per shingle, each flipped by every shingle that falls on it."""
    bits = 64
    while bits < SKETCH_BITS * len(shingles):
        bits *= 2
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """A longer sketch reduced to ``words`` 64-bit words, as if it had been made with them."""
    while sketch.shape[-1] > words:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def set_mark(shingles: np.ndarray) -> int:
    """A 64-bit number for a whole set."""
    both = np.array([np.bitwise_xor.reduce(shingles), np.add.reduce(shingles) + np.uint64(len(shingles))], dtype=np.uint64)
    return int(mix(both[:1] + mix(both[1:]))[0].view(np.int64))


def core_marks(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """Numbers for what is left of a short set without 0, 1, 2... shingles, as far as a similar set can lack them."""
    size, out = len(shingles), []
    if size > SHORT:
        return out
    for lacking in range(size * (100 - percent) // 100 + 1):
        rest = shingles[np.array(list(combinations(range(size), size - lacking)))]
        sums = np.add.reduce(rest, axis=1) + np.uint64(size - lacking)
        out.append(mix(np.bitwise_xor.reduce(rest, axis=1) + mix(sums)))
    return out


def _sets(docs: DataFrame, bands: Bands, width: int, sections: int | None) -> DataFrame:
    """Per row of ``docs`` (id, text): ``id, size, node, keys, cores, sketch``; ``node`` stands for the shingle set."""
    def keys(shingles: np.ndarray) -> np.ndarray:
        # Cores link all sets that are similar to a very short one.
        alone = len(shingles) * 100 // bands.percent <= SHORT
        return shingles[:0] if alone else section_keys(shingles, bands, sections)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in slices(texts):
                found = list(shingle_sets(texts[first:last], width))
                some = [len(s) > 0 for s in found]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last],
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array([set_mark(s) if ok else None for s, ok in zip(found, some)], pa.int64()),
                    pa.array([keys(s).view(np.int64) if ok else None for s, ok in zip(found, some)], pa.list_(pa.int64())),
                    pa.array([[c.view(np.int64) for c in core_marks(s, bands.percent)] if ok else None
                              for s, ok in zip(found, some)], pa.list_(pa.list_(pa.int64()))),
                    pa.array([parity_sketch(s).view(np.int64) if ok else None for s, ok in zip(found, some)],
                             pa.list_(pa.int64())),
                ], ["id", "size", "node", "keys", "cores", "sketch"])

    return docs.mapInArrow(sets, f"id {docs.dtypes[0][1]}, size long, node long, keys array<long>, "
                                 "cores array<array<long>>, sketch array<long>")


def _core_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of similar short sets that connect all of them.

    Two sets with a core in common are similar if they hold few enough other
    shingles.  If any two are, both are similar to the set with the fewest.
    """
    cores = (nodes.select("node", "size", F.posexplode("cores").alias("more", "cores"))
             .select("node", (F.col("size") - F.col("more")).alias("common"), "more", F.explode("cores").alias("core")))
    least = (cores.groupBy("core").agg(F.min(F.struct("more", "node")).alias("least"), F.count("*").alias("n"))
             .where("n > 1").select("core", "least"))
    similar = 100 * F.col("common") >= percent * (F.col("common") + F.col("more") + F.col("least.more"))
    return (cores.join(least, "core").where(similar & (F.col("node") != F.col("least.node")))
            .select(F.col("least.node").alias("a"), F.col("node").alias("b")).distinct())


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared on all their shingles."""
    likely = written(pairs, "likely-pairs")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first, last in slices(texts):
                found = list(shingle_sets(texts[first:last], width))
                yield pa.RecordBatch.from_arrays([pa.array([set_mark(s) for s in found], pa.int64()),
                                                  pa.array([s.tobytes() for s in found], pa.binary())], ["node", "shingles"])

    wanted = nodes.join(likely.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    texts = docs.join(wanted, "id", "left_semi").select("text")
    sets = written(texts.mapInArrow(shingled, "node long, shingles binary")
                   .groupBy("node").agg(F.first("shingles").alias("shingles")), "likely-sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                merged = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    compared = (likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return compared.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """``nodes, roots, asks, answers, open, sizes, sketches`` of each run of rows with the same key.

    Sketches are folded to equal length.
    """
    def packed(group):
        *columns, sketches = zip(*group)
        words = min(map(len, sketches))
        return *map(np.array, columns), np.stack([fold(np.array(s, dtype=np.int64).view(np.uint64), words) for s in sketches])

    key, group = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != key:
                if len(group) > 1:
                    yield packed(group)
                key, group = row[0], []
            group.append(row[1:])
    if len(group) > 1:
        yield packed(group)


def _close(i: int, others: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``others`` that can be similar to member ``i``, and the places in which their sketches differ from its own."""
    apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
    close = apart * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)
    return others[close], apart[close]


def _blocks(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members (key, node, root) of groups in several components, dealt into blocks that are compared on their own.

    Members outside the group's largest component are ``open``.  Each of them
    meets every other member in one block, where it ``asks`` and the other
    ``answers``.  A group of up to ``GROUP`` members is a single block.
    """
    counts = members.groupBy("key", "root").agg(F.count("*").alias("n"))
    groups = (counts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest"))
              .where("largest.n < n").select(
                  "key", F.col("largest.root").alias("largest"), F.ceil(F.col("n") / GROUP).alias("columns"),
                  F.ceil((F.col("n") - F.col("largest.n")) / GROUP).alias("rows")))
    row, column = F.pmod(F.xxhash64("node", F.lit(1)), "rows"), F.pmod(F.xxhash64("node", F.lit(2)), "columns")
    placed = members.join(groups, "key").select(
        "key", "node", "root", "rows", "columns", (F.col("root") != F.col("largest")).alias("open"),
        row.alias("row"), column.alias("column"))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.col("row") * F.col("columns") + c)
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("columns") + F.col("column"))
    dealt = placed.withColumn("block", F.explode(F.when(F.col("open"), F.array_union(across, down)).otherwise(down)))
    asks = F.col("open") & (F.floor(F.col("block") / F.col("columns")) == F.col("row"))
    answers = F.col("block") % F.col("columns") == F.col("column")
    return (dealt.select(F.xxhash64("key", "block").alias("key"), "node", "root", asks.alias("asks"), answers.alias("answers"), "open")
            .join(sketches, "node").select("key", "node", "root", "asks", "answers", "open", "size", "sketch")
            .repartition("key").sortWithinPartitions("key", "node"))


def _nearest_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """For each node outside its group's largest component, the closest member of another component.

    A member of the largest component is preferred, so that one round connects
    nearly all of a large group with a number of pairs that grows with its size.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, roots, asks, answers, is_open, sizes, sketches in _groups(batches):
            found = []
            for i in np.flatnonzero(asks):
                others, apart = _close(i, np.flatnonzero(answers & (roots != roots[i])), sizes, sketches, percent)
                if len(others):
                    rank = apart / (sizes[others] + sizes[i]) + is_open[others]
                    found.append((nodes[i], rank.min(), nodes[others[rank.argmin()]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "rank", "other"])

    nearest = (blocks.mapInArrow(pairs, "node long, rank double, other long")
               .groupBy("node").agg(F.min(F.struct("rank", "other"))["other"].alias("other")))
    return nearest.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _open_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs within a group that are not connected yet and whose sketches are close enough."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, roots, asks, answers, is_open, sizes, sketches in _groups(batches):
            for i in np.flatnonzero(asks):
                # Of two open members, the smaller one asks.
                others = np.flatnonzero(answers & (roots != roots[i]) & (~is_open | (nodes > nodes[i])))
                close, _ = _close(i, others, sizes, sketches, percent)
                if len(close):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.minimum(nodes[i], nodes[close])), pa.array(np.maximum(nodes[i], nodes[close]))], ["a", "b"])

    return blocks.mapInArrow(pairs, "a long, b long").distinct()


def _linked(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root`` after the components at both ends of each link have become one."""
    ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
    upper = connected_components(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return written(roots.join(upper.toDF("root", "top"), "root", "left")
                   .select("node", F.coalesce("top", "root").alias("root")), "set-roots")


def _still_open(members: DataFrame) -> DataFrame:
    """The members (key, node, root) of groups that are in more than one component."""
    groups = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return members.join(groups.where("low < high").select("key"), "key").select("key", "node", "root")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, width: int = 5, sections: int | None = SECTIONS) -> DataFrame:
    """Per row of ``docs``: ``id, size, component``.

    ``size`` is the number of distinct shingles of ``width`` words (a shorter
    text is one shingle, one without words has none).  Rows are linked when
    ``percent`` of all shingles of both are common; ``component`` is the
    smallest id that can be reached.  A row without words is its own component
    and so is one with a null id, whose component is null.  With ``sections``
    None, sets of any size are joined on all their sections and no pair can be
    missed, for more keys per document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bands = Bands(percent)
    sets = written(_sets(docs, bands, width, sections).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")

    # Equal sets are one node, which the row with the smallest id stands for.
    linkable = sets.where("node is not null and id is not null")
    first = linkable.groupBy("node").agg(F.min(F.struct("id", "row")).alias("first")).select("first.row")
    nodes = written(sets.join(first, "row", "left_semi"), "shingle-nodes")

    sections = nodes.select("node", F.explode("keys").alias("key"))
    shared = sections.groupBy("key").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last")
    members = written(sections.join(shared.select("key", "lead"), "key"), "shared-sections")

    # First each node with the one that leads most of its sections: this connects most of what is similar.
    leads = (members.where("node <> lead").repartition("node").groupBy("node", "lead").count()
             .groupBy("node").agg(F.max(F.struct("count", "lead"))["lead"].alias("lead")))
    led = _verified(leads.toDF("b", "a").select("a", "b"), nodes, docs, percent, width)
    tree = connected_components(led.union(_core_links(nodes, percent)))

    # Then the members of sections that this left apart, each with the closest one of another component.
    roots = written(nodes.select("node").join(tree, "node", "left").select("node", F.coalesce("root", "node").alias("root")),
                    "set-roots")
    apart = written(_still_open(members.join(roots, "node")), "open-sections")
    sketches = nodes.select("node", "size", "sketch")
    nearest = _nearest_pairs(_blocks(apart, sketches), percent)
    roots = _linked(roots, _verified(nearest, nodes, docs, percent, width))

    # Last, every pair that is still in different components and close enough.
    rest = written(_still_open(apart.drop("root").join(roots, "node")), "open-sections")
    roots = _linked(roots, _verified(_open_pairs(_blocks(rest, sketches), percent), nodes, docs, percent, width))

    rooted = nodes.select("node", "id").join(roots, "node")
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component"))
    found = rooted.join(smallest, "root").select("node", "component")
    return sets.select("id", "size", "node").join(found, "node", "left").select(
        "id", "size", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
