"""Find test passages in a corpus, also where single words were replaced.

Spaced seeds are fixed masks over neighbouring words that ignore some
positions, so a replaced word only spoils the seeds that look at it.  Seeds of
test items and of documents are joined by hash, and around every hit both
texts are compared word by word.

Documents are read once.  A filter of fixed size, filled with the seeds of the
test items, lets only regions with a likely hit leave the scan, whatever the
size of the corpus or of the test set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, written
from ledgerlens.llm.shingles import slices, text_words, window_hashes

#: Word positions that each seed looks at.  However replaced words repeat every three to six words, as long as they are
#: at most a third, one of the seeds passes between them.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8), (0, 1, 2, 6, 7, 8), (0, 1, 2, 4, 5, 6),
         (0, 1, 2, 3, 6, 7), (0, 1, 2, 4, 6, 7))
SPAN = 9
FILTER_BITS = 25
#: Words around a hit that are compared, on either side.
MARGIN = 40
#: Items with fewer words say too little to be found inside a text; only a text that is such an item as a whole holds it.
LEAST_WORDS = 4
#: What an equal word gives and a replaced one costs: a stretch with a third replaced still gains.
EQUAL, REPLACED = 1000, 1999


def _seeds(words: np.ndarray, bounds: np.ndarray, short: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per mask its hash from every word on, whether that stays in one text, and the text of every word.

    Items with fewer than ``SPAN`` words are looked for as a whole: ``short``
    lists their lengths.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for mask in SEEDS + tuple(tuple(range(n)) for n in short):
        hashes = window_hashes(words, mask)
        hashes ^= np.uint64(len(mask)) << np.uint64(56)
        inside = owner[:len(hashes)] == owner[max(mask):] if len(hashes) else np.zeros(0, dtype=bool)
        yield hashes, inside, owner


def _filter_places(hashes: np.ndarray) -> list[np.ndarray]:
    """Three bits of the filter for every hash."""
    return [(hashes >> np.uint64(s)) & np.uint64((1 << FILTER_BITS) - 1) for s in (0, 19, 38)]


def _items(tests: DataFrame) -> DataFrame:
    """Seeds of all test items: ``seed, item, at, words``; an item's words stand at its first seed only."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, bounds = text_words([text])
                short = (len(words),) if 0 < len(words) < SPAN else ()
                whole = len(SEEDS) if short else 0
                for number, (hashes, inside, _) in enumerate(_seeds(words, bounds, short)):
                    n = int(inside.sum())
                    if number < whole or not n:
                        continue
                    wording = [words.view(np.int64) if number == whole else None] + [None] * (n - 1)
                    yield pa.RecordBatch.from_pydict({
                        "seed": pa.array(hashes[inside].view(np.int64)), "item": pa.array([item] * n, batch.column(0).type),
                        "at": pa.array(np.flatnonzero(inside), pa.int32()),
                        "words": pa.array(wording, pa.list_(pa.int64()))})

    return tests.mapInArrow(seeds, f"seed long, item {tests.dtypes[0][1]}, at int, words array<long>")


def _filter(items: DataFrame) -> tuple[bytes, tuple[int, ...]]:
    """The seed filter and the lengths of short items."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            for places in _filter_places(batch.column(0).to_numpy().view(np.uint64)):
                table[places] = True
        yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(table).tobytes()], pa.binary())})

    total = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in items.select("seed").coalesce(8).mapInArrow(bits, "bits binary").toLocalIterator():
        total |= np.frombuffer(row.bits, dtype=np.uint8)
    short = items.where("words is not null").select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()
    return total.tobytes(), tuple(sorted(r.n for r in short))


def _regions(docs: DataFrame, seed_filter: bytes, short: tuple[int, ...]) -> DataFrame:
    """Parts of documents with likely hits: ``id, start, all_words, words, hits``.

    ``all_words`` is the length of the whole document; a hit is a seed and its position.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(shared.value, dtype=np.uint8)).view(bool)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in slices(texts):
                words, bounds = text_words(texts[first:last])
                at, seeds = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
                for hashes, inside, owner in _seeds(words, bounds, short):
                    likely = np.flatnonzero(inside & table[_filter_places(hashes)[0]])
                    likely = likely[np.logical_and.reduce([table[p] for p in _filter_places(hashes[likely])])]
                    at.append(likely)
                    seeds.append(hashes[likely])
                at, seeds = np.concatenate(at), np.concatenate(seeds)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                cuts = np.flatnonzero((np.diff(at) > MARGIN) | (np.diff(owner[at]) > 0)) + 1
                out = {k: [] for k in ("id", "start", "all_words", "words", "hits")}
                for places, found in zip(np.split(at, cuts), np.split(seeds, cuts)):
                    text = owner[places[0]]
                    a = max(bounds[text], places[0] - MARGIN)
                    b = min(bounds[text + 1], places[-1] + SPAN + MARGIN)
                    out["id"].append(ids[first + text])
                    out["start"].append(a - bounds[text])
                    out["all_words"].append(bounds[text + 1] - bounds[text])
                    out["words"].append(words[a:b].view(np.int64))
                    out["hits"].append([{"seed": s, "at": p} for s, p in zip(found.view(np.int64).tolist(), (places - a).tolist())])
                yield pa.RecordBatch.from_arrays([
                    pa.array(out["id"], batch.column(0).type), pa.array(out["start"], pa.int64()),
                    pa.array(out["all_words"], pa.int64()),
                    pa.array(out["words"], pa.list_(pa.int64())),
                    pa.array(out["hits"], pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))], list(out))

    return docs.mapInArrow(scan, f"id {docs.dtypes[0][1]}, start long, all_words long, words array<long>, "
                                 "hits array<struct<seed: long, at: int>>")


def overlap(text: Column, item: Column) -> Column:
    """Equal words in the best stretch of two aligned texts; at most a third of it is replaced."""
    same = F.zip_with(text, item, lambda a, b: a == b)
    state = F.struct(F.lit(0).alias("score"), F.lit(0).alias("equal"), F.lit(0).alias("best"))

    def step(s, equal):
        score = F.greatest(s["score"] + F.when(equal, EQUAL).otherwise(-REPLACED), F.lit(0))
        count = F.when(score > 0, s["equal"] + F.when(equal, 1).otherwise(0)).otherwise(0)
        return F.struct(score.alias("score"), count.alias("equal"), F.greatest(s["best"], count).alias("best"))

    return F.aggregate(same, state, step, lambda s: s["best"])


def contaminated(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Pairs of documents and test items that share a passage: ``id, item, start, matched``.

    A passage counts when at least ``min_words`` words are equal (all words of
    a shorter item) in a stretch where at most a third was replaced.  An item of
    fewer than ``LEAST_WORDS`` words only counts where it is the whole text.
    ``matched`` is the largest number of equal words, ``start`` the word of the
    document where the compared stretch begins.  Null and empty texts match nothing.
    Rows that repeat an id are one document in the result.
    """
    tests = tests.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    items = written(_items(tests), "test-seeds")
    regions = written(_regions(docs, *_filter(items)).withColumn("region", F.monotonically_increasing_id()), "likely-hits")
    hits = regions.select("region", F.explode("hits").alias("hit")).select(
        "region", F.col("hit.seed").alias("seed"), F.col("hit.at").alias("text_at"))
    # One comparison per region and way to lay the item along it; the words follow once these are few.
    ways = (hits.join(items.select("seed", "item", "at"), "seed")
            .select("region", "item", (F.col("text_at") - F.col("at")).alias("shift")).distinct())
    wordings = items.where("words is not null").dropDuplicates(["item", "words"]).select("item", "words")
    aligned = (ways.join(regions.select("region", "id", "start", "all_words", F.col("words").alias("text")), "region")
               .join(wordings, "item")
               .where((F.size("words") >= LEAST_WORDS) | (F.size("words") == F.col("all_words"))))
    left, right = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("text") - left, F.size("words") - right)
    matched = aligned.select(
        "id", "item", (F.col("start") + left).alias("start"), F.size("words").alias("item_words"),
        F.slice("text", left + 1, length).alias("a"), F.slice("words", right + 1, length).alias("b"),
    ).withColumn("matched", overlap(F.col("a"), F.col("b"))).where(
        F.col("matched") >= F.least(F.lit(min_words), F.col("item_words")))
    best = F.max(F.struct("matched", (-F.col("start")).alias("before")))
    return matched.groupBy("id", "item").agg(best.alias("best")).select(
        "id", "item", (-F.col("best.before")).alias("start"), "best.matched")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    found = contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"),
                        "matched", F.col("start").alias("first_word"))
