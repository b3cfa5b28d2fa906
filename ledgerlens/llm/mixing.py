"""Mix document sources to target weights, in words.

The words of each source are packed into blocks of fixed length, in a fixed
order.  The mix is a set of slots, each holding one block: a source gets as
many slots as its target asks for, every slot draws its output shard (so the
source counts of a shard are a multinomial draw, while each source's total
stays on target), and a keyed permutation of the block indexes says which
block a slot takes.  A source that is used more than once is permuted anew for
every pass, so no block is repeated before all others were taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, read_table, written

#: Buckets that the documents of one source are spread over for running word counts.
BUCKETS = 1024
#: Slots that one task makes from one row.
SLOTS_PER_ROW = 1 << 16
#: Primes above 2^31 with which block indexes are multiplied; larger than any number of blocks.
MULTIPLIERS = (2147483659, 2147483693, 2147483713, 2147483743, 2147483777, 2147483783, 2147483813)


def source_targets(sizes: DataFrame, weights, most_passes: int = 3) -> DataFrame:
    """Per source of ``sizes`` (source, size): ``source, source_size, source_no, target``.

    ``weights`` maps the column of source numbers (0, 1, ... by code point,
    null last) to weights.  Targets share the sum of all sizes by weight; none
    exceeds ``most_passes`` times its source's size, and what is cut off goes
    to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = (numbered.withColumn("weight", weights(F.col("source_no")).cast("double"))
               .withColumn("most", F.col("source_size") * F.lit(float(most_passes))))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levelled = weighed.withColumn("level", level)
    # The words per unit of weight at which the first source stays below its limit.
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                          F.struct((F.col("most") / F.col("weight")).alias("room"), "source_no", "level"))).over(everything)
    return levelled.select(
        "source", "source_size", "source_no",
        F.least("most", F.coalesce(common["level"] * F.col("weight"), F.col("most"))).alias("target"))


def mix_slots(targets: DataFrame, block_words: int, shard_slots: int = 4096, seed: int = 17) -> DataFrame:
    """The mix as slots: ``shard, source_no, slot, block``."""
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    plan = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), wanted.alias("wanted"),
        F.greatest(F.lit(1), F.ceil(F.sum(wanted).over(Window.partitionBy(F.lit(0))) / shard_slots)).alias("shards"))
    starts = (plan.where("wanted > 0")
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("wanted") - 1, F.lit(SLOTS_PER_ROW))))
              .repartition("source_no", "start"))
    slots = starts.withColumn("slot", F.explode(F.sequence(
        F.col("start"), F.least(F.col("wanted"), F.col("start") + SLOTS_PER_ROW) - 1)))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    keyed = F.xxhash64(F.lit(seed), "source_no", turn)
    factor = F.element_at(F.array(*[F.lit(p) for p in MULTIPLIERS]),
                          (F.pmod(keyed, F.lit(len(MULTIPLIERS))) + 1).cast("int"))
    block = F.pmod((F.col("slot") % F.col("blocks")) * factor + F.pmod(keyed, F.col("blocks")), F.col("blocks"))
    return slots.select(F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "slot"), F.col("shards")).alias("shard"),
                        "source_no", "slot", block.alias("block"))


def _laid_out(docs: DataFrame, weights, id_col: str, text_col: str, source_col: str, block_words: int,
              most_passes: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mix as passages of them.

    Passages have ``shard, source_no, slot, row, first_word, words``; ``row``
    stands for a document.
    """
    sizes = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")), "mix-sizes")
    targets = written(source_targets(sizes, weights, most_passes), "mix-targets")

    # Where each document's words start within its source.
    bucketed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
                .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS))))
    offsets = (bucketed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("before", F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket"))
                           - F.col("words")).drop("words"))
    inside = (Window.partitionBy("source_no", "bucket").orderBy("id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (bucketed.join(offsets, ["source_no", "bucket"])
              .withColumn("end", F.col("before") + F.sum("size").over(inside))
              .withColumn("start", F.col("end") - F.col("size")))

    parts = placed.where("size > 0").select("row", "source_no", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    # The number of slots grows with the input, which the planner can't see through their making.
    passages = parts.join(mix_slots(targets, block_words).hint("merge"), ["source_no", "block"]).select(
        "shard", "source_no", "slot", "row", (first - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("words"))
    return bucketed, passages


def mix_passages(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", block_words: int = 128, most_passes: int = 3) -> DataFrame:
    """The mix itself: ``shard, source, slot, id, first_word, words``.

    A slot of a source holds one block, which is made of passages of one or more
    documents: ``words`` words from ``first_word`` (0-based) on.  Slots of one
    shard belong into one output file.
    """
    rows, passages = _laid_out(docs, weights, id_col, text_col, source_col, block_words, most_passes)
    return passages.join(rows.select("row", "id", "source"), "row").select("shard", "source", "slot", "id", "first_word", "words")


def mix_documents(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", block_words: int = 128, most_passes: int = 3) -> DataFrame:
    """Per row of ``docs``: ``id, source, size, source_size, target, taken, first_shard``.

    ``size`` is the number of words of the text (null: 0) and ``taken`` the
    number of its words in the mix, repeats counted, at most ``most_passes``
    times ``size``; ``first_shard`` is the first shard that holds any, or null.
    A null source is a source of its own.  Repeated rows are mixed as separate
    documents.  The result depends on the rows alone.
    """
    rows, passages = _laid_out(docs, weights, id_col, text_col, source_col, block_words, most_passes)
    taken = passages.groupBy("row").agg(F.sum("words").alias("taken"), F.min("shard").alias("first_shard"))
    return (rows.join(taken, "row", "left")
            .select("id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_shard"))


def rising_weights(number):
    """Weights 1, 2, 3, 1, 2, 3, ... by source number."""
    return number % 3 + 1


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"), rising_weights)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "first_shard")
