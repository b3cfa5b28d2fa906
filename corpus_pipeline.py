"""From raw documents to a mixed, tokenised training corpus.

Every stage takes the documents that the stage before it kept.  Its result is
written as a table in the shared checkpoint folder and read again, so a lost
executor never costs more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, mixing, shingle_join, token_files
from ledgerlens.llm.common import read_table, written

#: Documents without a label whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; fill in missing labels.

    Null texts and texts without letters go, and so do those of no certain
    language that carry no label.
    """
    judged = language_id.identify(docs, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & ((F.col("score") >= LEAST_CERTAINTY) | F.col("lang").isNotNull())
    return judged.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat an id are one document and become one row.  Documents
    without an id are in no group and stay.
    """
    stays = (shingle_join.near_duplicates(docs).where("id = component").select(F.col("id").alias("doc_id")).distinct())
    named = docs.join(stays, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Documents without an id can't be told apart: all go if one of them does.
    """
    leaks = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(
        F.col("id").alias("leaked")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights.

    A document stands in the result as often as the mix takes its words: at
    most three times, and a fraction becomes a draw by its id.
    """
    mixed = mixing.mix_documents(docs, mixing.rising_weights)
    passes = mixed.groupBy(F.col("id").alias("mixed")).agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("passes"))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("passes") + draw).cast("int")
    return (docs.join(passes, docs["doc_id"].eqNullSafe(passes["mixed"]))
            .withColumn("passes", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; return where each document stands in them."""
    return token_files.tokenized_documents(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
