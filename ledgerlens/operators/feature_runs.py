"""Detector features kept per run, so that later runs can be compared with earlier ones.

A run is one table of features under a name of its own.  The vocabulary behind
its term weights is saved beside it; a later run may take over the vocabulary of
an earlier one, so that the weights of both mean the same.  Saving never replaces
an earlier run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import features, tfidf


def feature_rows(receipts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per receipt: id, split, the 26 numeric features, terms in code point order and their unit-length weights.

    A receipt without any known term has two empty lists.
    """
    found = features.detector_features(receipts).withColumn("found", tfidf.term_weights(F.col("text"), vocabulary))
    return found.select("id", "split", *features.DETECTOR_FEATURES, "found.terms",
                        F.transform("found.weights", lambda w: F.round(w, 6)).alias("weights"))


def _folder(store_dir: str, part: str, run: str) -> str:
    if not run or "/" in run or run.startswith("."):
        raise ValueError(f"not a run name: {run!r}")
    return os.path.join(store_dir, part, run)


def saved_vocabulary(spark: SparkSession, store_dir: str, run: str) -> DataFrame:
    return spark.read.parquet(_folder(store_dir, "vocabulary", run))


def saved_features(spark: SparkSession, store_dir: str, run: str) -> DataFrame:
    """The features that :func:`save_features` kept under ``run``."""
    return spark.read.parquet(_folder(store_dir, "features", run))


def save_features(receipts: DataFrame, store_dir: str, run: str, max_terms: int = 4000,
                  vocabulary_run: str | None = None) -> DataFrame:
    """Save the features of ``receipts`` under the name ``run`` and return them as saved.

    The vocabulary is fitted on the receipts of split 'train', or taken from
    ``vocabulary_run``.  A name that is already in use fails the job.
    """
    spark = receipts.sparkSession
    if vocabulary_run:
        vocabulary = saved_vocabulary(spark, store_dir, vocabulary_run)
    else:
        train = receipts.where("split = 'train'").select("id", "text")
        vocabulary = tfidf.fit_vocabulary(tfidf.term_counts(train), train, max_terms=max_terms)
    vocabulary.write.mode("errorifexists").parquet(_folder(store_dir, "vocabulary", run))
    rows = feature_rows(receipts, saved_vocabulary(spark, store_dir, run))
    rows.write.mode("errorifexists").parquet(_folder(store_dir, "features", run))
    return saved_features(spark, store_dir, run)
