import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.common import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
        assert docs.columns == COLUMNS
        counts.append(docs.count())
    assert counts[1] >= 0.98 * counts[0] and counts[1] >= counts[2] >= counts[3] >= 0.6 * counts[0]
    repeats = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert max(repeats.values()) <= 3
    tokens = corpus_pipeline.write_tokens(spark, docs, folder).collect()
    assert Counter(r.doc_id for r in tokens) == repeats
    assert sum(r.n_tokens for r in tokens) == max(r.start + r.n_tokens for r in tokens)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_odd_rows(spark, odd_docs, no_docs, data_root, stage):
    folder = os.path.join(data_root, "sf0.001")
    for docs in (odd_docs, no_docs):
        docs = docs.drop("lang").withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("source")))
        rows = stage(spark, docs, folder).collect()
        if docs.isEmpty():
            assert not rows
        elif stage is corpus_pipeline.drop_near_duplicates:
            kept = Counter(r.doc_id for r in rows)
            assert kept == {None: 2, 1: 1, 2: 1, 3: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 1}
        elif stage is corpus_pipeline.remove_benchmark_passages:
            assert len(rows) == odd_docs.count()
