import zlib

import numpy as np

from ledgerlens.llm import language_id


def test_held_out_accuracy(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = language_id.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in truth}
    apart = [r for r in rows if r.held_out]
    right = sum(r.lang_pred == truth[r.doc_id] for r in apart)
    assert right / len(apart) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    # Calibrated: the mean probability is close to the share of right answers.
    assert abs(np.mean([r.score for r in apart]) - right / len(apart)) < 0.05


def test_odd_rows(odd_docs, no_docs):
    model = language_id.train(odd_docs.withColumn("lang", odd_docs.source))
    assert set(model.languages) <= {"a", "b", "c", "\U0001f600"}
    rows = language_id.identify(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.lang_pred, r.score) == ("und", 0.0)
        else:
            assert r.lang_pred in model.languages
    untrained = language_id.train(no_docs.withColumn("lang", no_docs.source))
    assert {r.lang_pred for r in language_id.identify(odd_docs, untrained).collect()} == {"und"}


def test_penalty_leaves_few_weights():
    rng = np.random.default_rng(1)
    samples = [(np.array([i % 2, 2 + rng.integers(50)]), np.array([0.9, 0.4]), i % 2) for i in range(300)]
    weights, _ = language_id.fit_ftrl(samples, 2, l1=1.0)
    assert 0 < np.count_nonzero(weights.any(axis=1)) < 20
    assert weights[0, 0] > 0 > weights[1, 0]


def test_long_text_is_counted_whole(monkeypatch):
    text = "añb cd " * 500
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "_PIECE", 97)
    assert (language_id.ngram_counts(text) == whole).all()
    assert language_id.ngram_counts("12 _ !") is None


def test_a_filter_on_the_language_predicts_once(spark):
    model = language_id.LanguageModel((), np.ones(language_id.BUCKETS), np.zeros((language_id.BUCKETS, 1)), np.zeros(1))
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    judged = language_id.identify(docs, model).where("lang_pred = 'und' or score > 0.5")
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert judged.count() == 1
