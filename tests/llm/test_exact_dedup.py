import hashlib
import string
from collections import defaultdict

from ledgerlens.llm import exact_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        ids.sort(key=lambda i: (i != keep, i is None, i))
        for n, i in enumerate(ids):
            out.append((i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_documents(spark, tables, documents):
    assert result(exact_dedup.exact_duplicates(spark, tables)) == groups_by_hand((d.doc_id, d.text) for d in documents)


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert result(exact_dedup.duplicate_groups(odd_docs)) == groups_by_hand(rows)


def test_frequent_text_is_spread_over_slices(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT_COPIES", 50)
    rows = [(i, "copied" if i % 3 else f"own {i}") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(exact_dedup.duplicate_groups(df)) == groups_by_hand(rows)


def test_no_rows(no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
