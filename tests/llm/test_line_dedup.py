import hashlib
import string
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def by_hand(rows, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs
                or doc_id == max(i for i in holders[key(x)] if i is not None)]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=repr)


def test_documents(spark, tables, documents):
    got = result(line_dedup.repeated_lines(spark, tables))
    assert got == by_hand([(d.doc_id, d.text) for d in documents])
    assert sum(r[2] for r in got) > 0


def test_bitmaps_restore_the_kept_lines(spark):
    notice = "This made-up notice is repeated in many documents."
    rows = [(i, "\n".join([f"first {i}", f"  {notice.upper()}\r", notice, f"last {i}", notice])) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bitmaps = line_dedup.repeated_line_bitmaps(docs)
    assert {r.id: r.keep_runs for r in bitmaps.collect()} == {i: [1, 2, 1, 1] for i in range(5)}
    back = docs.join(bitmaps, docs.doc_id == bitmaps.id, "left").select(
        "doc_id", line_dedup.kept_lines(F.split("text", "\n"), F.col("keep_runs")).alias("kept"))
    assert {r.doc_id: r.kept for r in back.collect()} == {
        i: t.split("\n") if i == 5 else [f"first {i}", f"last {i}"] for i, t in rows}


def test_odd_rows(odd_docs, no_docs):
    assert line_dedup.repeated_line_bitmaps(no_docs).count() == 0
    # Lines of any length in two documents: null ids and repeated rows count once each.
    got = {r.id: r.keep_runs for r in line_dedup.repeated_line_bitmaps(odd_docs, min_chars=9, min_docs=2).collect()}
    assert got == {3: [0, 1], 4: [0, 1]}
