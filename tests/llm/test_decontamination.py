import os
import random
from difflib import SequenceMatcher

from ledgerlens.llm import decontamination

WORDS = [f"w{i}" for i in range(3000)]


def made_up(rng, n):
    return rng.choices(WORDS, k=n)


def test_documents(spark, tables, documents):
    """All documents that hold a whole item word for word; any others hold most of one."""
    items = spark.read.parquet(os.path.join(tables, "benchmark.parquet")).collect()
    texts = {d.doc_id: f" {' '.join((d.text or '').lower().split())} " for d in documents}
    expected = {(i, t.item_id) for i, text in texts.items() for t in items
                if t.text and f" {' '.join(t.text.lower().split())} " in text}
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, tables).collect()}
    assert expected and expected <= got
    wording = {t.item_id: t.text.lower().split() for t in items if t.text}
    for doc_id, item in got - expected:
        run = SequenceMatcher(None, texts[doc_id].split(), wording[item], autojunk=False).find_longest_match()
        assert run.size >= 12


def test_replaced_words_and_clean_texts(spark):
    rng = random.Random(4)
    items = {i: made_up(rng, 14 + i) for i in range(40)} | {90: ["just", "four", "rare", "words"], 91: [], 92: None}
    docs, expected = [], {}
    for i in range(40):
        passage = list(items[i])
        for at in range(3, len(passage), 7):
            passage[at] = "replaced"
        docs.append((i, " ".join(made_up(rng, rng.randrange(300)) + passage + made_up(rng, 200))))
        if sum(w != "replaced" for w in passage) >= 12:
            expected[i] = {i}
        docs.append((100 + i, " ".join(made_up(rng, 400) + items[i][:8] + made_up(rng, 50))))
    docs += [(200, "x JUST\nFour rare\twords y"), (201, "just four rare word"), (202, None), (203, ""), (None, "just four rare words"),
             (204, " ".join(items[20] + made_up(rng, 3) + items[21])), (204, " ".join(items[20]))]
    expected |= {200: {90}, None: {90}, 204: {20, 21}}
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame([(i, w and " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {}
    rows = decontamination.contaminated(df, tests).collect()
    for r in rows:
        got.setdefault(r.id, set()).add(r.item)
    assert got == expected
    assert {(r.item, r.matched) for r in rows if r.id == 204} == {(20, 34), (21, 35)}


def test_words_replaced_at_equal_steps(spark):
    """Made-up passages in which every third or fourth word, or two of every six, were replaced."""
    rng, docs = random.Random(6), []
    patterns = [(3, {2}), (4, {3}), (5, {4}), (6, {5}), (6, {4, 5}), (6, {3, 5})]
    items = [made_up(rng, 36) for _ in patterns]
    for i, (step, replaced) in enumerate(patterns):
        passage = ["replaced" if at % step in replaced else w for at, w in enumerate(items[i])]
        docs.append((i, " ".join(made_up(rng, 100) + passage + made_up(rng, 100))))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.id, r.item): r.matched for r in decontamination.contaminated(df, tests).collect()}
    assert got == {(0, 0): 24, (1, 1): 27, (2, 2): 29, (3, 3): 30, (4, 4): 24, (5, 5): 24}


def test_very_short_items_match_whole_texts_only(spark):
    docs = spark.createDataFrame([(i, f"the answer {i} is yes") for i in range(20)] + [(90, " YES\n"), (91, "is yes")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "yes"), (2, "is yes"), (3, "answer 7 is yes")], "item_id long, text string")
    got = {(r.id, r.item) for r in decontamination.contaminated(docs, tests).collect()}
    assert got == {(90, 1), (91, 2), (7, 3)}


def test_no_rows(spark, odd_docs, no_docs):
    tests = spark.createDataFrame([(1, "same text")], "item_id long, text string")
    assert decontamination.contaminated(no_docs, tests).count() == 0
    assert decontamination.contaminated(odd_docs, tests.where("false")).count() == 0
    assert {r.id for r in decontamination.contaminated(odd_docs, tests).collect()} == {3, 4, 5}
