import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import shingle_join
from ledgerlens.llm.components import connected_components


def shingles_by_hand(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components_by_hand(rows):
    """Every pair with a common shingle is compared."""
    sets, parent, holders = [shingles_by_hand(t) for _, t in rows], list(range(len(rows))), defaultdict(list)

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, s in enumerate(sets):
        common = defaultdict(int)
        for x in s:
            for j in holders[x]:
                common[j] += 1
            if rows[i][0] is not None:
                holders[x].append(i)
        for j, n in common.items():
            if rows[i][0] is not None and 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    smallest = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)].append(doc_id)
    return sorted(((doc_id, len(sets[i]), None if doc_id is None else min(smallest[root(i)]))
                   for i, (doc_id, _) in enumerate(rows)), key=repr)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def edited(rng, words, share):
    return [w if rng.random() > share else f"new{rng.randrange(10 ** 6)}" for w in words]


def near_copies(seed, notice=True):
    """Made-up texts of 1 to 600 words with edits around the threshold, many under one common notice."""
    rng, rows = random.Random(seed), []
    common = [f"notice{i}" for i in range(30)]
    for _ in range(120):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((1, 3, 4, 6, 9, 14, 25, 60, 150, 600)))]
        for _ in range(rng.choice((1, 2, 2, 3, 8))):
            words = edited(rng, base, rng.choice((0, .01, .02, .03, .04, .05)))
            rows.append((len(rows), " ".join((common if notice and rng.random() < .5 else []) + words)))
    return rows


def test_documents(spark, tables, documents):
    assert result(shingle_join.document_components(spark, tables)) == components_by_hand([(d.doc_id, d.text) for d in documents])


@pytest.mark.parametrize("group", [4096, 20])
def test_edits_around_the_threshold(spark, monkeypatch, group):
    monkeypatch.setattr(shingle_join, "GROUP", group)
    rows = near_copies(group)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(shingle_join.near_duplicates(df)) == components_by_hand(rows)


def test_links_in_groups_of_any_size(spark, monkeypatch):
    """Made-up short texts with a word appended, and variants of one text that are only similar to some others."""
    monkeypatch.setattr(shingle_join, "GROUP", 8)
    rng, texts = random.Random(5), []
    for _ in range(400):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice((7, 8, 9, 12, 15, 18)))]
        texts += [words, words + ["more"]]
    variant = [f"v{i}" for i in range(60)]
    for _ in range(150):
        texts.append(edited(rng, variant, rng.choice((.01, .02, .04))))
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(shingle_join.near_duplicates(df)) == components_by_hand(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert result(shingle_join.near_duplicates(odd_docs)) == components_by_hand(rows)
    assert shingle_join.near_duplicates(no_docs).count() == 0


def test_similar_sets_share_a_section():
    rng, bands = np.random.default_rng(2), shingle_join.Bands(75)
    for size in list(range(1, 140)) * 3:
        whole = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        lost = rng.permutation(len(whole))[:rng.integers(0, len(whole) // 4 + 1)]
        half = rng.integers(0, len(lost) + 1)
        a, b = np.delete(whole, lost[:half]), np.delete(whole, lost[half:])
        if len(a) and len(b) and 4 * (len(whole) - len(lost)) >= 3 * len(whole):
            assert set(shingle_join.section_keys(a, bands).tolist()) & set(shingle_join.section_keys(b, bands).tolist())
            words = min(len(shingle_join.parity_sketch(x)) for x in (a, b))
            x, y = (shingle_join.fold(shingle_join.parity_sketch(s), words) for s in (a, b))
            assert np.bitwise_count(x ^ y).sum() <= len(lost)


def test_connected_components(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, rng.randrange(1000, 1100)) for _ in range(80)]
    edges = chain + star + [(7, 7), (-3, 1000), (1000, 5), (300, 299)]
    rng.shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got[i] == 100 for i in range(101, 161)) and got[300] == 299
    assert got[5] == -3 and {got[b] for _, b in star} == {-3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_all_sections_of_long_texts(spark):
    rows = [(i, t) for i, t in near_copies(11, notice=False) if len(t.split()) > 100]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(shingle_join.near_duplicates(docs, sections=None)) == components_by_hand(rows)
