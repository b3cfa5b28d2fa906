from collections import defaultdict

import pytest

from ledgerlens.llm import mixing


def targets_by_hand(sizes, most=3):
    """Share the total by weight; take out sources above their limit until none is left above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in over or open_:
            out[s] = most * sizes[s] if over else unit * weight[s]
        left -= sum(out[s] for s in over)
        open_ -= over or open_
    return out


def check(rows, sizes, slack):
    by_source, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        by_source[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert by_source == sizes
    expected = targets_by_hand(sizes)
    for r in rows:
        assert r.target == pytest.approx(expected[r.source])
        assert r.source_size == sizes[r.source]
    for s, words in taken.items():
        assert abs(words - expected[s]) <= slack


def sizes_of(rows):
    out = defaultdict(int)
    for r in rows:
        out[r.source] += len((r.text or "").encode().split())
    return out


def test_documents(spark, tables, documents):
    rows = mixing.source_mix(spark, tables).collect()
    assert len(rows) == len(documents)
    check(rows, sizes_of(documents), slack=3 * 128)
    assert sorted(rows, key=repr) == sorted(mixing.source_mix(spark, tables).collect(), key=repr)


def test_odd_rows(odd_docs, no_docs):
    rows = mixing.mix_documents(odd_docs, mixing.rising_weights, block_words=8).collect()
    assert len(rows) == odd_docs.count()
    check(rows, sizes_of(odd_docs.collect()), slack=24)
    assert mixing.mix_documents(no_docs, mixing.rising_weights).count() == 0


def test_every_pass_takes_each_block_once(spark):
    targets = spark.createDataFrame([("a", 1000, 0, 2500.0)], "source string, source_size long, source_no int, target double")
    slots = mixing.mix_slots(targets, block_words=10, shard_slots=50).collect()
    assert len(slots) == 250 and len({s.shard for s in slots}) == 5
    for turn in (0, 1):
        assert sorted(s.block for s in slots if s.slot // 100 == turn) == list(range(100))
    assert len({s.block for s in slots if s.slot >= 200}) == 50


def test_passages_are_whole_blocks_of_the_documents(spark):
    # Made-up documents of 0 to 39 words in two sources.
    docs = spark.createDataFrame([(i, "w " * (i % 40), "ab"[i % 3 == 0]) for i in range(300)], "doc_id long, text string, source string")
    slots, taken = defaultdict(int), defaultdict(int)
    shards = defaultdict(set)
    for p in mixing.mix_passages(docs, mixing.rising_weights, block_words=50).collect():
        assert 0 <= p.first_word and 0 < p.words <= p.id % 40 - p.first_word
        slots[p.source, p.slot] += p.words
        taken[p.id] += p.words
        shards[p.source, p.slot].add(p.shard)
    rows = mixing.mix_documents(docs, mixing.rising_weights, block_words=50).collect()
    assert {r.id: r.taken for r in rows if r.taken} == taken
    assert all(len(s) == 1 for s in shards.values())
    # Only the last block of a source can be shorter.
    assert sum(words < 50 for words in slots.values()) <= 2 * 3 and max(slots.values()) == 50
