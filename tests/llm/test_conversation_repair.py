import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pytest

from ledgerlens.llm import conversation_repair
from ledgerlens.llm.conversation_repair import conversation_digests, repair_conversations

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, letters and lines of the best repair, over all edits; ``rows`` are (role, text, fault)."""
    @lru_cache(maxsize=None)
    def best(at, said, inserts):
        options = []
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            options.append((0, "", ()))
        if at < len(rows):
            role, text, fault = rows[at]
            edits = [("D", 4, "", ())]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                edits.append(("K", more, role[:1] or " ", (f"{role}:{text}",)))
                edits += [("R", 3 + more, r, (f"{NAMES[r]}:{text}",)) for r in "ua"]
            for letter, cost, r, line in edits:
                if re.fullmatch("s?(ua)*u?", said + r):
                    total, letters, lines = best(at + 1, short(said + r), 0)
                    options.append((cost + total, letter + letters, line + lines))
        if inserts < 2:
            for r in "ua":
                if re.fullmatch("s?(ua)*u?", said + r):
                    total, letters, lines = best(at, short(said + r), inserts + 1)
                    options.append((3 + total, "I" + letters, (f"{NAMES[r]}:",) + lines))
        return min(options, default=(10 ** 9, "", ()))

    def short(said):
        return said[:1] * (said[:1] == "s") + "ua" + said[-1:] * said.endswith("u") if len(said) > 5 else said

    return best(0, "", 0)


def expected(rows):
    """A conversation's whole report from its (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, lines = cheapest(tuple((r, t, f) for (_, r, t), f in zip(rows, faults)))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum((x[1][:1] + y[1][:1]) not in ("su", "ua", "au") for x, y in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, count):
    """Invented chats with every kind of fault; turn numbers don't repeat but for identical rows."""
    rng = random.Random(seed)
    chats = {}
    for chat in range(count):
        rows, turn = [], rng.choice([0, 0, 5, -3])
        for _ in range(rng.choice([1, 2, 3, 5, 9, 14])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            rows += [(turn, role, rng.choice(["Fine.", "Why?", "cut off", "", " \n", "Yes! \t", f"Answer {turn}."]))] * rng.choice([1, 1, 1, 2])
            turn += rng.choice([1, 1, 1, 3])
        chats[chat] = rows
    return chats


def collected(spark, turns):
    report, repaired = repair_conversations(turns)
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    nothing = hashlib.sha256(b"").hexdigest()
    return {r.id: (*tuple(r)[1:], digests.get(r.id, nothing)) for r in report.collect()}


@pytest.mark.parametrize("segment", [1024, 4])
def test_made_up_chats(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    chats = made_up(segment, 150)
    rows = [(chat, *row) for chat, turns in chats.items() for row in turns]
    random.Random(1).shuffle(rows)
    got = collected(spark, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert got == {chat: expected(turns) for chat, turns in chats.items()}


def test_blocks_give_what_single_turns_give():
    tables = conversation_repair.edit_tables()
    codes = np.random.default_rng(5).integers(0, conversation_repair.CODES, 103)
    vector = 0
    for code in codes[::-1].tolist():
        vector = tables.steps[vector][code]
    assert tables.before(codes, 0) == vector and len(list(tables.trace(codes, 0, 0))) == 103
    assert tables.before(codes[:0], 3) == 3 and list(tables.trace(codes[:0], 3, 0)) == []


def test_odd_rows(spark):
    # Made up: null ids, turns, roles and texts, clashing columns and a long text.
    rows = [(None, None, None, None, 1), (None, 2, "user", "Hi.", 1), ("a", None, "user", "Hi.", 1), ("a", None, "user", "Hi.", 2),
            ("a", 1, "assistant", "x" * 300_000 + ".", 1), ("b", None, None, None, 1)]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string, id long")
    got = collected(spark, turns)
    assert got[None] == expected([(None, "", ""), (2, "user", "Hi.")])
    assert got["a"] == expected([(None, "user", "Hi."), (None, "user", "Hi."), (1, "assistant", "x" * 300_000 + ".")])
    assert got["b"] == expected([(None, "", "")])
    report, repaired = repair_conversations(turns.where("false"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
