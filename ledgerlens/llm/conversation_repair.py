"""Cheapest repair of the role structure of conversations.

A repaired conversation has turns of a user and an assistant in alternation,
after an optional system turn, or none at all.  Turns are kept, given another
role, deleted or inserted at fixed prices: an edit distance to a regular
language, whose states are few.

The costs still to come differ little between states, so before every turn they
are one of a small number of vectors plus an offset.  The transitions between
these vectors are tabled for every possible block of ``BLOCK`` turns, and a
conversation is run through from its end with one look-up per block.  Its edits
are then read from the start, each block expanded backward once more; where
edits cost the same, the first letter in ASCII order wins.

Long conversations are cut into segments by turn number.  Only one byte per turn
and the current vector or state pass from one segment to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.common import written

BLOCK = 4
DELETE, NEW_ROLE, INSERT, COMPLETE = 4, 3, 3, 3
#: Turn numbers of a segment.
SEGMENT = 1024
#: States: nothing yet, after the system, after a user, after an assistant.
EXPECTED = ("user", "user", "assistant", "user")
FORWARD = (2, 2, 3, 2)
KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}
#: Roles count by their first letter: s, u, a, any other (which can't be kept).
#: Codes of turns: two per role (complete, truncated), and one for turns that must go.
MUST_GO = 8
CODES = 9
_SPACE = r"\x20\x09-\x0D"
#: Roles that may follow each other.
FOLLOWS = np.zeros((4, 4), dtype=bool)
FOLLOWS[[0, 1, 2], [1, 2, 1]] = True

Move = tuple[str, int, int, tuple[str | None, ...]]


class EditTables:
    """All cost vectors with their transitions, by turn and by block, and the best edits at each."""

    def __init__(self):
        self.vectors = [self._with_inserts([0, 99, 99, 0])]
        known, steps = {self.vectors[0]: 0}, []
        self.moves: dict[tuple[int, int, int], Move] = {}
        for number, after in enumerate(self.vectors):  # new vectors join the list on the way
            for code in range(CODES):
                before = self._with_inserts([min(cost + after[q] for _, cost, q, _ in self._edits(code, state)) for state in range(4)])
                for state in range(4):
                    self.moves[number, code, state] = self._best(before, after, code, state)
                vector = tuple(cost - min(before) for cost in before)
                if vector not in known:
                    known[vector] = len(self.vectors)
                    self.vectors.append(vector)
                steps.append(known[vector])
        one = blocks = np.array(steps).reshape(-1, CODES)
        for _ in range(BLOCK - 1):
            blocks = one[blocks].reshape(len(one), -1)  # with one more turn in front, as the lowest digit
        self.steps, self.blocks = one.tolist(), blocks.tolist()

    @staticmethod
    def _with_inserts(costs: list[int]) -> tuple[int, ...]:
        for _ in range(2):
            costs = [min(costs[q], INSERT + costs[FORWARD[q]]) for q in range(4)]
        return tuple(costs)

    @staticmethod
    def _edits(code: int, state: int) -> list[tuple[str, int, int, str | None]]:
        """What can be done to a turn: letter, cost, next state and new role."""
        found = [("D", DELETE, state, None)]
        if code != MUST_GO:
            role, missing = code // 2, COMPLETE * (code % 2)
            found.append(("R", NEW_ROLE + missing, FORWARD[state], EXPECTED[state]))
            if (state, role) in KEPT:
                found.append(("K", missing, KEPT[state, role], None))
        return found

    def _best(self, before: tuple[int, ...], after: tuple[int, ...], code: int, state: int) -> Move:
        """Letters, cost and next state of the first cheapest edits up to and with the turn, and a new role per letter."""
        letters, total, roles = "", 0, []
        while not letters or letters[-1] == "I":
            options = [e for e in self._edits(code, state) if e[1] + after[e[2]] == before[state]]
            if INSERT + before[FORWARD[state]] == before[state]:
                options.append(("I", INSERT, FORWARD[state], EXPECTED[state]))
            letter, cost, state, role = min(options, key=lambda e: e[0])
            letters, total, roles = letters + letter, total + cost, roles + [role]
        return letters, total, state, tuple(roles)

    def behind(self, codes: np.ndarray, after: int) -> list[int]:
        """The vectors behind each whole block, from the last one on, and in front of the first."""
        found = [after]
        for block in (codes[len(codes) % BLOCK:].reshape(-1, BLOCK) @ CODES ** np.arange(BLOCK))[::-1].tolist():
            found.append(self.blocks[found[-1]][block])
        return found

    def before(self, codes: np.ndarray, after: int) -> int:
        """The vector in front of all turns."""
        vector = self.behind(codes, after)[-1]
        for code in codes[:len(codes) % BLOCK][::-1].tolist():
            vector = self.steps[vector][code]
        return vector

    def trace(self, codes: np.ndarray, after: int, state: int) -> Iterator[Move]:
        """The best edits of each turn in order."""
        edges = [0, *range(len(codes) % BLOCK, len(codes) + 1, BLOCK)]
        for start, stop, vector in zip(edges[:-1], edges[1:], self.behind(codes, after)[::-1]):
            block, inside = codes[start:stop].tolist(), [vector]
            for code in block[:0:-1]:
                inside.append(self.steps[inside[-1]][code])
            for code, vector in zip(block, inside[::-1]):
                move = self.moves[vector, code, state]
                state = move[2]
                yield move


@lru_cache(maxsize=1)
def edit_tables() -> EditTables:
    return EditTables()


def _identified(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, turn, role, text`` with 128-bit hashes of the whole row (``row``) and of all but the turn (``said``)."""
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    said = [F.col("id").isNull(), F.col("id"), F.col("role"), F.col("text")]

    def both(*columns):
        return F.struct(*[F.xxhash64(F.lit(i), *columns).alias(f"h{i}") for i in (1, 2)])

    return rows.withColumns({"row": both(F.col("turn").isNull(), F.col("turn"), *said), "said": both(*said)})


def _segments(rows: DataFrame) -> DataFrame:
    """Per conversation and segment its turn numbers, its faults, and one entry per distinct row in order."""
    letter = F.substring("role", 1, 1)
    role = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    entries = rows.groupBy("id", "turn", "row", "said", role.alias("role"), (~F.col("text").rlike(f"[^{_SPACE}]")).alias("blank"),
                           (~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")).alias("open")).agg(F.count("*").alias("n"))
    first = entries.groupBy("said").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("first"))
    new = ~F.col("blank") & F.col("turn").eqNullSafe(F.col("first"))
    code = F.when(F.col("new"), 2 * F.col("role") + F.col("open").cast("int")).otherwise(MUST_GO)
    return (entries.join(first, "said").withColumn("new", new)
            .groupBy("id", F.floor(F.col("turn") / SEGMENT).alias("segment")).agg(
                F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"),
                F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
                F.sum(F.when(F.col("blank"), 0).otherwise(F.col("n") - F.col("new").cast("int"))).alias("duplicate"),
                F.sum((F.col("new") & F.col("open")).cast("long")).alias("truncated"),
                F.array_sort(F.collect_list(F.struct("turn", "role", "row", code.alias("code"), "n"))).alias("entries")))


def _turns(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Per segment of the batch: codes and roles of all turns, the turns that begin an entry, and the entries' hashes."""
    entries = batch.column("entries")
    for i in range(batch.num_rows):
        cell = entries[i].values
        copies = cell.field("n").to_numpy()
        starts = np.cumsum(copies) - copies
        codes = np.full(copies.sum(), MUST_GO)
        codes[starts] = cell.field("code").to_numpy()  # further copies of a row must go
        yield codes, np.repeat(cell.field("role").to_numpy(), copies), starts, cell.field("row")


def _from_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each segment the cost vector behind it (``after``); segments come from the last to the first."""
    tables, current, vector = edit_tables(), (), 0
    for batch in batches:
        after, last = [], []
        for key, (codes, *_) in zip(batch.column("id").to_pylist(), _turns(batch)):
            last.append((key,) != current)
            vector = 0 if last[-1] else vector
            current = (key,)
            after.append(vector)
            vector = tables.before(codes, vector)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after, pa.int32()), pa.array(last, pa.bool_())],
                                         [*batch.schema.names, "after", "last"])


def _from_the_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the edits of each segment; segments come from the first to the last."""
    tables, current, state, role = edit_tables(), (), 0, 0
    for batch in batches:
        found = []
        for key, after, last, (codes, roles, starts, rows) in zip(
                *(batch.column(c).to_pylist() for c in ("id", "after", "last")), _turns(batch)):
            if (key,) != current:
                current, state, illegal = (key,), 0, 0
            else:
                illegal = int(not FOLLOWS[role, roles[0]])
            illegal += int((~FOLLOWS[roles[:-1], roles[1:]]).sum())
            role = int(roles[-1])
            audit, cost, kept, entry = [], 0, [], dict(zip(starts.tolist(), range(len(starts))))
            for turn, (letters, price, state, new_roles) in enumerate(tables.trace(codes, after, state)):
                audit.append(letters)
                cost += price
                for letter, new_role in zip(letters, new_roles):
                    if letter != "D":
                        row = rows[entry[turn]].as_py() if letter != "I" else None
                        kept.append({"row": row, "role": new_role})
            while last and state in (1, 2):
                audit.append("I")
                cost += INSERT
                kept.append({"row": None, "role": EXPECTED[state]})
                state = FORWARD[state]
            found.append(("".join(audit), cost, illegal, kept))
        columns = zip(*found) if found else ([], [], [], [])
        kinds = pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct({"row": batch.schema.field("entries").type.value_type.field("row").type,
                                                                        "role": pa.string()}))
        passed = [c for c in batch.schema.names if c not in ("entries", "after", "last")]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in passed] + [pa.array(c, k) for c, k in zip(columns, kinds)],
                                         [*passed, "audit", "cost", "illegal", "kept"])


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns.

    The report has ``id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: turn numbers missing between the first and the last, turns by their
    first fault (no text, role and text seen before, no final ``.!?``),
    neighbours whose roles can't follow each other, and the cheapest repair, a
    letter per edit (Keep, new Role, Delete, Insert).  Blank and repeated turns
    must be deleted.

    Repaired turns are ``id, segment, place, role, text``, in this order;
    inserted ones have an empty text.  Turns without a number come first, those
    with the same number by role and a hash.  Null roles and texts are empty,
    null ids are one conversation.
    """
    rows = _identified(turns, id_col, turn_col, role_col, text_col)
    segments = _segments(rows)
    fields = ", ".join(f"{name} {kind}" for name, kind in segments.dtypes)
    backward = (segments.repartition("id").sortWithinPartitions("id", F.desc_nulls_last("segment"))
                .mapInArrow(_from_the_end, f"{fields}, after int, last boolean"))
    passed = ", ".join(f"{name} {kind}" for name, kind in segments.dtypes if name != "entries")
    traced = written(backward.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("segment")).mapInArrow(
        _from_the_start, f"{passed}, audit string, cost long, illegal long, kept array<struct<row: struct<h1: long, h2: long>, role: string>>"),
        "repaired-segments")

    report = traced.groupBy("id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.concat_ws("", F.array_sort(F.collect_list(F.struct("segment", "audit")))["audit"]).alias("audit"))

    kept = traced.select("id", "segment", F.posexplode("kept").alias("place", "turn")).select("id", "segment", "place", "turn.*")
    texts = rows.groupBy("row").agg(F.first(F.struct("role", "text")).alias("said"))
    said = kept.where("row is not null").join(texts, "row").select(
        "id", "segment", "place", F.coalesce("role", "said.role").alias("role"), "said.text")
    return report, said.unionByName(kept.where("row is null").select("id", "segment", "place", "role", F.lit("").alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``id, sha256`` of each conversation's lines ``role:text``; conversations stream through and are never held whole."""
    kind = to_arrow_type(repaired.schema["id"].dataType)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = (), None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text"))):
                line = f"{role}:{text}"
                if (key,) == current:
                    digest.update(f"\n{line}".encode())
                else:
                    done += [(*current, digest.hexdigest())] if current else []
                    current, digest = (key,), hashlib.sha256(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["id", "sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([digest.hexdigest()])], ["id", "sha256"])

    return (repaired.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("segment"), "place")
            .mapInArrow(digests, f"id {repaired.schema['id'].dataType.simpleString()}, sha256 string"))
