"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers cut the same bytes, so each gives a matrix of tokens by bytes.
The product of one with the other's transpose links the tokens whose bytes
overlap.  Where tokens of both end, the text falls into groups; the product of
the matrices of tokens by groups links all tokens of a group.  Matrices are kept
in compressed rows.

Link counts of the whole corpus are put together from blocks of documents.  A
block names each pair of token ids once, however many of its documents hold it,
so frequent pairs neither swell the shuffle nor make a hot key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_tokens import ByteTokens
from ledgerlens.llm.common import read_table, written
from ledgerlens.llm.sentence_pieces import SPACE_MARK, model_bytes
from ledgerlens.llm.shingles import slices
from ledgerlens.llm.token_files import tokenizer_text

#: Characters of the documents that form a block.
BLOCK = 1 << 21


class Rows(NamedTuple):
    """A sparse matrix in compressed rows; row ``i`` has ``columns[bounds[i]:bounds[i + 1]]``, each with value 1."""

    bounds: np.ndarray
    columns: np.ndarray


def row_products(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left`` times ``right``.

    Each row of the product is the sum of the rows of ``right`` that the row of
    ``left`` names.  Columns must ascend along them, so equal ones are neighbours.
    """
    sizes = np.diff(right.bounds)[left.columns]
    ends = np.cumsum(sizes)
    steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    columns = right.columns[np.repeat(right.bounds[left.columns], sizes) + steps]
    rows = np.repeat(np.repeat(np.arange(len(left.bounds) - 1), np.diff(left.bounds)), sizes)
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    first = np.flatnonzero(new)
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


class PieceTokens:
    """A SentencePiece model, which puts a space in front of a text by itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [(self.library.id_to_piece(i), self.library.is_byte(i)) for i in range(self.library.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE_MARK, " ").encode() for p, is_byte in pieces]

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text[1:])


class Side:
    """The tokens of several texts in a row."""

    def __init__(self, tokens: list[list[int]], sizes: np.ndarray):
        self.counts = np.array([len(t) for t in tokens], dtype=np.int64)
        self.ids = np.array([i for t in tokens for i in t], dtype=np.int64)
        self.sizes = sizes[self.ids]
        self.ends = np.cumsum(self.sizes)
        self.texts = np.repeat(np.arange(len(tokens)), self.counts)

    def by_bytes(self) -> Rows:
        total = self.ends[-1] if len(self.ends) else 0
        return Rows(np.append(0, self.ends), np.arange(total))

    def bytes_by_tokens(self) -> Rows:
        total = self.ends[-1] if len(self.ends) else 0
        return Rows(np.arange(total + 1), np.repeat(np.arange(len(self.ids)), self.sizes))

    def grouped(self, cuts: np.ndarray) -> Rows:
        """Groups by tokens, where groups end at ``cuts``."""
        return Rows(np.append(0, np.searchsorted(self.ends, cuts, side="right")), np.arange(len(self.ids)))


class Aligner:
    """Aligns the tokens of two tokenizers, ``a`` and ``b``."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = ByteTokens(tokenizer_json, special=False), PieceTokens(model)
        self.sizes = [np.array([len(b) for b in side.bytes_of]) for side in (self.a, self.b)]
        # How ids are written: within a group, and as the last ones of their side.
        self.names = [f"{i}{end}" for side, ends in ((self.a, ",|"), (self.b, ",;")) for end in ends for i in range(len(side.bytes_of))]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Both token lists of a text after a space; none unless both cover exactly its bytes."""
        if text:
            spaced = " " + text
            raw = spaced.encode()
            both = tuple(side.encode(spaced) for side in (self.a, self.b))
            if all(b"".join(map(side.bytes_of.__getitem__, ids)) == raw for side, ids in zip((self.a, self.b), both)):
                return both
        return [], []

    def __call__(self, texts: list[str]) -> tuple[Side, Side, np.ndarray]:
        """Tokens of the texts on both sides, and the bytes at which tokens of both end."""
        tokens = [self.tokens(text) for text in texts]
        a, b = (Side([t[i] for t in tokens], self.sizes[i]) for i in (0, 1))
        return a, b, np.intersect1d(a.ends, b.ends, assume_unique=True)

    def written_groups(self, a: Side, b: Side, cuts: np.ndarray) -> list[str]:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``."""
        groups = [side.grouped(cuts).bounds for side in (a, b)]
        names = []
        for side, bounds, sizes, start in zip((a, b), groups, self.sizes, (0, 2 * len(self.sizes[0]))):
            last = np.zeros(len(side.ids), dtype=np.int64)
            last[bounds[1:] - 1] = len(sizes)
            names.append(side.ids + last + start)
        # A group's tokens of ``a`` stand before its tokens of ``b``.
        merged = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        merged[np.arange(len(a.ids)) + np.repeat(groups[1][:-1], np.diff(groups[0]))] = names[0]
        merged[np.arange(len(b.ids)) + np.repeat(groups[0][1:], np.diff(groups[1]))] = names[1]
        bounds = np.cumsum(np.append(0, a.counts + b.counts))
        known = self.names.__getitem__
        return ["".join(map(known, merged[x:y].tolist()))[:-1] for x, y in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(tokenizer_json, model)


def token_links(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per pair of overlapping tokens: ``id, a_place, b_place, a, b, shared_bytes, group``.

    Places count a document's tokens from 0.  Texts that are null or empty, or
    that one of the tokenizers changes, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in slices(texts, BLOCK):
                a, b, cuts = align(texts[start:stop])
                i, j, together = row_products(a.by_bytes(), b.bytes_by_tokens())
                before = [np.cumsum(side.counts) - side.counts for side in (a, b)]
                group = np.searchsorted(cuts, a.ends[i])
                first = np.searchsorted(cuts, np.append(0, a.ends)[before[0]], side="right")
                text = a.texts[i]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[start:stop].take(pa.array(text)), pa.array(i - before[0][text]), pa.array(j - before[1][text]),
                    pa.array(a.ids[i]), pa.array(b.ids[j]), pa.array(together), pa.array(group - first[text])],
                    ["id", "a_place", "b_place", "a", "b", "shared_bytes", "group"])

    return rows.mapInArrow(linked, f"id {rows.dtypes[0][1]}, a_place long, b_place long, a long, b long, shared_bytes long, group long")


def _blocks(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Blocks of the rows (id, text), each with a matrix of its documents by the id pairs that they hold linked.

    ``bounds``, ``columns`` and ``times`` are the matrix in compressed rows,
    ``pairs`` names its columns and ``held`` counts the documents in each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))
    kind = docs.dtypes[0][1]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, key = aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in slices(texts, BLOCK):
                a, b, cuts = align(texts[start:stop])
                count = stop - start
                i, j, _ = row_products(a.by_bytes(), b.bytes_by_tokens())
                links = np.bincount(a.texts[i], minlength=count)
                # First distinct pairs within the block, then distinct ones within each document.
                pairs, columns = np.unique(a.ids[i] << 32 | b.ids[j], return_inverse=True)
                cells, times = np.unique(a.texts[i] * max(1, len(pairs)) + columns, return_counts=True)
                rows, columns = np.divmod(cells, max(1, len(pairs)))
                groups = align.written_groups(a, b, cuts)
                a_cuts = a.grouped(cuts).bounds
                columns_out = {
                    "ids": batch.column(0)[start:stop],
                    "n_a": pa.array(a.counts), "n_b": pa.array(b.counts),
                    "n_groups": pa.array(np.bincount(a.texts[a_cuts[1:] - 1], minlength=count)), "n_links": pa.array(links),
                    "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                    "bounds": pa.array(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)),
                    "columns": pa.array(columns.astype(np.int32)), "times": pa.array(times.astype(np.int32)),
                    "pairs": pa.array(pairs), "held": pa.array(np.bincount(columns, minlength=len(pairs))),
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key])] + [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns_out.values()],
                    ["block", *columns_out])
                key += 1

    return docs.mapInArrow(blocks, f"block long, ids array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                                   "n_links array<long>, groups_sha256 array<string>, bounds array<int>, columns array<int>, "
                                   "times array<int>, pairs array<long>, held array<long>")


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents hold the pair linked, and whether its first id has no more frequent link."""
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("p.*")
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("documents")))
    counts = written(counts, "pair-counts")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("documents").alias("highest"))
    return counts.join(highest, token == F.col("token")).select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def align_documents(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` how the tokens of its text align: ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A link is a pair of overlapping tokens.  Its count is the number of rows in
    ``docs`` that hold a link between the same ids; ``count_sum`` adds them up
    and ``n_best`` counts the links that are their ``a`` id's most frequent.
    Null and empty texts, and those that a tokenizer changes, have zeros and an
    empty digest.  Rows that repeat an id are separate documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = written(_blocks(rows, tokenizer_json, model), "alignment-blocks")
    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    # At most one row per block and pair comes together here.
    found = (places.join(_pair_counts(blocks), "pair").groupBy("block")
             .agg(F.collect_list(F.struct("place", "documents", "best")).alias("counts")))
    kind = rows.dtypes[0][1]
    passed = ["ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].values for name in batch.schema.names}
                columns, times, bounds = (cell[c].to_numpy() for c in ("columns", "times", "bounds"))
                totals = []
                for name in ("best", "documents"):
                    values = np.zeros(len(columns) and int(columns.max()) + 1, dtype=np.int64)
                    if cell["counts"] is not None:
                        values[cell["counts"].field("place").to_numpy()] = cell["counts"].field(name).to_numpy(zero_copy_only=False)
                    totals.append(np.diff(np.append(0, np.cumsum(values[columns] * times))[bounds]))
                yield pa.RecordBatch.from_arrays([cell[c] for c in passed] + [pa.array(t) for t in totals], ["id", *passed[1:], "n_best", "count_sum"])

    return blocks.select("block", *passed, "bounds", "columns", "times").join(found, "block", "left").drop("block").mapInArrow(
        summed, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How byte-level tokens and SentencePiece pieces of every document align."""
    return align_documents(read_table(spark, tables_dir, "documents"), tokenizer_text(), model_bytes()).select(
        F.col("id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
