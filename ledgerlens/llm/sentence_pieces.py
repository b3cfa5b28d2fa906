"""SentencePiece encoding that knows where every piece comes from, and decoding.

Texts are normalised here, character by character, with the character map that
is compiled into the model: the longest mapped sequence at each place is
replaced.  Each normalised character keeps the source characters it stands for,
so every piece is projected back to a span of bytes of the original text.  The
library then splits the normalised text with its own normaliser switched off.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table
from ledgerlens.llm.shingles import slices

SPACE_MARK = "▁"
#: Characters that the library splits at a time; longer texts are cut where no piece can cross.
STRETCH = 1 << 18
#: Normalised words that a worker remembers.
REMEMBERED_WORDS = 100_000


def compiled_replacements(charsmap: bytes) -> dict[str, str]:
    """All sequences of a compiled character map and what replaces them.

    The map is a double-array trie over UTF-8 bytes, whose leaves point into a
    pool of strings that end in a null byte.
    """
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    pool = charsmap[4 + size:]
    labels = np.arange(256)

    def children(node: int) -> int:
        return node ^ int((units[node] >> 10) << ((units[node] & 512) >> 6))

    found, open_nodes = {}, [(b"", children(0))]
    while open_nodes:
        key, base = open_nodes.pop()
        places = base ^ labels
        inside = places < len(units)
        labelled = inside & (units[np.where(inside, places, 0)] & 0x800000FF == labels)
        for label in np.flatnonzero(labelled[1:]) + 1:
            node = base ^ int(label)
            longer, below = key + bytes([label]), children(node)
            if units[node] >> 8 & 1:
                start = int(units[below] & 0x7FFFFFFF)
                found[longer.decode()] = pool[start:pool.index(b"\0", start)].decode()
            open_nodes.append((longer, below))
    return found


class Normalizer:
    """A model's normalisation, with the source characters behind every normalised one."""

    def __init__(self, spec, fixed: tuple[str, ...] = ()):
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.tidy = spec.remove_extra_whitespaces
        self.replaced = compiled_replacements(spec.precompiled_charsmap) | {s: s for s in fixed}
        self.lengths: dict[str, list[int]] = {}
        for key in sorted(self.replaced, key=len, reverse=True):
            sizes = self.lengths.setdefault(key[0], [])
            if len(key) not in sizes:
                sizes.append(len(key))
        # Words are normalised on their own unless a mapped sequence runs on over a space.
        self.words = re.compile(r"(?s).+" if any(" " in key[1:] for key in self.replaced) else r"(?s) ?[^ ]+| ")
        self.word = lru_cache(REMEMBERED_WORDS)(self._word)

    def _word(self, word: str) -> tuple[str, np.ndarray, np.ndarray]:
        out, first, last, at = [], [], [], 0
        while at < len(word):
            size = next((n for n in self.lengths.get(word[at], ()) if word[at:at + n] in self.replaced), 0)
            new = self.replaced[word[at:at + size]] if size else word[at]
            size = size or 1
            out.append(new)
            first += [at] * len(new)
            last += [at + size] * len(new)
            at += size
        return "".join(out), np.array(first, dtype=np.int64), np.array(last, dtype=np.int64)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and the first and one past the last source character of each of its characters."""
        first = np.arange(len(text))
        last = first + 1
        if self.replaced and text:
            words, firsts, lasts, at = [], [], [], 0
            for word in self.words.findall(text):
                new, a, b = self.word(word)
                words.append(new)
                firsts.append(a + at)
                lasts.append(b + at)
                at += len(word)
            text, first, last = "".join(words), np.concatenate(firsts), np.concatenate(lasts)
        if self.tidy:
            # One space between words, none at the ends.
            kept = [m.span() for m in re.finditer(r"[^ ]+ ?", text.rstrip(" " + SPACE_MARK))]
            text = "".join(text[a:b] for a, b in kept)
            chosen = np.concatenate([np.arange(a, b) for a, b in kept] or [first[:0]])
            first, last = first[chosen], last[chosen]
        if text and self.prefix:
            text, first, last = self.prefix + text, np.append(first[:1], first), np.append(first[:1], last)
        return text, first, last


def byte_offsets(text: str) -> np.ndarray:
    """Where each character of ``text``, and its end, lies in UTF-8."""
    if text.isascii():
        return np.arange(len(text) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), dtype=np.int64)))


class PieceModel:
    """Encodes with spans and decodes, exactly as the library does with the same model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        plan = ModelProto.FromString(model)
        if plan.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark spaces behind words are not supported")
        pieces = [p.piece for p in plan.pieces]
        kinds = np.array([p.type for p in plan.pieces])
        self.normalize = Normalizer(plan.normalizer_spec, tuple(
            p for p, kind in zip(pieces, kinds) if kind == ModelProto.SentencePiece.USER_DEFINED))
        self.library = SentencePieceProcessor(model_proto=model)
        self.end_id = self.library.eos_id()
        plan.normalizer_spec.Clear()
        plan.normalizer_spec.add_dummy_prefix = plan.normalizer_spec.remove_extra_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=plan.SerializeToString())
        # Characters that begin in a piece: none in the later bytes of one.
        later = {f"<0x{b:02X}>" for b in range(0x80, 0xC0)}
        is_byte = kinds == ModelProto.SentencePiece.BYTE
        self.begun = np.array([int(p not in later) if b else len(p) for p, b in zip(pieces, is_byte)])
        self.unknown = None if is_byte.any() else self.library.unk_id()
        self.cuts = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)

    def _stretches(self, text: str) -> Iterator[str]:
        """The text in parts that begin with a space after another character, so that no piece crosses."""
        start = 0
        while self.cuts and len(text) - start > STRETCH:
            found = re.compile(f"[^ {SPACE_MARK}] ").search(text, start + STRETCH)
            if not found:
                break
            yield text[start:found.end() - 1]
            start = found.end() - 1
        yield text[start:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the span of bytes of ``text`` behind each: begins and ends.

        A piece spans every source character that it holds a part of, so the
        bytes of one character all span the whole character.  The space that
        the model puts in front has no source and an empty span.
        """
        plain, first, last = self.normalize(text)
        if not plain:
            none = np.zeros(0, dtype=np.int32)
            return none, none, none
        parts = self.splitter.encode_as_numpy(list(self._stretches(plain)))
        ids = np.concatenate(parts) if len(parts) > 1 else parts[0]
        begun = self.begun[ids]
        if self.unknown is not None and (ids == self.unknown).any():
            begun = np.array([len(p.surface) for part in self._stretches(plain) for p in self.splitter.encode_as_proto(part).pieces])
        ends = np.cumsum(begun)
        source = byte_offsets(text)
        return ids, source[first[ends - np.maximum(begun, 1)]].astype(np.int32), source[last[ends - 1]].astype(np.int32)


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    """One model per Python worker."""
    return PieceModel(model)


def model_bytes(path: str | None = None) -> bytes:
    """A model file; by default the 32k BPE one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  end: bool = True) -> DataFrame:
    """Per row of ``docs``: ``id, ids, begins, ends``, the pieces of its whole text and their byte spans.

    With ``end``, the model's end id follows, with an empty span at the end of
    the text.  A null text is empty.  Rows that repeat an id stay separate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in slices(texts, 1 << 20):
                found = []
                for text in texts[start:stop]:
                    ids, begins, ends = pieces.encode(text)
                    if end:
                        size = len(text.encode())
                        ids, begins, ends = np.append(ids, pieces.end_id), np.append(begins, size), np.append(ends, size)
                    found.append((ids, begins, ends))
                bounds = pa.array(np.cumsum([0] + [len(f[0]) for f in found]), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(c).astype(np.int32))) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *lists], ["id", "ids", "begins", "ends"])

    return rows.mapInArrow(encoded, f"id {rows.dtypes[0][1]}, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``encoded`` (id, ids): ``id, ids, text``, the ids as text again."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(shared.value).library
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [library.decode(ids.values.to_numpy().tolist()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = encoded.select("id", "ids")
    return rows.mapInArrow(decoded, f"id {rows.dtypes[0][1]}, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's pieces, and a digest of the text decoded from them."""
    model = model_bytes()
    pieces = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents"), model), model)
    return pieces.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))
