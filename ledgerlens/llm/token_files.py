"""Token ids in bit-packed files.

A file is a Parquet table of segments.  A segment holds the ids of whole
documents, each id in the fewest bits that the vocabulary needs, and the
offsets at which its documents begin.  Widths are fixed, so any range of ids
is unpacked with numpy without reading what stands before it.  Spark commits
the files, so a lost executor leaves neither gaps nor repeats.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_tokens import ByteTokens
from ledgerlens.llm.common import read_table
from ledgerlens.session import scratch_path

#: A segment is closed once it has this many ids.
SEGMENT_IDS = 1 << 16


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of every id, one after the other."""
    if width == 16:
        return ids.astype(">u2").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return np.packbits(bits).tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed segment, read from their own bytes only."""
    if width == 16:
        return np.frombuffer(packed, dtype=">u2", count=stop - start, offset=2 * start).astype(np.uint32)
    first = start * width // 8
    raw = np.frombuffer(packed, dtype=np.uint8, offset=first, count=-(-stop * width // 8) - first)
    skipped = start * width - 8 * first
    bits = np.unpackbits(raw)[skipped:skipped + (stop - start) * width].reshape(-1, width)
    padded = np.zeros((stop - start, 32), dtype=np.uint8)
    padded[:, 32 - width:] = bits
    return np.packbits(padded, axis=1).view(">u4").ravel().astype(np.uint32)


class Encoder:
    """Encodes texts as the tokenizers library does with a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer_json)
        self.width = max(1, (library.get_vocab_size() - 1).bit_length())
        try:
            self.encode = ByteTokens(tokenizer_json).encode
        except ValueError:
            self.encode = lambda text: library.encode(text, add_special_tokens=False).ids

    def __call__(self, text: str) -> bytes:
        """The ids of the text as little-endian 32-bit numbers."""
        return np.array(self.encode(text), dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending id order.

    A null text is empty and leaves only ``end_id``.  Null ids come first;
    rows that repeat an id are separate documents, ordered by text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        shard, number, ids, chunks, offsets = TaskContext.get().partitionId(), 0, [], [], [0]

        def segment() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(chunks), dtype="<u4")
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()),
                "width": pa.array([encode.width], pa.int32()), "n_tokens": pa.array([len(tokens)], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(kind)), "offsets": pa.array([offsets], pa.list_(pa.int64())),
                "packed": pa.array([pack(tokens, encode.width)], pa.binary())})

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py()) + end
                ids.append(doc_id)
                chunks.append(tokens)
                offsets.append(offsets[-1] + len(tokens) // 4)
                if offsets[-1] >= SEGMENT_IDS:
                    yield segment()
                    number, ids, chunks, offsets = number + 1, [], [], [0]
        if ids:
            yield segment()

    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(segments, f"shard int, segment int, width int, n_tokens long, doc_ids array<{kind}>, "
                           "offsets array<long>, packed binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path`` with ``start``, the number of ids in all segments before."""
    files = spark.read.parquet(path)
    sizes = files.select("shard", "segment", "n_tokens")
    # One row per file, then one per segment of a file.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = shards.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n_tokens")
    starts = (sizes.select("shard", "segment", inside.alias("inside")).join(before, "shard")
              .select("shard", "segment", (F.col("before") + F.col("inside")).alias("start")))
    return files.join(starts, ["shard", "segment"])


def document_tokens(segments: DataFrame, digest: bool = True) -> DataFrame:
    """Per document of ``segments``: ``id, start, n_tokens, ids_crc32``, and ``ids`` unless ``digest``."""
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["id", "start", "n_tokens", "ids_crc32"] + ["ids"] * (not digest)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, offsets, packed, width, start = (batch.column(i)[row].as_py() for i in range(5))
                tokens = [unpack(packed, width, a, b) for a, b in zip(offsets[:-1], offsets[1:])]
                out = [pa.array(doc_ids, batch.column(0).type.value_type),
                       pa.array(np.array(offsets[:-1]) + start, pa.int64()),
                       pa.array(np.diff(offsets), pa.int64()),
                       pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in tokens], pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    out + [pa.array([t.astype(np.int32) for t in tokens], pa.list_(pa.int32()))] * (not digest), names)

    return segments.select("doc_ids", "offsets", "packed", "width", "start").mapInArrow(
        unpacked, f"id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * (not digest))


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the 50k byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def tokenized_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read every document back from them."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_text(tokenizer_path))
    return document_tokens(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in the token files of the whole corpus, with their checksum."""
    return tokenized_documents(read_table(spark, tables_dir, "documents"))
