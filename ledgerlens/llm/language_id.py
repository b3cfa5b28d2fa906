"""Language identification of whole texts.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial
logistic regression is trained on them with follow-the-regularised-leader
(FTRL-Proximal) and an elastic-net penalty, which leaves most weights at
exactly zero, and its probabilities are calibrated with a temperature.

Document frequencies are counted over all texts that may be learned from.  The
regression itself is fitted on a bounded number of texts per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table

#: Hash buckets of character n-grams of one to three characters.
BUCKETS = 1 << 15
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Characters featurised at a time, so that a very long text needs little memory.
_PIECE = 1 << 20
UNDETERMINED = "und"


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's n-grams per bucket; None for a text without letters.

    Letters are lower-cased; whatever stands between words counts as one space.
    """
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):
        return None
    letters = f" {letters} "
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(letters), _PIECE):
        piece = letters[start:start + _PIECE + 2]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        own = min(_PIECE, len(piece))
        total = np.zeros(len(codes), dtype=np.uint32)
        for n, factor in enumerate(_FACTORS):
            total = total[:len(codes) - n] + codes[n:] * factor
            hashed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(hashed[:own] >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts with letters."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    found += counts > 0
                    texts += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, BUCKETS)), pa.array(np.append(found[used], texts))], ["bucket", "texts"])

    total = np.zeros(BUCKETS + 1, dtype=np.int64)
    sums = docs.select("text").mapInArrow(partial, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts"))
    for bucket, texts in sums.collect():  # one row per bucket at most
        total[bucket] = texts
    return total[:-1], int(total[-1])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, inverse document frequencies, weights (bucket by language), bias and temperature."""
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability; ``und`` and 0 without letters."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        used = np.flatnonzero(counts)
        chances = softmax((features(counts[used], self.idf[used]) @ self.weights[used] + self.bias) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def features(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = counts * idf
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(samples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.001, passes: int = 4, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression; samples are (buckets, values, class)."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(rows):
        return np.where(np.abs(z[rows]) <= l1, 0.0,
                        -(z[rows] - np.sign(z[rows]) * l1) / ((beta + np.sqrt(n[rows])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(samples)):
            buckets, values, label = samples[i]
            rows, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(rows)
            error = softmax(x @ w)
            error[label] -= 1.0
            gradient = x[:, None] * error
            squared = gradient * gradient
            z[rows] += gradient - (np.sqrt(n[rows] + squared) - np.sqrt(n[rows])) / alpha * w
            n[rows] += squared
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on texts that the weights were not fitted on."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 10, 120)
    losses = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
          texts_per_language: int = 1500) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a label.

    Document frequencies come from all of them, weights from at most
    ``texts_per_language`` of each language, chosen by a hash of the text.  One
    in five of those calibrates the temperature instead.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        "text is not null and label is not null")
    found, texts = document_frequencies(rows)
    idf = np.log((1.0 + texts) / (1.0 + found)) + 1.0

    keyed = rows.withColumn("key", F.xxhash64("text"))
    sizes = keyed.groupBy("label").count()
    # About twice the wanted number by hash, then exactly the first ones: no sort over all rows.
    share = F.least(F.lit(1.0), F.lit(2.0 * texts_per_language + 100) / F.col("count"))
    near = keyed.join(F.broadcast(sizes), "label").where(
        F.pmod(F.xxhash64(F.lit(3), "key"), F.lit(1 << 30)) < share * (1 << 30))
    picked: dict[str, list] = {}
    for label, text, key in near.select("label", "text", "key").orderBy("key", "text").toLocalIterator():
        chosen = picked.setdefault(label, [])
        if len(chosen) < texts_per_language:
            counts = ngram_counts(text)
            if counts is not None:
                used = np.flatnonzero(counts)
                chosen.append((used.astype(np.int32), features(counts[used], idf[used]).astype(np.float32), key))
    languages = tuple(sorted(label for label, chosen in picked.items() if chosen))
    samples = [(used, values, number, key) for number, label in enumerate(languages) for used, values, key in picked[label]]
    fitting = [s[:3] for s in samples if s[3] % 5] or [s[:3] for s in samples]
    weights, bias = fit_ftrl(fitting, max(1, len(languages)))
    apart = [s for s in samples if s[3] % 5 == 0]
    logits = np.array([values @ weights[used] + bias for used, values, _, _ in apart])
    temperature = fit_temperature(logits, np.array([s[2] for s in apart], dtype=int))
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), bias, temperature)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of those names.

    A null text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    # Declared non-deterministic, so that a filter on the result doesn't predict every text a second time.
    once = predicted.asNondeterministic()
    return kept.withColumn("__predicted", once(F.col(text_col))).select(*kept.columns, "__predicted.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id, as text, modulo 4 is 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
