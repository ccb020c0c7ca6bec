"""Toxicity scores from a sparse logistic regression.

A text's features are its distinct words, pairs of neighbours and pairs with one
word between them, hashed to buckets.  Beginnings of words count as words too, so
that one inflected form stands for the others.  The weights come from follow-the-regularized-
leader with a rate of its own for each bucket; its L1 penalty leaves most of them
at zero, so a model is small enough to go out with every task.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.workers import giving_back_memory

BUCKET_BITS = 20
# Labelled texts that the model is fitted to, about.
MAX_LABELLED = 20_000
# Words looked at together; a pair across the edge of two such stretches is still seen.
STRETCH = 1 << 20
REMEMBERED_WORDS = 300_000
# Lengths of the beginnings of words that are features.
STEM_LETTERS = range(3, 8)
LETTERS_ONLY = str.maketrans({c: " " for c in range(128) if not chr(c).isalpha()} | {c: chr(c).lower() for c in range(65, 91)})


class WordHashes(dict):
    """32-bit hashes of every word asked for, the whole word first, then its beginnings."""

    def __missing__(self, word: str) -> bytes:
        parts = [word, *(f"{word[:size]}-" for size in STEM_LETTERS if size < len(word))]
        self[word] = found = array("I", [zlib.crc32(p.encode("utf-8", "surrogatepass")) for p in parts]).tobytes()
        return found


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """The distinct buckets of a whole text's words, pairs and pairs with a gap, sorted."""
    words = text.translate(LETTERS_ONLY).split()
    if len(hashes) > REMEMBERED_WORDS:
        hashes.clear()
    found = [np.zeros(0, np.uint32)]
    for start in range(0, len(words), STRETCH):
        part = words[max(0, start - 2) : start + STRETCH]
        number = {word: i for i, word in enumerate(dict.fromkeys(part))}
        known = [hashes[word] for word in number]
        stems = np.frombuffer(b"".join(known), np.uint32)
        whole = stems[np.cumsum([0, *map(len, known[:-1])]) // 4]
        h = whole[np.fromiter(map(number.__getitem__, part), np.int64, len(part))]
        pair = (h[:-1] * np.uint32(0x9E3779B1)) ^ h[1:]
        gap = (h[:-2] * np.uint32(0x85EBCA6B)) ^ h[2:]
        mixed = np.concatenate([stems, pair, gap]) * np.uint32(0xC2B2AE35)
        found.append(np.unique(mixed >> np.uint32(32 - BUCKET_BITS)))
    return found[1] if len(found) == 2 else np.unique(np.concatenate(found))


def packed(found: np.ndarray) -> bytes:
    """Sorted buckets by the steps between them, which compress well."""
    return zlib.compress(np.diff(found, prepend=np.uint32(0)).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.uint32), dtype=np.uint32)


@dataclass
class ToxicityModel:
    """Buckets with a weight, sorted, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, found: np.ndarray) -> float:
        """How likely a text with these buckets is toxic."""
        at = np.searchsorted(found, self.buckets)
        held = found[np.minimum(at, len(found) - 1)] == self.buckets if len(found) else np.zeros(len(at), bool)
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[held].sum(), -35, 35))))


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 1.0, l1: float = 5.0, l2: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Follow the regularized leader over the texts, in a new order each time.

    ``z`` holds each bucket's summed gradients less what its weights already
    account for, ``n`` its squared gradients.  A weight stays zero while ``z`` is
    within ``l1``.  The intercept is not penalized.
    """
    z, n = np.zeros((2, (1 << BUCKET_BITS) + 1))
    random = np.random.default_rng(seed)
    intercept = len(z) - 1
    penalty = np.full(len(z), l1)
    penalty[intercept] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            at = np.append(texts[i], intercept).astype(np.int64)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    every = weights(np.arange(len(z)))
    used = np.flatnonzero(every[:intercept])
    return ToxicityModel(used.astype(np.uint32), every[used], float(every[intercept]))


def labelled_texts(labelled: DataFrame, text: str = "text", label: str = "toxic") -> DataFrame:
    """``text``, ``label`` and ``hash`` of the text, for rows that have both.

    Each column has a condition of its own, so that one can be checked before texts and
    labels are joined.  Counting the rows then moves no text between tasks.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    return rows.where(F.col("text").isNotNull() & F.col("label").isNotNull()).withColumn("hash", F.xxhash64("text"))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model to about ``max_labelled`` texts with a label of 0 or 1.

    Texts are chosen by their hash; equal texts with equal labels count once.  A
    text with both labels counts as toxic.  Rows without a text or label are left
    out; without any the model finds every text as likely as not.
    """
    rows = labelled_texts(labelled, text, label)
    every = max(1, -(-rows.count() // max_labelled))
    chosen = rows.where(F.pmod("hash", F.lit(every)) == 0)

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [packed(features(t.as_py(), hashes)) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(1), pa.array(found, pa.binary())], names=["hash", "label", "buckets"])

    texts = chosen.mapInArrow(run, "hash long, label int, buckets binary").groupBy("hash").agg(F.max(F.struct("label", "buckets")).alias("t"))
    found = sorted(texts.select("hash", "t.*").collect(), key=lambda r: r["hash"])
    return fit([unpacked(r["buckets"]) for r in found], np.array([r["label"] for r in found]))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the ``carry`` columns, by default all) and ``score``: how likely
    each whole text is toxic.  Null texts count as empty, which only the intercept speaks for."""
    chosen = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col(text).cast("string").alias("text"))
    result = StructType([chosen.schema["row"], *StructType.fromDDL("score double")])
    names = to_arrow_schema(result).names

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            scores = [model.score(features(t.as_py() or "", hashes)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=names)

    return chosen.mapInArrow(run, result)
