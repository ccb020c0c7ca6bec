"""Language identification from averaged hashed subword embeddings.

A text's letter n-grams are hashed to buckets; the mean of their embeddings
goes through a linear softmax.  Both layers are trained by stochastic gradient
descent in numpy.  As both are linear, prediction needs one score per bucket
and language only.

The softmax only compares the known languages, and is just as sure of texts in
none of them.  Whether a text is in the language found is told by how usual its
n-grams are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.workers import giving_back_memory

BUCKETS = 1 << 12
DIMENSIONS = 16
MAX_GRAM = 3
CHARS_AT_ONCE = 1 << 20
# Labelled texts per language that the model is fitted to.
ROWS_PER_LANGUAGE = 1000
# The share of n-grams that are taken to be new to a language.
NEW_GRAMS = 0.01
# The mean over fewer n-grams than this scatters too much to be taken at full weight.
ENOUGH_GRAMS = 100
# Texts less usual than all but this share of right answers are rejected, with as much again allowed.
LEAST_USUAL, ALLOWANCE = 0.005, 2.0
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """Whether each code point of the basic plane is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x10000)), bool, 0x10000)


def is_letter(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    found = letters[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]):
        found[codes == code] = chr(code).isalpha()
    return found


def gram_counts(text: str, letters: np.ndarray) -> np.ndarray:
    """How often each bucket's letter n-grams (1 to 3 characters with at least one
    letter, other characters all counting as a word's edge) occur in the text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = f" {text[start : start + CHARS_AT_ONCE].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = is_letter(codes, letters)
        edges = np.flatnonzero(~inside)
        codes = codes * inside  # every other character is 0
        # Between words one edge is enough: longer gaps would only repeat it.
        keep = inside.copy()
        keep[edges[np.diff(edges, prepend=-2) > 1]] = True
        codes = codes[keep].astype(np.uint32)
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(1, min(MAX_GRAM, len(codes)) + 1):
            mixed = (mixed[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    counts[0] = 0  # edges alone
    return counts


@dataclass
class LanguageModel:
    """Scores per bucket and language, a temperature, how usual each bucket is in each
    language, and how usual a text has to be to be accepted."""

    languages: list[str]
    scores: np.ndarray
    usual: np.ndarray
    temperature: float = 1.0
    reject_below: float = -np.inf

    def logits(self, counts: np.ndarray) -> np.ndarray:
        """Mean score of the n-grams; ``counts`` has a row per text."""
        return counts @ self.scores / np.maximum(counts.sum(axis=-1, keepdims=True), 1)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.logits(counts) / self.temperature)

    def usualness(self, counts: np.ndarray, language: int) -> np.ndarray:
        """Mean log share of the texts' n-grams in a language, against that of its own texts (0)."""
        grams = counts.sum(axis=-1)
        return counts @ self.usual[:, language] / np.maximum(grams, 1) * np.sqrt(grams / (grams + ENOUGH_GRAMS))


def usual_grams(shares: np.ndarray) -> np.ndarray:
    """The log share of each bucket in a language's texts, less the mean over these texts."""
    mean = shares.sum(axis=0, dtype=np.float64)
    mean /= max(mean.sum(), 1e-12)
    logs = np.log((1 - NEW_GRAMS) * mean + NEW_GRAMS / len(mean))
    return (logs - mean @ logs).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(counts: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 30, batch: int = 32, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the rows, calibrate on the rest.

    The temperature is the one with the least log loss there.  The rejection
    limit lies below how usual nearly all texts with a right answer were there,
    so that texts in a known language are kept.
    """
    random = np.random.default_rng(seed)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embed = random.normal(0, 0.1, (counts.shape[1], DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for start in range(0, len(used), batch):
            rows = used[start : start + batch] if epoch % 2 else used[::-1][start : start + batch]
            mean = shares[rows] @ embed
            error = softmax(mean @ weights)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= 0.05 * rate * mean.T @ error
            embed -= rate * shares[rows].T @ back
    usual = np.stack([usual_grams(shares[used[labels[used] == k]]) for k in range(len(languages))], axis=1)
    model = LanguageModel(languages, (embed @ weights).astype(np.float32), usual)
    if len(held):
        logits = model.logits(counts[held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), labels[held]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.02, 5, 60), key=loss))
        right = held[(logits.argmax(axis=1) == labels[held]) & counts[held].any(axis=1)]
        if len(right):
            scores = np.array([model.usualness(counts[i], labels[i]) for i in right])
            model.reject_below = ALLOWANCE * min(0.0, float(np.quantile(scores, LEAST_USUAL)))
    return model


def train(labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to about ``rows_per_language`` distinct texts of each language.

    Texts are chosen by their hash.  Rows without a text or language are left
    out; without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = dict(rows.groupBy("language").agg(F.approx_count_distinct("hash")).collect())
    if not sizes:
        return LanguageModel([], *np.zeros((2, BUCKETS, 0), np.float32))
    languages = sorted(sizes)
    every = F.coalesce(*[F.when(F.col("language") == k, F.lit(max(1, n // rows_per_language))) for k, n in sizes.items()])
    chosen = rows.where(F.pmod("hash", every) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known = letter_table(), set()
        for batch in batches:
            out = []
            for t, k, h in zip(*(batch.column(i) for i in range(3)), strict=True):
                if h.as_py() not in known:
                    known.add(h.as_py())
                    counts = gram_counts(t.as_py(), letters)
                    seen = np.flatnonzero(counts)
                    out.append({"hash": h.as_py(), "language": k.as_py(), "buckets": seen.astype(np.int32).tobytes(), "counts": counts[seen].astype(np.int32).tobytes()})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    counted = chosen.select("text", "language", "hash").mapInArrow(count, "hash long, language string, buckets binary, counts binary")
    texts = sorted(counted.dropDuplicates(["hash"]).collect(), key=lambda r: r["hash"])
    counts = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for row, found in zip(counts, texts, strict=True):
        row[np.frombuffer(found["buckets"], np.int32)] = np.frombuffer(found["counts"], np.int32)
    labels = np.array([languages.index(r["language"]) for r in texts])
    return fit(counts, labels, languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The likeliest language of every row's whole text.

    Returns ``row`` (a struct of the ``carry`` columns, by default all), ``language``,
    ``score`` (its calibrated probability among the known languages) and
    ``accepted``: whether the text reads like that language at all.  A text that
    is null or has no letter is undetermined, with score 0, and not accepted.
    """
    chosen = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col(text).cast("string").alias("text"))
    result = StructType([chosen.schema["row"], *StructType.fromDDL("language string, score double, accepted boolean")])
    schema = to_arrow_schema(result)

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found = []
            for t in batch.column(1):
                counts = gram_counts(t.as_py() or "", letters)
                if not counts.any() or not model.languages:
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                shares = model.probabilities(counts)
                best = int(shares.argmax())
                found.append((model.languages[best], float(shares[best]), bool(model.usualness(counts, best) >= model.reject_below)))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), list(schema)[1:], strict=True)] if found else [pa.array([], f.type) for f in list(schema)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return chosen.mapInArrow(run, result)
