"""Finds benchmark passages in training documents with an FM-index per shard of text.

Documents are indexed a shard at a time; the benchmark's phrases are searched
in each shard and the found places merged into spans.  Symbols stand for words
of the benchmark: any other word cuts the text, since no phrase can span it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.fm_index import FMIndex
from tidemark.llm.workers import giving_back_memory
from tidemark.session import new_run_folder

PHRASE_WORDS = 10
SHARD_WORDS = 1 << 21
# Benchmark text that a task searches at once; larger benchmarks are read in several parts.
PHRASE_TEXT_BYTES = 8 << 20
LOCATED_AT_ONCE = 1 << 16

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    """The text's words, A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """The phrases of some benchmark items: all windows of consecutive words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = sorted({item for item, _ in items})
        number = {item: i for i, item in enumerate(self.items)}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[start : start + window]), set()).add(number[item])
        self.by_length: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
        for length in sorted({len(p) for p in owners}):
            same = [p for p in owners if len(p) == length]
            self.by_length[length] = np.array(same, np.int64), [np.array(sorted(owners[p])) for p in same]

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """``(positions, length, phrases)`` of all phrases found in ``text``, symbols cut by zeros."""
        if not self.by_length:
            return
        # Leave out what no phrase fits in: stretches shorter than the shortest phrase.
        borders = np.flatnonzero(np.concatenate([[0], text, [0]]) == 0)
        long_enough = np.flatnonzero(np.diff(borders) > min(self.by_length))
        starts, lengths = borders[long_enough], np.diff(borders)[long_enough]  # each with the zero after it
        if not len(starts):
            return
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        index = FMIndex(np.append(text, 0)[at])
        for length, (phrases, _) in self.by_length.items():
            low, high = index.search(phrases)
            found = high - low
            ends = np.cumsum(found)
            for start in range(0, int(ends[-1]), LOCATED_AT_ONCE):
                number = np.arange(start, min(start + LOCATED_AT_ONCE, int(ends[-1])))
                phrase = np.searchsorted(ends, number, side="right")
                rows = low[phrase] + number - (ends[phrase] - found[phrase])
                yield at[index.locate(rows)], length, phrase


def phrase_parts(folder: str, window: int) -> Iterator[Phrases]:
    """The stored benchmark in parts of bounded size."""
    filesystem, root = FileSystem.from_uri(folder)
    waiting, size = [], 0
    for info in sorted(filesystem.get_file_info(FileSelector(root)), key=lambda i: i.path):
        if info.path.endswith(".parquet"):
            with filesystem.open_input_file(info.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(1000):
                    for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        waiting.append((item, text))
                        size += len(text or "")
                        if size > PHRASE_TEXT_BYTES:
                            yield Phrases(waiting, window)
                            waiting, size = [], 0
    if waiting:
        yield Phrases(waiting, window)


def merged_runs(hit: np.ndarray) -> np.ndarray:
    """First and end index of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = PHRASE_WORDS, carry: list[str] | None = None,
) -> DataFrame:
    """Benchmark passages in every row of ``docs``.

    Returns ``row`` (a struct of the ``carry`` columns, by default all), ``n_words``, ``n_hit``
    (words inside any found phrase), ``items`` (the items they come from,
    sorted) and ``spans`` (what to remove: merged, in characters, end
    exclusive).  Null and empty texts have no words; repeated items count
    once; a null item id is the empty text.
    """
    folder = new_run_folder(docs.sparkSession, "benchmark")
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).cast("string").alias("text"))
    items.write.parquet(folder)
    chosen = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col(text).cast("string").alias("text"))
    result = StructType([chosen.schema["row"], *StructType.fromDDL(FOUND)])
    schema = to_arrow_schema(result)

    def search(shard: list[pa.RecordBatch], parts: list[Phrases] | None) -> Iterator[pa.RecordBatch]:
        texts = pa.chunked_array([b.column(1) for b in shard])
        hits, items, sizes = None, [set() for _ in range(len(texts))], None
        for phrases in parts or phrase_parts(folder, window):
            coded = [phrases.ids(words_of(t.as_py())) for t in texts]
            sizes = np.array([len(c) for c in coded], np.int64)
            ends = np.cumsum(sizes + 1)  # a zero after each document
            joined = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
            for ids, end in zip(coded, ends, strict=True):
                joined[end - 1 - len(ids) : end - 1] = ids
            edges = np.zeros(len(joined) + 1, np.int64)
            for positions, length, found in phrases.find(joined):
                np.add.at(edges, positions, 1)
                np.add.at(edges, positions + length, -1)
                owners = phrases.by_length[length][1]
                for doc, phrase in np.unique([np.searchsorted(ends, positions, side="right"), found], axis=1).T:
                    items[doc].update(phrases.items[o] for o in owners[phrase])
            found = np.cumsum(edges[:-1]) > 0
            hits = found if hits is None else hits | found
        if sizes is None:  # an empty benchmark
            sizes = np.array([len(words_of(t.as_py())) for t in texts], np.int64)
            ends, hits = np.cumsum(sizes + 1), np.zeros(int((sizes + 1).sum()), bool)
        rows = []
        for t, end, size, found in zip(texts, ends, sizes, items, strict=True):
            runs = merged_runs(hits[end - 1 - size : end - 1]) if found else []
            places = [m.span() for m in WORD.finditer(t.as_py())] if len(runs) else []
            spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]
            rows.append((int(size), int(sum(b - a for a, b in runs)), sorted(found), spans))
        columns = list(zip(*rows, strict=True))
        done = 0
        for batch in shard:
            part = [pa.array(c[done : done + len(batch)], f.type) for c, f in zip(columns, list(schema)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *part], names=schema.names)
            done += len(batch)

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Phrases] | None = []
        for phrases in phrase_parts(folder, window):
            parts.append(phrases)
            if len(parts) > 1:  # too large to keep: read again for each shard
                parts = None
                break
        shard, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                shard.append(batch.slice(start, 500))
                size += shard[-1].column(1).nbytes // 6
                if size > SHARD_WORDS:
                    yield from search(shard, parts)
                    shard, size = [], 0
        if shard:
            yield from search(shard, parts)

    return chosen.mapInArrow(run, result)
