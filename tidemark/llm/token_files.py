"""Tokenized documents in compact binary files, in document order.

A file holds one shard's documents sorted by key: Huffman-coded blocks of ids,
then an index of keys and lengths.  The code comes from id counts over the
whole corpus.  See ``huffman`` for the coding and ``shards`` for how files are
committed.
"""

from __future__ import annotations

import json
import posixpath
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import shards
from tidemark.llm.huffman import Codebook, code_lengths
from tidemark.llm.workers import giving_back_memory

MAGIC = b"TIDETOK1"
BLOCK_IDS = 1 << 20
# Ids of one file; a task holds one block and the file's index in memory.
FILE_IDS = 8 << 20
# Distinct words a task remembers the ids of.
REMEMBERED_WORDS = 600_000

# Words made only of these characters split into letters, digits and other
# runs alike in every step of the tokenizer; others go through it whole.
PLAIN_WORD = re.compile(r'[A-Za-zÀ-ÖØ-öø-ÿ0-9!"#$%&()*+,\-./:;=?@\[\\\]^_`{}~]+')
PLAIN_RUN = re.compile(r"[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")


def id_type(vocabulary: int) -> str:
    """Type code of the smallest unsigned integers that hold all ids."""
    return "H" if vocabulary <= 1 << 16 else "I"


class WordEncoder(dict):
    """Encodes texts with a ``tokenizers`` vocabulary that drops white space and case.

    No token spans white space, so the ids of each distinct word are kept.  A
    word's runs of like characters are words of their own.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.split = self.tokenizer.model.tokenize
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        # Byte-level vocabularies write each byte as a printable character.
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        if word.isascii() and word.isalpha():
            ids = array(self.kind, [t.id for t in self.split(low)]).tobytes() if low == word else self[low]
        elif PLAIN_WORD.fullmatch(word):
            runs = PLAIN_RUN.findall(low)
            if len(runs) > 1 or low != word:
                ids = b"".join(map(self.__getitem__, runs))
            else:
                ids = array(self.kind, [t.id for t in self.split(word.encode().decode("latin-1").translate(self.letters))]).tobytes()
        else:
            ids = array(self.kind, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as integers of type ``kind``."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # str.split also splits at these four control characters, the tokenizer doesn't.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self.__getitem__, re.split("[ \t\n\r]+", text) if odd else text.split()))


def tokenize(docs: DataFrame, key: str, text: str, definition: str, end_id: int | None = None) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` (binary, see ``id_type``) of every text.

    ``definition`` is the JSON text of the tokenizer's file.  Null texts count
    as empty; ``end_id`` closes each document.
    """
    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        closing = array(encoder.kind, [] if end_id is None else [end_id]).tobytes()
        width = array(encoder.kind).itemsize
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(t or "") + closing for t in part.column(1).to_pylist()]
                lengths = pa.array([len(i) // width for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), lengths, pa.array(ids, pa.binary())], names=["key", "n_tokens", "ids"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text)).mapInArrow(run, "key long, n_tokens long, ids binary")


def id_counts(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in ``tokens``; one array of the vocabulary's size reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(vocabulary, dtype=np.int64), [], 0
        for batch in batches:
            for ids in batch.column(0):
                waiting.append(ids.as_buffer())
                size += waiting[-1].size
                if size > 4 * BLOCK_IDS:
                    total += np.bincount(np.frombuffer(b"".join(waiting), id_type(vocabulary)), minlength=vocabulary)
                    waiting, size = [], 0
        total += np.bincount(np.frombuffer(b"".join(waiting), id_type(vocabulary)), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["id", "n"])

    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


class FileWriter:
    """Writes one shard's documents as blocks of ids followed by an index."""

    def __init__(self, out: shards.TemporaryFile, book: Codebook, start: int):
        self.out, self.book = out, book
        self.keys: list[int | None] = []
        self.sizes: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.waiting_ids = 0
        lengths = zlib.compress(book.lengths.tobytes())
        header = json.dumps({"start": start, "lengths": len(lengths)}).encode()
        out.write(MAGIC + struct.pack("<I", len(header)) + header + lengths)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            self.flush()

    def flush(self) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        self.waiting, self.waiting_ids = [], 0
        for start in range(0, len(ids), BLOCK_IDS):
            block = ids[start : start + BLOCK_IDS]
            checkpoints, data = self.book.encode(block)
            self.out.write(struct.pack("<III", len(block), len(checkpoints), len(data)) + checkpoints.tobytes() + data)

    def close(self) -> None:
        self.flush()
        at = self.out.size
        missing = np.array([k is None for k in self.keys], np.uint8)
        keys = np.array([k or 0 for k in self.keys], np.int64)
        index = zlib.compress(missing.tobytes() + keys.tobytes() + np.array(self.sizes, np.int64).tobytes(), 1)
        self.out.write(index + struct.pack("<QQ", at, len(self.keys)))
        self.out.close()


def read_file(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(key, start, ids)`` of each document in an open token file, in file order."""
    size = source.size()
    at, docs = struct.unpack("<QQ", source.read_at(16, size - 16))
    index = zlib.decompress(source.read_at(size - 16 - at, at))
    missing = np.frombuffer(index, np.uint8, docs)
    keys = np.frombuffer(index, np.int64, docs, docs)
    sizes = np.frombuffer(index, np.int64, docs, 9 * docs)
    source.seek(0)
    if source.read(8) != MAGIC:
        raise ValueError("not a token file")
    header = json.loads(source.read(struct.unpack("<I", source.read(4))[0]))
    book = Codebook(np.frombuffer(zlib.decompress(source.read(header["lengths"])), np.uint8))
    start, ids = header["start"], np.zeros(0, np.uint32)
    for none, key, n in zip(missing, keys, sizes, strict=True):
        parts = [ids]
        have = len(ids)
        while have < n:
            block, checkpoints, data = struct.unpack("<III", source.read(12))
            offsets = np.frombuffer(source.read(4 * checkpoints), np.uint32)
            parts.append(book.decode(block, offsets, source.read(data)))
            have += block
        ids = np.concatenate(parts) if len(parts) > 1 else ids
        yield None if none else int(key), start, ids[:n]
        ids = ids[n:]
        start += int(n)


def write_token_files(tokens: DataFrame, folder: str, vocabulary: int, file_ids: int = FILE_IDS) -> DataFrame:
    """Write ``tokens`` (``key``, ``n_tokens``, ``ids``; a stored table, as it is read
    several times) to ``folder`` in key order; returns the manifest.

    Rows with a null key come first; rows of equal key follow the order of
    their ids.  An empty table gives an empty manifest.
    """
    rows, total = tokens.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    lengths = code_lengths(id_counts(tokens, vocabulary))
    cuts = shards.range_cuts(tokens, "key", rows, -(-total // file_ids))
    sizes = dict(tokens.groupBy(shards.shard_of(F.col("key"), cuts).alias("shard")).agg(F.sum("n_tokens")).collect())
    starts, before = {}, 0
    for shard in sorted(sizes):
        starts[shard], before = before, before + sizes[shard]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for key, ids, shard in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if writer is None:
                    number = shard
                    out = shards.TemporaryFile(folder, ".tok")
                    writer = FileWriter(out, Codebook(lengths), starts[shard])
                writer.add(key, np.frombuffer(ids, id_type(vocabulary)))
        if writer is not None:
            writer.close()
            row = {"file_no": number, "temporary_name": out.name, "file_name": f"tokens-{number:06d}.tok", "documents": len(writer.keys), "bytes": out.size}
            yield pa.RecordBatch.from_pylist([row])

    sorted_tokens = shards.in_shards(tokens.select("key", "ids"), "key", cuts, "ids")
    written = sorted_tokens.mapInArrow(write, "file_no long, temporary_name string, file_name string, documents long, bytes long")
    return shards.publish(written, folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``key``, ``start`` (ids of all documents before), ``n_tokens``, ``crc32`` (of the ids as
    unsigned 32-bit integers) and ``ids`` of every stored document; without ``with_ids`` these are null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with filesystem.open_input_file(posixpath.join(root, name)) as source:
                    rows, held = [], 0
                    for key, start, ids in read_file(source):
                        data = ids.tobytes()
                        rows.append((key, start, len(ids), zlib.crc32(data), data if with_ids else None))
                        held += len(ids) if with_ids else 1
                        if held > BLOCK_IDS:
                            yield as_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ["key", "start", "n_tokens", "crc32", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    files = shards.one_task_per_file(shards.manifest_of(spark, folder))
    return files.mapInArrow(read, "key long, start long, n_tokens long, crc32 long, ids binary")
