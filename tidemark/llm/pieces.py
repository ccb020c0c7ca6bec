"""Encoding and decoding with merge-type SentencePiece vocabularies.

Adjacent symbols are merged in the order of their joint piece's score, best
first, from an agenda of pairs.  Texts are cut where no piece could span, and
each distinct stretch is merged once.  What is new in an Arrow batch is checked
against the sentencepiece library, whose answer counts.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.workers import giving_back_memory

SPACE = "▁"  # how pieces write a space
# Stretches whose ids a task remembers, about.
REMEMBERED = 600_000
# Stretches that the library gets in one text; it is slower on long ones.
AT_ONCE = 500
NO_PAIR = np.int64(1) << 30


class PieceEncoder:
    """Encodes texts with the vocabulary of a serialized SentencePiece model.

    The model must leave texts unnormalized, put a space in front, allow
    spaces only at the start of pieces and write unknown characters as bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.bytes = [0] * 256
        pieces: dict[str, float] = {}
        ids: dict[str, int] = {}
        for i in range(self.library.vocab_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not self.library.is_control(i) and not self.library.is_unknown(i):
                ids[piece], pieces[piece] = i, self.library.get_score(i)
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces if len(p) > 1):
            raise ValueError("pieces with a space after another character or a line break are not supported")
        self.space = ids[SPACE]
        # Symbols are numbered by piece; characters without a piece follow by code point.
        names = sorted(pieces, key=lambda p: -pieces[p])
        number = {p: n for n, p in enumerate(names)}
        self.piece_ids = np.array([ids[p] for p in names], np.int32)
        self.characters = np.arange(0x110000, dtype=np.int64) + len(names)
        for p in names:
            if len(p) == 1:
                self.characters[ord(p)] = number[p]
        # Each way to put a piece together from two: the sorted pairs, the piece and its place by score.
        # Pieces of equal score share a place, so that the leftmost pair wins.
        place, last = {}, None
        for p in names:
            place[p] = place[last] if last is not None and pieces[last] == pieces[p] else len(place)
            last = p
        symbol = lambda part: number.get(part, self.characters[ord(part)] if len(part) == 1 else None)
        pairs = [(left << 32 | right, number[p], place[p]) for p in names for i in range(1, len(p)) if (left := symbol(p[:i])) is not None and (right := symbol(p[i:])) is not None]
        self.pairs, self.merged, self.places = np.array(sorted(pairs), np.int64).T.copy()
        self.known: dict[str, bytes] = {}
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")

    def pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where adjacent symbols stand among the pairs that make a piece, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def merge(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches by score-ordered merging, side by side, and where each stretch begins.

        The agenda holds a place for every pair of adjacent symbols.  Each turn
        merges the best pair of every stretch and renews the pairs around it.
        """
        codes = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        owner = np.repeat(np.arange(len(stretches)), sizes)
        symbols = self.characters[codes]
        done_owner, done_symbols = [], []
        pair = np.append(self.pair_numbers(symbols[:-1], symbols[1:]), -1)
        pair[np.cumsum(sizes) - 1] = -1
        while len(symbols):
            agenda = np.where(pair >= 0, self.places[pair], NO_PAIR) << 32 | np.arange(len(symbols))
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(agenda, heads)
            open_ = best < NO_PAIR << 32
            if not open_.all():  # set finished stretches aside
                finished = np.repeat(~open_, np.diff(heads, append=len(owner)))
                done_owner.append(owner[finished])
                done_symbols.append(symbols[finished])
                moved = np.cumsum(~finished) - 1
                owner, symbols, pair = owner[~finished], symbols[~finished], pair[~finished]
                best = moved[best[open_] & 0xFFFFFFFF]
            else:
                best = best & 0xFFFFFFFF
            if not len(best):
                break
            symbols[best] = self.merged[pair[best]]
            last = np.append(owner[1:] != owner[:-1], True)
            ends = last[best + 1]  # the merged symbol is its stretch's last one now
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            at = best - np.arange(len(best))
            owner, symbols, pair = owner[keep], symbols[keep], pair[keep]
            pair[at] = -1
            right = at[~ends]
            pair[right] = self.pair_numbers(symbols[right], symbols[right + 1])
            left = at[(at > 0) & (owner[at - 1] == owner[at])] - 1
            pair[left] = self.pair_numbers(symbols[left], symbols[left + 1])
        owner, symbols = (np.concatenate([*x, []]).astype(np.int64) for x in (done_owner, done_symbols))
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], symbols[order]
        ids = self.piece_ids[np.minimum(symbols, len(self.piece_ids) - 1)]
        unknown = np.flatnonzero(symbols >= len(self.piece_ids))
        if len(unknown):  # characters without a piece: their bytes
            written = [chr(s - len(self.piece_ids)).encode() for s in symbols[unknown]]
            repeats = np.ones(len(ids), np.int64)
            repeats[unknown] = [len(w) for w in written]
            owner, ids, unknown = np.repeat(owner, repeats), np.repeat(ids, repeats), np.repeat(np.isin(np.arange(len(ids)), unknown), repeats)
            ids[unknown] = [self.bytes[b] for w in written for b in w]
        return ids, np.searchsorted(owner, np.arange(len(stretches) + 1))

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches and compare them with the library's ids, many to a call."""
        ids, edges = self.merge(stretches)
        own = np.insert(ids, edges[:-1], self.bytes[10])
        lines = ("\n" + "\n".join(stretches[i : i + AT_ONCE]).replace(SPACE, " ") for i in range(0, len(stretches), AT_ONCE))
        if np.array_equal(own, np.concatenate([self.library.encode_as_numpy(text)[1:] for text in lines])):
            coded = ids.tobytes()
            found = [coded[a:b] for a, b in itertools.pairwise((4 * edges).tolist())]
        else:
            found = [np.array(self.library.encode("\n" + s.replace(SPACE, " "))[2:], np.int32).tobytes() for s in stretches]
        self.known.update(zip(stretches, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        cut = [self.stretches.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        used = set().union(*cut)
        if len(self.known) > REMEMBERED:  # go on with what is in use just now, common stretches among it
            self.known = {s: self.known[s] for s in used.intersection(self.known)}
        new = used.difference(self.known)
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the ``carry`` columns, by default all) and ``ids`` of every whole text.

    ``model`` is the content of a model file.  No begin or end ids are added;
    null texts count as empty and have no ids.
    """
    chosen = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col(text).cast("string").alias("text"))
    result = StructType([chosen.schema["row"], *StructType.fromDDL("ids array<int>")])
    names = to_arrow_schema(result).names

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                coded = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=names)

    return chosen.mapInArrow(run, result)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``row``, ``ids``) with the library's ``decoded`` text of the ids."""
    result = StructType([*encoded.select("row", "ids").schema, *StructType.fromDDL("decoded string")])
    names = to_arrow_schema(result).names

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [library.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return encoded.select("row", "ids").mapInArrow(run, result)
