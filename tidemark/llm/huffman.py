"""Canonical length-limited Huffman coding of integer ids, vectorised with numpy.

A coded block is a run of bits plus a checkpoint (bit offset) for every
``CHECKPOINT`` ids, so that decoding starts at all checkpoints at once and
moves through them in step, one table look-up per id.
"""

from __future__ import annotations

import numpy as np

CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = 18) -> np.ndarray:
    """Bits per symbol that minimise the total length with no code above ``max_bits``.

    ``counts`` holds a count per symbol; symbols with count 0 get no code
    (length 0).  Package-merge: at each level the cheapest pairs of the level
    below compete with the single symbols.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    single_at = []  # per level: whether each item in weight order is a single symbol
    level = weights
    single = np.ones(len(weights), dtype=bool)
    for _ in range(max_bits):
        single_at.append(single)
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        level, single = both[order], order < len(weights)
    take = 2 * len(used) - 2
    depth = np.zeros(len(used), dtype=np.uint8)
    for single in reversed(single_at):
        singles = int(single[:take].sum())
        depth[:singles] += 1
        take = 2 * (take - singles)
    lengths[used] = depth
    return lengths


class Codebook:
    """Canonical codes for given lengths, with their decoding table."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        symbols = np.flatnonzero(self.lengths)
        symbols = symbols[np.lexsort((symbols, self.lengths[symbols]))]
        bits = self.lengths[symbols].astype(np.int64)
        self.max_bits = int(bits.max()) if len(bits) else 1
        spans = np.int64(1) << (self.max_bits - bits)  # table entries that start with each code
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), dtype=np.uint64)
        self.codes[symbols] = (starts >> (self.max_bits - bits)).astype(np.uint64)
        self.table = np.zeros(1 << self.max_bits, dtype=np.uint32)
        self.table[: int(spans.sum())] = np.repeat(symbols, spans)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """``ids`` as (bit offset of every checkpoint, bytes)."""
        bits = self.lengths[ids].astype(np.int64)
        if len(bits) and not bits.all():
            raise ValueError("an id without a code")
        ends = np.cumsum(bits)
        offsets = ends - bits
        words = np.zeros((int(ends[-1]) if len(ends) else 0) // 64 + 2, dtype=np.uint64)
        codes, word = self.codes[ids], offsets >> 6
        room = 64 - (offsets & 63) - bits  # below 0: the code runs over into the next word
        head = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(head, first)
            over = np.flatnonzero(room < 0)
            words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return offsets[::CHECKPOINT].astype(np.uint32), words.astype(">u8").tobytes()

    def decode(self, n: int, checkpoints: np.ndarray, data: bytes) -> np.ndarray:
        """The ``n`` ids of a coded block."""
        words = np.frombuffer(data, dtype=">u8").astype(np.uint64)
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT, len(at)), dtype=np.uint32)
        drop = np.uint64(64 - self.max_bits)
        for step in range(min(CHECKPOINT, n)):
            if n - step <= (len(at) - 1) * CHECKPOINT:  # the last run is shorter than the others
                at = at[:-1]
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            window = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
            found = self.table[window >> drop]
            out[step, : len(at)] = found
            at = at + self.lengths[found]
        return out.T.reshape(-1)[:n]
