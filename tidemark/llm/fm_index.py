"""An FM-index over small integer symbols: counts and locates phrases by backward search."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit plane per symbol bit."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.size = len(sequence)
        self.planes = []  # per bit, highest first: packed bits, ones before each word, zeros in all
        for level in range(bits - 1, -1, -1):
            ones = ((sequence >> level) & 1).astype(bool)
            words = np.packbits(np.concatenate([ones, np.zeros(-len(ones) % 64 + 64, bool)]), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.planes.append((level, words, before, self.size - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    @staticmethod
    def ones_before(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(inside)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for level, words, before, zeros in self.planes:
            one = ((symbols >> level) & 1).astype(bool)
            ends = [self.ones_before(words, before, x) for x in (start, at)]
            start, at = (np.where(one, zeros + n, x - n) for n, x in zip(ends, (start, at), strict=True))
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        found = np.zeros_like(at)
        for level, words, before, zeros in self.planes:
            one = ((words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)
            n = self.ones_before(words, before, at)
            found |= one.astype(np.int64) << level
            at = np.where(one, zeros + n, at - n)
        return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Zeros are separators: each sorts below all symbols and by its position, so
    a comparison never runs past one.  The text must end with a separator.
    Doubles the compared length each time, sorting again only what is still tied.
    """
    n = len(text)
    separators = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    order = np.argsort(rank, kind="stable")
    sorted_rank = rank[order]
    heads = np.flatnonzero(np.diff(sorted_rank, prepend=-1))
    rank[order] = np.repeat(heads, np.diff(heads, append=n))
    width = 1
    tied = np.repeat(np.diff(heads, append=n) > 1, np.diff(heads, append=n))
    while tied.any():
        places = np.flatnonzero(tied)
        starts = order[places]
        first, second = rank[starts], rank[np.minimum(starts + width, n - 1)]
        by = np.lexsort((second, first))
        order[places] = starts = starts[by]
        first, second = first[by], second[by]
        new = np.ones(len(by), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        heads = np.flatnonzero(new)
        runs = np.diff(heads, append=len(by))
        rank[starts] = np.repeat(places[heads], runs)
        tied[places] = np.repeat(runs > 1, runs)
        width *= 2
    return order


class FMIndex:
    """Index of a text of symbols from 1 up, cut by zeros; the last symbol must be a zero."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        order = suffix_order(text)
        previous = text[order - 1]  # a separator comes before the first symbol, as the text ends with one
        self.columns = WaveletMatrix(previous.astype(np.int64), max(1, int(text.max()).bit_length()))
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))])
        # Positions are kept for every few suffixes and wherever the walk back would meet a separator.
        kept = (order % sample_every == 0) | (previous == 0)
        self.kept = WaveletMatrix(kept.astype(np.int64), 1)
        self.positions = order[kept]
        self.is_kept = kept

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges (first, end) of the suffixes that start with each phrase (one per row of symbols)."""
        known = (phrases < len(self.below) - 1).all(axis=1) & (phrases > 0).all(axis=1)
        low = np.zeros(len(phrases), np.int64)
        high = np.where(known, self.columns.size, 0)
        for symbols in phrases.T[::-1]:
            live = np.flatnonzero(high > low)
            s = symbols[live]
            low[live], high[live] = (self.below[s] + self.columns.rank(s, end[live]) for end in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``, walking back to a kept one."""
        rows, steps = rows.astype(np.int64), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.is_kept[rows])
        while len(walking):
            at = rows[walking]
            symbols = self.columns.symbol(at)
            rows[walking] = self.below[symbols] + self.columns.rank(symbols, at)
            steps[walking] += 1
            walking = walking[~self.is_kept[rows[walking]]]
        return self.positions[self.kept.rank(np.ones_like(rows), rows)] + steps
