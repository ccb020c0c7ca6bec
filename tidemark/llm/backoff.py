"""Language-model scores from a weighted backoff automaton over word n-grams.

The model is never held whole.  Documents are coded in blocks; every block
asks for the corpus counts of the n-grams it holds, and from the answers builds
the part of the automaton that its own texts can reach.  Questions are grouped
by hash range, so that each range is counted in one small task.  Where there are
many ranges they are reached in several steps: a step deals n-grams to a bounded
number of wider ranges and combines those of many blocks, so that the number of
questions grows with the corpus and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.simhash import LOWER
from tidemark.llm.workers import giving_back_memory
from tidemark.session import new_run_folder

ORDER = 2
BLOCK_TOKENS = 1 << 19
# N-grams of all blocks that are counted in one task, about.
RANGE_GRAMS = 1 << 20
# Ranges that n-grams are dealt to in one step, at most.
FAN_OUT = 256
ADDED = 0.1  # to every word count, so that unseen words have a share
PRIOR = 4.0  # weight of the shorter context's estimate, in occurrences
END = b""  # closes every text, and comes before its first word

CODED = "block string, keys array<long>, held array<boolean>, sizes array<int>, codes binary, hashes binary"
SCORED = "key long, held boolean, n_tokens long, n_known long, base_score double, score double"


class Numbers(dict):
    """Numbers words in the order they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def code_blocks(docs: DataFrame, key: str, text: str, held: Column) -> DataFrame:
    """Documents in blocks of about ``BLOCK_TOKENS`` words: each word's number in its block and hash."""

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, sizes, codes, numbers, total = [], [], [], [], Numbers({END: 0}), 0

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            name = f"{keys[0]}-{xxhash.xxh64_hexdigest(hashes.tobytes())}-{np.random.bytes(6).hex()}"
            row = {"block": name, "keys": keys, "held": held, "sizes": sizes, "codes": np.concatenate(codes).tobytes(), "hashes": hashes.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for k, t, h in zip(*(batch.column(i) for i in range(3)), strict=True):
                words = (t.as_py() or "").encode().translate(LOWER).split()
                words.append(END)
                keys.append(k.as_py())
                held.append(h.as_py())
                sizes.append(len(words))
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                total += len(words)
                if total >= BLOCK_TOKENS:
                    yield block()
                    keys, held, sizes, codes, numbers, total = [], [], [], [], Numbers({END: 0}), 0
        if keys:
            yield block()

    schema = pa.schema(
        [("block", pa.string()), ("keys", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("hashes", pa.binary())]
    )
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string"), held).mapInArrow(run, CODED)


class Grams:
    """The distinct n-grams of a block, by order: which one ends at each place, and how they are made up."""

    def __init__(self, sizes: np.ndarray, codes: np.ndarray, hashes: np.ndarray, order: int):
        ends = np.cumsum(sizes)
        self.place = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)  # within its text
        self.codes, self.hashes, self.at = codes, [hashes], [codes.astype(np.int64)]
        self.context, self.word, self.suffix = [None], [np.arange(len(hashes))], [None]
        for n in range(2, order + 1):
            before = np.concatenate([[0], self.at[-1][:-1]])
            if n == 2:
                before[self.place == 0] = 0  # the end of the text before
            whole = self.place >= n - 2  # the end before a text counts as its first word
            pairs, first, number = np.unique(before[whole] << 32 | codes[whole], return_index=True, return_inverse=True)
            at = np.full(len(codes), -1)
            at[whole] = number
            first = np.flatnonzero(whole)[first]
            context, word = pairs >> 32, pairs & 0xFFFFFFFF
            mixed = (self.hashes[-1][context] ^ (hashes[word] >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + hashes[word]
            self.hashes.append(mixed ^ (mixed >> np.uint64(29)))
            self.context.append(context)
            self.word.append(word)
            self.suffix.append(self.at[-1][first])
            self.at.append(at)

    def counts(self, n: int, used: np.ndarray) -> np.ndarray:
        """How often each n-gram ends at a ``used`` place."""
        at = self.at[n - 1]
        return np.bincount(at[used & (at >= 0)], minlength=len(self.hashes[n - 1]))


def grams_of(row: dict, order: int) -> Grams:
    sizes = np.array(row["sizes"], np.int64)
    return Grams(sizes, np.frombuffer(row["codes"], np.int32), np.frombuffer(row["hashes"], np.uint64), order)


def hash_width(n: int) -> int:
    """Bytes of a hash that are compared within a range: all for words; for longer n-grams
    six, with which about one in a hundred million of a range's n-grams shares a count."""
    return 8 if n == 1 else 6


def packed(counts: np.ndarray) -> bytes:
    """Counts as bytes.  Most are small: one byte each, and the large ones whole behind them."""
    small = np.minimum(counts, 255).astype(np.uint8)
    return np.uint32(len(counts)).tobytes() + small.tobytes() + counts[small == 255].astype(np.int64).tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    """The counts of all ``parts``, one after the other."""
    found = [np.zeros(0, np.int64)]
    for data in parts:
        size = int.from_bytes(data[:4], "little")
        found.append(np.frombuffer(data, np.uint8, size, offset=4).astype(np.int64))
        found[-1][found[-1] == 255] = np.frombuffer(data, np.int64, offset=4 + size)
    return np.concatenate(found)


def steps_to(ranges: int, fan_out: int) -> tuple[int, int]:
    """In how many steps at least ``ranges`` ranges are reached, and how many ranges each step deals to."""
    steps = next(s for s in count(1) if fan_out**s >= ranges)
    return steps, next(f for f in count(1) if f**steps >= ranges)


QUESTIONS = pa.schema([("range", pa.int64()), ("block", pa.string()), ("hashes", pa.binary()), ("counts", pa.binary())])
ANSWERS = pa.schema([("range", pa.int64()), ("block", pa.string()), ("counts", pa.binary()), ("total", pa.int64()), ("distinct", pa.int64())])
QUESTIONS_DDL = "range long, block string, hashes binary, counts binary"
ANSWERS_DDL = "range long, block string, counts binary, total long, distinct long"


def deal(name: str, n: int, hashes: np.ndarray, counts: np.ndarray, order: int, inside: int, fan: int, step: int, last: bool) -> pa.RecordBatch:
    """Questions about sorted ``hashes`` of n-grams, one for each range of this step inside the range of the step before."""
    borders = np.array([(r << 64) // fan**step for r in range(inside * fan + 1, (inside + 1) * fan)], np.uint64)
    borders = [0, *np.searchsorted(hashes, borders).tolist(), len(hashes)]
    kept = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : hash_width(n) if last else 8]
    rows = [
        {"range": (inside * fan + r) * order + n - 1, "block": name, "hashes": kept[a:b].tobytes(), "counts": packed(counts[a:b])}
        for r, (a, b) in enumerate(zip(borders, borders[1:], strict=False))
        if b > a
    ]
    return pa.RecordBatch.from_pylist(rows, QUESTIONS)


def corpus_counts(blocks: DataFrame, ranges: int, order: int, folder: str, fan_out: int = FAN_OUT) -> DataFrame:
    """For each block, order and hash range: the corpus counts of the block's n-grams, in hash order.

    Rows without a block hold the sum of all counts and the number of n-grams counted.
    """
    steps, fan = steps_to(ranges, fan_out)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                grams = grams_of(row, order)
                used = np.repeat(~np.array(row["held"], bool), row["sizes"])
                for n in range(1, order + 1):
                    by_hash = np.argsort(grams.hashes[n - 1], kind="stable")
                    yield deal(row["block"], n, grams.hashes[n - 1][by_hash], grams.counts(n, used)[by_hash], order, 0, fan, 1, steps == 1)

    def answer(table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        width = hash_width(number % order + 1)
        asked = table["hashes"].to_pylist()
        raw = np.frombuffer(b"".join(asked), np.uint8).reshape(-1, width)
        hashes = np.zeros((len(raw), 8), np.uint8)
        hashes[:, :width] = raw
        distinct, gram = np.unique(hashes.view("<u8").ravel(), return_inverse=True)
        totals = np.bincount(gram, unpacked(table["counts"].to_pylist()), len(distinct)).astype(np.int64)
        sizes = np.cumsum([len(h) // width for h in asked])
        rows = [{"range": number, "block": b, "counts": packed(t)} for b, t in zip(table["block"].to_pylist(), np.split(totals[gram], sizes[:-1]), strict=True)]
        rows.append({"range": number, "total": int(totals.sum()), "distinct": int((totals > 0).sum())})
        return pa.Table.from_pylist(rows, ANSWERS)

    asked, combined, groups = blocks.mapInArrow(ask, QUESTIONS_DDL), [], blocks.count()
    for step in range(2, steps + 1):
        groups = -(-groups // fan)
        combine(asked, groups).write.parquet(f"{folder}/combined-{step}")
        combined.append(blocks.sparkSession.read.parquet(f"{folder}/combined-{step}"))
        asked = ask_further(combined[-1], order, fan, step, step == steps)
    answers = asked.groupBy("range").applyInArrow(answer, ANSWERS_DDL)
    for step, sets in reversed(list(enumerate(combined, 2))):
        answers.write.parquet(f"{folder}/answers-{step}")
        answers = hand_back(blocks.sparkSession.read.parquet(f"{folder}/answers-{step}"), sets)
    return answers


def combine(asked: DataFrame, groups: int) -> DataFrame:
    """The questions of many blocks about one range as one set, and the place of each block's n-grams in it."""

    def run(table: pa.Table) -> pa.Table:
        asked = table["hashes"].to_pylist()
        distinct, places = np.unique(np.frombuffer(b"".join(asked), np.uint64), return_inverse=True)
        counts = np.bincount(places, unpacked(table["counts"].to_pylist()), len(distinct)).astype(np.int64)
        number, group = table["range"][0].as_py(), table["group"][0].as_py()
        row = {
            "set": f"{number}-{group}", "range": number, "hashes": distinct.tobytes(), "counts": packed(counts),
            "blocks": table["block"].to_pylist(), "sizes": [len(h) // 8 for h in asked], "places": places.astype(np.int32).tobytes(),
        }
        return pa.Table.from_pylist([row])

    grouped = asked.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups))).groupBy("range", "group")
    return grouped.applyInArrow(run, "set string, range long, hashes binary, counts binary, blocks array<string>, sizes array<long>, places binary")


def ask_further(sets: DataFrame, order: int, fan: int, step: int, last: bool) -> DataFrame:
    """The questions of combined sets about the ranges of the next step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                inside, n = divmod(row["range"], order)
                yield deal(row["set"], n + 1, np.frombuffer(row["hashes"], np.uint64), unpacked([row["counts"]]), order, inside, fan, step, last)

    return sets.select("set", "range", "hashes", "counts").mapInArrow(run, QUESTIONS_DDL)


def hand_back(answers: DataFrame, sets: DataFrame) -> DataFrame:
    """Answers to combined sets as answers to the blocks in them."""

    def run(combined: pa.Table, found: pa.Table) -> pa.Table:
        row = combined.to_pylist()[0]
        totals = unpacked(found.sort_by("range")["counts"].to_pylist())[np.frombuffer(row["places"], np.int32)]
        parts = np.split(totals, np.cumsum(row["sizes"])[:-1])
        return pa.Table.from_pylist([{"range": row["range"], "block": b, "counts": packed(t)} for b, t in zip(row["blocks"], parts, strict=True)], ANSWERS)

    to_sets = answers.where(F.col("block").isNotNull()).select("block", "range", "counts").groupBy("block")
    to_blocks = sets.select("set", "range", "blocks", "sizes", "places").groupBy("set").cogroup(to_sets).applyInArrow(run, ANSWERS_DDL)
    return to_blocks.unionByName(answers.where(F.col("block").isNull()))


class Automaton:
    """States for contexts seen in training, arcs for the words seen after them.

    State 0 knows every word.  A word without an arc from a state follows the
    state's failure arc to the next shorter context, at a price.
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], total: int, distinct: int):
        share = (counts[0] + ADDED) / (total + ADDED * (distinct + 1))
        self.base = np.log10(share)
        words = len(share)
        states = [np.where(counts[0] > 0, np.arange(1, words + 1), 0)]
        keys, scores, targets = [np.arange(words)], [self.base], [states[0]]
        fail, price = [np.zeros(words + 1, np.int64)], [np.concatenate([[0.0], np.log10(PRIOR / (counts[0] + PRIOR))])]
        used = words + 1
        for n in range(1, len(counts)):
            context, word, suffix = grams.context[n], grams.word[n], grams.suffix[n]
            # The estimate after the longer context leans on that after the shorter one.
            share = (counts[n] + PRIOR * share[suffix]) / (counts[n - 1][context] + PRIOR)
            seen = counts[n] > 0
            longest = n == len(counts) - 1
            state = states[-1][suffix] if longest else np.where(seen, used + np.arange(len(seen)), states[-1][suffix])
            keys.append((states[-1][context] * words + word)[seen])
            scores.append(np.log10(share[seen]))
            targets.append(state[seen])
            if not longest:
                fail.append(states[-1][suffix])
                price.append(np.log10(PRIOR / (counts[n] + PRIOR)))
                used += len(seen)
            states.append(state)
        self.words = words
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys))), strict=True))
        self.scores, self.targets = np.concatenate(scores).tolist(), np.concatenate(targets).tolist()
        self.fail, self.price = np.concatenate(fail).tolist(), np.concatenate(price).tolist()
        self.start = int(states[0][0])  # after the end of a text

    def score(self, codes: list[int]) -> float:
        """The log10 probability of a text, read once from left to right."""
        arcs, scores, targets, fail, price, words = self.arcs, self.scores, self.targets, self.fail, self.price, self.words
        state, total = self.start, 0.0
        for word in codes:
            arc = arcs.get(state * words + word)
            while arc is None:
                total += price[state]
                state = fail[state]
                arc = arcs.get(state * words + word)
            total += scores[arc]
            state = targets[arc]
        return total


def score_texts(docs: DataFrame, held: Column, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every whole text with a model of the texts that are not ``held`` out.

    Words are runs between ASCII white space with A-Z in lower case; a closing
    token counts as one.  Returns ``key``, ``held``, ``n_tokens``, ``n_known``
    (seen in training), ``base_score`` (log10 probability from word counts
    alone), ``score`` (the n-gram model's) and ``train_tokens``.  A null text is
    empty: only the closing token.  Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "language-model")
    code_blocks(docs, key, text, held).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = -(-tokens // RANGE_GRAMS) or 1
    corpus_counts(blocks, ranges, order, folder).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    of_words = counts.where(F.col("block").isNull() & (F.col("range") % order == 0))
    total, distinct = of_words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        grams, found = grams_of(row, order), []
        counts = sorted(zip(answers["range"].to_pylist(), answers["counts"].to_pylist(), strict=True))
        for n in range(1, order + 1):
            found.append(np.zeros(len(grams.hashes[n - 1]), np.int64))
            by_hash = np.argsort(grams.hashes[n - 1], kind="stable")
            found[-1][by_hash] = unpacked([c for r, c in counts if r % order == n - 1])
        automaton = Automaton(grams, found, total, distinct)
        ends = np.cumsum(row["sizes"])
        texts = [grams.codes[e - s : e] for s, e in zip(row["sizes"], ends, strict=True)]
        columns = [
            row["keys"],
            row["held"],
            row["sizes"],
            [int((found[0][t] > 0).sum()) for t in texts],
            [float(automaton.base[t].sum()) for t in texts],
            [automaton.score(t.tolist()) for t in texts],
        ]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, scored, strict=True)], schema=scored)

    scored = pa.schema([("key", pa.int64()), ("held", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    answers = counts.where(F.col("block").isNotNull()).select("block", "range", "counts")
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORED)
    return found.withColumn("train_tokens", F.lit(total).cast("long"))
