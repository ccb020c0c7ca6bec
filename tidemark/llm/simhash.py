"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are looked up by parts of their bits.  With distance limit d and
m parts, part thresholds that sum to d - m + 1 miss no pair: if every part
differed by more than its threshold, the whole would differ by more than d.
Correlated bits share a part, and the thresholds are those with the fewest
expected look-ups and candidates.  Candidates are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.skew import spread_join
from tidemark.llm.workers import giving_back_memory
from tidemark.session import new_run_folder

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints looked at when choosing parts and thresholds; results don't depend on them.
SAMPLE = 2000
# Buckets up to this size are compared pair by pair, denser ones through shared neighbours.
PAIRWISE_BUCKET = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes.

    Words are split at ASCII white space; a text of fewer words than a shingle
    is one shingle; a null or blank text gives 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    @giving_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["key", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string")).mapInArrow(run, "key long, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Some bits of a fingerprint, looked up with up to ``threshold`` of them changed (-1: not at all)."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return signed(sum(1 << b for b in self.bits))

    def changes(self) -> list[int]:
        """The bit patterns to look up, relative to a fingerprint's own bits."""
        return [signed(sum(1 << b for b in c)) for n in range(self.threshold + 1) for c in combinations(self.bits, n)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the columns of a 0/1 matrix into equal parts, correlated ones together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs((centred / spread).T @ (centred / spread))
    left, out = set(range(BITS)), []
    for i in range(parts):
        part: list[int] = []
        while len(part) < BITS * (i + 1) // parts - BITS * i // parts:
            near = related[:, part].sum(axis=1) if part else related[:, sorted(left)].sum(axis=1)
            part.append(max(left, key=lambda b: (near[b], -b)))
            left.discard(part[-1])
        out.append(part)
    return out


def candidate_share(bits: np.ndarray, part: list[int], threshold: int) -> float:
    """The expected share of fingerprint pairs that differ in at most ``threshold`` bits of ``part``."""
    if threshold < 0:
        return 0.0
    ones = bits[:, part].mean(axis=0)
    within = np.zeros(threshold + 1)
    within[0] = 1.0
    for differ in 2 * ones * (1 - ones):  # as if bits were independent
        within = within * (1 - differ) + np.concatenate([[0.0], within[:-1]]) * differ
    pairs = [(bits[:, part] != np.roll(bits[:, part], shift, axis=0)).sum(axis=1) <= threshold for shift in range(1, min(100, len(bits)))]
    return max(float(within.sum()), float(np.mean(pairs)) if pairs else 0.0)


def plan_parts(sample: np.ndarray, rows: int, distance: int = MAX_DISTANCE) -> list[Part]:
    """Parts and thresholds with the least expected work for ``rows`` fingerprints like ``sample``."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    best: tuple[float, list[Part]] = (np.inf, [])
    for count in range(1, distance + 2):
        groups = correlated_parts(bits, count)
        # cheapest[s]: the least work of the parts so far with thresholds that sum to s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for threshold in range(-1, distance + 1):
                lookups = rows * sum(comb(len(group), n) for n in range(threshold + 1))
                work = lookups + rows * rows / 2 * candidate_share(bits, group, threshold)
                for total, (cost, chosen) in cheapest.items():
                    if cost + work < step.get(total + threshold, (np.inf,))[0]:
                        step[total + threshold] = (cost + work, [*chosen, threshold])
            cheapest = step
        cost, thresholds = cheapest[distance - count + 1]
        if cost < best[0]:
            best = cost, [Part(tuple(g), t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return best[1]


def close_pairs(values: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values up to ``distance`` bits apart.

    Every link is a true one.  Within dense buckets only links to the smallest
    value around a shared neighbour are returned: they join the same values
    without listing all pairs.
    """
    rows = values.count()
    sample = [r[0] for r in values.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()]
    if rows < 2:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    parts = plan_parts(np.array(sample, dtype=np.int64).view(np.uint64), rows, distance)
    lookups = F.array(
        *[
            F.struct(
                F.lit(i).alias("part"),
                F.col("fingerprint").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(change)).alias("value"),
                F.lit(int(change == 0)).alias("own"),
            )
            for i, p in enumerate(parts)
            for change in p.changes()
        ]
    )
    entries = values.select("fingerprint", F.inline(lookups)).withColumn("bucket", F.xxhash64("part", "value"))
    # A changed value finds something only where it is some fingerprint's own.
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.max("own").alias("own"))
    sizes = sizes.where("size > 1 and own = 1").drop("own")
    members = spread_join(entries.select("bucket", "fingerprint"), sizes, "bucket", "fingerprint")

    small = members.where(F.col("size") <= PAIRWISE_BUCKET).groupBy("bucket").agg(F.sort_array(F.collect_set("fingerprint")).alias("all"))
    apart = lambda a, b: F.bit_count(a.bitwiseXOR(b))
    pairs = small.select("all", F.explode("all").alias("a")).select(
        "a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & (apart(F.col("a"), b) <= distance))).alias("b")
    )
    dense = members.where(F.col("size") > PAIRWISE_BUCKET).select("fingerprint").distinct()
    return pairs.union(links_by_neighbours(dense, distance)).distinct()


def links_by_neighbours(values: DataFrame, distance: int) -> DataFrame:
    """Links that join all ``fingerprint`` values up to ``distance`` bits apart, in linear time for small distances.

    Two such values have a pattern in common that is at most half the distance
    (rounded up for one of them) from each.  Only so many values lie around a
    pattern, so each group is small by nature.
    """
    near, far = distance // 2, distance - distance // 2
    changes = [signed(sum(1 << b for b in c)) for n in range(far + 1) for c in combinations(range(BITS), n)]
    reach = F.array(*[F.lit(c) for c in changes])
    around = values.select("fingerprint", F.explode(F.transform(reach, lambda c: c)).alias("change"))
    around = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("pattern"))
    groups = around.groupBy("pattern").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    if near == far:
        return groups.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a != b")
    return groups.select("all", F.explode("all").alias("a")).select(
        "a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & (F.bit_count(F.col("a").bitwiseXOR(b)) <= distance))).alias("b")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` (the smallest key reachable over links) of every row.

    Rows link when their fingerprints differ in at most ``distance`` bits;
    blank and null texts share fingerprint 0 and link like any other.  A row
    with a null key takes part and gets its component's smallest key.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "fingerprints")
    fingerprints(docs, key, text, shingle_words).write.parquet(folder)
    stored = spark.read.parquet(folder)
    values = stored.groupBy("fingerprint").agg(F.min("key").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    roots = connected_components(close_pairs(values.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("lowest").alias("component"), F.sum("copies").alias("rows")).where("rows > 1")
    shared = grouped.select("fingerprint", "root").join(lowest.drop("rows"), "root").drop("root")
    found = spread_join(stored, shared, "fingerprint", "key", "left")
    return found.select("key", "fingerprint", F.coalesce("component", "key").alias("component"))
