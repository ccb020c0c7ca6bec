"""How the word use of sources differs within each language.

Every source of a language is a row of term shares, smoothed so that terms it
never uses have a small share too.  All pairs of rows are compared the way a
sparse matrix is multiplied with itself: each source goes through its terms and
adds to one dense accumulator over its peers, finding them in an index from terms
to sources.  No row is made for a pair of postings.  What terms cost that one
source or both never use follows from sorted shares and their running sums.

The index is cut into blocks of terms, whose results add up.  Shares are whole
billionths and all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.workers import giving_back_memory
from tidemark.session import new_run_folder

# Terms in fewer documents of a language are left out.
MIN_DOCUMENTS = 30
# Added to every count, so that no share is zero.
SMOOTHING = 5
TOP_TERMS = 50
# Postings of one block of the index, about; below 2^53 / 10^9 so that sums of doubles are exact.
BLOCK_POSTINGS = 1 << 20
# Counts that a task gathers before it passes them on.
HELD_COUNTS = 500_000

NOT_IN_TERMS = str.maketrans({c: " " for c in range(128) if not chr(c).isalpha()} | {c: chr(c).lower() for c in range(65, 91)})


def terms(text: str) -> list[str]:
    """Runs of ASCII letters, in lower case, and characters beyond ASCII."""
    return [t for t in text.translate(NOT_IN_TERMS).split(" ") if t]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term).

    Nulls count as empty text.  Each group also has a row with the empty term, so
    that groups without terms are known.  Counts are added up in each task before
    the shuffle, and its keys hold the term, so no source is a hot key.
    """

    @giving_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurring, holding = defaultdict(Counter), defaultdict(Counter)

        def gathered() -> pa.RecordBatch:
            rows = [(*group, t, n, holding[group][t]) for group, found in occurring.items() for t, n in found.items()]
            occurring.clear()
            holding.clear()
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                group, found = (lang.as_py(), source.as_py()), terms(text.as_py())
                occurring[group].update(found)
                holding[group].update(set(found))
                occurring[group][""] += 0
            if sum(map(len, occurring.values())) > HELD_COUNTS:
                yield gathered()
        yield gathered()

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    counted = docs.select(text("lang"), text("source"), text("text")).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + the whole billionths of ``counts / totals``, a thousand at a time to stay within 64 bits."""
    quotient, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // totals, rest % totals
    return quotient + 1


def compare_rows(owner: np.ndarray, term: np.ndarray, share: np.ndarray, unused: np.ndarray, n_terms: int) -> Iterator[np.ndarray]:
    """For each source in turn, its summed share differences from all sources before it.

    Postings (``owner``, ``term``, ``share``) are sorted by term, then owner;
    ``unused`` has each source's share for terms that it never uses.
    """
    sources = len(unused)
    by_owner = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_owner], np.arange(sources + 1))
    first_of_term = np.searchsorted(term, term)
    # What a source's own terms add to its difference from a peer that uses none of them.
    alone = np.zeros((sources, sources), np.int64)
    for row in range(sources):
        own = np.sort(share[by_owner[bounds[row] : bounds[row + 1]]])
        sums = np.concatenate([[0], np.cumsum(own)])
        below = np.searchsorted(own, unused)
        apart = unused * below - sums[below] + (sums[-1] - sums[below]) - unused * (len(own) - below)
        alone[row] = apart - len(own) * np.abs(unused[row] - unused)
    for row in range(sources):
        postings = by_owner[bounds[row] : bounds[row + 1]]
        sizes = postings - first_of_term[postings]  # peers before this source that use the term
        starts = np.cumsum(sizes) - sizes
        peers = np.arange(sizes.sum()) + np.repeat(first_of_term[postings] - starts, sizes)
        own, other, peer = np.repeat(share[postings], sizes), share[peers], owner[peers]
        both = np.abs(own - other) - np.abs(own - unused[peer]) - np.abs(other - unused[row]) + np.abs(unused[row] - unused[peer])
        accumulator = np.bincount(peer, both, minlength=row).astype(np.int64)[:row]
        yield accumulator + n_terms * np.abs(unused[row] - unused[:row]) + alone[row, :row] + alone[:row, row]


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Compare the sources of each language by their use of its common terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has every other source of the language with the summed difference in
    shares, in billionths.  Part ``term`` has the terms that a source uses more than
    its language does, by how much, up to ``top_terms``.  Equal values are ranked by
    item.  Nulls in ``lang``, ``source`` or ``text`` count as empty text; repeated rows
    count each; other columns are ignored.  An empty table gives no rows.

    A task holds one block of terms and the sources of one language.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "divergence")
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    common = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    common = common.where(F.col("docs") >= min_documents).select("lang", "term")
    counts.join(common, ["lang", "term"], "left_semi").select("lang", "source", "term", "n").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    blocks = max(1, kept.count() // block_postings)
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_terms = common.groupBy("lang").agg(F.count("term").alias("n_terms"))
    groups = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(n_terms, "lang", "left").na.fill(0)
    groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    index = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))

    def compare(postings: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names, totals = groups["source"].to_pylist(), groups["total"].to_numpy()
        size = groups["n_terms"][0].as_py()
        smoothed = totals + SMOOTHING * size
        numbers = {name: i for i, name in enumerate(names)}
        owner = np.array([numbers[s] for s in postings["source"].to_pylist()], np.int64)
        words = postings["term"].dictionary_encode().combine_chunks()
        words = words if isinstance(words, pa.DictionaryArray) else pa.array([], pa.string()).dictionary_encode()
        term = words.indices.to_numpy().astype(np.int64)
        order = np.lexsort((owner, term))
        owner, term, n = owner[order], term[order], postings["n"].to_numpy()[order]
        share = shares(n + SMOOTHING, smoothed[owner])
        unused = shares(np.full(len(names), SMOOTHING), smoothed) if size else np.ones(len(names), np.int64)
        lang = groups["lang"][0].as_py()
        out = [(lang, names[row], "pair", names[:row], found) for row, found in enumerate(compare_rows(owner, term, share, unused, len(words.dictionary)))]

        heads = np.flatnonzero(np.diff(term, prepend=-1))
        in_language = np.add.reduceat(n, heads) if len(heads) else n
        more = share - shares(in_language + SMOOTHING, np.int64(totals.sum() + SMOOTHING * size))[term] if len(n) else n
        for row in range(len(names)):
            own = np.flatnonzero((owner == row) & (more > 0))
            if len(own) > top_terms:  # ties at the edge stay for the ranking
                own = own[more[own] >= np.partition(more[own], -top_terms)[-top_terms]]
            out.append((lang, names[row], "term", words.dictionary.take(pa.array(term[own])).to_pylist(), more[own]))
        kinds = (pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
        return pa.table([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=["lang", "source", "part", "items", "values"])

    found = index.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, part string, items array<string>, values array<long>"
    )
    found.write.parquet(f"{folder}/found")
    each = spark.read.parquet(f"{folder}/found").select("lang", "source", "part", F.inline(F.arrays_zip(F.col("items").alias("item"), F.col("values").alias("value"))))
    # Differences were taken once for each two sources; both get a row.
    pairs = each.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.union(pairs.select("lang", F.col("item"), "part", F.col("source"), "value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return ranked(pairs).union(ranked(each.where("part = 'term'")).where(F.col("rank") <= top_terms))
