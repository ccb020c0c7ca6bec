"""Source comparison against plain sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        found = [t.translate(LOWER) for t in TERM.findall(text)]
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = [s for k, s in counts if k == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        shares, usual = {s: share(counts[lang, s]) for s in sources}, share(whole)
        for s in sources:
            apart = [(sum(abs(shares[s][t] - shares[o][t]) for t in kept), o) for o in sources if o != s]
            more = [(shares[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and shares[s][t] > usual[t]]
            for part, found in (("pair", apart), ("term", more)):
                ranked = sorted(found, key=lambda v: (-v[0], v[1].encode()))[: None if part == "pair" else top]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("block_postings", [1 << 20, 5])
def test_equals_plain_sums(spark, block_postings):
    chance = random.Random(3)
    words = ["alpha", "Beta", "gamma", "Été", "été", "x1y", "漢字", "\x85", "zeta-eta", "rare", "ties", "TIES"]
    rows = [
        (chance.choice(["en", "fr", None]), chance.choice(["a", "b", "ä", "", None, "hot", "hot", "hot"]), " ".join(chance.choices(words, k=chance.randrange(9))))
        for _ in range(150)
    ] + [("xx", "only", "few words"), ("xx", "other", None), ("one", "source", "alone")]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, n int, term string")
    found = [tuple(r) for r in divergence.audit_sources(docs, 10, 4, block_postings).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 10, 4)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([7 * 10**12 + 1, 3]), np.array([9 * 10**12 + 7, 9 * 10**12 + 7])
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, total, strict=True)]
