"""Conversation repair against a plain shortest-path search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from tidemark.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, part string"


def plain_repair(rows: list[tuple]) -> tuple:
    """What is stated of one conversation, by trying all edits in order of cost and name."""
    text = lambda value: " " if value is None else value
    turns = sorted(((t, text(r), text(x)) for t, r, x in rows), key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    seen, faults = set(), ""
    for _, role, text in turns:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults += "b" if not marks else "d" if (role, text) in seen else "-" if marks[-1] in ".!?" else "t"
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, speakers, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", speakers):
            break
        if (i, speakers[-1:]) in done:
            continue
        done.add((i, speakers[-1:]))
        ways = [(2, "I", i, w, ({"u": "user:", "a": "assistant:"}[w],)) for w in "ua"]
        if i < len(turns):
            _, role, text = turns[i]
            ways.append((3, "D", i + 1, "", ()))
            if faults[i] in "-t":
                cut = int(faults[i] == "t")
                ways.append((cut, "K", i + 1, role[:1] or "?", (f"{role}:{text}",)))
                ways += [(2 + cut, "R", i + 1, w, ({"u": "user:", "a": "assistant:"}[w] + text,)) for w in "ua"]
        for more, edit, after, speaker, line in ways:
            if re.fullmatch("(s?(ua)*u?)?", speakers + speaker):
                heapq.heappush(heap, (cost + more, audit + edit, after, speakers + speaker, lines + line))
    counts = [faults.count(f) for f in "bdt"]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("part_turns", [512, 2])
def test_repairs_equal_a_plain_search(spark, part_turns):
    """Made-up turns with every fault, odd roles, nulls and ties; in whole and in parts."""
    chance = random.Random(part_turns)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["One.", "Two!", "Cut short", "", " \n", None, "Third?", "One."]
    rows = []
    for conversation in range(120):
        for turn in range(chance.randrange(1, 9)):
            at = None if chance.random() < 0.05 else turn + (chance.random() < 0.1)
            rows.append((conversation, at, chance.choice(roles), chance.choice(texts), "other"))
    found = conversations.summarize(conversations.repair(spark.createDataFrame(rows, COLUMNS), part_turns)).collect()
    expected = {key: plain_repair([r[1:4] for r in group]) for key, group in itertools.groupby(rows, key=lambda r: r[0])}
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_long_conversation_in_parts(spark):
    """A made-up conversation of 3,000 turns that all have one speaker."""
    rows = [(7, turn, "user", f"Turn {turn % 2900}.", "") for turn in range(3000)]
    found = conversations.summarize(conversations.repair(spark.createDataFrame(rows, COLUMNS))).first()
    assert (found["duplicate"], found["illegal"], found["gaps"]) == (100, 2999, 0)
    assert found["cost"] == 2900 + 300 and found["audit"] == "KR" * 1450 + "D" * 100


def test_repaired_turns_and_empty_tables(spark):
    """Made-up turns: the text of what stays is unchanged, inserted turns are empty."""
    rows = [(None, 0, "system", "Be brief.", ""), (None, 1, "assistant", "Hello.", "")]
    found = conversations.repair(spark.createDataFrame(rows, COLUMNS))
    turns = [tuple(t) for r in found.orderBy("part").collect() for t in r["turns"]]
    assert turns == [(0, "system", "Be brief."), (None, "user", ""), (1, "assistant", "Hello.")]
    assert conversations.summarize(conversations.repair(spark.createDataFrame([], COLUMNS))).count() == 0
