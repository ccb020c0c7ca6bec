"""Repair of chat transcripts whose turns are missing, empty, repeated or cut short.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every conversation gets the cheapest edits that
make it sound, one letter for each edit:

* ``K`` keeps a turn, at no cost
* ``R`` gives a turn to the speaker whose turn it is, for 2
* ``D`` deletes a turn, for 3; blank turns and repeats of an earlier one must go
* ``I`` inserts an empty turn of the speaker whose turn it is, for 2

A turn that stays although it is cut short adds 1.  Among equally cheap edits the
alphabetically first count.  They are found by iterative-deepening A*.

Conversations may be of any length.  They are dealt out by turn in parts of
bounded size.  A part that may not hold its whole conversation is searched for
every state it can begin and end in; the states of neighbouring parts are then
matched on the costs alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.expressions import WHITE_SPACE_CHARS
from tidemark.session import new_run_folder

# Turns of one part; a search holds one part in memory.
PART_TURNS = 512

# What the edits so far end with, and whose turn is next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}
# Where a part may lead: one of the four states, or the end of the conversation.
END = 4
NEVER = math.inf

Turn = tuple[int | None, str, str]


@dataclass
class Report:
    """What is wrong with a conversation, or a part of it, and its repair."""

    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""


REPORT_DDL = "first_turn long, last_turn long, distinct_turns long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS_DDL = "turns array<struct<turn: long, role: string, text: string>>"


def faults_of(turns: list[Turn], seen_before: set[int] = frozenset()) -> str:
    """A letter for each turn: ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` sound.

    ``seen_before`` has the places of turns that earlier parts hold too.
    """
    found, seen = [], set()
    for place, (_, role, text) in enumerate(turns):
        end = text.rstrip(WHITE_SPACE_CHARS)
        again = (role, text) in seen or place in seen_before
        seen.add((role, text))
        found.append("b" if not end else "d" if again else "-" if end[-1] in ".!?" else "t")
    return "".join(found)


class Search:
    """Cheapest edits of one part from a state to another, found depth first under rising bounds.

    The bound starts with what the faults cost at least.  Turns that stand next
    to each other but may not do so need an edit at one of them or between them.
    One edit settles two such pairs at best, if they share a turn.
    """

    def __init__(self, roles: str, faults: str, to: int):
        self.roles, self.faults, self.to, self.size = roles, faults, to, len(roles)
        # Per place: costs of the faults from there on, the next turn that can stay, and
        # how many bad pairs follow that turn in a row and what later ones cost.
        self.rest: list[tuple[int, str, int, int]] = [(0, "", 0, 0)] * (self.size + 1)
        fixed, following, chain, later = 0, "", 0, 0
        for i in reversed(range(self.size)):
            if faults[i] in "bd":
                fixed += 3
            else:
                fixed += faults[i] == "t"
                if self.fits(roles[i], following):
                    later, chain = later + 2 * -(-chain // 2), 0
                else:
                    chain += 1
                following = roles[i]
            self.rest[i] = (fixed, following, chain, later)
        self.system_from = max((i + 1 for i in range(self.size) if roles[i] == "s" and faults[i] in "-t"), default=0)

    def fits(self, role: str, following: str) -> bool:
        if following:
            return role + following in LEGAL_PAIRS
        return role == {SYSTEM: "s", USER: "u", ASSISTANT: "a", END: "a"}.get(self.to)

    def at_least(self, i: int, state: int) -> float:
        """No way from this place and state costs less."""
        if i == self.size:
            if self.to == END:
                return (0, 4, 2, 0)[state]
            return 0 if state == self.to else NEVER
        if self.to in (START, SYSTEM) and state != self.to and (state != START or self.system_from <= i):
            return NEVER
        fixed, following, chain, later = self.rest[i]
        if following:
            return fixed + later + 2 * -(-(chain + ((state, following) not in KEPT)) // 2)
        return fixed

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Possible edits in alphabetical order: letter, cost, next place, next state."""
        open_ = i < self.size
        if open_:
            yield "D", 3, i + 1, state
        if open_ or self.to == END:  # turns are inserted in front of another one or at the very end
            yield "I", 2, i, NEXT[state]
        if open_ and self.faults[i] in "-t":
            cut = int(self.faults[i] == "t")
            if (kept := KEPT.get((state, self.roles[i]))) is not None:
                yield "K", cut, i + 1, kept
            yield "R", 2 + cut, i + 1, NEXT[state]

    def cheapest(self, state: int) -> tuple[int, str] | None:
        """Cost and letters of the best edits from ``state`` on; none if nothing leads to the end state."""
        needs: dict[tuple[int, int], float] = {}  # what failed places are known to cost at least
        estimate = lambda place: needs[place] if place in needs else self.at_least(*place)
        bound = self.at_least(0, state)
        while bound < NEVER:
            # Each step: place, what may still be spent, edits left to try, the least that failed ones cost, letter and cost.
            steps = [[(0, state), bound, self.edits(0, state), NEVER, "", 0]]
            while steps:
                place, budget, left, _, letter, cost = step = steps[-1]
                if place[0] == self.size and self.at_least(*place) == 0:
                    return int(bound), "".join(s[4] for s in steps)
                for letter, cost, i, after in left:
                    least = cost + estimate((i, after))
                    if least <= budget:
                        steps.append([(i, after), budget - cost, self.edits(i, after), NEVER, letter, cost])
                        break
                    step[3] = min(step[3], least)
                else:
                    steps.pop()
                    needs[place] = step[3]
                    if steps:
                        steps[-1][3] = min(steps[-1][3], step[5] + step[3])
            bound = needs[0, state]
        return None


def apply_edits(turns: list[Turn], audit: str, state: int = START) -> list[Turn]:
    """The turns after the edits; inserted ones have no number."""
    repaired, left = [], iter(turns)
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = KEPT[state, role[:1]] if edit == "K" else NEXT[state]
        repaired.append((turn, role if edit == "K" else SPEAKERS[state], text))
    return repaired


def report_on(turns: list[Turn], faults: str) -> Report:
    """The faults of a part, without a repair."""
    numbers = [t for t, _, _ in turns if t is not None]
    roles = [role[:1] for _, role, _ in turns]
    return Report(
        min(numbers, default=None), max(numbers, default=None), len(set(numbers)),
        faults.count("b"), faults.count("d"), faults.count("t"),
        sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False)),
    )


def initials(turns: list[Turn]) -> str:
    """The first letter of every turn's role, a space where it has none."""
    return "".join(role[:1] or " " for _, role, _ in turns)


def match_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """The states in which the parts of one conversation begin and end, from its last part to its first.

    ``costs`` and ``ranks`` have an entry for each state to begin in and to lead
    to; ranks follow the alphabetical order of a part's edits.  Also returns what
    is counted twice, or not at all, where two parts meet.
    """
    parts = parts.sort_values("part").reset_index(drop=True)
    best = {END: (0, 0)}
    choices = []
    for costs, ranks in zip(reversed(parts["costs"]), reversed(parts["ranks"]), strict=True):
        found = {}
        for state in range(4):
            ways = [(costs[5 * state + to] + best[to][0], (ranks[5 * state + to], best[to][1]), to) for to in best if costs[5 * state + to] >= 0]
            if ways:
                found[state] = min(ways)
        order = sorted({way[1] for way in found.values()})
        choices.append({state: way[2] for state, way in found.items()})
        best = {state: (way[0], order.index(way[1])) for state, way in found.items()}
    state, states = START, []
    for choice in reversed(choices):
        states.append((state, choice[state]))
        state = choice[state]
    before = parts.shift(1)
    again = (parts["first_turn"] == before["last_turn"]).astype(int)
    pairs = before["last_role"].fillna("") + parts["first_role"]
    illegal = [int(len(p) == 2 and p not in LEGAL_PAIRS) for p in pairs]
    return pd.DataFrame({"part": parts["part"], "begin": [s for s, _ in states], "lead": [t for _, t in states], "again": again, "illegal": illegal})


def repair(rows: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair every conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    Returns ``conv_id``, ``part`` (parts of a conversation in order), ``whole``
    (it has no other part), the repaired ``turns`` and the columns of
    :class:`Report`; :func:`summarize` adds these up.

    Turns are taken by number, missing numbers first, then by role and text.  A
    null role or text counts as one space; null ids are one conversation.
    Repeated rows are duplicate turns.  An empty table gives an empty result.
    """
    spark, folder = rows.sparkSession, new_run_folder(rows.sparkSession, "conversations")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    chosen = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    ordered = chosen.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    result = StructType([chosen.schema["conv_id"], *StructType.fromDDL(f"part long, whole boolean, {TURNS_DDL}, {REPORT_DDL}")])
    schema = to_arrow_schema(result)

    def record(key, part: int, whole: bool, turns: list[Turn], report: Report) -> dict:
        return {"conv_id": key, "part": part, "whole": whole, "turns": [dict(zip(("turn", "role", "text"), t, strict=True)) for t in turns], **asdict(report)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[Turn], bool]]:
        """Parts in order, and whether each surely is a whole conversation."""
        key, turns, inside = None, [], False
        for batch in batches:
            for found, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns and (found != key or len(turns) == part_turns):
                    yield key, turns, inside and found != key
                    inside, turns = found != key, []
                key = found
                turns.append(tuple(turn))
        if turns:
            yield key, turns, False

    def repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, out, held = TaskContext.get().partitionId() << 32, [], 0
        for key, turns, whole in cut(batches):
            number += 1
            report = Report()
            if whole:
                faults = faults_of(turns)
                report = report_on(turns, faults)
                report.cost, report.audit = Search(initials(turns), faults, END).cheapest(START)
                turns = apply_edits(turns, report.audit)
            out.append(record(key, number, whole, turns, report))
            held += sum(len(t[2]) for t in turns) + 100
            if held > 1 << 22:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, held = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    ordered.mapInArrow(repair_whole, result).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(result).parquet(f"{folder}/parts")
    return parts.where("whole").unionByName(_repair_open(parts.where("not whole"), f"{folder}/searched", record, result))


def _repair_open(parts: DataFrame, folder: str, record, result: StructType) -> DataFrame:
    """Repair parts that may have neighbours."""
    schema = to_arrow_schema(result)
    # Turns that an earlier part of the conversation holds: each part's first such turn is enough.
    turns = parts.select("conv_id", "part", F.posexplode("turns").alias("place", "t"))
    content = F.sha2(F.to_json(F.struct("conv_id", "t.role", "t.text")), 256).alias("content")
    held = turns.select("part", "place", content).groupBy("content", "part").agg(F.min("place").alias("place"))
    earlier = F.row_number().over(Window.partitionBy("content").orderBy("part")) > 1
    repeated = held.withColumn("earlier", earlier).where("earlier").groupBy("part").agg(F.collect_list("place").alias("repeated"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = [(t["turn"], t["role"], t["text"]) for t in row["turns"]]
                faults, roles = faults_of(turns, set(row["repeated"] or ())), initials(turns)
                found = [Search(roles, faults, to) for to in range(5)]
                ways = [found[to].cheapest(state) or (-1, "") for state in range(4) for to in range(5)]
                order = {audit: rank for rank, audit in enumerate(sorted({audit for _, audit in ways}))}
                report = asdict(report_on(turns, faults)) | {"cost": None, "audit": None}
                out.append(report | {
                    "conv_id": row["conv_id"], "part": row["part"], "first_role": roles[0], "last_role": roles[-1],
                    "costs": [cost for cost, _ in ways], "ranks": [order[audit] for _, audit in ways], "audits": [audit for _, audit in ways],
                })
            yield pa.RecordBatch.from_pylist(out, searched_schema)

    searched_type = StructType([
        result["conv_id"],
        *StructType.fromDDL(f"part long, first_role string, last_role string, costs array<long>, ranks array<int>, audits array<string>, {REPORT_DDL}"),
    ])
    searched_schema = to_arrow_schema(searched_type)
    parts.join(repeated, "part", "left").select("conv_id", "part", "turns", "repeated").mapInArrow(search, searched_type).write.parquet(folder)
    searched = parts.sparkSession.read.schema(searched_type).parquet(folder)
    matched = (
        searched.select("conv_id", "part", "first_turn", "last_turn", "first_role", "last_role", "costs", "ranks")
        .groupBy("conv_id")
        .applyInPandas(match_parts, "part long, begin int, lead int, again long, illegal long")
    )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = [(t["turn"], t["role"], t["text"]) for t in row["turns"]]
                report = Report(**{name: row[name] for name in Report.__dataclass_fields__})
                out.append(record(row["conv_id"], row["part"], False, apply_edits(turns, report.audit, row["begin"]), report))
            yield pa.RecordBatch.from_pylist(out, schema)

    way = F.col("begin") * 5 + F.col("lead")
    chosen = searched.drop("conv_id").join(matched.withColumnRenamed("illegal", "more_illegal"), "part").select(
        "part", "begin", "first_turn", "last_turn", (F.col("distinct_turns") - F.col("again")).alias("distinct_turns"),
        "blank", "duplicate", "truncated", (F.col("illegal") + F.col("more_illegal")).alias("illegal"),
        F.get("costs", way).alias("cost"), F.get("audits", way).alias("audit"),
    )
    return parts.select("conv_id", "part", "turns").join(chosen, "part").mapInArrow(edit, result)


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: ``conv_id``, ``gaps`` (turn numbers
    missing between the first and the last), counts of faults and of neighbours out
    of order, ``cost``, ``audit`` and ``repaired_sha256`` over its ``role:text`` lines.

    Only conversations in several parts are shuffled; their parts are read in
    order, one at a time.
    """
    result = StructType([repaired.schema["conv_id"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )])
    schema = to_arrow_schema(result)
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def total(key, rows: dict, audit: list[str], digest) -> dict:
        gaps = rows["last_turn"] - rows["first_turn"] + 1 - rows["distinct_turns"] if rows["last_turn"] is not None else 0
        return {"conv_id": key, "gaps": gaps, **{name: rows[name] for name in sums}, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if current is None or row["whole"] or current[0] != row["conv_id"]:
                    if current is not None:
                        out.append(total(*current))
                    current = (row["conv_id"], row, [], hashlib.sha256())
                    lines = False
                else:
                    sofar = current[1]
                    for name in [*sums, "distinct_turns"]:
                        sofar[name] += row[name]
                    numbers = [t for t in (sofar["first_turn"], row["first_turn"], sofar["last_turn"], row["last_turn"]) if t is not None]
                    sofar["first_turn"], sofar["last_turn"] = min(numbers, default=None), max(numbers, default=None)
                current[2].append(row["audit"])
                for turn in row["turns"]:
                    current[3].update(f"{chr(10) if lines else ''}{turn['role']}:{turn['text']}".encode())
                    lines = True
                row["turns"] = None
            yield pa.RecordBatch.from_pylist(out, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([total(*current)], schema)

    in_parts = repaired.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return repaired.where("whole").union(in_parts).mapInArrow(add_up, result)
