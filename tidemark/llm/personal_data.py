"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Built from column functions only.  Positions come from the text between
matches: splitting at a pattern gives the gaps, extracting it the matches.
Patterns use possessive repeats and look-behinds so that long runs of digits
or letters take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import let

CONTEXT_CHARS = 40
# Findings that a fold gathers before it sets them aside.
GATHERED = 200


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Luhn checksum: from the right, every second digit doubled, the digit sum divisible by 10."""
    each = F.split(F.reverse(digits), "(?<=.)(?=.)")
    value = lambda d, i: d.cast("int") * (i % 2 + 1)
    total = F.aggregate(F.transform(each, lambda d, i: value(d, i) - F.when(value(d, i) > 9, 9).otherwise(0)), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """The check of international account numbers: country and check digits moved to the end,
    letters as numbers from 10 up, remainder 1 by 97."""
    plain = F.regexp_replace(account, "[ -]", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    code = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + code(c)) % 97
    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step) == 1


def parts_at_most_255(address: Column) -> Column:
    parts = F.transform(F.split(address, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it is written, checked and talked about, and what
    else looks like it."""

    name: str
    pattern: str
    valid: object  # from a matched text to whether it holds
    score: float
    words: tuple[str, ...] = field(default=())
    others: tuple[str, ...] = field(default=())


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        ("mail", "contact", "write"),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", parts_at_most_255, 0.6, ("ip", "address", "host", "server"), ("version", "release", "build", "section")),
    Kind(
        "card",
        # Whole runs of 14 to 19 digits; shorter and longer ones are no cards.
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        lambda m: luhn_valid(digits_of(m)),
        0.7,
        ("card", "visa", "credit", "payment"),
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(digits_of(m)).between(10, 15),
        0.7,
        ("phone", "call", "tel", "mobile"),
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        mod97_valid,
        0.8,
        ("iban", "account", "bank"),
    ),
)


def fold(items: Column, nothing: Column, step: Callable[..., Column], near: Callable[[Column, Column], Column] | None = None) -> Column:
    """Go through ``items`` with ``step``, which gets and returns a struct of ``end`` and ``found``.

    ``found`` starts as ``nothing``, an empty array.  It grows in blocks that are joined
    at the end: adding to one long array would copy it each time.  ``step`` also gets
    what ``near`` makes once of the end so far and the items of a block.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.size(items) - 1, F.lit(GATHERED)), lambda i: F.slice(items, i + 1, GATHERED))

    def through(done: Column, block: Column) -> Column:
        before = F.struct(done["end"].alias("end"), nothing.alias("found"))
        if near:
            part = let(near(done["end"], block), lambda local: F.aggregate(block, before, lambda d, item: step(d, item, local)))
        else:
            part = F.aggregate(block, before, step)
        return let(part, lambda p: F.struct(p["end"].alias("end"), F.concat(done["found"], F.array(p["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("end"), F.slice(F.array(nothing), 1, 0).alias("found"))
    return F.aggregate(blocks, start, through, lambda done: F.struct(done["end"].alias("end"), F.flatten(done["found"]).alias("found")))


def spans_of(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed matches of one kind: ``start`` and ``end`` in characters, ``kind``, ``score``.

    One pass over the matches and the text before each, carrying where the last one
    ended.  Words just before a match raise its score, or lower it if they speak of
    something else that is written alike.
    """
    near = lambda words: f"(?<![a-z])(?:{'|'.join(words)})"

    def step(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        context = F.lower(F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS))
        score = F.when(context.rlike(near(kind.words)), min(1.0, kind.score + 0.25))
        if kind.others:
            score = score.when(context.rlike(near(kind.others)), kind.score - 0.25)
        score = score.otherwise(kind.score)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        holds = part["match"].isNotNull() & kind.valid(part["match"])  # nothing follows the last gap
        return F.struct(end.alias("end"), F.when(holds, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    def placed(matches: Column) -> Column:
        gaps = F.split(text, kind.pattern, -1)
        parts = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return let(parts, lambda p: fold(p, no_spans(), step)["found"])

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda matches: F.when(F.size(matches) == 0, no_spans()).otherwise(placed(matches)),
    )


def no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,score:double>>)")


def find_personal_data(docs: DataFrame, text: str = "text", found: str = "personal_data") -> DataFrame:
    """``docs`` with an array column ``found`` of the spans in every whole text.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` and
    ``score``; spans are sorted by start, then kind.  Matches of one kind don't
    overlap; those that fail their check are dropped.  Null and empty texts
    have none.  A column of the name ``found`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    by_kind = [spans_of(whole, kind, i) for i, kind in enumerate(KINDS)]
    return docs.withColumn(found, F.sort_array(F.concat(*by_kind)))


def masked(text: Column, found: Column, least_score: float = 0.5) -> Column:
    """``text`` with every span of at least ``least_score`` replaced by its kind in brackets.

    Of overlapping spans the first names the replacement, which covers them all.
    """

    def near(end: Column, spans: Column) -> Column:
        """The part of the text that these spans lie in: counting characters from the start takes long."""
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.struct(end.alias("from"), F.substr(text, end + 1, F.greatest(last - end, F.lit(0))).alias("text"))

    def step(done: Column, s: Column, local: Column) -> Column:
        before = F.substr(local["text"], done["end"] - local["from"] + 1, s["start"] - done["end"])
        pieces = F.when(s["start"] >= done["end"], F.concat(done["found"], F.array(F.concat(before, F.lit("["), s["kind"], F.lit("]")))))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), pieces.otherwise(done["found"]).alias("found"))

    chosen = F.filter(found, lambda s: s["score"] >= least_score)
    folded = let(chosen, lambda spans: fold(spans, F.expr("cast(array() as array<string>)"), step, near))
    joined = let(folded, lambda done: F.concat(F.array_join(done["found"], ""), F.substr(text, done["end"] + 1)))
    return F.when(F.size(chosen) == 0, text).otherwise(joined)
