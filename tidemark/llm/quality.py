"""Quality rules learned from labelled documents.

Documents are described by a few statistics.  Sequential covering turns
labelled ones into an ordered list of threshold conjunctions: each rule is
grown on some of the rows, pruned on others, and the rows it covers are put
aside before the next.  The list becomes one conditional column expression.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import WHITE_SPACE_CHARS, count_chars, let, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
# Labelled documents that the rules are learned from.
MAX_LABELLED = 20_000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks")


def repeated_words(all_words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        same = lambda s, i, other: F.coalesce(F.get(s, i)["hash"] == F.get(s, other)["hash"], F.lit(False))
        again = lambda s: F.filter(s, lambda _, i: same(s, i, i + 1) | F.when(i > 0, same(s, i, i - 1)).otherwise(False))
        within = lambda found: F.flatten(F.transform(found, lambda e: F.array(*[e["at"] + k for k in range(WINDOW_WORDS)])))
        return F.size(F.array_distinct(within(let(placed, again))))

    windows = lambda w: F.transform(
        F.slice(w, 1, F.size(w) - (WINDOW_WORDS - 1)), lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, WINDOW_WORDS)])
    )
    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))
    return let(all_words, lambda w: F.when(F.size(w) < WINDOW_WORDS, 0).otherwise(let(windows(w), count)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``STATISTICS`` of every whole text as long columns.

    Null and empty texts have 0 throughout.  Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE_CHARS))) > 0)
    numbers = let(words(whole), lambda w: F.struct(F.size(w).alias("words"), repeated_words(w).alias("repeated")))
    line_numbers = let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    found = {
        "n_words": F.col("_words")["words"],
        "word_chars": F.length(whole) - count_chars(whole, WHITE_SPACE_CHARS),
        "n_symbols": count_chars(whole, SYMBOLS),
        "n_dup_lines": F.col("_lines")["repeated"],
        "n_repeat_words": F.col("_words")["repeated"],
        "n_lines": F.col("_lines")["lines"],
        "n_capitals": count_chars(whole, string.ascii_uppercase),
        "n_digits": count_chars(whole, string.digits),
        "n_marks": count_chars(whole, "!?"),
    }
    counted = docs.withColumns({"_words": numbers, "_lines": line_numbers})
    return counted.withColumns({name: value.cast("long") for name, value in found.items()}).drop("_words", "_lines")


def features() -> dict[str, Column]:
    """What the rules compare: statistics in proportion to the text's size."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "digits": per("n_digits", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: int
    above: bool
    limit: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, self.feature]
        return values > self.limit if self.above else values <= self.limit


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(rows) for c in rule), np.ones(len(rows), bool))


def grow(rows: np.ndarray, bad: np.ndarray, limits: list[np.ndarray], most: int = 4) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < most and (inside & ~bad).any():
        had = np.log2((inside & bad).sum() / inside.sum())
        best, gain = None, 1e-9
        for feature, values in enumerate(limits):
            for limit in values:
                for above in (True, False):
                    condition = Condition(feature, above, float(limit))
                    kept = inside & condition.holds(rows)
                    hits = (kept & bad).sum()
                    if hits and (found := hits * (np.log2(hits / kept.sum()) - had)) > gain:
                        best, gain = condition, found
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(rows)
    return rule


def prune(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The start of the rule that does best on rows it was not grown on, its precision and its hits there."""

    def worth(part: Rule) -> tuple[float, int]:
        inside = covers(part, rows)
        hits = int((inside & bad).sum())
        return (hits + 1) / (inside.sum() + 2), hits

    best = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())
    return best, *worth(best)


def learn_rules(rows: np.ndarray, bad: np.ndarray, least_precision: float = 0.9, seed: int = 5) -> list[Rule]:
    """An ordered list of rules for the bad rows; learning stops at the first rule that is not precise enough."""
    random, rules = np.random.default_rng(seed), []
    left = np.ones(len(rows), bool)
    while (left & bad).sum() >= 5:
        growing = left & (random.random(len(rows)) < 2 / 3)
        pruning = left & ~growing
        if not (growing & bad).any():
            break
        limits = [np.unique(np.quantile(rows[growing][:, f], np.linspace(0, 1, 33)[:-1])) for f in range(rows.shape[1])]
        rule, precision, hits = prune(grow(rows[growing], bad[growing], limits), rows[pruning], bad[pruning])
        if not rule or precision < least_precision or not hits:
            break
        rules.append(rule)
        left &= ~covers(rule, rows)
    return rules


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules for documents whose ``good`` label is 0, from about ``max_labelled`` labelled ones at most.

    Labelled documents are chosen by the hash of their key.  Without labels
    there are no rules.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(good).alias("_good")).dropna()
    every = max(1, -(-known.count() // max_labelled))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(every)) == 0)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    found = with_statistics(texts, "_text").select(*[value.alias(name) for name, value in features().items()], "_good").collect()
    if not found:
        return []
    table = np.array([tuple(row) for row in found], dtype=float)
    return learn_rules(table[:, :-1], table[:, -1] == 0)


def failed_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a row with statistics falls under, 0 if none."""
    columns = list(features().values())
    result = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        parts = [columns[c.feature] > c.limit if c.above else columns[c.feature] <= c.limit for c in rule]
        result = F.when(reduce(lambda a, b: a & b, parts), number).otherwise(result)
    return result
