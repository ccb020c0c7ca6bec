"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once.

    An expression used inside a lambda is otherwise computed again for each
    element that the lambda sees.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_SPACE)).otherwise(F.expr("cast(array() as array<string>)"))


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))
