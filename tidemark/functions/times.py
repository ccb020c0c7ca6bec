"""Time parsing and formatting as built-in column expressions.

All parsing is lenient (``try_cast``) underneath; :func:`strict` turns a
failed conversion of a non-null value into a task failure, independent of
the session's ANSI setting, so a bad value can never slip through as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watermark used when a target holds nothing yet: "take everything".
FLOOR_STAMP = "0001-01-01T00:00:00Z"

# Run stamps are written like 2024-03-18T20:01:54Z (UTC, whole seconds).
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Watermarks travel as UTC text with microseconds, e.g. 2024-03-18T20:01:54.000000Z,
# so that no driver-side time zone ever touches them.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Request windows are written like 2024-01-09T00:00:00 (no zone).
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO text (``T`` or space, optional ``Z``/offset) to a timestamp; null if unparsable.

    Text without a zone is read in the session zone, which the jobs pin to UTC.
    """
    return _col(c).try_cast("timestamp")


def floor_instant() -> Column:
    """The floor watermark ``0001-01-01T00:00:00Z`` as a timestamp literal."""
    return F.lit(FLOOR_STAMP).try_cast("timestamp")


# Start of the task error raised for a value that does not convert.
CONVERSION_ERROR = "cannot convert "


def strict(converted: Column, original: Column | str, what: str) -> Column:
    """``converted``, but fail the task when a non-null ``original`` did not convert.

    Each value is converted once.
    """
    original = _col(original)
    error = F.raise_error(F.concat(F.lit(f"{CONVERSION_ERROR}{what}: "), original.cast("string")))
    return F.coalesce(converted, F.when(original.isNotNull(), error))


def dated_instant(c: Column | str) -> Column:
    """:func:`parse_instant` of text that starts with a whole date, else null: a bare
    time would mean another day on each day it is read."""
    dated = _col(c).cast("string").rlike(r"^\s*[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}")
    return F.when(dated, parse_instant(c))


def strict_instant(c: Column | str, what: str) -> Column:
    """:func:`dated_instant`, failing the task on non-null text that does not parse."""
    return strict(dated_instant(c), c, what)


def to_stamp_text(c: Column | str) -> Column:
    """A timestamp as run-stamp text, e.g. ``2024-03-18T20:01:54Z``."""
    return F.date_format(_col(c), STAMP_FORMAT)


def to_iso_text(c: Column | str) -> Column:
    """A timestamp as zone-less ISO text, e.g. ``2024-01-09T00:00:00``."""
    return F.date_format(_col(c), ISO_FORMAT)
