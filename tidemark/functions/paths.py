"""``key=value`` folder segments of storage paths as column expressions.

A path is split at ``/``; every segment holding ``=`` contributes a key (the
text before its first ``=``) and a value (the rest, which may be empty or
hold further ``=``).  Nothing is unescaped or typed, and a key seen twice
keeps its last value.  Everything runs as built-in array functions, so a
listing of millions of files is processed in parallel without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(segment: Column) -> Column:
    return F.substring_index(segment, "=", 1)


def _value(segment: Column) -> Column:
    return F.substr(segment, F.instr(segment, "=") + 1)


def path_segments_with_keys(path: Column | str) -> Column:
    """The segments of ``path`` that contain ``=``, in path order."""
    path = F.col(path) if isinstance(path, str) else path
    return F.filter(F.split(path, "/"), lambda s: F.instr(s, "=") > 0)


def path_keys(path: Column | str) -> Column:
    """``map<string,string>`` of all ``key=value`` segments; the last occurrence of a key wins."""
    segments = path_segments_with_keys(path)
    # Keep a segment only if no later segment repeats its key.
    last = F.filter(
        segments,
        lambda s, i: ~F.exists(
            F.slice(segments, i + 2, F.greatest(F.size(segments), F.lit(1))),
            lambda t: _key(t) == _key(s),
        ),
    )
    return F.map_from_arrays(F.transform(last, _key), F.transform(last, _value))


def path_key(path: Column | str, key: str) -> Column:
    """Value of one key in ``path`` (last occurrence wins), or null when absent."""
    return F.try_element_at(path_keys(path), F.lit(key))
