"""Wildcard patterns over whole object paths, as anchored regular expressions."""

from __future__ import annotations

import fnmatch


def wildcard_to_regex(pattern: str) -> str:
    """A listing wildcard as a regular expression for Spark.

    ``*`` matches any run of characters including ``/`` (object stores have no
    real folders), ``?`` one character, ``[...]`` one character of a set
    (``[!...]`` negates); everything else matches itself, case-sensitively.
    """
    return "^" + fnmatch.translate(pattern).removesuffix(r"\Z").removesuffix(r"\z") + "$(?![\\n\\r])"
