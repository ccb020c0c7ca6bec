"""Column expressions shared by the operators: times, path keys, patterns."""

from tidemark.functions.times import (
    FLOOR_STAMP,
    INSTANT_FORMAT,
    floor_instant,
    parse_instant,
    strict,
    strict_instant,
    to_stamp_text,
    to_iso_text,
)
from tidemark.functions.paths import path_key, path_keys, path_segments_with_keys
from tidemark.functions.wildcard import wildcard_to_regex

__all__ = [
    "FLOOR_STAMP",
    "INSTANT_FORMAT",
    "floor_instant",
    "parse_instant",
    "strict",
    "strict_instant",
    "to_stamp_text",
    "to_iso_text",
    "path_key",
    "path_keys",
    "path_segments_with_keys",
    "wildcard_to_regex",
]
