"""Parsing multi-row ``INSERT`` statements of SQL dump files with built-in expressions.

A statement line is cut into tuples and fields by two regular expressions
that know about single-quoted strings, so commas, parentheses and quotes
inside strings are data.  Possessive quantifiers keep the patterns linear on
lines of many kilobytes.  All of it runs inside whole-stage code generation:
no Python worker and no RDD hop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import DUMP_HISTORY, DUMP_HISTORY_COLUMNS, MART_COLUMNS

# Stamp given to every dump row in the mart: the dump was taken once, at this instant (UTC).
DUMP_INGESTION_STAMP = "2020-08-29T11:11:11Z"

# One parenthesised tuple; group 1 is its content.
TUPLE_PATTERN = r"\(((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+)\)"
# Tuples, commas between them and white space.
TUPLES_PATTERN = r"^\s*+(?:\((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+\)[\s,]*+)*+"
# What may follow them: the end of the statement and comments.
END_PATTERN = r"(?s)^;?(?:\s++|/\*.*?\*/|--.*|#.*)*$"
# Everything up to the VALUES keyword, which may stand in any case, outside quotes and backquotes.
HEAD_PATTERN = r"(?is)^(?:`[^`]*+`|'(?:[^'\\]++|\\.)*+'|(?!\bvalues\b)[^`'])*+values\b"
# One field with the comma before it: a quoted string (adjacent quoted runs stay one field) or bare text.
FIELD_PATTERN = r"\G,\s*+((?:'(?:[^'\\]++|\\.)*+')++|[^,']*+)\s*+(?=,|$)"
# Start of the task error raised for a statement or tuple that can't be read.
STATEMENT_ERROR = "unreadable dump statement: "
# Escapes inside a quoted field: backslash + character, or a doubled quote.
ESCAPE_PATTERN = r"(?s)\\(.)|'(')"
DUMP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def insert_prefix(table: str) -> str:
    """The exact text an INSERT line for ``table`` starts with."""
    return f"INSERT INTO `{table}`"


def statement_filter(lines: DataFrame, table: str = "market_history", column: str = "value") -> DataFrame:
    """Lines that start, byte for byte, with ``INSERT INTO `<table>```.

    Case-sensitive, no leading white space; the closing backquote is part of
    the prefix, so a table whose name merely starts the same is excluded.
    The predicate is pushed to the scan where the source supports it.
    """
    return lines.where(F.col(column).startswith(insert_prefix(table)))


def tuple_texts(statement: Column) -> Column:
    """``array<string>``: the content of every parenthesised tuple after ``VALUES``.

    A statement with anything else there than tuples and comments, such as one
    cut inside a tuple, fails the task.
    """
    values = F.regexp_replace(statement, HEAD_PATTERN, "")
    rest = F.regexp_replace(values, TUPLES_PATTERN, "")
    tuples = F.regexp_extract_all(F.regexp_extract(values, TUPLES_PATTERN, 0), F.lit(TUPLE_PATTERN), 1)
    error = F.concat(F.lit(f"{STATEMENT_ERROR}text outside tuples: "), F.left(rest, F.lit(80)))
    return F.when(rest.rlike(END_PATTERN), tuples).otherwise(F.raise_error(error))


def field_tokens(tuple_text: Column) -> Column:
    """``array<string>``: the raw field tokens of one tuple, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), tuple_text), F.lit(FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """Field token to value: bare ``NULL`` is null; a quoted string loses its quotes
    and escapes (``\\'`` is ``'``, ``\\\\`` is ``\\``, ``''`` inside is ``'``);
    ``''`` is the empty string; bare text is kept as written."""
    token = F.rtrim(token)
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return (
        F.when(token == "NULL", F.lit(None).cast("string"))
        .when(token.startswith("'"), F.regexp_replace(inner, ESCAPE_PATTERN, "$1$2"))
        .otherwise(token)
    )


def explode_rows(statements: DataFrame, id_column: str = "line_id", column: str = "value") -> DataFrame:
    """One row per tuple: ``line_id``, ``tuple_no`` (1-based) and ``fields``, the
    unquoted field values in order.  Field counts are not checked here."""
    return explode_tokens(statements, id_column, column).select(
        id_column, "tuple_no", F.transform("tokens", unquote).alias("fields")
    )


def explode_tokens(statements: DataFrame, id_column: str = "line_id", column: str = "value") -> DataFrame:
    """Like :func:`explode_rows` but with raw tokens (``tokens``), quotes still on.

    Fields are split inside the generator, so the token arrays are computed
    once per tuple and later filters (on the aggregation, say) cannot be
    pushed below the split and repeat it.
    """
    per_tuple = F.transform(tuple_texts(F.col(column)), field_tokens)
    exploded = statements.select(F.col(id_column), F.posexplode(per_tuple).alias("pos", "tokens"))
    return exploded.select(
        F.col(id_column),
        (F.col("pos") + 1).cast("int").alias("tuple_no"),
        F.col("tokens"),
    )


def _typed(value: Column, name: str) -> Column:
    field = DUMP_HISTORY[name]
    if name == "timestamp":
        return F.try_to_timestamp(value, F.lit(DUMP_TIME_FORMAT)).alias(name)
    return value.try_cast(field.dataType).alias(name)


def typed_columns(tokens: DataFrame, keep: tuple[str, ...] = ("line_id", "tuple_no")) -> DataFrame:
    """Name the eight positional fields and type them; bad text becomes null.

    Numbers that are not whole and in range, and impossible times such as
    ``0000-00-00 00:00:00``, become null.  A tuple without exactly eight fields
    fails the job.
    """
    n = len(DUMP_HISTORY_COLUMNS)
    checked = F.when(
        F.size("tokens") != n,
        F.raise_error(F.concat(F.lit(f"{STATEMENT_ERROR}a tuple without {n} fields: "), F.array_join("tokens", ","))),
    ).otherwise(F.col("tokens"))
    checked_tokens = tokens.select(*[F.col(k) for k in keep], checked.alias("tokens"))
    values = [unquote(F.get(F.col("tokens"), i)) for i in range(n)]
    return checked_tokens.select(
        *[F.col(k) for k in keep],
        *[_typed(v, name) for v, name in zip(values, DUMP_HISTORY_COLUMNS)],
    )


def granularity_filter(dump: DataFrame, hours: int = 6) -> DataFrame:
    """Dump rows aggregated at ``hours`` (the feed's point size); null aggregation is dropped."""
    return dump.where(F.col("aggregation") == hours)


OBSERVATION_COLUMNS = ["item_amount", "silver_amount", "item_id", "location", "quality", "timestamp"]


def distinct_observations(dump: DataFrame) -> DataFrame:
    """One row per distinct observation, collapsing rows that differ only in ``id``.

    Amounts are part of the key, so rows with one market key and different
    amounts both stay.  Nulls compare equal.  The partial aggregate before
    the shuffle collapses copies map-side, so a heavily repeated observation
    costs one row per task, not one row per copy.
    """
    return dump.select(*OBSERVATION_COLUMNS).distinct()


def conform_dump(dump: DataFrame) -> DataFrame:
    """Typed dump rows in mart columns with the fixed dump stamp; ``id`` and
    ``aggregation`` are dropped and ``silver_amount`` becomes ``silver_count``."""
    return dump.select(
        F.lit(DUMP_INGESTION_STAMP).try_cast("timestamp").alias("ingestion_timestamp"),
        F.col("timestamp").alias("event_timestamp"),
        F.col("item_id"),
        F.col("quality").cast("bigint").alias("quality"),
        F.col("location").cast("string").alias("location"),
        F.col("item_amount").cast("bigint").alias("item_amount"),
        F.col("silver_amount").cast("bigint").alias("silver_count"),
    ).select(*MART_COLUMNS)
