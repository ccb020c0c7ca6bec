"""The staging data contract: an exact column set and no nulls in required columns.

Two ways to hold a frame to it:

* :func:`check_contract` / :func:`enforce_contract` / :func:`contract_report`
  count nulls per column in one aggregate pass; only that one-row result
  reaches the driver.  Use it for a report, or to fail before a write.
* :func:`require_non_null` checks inside the write itself: a null fails the
  task that meets it, the job aborts and Spark's commit protocol publishes
  nothing.  This holds the contract in the same pass that writes, so large
  batches are read once.  :func:`contract_errors` turns such a failure back
  into :class:`ContractViolation`.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import CONVERSION_ERROR
from tidemark.operators.dumps import STATEMENT_ERROR
from tidemark.schemas import STAGED_FEED_COLUMNS

# Start of the task error raised for a null in a required column.
NULL_ERROR = "contract violation: null value in required column "


class ContractViolation(Exception):
    """Raised when a frame breaks its contract; nothing may be written after it."""


@dataclass(frozen=True)
class ContractResult:
    """Row count, null count per required column, and the column-set differences."""

    rows: int
    null_rows: dict[str, int | None]
    missing: list[str]
    extra: list[str]

    @property
    def ok(self) -> bool:
        return not self.missing and not self.extra and not any(self.null_rows.values())

    def describe(self) -> str:
        parts = []
        if self.missing:
            parts.append(f"missing columns {self.missing}")
        if self.extra:
            parts.append(f"unexpected columns {self.extra}")
        nulls = {c: n for c, n in self.null_rows.items() if n}
        if nulls:
            parts.append(f"null values {nulls}")
        return "; ".join(parts) or "ok"


def column_set_difference(df: DataFrame, required: list[str]) -> tuple[list[str], list[str]]:
    """Required columns missing from ``df``, and columns of ``df`` that are not required."""
    missing = [c for c in required if c not in df.columns]
    extra = [c for c in df.columns if c not in required]
    return missing, extra


def contract_report(df: DataFrame, required: list[str] = STAGED_FEED_COLUMNS) -> DataFrame:
    """One row per required column: ``column_name``, ``present`` and ``null_rows``
    (its null count, null when the column is absent).  Extra columns give no row."""
    present = [c for c in required if c in df.columns]
    counts = df.agg(
        F.lit(0).alias("__unused"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in present],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in present).alias("present"),
            (F.col(c) if c in present else F.lit(None)).cast("bigint").alias("null_rows"),
        )
        for c in required
    ]
    return counts.select(F.inline(F.array(*entries)))


def check_contract(df: DataFrame, required: list[str] = STAGED_FEED_COLUMNS) -> ContractResult:
    """Evaluate the contract in one pass; return the counts without raising."""
    missing, extra = column_set_difference(df, required)
    present = [c for c in required if c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in present],
    ).first()
    nulls: dict[str, int | None] = {c: (row[c] if c in present else None) for c in required}
    return ContractResult(rows=row["__rows"], null_rows=nulls, missing=missing, extra=extra)


def enforce_contract(df: DataFrame, required: list[str] = STAGED_FEED_COLUMNS) -> ContractResult:
    """Like :func:`check_contract` but raise :class:`ContractViolation` on any breach.

    The column set is compared before any data is read.
    """
    missing, extra = column_set_difference(df, required)
    if missing or extra:
        raise ContractViolation(ContractResult(0, {}, missing, extra).describe())
    result = check_contract(df, required)
    if not result.ok:
        raise ContractViolation(result.describe())
    return result


def require_non_null(df: DataFrame, required: list[str] = STAGED_FEED_COLUMNS) -> DataFrame:
    """``df`` unchanged, but a null in any ``required`` column fails the task that meets it.

    The check is a filter over all these columns, so it also holds for readers
    that use only some of them.
    """
    checks = [F.when(F.col(c).isNull(), F.raise_error(F.lit(NULL_ERROR + c)).cast("boolean")) for c in required if c in df.columns]
    return df.where(F.coalesce(*checks, F.lit(True)))


@contextmanager
def contract_errors():
    """Re-raise a job failure caused by a null or unconvertible value as :class:`ContractViolation`."""
    try:
        yield
    except ContractViolation:
        raise
    except Exception as err:
        text = str(err)
        for marker in (NULL_ERROR, CONVERSION_ERROR, STATEMENT_ERROR):
            if marker in text:
                start = text.index(marker)
                detail = text[start : start + 200].splitlines()[0]
                raise ContractViolation(detail) from err
        raise
