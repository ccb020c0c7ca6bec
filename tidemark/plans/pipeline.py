"""One pipeline run: stage new feed batches, rebuild the dump when asked, build the mart.

The mart build is full when forced or when the mart does not exist yet,
incremental otherwise; only the watermark and a short list of days reach
the driver on the way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import mart as mart_plan
from tidemark.plans import staging
from tidemark.session import path_exists


@dataclass(frozen=True)
class LakeLayout:
    """Where each table of the pipeline lives below one lake root."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging/history_stage"

    @property
    def dump(self) -> str:
        return f"{self.root}/staging/market_history"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart/market_price"


@dataclass(frozen=True)
class RunResult:
    """What one pipeline run did."""

    staged_rows: int
    dump_rebuilt: bool
    full_refresh: bool
    rebuilt_from: dt.date | None


def build_mart(
    spark: SparkSession,
    staged_feed: DataFrame,
    mart_root: str,
    staged_dump: DataFrame | None = None,
    full_refresh: bool = False,
    table_name: str | None = None,
) -> RunResult:
    """Full refresh when forced or when no mart exists yet; incremental otherwise."""
    if full_refresh or not path_exists(spark, mart_root):
        if staged_dump is None:
            raise ValueError("a full refresh needs the staged dump")
        mart_plan.mart_full_refresh(spark, staged_feed, staged_dump, mart_root, table_name)
        return RunResult(0, False, True, [])
    result = mart_plan.mart_incremental(spark, staged_feed, mart_root, table_name)
    return RunResult(0, False, False, result.rebuilt_from)


def run(
    spark: SparkSession,
    raw: DataFrame,
    layout: LakeLayout,
    dump_lines: DataFrame | None = None,
    full_refresh: bool = False,
    table_prefix: str | None = None,
    raw_by_stamp_folders: bool = False,
) -> RunResult:
    """Stage ``raw``'s new batches; rebuild the staged dump from ``dump_lines`` if given
    (a new dump calls for a full refresh, which this then forces); build the mart.

    ``raw_by_stamp_folders`` says ``raw`` was read from a raw zone laid out by
    stamp folders, so staging can skip its file-sizing shuffle."""
    names = (
        {k: f"{table_prefix}{k}" for k in ("history_stage", "market_history", "market_price")}
        if table_prefix
        else {}
    )
    staged = staging.incremental_stage(
        spark, raw, layout.staging, names.get("history_stage"), rebalance=not raw_by_stamp_folders
    )
    if dump_lines is not None:
        staging.dump_to_table(spark, dump_lines, layout.dump, names.get("market_history"))
        full_refresh = True
    staged_dump = staging.read_staged_dump(spark, layout.dump) if path_exists(spark, layout.dump) else None
    staged_feed = staging.read_staged(spark, layout.staging)
    built = build_mart(spark, staged_feed, layout.mart, staged_dump, full_refresh, names.get("market_price"))
    return RunResult(staged.rows_written, dump_lines is not None, built.full_refresh, built.rebuilt_from)
