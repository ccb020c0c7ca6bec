"""Packing ordered keys into size-bounded request batches, in parallel.

Keys are walked in list order, adding each key's length to a running
total; a batch closes right after the key that takes the total above the
limit, and the total restarts at zero.  The last, partly filled batch is
kept.  Because of the restart this is a sequential fold, not a running sum
divided by the limit.

To run it without sending the whole list through one task, the list is cut
into shards of at most ``shard_span`` consecutive positions and the fold is
treated as a scan over a finite state (the carried total, ``0..limit``):

1. every shard computes, for each possible carried-in total, how many
   batches close inside it and what total it carries out;
2. neighbouring shards' tables are combined level by level, which gives each
   shard its true carried-in total and the number of batches before it;
3. every shard replays its keys from that state and numbers their batches.

All steps are grouped pandas functions over groups of bounded size.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import to_iso_text
from tidemark.session import new_run_folder

# The functions this module hands to Python workers are shipped by value, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request URLs must stay short: a batch closes once its keys exceed this many characters.
DEFAULT_LIMIT = 3500
# Consecutive positions handled by one task in the parallel scan.
DEFAULT_SHARD_SPAN = 1 << 16
# Neighbouring tables combined by one task.
FANOUT = 64


def _prefix(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _runs_from_zero(prefix: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every start index s (0..n): where the first batch started at s with an
    empty total closes (``close``, n when it does not), how many batches close
    from s to the shard's end, and the total carried out of the shard."""
    n = len(prefix) - 1
    close = np.searchsorted(prefix, prefix + limit, side="right") - 1
    close = np.minimum(close, n)
    closes = np.zeros(n + 1, dtype=np.int64)
    carry = np.zeros(n + 1, dtype=np.int64)
    for s in range(n, -1, -1):
        t = close[s]
        if t >= n:
            closes[s] = 0
            carry[s] = prefix[n] - prefix[s]
        else:
            closes[s] = 1 + closes[t + 1]
            carry[s] = carry[t + 1]
    return close, closes, carry


def _shard_table(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Batches closed in the shard and total carried out, for every carried-in total ``0..limit``."""
    prefix = _prefix(lengths)
    n = len(lengths)
    _, closes_from, carry_from = _runs_from_zero(prefix, limit)
    carried = np.arange(limit + 1, dtype=np.int64)
    first = np.minimum(np.searchsorted(prefix, limit - carried, side="right") - 1, n)
    after = np.minimum(first + 1, n)
    stays_open = first >= n
    closes = np.where(stays_open, 0, 1 + closes_from[after])
    return closes, np.where(stays_open, carried + prefix[n], carry_from[after])


TABLE_SCHEMA = "node long, closes array<long>, carry array<long>"


def _shard_starts(tables: DataFrame, folder: str, limit: int) -> DataFrame:
    """``node``, ``total`` (carried in) and ``before`` (batches closed earlier) of every table.

    Tables of ``FANOUT`` neighbours are combined into one until one group is
    left; the starts then pass down the same levels.  No task holds more than
    one group.
    """

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node")
        closes, carry = np.zeros(limit + 1, np.int64), np.arange(limit + 1)
        for closed, carried in zip(pdf["closes"], pdf["carry"]):
            closes, carry = closes + closed[carry], carried[carry]
        return pd.DataFrame({"node": [int(pdf["node"].iloc[0]) // FANOUT], "closes": [closes], "carry": [carry]})

    def pass_down(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node")
        total, before, starts = int(pdf["total"].iloc[0]), int(pdf["before"].iloc[0]), []
        for node, closed, carried in zip(pdf["node"], pdf["closes"], pdf["carry"]):
            starts.append((node, total, before))
            total, before = int(carried[total]), before + int(closed[total])
        return pd.DataFrame(starts, columns=["node", "total", "before"])

    parent = F.floor(F.col("node") / F.lit(FANOUT)).alias("parent")
    levels, highest = [tables], tables.agg(F.max("node")).first()[0] or 0
    while highest >= FANOUT:
        path = f"{folder}/{len(levels)}"
        levels[-1].groupBy(parent).applyInPandas(combine, TABLE_SCHEMA).write.parquet(path)
        levels.append(tables.sparkSession.read.parquet(path))
        highest //= FANOUT
    starts = None
    for level in reversed(levels):
        children = level.select("*", parent)
        if starts is None:
            children = children.withColumns({"total": F.lit(0), "before": F.lit(0)})
        else:
            children = children.join(starts.withColumnRenamed("node", "parent"), "parent")
        starts = children.groupBy("parent").applyInPandas(pass_down, "node long, total long, before long")
    return starts


def size_bounded_batches(
    keys: DataFrame,
    limit: int = DEFAULT_LIMIT,
    position: str = "position",
    key: str = "item_id",
    shard_span: int = DEFAULT_SHARD_SPAN,
) -> DataFrame:
    """One row per key: ``position``, ``item_id`` and ``batch_no`` (1-based, in key order).

    Key lengths count characters of the text exactly as written.  Every
    batch but the last has a length sum above ``limit``.
    """
    lowest = keys.agg(F.min(F.col(position).cast("bigint"))).first()[0] or 0
    sharded = keys.select(
        F.col(position).cast("bigint").alias("position"),
        F.col(key).alias("item_id"),
        F.length(F.col(key)).cast("bigint").alias("key_len"),
        F.floor((F.col(position) - F.lit(lowest)) / F.lit(shard_span)).cast("bigint").alias("node"),
    )

    def in_order(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        pdf = pdf.sort_values("position", kind="stable")
        return pdf, pdf["key_len"].fillna(0).to_numpy(dtype=np.int64)

    def tables_fn(pdf: pd.DataFrame) -> pd.DataFrame:
        closes, carry = _shard_table(in_order(pdf)[1], limit)
        return pd.DataFrame({"node": [int(pdf["node"].iloc[0])], "closes": [closes], "carry": [carry]})

    def assign_fn(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        pdf, lengths = in_order(pdf)
        total, before = int(start["total"].iloc[0]), int(start["before"].iloc[0])
        prefix = _prefix(lengths)
        n = len(lengths)
        close, _, _ = _runs_from_zero(prefix, limit)
        closes_at = []
        t = int(np.searchsorted(prefix, limit - total, side="right") - 1)
        while t < n:
            closes_at.append(t)
            t = int(close[t + 1])
        closed_before = np.searchsorted(np.asarray(closes_at, dtype=np.int64), np.arange(n), side="left")
        return pd.DataFrame(
            {
                "position": pdf["position"].to_numpy(),
                "item_id": pdf["item_id"].to_numpy(),
                "batch_no": (before + closed_before + 1).astype(np.int32),
            }
        )

    folder = new_run_folder(keys.sparkSession, "batches")
    sharded.groupBy("node").applyInPandas(tables_fn, TABLE_SCHEMA).write.parquet(f"{folder}/0")
    starts = _shard_starts(keys.sparkSession.read.parquet(f"{folder}/0"), folder, limit)
    return (
        sharded.groupBy("node")
        .cogroup(starts.groupBy("node"))
        .applyInPandas(assign_fn, "position long, item_id string, batch_no int")
    )


def request_plan(
    batches: DataFrame,
    start: str,
    end: str,
    lookback_days: int = 1,
) -> DataFrame:
    """One row per batch: its keys joined by commas in order, key count and
    characters, and the request window ``[start - lookback, end - 1 s]`` as
    ISO text.  A batch's key list is bounded by the limit, so collecting it
    per batch is safe."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "item_id")))
    window_start = F.date_sub(F.lit(start).cast("date"), lookback_days).cast("timestamp")
    window_end = F.lit(end).cast("date").cast("timestamp") - F.expr("INTERVAL 1 SECOND")
    return batches.groupBy("batch_no").agg(
        F.array_join(F.transform(ordered, lambda s: s["item_id"]), ",").alias("items"),
        F.count(F.lit(1)).cast("int").alias("n_keys"),
        F.sum(F.length("item_id")).cast("bigint").alias("key_chars"),
    ).select(
        "batch_no",
        "items",
        "n_keys",
        "key_chars",
        to_iso_text(window_start).alias("date"),
        to_iso_text(window_end).alias("end_date"),
    )


