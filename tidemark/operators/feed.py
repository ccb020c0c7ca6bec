"""Operators on history-feed rows: casting to staging types, selecting batches
and windows, and conforming staged rows to the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import floor_instant, parse_instant, strict, strict_instant
from tidemark.schemas import MART_COLUMNS, STAGED_FEED_COLUMNS, STAMP_COLUMN


def staging_cast(raw: DataFrame) -> DataFrame:
    """Coerce raw feed columns to staging types.

    ``item_count``, ``avg_price`` and ``quality`` become bigint; ``location``
    and ``item_id`` stay text as written; ``timestamp`` (ISO text with ``T``
    or a space, no zone) is read as UTC and cut to whole seconds; the run
    stamp text becomes its instant.  A non-null value that does not convert
    fails the job instead of turning into null.  Nulls stay null; rejecting
    them is the data contract's job.
    """
    event = F.col("timestamp")
    return raw.select(
        strict(F.col("item_count").try_cast("bigint"), "item_count", "item_count").alias("item_count"),
        strict(F.col("avg_price").try_cast("bigint"), "avg_price", "avg_price").alias("avg_price"),
        F.date_trunc("second", strict_instant(event, "timestamp")).alias("timestamp"),
        F.col("location").cast("string").alias("location"),
        F.col("item_id").cast("string").alias("item_id"),
        strict(F.col("quality").try_cast("bigint"), "quality", "quality").alias("quality"),
        strict_instant(STAMP_COLUMN, "ingestion_timestamp").alias(STAMP_COLUMN),
    )


def stamp_after(stamp: Column | str, watermark: dt.datetime | str | None) -> Column:
    """Predicate: the run stamp, read as a UTC instant, is strictly above ``watermark``.

    A watermark of ``None`` means "take everything".  The watermark is a
    literal so that a stamp partition column is pruned at planning time.
    """
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    if watermark is None:
        return F.lit(True)
    return parse_instant(stamp) > _instant_literal(watermark)


def stamp_at_or_after(stamp: Column | str, start: dt.datetime | str) -> Column:
    """Predicate: the run stamp, read as a UTC instant, is at or after ``start`` (a literal)."""
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    return parse_instant(stamp) >= _instant_literal(start)


def _instant_literal(value: dt.datetime | str) -> Column:
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).try_cast("timestamp")
    return F.lit(value).try_cast("timestamp")


def new_batches(raw: DataFrame, watermark: dt.datetime | str | None) -> DataFrame:
    """Raw rows whose run stamp is strictly above ``watermark``; columns unchanged.

    Batches at or below the watermark are skipped for good: a strict ``>``
    keeps reruns idempotent.
    """
    return raw.where(stamp_after(STAMP_COLUMN, watermark))


def high_watermark(target: DataFrame, column: str = STAMP_COLUMN) -> DataFrame:
    """One row, ``watermark``: the newest non-null stamp of ``target``, or the floor
    ``0001-01-01T00:00:00Z`` when there is none (meaning "take everything")."""
    return target.agg(F.coalesce(F.max(parse_instant(column)), floor_instant()).alias("watermark"))


def lookback_window_filter(
    staged: DataFrame, start: dt.date | str, end: dt.date | str, lookback_days: int = 1
) -> DataFrame:
    """Staged rows of a run window widened by ``lookback_days`` before ``start``.

    Keeps ``start - lookback`` at 00:00:00 UTC up to, but excluding, ``end``
    at 00:00:00 UTC.  Null event times are dropped.
    """
    lo = F.date_sub(F.lit(str(start)).cast("date"), lookback_days).cast("timestamp")
    hi = F.lit(str(end)).cast("date").cast("timestamp")
    ts = F.col("timestamp")
    return staged.where((ts >= lo) & (ts < hi))


def silver_product(count: Column, price: Column) -> Column:
    """``count * price`` as bigint; null if either is null; overflow fails the job."""
    product = F.try_multiply(count.cast("bigint"), price.cast("bigint"))
    return F.when(
        count.isNotNull() & price.isNotNull() & product.isNull(),
        F.raise_error(F.lit("silver_count overflows bigint")),
    ).otherwise(product)


def conform_feed(staged: DataFrame) -> DataFrame:
    """Staged feed rows in mart columns: one row per staged row, repeats kept."""
    missing = [c for c in STAGED_FEED_COLUMNS if c not in staged.columns]
    if missing:
        raise ValueError(f"staged feed lacks columns {missing}")
    return staged.select(
        F.col(STAMP_COLUMN).alias("ingestion_timestamp"),
        F.col("timestamp").alias("event_timestamp"),
        F.col("item_id"),
        F.col("quality").cast("bigint").alias("quality"),
        F.col("location").cast("string").alias("location"),
        F.col("item_count").cast("bigint").alias("item_amount"),
        silver_product(F.col("item_count"), F.col("avg_price")).alias("silver_count"),
    ).select(*MART_COLUMNS)
