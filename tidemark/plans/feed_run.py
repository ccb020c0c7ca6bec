"""Whole feed runs: plan the requests, fetch them, land everything under one run stamp.

History runs plan size-bounded key batches over the item list; gold runs
cut the date range into slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.batching import DEFAULT_LIMIT, request_plan, size_bounded_batches
from tidemark.plans.feed_landing import history_rows, ingest_gold_responses
from tidemark.sinks.files import overwrite_partitions
from tidemark.sources.price_service import (
    Transport,
    date_slices,
    fetch_responses,
    gold_request_urls,
    history_request_urls,
    land_responses,
    run_stamp,
)


# Landed history responses: the plan row, the request URL, the body and the run stamp (folder).
LANDED_RESPONSES = (
    "batch_no int, items string, date string, end_date string, url string, body string, ingestion_timestamp string"
)


# Landed gold responses: request id, the window, the URL, the body and the run stamp (folder).
LANDED_GOLD_RESPONSES = (
    "request_id bigint, date string, end_date string, url string, body string, ingestion_timestamp string"
)


@dataclass(frozen=True)
class FeedRun:
    """The stamp of a run and where its responses and raw rows were landed."""

    stamp: str
    responses_root: str
    raw_root: str


def feed_backfill(
    spark: SparkSession,
    item_keys: DataFrame,
    start: str,
    end: str,
    host: str,
    responses_root: str,
    raw_root: str,
    transport: Transport | None = None,
    stamp: str | None = None,
    limit: int = DEFAULT_LIMIT,
    max_concurrency: int = 4,
) -> FeedRun:
    """Ingest the days ``[start, end)`` (plus one lookback day) for every item key as one batch.

    Keys are packed into size-bounded batches, one request per batch; the
    bodies are landed under the run stamp first (so task retries cannot
    change what later steps read), then flattened into raw rows under the
    same stamp.
    """
    stamp = stamp or run_stamp()
    plan = history_request_urls(request_plan(size_bounded_batches(item_keys, limit), start, end), host)
    fetched = fetch_responses(
        plan, transport, keep=["batch_no", "items", "date", "end_date"], max_concurrency=max_concurrency
    )
    land_responses(fetched, responses_root, stamp)
    landed = (
        spark.read.schema(LANDED_RESPONSES).parquet(responses_root).where(F.col("ingestion_timestamp") == stamp)
    )
    # Replaces the stamp's folder, so that a repeated run adds nothing.
    rows = history_rows(landed).withColumn("ingestion_timestamp", F.lit(stamp))
    overwrite_partitions(rows, raw_root, ["ingestion_timestamp"])
    return FeedRun(stamp=stamp, responses_root=responses_root, raw_root=raw_root)


def gold_backfill(
    spark: SparkSession,
    start: str,
    end: str,
    host: str,
    responses_root: str,
    points_root: str,
    transport: Transport | None = None,
    stamp: str | None = None,
    slice_days: int = 30,
    max_concurrency: int = 4,
) -> FeedRun:
    """Fetch the hourly gold series for ``[start, end)`` one date slice per request,
    land the bodies under the run stamp, then land their typed points by stamp."""
    stamp = stamp or run_stamp()
    slices = gold_request_urls(date_slices(spark, start, end, slice_days), host)
    fetched = fetch_responses(
        slices.withColumn("request_id", F.monotonically_increasing_id()),
        transport,
        keep=["request_id", "date", "end_date"],
        max_concurrency=max_concurrency,
    )
    land_responses(fetched, responses_root, stamp)
    landed = (
        spark.read.schema(LANDED_GOLD_RESPONSES)
        .parquet(responses_root)
        .where(F.col("ingestion_timestamp") == stamp)
    )
    ingest_gold_responses(landed, points_root)
    return FeedRun(stamp=stamp, responses_root=responses_root, raw_root=points_root)
