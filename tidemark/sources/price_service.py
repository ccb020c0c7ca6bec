"""Fetching price-feed responses from the remote price service, in parallel.

Requests are rows of a DataFrame (one per key batch or date slice) with a
``url`` column built from built-in string functions.  ``fetch_responses``
runs the requests inside tasks with ``mapInPandas``; the number of
partitions caps how many run at once.  The transport is injected: by default
plain HTTPS with gzip, or any picklable object with ``get(url) -> (status,
text)``, so that tests can serve recorded bodies from files.

A task that is retried repeats its requests, so fetched bodies must be
landed (written) before anything reads them twice; see
:func:`land_responses`.
"""

from __future__ import annotations

import sys

import datetime as dt
import gzip
import urllib.error
import urllib.request
from typing import Iterator, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import to_iso_text
from tidemark.sinks.files import overwrite_partitions

# The functions this module hands to Python workers are shipped by value, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The service rejects longer request URLs.
MAX_URL_LENGTH = 4096
# Request paths of the price service: item history (keys joined by commas, then ".json") and gold.
HISTORY_PATH = "/api/v2/stats/history/"
GOLD_PATH = "/api/v2/stats/gold.json"


class Transport(Protocol):
    """Anything that can GET a URL and return ``(status, text)``; must be picklable."""

    def get(self, url: str) -> tuple[int, str]: ...


class HttpTransport:
    """HTTPS GET asking for gzip; returns the status and the decoded body."""

    def __init__(self, timeout: float = 120.0):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int, str]:
        request = urllib.request.Request(url, headers={"Accept-Encoding": "gzip"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                raw = response.read()
                if response.headers.get("Content-Encoding", "").lower() == "gzip":
                    raw = gzip.decompress(raw)
                return response.status, raw.decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class FetchError(RuntimeError):
    """A request failed: an HTTP error status or an over-long URL."""


def history_request_urls(plan: DataFrame, host: str) -> DataFrame:
    """``plan`` (``items``, ``date``, ``end_date``) with the history request ``url``."""
    return plan.withColumn(
        "url",
        F.concat(
            F.lit(f"https://{host}{HISTORY_PATH}"),
            F.col("items"),
            F.lit(".json?date="),
            F.col("date"),
            F.lit("&end_date="),
            F.col("end_date"),
        ),
    )


def gold_request_urls(windows: DataFrame, host: str) -> DataFrame:
    """``windows`` (``date``, ``end_date``) with the gold-series request ``url``."""
    return windows.withColumn(
        "url",
        F.concat(F.lit(f"https://{host}{GOLD_PATH}?date="), F.col("date"), F.lit("&end_date="), F.col("end_date")),
    )


def date_slices(spark: SparkSession, start: str, end: str, days: int = 30) -> DataFrame:
    """Request windows covering ``[start, end)`` in slices of ``days``: ``date`` and
    ``end_date`` (one second before the slice end) as ISO text."""
    if days <= 0:
        raise ValueError("days must be positive")
    bounds = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start).cast("date"),
                F.date_sub(F.lit(end).cast("date"), 1),
                F.expr(f"INTERVAL {days} DAYS"),
            )
        ).alias("slice_start")
    )
    stop = F.least(F.date_add("slice_start", days), F.lit(end).cast("date"))
    return bounds.select(
        to_iso_text(F.col("slice_start").cast("timestamp")).alias("date"),
        to_iso_text(stop.cast("timestamp") - F.expr("INTERVAL 1 SECOND")).alias("end_date"),
    )


def fetch_responses(
    requests: DataFrame,
    transport: Transport | None = None,
    keep: list[str] | None = None,
    max_concurrency: int = 4,
) -> DataFrame:
    """Run every request (``url`` column) and return ``keep`` columns, ``url`` and ``body``.

    At most ``max_concurrency`` requests run at once (one per partition).
    A URL of ``MAX_URL_LENGTH`` characters or more fails the call before any
    request is sent; an HTTP error status fails the task and so the job.
    """
    transport = transport or HttpTransport()
    # Fail before any request is sent when a planned URL is already too long.
    too_long = requests.where(F.length("url") >= MAX_URL_LENGTH).select("url").limit(1).collect()
    if too_long:
        raise FetchError(f"request URL of {len(too_long[0]['url'])} characters is too long")
    keep = [c for c in (keep or []) if c != "url"]
    fields = [requests.schema[c] for c in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema = (schema + ", " if schema else "") + "url string, body string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, url in enumerate(batch["url"]):
                if len(url) >= MAX_URL_LENGTH:
                    raise FetchError(f"request URL of {len(url)} characters is too long")
                status, body = transport.get(url)
                if status >= 400:
                    raise FetchError(f"HTTP {status} for {url[:200]}")
                yield batch.iloc[[i]][keep + ["url"]].assign(body=body)

    return requests.select(*keep, "url").repartition(max_concurrency).mapInPandas(run, schema)


def run_stamp(now: dt.datetime | None = None) -> str:
    """A run stamp like ``2024-03-18T20:01:54Z`` (UTC, whole seconds)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def land_responses(responses: DataFrame, root: str, stamp: str) -> None:
    """Write fetched responses under ``ingestion_timestamp=<stamp>`` (replacing that folder only)."""
    overwrite_partitions(responses.withColumn("ingestion_timestamp", F.lit(stamp)), root, ["ingestion_timestamp"])
