"""Keeping the mart current from the stream of landed feed batches.

The stream hands over its rows in numbered deliveries.  After a stop it repeats
the last one under the same number.  Each delivery therefore has mart partitions
of its own, which a repeat replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.contract import contract_errors, require_non_null
from tidemark.operators.feed import conform_feed, staging_cast
from tidemark.plans.mart import MART_PARTITIONS, with_partitions, write_watermark
from tidemark.schemas import RAW_FEED
from tidemark.sinks.files import overwrite_partitions


def add_delivery(raw: DataFrame, number: int, mart_root: str) -> None:
    """Cast, check and add one delivery of raw feed rows; adding it again changes nothing.

    A row that breaks the staging contract fails the whole delivery.  Only days with
    new rows are written, then the watermark table.
    """
    rows = conform_feed(require_non_null(staging_cast(raw)))
    with contract_errors():
        overwrite_partitions(with_partitions(rows, f"delivery-{number}"), mart_root, MART_PARTITIONS)
    write_watermark(raw.sparkSession, mart_root)


def feed_mart(
    spark: SparkSession,
    raw_root: str,
    mart_root: str,
    max_files_per_trigger: int | None = None,
    deliver: Callable[[DataFrame, int, str], None] = add_delivery,
) -> None:
    """Add everything that landed in the raw zone since the last run to the mart, then stop.

    The mart has to exist, built from the dump alone.  What has been delivered is
    noted in ``<mart>__stream``, which belongs to the mart.  A mart fed this way isn't
    also built incrementally from staging, as that would add its rows twice.
    """
    reader = spark.readStream.schema(RAW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(raw_root)
        .writeStream.foreachBatch(lambda rows, number: deliver(rows, number, mart_root))
        .option("checkpointLocation", f"{mart_root.rstrip('/')}__stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
