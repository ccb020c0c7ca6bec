"""The price-history mart: an ingestion log of feed and dump rows, partitioned
by UTC day of ingestion, with a one-row watermark table beside it.

A full refresh rebuilds everything; an incremental build takes staged feed
rows newer than the mart's watermark and rebuilds each day they touch in
full from staging (so an earlier batch of the same day is never lost).  Feed
and dump rows have partitions of their own, so dump rows stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidemark.catalog.tables import external_table, external_table_partitioned
from tidemark.functions.times import INSTANT_FORMAT
from tidemark.operators.dumps import (
    conform_dump,
    distinct_observations,
    granularity_filter,
)
from tidemark.operators.feed import conform_feed
from tidemark.schemas import MART, MART_COLUMNS, MART_DAY_COLUMN, STAMP_COLUMN
from tidemark.session import NO_VALUE, move_folder, newest_partition, partition_values, path_exists, replacing, swap_folder
from tidemark.sinks.files import overwrite_dataset, overwrite_partitions, unsorted_writes, write_partitioned

# Folder levels of the mart: the UTC day of ingestion, then where the rows come from.
SOURCE_COLUMN = "source"
MART_PARTITIONS = [MART_DAY_COLUMN, SOURCE_COLUMN]
# Staged files that one task reads at most: Spark counts each as 4 MB or more of the 128 MB of a task.
FILES_READ_BY_A_TASK = 33
MART_STORED = StructType(MART.fields + [StructField(MART_DAY_COLUMN, DateType()), StructField(SOURCE_COLUMN, StringType())])


def union_all_sources(feed_rows: DataFrame, dump_rows: DataFrame) -> DataFrame:
    """Bag union by position; names come from the first branch, nothing is de-duplicated."""
    return feed_rows.union(dump_rows)


def dump_mart_rows(staged_dump: DataFrame) -> DataFrame:
    """Six-hour dump rows, one per distinct observation, in mart columns."""
    observations = distinct_observations(granularity_filter(staged_dump))
    with_stub = observations.select(
        F.lit(None).cast("bigint").alias("id"),
        *[F.col(c) for c in observations.columns],
        F.lit(6).alias("aggregation"),
    )
    return conform_dump(with_stub)


def mart_rows(staged_feed: DataFrame, staged_dump: DataFrame) -> DataFrame:
    """Every staged feed row plus the de-duplicated six-hour dump rows."""
    return union_all_sources(conform_feed(staged_feed), dump_mart_rows(staged_dump))


def with_partitions(rows: DataFrame, source: str) -> DataFrame:
    """Add the mart's partition columns: the UTC day of ``ingestion_timestamp`` and the source."""
    return rows.withColumns({MART_DAY_COLUMN: F.to_date(F.col("ingestion_timestamp")), SOURCE_COLUMN: F.lit(source)})


def read_mart(spark: SparkSession, mart_root: str) -> DataFrame:
    """The mart's rows in mart columns (the day folder column is dropped)."""
    return spark.read.schema(MART_STORED).parquet(mart_root).select(*MART_COLUMNS)


def newest_mart_stamp(spark: SparkSession, mart_root: str) -> DataFrame:
    """One row: the mart's greatest non-null ``ingestion_timestamp`` (null when none).

    The newest day comes from the day folders alone; only that day's files
    are then read, so the cost does not grow with the mart's history.
    """
    mart = spark.read.schema(MART_STORED).parquet(mart_root)
    day = newest_partition(spark, mart_root, MART_DAY_COLUMN)
    newest = mart.where(F.col(MART_DAY_COLUMN) == F.lit(day).cast("date"))
    return newest.agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))


def watermark_path(mart_root: str) -> str:
    """The watermark table lives next to the mart folder."""
    return mart_root.rstrip("/") + "__watermark"


def write_watermark(spark: SparkSession, mart_root: str) -> DataFrame:
    """Rewrite the one-row watermark table: the mart's greatest non-null stamp (null if none)."""
    overwrite_dataset(newest_mart_stamp(spark, mart_root).coalesce(1), watermark_path(mart_root))
    return read_watermark_table(spark, mart_root)


def read_watermark_table(spark: SparkSession, mart_root: str) -> DataFrame:
    """The one-row watermark table stored beside the mart."""
    return spark.read.schema("ingestion_timestamp timestamp").parquet(watermark_path(mart_root))


def mart_watermark(spark: SparkSession, mart_root: str) -> str | None:
    """The mart's newest stamp as UTC text, from its watermark table (from the mart if absent)."""
    if path_exists(spark, watermark_path(mart_root)):
        stamps = read_watermark_table(spark, mart_root)
    elif path_exists(spark, mart_root):
        stamps = newest_mart_stamp(spark, mart_root)
    else:
        return None
    row = stamps.select(F.date_format("ingestion_timestamp", INSTANT_FORMAT).alias("w")).first()
    return row["w"] if row else None


def register_mart(spark: SparkSession, mart_root: str, table_name: str | None) -> None:
    """Register the mart (day folders typed as dates) and, beside it, its watermark table."""
    if not table_name:
        return
    external_table_partitioned(
        spark,
        table_name,
        f"{mart_root}/*.parquet",
        partition_types={MART_DAY_COLUMN: "date", SOURCE_COLUMN: "string"},
        schema=MART_STORED,
    )
    external_table(spark, watermark_table_name(table_name), watermark_path(mart_root))


def watermark_table_name(table_name: str) -> str:
    """The watermark table is named after the mart: ``<mart>__watermark``."""
    return f"{table_name}__watermark"


def mart_full_refresh(
    spark: SparkSession,
    staged_feed: DataFrame,
    staged_dump: DataFrame,
    mart_root: str,
    table_name: str | None = None,
    rebalance: bool = True,
) -> None:
    """First or forced build: replace the whole mart, then rewrite its watermark table.

    The only wide steps are the dump's distinct (partial aggregate first) and
    the rebalance that gathers each ingestion day into few files.
    ``rebalance=False`` leaves out the latter for feed rows, for a staged feed
    read from stamp folders with few files: each file holds rows of one day, so
    a day gets about as many files as its stamps have.  The new mart
    is written beside the old one and then takes its place, so a failed build
    changes nothing.  With ``table_name`` the mart and its watermark are
    registered in the catalog.
    """
    feed = with_partitions(conform_feed(staged_feed), "feed")
    dump = with_partitions(dump_mart_rows(staged_dump), "dump")
    with replacing(spark, mart_root) as building:
        if rebalance:
            write_partitioned(feed.union(dump), building, MART_PARTITIONS)
        else:
            with unsorted_writes(spark, FILES_READ_BY_A_TASK):
                write_partitioned(feed, building, MART_PARTITIONS, rebalance=False)
            write_partitioned(dump, building, MART_PARTITIONS)
    write_watermark(spark, mart_root)
    register_mart(spark, mart_root, table_name)


@dataclass(frozen=True)
class IncrementalResult:
    """The mart watermark a build started from and the first day it rebuilt (none: nothing was new)."""

    watermark: str | None
    rebuilt_from: dt.date | None


def mart_incremental(
    spark: SparkSession, staged_feed: DataFrame, mart_root: str, table_name: str | None = None
) -> IncrementalResult:
    """Later build: rebuild the ingestion days from the first staged stamp newer than the mart.

    New stamps lie above the watermark, so the days they touch are the last
    ones.  They are rebuilt from ``staged_feed`` in full, so that earlier
    batches of the first day stay.  Dump rows and earlier days are not
    rewritten.  With nothing new, nothing is written.
    """
    watermark = mart_watermark(spark, mart_root)
    new = staged_feed
    if watermark is not None:
        new = staged_feed.where(F.col(STAMP_COLUMN) > F.lit(watermark).try_cast("timestamp"))
    first_day = new.agg(F.to_date(F.min(STAMP_COLUMN)).alias("d")).first()["d"]
    if first_day is None:
        return IncrementalResult(watermark, None)
    # A literal range on the stamp partition column prunes staging to these days.
    touched = staged_feed.where(F.col(STAMP_COLUMN) >= F.lit(first_day).cast("timestamp"))
    overwrite_partitions(with_partitions(conform_feed(touched), "feed"), mart_root, MART_PARTITIONS)
    write_watermark(spark, mart_root)
    register_mart(spark, mart_root, table_name)
    return IncrementalResult(watermark, first_day)


def replace_days(rows: DataFrame, mart_root: str) -> None:
    """Replace the mart's days that ``rows`` (mart rows with partition columns) hold, whatever their source.

    The days are written beside the mart and then take their places one by one.  The
    old ones stay in ``<mart>__days-<id>``, for their owner to remove.
    """
    spark, beside = rows.sparkSession, f"{mart_root.rstrip('/')}__days-{uuid.uuid4().hex[:12]}"
    write_partitioned(rows, f"{beside}/new", MART_PARTITIONS)
    for _, day in list(partition_values(spark, f"{beside}/new", MART_DAY_COLUMN)):
        swap_folder(spark, f"{beside}/new/{day}", f"{mart_root}/{day}", f"{beside}/old/{day}")
    spark.catalog.refreshByPath(mart_root)


def withdraw_run(spark: SparkSession, stamp: str, raw_root: str, staging_root: str, mart_root: str) -> None:
    """Take the feed run stamped ``stamp`` (a UTC instant) out of the raw zone, staging and the mart.

    Its folders move to ``<root>__withdrawn``, for their owner to remove.  Of the mart only
    the day that holds the run is rewritten, then the watermark table.  A stamp
    that isn't there changes nothing, and a run that stopped is completed by
    running again.
    """
    instant = as_instant(stamp)
    for root in (raw_root, staging_root):
        for value, name in list(partition_values(spark, root, STAMP_COLUMN)):
            if value != NO_VALUE and as_instant(value) == instant:
                aside = f"{root.rstrip('/')}__withdrawn/{uuid.uuid4().hex[:12]}"
                move_folder(spark, f"{root}/{name}", f"{aside}/{name}")
        spark.catalog.refreshByPath(root)
    day, folder = instant.date(), f"{mart_root}/{MART_DAY_COLUMN}={instant.date()}"
    if path_exists(spark, folder):
        rows = spark.read.schema(MART_STORED).parquet(mart_root).where(F.col(MART_DAY_COLUMN) == F.lit(day))
        of_run = (F.col("ingestion_timestamp") == F.lit(instant)) & (F.col(SOURCE_COLUMN) != "dump")
        if not rows.where(of_run).isEmpty():
            left = rows.where(~of_run)
            if left.isEmpty():
                move_folder(spark, folder, f"{mart_root.rstrip('/')}__withdrawn/{uuid.uuid4().hex[:12]}/{MART_DAY_COLUMN}={day}")
                spark.catalog.refreshByPath(mart_root)
            else:
                replace_days(left, mart_root)
    write_watermark(spark, mart_root)


def as_instant(stamp: str) -> dt.datetime:
    """ISO text as a UTC instant; without a zone it is in UTC."""
    found = dt.datetime.fromisoformat(stamp)
    return found.astimezone(dt.timezone.utc) if found.tzinfo else found.replace(tzinfo=dt.timezone.utc)
