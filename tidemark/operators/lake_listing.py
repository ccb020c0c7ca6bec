"""Reports over a listing of lake objects (``path``, ``length``, ``modification_time``).

A listing can hold millions of objects; every report here is a projection
with built-in string and array functions, a filter, or one aggregation,
so the listing is processed in parallel and never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.paths import path_key, path_keys
from tidemark.functions.times import FLOOR_STAMP, INSTANT_FORMAT, parse_instant
from tidemark.functions.wildcard import wildcard_to_regex
from tidemark.schemas import STAMP_COLUMN


def partition_path_keys(listing: DataFrame) -> DataFrame:
    """``path`` and ``keys``: all ``key=value`` segments of the path as a text map."""
    return listing.select("path", path_keys("path").alias("keys"))


def partition_path_key_lookup(listing: DataFrame, key: str) -> DataFrame:
    """``path`` and ``value``: the value of ``key`` in the path (last occurrence wins), or null."""
    return listing.select("path", path_key("path", key).alias("value"))


def file_inventory(listing: DataFrame, pattern: str) -> DataFrame:
    """Objects whose whole path matches the wildcard ``pattern`` and that are not empty.

    ``*`` also matches ``/``; ``?`` is one character; ``[...]`` a set.
    """
    return listing.where(F.col("path").rlike(wildcard_to_regex(pattern)) & (F.col("length") > 0)).select(
        "path", "length"
    )


def lake_partition_inventory(listing: DataFrame) -> DataFrame:
    """Per dataset folder and partition: file count, bytes, empty files and newest change.

    The file name is dropped; ``dataset`` is the folder segments before the
    first one holding ``=``, ``partition`` that segment and all after it (the
    empty string when there is none).  Text stays as written.
    """
    folders = F.split(F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1), "/")
    first_key = F.array_position(F.transform(folders, lambda s: F.instr(s, "=") > 0), True)
    dataset = F.when(first_key == 0, F.array_join(folders, "/")).otherwise(
        F.array_join(F.slice(folders, F.lit(1), (first_key - 1).cast("int")), "/")
    )
    partition = F.when(first_key == 0, F.lit("")).otherwise(
        F.array_join(F.slice(folders, first_key.cast("int"), F.size(folders)), "/")
    )
    return (
        listing.select(dataset.alias("dataset"), partition.alias("partition"), "length", "modification_time")
        .groupBy("dataset", "partition")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").cast("bigint").alias("bytes"),
            F.count_if(F.col("length") == 0).alias("empty_files"),
            F.max("modification_time").alias("latest"),
        )
    )


def stamp_of(path_col: str = "path", key: str = "ingestion_timestamp"):
    """The run stamp of a path's ``key`` folder (``%3A`` read as a colon) as a UTC instant."""
    text = F.regexp_replace(path_key(path_col, key), "(?i)%3A", ":")
    return parse_instant(text)


def newest_stamp(listing: DataFrame, pattern: str) -> DataFrame:
    """One row, ``watermark``: the greatest parsable stamp among files matching ``pattern``
    (the floor stamp when there is none), as UTC text."""
    matched = listing.where(F.col("path").rlike(wildcard_to_regex(pattern)))
    return matched.agg(
        F.date_format(
            F.coalesce(F.max(stamp_of()), F.lit(FLOOR_STAMP).try_cast("timestamp")), INSTANT_FORMAT
        ).alias("watermark")
    )


RAW_FEED_FILES = "raw/history_feed/ingestion_timestamp=*/*.parquet"
STAGED_FEED_FILES = "staging/history_stage/ingestion_timestamp=*/*.parquet"


def raw_new_batch_files(
    listing: DataFrame, raw_pattern: str = RAW_FEED_FILES, staged_pattern: str = STAGED_FEED_FILES
) -> DataFrame:
    """Raw files whose stamp folder is strictly newer than the newest staged stamp folder.

    Only the one-row watermark reaches the driver; it then filters the
    listing as a literal.  Files whose stamp does not parse are ignored;
    empty files count.
    """
    watermark = newest_stamp(listing, staged_pattern).first()["watermark"]
    raw = listing.where(F.col("path").rlike(wildcard_to_regex(raw_pattern)))
    stamped = raw.select("path", "length", stamp_of().alias("stamp"))
    return stamped.where(F.col("stamp") > F.lit(watermark).try_cast("timestamp"))


def stamp_partition_health(files: DataFrame, raw_pattern: str, staged_pattern: str) -> DataFrame:
    """Files, rows and bytes per run stamp in the raw and the staged zone, and what is wrong.

    ``finding`` is the first that holds: ``missing`` (nothing staged), ``orphan``
    (nothing raw), ``partial`` or ``repeated`` (fewer or more rows staged than
    landed), ``complete``.  Files with an unreadable stamp are left out.
    """
    folder = F.regexp_extract("path", f"(?:^|/){STAMP_COLUMN}=([^/]*)/", 1)
    stamp = F.regexp_replace(folder, "(?i)%3A", ":").try_cast("timestamp")
    zone = F.when(F.col("path").rlike(wildcard_to_regex(raw_pattern)), "raw").when(F.col("path").rlike(wildcard_to_regex(staged_pattern)), "staged")
    placed = files.select(stamp.alias("stamp"), zone.alias("zone"), "row_count", "length").where("stamp is not null and zone is not null")
    total = lambda value, of: F.coalesce(F.sum(F.when(F.col("zone") == of, value)), F.lit(0)).cast("bigint")
    sums = [
        total(value, of).alias(f"{of}_{name}")
        for of in ("raw", "staged")
        for name, value in (("files", F.lit(1)), ("rows", F.col("row_count")), ("bytes", F.col("length")))
    ]
    finding = (
        F.when(F.col("staged_files") == 0, "missing")
        .when(F.col("raw_files") == 0, "orphan")
        .when(F.col("staged_rows") < F.col("raw_rows"), "partial")
        .when(F.col("staged_rows") > F.col("raw_rows"), "repeated")
        .otherwise("complete")
    )
    return placed.groupBy("stamp").agg(*sums).withColumn("finding", finding)
