"""Jobs over the lake listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import lake_listing
from tidemark.session import use_utc
from tidemark.tables import read_table

# Key looked up by the registered single-key job.
LOOKUP_KEY = "ingestion_timestamp"
# Pattern of the registered inventory job: staged feed files.
INVENTORY_PATTERN = "staging/history_stage/ingestion_timestamp=*/*.parquet"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "lake_files")


def partition_path_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``key=value`` folder segments of every listed path, as a map."""
    return lake_listing.partition_path_keys(_listing(spark, tables_dir))


def partition_path_key_lookup_job(spark: SparkSession, tables_dir: str, key: str = LOOKUP_KEY) -> DataFrame:
    """The value of one folder key in every listed path."""
    return lake_listing.partition_path_key_lookup(_listing(spark, tables_dir), key)


def file_inventory_job(spark: SparkSession, tables_dir: str, pattern: str = INVENTORY_PATTERN) -> DataFrame:
    """Non-empty listed objects matching a wildcard pattern."""
    return lake_listing.file_inventory(_listing(spark, tables_dir), pattern)


def lake_partition_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, empty files and newest change per dataset folder and partition."""
    return lake_listing.lake_partition_inventory(_listing(spark, tables_dir))


def raw_new_batch_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed files newer than the newest staged stamp folder."""
    return lake_listing.raw_new_batch_files(_listing(spark, tables_dir))


def stamp_partition_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged stamp partitions compared with the raw batches they come from."""
    use_utc(spark)
    files = read_table(spark, tables_dir, "batch_files")
    return lake_listing.stamp_partition_health(files, "raw/history_feed/ingestion_timestamp=*/*.parquet", INVENTORY_PATTERN)
