"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` is stored below ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored below ``tables_dir`` as ``<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
