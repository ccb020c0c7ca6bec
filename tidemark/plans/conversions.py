"""Format conversions between lake folders."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.sinks.files import write_partitioned
from tidemark.sources.files import csv_reader


def csv_to_partitioned_parquet(
    spark: SparkSession, source: str, schema: StructType, destination: str, partition_columns: list[str]
) -> None:
    """Read headed CSV files at ``source`` with ``schema`` and write Parquet in
    ``key=value`` folders of ``partition_columns``.  Zero-byte files add nothing;
    null partition values survive in the default partition folder.  Text stays as
    written, and empty text stays apart from null."""
    df = csv_reader(spark).schema(schema).csv(source)
    write_partitioned(df, destination, partition_columns, mode="append")
