"""Jobs of the file sinks and catalog operations over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog.tables import replace_table_as
from tidemark.operators.relational import limit_rows
from tidemark.schemas import PEOPLE, RAW_FEED
from tidemark.session import new_run_folder, use_utc
from tidemark.sinks.files import append_files, overwrite_dataset, write_partitioned
from tidemark.sources.files import csv_reader, partitioned_parquet_scan
from tidemark.tables import read_table

# Rows taken by the registered limit job.
LIMIT_ROWS = 1000
# Income floor of the second query of the registered replace-table job.
HIGH_INCOME = 100_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def limit_rows_job(spark: SparkSession, tables_dir: str, n: int = LIMIT_ROWS) -> DataFrame:
    """Any ``n`` raw feed rows."""
    return limit_rows(_table(spark, tables_dir, "history_raw"), n)


def parquet_overwrite_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw feed to a folder twice in replace mode and read the folder back."""
    path = f"{new_run_folder(spark, 'overwrite')}/history_raw"
    raw = _table(spark, tables_dir, "history_raw")
    overwrite_dataset(raw, path)
    overwrite_dataset(raw, path)
    return spark.read.schema(RAW_FEED).parquet(path)


def append_sink_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Append the people table twice to an empty folder and read the folder back."""
    path = f"{new_run_folder(spark, 'append')}/people"
    people = _table(spark, tables_dir, "people")
    append_files(people, path, fmt)
    append_files(people, path, fmt)
    return csv_reader(spark).schema(PEOPLE).csv(path) if fmt == "csv" else spark.read.schema(PEOPLE).parquet(path)


def partitioned_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write people into ``gender=/state=`` folders and read the root back with text keys."""
    root = f"{new_run_folder(spark, 'partitioned')}/people"
    write_partitioned(_table(spark, tables_dir, "people"), root, ["gender", "state"])
    return partitioned_parquet_scan(spark, root, PEOPLE, ["gender", "state"]).select(*PEOPLE.fieldNames())


def replace_table_as_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table from all people, then replace it with the high-income people only."""
    run = new_run_folder(spark, "ctas")
    name = "people_" + run.rsplit("-", 1)[-1]
    people = _table(spark, tables_dir, "people")
    replace_table_as(spark, name, people, location=f"{run}/{name}")
    return replace_table_as(spark, name, people.where(F.col("income") >= HIGH_INCOME), location=f"{run}/{name}")
