"""File sinks.

Writes go through Spark's file commit protocol: task output is staged and
only published when the whole job commits, so a failed job leaves no
partial files behind and a lost executor only re-runs its tasks.

Partitioned writes carry a ``REBALANCE`` hint on the partition columns: one
shuffle that gathers each partition value into few files, while adaptive
execution splits a value holding a large share of the rows over several
tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog.formats import resolve_format

# How many files a task may have open before it sorts its rows by folder.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _writer(df: DataFrame, fmt: str, header: bool):
    name = resolve_format(fmt, allowed=("parquet", "csv", "avro", "orc", "json"))
    writer = df.write.format(name)
    if name == "parquet":
        writer = writer.option("compression", "snappy")
    if fmt.lower() == "csv":
        writer = writer.option("header", str(header).lower())
        writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    return writer


def overwrite_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace everything in ``path`` with the rows of ``df`` (Snappy Parquet by default)."""
    _writer(df, fmt, header=True).mode("overwrite").option("partitionOverwriteMode", "static").save(path)


def append_files(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Add the rows of ``df`` to ``path`` as new files, keeping those already there.

    Spark names every file with the job's unique id, so no existing file is
    changed or replaced.
    """
    _writer(df, fmt, header).mode("append").save(path)


def _check_partition_columns(df: DataFrame, partition_columns: list[str]) -> None:
    missing = [c for c in partition_columns if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the frame {df.columns}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: list[str],
    fmt: str = "parquet",
    mode: str = "append",
    header: bool = True,
    rebalance: bool = True,
) -> None:
    """Write ``df`` into nested ``key=value`` folders, one level per partition column.

    Partition columns leave the files.  Null values go to the default
    partition folder and values are escaped in folder names, so every row
    survives a round trip.  A partition column missing from the frame is an
    error raised before anything is written.  ``rebalance=False`` skips the
    file-sizing shuffle, for input whose splits already hold one partition
    value each (such as a raw zone read by stamp folders).
    """
    _check_partition_columns(df, partition_columns)
    if not partition_columns:
        _writer(df, fmt, header).mode(mode).save(path)
        return
    balanced = df.hint("rebalance", *partition_columns) if rebalance else df
    _writer(balanced, fmt, header).mode(mode).partitionBy(*partition_columns).save(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_columns: list[str], fmt: str = "parquet", rebalance: bool = True
) -> None:
    """Replace only the partitions present in ``df``; all others keep their files.

    An empty ``df`` changes nothing.  ``rebalance`` as in :func:`write_partitioned`.
    """
    _check_partition_columns(df, partition_columns)
    balanced = df.hint("rebalance", *partition_columns) if rebalance else df
    (
        _writer(balanced, fmt, header=True)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .save(path)
    )


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = 1) -> Iterator[None]:
    """Let tasks that write to at most ``folders`` folders skip the sort by folder, which would hold all their rows."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, str(folders + 1))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)


def land_batch(df: DataFrame, raw_root: str, stamp: str, stamp_column: str = "ingestion_timestamp") -> None:
    """Append all rows of one run under the single folder ``<stamp_column>=<stamp>``.

    Every row gets the run stamp ``stamp`` whatever it carried before; other
    stamp folders are untouched.
    """
    stamped = df.drop(stamp_column).withColumn(stamp_column, F.lit(stamp))
    write_partitioned(stamped, raw_root, [stamp_column], mode="append")
