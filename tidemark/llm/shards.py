"""Sorted, sharded output files that appear under their final names all at once.

Tasks write files under temporary names in a shared folder and report them as
rows.  Those rows are saved first, which settles the attempt that counts when
Spark ran a task twice; then the files are renamed and the manifest written.
Readers take their file list from the manifest only.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Keys looked at to place the borders between shards: at least so many, and so many for each shard.
KEYS_FOR_CUTS = 20_000
KEYS_PER_SHARD = 16


def range_cuts(df: DataFrame, key: str, rows: int, shards: int) -> list[int]:
    """Keys that cut ``df`` into up to ``shards`` ranges of similar row counts.

    The keys looked at are chosen by their hash, so the same rows always give
    the same borders, and so the same files.
    """
    if shards <= 1:
        return []
    every = max(1, rows // max(KEYS_FOR_CUTS, KEYS_PER_SHARD * shards))
    chosen = df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(every)) == 0))
    keys = np.unique(chosen.select(F.col(key).cast("long")).toArrow()[0].to_numpy())
    return np.unique(keys[len(keys) * np.arange(1, shards) // shards]).tolist() if len(keys) else []


def shard_of(key: Column, cuts: list[int]) -> Column:
    """The number of the range between ``cuts`` that ``key`` falls in; null keys go to the first."""
    if not cuts:
        return F.lit(0)
    borders = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return place(F.coalesce(key.cast(LongType()), F.lit(min(cuts[0] - 1, cuts[0]))))


def in_shards(df: DataFrame, key: str, cuts: list[int], *then_by: str) -> DataFrame:
    """``df`` with a ``shard`` column, one partition per shard, each sorted by ``key`` and ``then_by``."""
    return (
        df.withColumn("shard", shard_of(F.col(key), cuts))
        .repartitionById(len(cuts) + 1, F.col("shard"))
        .sortWithinPartitions(F.col(key).asc_nulls_first(), *then_by)
    )


class TemporaryFile:
    """An output file of one task attempt, under a name no other attempt uses."""

    def __init__(self, folder: str, suffix: str):
        self.filesystem, root = FileSystem.from_uri(folder)
        self.name = f"unfinished/{uuid.uuid4().hex}{suffix}"
        path = posixpath.join(root, self.name)
        self.filesystem.create_dir(posixpath.dirname(path), recursive=True)
        self.stream = self.filesystem.open_output_stream(path, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.stream.close()


def publish(written: DataFrame, folder: str) -> DataFrame:
    """Give the files that ``written`` reports their final names; returns the manifest.

    ``written`` has one row per file with ``temporary_name``, ``file_name`` and
    any other columns.  Renaming can be repeated: a file already in place is
    left there.
    """
    spark = written.sparkSession
    attempts, manifest = f"{folder}/attempts", f"{folder}/manifest"
    written.write.parquet(attempts)

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        for batch in batches:
            for old, new in zip(batch["temporary_name"].to_pylist(), batch["file_name"].to_pylist(), strict=True):
                source, target = posixpath.join(root, old), posixpath.join(root, new)
                if filesystem.get_file_info(source).type != FileType.NotFound:
                    filesystem.move(source, target)
                elif filesystem.get_file_info(target).type == FileType.NotFound:
                    raise FileNotFoundError(source)
            yield batch

    saved = spark.read.parquet(attempts)
    saved.mapInArrow(rename, saved.schema).write.parquet(manifest)
    filesystem, root = FileSystem.from_uri(folder)
    for left in ("unfinished", "attempts"):
        if filesystem.get_file_info(posixpath.join(root, left)).type == FileType.Directory:
            filesystem.delete_dir(posixpath.join(root, left))
    return spark.read.parquet(manifest)


def manifest_of(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the files published in ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def one_task_per_file(manifest: DataFrame) -> DataFrame:
    """The manifest's ``file_name`` column, each file in a partition of its own."""
    return manifest.select("file_name", "file_no").repartitionByRange(max(manifest.count(), 1), "file_no")


def published_files(folder: str) -> list[str]:
    """Names of the data files below ``folder``."""
    filesystem, root = FileSystem.from_uri(folder)
    found = filesystem.get_file_info(FileSelector(root))
    return sorted(info.base_name for info in found if info.type == FileType.File)
