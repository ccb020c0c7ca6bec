"""Merging the many small files that runs leave in the partitions of a table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import NO_VALUE, file_system, move_folder, new_run_folder, partition_values, path_exists, swap_folder
from tidemark.sinks.files import unsorted_writes
from tidemark.sources.files import object_listing

# Size of a file to aim for.
FILE_BYTES = 128 << 20
# Files that one job writes.  Up to 200, Spark deals rows out to them without holding the rows in memory.
FILES_AT_ONCE = 200


def crowded_partitions(spark: SparkSession, root: str, column: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """The ``column=value`` folders right below ``root`` with more files than their bytes need.

    Returns ``value`` (text), ``files`` and ``fewest``: how many files of ``file_bytes`` hold them.
    """
    value = F.url_decode(F.replace(F.regexp_extract("path", f"^{column}=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
    sizes = object_listing(spark, root, "*.parquet").groupBy(F.nullif(value, F.lit(NO_VALUE)).alias("value")).agg(
        F.count(F.lit(1)).cast("int").alias("files"), F.ceil(F.sum("length") / file_bytes).cast("int").alias("fewest")
    )
    return sizes.where("files > fewest")


def compact_partitions(spark: SparkSession, root: str, schema: StructType, column: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite every crowded ``column=value`` folder of the Parquet table at ``root`` into the fewest files.

    ``schema`` has the table's columns, ``column`` among them.  Files hold ``file_bytes``
    on average at most.  Rows, types and text stay as they are, and compact folders
    are not touched, so a second run does nothing.  Returns how many folders were
    rewritten.

    A folder is first rewritten beside the table and then takes the old one's place.
    Old folders stay in ``<root>__compacted``, for their owner to remove.  If a run
    stops between these two moves, the next one begins by putting the old folder
    back, so no row is lost.
    """
    root, rewritten = root.rstrip("/"), 0
    put_back(spark, root, column)
    while path_exists(spark, root):
        found = new_run_folder(spark, "crowded")
        crowded_partitions(spark, root, column, file_bytes).write.parquet(found)
        rows, before = spark.read.schema(schema).parquet(root), rewritten
        for number, folders in enumerate(file_groups(list(spark.read.parquet(found).toLocalIterator()))):
            run = f"{root}__compacted/run={found.rsplit('-', 1)[-1]}-{number}"
            write_merged(spark, rows, folders, column, f"{run}/new")
            for _, name in list(partition_values(spark, f"{run}/new", column)):
                gather_files(spark, f"{run}/new/{name}")
                if not path_exists(spark, f"{root}/{name}"):
                    raise FileNotFoundError(f"{root} writes the folder {name} in another way")
                swap_folder(spark, f"{run}/new/{name}", f"{root}/{name}", f"{run}/old/{name}")
                rewritten += 1
        if rewritten == before:
            break
    spark.catalog.refreshByPath(root)
    return rewritten


def file_groups(crowded: Iterable[Row]) -> Iterator[list[tuple[str | None, int, int]]]:
    """Crowded folders in groups that one job rewrites: value, number of files and number of the first one."""
    group, files = [], 0
    for value, fewest in ((row["value"], row["fewest"]) for row in crowded):
        if group and files + fewest > FILES_AT_ONCE:
            yield group
            group, files = [], 0
        group.append((value, fewest, files))
        files += fewest
    if group:
        yield group


def write_merged(spark: SparkSession, rows: DataFrame, folders: list[tuple[str | None, int, int]], column: str, path: str) -> None:
    """Write the ``rows`` of ``folders`` to ``path``, each file in a ``_file=number`` folder of its own.

    Every file has a task of its own, which passes rows on as they arrive.  Its memory
    therefore depends neither on the size of the file nor on that of the table.
    """
    kind = rows.schema[column].dataType
    values = [value for value, _, _ in folders]
    wanted = F.col(column).isin([F.lit(v).cast(kind) for v in values if v is not None]) | (F.col(column).isNull() & F.lit(None in values))
    files = spark.createDataFrame(folders, "_value string, _files int, _first int").withColumn("_value", F.col("_value").cast(kind))
    # Where a row goes follows from where it was stored, so that repeated tasks do the same.
    place = F.xxhash64("_metadata.file_path") + F.col("_metadata.row_index")
    placed = rows.where(wanted).select("*", place.alias("_place")).join(F.broadcast(files), F.col(column).eqNullSafe(F.col("_value")))
    numbered = placed.withColumn("_file", F.pmod("_place", "_files").cast("int"))
    dealt = numbered.repartitionById(sum(fewest for _, fewest, _ in folders), F.col("_first") + F.col("_file"))
    with unsorted_writes(spark):
        dealt.select(*rows.columns, "_file").write.partitionBy(column, "_file").option("compression", "snappy").parquet(path)


def gather_files(spark: SparkSession, folder: str) -> None:
    """Move the files of the ``_file=number`` folders in ``folder`` up into it."""
    for number, name in list(partition_values(spark, folder, "_file")):
        fs, path = file_system(spark, f"{folder}/{name}")
        for status in fs.listStatus(path):
            file = status.getPath().getName()
            move_folder(spark, f"{folder}/{name}/{file}", f"{folder}/{number}-{file}")


def put_back(spark: SparkSession, root: str, column: str) -> None:
    """Return folders that a stopped run has taken from ``root`` without putting new ones in their place."""
    for _, run in list(partition_values(spark, f"{root}__compacted", "run")):
        for _, name in list(partition_values(spark, f"{root}__compacted/{run}/new", column)):
            old = f"{root}__compacted/{run}/old/{name}"
            if path_exists(spark, old) and not path_exists(spark, f"{root}/{name}"):
                move_folder(spark, old, f"{root}/{name}")
