"""Staging: typed, validated feed batches partitioned by run stamp, and the
staged dump table rebuilt from SQL dump text."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog.tables import add_partitions, external_table, external_table_partitioned
from tidemark.functions.times import FLOOR_STAMP
from tidemark.operators.contract import (
    ContractViolation,
    column_set_difference,
    contract_errors,
    require_non_null,
)
from tidemark.operators.dumps import explode_tokens, statement_filter, typed_columns
from tidemark.operators.feed import stamp_after, stamp_at_or_after, staging_cast
from tidemark.operators.quarantine import QUARANTINED, judge_points, loose_history_rows
from tidemark.schemas import DUMP_HISTORY, RAW_FEED_COLUMNS, STAGED_FEED, STAMP_COLUMN
from tidemark.session import NO_VALUE, move_folder, new_run_folder, newest_partition, partition_values, path_exists, replacing
from tidemark.sinks.files import overwrite_dataset, overwrite_partitions, write_partitioned


@dataclass(frozen=True)
class StageResult:
    """The staging watermark a run started from and the rows it staged."""

    watermark: str | None
    rows_written: int


def read_staged(spark: SparkSession, staging_root: str) -> DataFrame:
    """The staged feed at ``staging_root`` with its declared types (stamps from folder names)."""
    return spark.read.schema(STAGED_FEED).parquet(staging_root)


def read_staged_or_empty(spark: SparkSession, staging_root: str) -> DataFrame:
    """:func:`read_staged`, without rows while nothing has been staged."""
    return read_staged(spark, staging_root) if path_exists(spark, staging_root) else spark.createDataFrame([], STAGED_FEED)


def staged_watermark(spark: SparkSession, staging_root: str) -> str | None:
    """Newest run stamp already staged, or ``None`` when staging is absent or empty.

    Read from the names of the stamp folders.
    """
    newest = newest_partition(spark, staging_root, STAMP_COLUMN)
    return dt.datetime.fromisoformat(newest).isoformat(timespec="microseconds") + "Z" if newest else None


def _check_raw_columns(raw: DataFrame) -> None:
    missing, extra = column_set_difference(raw, RAW_FEED_COLUMNS)
    if missing or extra:
        raise ContractViolation(f"raw feed columns differ: missing {missing}, unexpected {extra}")


def _new_rows(raw: DataFrame, predicate) -> DataFrame:
    # A stamp that is null or does not parse is never silently skipped: it is
    # selected and then fails the contract.
    return raw.where(predicate | F.col(STAMP_COLUMN).try_cast("timestamp").isNull())


def stage_batches(staged: DataFrame, staging_root: str, mode: str = "append", rebalance: bool = True) -> bool:
    """Write ``staged`` partitioned by run stamp, holding it to the contract in the same pass.

    A null or unconvertible value fails the write job, which then publishes
    nothing, and surfaces as :class:`ContractViolation`.  With no rows
    nothing is written (a probe reads at most one row).  Returns whether
    anything was written.
    """
    if path_exists(staged.sparkSession, f"{staging_root}/_spark_metadata"):
        # Spark reads only the files in a stream's own log, so rows written here would be lost to readers.
        raise ValueError(f"{staging_root} is written by a stream; stage batches into another folder")
    if staged.isEmpty():
        return False
    checked = require_non_null(staged)
    with contract_errors():
        if mode == "replace_stamps":
            overwrite_partitions(checked, staging_root, [STAMP_COLUMN], rebalance=rebalance)
        else:
            write_partitioned(checked, staging_root, [STAMP_COLUMN], mode="append", rebalance=rebalance)
    return True


def _staged_rows_since(spark: SparkSession, staging_root: str, predicate) -> int:
    # Stamp folders are pruned and Parquet row counts come from file footers.
    return read_staged(spark, staging_root).where(predicate).count()


def register_staging(spark: SparkSession, staging_root: str, table_name: str | None, staged_before: str | None = None) -> None:
    """Register the staged table over its folder; nothing to register before the first batch.

    If the table was registered when stamps up to ``staged_before`` were staged, only
    later ones are added, so that the cost doesn't grow with the history.
    """
    if table_name and staged_before and spark.catalog.tableExists(table_name):
        newest = dt.datetime.fromisoformat(staged_before).replace(tzinfo=None)
        stamps = [v for v, _ in partition_values(spark, staging_root, STAMP_COLUMN) if v != NO_VALUE]
        add_partitions(spark, table_name, STAMP_COLUMN, [v for v in stamps if dt.datetime.fromisoformat(v) > newest])
        spark.catalog.refreshTable(table_name)
    elif table_name and path_exists(spark, staging_root):
        external_table_partitioned(
            spark,
            table_name,
            f"{staging_root}/*.parquet",
            partition_types={STAMP_COLUMN: "timestamp"},
            schema=STAGED_FEED,
        )


def incremental_stage(
    spark: SparkSession,
    raw: DataFrame,
    staging_root: str,
    table_name: str | None = None,
    rebalance: bool = True,
) -> StageResult:
    """Stage raw feed batches newer than the staging watermark.

    The watermark is the newest stamp already staged (the floor
    ``0001-01-01T00:00:00Z`` when staging is empty).  New rows are raw rows
    whose stamp is strictly above it.  The raw column set must be exactly
    the seven feed columns (checked before any data is read); rows are cast,
    checked for nulls and appended by run stamp in one pass, and any breach
    fails the job so that nothing is published.  With no new batch nothing
    is written.  The staged table is registered after every run.
    ``rebalance=False`` writes without the file-sizing shuffle, for a raw zone
    read by stamp folders (each input split then holds a single stamp).
    """
    _check_raw_columns(raw)
    watermark = staged_watermark(spark, staging_root)
    newer = stamp_after(STAMP_COLUMN, watermark or FLOOR_STAMP)
    wrote = stage_batches(staging_cast(_new_rows(raw, newer)), staging_root, rebalance=rebalance)
    written = _staged_rows_since(spark, staging_root, newer) if wrote else 0
    register_staging(spark, staging_root, table_name, staged_before=watermark)
    return StageResult(watermark=watermark, rows_written=written)


def stage_replay_from_stamp(
    spark: SparkSession,
    raw: DataFrame,
    staging_root: str,
    replay_from: str | dt.datetime,
    table_name: str | None = None,
) -> StageResult:
    """Re-stage every raw batch stamped at or after ``replay_from``.

    Exactly the staged stamp partitions that receive rows are replaced;
    older partitions are not rewritten.  Checks are those of
    :func:`incremental_stage`, run before anything changes, so a failed
    replay leaves staging as it was.  Replaying twice gives the same table.
    """
    _check_raw_columns(raw)
    since = stamp_at_or_after(STAMP_COLUMN, replay_from)
    wrote = stage_batches(staging_cast(_new_rows(raw, since)), staging_root, mode="replace_stamps")
    written = _staged_rows_since(spark, staging_root, since) if wrote else 0
    register_staging(spark, staging_root, table_name)
    return StageResult(watermark=None, rows_written=written)


def parse_dump(lines: DataFrame, table: str = "market_history", id_column: str = "line_id") -> DataFrame:
    """Typed rows of ``table`` from dump lines (``value`` text, one statement per line)."""
    tokens = explode_tokens(statement_filter(lines, table), id_column)
    return typed_columns(tokens, keep=(id_column, "tuple_no"))


def dump_to_table(
    spark: SparkSession,
    lines: DataFrame,
    destination: str,
    table_name: str | None = None,
    table: str = "market_history",
) -> int:
    """Rebuild the staged dump table from all dump lines.

    Keeps the table's ``INSERT`` lines, splits tuples and fields, types them
    and writes Snappy Parquet beside ``destination``, which it then replaces.
    A tuple without eight fields, or a statement with text outside its tuples
    (cut short, unbalanced quotes), fails the job and leaves the old table.  ``lines`` needs a ``value`` column (as from
    :func:`tidemark.sources.files.dump_text_scan`); a line id column is added
    when absent.  Returns 0 (problems raise).
    """
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    rows = typed_columns(explode_tokens(statement_filter(lines, table), "line_id"), keep=())
    with contract_errors(), replacing(spark, destination) as building:
        overwrite_dataset(rows.select(*DUMP_HISTORY.fieldNames()), building)
    if table_name:
        external_table(spark, table_name, destination)
    return 0


def read_staged_dump(spark: SparkSession, destination: str) -> DataFrame:
    """The staged dump table at ``destination`` with its declared types."""
    return spark.read.schema(DUMP_HISTORY).parquet(destination)


def stage_with_quarantine(spark: SparkSession, responses: DataFrame, staging_root: str, quarantine_root: str) -> None:
    """Stage the good points of fetched feed responses and set the bad ones aside.

    A point with a null or unconvertible value goes to ``quarantine_root`` with its
    values as given and the names of the bad columns; all others are staged.  Both
    are laid out by run stamp, the quarantine by its text.  A stamp's folders are
    replaced in both places, so running again, also after a stop, doubles nothing,
    and points that were mended since move over.  If a stamp has no more rows in
    one place, its old folder there moves to ``<root>__replaced-<id>``.
    """
    folder = new_run_folder(spark, "judged")
    judge_points(loose_history_rows(responses)).write.parquet(folder)  # judged once for both places
    judged, given = spark.read.parquet(folder), F.col("given").getField(STAMP_COLUMN)
    good = F.size("broken") == 0
    staged = judged.where(good).select(*STAGED_FEED.fieldNames())
    bad = judged.where(~good).withColumnRenamed(STAMP_COLUMN, "stamp").withColumn(STAMP_COLUMN, given)
    for rows, root in ((staged, staging_root), (bad.select(*QUARANTINED.fieldNames()), quarantine_root)):
        overwrite_partitions(rows, root, [STAMP_COLUMN])

    run = folder.rsplit("-", 1)[-1]
    for root, stamp, here in ((staging_root, F.col(STAMP_COLUMN), good), (quarantine_root, given, ~good)):
        by_stamp = judged.groupBy(stamp.cast("string").alias("stamp")).agg(F.bool_or(here).alias("here"))
        emptied = {row["stamp"] or NO_VALUE for row in by_stamp.where("not here").toLocalIterator()}
        for value, name in list(partition_values(spark, root, STAMP_COLUMN)):
            if value in emptied:
                move_folder(spark, f"{root}/{name}", f"{root}__replaced-{run}/{name}")


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Quarantined points in staging columns, with ``broken`` and the values as ``given``."""
    found = path_exists(spark, quarantine_root)
    rows = spark.read.schema(QUARANTINED).parquet(quarantine_root) if found else spark.createDataFrame([], QUARANTINED)
    return rows.drop(STAMP_COLUMN).withColumnRenamed("stamp", STAMP_COLUMN).select(*STAGED_FEED.fieldNames(), "broken", "given")
