"""Jobs of the feed-staging, dump and mart steps over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import dumps, feed
from tidemark.plans import mart as mart_plan
from tidemark.plans import staging
from tidemark.schemas import MART_COLUMNS, STAGED_FEED
from tidemark.session import new_run_folder, use_utc
from tidemark.tables import read_table

# Parameters of the registered jobs.
NEW_BATCHES_WATERMARK = "2024-02-15T00:00:00Z"
LOOKBACK_WINDOW = ("2024-02-01", "2024-02-08")
REPLAY_FROM_STAMP = "2024-03-01T00:00:00Z"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "history_raw")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "dump_lines").select("line_id", "value")


# -- feed ---------------------------------------------------------------------------------


def staging_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed rows coerced to staging types (no filtering, repeats kept)."""
    return feed.staging_cast(_raw(spark, tables_dir))


def new_batches_job(spark: SparkSession, tables_dir: str, watermark: str = NEW_BATCHES_WATERMARK) -> DataFrame:
    """Raw feed rows of batches stamped strictly after ``watermark``."""
    return feed.new_batches(_raw(spark, tables_dir), watermark)


def high_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest run stamp of the cast feed, or the floor stamp when it is empty."""
    return feed.high_watermark(feed.staging_cast(_raw(spark, tables_dir)))


def lookback_window_job(
    spark: SparkSession, tables_dir: str, start: str = LOOKBACK_WINDOW[0], end: str = LOOKBACK_WINDOW[1]
) -> DataFrame:
    """Cast feed rows of the run window ``[start - 1 day, end)``."""
    return feed.lookback_window_filter(feed.staging_cast(_raw(spark, tables_dir)), start, end)


def conform_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast feed rows in mart columns."""
    return feed.conform_feed(feed.staging_cast(_raw(spark, tables_dir)))


def _table_name(run_folder: str, base: str) -> str:
    """A catalog name unique to the run (the run folder's suffix)."""
    return f"{base}_{run_folder.rsplit('-', 1)[-1]}"


def incremental_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every raw batch into an empty staging folder and return the registered staged table."""
    root = new_run_folder(spark, "staging")
    name = _table_name(root, "history_stage")
    staging.incremental_stage(spark, _raw(spark, tables_dir), f"{root}/history_stage", table_name=name)
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], STAGED_FEED)
    return spark.table(name)


def stage_replay_job(spark: SparkSession, tables_dir: str, replay_from: str = REPLAY_FROM_STAMP) -> DataFrame:
    """Stage every raw batch, replay staging from ``replay_from`` and return the staged table."""
    root = new_run_folder(spark, "replay")
    raw = _raw(spark, tables_dir)
    staging.incremental_stage(spark, raw, f"{root}/history_stage")
    staging.stage_replay_from_stamp(spark, raw, f"{root}/history_stage", replay_from)
    return staging.read_staged(spark, f"{root}/history_stage")


# -- dump ---------------------------------------------------------------------------------


def dump_statement_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines inserting into ``market_history``."""
    return dumps.statement_filter(_lines(spark, tables_dir), "market_history")


def dump_explode_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of unquoted text fields per ``market_history`` tuple."""
    return dumps.explode_rows(dumps.statement_filter(_lines(spark, tables_dir)))


def dump_typed_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``market_history`` tuples with their eight fields named and typed."""
    return staging.parse_dump(_lines(spark, tables_dir))


def _dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_typed_columns_job(spark, tables_dir).drop("line_id", "tuple_no")


def granularity_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dump rows at six-hour aggregation."""
    return dumps.granularity_filter(_dump_rows(spark, tables_dir))


def distinct_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hour dump rows collapsed to distinct observations."""
    return dumps.distinct_observations(dumps.granularity_filter(_dump_rows(spark, tables_dir)))


def conform_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All typed dump rows in mart columns."""
    return dumps.conform_dump(_dump_rows(spark, tables_dir))


def dump_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the staged dump folder from all dump lines and return the registered table."""
    root = new_run_folder(spark, "dump")
    name = _table_name(root, "market_history")
    staging.dump_to_table(spark, _lines(spark, tables_dir), f"{root}/market_history", table_name=name)
    return spark.table(name)


def union_all_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed feed rows followed by conformed dump rows, as a bag."""
    return mart_plan.union_all_sources(conform_feed_job(spark, tables_dir), conform_dump_job(spark, tables_dir))


# -- mart ---------------------------------------------------------------------------------


def build_full_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> str:
    """Stage all feed batches, rebuild the dump table and fully refresh the mart.

    Returns the mart's catalog name (the mart and its watermark table are
    registered).  A staging failure happens before the mart is touched.
    """
    root = root or new_run_folder(spark, "mart")
    staging_root, dump_root, mart_root = f"{root}/history_stage", f"{root}/market_history", f"{root}/mart"
    staging.incremental_stage(spark, _raw(spark, tables_dir), staging_root)
    staging.dump_to_table(spark, _lines(spark, tables_dir), dump_root)
    staged = staging.read_staged_or_empty(spark, staging_root)
    name = _table_name(root, "market_price_mart")
    # Staging has just gathered every stamp into few files, which the mart's days take over.
    dump = staging.read_staged_dump(spark, dump_root)
    mart_plan.mart_full_refresh(spark, staged, dump, mart_root, table_name=name, rebalance=False)
    return name


def mart_full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered mart after a full refresh from all feed batches and the whole dump."""
    return spark.table(build_full_mart(spark, tables_dir)).select(*MART_COLUMNS)


def watermark_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row watermark table registered beside a fully refreshed mart."""
    return spark.table(mart_plan.watermark_table_name(build_full_mart(spark, tables_dir)))


