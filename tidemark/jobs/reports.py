"""Report jobs over the feed, the dump and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.feeds import gold_hourly_series_job
from tidemark.jobs.market import _lines, _raw
from tidemark.operators import audits, history, market_index
from tidemark.operators.contract import require_non_null
from tidemark.operators.feed import conform_feed, staging_cast
from tidemark.plans import mart as mart_plan
from tidemark.plans import staging, summaries
from tidemark.session import new_run_folder
from tidemark.tables import read_table

# The reports read the mart or the staged feed.  Over bare input tables they
# use the rows a full build would write, computed in the same plan: the raw
# feed is cast and held to the staging contract row by row (a breach fails the
# report as it would fail the build), and the dump is parsed with its
# field-count check.


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_non_null(staging_cast(_raw(spark, tables_dir)))


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.parse_dump(_lines(spark, tables_dir)).drop("line_id", "tuple_no")


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_plan.mart_rows(_staged(spark, tables_dir), _dump(spark, tables_dir))


def mart_latest_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per market observation of a fully refreshed mart, from its latest ingestion."""
    return audits.latest_observations(_mart(spark, tables_dir))


def item_daily_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, silver and average price per item, quality and market."""
    return audits.item_daily_prices(audits.latest_observations(_mart(spark, tables_dir)))


def mart_day_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, stamps, items and silver per ingestion day of a fully refreshed mart."""
    return audits.mart_day_summary(_mart(spark, tables_dir))


def feed_overlap_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged observations fetched under two or more run stamps."""
    return audits.feed_overlap_observations(_staged(spark, tables_dir))


def raw_batch_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, event-time spread, distinct items and series, and repeats of each raw batch."""
    return audits.raw_batch_inventory(_raw(spark, tables_dir))


def dump_duplicate_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump record ids stored more than once, with their number of versions."""
    return audits.dump_duplicate_ids(_dump(spark, tables_dir))


def gold_daily_ohlc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low and close of the clean hourly gold series."""
    from tidemark.jobs.feeds import gold_hourly_series_job

    return audits.gold_daily_ohlc(gold_hourly_series_job(spark, tables_dir))


def feed_batch_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each landed batch's newest point lags its run stamp; late backfills flagged."""
    return audits.feed_batch_lateness(_raw(spark, tables_dir))


def item_price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each item's average price per quality and market."""
    return audits.item_price_changes(item_daily_prices_job(spark, tables_dir))


def market_price_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, quality and day, the cheapest and dearest market and the price spread between them."""
    return audits.market_price_spread(item_daily_prices_job(spark, tables_dir))


def mart_source_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, market and time, whether the feed and the dumps hold it and how their amounts differ."""
    later = staging.parse_dump(read_table(spark, tables_dir, "recent_dump_lines")).drop("line_id", "tuple_no")
    dump = mart_plan.dump_mart_rows(_dump(spark, tables_dir).union(later))
    return history.source_overlap(conform_feed(_staged(spark, tables_dir)), dump)


def observation_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of every observation over the feed runs that returned it."""
    return history.observation_versions(staging_cast(_raw(spark, tables_dir)))


def item_prices_in_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation's silver price in gold."""
    return history.prices_in_gold(staging_cast(_raw(spark, tables_dir)), gold_hourly_series_job(spark, tables_dir))


def rolling_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the feed runs of the seven days up to each day fetched, from one stored summary for each run."""
    root = new_run_folder(spark, "summaries")
    summaries.store_summaries(staging_cast(_raw(spark, tables_dir)), root)
    return summaries.rolling_distinct_counts(spark, root)


def market_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly price level of the whole market."""
    return market_index.price_index(staging_cast(_raw(spark, tables_dir)))
