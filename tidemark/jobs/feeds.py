"""Jobs of the feed landing steps: key batches, JSON flattening, raw landing, gold series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import batching, coverage, json_feeds, market_index
from tidemark.operators.contract import contract_report
from tidemark.operators.feed import staging_cast
from tidemark.plans import feed_landing, staging
from tidemark.session import new_run_folder, use_utc
from tidemark.tables import read_table

# Run window used by the registered request-plan job.
PLAN_WINDOW = ("2024-01-10", "2024-01-11")
# Run stamp given to all rows by the registered landing job.
LANDING_STAMP = "2024-02-01T06:00:00Z"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def size_bounded_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item keys packed in list order into batches of more than 3,500 key characters."""
    return batching.size_bounded_batches(_table(spark, tables_dir, "item_keys"))


def feed_request_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history-feed requests of one run: key batches with the request window."""
    keys = batching.size_bounded_batches(_table(spark, tables_dir, "item_keys"))
    return batching.request_plan(keys, *PLAN_WINDOW)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "feed_responses")


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "gold_responses")


def json_flatten_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per price point of every history-feed body."""
    return json_feeds.flatten_history(_responses(spark, tables_dir), keep=["request_id"])


def json_flatten_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per point of every gold-price body (time as given)."""
    return json_feeds.flatten_gold(_gold(spark, tables_dir), keep=["request_id"])


def history_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every history-feed response in a raw zone by run stamp and read it back."""
    raw_root = f"{new_run_folder(spark, 'raw')}/history_feed"
    feed_landing.ingest_history_responses(_responses(spark, tables_dir), raw_root)
    return feed_landing.read_raw(spark, raw_root)


def gold_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every gold-price point, typed, partitioned by run stamp, and read it back."""
    root = f"{new_run_folder(spark, 'raw')}/gold_feed"
    feed_landing.ingest_gold_responses(_gold(spark, tables_dir), root)
    return feed_landing.read_gold(spark, root)


def gold_hourly_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean hourly gold price from all overlapping responses."""
    return json_feeds.gold_hourly_series(json_feeds.gold_points(_gold(spark, tables_dir)))


def land_batch_job(spark: SparkSession, tables_dir: str, stamp: str = LANDING_STAMP) -> DataFrame:
    """Land all flattened history points under one run stamp and read that folder back."""
    raw_root = f"{new_run_folder(spark, 'raw')}/history_feed"
    points = json_feeds.flatten_history(_responses(spark, tables_dir))
    feed_landing.land_run(points, raw_root, stamp)
    return feed_landing.read_raw(spark, raw_root).where(F.col("ingestion_timestamp") == stamp)


def data_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging contract's report over landed and cast history-feed responses."""
    raw_root = f"{new_run_folder(spark, 'raw')}/history_feed"
    feed_landing.ingest_history_responses(_responses(spark, tables_dir), raw_root)
    return contract_report(staging_cast(feed_landing.read_raw(spark, raw_root)))


def stage_with_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history-feed points, the good ones read from staging and the bad ones from quarantine."""
    root = new_run_folder(spark, "judged-feed")
    staging.stage_with_quarantine(spark, _responses(spark, tables_dir), f"{root}/history_stage", f"{root}/quarantine")
    no_faults = F.array().cast("array<string>").alias("broken")
    staged = staging.read_staged_or_empty(spark, f"{root}/history_stage").select("*", no_faults)
    return staged.union(staging.read_quarantine(spark, f"{root}/quarantine").drop("given"))


def feed_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days for which each listed item key was never requested."""
    return coverage.coverage_gaps(_table(spark, tables_dir, "item_keys"), _responses(spark, tables_dir))


def backfill_request_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that close all gaps in the feed's coverage."""
    return coverage.backfill_requests(_table(spark, tables_dir, "item_keys"), feed_coverage_gaps_job(spark, tables_dir))


def item_key_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the feed was asked for each listed item key, and what it answered."""
    return market_index.key_answers(_table(spark, tables_dir, "item_keys"), _responses(spark, tables_dir))
