"""Every job with expected-result SQL, compared as a bag of rows with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag, duck_connection
from tidemark.jobs import feeds, feeds_sql, files, files_sql, lake, lake_sql, market, market_sql, reports, reports_sql

# Jobs that write run over the smallest tables; read-only jobs over the next size.
WRITING = [
    (market.incremental_stage_job, market_sql.STAGED_FEED_SQL),
    (market.stage_replay_job, market_sql.STAGED_FEED_SQL),
    (market.dump_to_table_job, market_sql.DUMP_TO_TABLE_SQL),
    (market.mart_full_refresh_job, market_sql.MART_SQL),
    (market.watermark_table_job, market_sql.WATERMARK_TABLE_SQL),
    (reports.mart_latest_observations_job, reports_sql.MART_LATEST_OBSERVATIONS_SQL),
    (reports.item_daily_prices_job, reports_sql.ITEM_DAILY_PRICES_SQL),
    (reports.mart_day_summary_job, reports_sql.MART_DAY_SUMMARY_SQL),
    (reports.feed_overlap_observations_job, reports_sql.FEED_OVERLAP_OBSERVATIONS_SQL),
    (reports.dump_duplicate_ids_job, reports_sql.DUMP_DUPLICATE_IDS_SQL),
    (reports.item_price_changes_job, reports_sql.ITEM_PRICE_CHANGES_SQL),
    (reports.market_price_spread_job, reports_sql.MARKET_PRICE_SPREAD_SQL),
    (feeds.history_feed_ingest_job, feeds_sql.HISTORY_FEED_INGEST_SQL),
    (feeds.gold_feed_ingest_job, feeds_sql.GOLD_FEED_INGEST_SQL),
    (feeds.land_batch_job, feeds_sql.LAND_BATCH_SQL),
    (feeds.data_contract_job, feeds_sql.DATA_CONTRACT_SQL),
    (files.parquet_overwrite_sink_job, files_sql.PARQUET_OVERWRITE_SINK_SQL),
    (files.append_sink_job, files_sql.APPEND_SINK_SQL),
    (files.partitioned_sink_job, files_sql.PARTITIONED_SINK_SQL),
    (files.replace_table_as_job, files_sql.REPLACE_TABLE_AS_SQL),
]
READING = [
    (reports.market_price_index_job, reports_sql.MARKET_PRICE_INDEX_SQL),
    (feeds.item_key_answers_job, feeds_sql.ITEM_KEY_ANSWERS_SQL),
    (feeds.feed_coverage_gaps_job, feeds_sql.FEED_COVERAGE_GAPS_SQL),
    (feeds.stage_with_quarantine_job, feeds_sql.STAGE_WITH_QUARANTINE_SQL),
    (reports.observation_versions_job, reports_sql.OBSERVATION_VERSIONS_SQL),
    (reports.item_prices_in_gold_job, reports_sql.ITEM_PRICES_IN_GOLD_SQL),
    (lake.stamp_partition_health_job, lake_sql.STAMP_PARTITION_HEALTH_SQL),
    (market.staging_cast_job, market_sql.STAGED_FEED_SQL),
    (market.new_batches_job, market_sql.NEW_BATCHES_SQL),
    (market.high_watermark_job, market_sql.HIGH_WATERMARK_SQL),
    (market.lookback_window_job, market_sql.LOOKBACK_WINDOW_SQL),
    (market.conform_feed_job, market_sql.CONFORMED_FEED_SQL),
    (market.dump_statement_filter_job, market_sql.MARKET_HISTORY_LINES_SQL),
    (market.dump_explode_rows_job, market_sql.DUMP_EXPLODE_ROWS_SQL),
    (market.dump_typed_columns_job, market_sql.DUMP_TYPED_COLUMNS_SQL),
    (market.granularity_filter_job, market_sql.GRANULARITY_FILTER_SQL),
    (market.distinct_observations_job, market_sql.DISTINCT_OBSERVATIONS_SQL),
    (market.conform_dump_job, market_sql.CONFORMED_DUMP_SQL),
    (market.union_all_sources_job, market_sql.UNION_ALL_SOURCES_SQL),
    (reports.raw_batch_inventory_job, reports_sql.RAW_BATCH_INVENTORY_SQL),
    (reports.feed_batch_lateness_job, reports_sql.FEED_BATCH_LATENESS_SQL),
    (reports.gold_daily_ohlc_job, reports_sql.GOLD_DAILY_OHLC_SQL),
    (feeds.size_bounded_batches_job, feeds_sql.SIZE_BOUNDED_BATCHES_SQL),
    (feeds.feed_request_plan_job, feeds_sql.FEED_REQUEST_PLAN_SQL),
    (feeds.json_flatten_nested_job, feeds_sql.JSON_FLATTEN_NESTED_SQL),
    (feeds.json_flatten_records_job, feeds_sql.JSON_FLATTEN_RECORDS_SQL),
    (feeds.gold_hourly_series_job, feeds_sql.GOLD_HOURLY_SERIES_SQL),
    (lake.partition_path_keys_job, lake_sql.PARTITION_PATH_KEYS_SQL),
    (lake.partition_path_key_lookup_job, lake_sql.PARTITION_PATH_KEY_LOOKUP_SQL),
    (lake.file_inventory_job, lake_sql.FILE_INVENTORY_SQL),
    (lake.lake_partition_inventory_job, lake_sql.LAKE_PARTITION_INVENTORY_SQL),
    (lake.raw_new_batch_files_job, lake_sql.RAW_NEW_BATCH_FILES_SQL),
]


@pytest.fixture(scope="module")
def duck_tiny(tiny_dir):
    return duck_connection(tiny_dir)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("job,expected_sql", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_writing_job_matches_sql(spark, tiny_dir, duck_tiny, job, expected_sql):
    assert_same_bag(job(spark, tiny_dir), duck_tiny, expected_sql)


@pytest.mark.parametrize("job,expected_sql", READING, ids=[c[0].__name__ for c in READING])
def test_reading_job_matches_sql(spark, small_dir, duck_small, job, expected_sql):
    assert_same_bag(job(spark, small_dir), duck_small, expected_sql)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


@pytest.mark.parametrize("job,expected_sql", READING, ids=[c[0].__name__ for c in READING])
def test_reading_job_on_odd_tables(spark, odd_dir, job, expected_sql):
    """Nulls, repeated rows and repeated keys: the same answers as the SQL."""
    assert_same_bag(job(spark, odd_dir), duck_connection(odd_dir), expected_sql)


def test_staging_rejects_odd_tables(spark, odd_dir):
    from tidemark.operators.contract import ContractViolation

    with pytest.raises(ContractViolation):
        market.incremental_stage_job(spark, odd_dir)
