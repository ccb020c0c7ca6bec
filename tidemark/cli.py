"""Command line: run one job over a folder of input tables.

    python -m tidemark list
    python -m tidemark run mart_full_refresh /data/tables --output /data/out/mart
    python -m tidemark run item_daily_prices /data/tables --show 20
    python -m tidemark pipeline --raw /lake/raw/history_feed --lake /lake \
        [--dump-glob '/lake/raw/dumps/*/*.sql'] [--full-refresh] [--table-prefix market_]

The session comes from ``spark-submit`` settings (or local mode when run
directly); set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import feeds, files, lake, market, reports
from tidemark.plans import pipeline
from tidemark.schemas import RAW_FEED, STAMP_COLUMN, without
from tidemark.session import build_session
from tidemark.sources.files import dump_text_scan, partitioned_parquet_scan

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "staging_cast": market.staging_cast_job,
    "new_batches": market.new_batches_job,
    "high_watermark": market.high_watermark_job,
    "lookback_window_filter": market.lookback_window_job,
    "conform_feed": market.conform_feed_job,
    "incremental_stage": market.incremental_stage_job,
    "stage_replay_from_stamp": market.stage_replay_job,
    "dump_statement_filter": market.dump_statement_filter_job,
    "dump_explode_rows": market.dump_explode_rows_job,
    "dump_typed_columns": market.dump_typed_columns_job,
    "granularity_filter": market.granularity_filter_job,
    "distinct_observations": market.distinct_observations_job,
    "conform_dump": market.conform_dump_job,
    "dump_to_table": market.dump_to_table_job,
    "union_all_sources": market.union_all_sources_job,
    "mart_full_refresh": market.mart_full_refresh_job,
    "watermark_table": market.watermark_table_job,
    "mart_latest_observations": reports.mart_latest_observations_job,
    "item_daily_prices": reports.item_daily_prices_job,
    "item_price_changes": reports.item_price_changes_job,
    "market_price_spread": reports.market_price_spread_job,
    "mart_day_summary": reports.mart_day_summary_job,
    "feed_overlap_observations": reports.feed_overlap_observations_job,
    "raw_batch_inventory": reports.raw_batch_inventory_job,
    "feed_batch_lateness": reports.feed_batch_lateness_job,
    "dump_duplicate_ids": reports.dump_duplicate_ids_job,
    "gold_daily_ohlc": reports.gold_daily_ohlc_job,
    "size_bounded_batches": feeds.size_bounded_batches_job,
    "feed_request_plan": feeds.feed_request_plan_job,
    "json_flatten_nested": feeds.json_flatten_nested_job,
    "json_flatten_records": feeds.json_flatten_records_job,
    "history_feed_ingest": feeds.history_feed_ingest_job,
    "gold_feed_ingest": feeds.gold_feed_ingest_job,
    "gold_hourly_series": feeds.gold_hourly_series_job,
    "land_batch": feeds.land_batch_job,
    "data_contract": feeds.data_contract_job,
    "partition_path_keys": lake.partition_path_keys_job,
    "partition_path_key_lookup": lake.partition_path_key_lookup_job,
    "file_inventory": lake.file_inventory_job,
    "lake_partition_inventory": lake.lake_partition_inventory_job,
    "raw_new_batch_files": lake.raw_new_batch_files_job,
    "mart_source_overlap": reports.mart_source_overlap_job,
    "observation_versions": reports.observation_versions_job,
    "item_prices_in_gold": reports.item_prices_in_gold_job,
    "stamp_partition_health": lake.stamp_partition_health_job,
    "limit_rows": files.limit_rows_job,
    "parquet_overwrite_sink": files.parquet_overwrite_sink_job,
    "append_sink": files.append_sink_job,
    "partitioned_sink": files.partitioned_sink_job,
    "replace_table_as": files.replace_table_as_job,
}


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv`` and run the chosen command."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    pipe = sub.add_parser("pipeline", help="stage new raw batches and build the mart")
    pipe.add_argument("--raw", required=True, help="raw zone root with ingestion_timestamp=<stamp> folders")
    pipe.add_argument("--lake", required=True, help="root under which staging and the mart live")
    pipe.add_argument("--dump-glob", help="SQL dump files to rebuild the staged dump from (forces a full build)")
    pipe.add_argument("--full-refresh", action="store_true", help="rebuild the whole mart")
    pipe.add_argument("--table-prefix", help="register the tables in the catalog with this name prefix")
    args = parser.parse_args(argv)
    if args.command == "pipeline":
        spark = build_session(app_name="tidemark-pipeline")
        raw = partitioned_parquet_scan(spark, args.raw, without(RAW_FEED, STAMP_COLUMN), [STAMP_COLUMN])
        lines = dump_text_scan(spark, args.dump_glob) if args.dump_glob else None
        layout = pipeline.LakeLayout(args.lake.rstrip("/"))
        result = pipeline.run(
            spark, raw, layout, lines, args.full_refresh, args.table_prefix, raw_by_stamp_folders=True
        )
        print(result)
        return
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:28s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(app_name=f"tidemark-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
