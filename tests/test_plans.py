"""Physical plans: pruning reaches the scan and the hot paths stay in the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.times import strict
from tidemark.operators import dumps
from tidemark.operators.feed import new_batches, staging_cast
from tidemark.plans import mart as mart_plan
from tidemark.plans import staging
from tidemark.schemas import RAW_FEED
from tidemark.sinks.files import write_partitioned

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partition_filters(df) -> str:
    # The plan text abbreviates long filters, so take everything up to the next field.
    plan = plan_of(df)
    start = plan.index("PartitionFilters: [") + len("PartitionFilters: [")
    return plan[start : plan.index(", PushedFilters", start)]


def raw_rows(spark):
    # Made-up feed rows in three stamp batches.
    stamps = ["2024-01-07T06:00:00Z", "2024-01-07T18:00:00Z", "2024-01-08T06:00:00Z"]
    rows = [(1, 10, "2024-01-06T00:00:00", "L", "I", 1, s) for s in stamps]
    return spark.createDataFrame(rows, RAW_FEED)


def test_dump_parsing_has_no_python_and_pushes_the_prefix(spark):
    lines = spark.createDataFrame([(1, "INSERT INTO `market_history` VALUES (1,1,1,'a',1,1,'2020-01-01 00:00:00',6);")], "line_id long, value string")
    plan = plan_of(staging.parse_dump(lines))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("regexp_extract_all") == 2


def test_dump_filter_reaches_parquet_scan(spark, scratch):
    path = f"{scratch}/lines"
    spark.createDataFrame([(1, "INSERT INTO `market_history` VALUES (1);")], "line_id long, value string").write.parquet(path)
    plan = plan_of(dumps.statement_filter(spark.read.parquet(path)))
    assert "StringStartsWith(value,INSERT INTO `market_history`)" in plan


def test_mart_plan_has_one_aggregate_shuffle_and_no_python(spark):
    dump = spark.createDataFrame(
        [(1, 5, 500, "I", 1003, 1, dt.datetime(2020, 1, 1, 6), 6)],
        "id long, item_amount long, silver_amount long, item_id string, location int, quality int, timestamp timestamp, aggregation int",
    )
    rows = mart_plan.mart_rows(staging_cast(raw_rows(spark)), dump)
    plan = plan_of(rows)
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning") == 1


def test_incremental_build_reads_only_touched_days(spark, scratch):
    stage_root, mart_root = f"{scratch}/stage", f"{scratch}/mart"
    raw = raw_rows(spark)
    staging.incremental_stage(spark, raw.where(raw.ingestion_timestamp < "2024-01-08"), stage_root)
    empty_dump = spark.createDataFrame([], "id long, item_amount long, silver_amount long, item_id string, location int, quality int, timestamp timestamp, aggregation int")
    mart_plan.mart_full_refresh(spark, staging.read_staged(spark, stage_root), empty_dump, mart_root)
    staging.incremental_stage(spark, raw, stage_root)
    staged = staging.read_staged(spark, stage_root)
    touched = staged.where(staged.ingestion_timestamp > dt.datetime(2024, 1, 7, 18))
    assert "ingestion_timestamp" in partition_filters(touched)
    result = mart_plan.mart_incremental(spark, staged, mart_root)
    assert result.rebuilt_from == dt.date(2024, 1, 8)


def test_strict_conversion_is_written_once(spark):
    text = spark.createDataFrame([("7",), (None,)], "price string")
    found = text.select(strict(F.col("price").try_cast("bigint"), "price", "price").alias("price"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 1
    assert [r.price for r in found.collect()] == [7, None]
