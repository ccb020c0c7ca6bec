"""Staging, the contract and the mart builds on small hand-made batches."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tidemark.operators.contract import ContractViolation, contract_report
from tidemark.operators.feed import conform_feed, lookback_window_filter, new_batches, staging_cast
from tidemark.plans import mart as mart_plan
from tidemark.plans import staging
from tidemark.schemas import DUMP_HISTORY, RAW_FEED, STAGED_FEED
from tidemark.sinks.files import OPEN_FILES

RAW_ROWS = [
    # Two batches on one day (06:00 and 18:00) and one on the next; one exact repeat.
    (4, 250, "2024-01-06T00:00:00", "North Gate", "ITEM_1", 1, "2024-01-07T06:00:00Z"),
    (3, 300, "2024-01-06 06:00:00", "1003", "ITEM_2", 2, "2024-01-07T06:00:00Z"),
    (3, 300, "2024-01-06 06:00:00", "1003", "ITEM_2", 2, "2024-01-07T06:00:00Z"),
    (5, 200, "2024-01-06T12:00:00", "North Gate", "ITEM_1", 1, "2024-01-07T18:00:00Z"),
    (6, 100, "2024-01-07T00:00:00.7", "north gate ", "ITEM_1", 1, "2024-01-08T06:00:00Z"),
]


def raw_df(spark, rows=RAW_ROWS):
    return spark.createDataFrame(rows, RAW_FEED)


def test_staging_cast_types_and_seconds(spark):
    rows = staging_cast(raw_df(spark)).orderBy("ingestion_timestamp", "timestamp").collect()
    assert rows[0].timestamp == dt.datetime(2024, 1, 6, 0, 0)
    assert rows[1].timestamp == dt.datetime(2024, 1, 6, 6, 0)
    assert rows[-1].timestamp == dt.datetime(2024, 1, 7, 0, 0, 0)
    assert rows[-1].location == "north gate "
    assert rows[0].ingestion_timestamp == dt.datetime(2024, 1, 7, 6, 0)


def test_unparsable_value_fails(spark):
    bad = raw_df(spark, [(1, 1, "not a time", "L", "I", 1, "2024-01-07T06:00:00Z")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        staging_cast(bad).collect()


def test_new_batches_is_strict(spark):
    kept = new_batches(raw_df(spark), "2024-01-07T06:00:00Z").collect()
    assert {r.ingestion_timestamp for r in kept} == {"2024-01-07T18:00:00Z", "2024-01-08T06:00:00Z"}
    assert new_batches(raw_df(spark), "0001-01-01T00:00:00Z").count() == len(RAW_ROWS)


def test_lookback_window(spark):
    rows = [(1, 1, t, "L", "I", 1, "2024-01-12T00:00:00Z") for t in
            ["2024-01-08T23:59:59", "2024-01-09T00:00:00", "2024-01-10T23:59:59", "2024-01-11T00:00:00"]]
    kept = lookback_window_filter(staging_cast(raw_df(spark, rows)), "2024-01-10", "2024-01-11").collect()
    assert sorted(r.timestamp for r in kept) == [dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10, 23, 59, 59)]


def test_incremental_stage_appends_only_new_batches(spark, scratch):
    root = f"{scratch}/stage"
    first = raw_df(spark, RAW_ROWS[:3])
    assert staging.incremental_stage(spark, first, root).rows_written == 3
    assert staging.incremental_stage(spark, first, root).rows_written == 0
    result = staging.incremental_stage(spark, raw_df(spark), root)
    assert result.rows_written == 2
    assert staging.read_staged(spark, root).count() == 5
    assert staging.incremental_stage(spark, raw_df(spark), root).rows_written == 0


def test_nothing_new_writes_nothing(spark, scratch):
    root = f"{scratch}/stage"
    staging.incremental_stage(spark, raw_df(spark).limit(0), root)
    assert not os.path.exists(root)


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.withColumn("item_id", F.when(df.quality == 2, None).otherwise(df.item_id)),
        lambda df: df.withColumn("extra", df.quality),
        lambda df: df.drop("location"),
    ],
    ids=["null item", "extra column", "missing column"],
)
def test_contract_breach_writes_nothing(spark, scratch, change):
    root = f"{scratch}/stage"
    with pytest.raises(ContractViolation):
        staging.incremental_stage(spark, change(raw_df(spark)), root)
    assert not os.path.exists(root)


def test_contract_report(spark):
    df = staging_cast(raw_df(spark)).drop("quality").withColumn("item_id", F.lit(None).cast("string"))
    report = {r.column_name: (r.present, r.null_rows) for r in contract_report(df).collect()}
    assert report["quality"] == (False, None)
    assert report["item_id"] == (True, 5)
    assert report["item_count"] == (True, 0)


def test_replay_replaces_only_later_stamps(spark, scratch):
    root = f"{scratch}/stage"
    staging.incremental_stage(spark, raw_df(spark), root)
    before = {f for f in os.listdir(root) if f.startswith("ingestion_timestamp=2024-01-07 06")}
    files_before = os.listdir(os.path.join(root, before.pop()))
    staging.stage_replay_from_stamp(spark, raw_df(spark), root, "2024-01-07T18:00:00Z")
    staging.stage_replay_from_stamp(spark, raw_df(spark), root, "2024-01-07T18:00:00Z")
    assert staging.read_staged(spark, root).count() == 5
    early = [f for f in os.listdir(root) if f.startswith("ingestion_timestamp=2024-01-07 06")][0]
    assert os.listdir(os.path.join(root, early)) == files_before


def _dump(spark):
    rows = [
        (1, 5, 500, "ITEM_1", 1003, 1, dt.datetime(2020, 1, 1, 6), 6),
        (2, 5, 500, "ITEM_1", 1003, 1, dt.datetime(2020, 1, 1, 6), 6),
        (3, 6, 500, "ITEM_1", 1003, 1, dt.datetime(2020, 1, 1, 6), 6),
        (4, None, 90, "ITEM_2", 1004, 2, dt.datetime(2020, 1, 1, 7), 1),
    ]
    return spark.createDataFrame(rows, DUMP_HISTORY)


def test_full_refresh_and_incremental_builds_agree(spark, scratch):
    stage_root, mart_root, full_root = f"{scratch}/stage", f"{scratch}/mart", f"{scratch}/full"
    # Build after the first 06:00 batch, then again after the 18:00 batch of the same day.
    staging.incremental_stage(spark, raw_df(spark, RAW_ROWS[:3]), stage_root)
    mart_plan.mart_full_refresh(spark, staging.read_staged(spark, stage_root), _dump(spark), mart_root)
    staging.incremental_stage(spark, raw_df(spark, RAW_ROWS[:4]), stage_root)
    result = mart_plan.mart_incremental(spark, staging.read_staged(spark, stage_root), mart_root)
    assert result.rebuilt_from == dt.date(2024, 1, 7)
    staging.incremental_stage(spark, raw_df(spark), stage_root)
    mart_plan.mart_incremental(spark, staging.read_staged(spark, stage_root), mart_root)
    again = mart_plan.mart_incremental(spark, staging.read_staged(spark, stage_root), mart_root)
    assert again.rebuilt_from is None
    mart_plan.mart_full_refresh(spark, staging.read_staged(spark, stage_root), _dump(spark), full_root)
    incremental = sorted(map(tuple, mart_plan.read_mart(spark, mart_root).collect()), key=str)
    full = sorted(map(tuple, mart_plan.read_mart(spark, full_root).collect()), key=str)
    assert incremental == full
    assert len(full) == 5 + 2
    watermark = mart_plan.read_watermark_table(spark, mart_root).collect()
    assert [r.ingestion_timestamp for r in watermark] == [dt.datetime(2024, 1, 8, 6, 0)]


def test_conform_feed_overflow_fails(spark):
    rows = [(2**62, 4, "2024-01-06T00:00:00", "L", "I", 1, "2024-01-07T06:00:00Z")]
    with pytest.raises((PySparkException, Py4JJavaError)):
        conform_feed(staging_cast(raw_df(spark, rows))).collect()


def test_empty_mart_watermark_is_null(spark, scratch):
    empty = spark.createDataFrame([], staging_cast(raw_df(spark)).schema)
    mart_plan.mart_full_refresh(spark, empty, _dump(spark).limit(0), f"{scratch}/mart")
    assert [r.ingestion_timestamp for r in mart_plan.read_watermark_table(spark, f"{scratch}/mart").collect()] == [None]


def test_registered_tables(spark, scratch):
    stage_root, mart_root = f"{scratch}/stage", f"{scratch}/mart"
    staging.incremental_stage(spark, raw_df(spark), stage_root, table_name="stage_registered_t")
    staged = spark.table("stage_registered_t")
    assert dict(staged.dtypes)["ingestion_timestamp"] == "timestamp" and staged.count() == 5
    empty = spark.createDataFrame([], staged.schema)
    mart_plan.mart_full_refresh(spark, empty, _dump(spark).limit(0), mart_root, table_name="mart_registered_t")
    assert spark.table("mart_registered_t").count() == 0
    mart_plan.mart_full_refresh(spark, staged, _dump(spark), mart_root, table_name="mart_registered_t")
    assert spark.table("mart_registered_t").count() == 7
    assert spark.table("mart_registered_t__watermark").count() == 1


def test_registering_empty_staging(spark, scratch):
    root = f"{scratch}/stage"
    staging.incremental_stage(spark, raw_df(spark).limit(0), root, table_name="stage_empty_t")
    assert not os.path.exists(root) or not any(f.startswith("ingestion_timestamp=") for f in os.listdir(root))
    if spark.catalog.tableExists("stage_empty_t"):
        assert spark.table("stage_empty_t").count() == 0


def test_incremental_build_keeps_dump_rows_of_a_rebuilt_day(spark, scratch):
    # Made-up batch landing on the dump's own ingestion day.
    stage_root, mart_root = f"{scratch}/stage", f"{scratch}/mart"
    late = [(2, 10, "2020-08-28T00:00:00", "L", "ITEM_9", 1, "2020-08-29T20:00:00Z")]
    staging.incremental_stage(spark, raw_df(spark, RAW_ROWS[:1]), stage_root)
    mart_plan.mart_full_refresh(spark, staging.read_staged(spark, stage_root), _dump(spark), mart_root)
    staging.incremental_stage(spark, raw_df(spark, late + RAW_ROWS[:1]), stage_root)
    # The late batch is older than the mart's newest stamp, so the watermark skips it.
    assert mart_plan.mart_incremental(spark, staging.read_staged(spark, stage_root), mart_root).rebuilt_from is None
    fresh_stage, fresh_mart = f"{scratch}/stage2", f"{scratch}/mart2"
    staging.incremental_stage(spark, raw_df(spark, [RAW_ROWS[0][:6] + ("2020-08-29T06:00:00Z",)]), fresh_stage)
    mart_plan.mart_full_refresh(spark, staging.read_staged(spark, fresh_stage), _dump(spark), fresh_mart)
    staging.incremental_stage(spark, raw_df(spark, late), fresh_stage)
    result = mart_plan.mart_incremental(spark, staging.read_staged(spark, fresh_stage), fresh_mart)
    assert result.rebuilt_from == dt.date(2020, 8, 29)
    rows = mart_plan.read_mart(spark, fresh_mart).collect()
    assert len(rows) == 2 + 2
    assert sum(1 for r in rows if r.ingestion_timestamp == dt.datetime(2020, 8, 29, 11, 11, 11)) == 2


def test_pipeline_runs_full_then_incremental(spark, scratch):
    from tidemark.plans.pipeline import LakeLayout, run

    layout = LakeLayout(f"{scratch}/lake")
    lines = spark.createDataFrame(
        [(1, "INSERT INTO `market_history` VALUES (1,5,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6);")],
        "line_id long, value string",
    )
    first = run(spark, raw_df(spark, RAW_ROWS[:3]), layout, dump_lines=lines, table_prefix="pipe_")
    assert first.full_refresh and first.staged_rows == 3
    second = run(spark, raw_df(spark), layout, table_prefix="pipe_")
    assert not second.full_refresh and second.staged_rows == 2
    assert second.rebuilt_from == dt.date(2024, 1, 7)
    assert spark.table("pipe_market_price").count() == 5 + 1
    third = run(spark, raw_df(spark), layout, table_prefix="pipe_")
    assert third.staged_rows == 0 and third.rebuilt_from is None


def test_jobs_pin_utc_on_a_session_in_another_zone(spark, tiny_dir):
    from tidemark.jobs import market

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = market.staging_cast_job(spark, tiny_dir).orderBy("ingestion_timestamp").first()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        raw = spark.read.parquet(f"{tiny_dir}/history_raw.parquet").orderBy("ingestion_timestamp").first()
        assert row.ingestion_timestamp.strftime("%Y-%m-%dT%H:%M:%SZ") == raw.ingestion_timestamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_failed_full_refresh_keeps_the_previous_mart(spark, scratch):
    stage_root, mart_root = f"{scratch}/stage", f"{scratch}/mart"
    staging.incremental_stage(spark, raw_df(spark), stage_root)
    staged = staging.read_staged(spark, stage_root)
    mart_plan.mart_full_refresh(spark, staged, _dump(spark), mart_root)
    before = sorted(map(tuple, mart_plan.read_mart(spark, mart_root).collect()), key=str)
    # Made-up batch whose silver product overflows a bigint.
    bad = staging_cast(raw_df(spark, [(2**62, 4, "2024-01-06T00:00:00", "L", "I", 1, "2024-01-07T06:00:00Z")]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        mart_plan.mart_full_refresh(spark, staged.unionByName(bad), _dump(spark), mart_root)
    after = sorted(map(tuple, mart_plan.read_mart(spark, mart_root).collect()), key=str)
    assert after == before and len(after) == 7


def test_enforce_contract(spark):
    from tidemark.operators.contract import enforce_contract

    cast = staging_cast(raw_df(spark))
    assert enforce_contract(cast).rows == 5
    for broken in (cast.drop("quality"), cast.withColumn("extra", F.lit(1)),
                   cast.withColumn("location", F.when(cast.quality == 2, None).otherwise(cast.location))):
        with pytest.raises(ContractViolation):
            enforce_contract(broken)


def test_feed_batch_with_the_stamp_of_the_dump(spark, scratch):
    stage_root, mart_root = f"{scratch}/stage", f"{scratch}/mart"
    early = [RAW_ROWS[0][:6] + ("2020-08-29T06:00:00Z",), RAW_ROWS[0][:6] + ("2020-08-29T11:11:11Z",)]
    late = [RAW_ROWS[1][:6] + ("2020-08-29T20:00:00Z",)]
    staging.incremental_stage(spark, raw_df(spark, early), stage_root)
    mart_plan.mart_full_refresh(spark, staging.read_staged(spark, stage_root), _dump(spark), mart_root)
    staging.incremental_stage(spark, raw_df(spark, late), stage_root)
    staged = staging.read_staged(spark, stage_root)
    mart_plan.mart_incremental(spark, staged, mart_root)
    mart_plan.mart_full_refresh(spark, staged, _dump(spark), f"{scratch}/whole")
    rows = lambda root: sorted(map(str, mart_plan.read_mart(spark, root).collect()))
    assert rows(mart_root) == rows(f"{scratch}/whole") and len(rows(mart_root)) == 3 + 2


def test_full_refresh_takes_over_staged_files_without_moving_feed_rows(spark, scratch, monkeypatch):
    writes, write = [], mart_plan.write_partitioned
    monkeypatch.setattr(mart_plan, "write_partitioned", lambda df, *args, **named: (writes.append((df, named)), write(df, *args, **named)))
    staging.incremental_stage(spark, raw_df(spark), f"{scratch}/stage")
    rows = lambda root: sorted(map(str, mart_plan.read_mart(spark, root).collect()))
    before = spark.conf.get(OPEN_FILES, None)
    for name, staged in (("all", staging.read_staged(spark, f"{scratch}/stage")), ("none", spark.createDataFrame([], STAGED_FEED))):
        mart_plan.mart_full_refresh(spark, staged, _dump(spark), f"{scratch}/{name}-gathered")
        writes.clear()
        mart_plan.mart_full_refresh(spark, staged, _dump(spark), f"{scratch}/{name}", rebalance=False)
        feed, named = writes[0]
        assert named["rebalance"] is False and "Exchange" not in feed._jdf.queryExecution().executedPlan().toString()
        assert rows(f"{scratch}/{name}") == rows(f"{scratch}/{name}-gathered")
    # Two stamps on the first day, one on the second.
    days = [len(glob.glob(f"{scratch}/all/*={day}/source=feed/*.parquet")) for day in ("2024-01-07", "2024-01-08")]
    assert 1 <= days[0] <= 2 and days[1] == 1
    assert spark.conf.get(OPEN_FILES, None) == before


def test_batch_staging_refuses_a_folder_written_by_a_stream(spark, scratch):
    os.makedirs(f"{scratch}/stage/_spark_metadata")
    with pytest.raises(ValueError):
        staging.incremental_stage(spark, raw_df(spark), f"{scratch}/stage")


def test_null_stamps_and_bare_times_fail(spark, scratch):
    for row in (RAW_ROWS[0][:6] + (None,), (*RAW_ROWS[0][:2], "12:30", *RAW_ROWS[0][3:])):
        with pytest.raises(ContractViolation):
            staging.incremental_stage(spark, raw_df(spark, [row]), f"{scratch}/stage")


def test_contract_holds_for_readers_of_few_columns(spark):
    from tidemark.operators.contract import require_non_null

    row = (*RAW_ROWS[0][:4], None, *RAW_ROWS[0][5:])
    with pytest.raises((PySparkException, Py4JJavaError)):
        require_non_null(staging_cast(raw_df(spark, [row]))).select("quality").collect()
