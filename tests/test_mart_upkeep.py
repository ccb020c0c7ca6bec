"""Mart days, deliveries and withdrawn runs; change sets and run summaries, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import files
from tidemark.operators.audits import item_price_changes
from tidemark.operators.changes import change_set
from tidemark.operators.contract import ContractViolation
from tidemark.operators.feed import conform_feed, staging_cast
from tidemark.plans import feed_landing, mart, staging, summaries
from tidemark.schemas import DUMP_HISTORY, PEOPLE, RAW_FEED, STAGED_FEED
from tidemark.streaming import mart_stream

DUMP_DAY = "2020-08-29"


def raw_rows(*stamps: str, price: int | None = 2) -> list[tuple]:
    return [(n, price, "2024-01-01T00:00:00", "here", "K1", 1, stamp) for stamp in stamps for n in range(2)]


@pytest.fixture
def dump(spark):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(1, 5, 50, "K9", 7, 1, at, 6)], DUMP_HISTORY)


def rows_of(spark, root) -> list[tuple]:
    found = mart.read_mart(spark, root).selectExpr("date_format(ingestion_timestamp, 'yyyy-MM-dd HH') stamp", "item_id", "item_amount")
    return sorted(map(tuple, found.collect()))


def test_replaced_day_keeps_no_earlier_row(spark, scratch, dump):
    root = f"{scratch}/mart"
    mart.mart_full_refresh(spark, staging_cast(spark.createDataFrame(raw_rows("2024-01-02T06:00:00Z"), RAW_FEED)), dump, root)
    new = staging_cast(spark.createDataFrame(raw_rows(f"{DUMP_DAY}T20:00:00Z"), RAW_FEED))
    mart.replace_days(mart.with_partitions(conform_feed(new), "feed"), root)
    assert rows_of(spark, root) == [(f"{DUMP_DAY} 20", "K1", 0), (f"{DUMP_DAY} 20", "K1", 1), ("2024-01-02 06", "K1", 0), ("2024-01-02 06", "K1", 1)]


def test_withdrawn_run_is_gone_and_stays_gone(spark, scratch, dump):
    roots = f"{scratch}/raw", f"{scratch}/stage", f"{scratch}/mart"
    stamps = ["2024-01-02T06:00:00Z", "2024-01-02T18:00:00Z", "2024-01-03T06:00:00Z"]
    spark.createDataFrame(raw_rows(*stamps), RAW_FEED).write.partitionBy("ingestion_timestamp").parquet(roots[0])
    raw = lambda: spark.read.schema(RAW_FEED).parquet(roots[0])
    staging.incremental_stage(spark, raw(), roots[1])
    mart.mart_full_refresh(spark, staging.read_staged(spark, roots[1]), dump, roots[2])
    written = {day: os.stat(f"{roots[2]}/{day}").st_ino for day in os.listdir(roots[2]) if "=" in day}
    before = rows_of(spark, roots[2])
    for stamp, gone in (("2024-01-02T06:00:00Z", "2024-01-02 06"), ("2024-01-02T06:00:00+00:00", "2024-01-02 06"), ("2023-01-01T00:00:00Z", "none")):
        mart.withdraw_run(spark, stamp, *roots)
        before = [r for r in before if r[0] != gone]
        assert rows_of(spark, roots[2]) == before
    after = {day: os.stat(f"{roots[2]}/{day}").st_ino for day in os.listdir(roots[2]) if "=" in day}
    assert {day for day in written if written[day] != after[day]} == {"ingestion_date=2024-01-02"}
    mart.withdraw_run(spark, stamps[2], *roots)  # the only run of its day, and the newest
    assert mart.mart_watermark(spark, roots[2]).startswith("2024-01-02T18")
    staging.incremental_stage(spark, raw(), roots[1])
    mart.mart_incremental(spark, staging.read_staged(spark, roots[1]), roots[2])
    assert rows_of(spark, roots[2]) == [r for r in before if r[0] != "2024-01-03 06"]


def test_delivery_counts_once(spark, scratch, dump):
    root = f"{scratch}/mart"
    mart.mart_full_refresh(spark, spark.createDataFrame([], STAGED_FEED), dump, root)
    first = spark.createDataFrame(raw_rows("2024-01-02T06:00:00Z", "2024-01-03T06:00:00Z"), RAW_FEED)
    for number, rows in ((0, first), (0, first), (1, first)):
        mart_stream.add_delivery(rows, number, root)
    assert len(rows_of(spark, root)) == 1 + 2 * 4  # one dump row, and two deliveries that happen to be alike
    assert mart.mart_watermark(spark, root).startswith("2024-01-03T06")
    with pytest.raises(ContractViolation):
        mart_stream.add_delivery(spark.createDataFrame(raw_rows("2024-01-04T06:00:00Z", price=None), RAW_FEED), 2, root)
    assert len(rows_of(spark, root)) == 9


def test_change_set_equals_sets_of_rows(spark):
    chance = random.Random(2)
    table = lambda: [(chance.randrange(60), chance.choice([1, 2, None]), chance.choice(["a", "A", "", None])) for _ in range(90)]
    older, newer = table(), table()
    newer += [r for r in older if r[0] % 3 == 0]
    expected = {}
    for key in {r[0] for r in older + newer}:
        old, new = ({r[1:] for r in rows if r[0] == key} for rows in (older, newer))
        change = "added" if not old else "removed" if not new else "unchanged" if old == new else "changed"
        columns = [c for i, c in enumerate(["n", "t"]) if change == "changed" and {r[i] for r in old} != {r[i] for r in new}]
        expected[key] = (change, columns)
    frames = [spark.createDataFrame(rows, "id long, n int, t string") for rows in (older, newer)]
    assert {r.id: (r.change, r.changed_columns) for r in change_set(*frames).collect()} == expected
    swapped = {"added": "removed", "removed": "added"}
    assert {r.id: swapped.get(r.change, r.change) for r in change_set(*frames[::-1]).collect()} == {k: v[0] for k, v in expected.items()}


def test_larger_tables_are_compared_by_more_tasks(spark):
    older, newer = spark.range(900).withColumn("n", F.lit(1)), spark.range(600).withColumn("n", F.col("id") % 2)
    found = change_set(older, newer, task_rows=100)
    assert found.rdd.getNumPartitions() == 15
    assert {tuple(r) for r in found.groupBy("change").count().collect()} == {("changed", 300), ("unchanged", 300), ("removed", 300)}


def test_counts_from_summaries(spark, scratch):
    """Estimates over seven days are near the exact counts, and storing a run again changes nothing."""
    start = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)
    rows = [(1, 1, start, None if n % 50 == 0 else "m", f"K{n % 3000}", n % 2, start + dt.timedelta(days=day)) for day in (0, 1, 8) for n in range(day * 1500, day * 1500 + 4000)]
    staged = spark.createDataFrame(rows, STAGED_FEED)
    for run in (staged, staged.where("ingestion_timestamp < '2024-01-02'")):
        summaries.store_summaries(run, scratch)
    found = {r.day.day: r for r in summaries.rolling_distinct_counts(spark, scratch).collect()}
    assert {day: (r.n_stamps, r.n_rows) for day, r in found.items()} == {1: (1, 4000), 2: (2, 8000), 9: (1, 4000)}
    for day, of in ((1, (0,)), (2, (0, 1))):
        held = [r for r in rows if (r[6] - start).days in of]
        assert found[day].observations == pytest.approx(len({r[3:6] for r in held}), rel=0.05)
        assert found[day].items == pytest.approx(len({r[4] for r in held}), rel=0.05)


def test_new_stamps_join_the_registered_table(spark, scratch):
    root, name = f"{scratch}/stage", "staged_" + os.path.basename(scratch).replace("-", "_")
    for stamps in (["2024-01-02T06:00:00Z"], ["2024-01-02T06:00:00Z", "2024-01-03T06:00:01Z", "2024-01-04T00:00:00Z"]):
        staging.incremental_stage(spark, spark.createDataFrame(raw_rows(*stamps), RAW_FEED), root, table_name=name)
        assert spark.table(name).count() == 2 * len(stamps)
    assert spark.table(name).where("ingestion_timestamp = '2024-01-03T06:00:01Z'").count() == 2


def test_landed_nulls_stop_staging_before_any_write(spark, scratch):
    raw_root, root = f"{scratch}/raw", f"{scratch}/stage"
    rows = raw_rows("2024-01-02T06:00:00Z") + raw_rows("2024-01-03T06:00:00Z", price=None)
    spark.createDataFrame(rows, RAW_FEED).write.partitionBy("ingestion_timestamp").parquet(raw_root)
    with pytest.raises(ContractViolation, match="'avg_price': 2"):
        feed_landing.stage_landed(spark, raw_root, root)
    assert not os.path.exists(root)
    feed_landing.ingest_history_responses(spark.createDataFrame([("2024-01-03T06:00:00Z", "[]")], "ingestion_timestamp string, body string"), raw_root)
    mart.move_folder(spark, f"{raw_root}/ingestion_timestamp=2024-01-03T06%3A00%3A00Z", f"{scratch}/aside")
    feed_landing.stage_landed(spark, raw_root, root)
    assert staging.read_staged(spark, root).count() == 2


def test_price_changes_pass_over_days_without_a_price(spark):
    days = [("K1", 1, "here", dt.date(2024, 1, day), price) for day, price in ((1, 10.0), (2, None), (3, 15.0))]
    found = item_price_changes(spark.createDataFrame(days, "item_id string, quality long, location string, day date, avg_price double")).orderBy("day").collect()
    assert [(r.prev_day and r.prev_day.day, r.change) for r in found] == [(None, None), (1, None), (1, 0.5)]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_appended_text_comes_back_as_written(spark, scratch, fmt):
    rows = [(" Ann ", None, "", "New York", 1), ("", None, None, " ", 2), (None, None, "x", 'a"b', 3)]
    os.makedirs(f"{scratch}/tables")
    spark.createDataFrame(rows, PEOPLE).write.parquet(f"{scratch}/tables/people.parquet")
    assert sorted(map(str, files.append_sink_job(spark, f"{scratch}/tables", fmt).collect())) == sorted(2 * [str(r) for r in spark.createDataFrame(rows, PEOPLE).collect()])
