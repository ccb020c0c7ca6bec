"""New observations from made-up feed rows, however the stream is cut."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.feed import staging_cast
from tidemark.schemas import RAW_FEED
from tidemark.streaming import new_observations


@pytest.mark.parametrize("size", [7, 60])
def test_cuts_and_repeats_do_not_matter(spark, scratch, size):
    chance, start = random.Random(4), dt.datetime(2024, 1, 10, 6)
    rows = []
    for n in range(60):
        stamp = start + dt.timedelta(hours=12 * (n // 10))
        event = None if n % 17 == 0 else stamp - dt.timedelta(hours=6 * chance.randrange(10))
        rows.append((chance.choice([1, 2, None]), chance.randrange(3), event and event.isoformat(), chance.choice(["here", None]), "K1", 1, stamp.isoformat() + "Z"))
    expected = {}
    for count, price, event, location, _, _, stamp in rows:
        if event and dt.datetime.fromisoformat(stamp[:-1]) - dt.datetime.fromisoformat(event) <= dt.timedelta(days=2):
            better = (stamp, -(count or 0), -price)
            expected[location, event] = min(expected.get((location, event), better), better)
    for number, cut in enumerate(range(0, 60, size)):
        for _ in range(1 + number % 2):  # every other delivery comes twice
            new_observations.pass_on(spark.createDataFrame(rows[cut : cut + size], RAW_FEED), number, scratch)
    found = new_observations.new_observations(spark, scratch).selectExpr(
        "location", "date_format(timestamp, \"yyyy-MM-dd'T'HH:mm:ss\") event", "date_format(ingestion_timestamp, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") stamp", "item_count", "avg_price"
    ).collect()
    assert len(found) == len(expected)
    assert {(r.location, r.event): (r.stamp, -(r.item_count or 0), -r.avg_price) for r in found} == expected


def test_a_delivery_is_read_once(spark, scratch):
    start, read = dt.datetime(2024, 1, 10, 6), spark.sparkContext.accumulator(0)

    def counted(count):
        read.add(1)
        return count

    rows = [(n, 1, (start - dt.timedelta(hours=n)).isoformat(), "here", "K1", 1, (start + dt.timedelta(hours=n % 3)).isoformat() + "Z") for n in range(90)]
    raw = spark.createDataFrame(rows, RAW_FEED)
    new_observations.pass_on(raw.withColumn("item_count", F.udf(counted, "long")("item_count")), 0, scratch)
    assert read.value == 90
    assert new_observations.new_observations(spark, scratch).count() == sum(n + n % 3 <= 48 for n in range(90))


def test_first_stamp_then_greatest_amounts_are_chosen_by_grouping_once(spark):
    rows = [
        (9, 9, "2024-01-09", "here", "K1", 1, "2024-01-10T12:00:00.000002Z"),
        (None, 9, "2024-01-09", "here", "K1", 1, "2024-01-10T12:00:00.000001Z"),
        (5, None, "2024-01-09", "here", "K1", 1, "2024-01-10T12:00:00.000001Z"),
        (5, 2, "2024-01-09", "here", "K1", 1, "2024-01-10T12:00:00.000001Z"),
        (5, 2, "2024-01-09", "here", "K1", 1, "2024-01-10T12:00:00.000001Z"),
        (None, None, "2024-01-09", None, None, None, "1969-12-31T12:00:00.5Z"),
        (1, 1, "2024-01-09", None, None, None, "2024-01-10T00:00:00Z"),
        (3, 3, "2024-01-08", None, "K2", None, "2024-01-10T00:00:00Z"),
    ]
    passed = [(7, 7, "2024-01-08", None, "K2", None, "2024-01-09T00:00:00Z")]
    new = new_observations.not_yet_passed(*[staging_cast(spark.createDataFrame(r, RAW_FEED)) for r in (rows, passed)])
    assert new._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    found = {(r.item_id, r.quality, r.location, r.item_count, r.avg_price, r.stamp) for r in new.withColumn("stamp", F.col("ingestion_timestamp").cast("string")).collect()}
    assert found == {("K1", 1, "here", 5, 2, "2024-01-10 12:00:00.000001"), (None, None, None, None, None, "1969-12-31 12:00:00.5")}


def test_only_days_of_the_newest_run_are_looked_through(spark, scratch):
    stamps = [dt.datetime(2024, 1, day, 6) for day in range(10, 16)]
    rows = [(1, 1, (s - dt.timedelta(hours=h)).isoformat(), "here", "K1", 1, s.isoformat() + "Z") for s in stamps for h in (0, 24)]
    new_observations.pass_on(spark.createDataFrame(rows, RAW_FEED), 0, scratch)
    found = new_observations.new_observations(spark, scratch)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 2024-01-14" in plan
    assert found.count() == 7
    assert new_observations.new_observations(spark, f"{scratch}/nothing").count() == 0
