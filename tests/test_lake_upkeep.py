"""Folder swaps, pattern reads, compaction, quarantine and coverage on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from tidemark import session
from tidemark.operators import coverage
from tidemark.plans import compaction, staging
from tidemark.schemas import STAGED_FEED

STAMPS = ["2024-01-02T06:00:00Z", "2024-01-03T06:00:00Z"]


def test_failed_swap_leaves_the_old_table(spark, scratch, monkeypatch):
    target, move, moves = f"{scratch}/table", session.move_folder, []
    spark.range(3).write.parquet(target)

    def failing_second(spark, source, to):
        moves.append(to)
        if len(moves) == 2:
            raise OSError("no space")
        move(spark, source, to)

    monkeypatch.setattr(session, "move_folder", failing_second)
    with pytest.raises(OSError), session.replacing(spark, target) as building:
        spark.range(9).write.parquet(building)
    assert spark.read.parquet(target).count() == 3
    assert any("__building-" in name for name in os.listdir(scratch))  # the new build is not lost
    with session.replacing(spark, target) as building:
        spark.range(9).write.parquet(building)
    assert spark.read.parquet(target).count() == 9


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED_FEED)


def test_compaction_keeps_rows_and_survives_a_stop(spark, scratch, monkeypatch):
    root, at = f"{scratch}/stage", dt.datetime(2024, 1, 2, 6, tzinfo=dt.timezone.utc)
    rows = [(n % 5, None, at, " a", "Ä", 1, at + dt.timedelta(days=n % 3)) for n in range(60)]
    staged(spark, rows).repartition(6).write.partitionBy("ingestion_timestamp").parquet(root)
    content = lambda: sorted(map(str, staging.read_staged(spark, root).collect()))
    before = content()
    moves, move = [], session.move_folder

    def stops(spark, source, to):
        moves.append(to)
        if "/old/" in source or (to.startswith(f"{root}/") and len(moves) > 3):
            raise KeyboardInterrupt  # the process ends: nothing is put back
        move(spark, source, to)

    monkeypatch.setattr(session, "move_folder", stops)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_partitions(spark, root, STAGED_FEED, "ingestion_timestamp")
    monkeypatch.undo()
    assert compaction.compact_partitions(spark, root, STAGED_FEED, "ingestion_timestamp") >= 1
    assert content() == before
    names = lambda: sorted(f for _, _, found in os.walk(root) for f in found if f.endswith(".parquet"))
    assert len(names()) == 3
    compacted = names()
    assert compaction.compact_partitions(spark, root, STAGED_FEED, "ingestion_timestamp") == 0 and names() == compacted
    # A limit below the folders' size leaves several files in each.
    staged(spark, rows * 300).repartition(9).write.partitionBy("ingestion_timestamp").parquet(f"{root}2")
    size = sum(os.path.getsize(f"{root}2/{d}/{f}") for d in os.listdir(f"{root}2") if "=" in d for f in os.listdir(f"{root}2/{d}") if f.endswith(".parquet"))
    compaction.compact_partitions(spark, f"{root}2", STAGED_FEED, "ingestion_timestamp", file_bytes=size // 9)
    assert compaction.crowded_partitions(spark, f"{root}2", "ingestion_timestamp", size // 9).count() == 0
    assert staging.read_staged(spark, f"{root}2").count() == 18_000


def test_merging_a_large_folder_holds_few_of_its_rows(spark, scratch):
    """A task's peak memory comes from the event log.  Sorting the made-up rows of the folder takes over 40 MB."""
    root, at = f"{scratch}/stage", "timestamp '2024-01-02 06:00:00'"
    columns = ["id AS item_count", "id AS avg_price", f"{at} AS timestamp", "'a' AS location", "'K1' AS item_id", "1L AS quality"]
    stamps = f"{at} + make_interval(0, 0, 0, cast(id % 200 = 0 AS int)) AS ingestion_timestamp"
    spark.range(400_000).repartition(4).selectExpr(*columns, stamps).write.partitionBy("ingestion_timestamp").parquet(root)
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc.sc()
    log = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "compaction", jvm.scala.Option.empty(), jvm.java.net.URI(f"file://{scratch}"), context.getConf().set("spark.eventLog.rolling.enabled", "false").set("spark.eventLog.compress", "false"), context.hadoopConfiguration()
    )
    log.start()
    context.addSparkListener(log)
    try:
        assert compaction.compact_partitions(spark, f"file://{root}", STAGED_FEED, "ingestion_timestamp") == 2
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(log)
        log.stop()
    with open(f"{scratch}/compaction") as events:
        peaks = [event["Task Metrics"]["Peak Execution Memory"] for event in map(json.loads, events) if event["Event"] == "SparkListenerTaskEnd"]
    assert 0 < max(peaks) < 20e6
    assert staging.read_staged(spark, root).groupBy("ingestion_timestamp").count().orderBy("count").select("count").collect() == [(2_000,), (398_000,)]


def test_compaction_in_several_groups(spark, scratch, monkeypatch):
    """Folders of one job have at most ``FILES_AT_ONCE`` files in all; a folder without a stamp is merged too."""
    monkeypatch.setattr(compaction, "FILES_AT_ONCE", 2)
    root, at = f"{scratch}/stage", dt.datetime(2024, 1, 2, 6, tzinfo=dt.timezone.utc)
    rows = [(n, n, at, "a", "K1", 1, at + dt.timedelta(days=n % 5) if n % 5 else None) for n in range(50)]
    staged(spark, rows).repartition(4).write.partitionBy("ingestion_timestamp").parquet(root)
    before = sorted(map(str, staging.read_staged(spark, root).collect()))
    assert compaction.compact_partitions(spark, root, STAGED_FEED, "ingestion_timestamp") == 5
    assert sorted(map(str, staging.read_staged(spark, root).collect())) == before
    assert len(os.listdir(f"{root}__compacted")) == 3
    assert compaction.crowded_partitions(spark, root, "ingestion_timestamp").count() == 0


def test_compaction_leaves_files_without_rows(spark, scratch):
    root = f"{scratch}/stage"
    for _ in range(2):
        staged(spark, []).drop("ingestion_timestamp").write.mode("append").parquet(f"{root}/ingestion_timestamp=2024-01-02")
    assert compaction.compact_partitions(spark, root, STAGED_FEED, "ingestion_timestamp") == 0
    assert staging.read_staged(spark, root).count() == 0


def body(*points, **series):
    return json.dumps([{"location": "here", "item_id": "K1", "quality": 1, **series, "data": list(points)}])


def test_quarantine_takes_bad_points_only(spark, scratch):
    good = {"item_count": 3, "avg_price": "7", "timestamp": "2024-01-01 06:00:00"}
    rows = [
        (STAMPS[0], body(good, good, {**good, "item_count": None}, {**good, "avg_price": 1.5, "timestamp": "06:00"})),
        (STAMPS[1], body({"item_count": "x"}, location=None, item_id="")),
        ("soon", body(good, location=301)),
    ]
    roots = f"{scratch}/staged", f"{scratch}/quarantine"
    responses = spark.createDataFrame(rows, "ingestion_timestamp string, body string")
    for _ in range(2):
        staging.stage_with_quarantine(spark, responses, *roots)
        assert staging.read_staged(spark, roots[0]).count() == 2
        bad = {(r.given.ingestion_timestamp, *r.broken): r for r in staging.read_quarantine(spark, roots[1]).collect()}
        assert set(bad) == {
            (STAMPS[0], "item_count"), (STAMPS[0], "avg_price", "timestamp"),
            (STAMPS[1], "item_count", "avg_price", "timestamp", "location"), ("soon", "ingestion_timestamp"),
        }
        assert bad["soon", "ingestion_timestamp"].location == "301" and bad[STAMPS[0], "avg_price", "timestamp"].given.avg_price == "1.5"
    # The service mends the second run: its points move over, and the first run stays as it is.
    staging.stage_with_quarantine(spark, spark.createDataFrame([(STAMPS[1], body(good))], responses.schema), *roots)
    assert staging.read_staged(spark, roots[0]).count() == 3 and staging.read_quarantine(spark, roots[1]).count() == 3


def test_coverage_gaps_equal_day_sets(spark):
    chance, first = random.Random(5), dt.date(2024, 1, 1)
    keys = [(i, k) for i, k in enumerate(["A", "B", "C,", "D", "A", "never", None])]
    responses = []
    for _ in range(40):
        start = dt.datetime(2023, 12, 28) + dt.timedelta(days=chance.randrange(60), hours=chance.choice([0, 0, 0, 5]))
        end = start.replace(hour=0) + dt.timedelta(days=chance.randrange(1, 4), seconds=chance.choice([-1, -1, -2, 40]))
        responses.append((",".join(chance.sample(["A", "B", "D", "other", "a"], 2)), start.isoformat(), end.isoformat()))
    responses.append(("D", None, "not a time"))
    covered = {}
    for items, start, end in responses[:-1]:
        day = dt.datetime.fromisoformat(start).replace(hour=0)
        while day + dt.timedelta(days=1, seconds=-1) <= dt.datetime.fromisoformat(end):
            if day >= dt.datetime.fromisoformat(start):
                for item in items.split(","):
                    covered.setdefault(item, set()).add(day.date())
            day += dt.timedelta(days=1)
    last = max(d for days in covered.values() for d in days)
    expected = {(k, first + dt.timedelta(days=d)) for _, k in keys if k for d in range((last - first).days + 1)}
    expected = {(k, d) for k, d in expected if d not in covered.get(k, ())}
    table = spark.createDataFrame(keys, "position long, item_id string")
    asked = spark.createDataFrame(responses, "items string, date string, end_date string")
    gaps = coverage.coverage_gaps(table, asked).collect()
    assert {(g.item_id, g.from_day + dt.timedelta(days=d)) for g in gaps for d in range(g.n_days)} == expected
    begins = {(g.item_id, g.from_day) for g in gaps}
    assert all((g.item_id, g.to_day + dt.timedelta(days=1)) not in begins for g in gaps)
    assert coverage.coverage_gaps(table, asked.limit(0)).count() == 0

    requests = coverage.backfill_requests(table, coverage.coverage_gaps(table, asked), limit=3).collect()
    assert {(k, r.from_day, r.to_day) for r in requests for k in r["items"].replace("C,", "C").split(",")} == {(g.item_id.strip(","), g.from_day, g.to_day) for g in gaps}
    assert {r.batch_no for r in requests if r.from_day == first} >= {1}
    again = asked.union(spark.createDataFrame([(r["items"], r.date, r.end_date) for r in requests], asked.schema))
    assert {g.item_id for g in coverage.coverage_gaps(table, again).collect()} == {"C,"}  # a key with a comma can't be asked for
