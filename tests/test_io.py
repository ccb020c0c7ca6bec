"""Sinks, file sources, catalog tables, JSON flattening, streaming and fetching on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.catalog import tables
from tidemark.operators import json_feeds
from tidemark.operators.feed import conform_feed, staging_cast
from tidemark.plans.staging import read_staged
from tidemark.schemas import PEOPLE, RAW_FEED
from tidemark.sinks import files as sinks
from tidemark.sources.price_service import FetchError, fetch_responses, history_request_urls
from tidemark.streaming.staging_stream import run_stage_stream

# Made-up people for the round trips; one has no state, one no gender.
PEOPLE_ROWS = [
    ("Ada Brim", dt.date(1980, 1, 2), "Female", "New York", 50_000),
    ("Bo Fenn", dt.date(1990, 3, 4), "Male", None, 60_000),
    ("Cy Dale", dt.date(1970, 5, 6), None, "Texas", 110_000),
    ("Cy Dale", dt.date(1970, 5, 6), None, "Texas", 110_000),
]


def people(spark):
    return spark.createDataFrame(PEOPLE_ROWS, PEOPLE)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_overwrite_replaces(spark, scratch):
    sinks.overwrite_dataset(people(spark), f"{scratch}/p")
    sinks.overwrite_dataset(people(spark), f"{scratch}/p")
    assert bag(spark.read.schema(PEOPLE).parquet(f"{scratch}/p")) == bag(people(spark))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_append_keeps_files(spark, scratch, fmt):
    path = f"{scratch}/p"
    sinks.append_files(people(spark), path, fmt)
    first = set(os.listdir(path))
    sinks.append_files(people(spark), path, fmt)
    assert first < set(os.listdir(path))
    reader = spark.read.schema(PEOPLE)
    back = reader.option("header", "true").csv(path) if fmt == "csv" else reader.parquet(path)
    assert bag(back) == bag(people(spark).union(people(spark)))


def test_external_tables(spark, scratch):
    loc = f"{scratch}/people"
    people(spark).write.parquet(loc)
    tables.external_table(spark, "ext_people_t", loc, "Parquet")
    assert tables.external_table(spark, "ext_people_t", loc, "parquet").count() == 4
    with pytest.raises(ValueError):
        tables.external_table(spark, "ext_people_t", loc, "csv")
    assert spark.table("ext_people_t").count() == 4
    people(spark).write.saveAsTable("managed_people_t")
    with pytest.raises(ValueError):
        tables.external_table(spark, "managed_people_t", loc)


def test_external_partitioned_sees_new_folders(spark, scratch):
    root = f"{scratch}/raw"
    df = spark.createDataFrame([(1, "2024-01-01T00:00:00Z")], "v long, ingestion_timestamp string")
    sinks.write_partitioned(df, root, ["ingestion_timestamp"])
    t = tables.external_table_partitioned(spark, "ext_raw_t", f"{root}/*.parquet")
    assert [r.ingestion_timestamp for r in t.collect()] == ["2024-01-01T00:00:00Z"]
    sinks.write_partitioned(df.withColumn("ingestion_timestamp", df.ingestion_timestamp.substr(1, 10)), root, ["ingestion_timestamp"])
    assert tables.external_table_partitioned(spark, "ext_raw_t", f"{root}/*.parquet").count() == 2


def test_truncate_load_and_export(spark, scratch):
    for fmt in ("parquet", "avro"):
        people(spark).write.format(tables.resolve_format(fmt)).save(f"{scratch}/{fmt}/k=1")
    tables.truncate_load(spark, "loaded_people_t", [f"{scratch}/parquet"], "parquet", location=f"{scratch}/t")
    loaded = tables.truncate_load(spark, "loaded_people_t", [f"{scratch}/avro"], "AVRO", location=f"{scratch}/t")
    assert loaded.columns == PEOPLE.fieldNames() and loaded.count() == 4
    with pytest.raises(ValueError):
        tables.truncate_load(spark, "loaded_people_t", [f"{scratch}/parquet"], "json")
    for fmt in ("PARQUET", "Avro"):
        tables.export_table(spark, "loaded_people_t", f"{scratch}/out_{fmt}", fmt)
        assert bag(tables.read_export(spark, f"{scratch}/out_{fmt}", fmt)) == bag(people(spark))
    with pytest.raises(ValueError):
        tables.export_table(spark, "loaded_people_t", f"{scratch}/out_csv", "csv")
    assert not os.path.exists(f"{scratch}/out_csv")


def test_replace_table_as(spark, scratch):
    tables.replace_table_as(spark, "ctas_people_t", people(spark), location=f"{scratch}/t")
    again = tables.replace_table_as(spark, "ctas_people_t", people(spark).select("full_name"), location=f"{scratch}/t")
    assert again.columns == ["full_name"] and again.count() == 4


def test_bound_query_binds_identifiers(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS bound_db")
    people(spark).write.option("path", f"{scratch}/t").saveAsTable("bound_db.people")
    q = "SELECT state, count(*) AS n FROM IDENTIFIER(:t) GROUP BY state"
    got = dict(map(tuple, tables.bound_table_query(spark, q, t="bound_db.people").collect()))
    assert got == {"New York": 1, None: 1, "Texas": 2}
    # Made-up hostile name: it must be read as one identifier, never as SQL.
    with pytest.raises(Exception):
        tables.bound_table_query(spark, q, t="bound_db.people; DROP TABLE bound_db.people").collect()
    assert spark.catalog.tableExists("bound_db.people")


HISTORY_BODY = [
    {"location": "North Gate", "item_id": "ITEM_1", "quality": 1,
     "data": [{"item_count": 4, "avg_price": 250, "timestamp": "2024-01-06T00:00:00"},
              {"item_count": 3, "avg_price": 300, "timestamp": "2024-01-06T06:00:00"}]},
    {"location": 1003, "item_id": "ITEM_2", "quality": 2, "data": []},
    {"location": 301, "item_id": None, "quality": 2},
]


def test_flatten_history_and_conform(spark):
    responses = spark.createDataFrame([(1, "2024-01-07T06:00:00Z", json.dumps(HISTORY_BODY))], "request_id long, ingestion_timestamp string, body string")
    flat = json_feeds.flatten_history(responses, keep=["ingestion_timestamp"])
    assert flat.count() == 2
    silver = sorted(r.silver_count for r in conform_feed(staging_cast(flat)).collect())
    assert silver == [900, 1000]
    body = [{"location": 301, "item_id": "I", "quality": 1,
             "data": [{"item_count": 1, "avg_price": None, "timestamp": "t"}]}]
    numbers = spark.createDataFrame([(1, json.dumps(body))], "request_id long, body string")
    row = json_feeds.flatten_history(numbers).first()
    assert row.location == "301" and row.avg_price is None


def test_gold_hourly_series(spark):
    bodies = [
        (1, "2024-01-02T00:00:00Z", [{"price": 10, "timestamp": "2024-01-01T00:00:00"}, {"price": 11, "timestamp": "2024-01-01T01:00:00"}]),
        (2, "2024-01-03T00:00:00Z", [{"price": 12, "timestamp": "2024-01-01T00:00:00"}, {"price": None, "timestamp": "2024-01-01T01:00:00"}]),
        (3, "2024-01-03T00:00:00Z", [{"price": 13, "timestamp": "2024-01-01T00:00:00"}, {"price": None, "timestamp": "2024-01-01T02:00:00"}]),
    ]
    df = spark.createDataFrame([(r, s, json.dumps(b)) for r, s, b in bodies], "request_id long, ingestion_timestamp string, body string")
    got = {r.hour.hour: (r.price, r.n_responses) for r in json_feeds.gold_hourly_series(json_feeds.gold_points(df)).collect()}
    assert got == {0: (13, 3), 1: (11, 2), 2: (None, 1)}


def test_stream_staging_survives_restart_and_late_batches(spark, scratch):
    raw_root, out, ckpt = f"{scratch}/raw", f"{scratch}/staged", f"{scratch}/ckpt"
    rows = lambda stamp, n: [(i, 10, "2024-01-06T00:00:00", "L", "I", 1, stamp) for i in range(n)]
    raw = lambda stamp, n: spark.createDataFrame(rows(stamp, n), RAW_FEED)
    sinks.write_partitioned(raw("2024-01-07T06:00:00Z", 3), raw_root, ["ingestion_timestamp"])
    run_stage_stream(spark, raw_root, out, ckpt)
    sinks.write_partitioned(raw("2024-01-05T06:00:00Z", 2), raw_root, ["ingestion_timestamp"])
    run_stage_stream(spark, raw_root, out, ckpt)
    run_stage_stream(spark, raw_root, out, ckpt)
    assert read_staged(spark, out).count() == 5
    bad = spark.createDataFrame([(None, 10, "2024-01-06T00:00:00", "L", "I", 1, "2024-01-08T06:00:00Z")], RAW_FEED)
    sinks.write_partitioned(bad, raw_root, ["ingestion_timestamp"])
    with pytest.raises(Exception):
        run_stage_stream(spark, raw_root, out, ckpt)
    assert read_staged(spark, out).count() == 5


class FakeTransport:
    """Made-up service answers: a fixed body, or an error for one item."""

    def get(self, url):
        return (500, "boom") if "BAD" in url else (200, "[]")


def test_fetch_fails_on_http_error_and_long_urls(spark):
    plan = spark.createDataFrame([("A,B", "d", "e")], "items string, date string, end_date string")
    ok = fetch_responses(history_request_urls(plan, "example.invalid"), FakeTransport(), keep=["items"]).collect()
    assert ok[0].body == "[]"
    bad = spark.createDataFrame([("BAD", "d", "e")], "items string, date string, end_date string")
    with pytest.raises((PySparkException, Py4JJavaError, FetchError)):
        fetch_responses(history_request_urls(bad, "example.invalid"), FakeTransport()).collect()
    long = spark.createDataFrame([("X" * 5000, "d", "e")], "items string, date string, end_date string")
    with pytest.raises((PySparkException, Py4JJavaError, FetchError)):
        fetch_responses(history_request_urls(long, "example.invalid"), FakeTransport()).collect()


@pytest.mark.parametrize(
    "pattern,root",
    [
        ("root/*.parquet", "root"),
        ("root/ingestion_timestamp=*/*.parquet", "root"),
        ("gs://bucket/name/*.parquet", "gs://bucket/name"),
        ("root/plain", "root/plain"),
    ],
)
def test_wildcard_root(pattern, root):
    assert tables.wildcard_root(pattern) == root


def test_corrupt_body_fails(spark):
    # Made-up truncated response body.
    responses = spark.createDataFrame([(1, '[{"location": "L", "item_id": "I", "quality": 1, "data": [{"item_co')], "request_id long, body string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_feeds.flatten_history(responses).collect()


def test_landing_history_twice_does_not_double(spark, scratch):
    from tidemark.plans.feed_landing import ingest_history_responses, read_raw

    responses = spark.createDataFrame(
        [(1, "2024-01-07T06:00:00Z", json.dumps(HISTORY_BODY)), (2, "2024-01-08T06:00:00Z", json.dumps(HISTORY_BODY[:1]))],
        "request_id long, ingestion_timestamp string, body string",
    )
    root = f"{scratch}/raw"
    ingest_history_responses(responses, root)
    ingest_history_responses(responses.where("request_id = 2"), root)
    ingest_history_responses(responses.where("request_id = 2"), root)
    back = read_raw(spark, root)
    assert back.count() == 4
    assert sorted(r.ingestion_timestamp for r in back.select("ingestion_timestamp").distinct().collect()) == [
        "2024-01-07T06:00:00Z",
        "2024-01-08T06:00:00Z",
    ]


class GoldTransport:
    """Made-up gold service: one flat price for every hour of the requested window."""

    def get(self, url):
        import datetime as _dt
        from urllib.parse import parse_qs, urlparse

        q = parse_qs(urlparse(url).query)
        t = _dt.datetime.fromisoformat(q["date"][0])
        stop = _dt.datetime.fromisoformat(q["end_date"][0])
        points = []
        while t <= stop:
            points.append({"price": 100, "timestamp": t.isoformat()})
            t += _dt.timedelta(hours=1)
        return 200, json.dumps(points)


def test_gold_backfill_slices_and_lands(spark, scratch):
    from tidemark.plans.feed_landing import read_gold
    from tidemark.plans.feed_run import gold_backfill
    from tidemark.sources.price_service import date_slices

    slices = date_slices(spark, "2024-01-01", "2024-01-11", 4).orderBy("date").collect()
    assert [(r.date, r.end_date) for r in slices] == [
        ("2024-01-01T00:00:00", "2024-01-04T23:59:59"),
        ("2024-01-05T00:00:00", "2024-01-08T23:59:59"),
        ("2024-01-09T00:00:00", "2024-01-10T23:59:59"),
    ]
    run = gold_backfill(spark, "2024-01-01", "2024-01-11", "example.invalid", f"{scratch}/resp", f"{scratch}/gold",
                        transport=GoldTransport(), stamp="2024-01-11T01:00:00Z", slice_days=4)
    points = read_gold(spark, run.raw_root)
    assert points.count() == 10 * 24
    assert points.select("timestamp").distinct().count() == 240


def test_limit_rows_takes_some_rows_and_keeps_the_schema(spark):
    from tidemark.operators.relational import limit_rows

    df = spark.range(50)
    some = [r.id for r in limit_rows(df, 7).collect()]
    assert len(set(some)) == 7 and set(some) <= set(range(50))
    assert limit_rows(df, 0).count() == 0 and limit_rows(df, 0).schema == df.schema


def test_csv_keeps_white_space_at_the_edges(spark, scratch):
    from tidemark.sinks.files import append_files

    append_files(spark.createDataFrame([(" Ann ",), ("Bo",)], "name string"), f"{scratch}/csv", fmt="csv")
    assert sorted(r.name for r in spark.read.csv(f"{scratch}/csv", header=True).collect()) == [" Ann ", "Bo"]
