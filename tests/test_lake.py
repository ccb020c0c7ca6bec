"""Path keys, wildcard listings and lake reports on hand-made listings."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tidemark.functions.wildcard import wildcard_to_regex
from tidemark.operators import lake_listing

PATHS = {
    "lake/region=north/season=dry/a.csv": {"region": "north", "season": "dry"},
    "lake/stamp=2024-03-01T06:00:00Z/part=007/b.csv": {"stamp": "2024-03-01T06:00:00Z", "part": "007"},
    "plain.txt": {},
    "": {},
    "a//b///c": {},
    "t/k=1/k=2/f.csv": {"k": "2"},
    "t/a=b=c/f": {"a": "b=c"},
    "t/key=/=orphan/f": {"key": "", "": "orphan"},
    "t/K=1/k=2": {"K": "1", "k": "2"},
}


def listing(spark, paths, length=10):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, length, ts) for p in paths], "path string, length long, modification_time timestamp")


def test_path_keys(spark):
    got = {r.path: dict(r["keys"]) for r in lake_listing.partition_path_keys(listing(spark, PATHS)).collect()}
    assert got == PATHS


def test_path_key_lookup(spark):
    found = lambda key: {r.path: r.value for r in lake_listing.partition_path_key_lookup(listing(spark, PATHS), key).collect()}
    assert found("season")["lake/region=north/season=dry/a.csv"] == "dry"
    assert found("part")["lake/stamp=2024-03-01T06:00:00Z/part=007/b.csv"] == "007"
    assert set(found("absent").values()) == {None}


@pytest.mark.parametrize(
    "pattern,path,matches",
    [
        ("a/*/b.parquet", "a/x/y/b.parquet", True),
        ("a/?.csv", "a/1.csv", True),
        ("a/?.csv", "a/12.csv", False),
        ("a/[xy].csv", "a/y.csv", True),
        ("a/[!xy].csv", "a/y.csv", False),
        ("A/*.csv", "a/b.csv", False),
        ("a.b/*", "aXb/c", False),
        ("a/[^x].csv", "a/^.csv", True),
        ("a/[^x].csv", "a/y.csv", False),
        ("s/ingestion_timestamp=*/*.parquet", "s/ingestion_timestamp=2024-01-01T00%3A00%3A00Z/p.parquet", True),
    ],
)
def test_wildcard(pattern, path, matches):
    # Java and Python agree on the constructs the translation emits.
    assert bool(re.match(wildcard_to_regex(pattern), path)) == matches


def test_file_inventory_skips_empty_objects(spark):
    df = spark.createDataFrame(
        [("s/x=1/a.parquet", 5, dt.datetime(2024, 1, 1)), ("s/x=2/b.parquet", 0, dt.datetime(2024, 1, 1))],
        "path string, length long, modification_time timestamp",
    )
    assert [r.path for r in lake_listing.file_inventory(df, "s/*.parquet").collect()] == ["s/x=1/a.parquet"]


def test_lake_partition_inventory(spark):
    rows = [
        ("lake/people/gender=Male/state=New York/p1.csv", 10, dt.datetime(2024, 1, 1)),
        ("lake/people/gender=Male/state=New York/p2.csv", 0, dt.datetime(2024, 1, 3)),
        ("raw/market_dump/2020-08-29/a.sql", 7, dt.datetime(2024, 1, 2)),
        ("a//k=1/f", 1, dt.datetime(2024, 1, 2)),
        ("top.txt", 2, dt.datetime(2024, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "path string, length long, modification_time timestamp")
    got = {(r.dataset, r.partition): (r.files, r.bytes, r.empty_files, r.latest) for r in lake_listing.lake_partition_inventory(df).collect()}
    assert got[("lake/people", "gender=Male/state=New York")] == (2, 10, 1, dt.datetime(2024, 1, 3))
    assert got[("raw/market_dump/2020-08-29", "")] == (1, 7, 0, dt.datetime(2024, 1, 2))
    assert got[("a/", "k=1")][0] == 1
    assert got[("", "")][0] == 1


def test_raw_new_batch_files(spark):
    rows = [
        ("staging/history_stage/ingestion_timestamp=2024-01-02T00:00:00Z/a.parquet", 5),
        ("staging/history_stage/ingestion_timestamp=2024-01-03T00%3A00%3A00Z/b.parquet", 5),
        ("raw/history_feed/ingestion_timestamp=2024-01-03T00:00:00Z/c.parquet", 5),
        ("raw/history_feed/ingestion_timestamp=2024-01-04T00%3A00%3A00Z/d.parquet", 0),
        ("raw/history_feed/ingestion_timestamp=garbage/e.parquet", 5),
    ]
    df = spark.createDataFrame([(p, n, dt.datetime(2024, 1, 1)) for p, n in rows], "path string, length long, modification_time timestamp")
    got = [(r.path, r.stamp) for r in lake_listing.raw_new_batch_files(df).collect()]
    assert got == [(rows[3][0], dt.datetime(2024, 1, 4))]
    no_staging = df.where(~df.path.startswith("staging"))
    assert lake_listing.raw_new_batch_files(no_staging).count() == 2
