"""Reports on hand-made rows: ties, nulls and repeats."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import audits, lake_listing
from tidemark.schemas import MART, STAGED_FEED

T0 = dt.datetime(2024, 1, 6, 0)
S1, S2 = dt.datetime(2024, 1, 7, 6), dt.datetime(2024, 1, 8, 6)

# Made-up mart rows: one observation fetched three times (two share the newest
# stamp and differ in amounts), one with null keys stored twice.
MART_ROWS = [
    (S1, T0, "I", 1, "L", 5, 500),
    (S2, T0, "I", 1, "L", 4, 400),
    (S2, T0, "I", 1, "L", 6, None),
    (S1, None, None, 1, None, None, 90),
    (S1, None, None, 1, None, None, 90),
]


def test_latest_observation_ties_and_nulls(spark):
    df = spark.createDataFrame(MART_ROWS, MART)
    got = {(r.item_id, r.event_timestamp): r for r in audits.latest_observations(df).collect()}
    top = got[("I", T0)]
    assert (top.ingestion_timestamp, top.item_amount, top.silver_count, top.n_copies) == (S2, 6, None, 3)
    nulls = got[(None, None)]
    assert (nulls.silver_count, nulls.n_copies) == (90, 2)


def test_item_daily_prices_ignores_partial_amounts(spark):
    df = spark.createDataFrame(MART_ROWS, MART)
    daily = audits.item_daily_prices(audits.latest_observations(df)).collect()
    assert len(daily) == 1
    row = daily[0]
    assert (row.n_points, row.item_amount, row.silver_count, row.avg_price) == (1, 0, 0, None)


def test_mart_day_summary(spark):
    rows = {r.day: r for r in audits.mart_day_summary(spark.createDataFrame(MART_ROWS, MART)).collect()}
    assert (rows[S1.date()].n_rows, rows[S1.date()].n_stamps, rows[S1.date()].silver_count) == (3, 1, 680)
    assert (rows[S2.date()].item_amount, rows[S2.date()].silver_count) == (10, 400)


def test_feed_overlap_counts_versions(spark):
    staged = spark.createDataFrame(
        [
            (5, 100, T0, "L", "I", 1, S1),
            (5, 100, T0, "L", "I", 1, S1),
            (5, 100, T0, "L", "I", 1, S2),
            (6, None, T0, "L", "I", 1, S2),
            (1, 1, T0, "M", "I", 1, S1),
            (1, 1, T0, "M", "I", 1, S1),
        ],
        "item_count long, avg_price long, timestamp timestamp, location string, item_id string, quality long, ingestion_timestamp timestamp",
    )
    rows = audits.feed_overlap_observations(staged).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.location, r.n_rows, r.n_stamps, r.n_versions, r.first_stamp, r.last_stamp) == ("L", 4, 2, 2, S1, S2)


def test_gold_daily_ohlc(spark):
    hours = [(dt.datetime(2024, 1, 1, h), p) for h, p in [(0, None), (1, 10), (2, 14), (3, 9), (5, 11), (6, None)]]
    row = audits.gold_daily_ohlc(spark.createDataFrame(hours, "hour timestamp, price long")).first()
    assert (row.open, row.high, row.low, row.close) == (10, 14, 9, 11)
    assert (row.hours, row.priced_hours, row.missing_hours) == (6, 4, 18)


def _python_path_keys(path: str) -> dict[str, str]:
    keys: dict[str, str] = {}
    for segment in path.split("/"):
        if "=" in segment:
            key, value = segment.split("=", 1)
            keys.pop(key, None)
            keys[key] = value
    return keys


SEGMENT = st.text(alphabet=st.sampled_from(list("ab=/%3AK_ .")), max_size=8)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=st.lists(st.lists(SEGMENT, max_size=5).map("/".join), min_size=1, max_size=8, unique=True))
def test_path_keys_match_a_plain_split(spark, paths):
    df = spark.createDataFrame([(p, 1, dt.datetime(2024, 1, 1)) for p in paths], "path string, length long, modification_time timestamp")
    got = {r.path: dict(r["keys"]) for r in lake_listing.partition_path_keys(df).collect()}
    assert got == {p: _python_path_keys(p) for p in paths}


def test_source_overlap_sums_each_source_once(spark):
    from tidemark.operators.history import source_overlap

    feed = spark.createDataFrame([(S1, T0, "I", 1, "L", 5, 500), (S1, T0, "I", 2, "L", 1, None), (S2, T0, "I", 1, "L", 6, 600)], MART)
    dump = spark.createDataFrame([(S1, T0, "I", 1, "L", 4, 400), (S1, None, None, 1, None, None, 7)], MART)
    got = {r.item_id: tuple(r)[3:] for r in source_overlap(feed, dump).collect()}
    assert got == {"I": (True, True, 7, 4, 3, 600, 400, 200), None: (False, True, None, None, None, None, 7, None)}


def test_overlaps_are_counted_with_one_shuffle(spark):
    first, second, third = (dt.datetime(2024, 1, day, 6) for day in (10, 11, 12))
    event = dt.datetime(2024, 1, 9)
    rows = [
        (5, 100, event, "here", "K1", 1, second),
        (5, 100, event, "here", "K1", 1, second),
        (5, None, event, "here", "K1", 1, first),
        (5, None, event, "here", "K1", 1, third),
        (None, None, None, None, None, None, first),
        (None, None, None, None, None, None, third),
        (1, 1, event, "once", "K1", 1, first),
        (2, 1, event, "once", "K1", 1, first),
        (3, 1, event, "no stamp", "K1", 1, first),
        (3, 1, event, "no stamp", "K1", 1, None),
    ]
    found = audits.feed_overlap_observations(spark.createDataFrame(rows, STAGED_FEED))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in found.collect()} == {
        ("K1", 1, "here", event, 4, 3, 2, first, third),
        (None, None, None, None, 2, 2, 1, first, third),
    }
    assert [f.dataType.simpleString() for f in found.schema][4:] == ["bigint"] * 3 + ["timestamp"] * 2
