"""Size-bounded key batches against a sequential fold, across shard boundaries."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.batching import request_plan, size_bounded_batches


def sequential_batches(keys: list[str], limit: int) -> list[int]:
    out, batch, total = [], 1, 0
    for k in keys:
        out.append(batch)
        total += len(k)
        if total > limit:
            batch, total = batch + 1, 0
    return out


def test_seven_four_character_keys(spark):
    keys = spark.createDataFrame([(i, "ABCD") for i in range(7)], "position long, item_id string")
    rows = size_bounded_batches(keys, limit=5).orderBy("position").collect()
    assert [r.batch_no for r in rows] == [1, 1, 2, 2, 3, 3, 4]


@pytest.mark.parametrize("span", [3, 7, 50, 1 << 16])
def test_matches_sequential_fold(spark, span):
    rng = random.Random(span)
    positions = sorted(rng.sample(range(-40, 400), 120))
    # Made-up keys of varied length, including empty text and repeated keys.
    keys = ["" if i % 17 == 0 else "K" * rng.randint(1, 30) for i in range(len(positions))]
    keys[5] = keys[4]
    df = spark.createDataFrame(list(zip(positions, keys)), "position long, item_id string")
    got = [r.batch_no for r in size_bounded_batches(df, limit=40, shard_span=span).orderBy("position").collect()]
    assert got == sequential_batches(keys, 40)


def test_short_list_gives_one_partial_batch(spark):
    keys = spark.createDataFrame([(1, "A"), (2, "B")], "position long, item_id string")
    assert [r.batch_no for r in size_bounded_batches(keys, limit=3500).collect()] == [1, 1]


def test_request_plan_window_and_items(spark):
    keys = spark.createDataFrame([(i, f"K{i}") for i in range(5)], "position long, item_id string")
    plan = request_plan(size_bounded_batches(keys, limit=4), "2024-01-10", "2024-01-11").orderBy("batch_no").collect()
    assert [r.items for r in plan] == ["K0,K1,K2", "K3,K4"]
    assert [r.key_chars for r in plan] == [6, 4]
    assert plan[0].date == "2024-01-09T00:00:00" and plan[0].end_date == "2024-01-10T23:59:59"


@pytest.mark.parametrize("limit", [0, 1, 5, 1000])
def test_limits_at_the_edges(spark, limit):
    # Made-up keys: empty ones, ones longer than the limit, repeats.
    keys = ["", "ABCDEFGH", "A", "", "ABC", "ABC", "X" * 12, "B", ""]
    df = spark.createDataFrame(list(enumerate(keys)), "position long, item_id string")
    got = [r.batch_no for r in size_bounded_batches(df, limit=limit, shard_span=3).orderBy("position").collect()]
    assert got == sequential_batches(keys, limit)
