"""Toxicity scores: held-out accuracy on small texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import toxicity


def made_up_texts(n: int, seed: int) -> list[tuple]:
    """Invented words; a text is marked as toxic if it has one that starts with ``grumb``."""
    chance, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(chance.choices(["ta", "ri", "mo", "ke", "su"], k=chance.randrange(1, 4))) for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:
            words.insert(chance.randrange(40), "grumb" + chance.choice(["el", "ast", "ic"]))
        rows.append((i, " ".join(words), int(toxic), 0.5))
    return rows


SCHEMA = "id long, text string, toxic int, score double"


def test_held_out_texts(spark):
    model = toxicity.train(spark.createDataFrame(made_up_texts(400, 1), SCHEMA))
    held = spark.createDataFrame(made_up_texts(200, 2), SCHEMA)
    found = toxicity.score_texts(held, model).select("row.toxic", "score").collect()
    right = sum((r["score"] >= 0.5) == r["toxic"] for r in found)
    assert right >= 190 and all(0 <= r["score"] <= 1 for r in found)
    assert len(model.buckets) < 500  # the penalty leaves few weights


def test_odd_rows(spark):
    rows = [(1, None, 1, None), (2, "", 0, None), (3, "grumbel " * 200_000, 1, None), (3, "same text", 0, None), (3, "same text", 0, None), (None, "!!", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs)
    found = toxicity.score_texts(docs, model).select("row.*", toxicity.F.col("score").alias("found")).collect()
    assert len(found) == 6 and all(0 <= r["found"] <= 1 for r in found)
    assert found[0]["found"] == found[1]["found"]
    nothing = toxicity.train(docs.where("false"))
    assert toxicity.score_texts(docs, nothing).first()["score"] == 0.5
    assert toxicity.score_texts(docs.where("false"), model).count() == 0


def test_counting_labelled_texts_moves_no_text(spark, scratch):
    spark.createDataFrame([(1, "some text"), (2, None), (3, "more")], "id long, text string").write.parquet(f"{scratch}/texts")
    spark.createDataFrame([(1, 1), (2, 0), (3, None)], "id long, toxic int").write.parquet(f"{scratch}/labels")
    texts, labels = (spark.read.parquet(f"{scratch}/{name}") for name in ("texts", "labels"))
    counted = toxicity.labelled_texts(texts.join(labels.hint("merge"), "id")).agg(toxicity.F.count("*").alias("n"))
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join"):].splitlines()
    assert counted.first()["n"] == 1
    assert [line for line in joined if "Project" in line] and not any("text#" in line for line in joined if "Project" in line)


def test_whole_texts_are_seen():
    """Pairs across the edge of two stretches count, and so do the last words."""
    size = toxicity.STRETCH
    words = ["one"] * (size - 1) + ["left", "right", "end"]
    found = toxicity.features(" ".join(words), toxicity.WordHashes())
    expected = toxicity.features("one one one left right end", toxicity.WordHashes())
    assert np.array_equal(found, expected)
