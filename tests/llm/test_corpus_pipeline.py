"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    final = {r.doc_id: r for r in corpus_pipeline.run(spark, tiny_dir).collect()}
    assert 0.8 * docs.count() < len(final) < docs.count()
    assert all(len(r.ids) == r.n_tokens for r in final.values())
    assert not any("@mail" in r.text for r in final.values())
    assert any("[email]" in r.text for r in final.values())


def test_stages_take_odd_rows(spark, tiny_dir):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "some words here", "en", "s", 15), (3, "some words here", "en", "s", 15), (3, "some words here", "en", "s", 15)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, tiny_dir)
        assert kept.columns == odd.columns and kept.count() >= 1, name
    assert corpus_pipeline.encode_pieces(spark, odd, tiny_dir).count() == len(rows)
    assert corpus_pipeline.drop_near_duplicates(spark, odd, tiny_dir).where("doc_id = 3").count() == 1


def test_near_duplicates_with_repeated_and_missing_ids(spark, tiny_dir):
    one, two, three = (" ".join(f"{word}{i}" for i in range(60)) for word in ("river", "stone", "cloud"))
    rows = [(1, one), (1, two), (2, two), (None, three), (None, three), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(one, 1), (two, 1), (three, None)])


def test_other_columns_and_empty_tables_pass_every_stage(spark, tiny_dir):
    others = ["_found", "_row", "_personal", "row", "doc", "spans", "number", "language", "component", "key", "masked"]
    schema = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in others)
    docs = spark.createDataFrame([(1, "The quick brown fox jumps over the lazy dog.", "en", 44, *others)], schema)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tiny_dir)
        assert [tuple(r[c] for c in others) for r in kept.collect()] == [tuple(others)], name
        assert stage(spark, docs.where("false"), tiny_dir).count() == 0
