"""The text operators on small rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm import backoff, decontaminate, language, licenses, personal_data, pieces, quality, shards, simhash, token_files, warc
from tidemark.llm.components import connected_components
from tidemark.llm.fm_index import FMIndex
from tidemark.llm.huffman import Codebook, code_lengths

WORDS = "the quick brown fox jumps over a lazy dog while seven green birds sing about rain in the old town".split()
LONG = " ".join(WORDS[i * 7 % len(WORDS)] + str(i % 11) for i in range(3000))
# Made-up texts: nulls, blanks, repeats, control characters, other scripts and one long text.
TEXTS = [None, "", "  \n\t ", "One", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[1:]), "x" * 4000, LONG, "a b a b a b\n\nA b\x1cc é中文 🎉", "Ünïcode  déjà vu.\r\nDéjà vu."]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with the texts above, a repeated and a null key, and columns named like results."""
    rows = [(i, t, "note", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "note", 1), (None, "no key here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, score int").repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 500), max_size=2000))
def test_huffman_round_trip(ids):
    ids = np.array(ids, np.uint32)
    book = Codebook(code_lengths(np.bincount(ids, minlength=501), max_bits=10))
    assert (book.lengths <= 10).all()
    checkpoints, data = book.encode(ids)
    assert np.array_equal(book.decode(len(ids), checkpoints, data), ids)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=300), st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_finds_every_place(text, phrase):
    text = np.array([*text, 0], np.int32)
    index = FMIndex(text)
    low, high = index.search(np.array([phrase]))
    places = sorted(index.locate(np.arange(low[0], high[0])))
    assert places == [i for i in range(len(text) - len(phrase) + 1) if text[i : i + len(phrase)].tolist() == phrase]


def test_token_files_equal_the_library(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        token_files.tokenize(docs, "doc_id", "text", file.read(), end_id=1).write.parquet(f"{scratch}/tokens")
    token_files.write_token_files(spark.read.parquet(f"{scratch}/tokens"), f"{scratch}/files", 49_408, file_ids=5000)
    found = token_files.read_token_files(spark, f"{scratch}/files").collect()
    library = Tokenizer.from_file(path)
    expected = Counter()
    for row in docs.collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected[row.doc_id, tuple(ids)] += 1
    assert Counter((r.key, tuple(np.frombuffer(r.ids, np.uint32).tolist())) for r in found) == expected
    before = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == before and r.crc32 == zlib.crc32(r.ids)
        before += r.n_tokens
    assert not spark.read.parquet(f"{scratch}/files/manifest").isEmpty()


def test_archives_store_equal_payloads_once_and_repeat_exactly(spark, scratch):
    big = "<p>" + "word " * 400
    rows = [(1, "http://a/ü x", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (2, None, big), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    digests = []
    for name in ("one", "two"):
        warc.write_archive(pages.repartition(2), f"{scratch}/{name}", shard_bytes=3000)
        files = sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".gz"))
        digests.append([hashlib.sha1(open(f"{scratch}/{name}/{f}", "rb").read()).hexdigest() for f in files])
    assert digests[0] == digests[1] and len(digests[0]) > 1
    found = warc.read_archive(spark, f"{scratch}/one").collect()
    assert Counter((r.key, r.record_type, r.refers_to) for r in found) == Counter(
        [(1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None), (None, "response", None)]
    )
    assert {(r.payload_bytes, r.payload_digest) for r in found if r.key == 1} == {(len(big), hashlib.sha1(big.encode()).hexdigest())}


def test_archives_roll_to_new_files_and_read_back_whole(spark, scratch):
    """Hardly compressible pages, a very long one and copies, in one shard with a small file limit."""
    random = np.random.default_rng(4)
    page = lambda size: random.bytes(size).hex()
    texts = [page(700 + i) for i in range(40)] + [page(400_000)]
    rows = [(i, f"http://a/{i}", texts[i % 41]) for i in range(60)]
    written = warc.write_archive(spark.createDataFrame(rows, "page_id int, url string, html string"), scratch, file_bytes=4000)
    assert written.count() > 5 and written.agg(F.sum("records")).first()[0] == 60
    files = shards.one_task_per_file(shards.manifest_of(spark, scratch))
    assert files.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] == 1
    found = warc.read_archive(spark, scratch).collect()
    stored = {text: max(i for i, _, t in rows if t == text) for text in texts}
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert sorted((r.key, r.url, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == [
        (i, url, len(text), digest(text), None if stored[text] == i else stored[text]) for i, url, text in rows
    ]
    assert all(r.payload == texts[r.key % 41].encode() for r in found if r.record_type == "response")


def test_shard_borders_follow_the_number_of_shards(spark):
    keys = spark.range(100_000).withColumn("id", F.col("id") * 3)
    cuts = shards.range_cuts(keys, "id", 100_000, 5000)
    sizes = keys.groupBy(shards.shard_of(F.col("id"), cuts)).count().agg(F.max("count"), F.count("*")).first()
    assert len(cuts) == 4999 and sizes[1] == 5000 and sizes[0] < 80


def test_near_duplicates_equal_all_pairs(docs):
    found = simhash.near_duplicates(docs, distance=2).collect()
    prints = {r.key: simhash.fingerprint(TEXTS[r.key]) for r in found if r.key is not None}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.key: r.component for r in found if r.key is not None} == group and len(found) == len(TEXTS) + 2


def test_dense_groups_of_close_fingerprints_stay_linked(spark):
    values = sorted({simhash.signed(1 << a | 1 << b | 0xABC << 40) for a in range(40) for b in range(a)})
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {r.root for r in connected_components(links).collect()} == {min(values)}
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).isEmpty()


def test_benchmark_passages_equal_plain_search(spark, docs):
    items = [(1, " ".join(WORDS[2:16])), (2, "lazy DOG"), (3, None), (4, "not there at all"), (2, "lazy dog"), (5, LONG[500:900])]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id int, text string"), carry=["doc_id", "text"]).collect()
    phrases = defaultdict(set)
    for item, text in items:
        words = decontaminate.WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[i : i + 10])].add(str(item))
    for r in found:
        words, hit, names = decontaminate.WORD.findall(lower(r.row.text)), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    names |= owners
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
        assert sum(len(decontaminate.WORD.findall(r.row.text[s.start : s.end])) for s in r.spans) == len(hit)


def test_language_is_found_on_unseen_texts(spark):
    # Made-up languages: words from two sets of syllables.
    random = np.random.default_rng(1)
    text = lambda parts: " ".join("".join(random.choice(parts, 3)) for _ in range(40))
    rows = [(i, text(["ka", "to", "mi"] if i % 2 else ["über", "sch", "ung"]), "ab"[i % 2]) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !?", None)], "doc_id int, text string, lang string")
    model = language.train(table.where("doc_id < 200"))
    found = {r.row.doc_id: r for r in language.identify(table, model).collect()}
    assert all(found[i].language == "ab"[i % 2] and found[i].accepted for i in range(200, 300))
    assert all((found[i].language, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (900, 901))


def test_texts_in_unknown_languages_are_rejected(spark):
    # Made-up languages that share syllables; the last one has no labelled text.
    random = np.random.default_rng(2)
    syllables = {"a": ["ka", "to", "mi", "ser"], "b": ["über", "sch", "ung", "ser"], "c": ["lo", "ven", "mi", "qua"]}
    text = lambda parts: " ".join("".join(random.choice(parts, 3)) for _ in range(40))
    rows = [(i, text(syllables["abc"[i % 3]]), "abc"[i % 3]) for i in range(600)]
    letters = list("abcdefghijklmnopqrstuvwxyz")
    rows += [(i, " ".join("".join(random.choice(letters, 6)) for _ in range(40)), "junk") for i in range(600, 650)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = language.identify(table, language.train(table.where("lang in ('a', 'b') and doc_id < 450"))).where("row.doc_id >= 450").collect()
    kept = Counter(r.row.lang for r in found if r.accepted)
    assert set(kept) == {"a", "b"} and min(kept.values()) >= 49


def test_scores_are_probabilities(spark, docs):
    found = backoff.score_texts(docs, F.coalesce(F.col("doc_id") == 6, F.lit(False))).collect()
    counts = Counter(w for r in docs.collect() if r.doc_id != 6 for w in [*re.findall("[^\x20\x09-\x0d]+", lower(r.text)), ""])
    total = sum(counts.values())
    for r in found:
        if r.key is not None:
            words = [*re.findall("[^\x20\x09-\x0d]+", lower(TEXTS[r.key])), ""]
            base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert r.base_score == pytest.approx(base) and r.score < 0
    trigrams = {r.key: r.score for r in backoff.score_texts(docs, F.lit(False), order=3).collect()}
    assert trigrams[8] > {r.key: r.score for r in found}[8]


def test_scores_equal_the_backoff_formula(spark, docs):
    """Interpolated estimates for n-grams seen in training, discounted shorter ones for the others."""
    found = backoff.score_texts(docs, F.coalesce(F.col("doc_id").isin(6, 10), F.lit(False)), order=3).collect()
    words_of = lambda text: ["", *re.findall("[^\x20\x09-\x0d]+", lower(text)), ""]
    counts = Counter()
    for r in docs.collect():
        if r.doc_id not in (6, 10):
            words = words_of(r.text)
            counts.update(tuple(words[max(i - n, 0) : i + 1]) for i in range(1, len(words)) for n in range(3) if n <= i)
    total = sum(c for gram, c in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)

    def share(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[gram] + 4 * share(gram[1:])) / (counts[gram[:-1]] + 4)

    def log_share(gram):
        if len(gram) == 1 or counts[gram]:
            return np.log10(share(gram))
        return np.log10(4 / (counts[gram[:-1]] + 4)) + log_share(gram[1:])

    for r in found:
        if r.key is not None:
            words = words_of(TEXTS[r.key])
            assert r.score == pytest.approx(sum(log_share(tuple(words[max(i - 2, 0) : i + 1])) for i in range(1, len(words))))


def test_counts_are_the_same_in_one_step_and_in_several(spark, docs, scratch):
    backoff.code_blocks(docs.repartition(9), "doc_id", "text", F.lit(False)).write.parquet(f"{scratch}/blocks")
    blocks = spark.read.parquet(f"{scratch}/blocks")
    results = []
    for fan_out in (256, 3):
        rows = backoff.corpus_counts(blocks, 20, 2, f"{scratch}/{fan_out}", fan_out).collect()
        counts = defaultdict(list)
        for r in sorted((r for r in rows if r.block), key=lambda r: r.range):
            counts[r.block, r.range % 2].extend(backoff.unpacked([r.counts]).tolist())
        sums = [sum(r[name] for r in rows if not r.block and r.range % 2 == n) for name in ("total", "distinct") for n in range(2)]
        results.append((counts, sums))
    assert results[0] == results[1]
    assert backoff.steps_to(20, 3) == (3, 3) and backoff.steps_to(1, 3) == (1, 1)


# Invented contact details.
PERSONAL = "Mail a.b@x.example.com, c@d or q@r.s_t@u.v; card 4000-0000 0000 0002, call +1 (555) 010-9999 from 10.0.0.255, not 1.2.3.256. IBAN GB82 WEST 1234 5698 7654 32."


def test_personal_data_is_found_and_masked(spark):
    texts = [PERSONAL, None, "", "é🎉 " + PERSONAL, "1" * 30_000, "a" * 30_000, "a@b.c" + ".c" * 9000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = personal_data.find_personal_data(table).withColumn("masked", personal_data.masked(F.col("text"), F.col("personal_data")))
    rows = {r.id: r for r in found.collect()}
    parts = [(s.kind, PERSONAL[s.start : s.end]) for s in rows[0].personal_data]
    assert parts == [("email", "a.b@x.example.com"), ("email", "q@r.s"), ("email", "_t@u.v"), ("card", "4000-0000 0000 0002"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert [s.start - 3 for s in rows[3].personal_data] == [s.start for s in rows[0].personal_data]
    assert rows[0].masked.startswith("Mail [email], c@d or [email][email]; card [card], call [phone] from [ip], not")
    assert [len(rows[i].personal_data) for i in (1, 2, 4, 5, 6)] == [0, 0, 0, 0, 1]


def test_context_decides_doubtful_addresses(spark):
    text = "Since version 10.1.2.3 the server 10.1.2.3 answers; so does 10.1.2.4."
    table = spark.createDataFrame([(text,)], "text string")
    row = personal_data.find_personal_data(table).withColumn("masked", personal_data.masked(F.col("text"), F.col("personal_data"))).first()
    assert [s.score for s in row.personal_data] == pytest.approx([0.35, 0.85, 0.6])
    assert row.masked == "Since version 10.1.2.3 the server [ip] answers; so does [ip]."


def test_masking_many_spans_equals_replacing_them(spark):
    """More spans than are gathered at once, between characters of several bytes; invented addresses."""
    texts = ["é ".join(f"a{i}@b.c" for i in range(n)) for n in (1, 199, 200, 201, 1000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in personal_data.find_personal_data(table).withColumn("masked", personal_data.masked(F.col("text"), F.col("personal_data"))).collect():
        assert [row.text[s.start : s.end] for s in row.personal_data] == re.findall(r"a\d+@b\.c", row.text)
        assert row.masked == re.sub(r"a\d+@b\.c", "[email]", row.text)


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect():
        ids = library.encode(r.row.text or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    encoder = pieces.PieceEncoder(model)
    stretches = ["▁the", "▁▁▁Donaudampfschiff,", "中文🎉", "▁aaaaaaa"]
    ids, edges = encoder.merge(stretches)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:], strict=False)] == [library.encode("\n" + s.replace("▁", " "))[2:] for s in stretches]


def test_quality_statistics_and_rules(spark, docs):
    for r in quality.with_statistics(docs).collect():
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        threes = list(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(3)} if len(words) < 100 else None
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert again is None or r.n_repeat_words == len(again)
    rows = [(i, "word " * (60 + i % 7) + ("### " * 30 if i % 3 == 0 else "fine text here ")) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    rules = quality.learn(table, labels)
    found = quality.with_statistics(table).withColumn("rule", quality.failed_rule(rules)).collect()
    assert all((r.rule > 0) == (r.doc_id % 3 == 0) for r in found)
    assert quality.learn(table, labels.limit(0)) == []


def test_license_texts_are_found(spark, docs):
    texts = [(f"{name}", f"{LONG[:900]} {text.upper()} {LONG[:300]}") for name, group in licenses.LICENSES.items() for text in group]
    table = spark.createDataFrame([*texts, ("", None), ("", LONG)], "expected string, text string")
    for r in licenses.scan_licenses(table, licenses.license_texts(spark)).collect():
        assert (r.expected in r.licenses) if r.expected else not r.licenses


def test_licenses_with_similar_texts_are_told_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    gpl2, gpl3, agpl3 = header.format("program", "General", 2), header.format("program", "General", 3), header.format("program", "Affero General", 3)
    texts = [
        (gpl2, "GPL-2.0"),
        (gpl3, "GPL-3.0"),
        (agpl3, "AGPL-3.0"),
        (header.format("library", "Lesser General", "2.1"), "LGPL-2.1"),
        (header.format("library", "Lesser General", 3), "LGPL-3.0"),
        (f"{agpl3} {LONG[:500]} {gpl3}", "AGPL-3.0,GPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License.", "GPL"),
        ("This article is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ]
    texts += [(text, name) for name, group in licenses.LICENSES.items() for text in group]
    table = spark.createDataFrame([(f"{LONG[:300]} {text} {LONG[:300]}", name) for text, name in texts], "text string, expected string")
    found = licenses.scan_licenses(table, licenses.license_texts(spark)).collect()
    assert [",".join(r.licenses) for r in found] == [r.expected for r in found]


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    benchmark = spark.createDataFrame([], "item_id int, text string")
    token_files.write_token_files(spark.createDataFrame([], "key long, n_tokens long, ids binary"), f"{scratch}/tokens", 10)
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    results = [
        token_files.read_token_files(spark, f"{scratch}/tokens"),
        warc.read_archive(spark, f"{scratch}/warc"),
        simhash.near_duplicates(none),
        decontaminate.find_passages(none, benchmark),
        language.identify(none, language.train(none, language="row")),
        backoff.score_texts(none, F.lit(False)),
        personal_data.find_personal_data(none),
        pieces.encode_texts(none, model),
        quality.with_statistics(none),
        licenses.scan_licenses(none, licenses.license_texts(spark)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    assert all(r.n_hit == 0 for r in decontaminate.find_passages(docs, benchmark).collect())
