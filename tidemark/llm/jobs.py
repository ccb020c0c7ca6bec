"""The text operators applied to a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns its whole result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    backoff,
    decontaminate,
    divergence,
    language,
    licenses,
    personal_data,
    pieces,
    quality,
    simhash,
    token_files,
    toxicity,
    warc,
)
from tidemark.session import new_run_folder
from tidemark.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PIECES = 32_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and return what each record says."""
    folder = new_run_folder(spark, "warc")
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archive(spark, folder, with_payload=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents, store them as token files and read them back.

    Per document: ``start`` (ids before it in document order), ``n_tokens``
    with the closing id, and ``ids_crc32`` over the stored ids.
    """
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    folder = new_run_folder(spark, "token-files")
    tokens = token_files.tokenize(read_table(spark, tables_dir, "documents"), "doc_id", "text", definition, end_id=1)
    tokens.write.parquet(f"{folder}/tokens")
    token_files.write_token_files(spark.read.parquet(f"{folder}/tokens"), f"{folder}/files", vocabulary=49_408)

    stored = token_files.read_token_files(spark, f"{folder}/files", with_ids=False)
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_passages(docs, benchmark, carry=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("key").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that has seen only two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out_of("doc_id", 3, 1)))
    found = language.identify(docs, model, carry=["doc_id"])
    return found.select("row.doc_id", held_out_of("row.doc_id", 3, 1), F.col("language").alias("lang_pred"), "score", "accepted")


def held_out_of(key: str, parts: int, remainder: int) -> Column:
    """Whether a row is kept from training, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == remainder, F.lit(False)).alias("held_out")


def piece_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    with open(tokenizer_file(PIECE_MODEL), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents")
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model, carry=["doc_id"]), model)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.array([f"{i}," for i in range(PIECES)], object)  # numbers are looked up, not written anew each time
        for batch in batches:
            ids = [hashlib.sha256("".join(listed[i.values.to_numpy()].tolist())[:-1].encode()).hexdigest() for i in batch.column(1)]
            texts = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch.column(2)]
            sizes = batch.column(1).value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(ids, pa.string()), pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return decoded.select("row.doc_id", "ids", "decoded").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and digests of the spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "personal_data")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = ["email", "ip", "card", "phone"]
    counts = [F.size(F.filter("personal_data", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
        F.transform("personal_data", lambda s: s["score"]).alias("scores"),
    )


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the fixed and the learned quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.learn(docs, read_table(spark, tables_dir, "labels"))
    found = quality.with_statistics(docs).withColumn("rule", quality.failed_rule(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("rule") == 0)).alias("kept"), "rule",
    )


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return backoff.score_texts(docs, held_out_of("doc_id", 10, 0)).withColumnsRenamed({"key": "doc_id", "held": "held_out"})


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document states."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs, licenses.license_texts(spark))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in word use, and the terms that set each apart."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents").select("lang", "source", "text"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, from a model that has seen four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").dropna()
    model = toxicity.train(docs.where(~held_out_of("doc_id", 5, 0)).join(labels, "doc_id"))
    found = toxicity.score_texts(docs, model, carry=["doc_id"])
    return found.select("row.doc_id", held_out_of("row.doc_id", 5, 0), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
