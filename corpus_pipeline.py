"""Turns raw documents into token ids for training, in five filtering and rewriting stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the one before
kept.  ``run`` stores every stage's result before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language, personal_data, pieces, simhash
from tidemark.llm.jobs import PIECE_MODEL, tokenizer_file
from tidemark.session import new_run_folder
from tidemark.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no recognisable language, null and empty ones among them; fill in missing languages."""
    found = language.identify(docs, language.train(docs)).where("accepted")
    return found.select(*[(F.coalesce("row.lang", "language") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows are told apart by a number of their own, stored so that it stays the
    same: ids can be missing or stand on different texts.  Documents without an
    id come last in their group.  Null and empty texts are alike.
    """
    folder = new_run_folder(spark, "numbered")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("number")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicates(numbered.select("number", "doc.text"), key="number").select(F.col("key").alias("number"), "component")
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "number")
    first = numbered.select("number", rank.alias("rank")).join(groups, "number").groupBy("component").agg(F.min("rank").alias("first"))
    return numbered.join(first.select("first.number"), "number", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; those without text stay."""
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; texts without any, null ones too, stay as they are."""
    found = personal_data.find_personal_data(docs.select(F.struct(*docs.columns).alias("doc"), "text"), found="spans")
    masked = found.select("doc", F.when(F.size("spans") > 0, personal_data.masked(F.col("text"), F.col("spans"))).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return masked.select(*[(F.coalesce(new[c], F.col("doc")[c]) if c in new else F.col("doc")[c]).alias(c) for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' piece ids (``ids``, ``n_tokens``), with the text that they decode to.

    Null texts have no ids and become empty.  Columns of these names are replaced.
    """
    with open(tokenizer_file(PIECE_MODEL), "rb") as file:
        model = file.read()
    keep = [c for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model, carry=keep), model)
    return decoded.select("row.*", F.col("decoded").alias("text"), F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the last result is read back from its files."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(os.path.join(folder, str(number)))
        docs = spark.read.parquet(os.path.join(folder, str(number)))
    return docs
