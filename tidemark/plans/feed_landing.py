"""Landing fetched feed responses in the raw zone.

History responses become one row per price point in ``ingestion_timestamp=<stamp>``
folders; landing the same stamps again replaces those folders instead of
doubling them, and folders of other stamps are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.contract import enforce_contract
from tidemark.operators.feed import staging_cast
from tidemark.operators.json_feeds import flatten_history, gold_points
from tidemark.plans.staging import stage_batches
from tidemark.schemas import RAW_FEED, STAMP_COLUMN
from tidemark.sinks.files import land_batch, overwrite_partitions

GOLD_LANDED = "request_id bigint, price bigint, timestamp timestamp, ingestion_timestamp string"


def history_rows(responses: DataFrame) -> DataFrame:
    """Flattened points of every response, stamped with the response's run stamp."""
    return flatten_history(responses, keep=[STAMP_COLUMN]).select(*RAW_FEED.fieldNames())


def ingest_history_responses(responses: DataFrame, raw_root: str) -> None:
    """Replace the raw stamp folders of these responses with their flattened points."""
    overwrite_partitions(history_rows(responses), raw_root, [STAMP_COLUMN])


def land_run(points: DataFrame, raw_root: str, stamp: str) -> None:
    """Append all points of one run under the folder of ``stamp``."""
    land_batch(points, raw_root, stamp)


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw zone with the stamp taken from folder names, as text."""
    return spark.read.schema(RAW_FEED).parquet(raw_root)


def stage_landed(spark: SparkSession, raw_root: str, staging_root: str) -> None:
    """Stage the whole raw zone if it keeps the contract; otherwise raise with all faults, before any write.

    Unlike a check inside the write, this names every column with nulls and how many it has.
    """
    staged = staging_cast(read_raw(spark, raw_root))
    enforce_contract(staged)
    stage_batches(staged, staging_root, mode="replace_stamps")


def ingest_gold_responses(responses: DataFrame, root: str) -> None:
    """Replace the stamp folders of these gold responses with their typed points."""
    overwrite_partitions(gold_points(responses), root, [STAMP_COLUMN])


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """Landed gold points with the stamp taken from folder names, as text."""
    return spark.read.schema(GOLD_LANDED).parquet(root).select(
        "request_id", "ingestion_timestamp", "price", "timestamp"
    )
