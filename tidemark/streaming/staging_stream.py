"""Staging raw feed files as a file stream.

Unlike the batch staging step there is no stamp comparison: the file
source's checkpoint remembers which files were processed, so a batch that
lands late under an older stamp is still staged, and a restart neither
loses nor repeats a file's rows.  The Parquet file sink commits each
micro-batch through its own log, which readers of the output honour, so
a failed micro-batch publishes nothing.

Every row is cast and checked as in batch staging; a null or unparsable
value fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.contract import require_non_null
from tidemark.operators.feed import staging_cast
from tidemark.schemas import RAW_FEED, STAMP_COLUMN


def staged_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw zone at ``raw_root`` (``ingestion_timestamp=<stamp>`` folders) as a stream of staged rows."""
    reader = spark.readStream.schema(RAW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return require_non_null(staging_cast(reader.parquet(raw_root)))


def run_stage_stream(
    spark: SparkSession,
    raw_root: str,
    staging_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stage everything that arrived since the last run, then stop (``availableNow``)."""
    query = (
        staged_stream(spark, raw_root, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy(STAMP_COLUMN)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(staging_root)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
