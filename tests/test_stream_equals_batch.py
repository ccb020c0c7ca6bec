"""Stream staging and batch staging agree on in-order batches of the real feed rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_of
from tidemark.plans import staging
from tidemark.sinks.files import write_partitioned
from tidemark.streaming.staging_stream import run_stage_stream
from tidemark.tables import read_table


def test_stream_staging_equals_batch_staging(spark, tiny_dir, scratch):
    raw = read_table(spark, tiny_dir, "history_raw")
    stamps = sorted(r[0] for r in raw.select("ingestion_timestamp").distinct().collect())
    middle = stamps[len(stamps) // 2]
    raw_root, stream_out, batch_out = f"{scratch}/raw", f"{scratch}/stream", f"{scratch}/batch"
    for part in (raw.where(F.col("ingestion_timestamp") <= middle), raw.where(F.col("ingestion_timestamp") > middle)):
        write_partitioned(part, raw_root, ["ingestion_timestamp"])
        run_stage_stream(spark, raw_root, stream_out, f"{scratch}/checkpoint")
        staging.incremental_stage(spark, part, batch_out)
    streamed = rows_of(staging.read_staged(spark, stream_out).collect())
    batched = rows_of(staging.read_staged(spark, batch_out).collect())
    assert streamed == batched
    assert sum(batched.values()) == raw.count()
