"""Small summaries of feed runs that tell how much any span of runs fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import OBSERVATION
from tidemark.schemas import STAMP_COLUMN
from tidemark.sinks.files import overwrite_partitions

# Sketches of 2^14 one-byte registers: estimates are within 2 % nearly always.
SKETCH_BITS = 14
SUMMARY = f"n_rows long, observations binary, items binary, {STAMP_COLUMN} timestamp"


def store_summaries(staged: DataFrame, root: str) -> None:
    """Store one summary for each run stamp of ``staged``: its rows and sketches of its observations and items.

    Only the runs in ``staged`` are read and written; storing a run again replaces
    its summary.  A summary's size doesn't grow with the run.
    """
    # Hashes pass over nulls, so their places are hashed too.
    observation = F.xxhash64(*OBSERVATION, *[F.col(c).isNull() for c in OBSERVATION])
    summaries = staged.groupBy(STAMP_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg(observation, SKETCH_BITS).alias("observations"),
        F.hll_sketch_agg("item_id", SKETCH_BITS).alias("items"),
    )
    overwrite_partitions(summaries, root, [STAMP_COLUMN])


def rolling_distinct_counts(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Runs, rows and about how many different observations and items the ``days`` up to each day fetched.

    Comes from the stored summaries alone; days without a run have no row.
    """
    summaries = spark.read.schema(SUMMARY).parquet(root).withColumn("of", F.to_date(STAMP_COLUMN))
    spans = summaries.withColumn("day", F.explode(F.sequence("of", F.date_add("of", days - 1))))
    spans = spans.join(summaries.select(F.col("of").alias("day")).distinct(), "day", "left_semi")
    return spans.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_stamps"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("observations")).cast("double").alias("observations"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).cast("double").alias("items"),
    )
