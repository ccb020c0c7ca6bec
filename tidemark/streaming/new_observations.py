"""Passing on each market observation once, from a stream of overlapping feed runs.

Runs arrive in order of their stamps, but may be cut anywhere.  The rows of the
newest run are held back until a later run shows that it is complete.  What has
been passed on is stored by event day, and only the days that a run can still
return are looked at again.  Every delivery writes folders of its own, which a
repeat after a stop replaces.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.feed import staging_cast
from tidemark.operators.history import OBSERVATION
from tidemark.schemas import RAW_FEED, STAGED_FEED, STAMP_COLUMN
from tidemark.session import partition_values, path_exists
from tidemark.sinks.files import overwrite_partitions

# The span that a daily run asks for: its day and the one before.
DELAY = dt.timedelta(days=2)
STORED = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGED_FEED.fields) + ", day date, delivery int"


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in staging columns with their event ``day`` and ``delivery``; none while the folder is missing."""
    return spark.read.schema(STORED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], STORED)


def not_yet_passed(rows: DataFrame, passed: DataFrame) -> DataFrame:
    """One row for each observation of ``rows`` that isn't in ``passed``: of its first stamp, the greatest count, then price."""
    # The stamp is negated so that one maximum finds the earliest stamp and, within it, the greatest amounts.
    first = F.max(F.struct((-F.unix_micros(STAMP_COLUMN)).alias("before"), "item_count", "avg_price")).alias("first")
    stamp = F.timestamp_micros(-F.col("first.before")).alias(STAMP_COLUMN)
    found = rows.groupBy(*OBSERVATION).agg(first).select(*OBSERVATION, "first.item_count", "first.avg_price", stamp)
    known = passed.select(*[F.col(c).alias(f"known_{c}") for c in OBSERVATION])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in OBSERVATION])
    return found.join(known, same, "left_anti")


def pass_on(raw: DataFrame, number: int, root: str, delay: dt.timedelta = DELAY) -> None:
    """Process delivery ``number`` of raw feed rows.

    New observations go to ``<root>/passed``.  Rows without an event time, or with one
    more than ``delay`` before their stamp, go to ``<root>/late``.  The delivery is read
    and cast once for all of this.
    """
    rows = staging_cast(raw).withColumns({"day": F.to_date("timestamp"), "delivery": F.lit(number)}).persist()
    try:
        sort_out(rows, number, root, delay)
    finally:
        rows.unpersist()


def sort_out(rows: DataFrame, number: int, root: str, delay: dt.timedelta) -> None:
    """Write the late, held back and new rows of a delivery, given in staging columns with ``day`` and ``delivery``."""
    spark = rows.sparkSession
    late = F.coalesce(F.col("timestamp") < F.col(STAMP_COLUMN) - F.lit(delay), F.lit(True))
    write = lambda part, name: overwrite_partitions(part, f"{root}/{name}", ["delivery", "day"])
    write(rows.where(late), "late")
    waiting = stored_rows(spark, f"{root}/held").where(F.col("delivery") == number - 1)
    in_time = rows.where(~late).union(waiting.withColumn("delivery", F.lit(number)).select(rows.columns))
    newest, first_day = in_time.agg(F.max(STAMP_COLUMN).cast("string"), F.min("day")).first()
    if newest is None:
        return
    is_newest = F.col(STAMP_COLUMN) == F.lit(newest).cast("timestamp")
    write(in_time.where(is_newest), "held")
    passed = stored_rows(spark, f"{root}/passed").where((F.col("delivery") < number) & (F.col("day") >= F.lit(first_day)))
    new = not_yet_passed(in_time.where(~is_newest), passed)
    write(new.withColumns({"day": F.to_date("timestamp"), "delivery": F.lit(number)}), "passed")


def run(spark: SparkSession, raw_root: str, root: str, delay: dt.timedelta = DELAY) -> None:
    """Process what landed in the raw zone since the last run, then stop."""
    query = (
        spark.readStream.schema(RAW_FEED)
        .parquet(raw_root)
        .writeStream.foreachBatch(lambda rows, number: pass_on(rows, number, root, delay))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def new_observations(spark: SparkSession, root: str) -> DataFrame:
    """Everything passed on so far, with what the newest run adds as far as it has arrived.

    Only the days that the newest run returned are looked through for its observations.
    """
    columns = [*OBSERVATION, "item_count", "avg_price", STAMP_COLUMN]
    passed = stored_rows(spark, f"{root}/passed")
    last = max((int(value) for value, _ in partition_values(spark, f"{root}/held", "delivery")), default=-1)
    held = stored_rows(spark, f"{root}/held").where(F.col("delivery") == last)
    first_day = min((day for day, _ in partition_values(spark, f"{root}/held/delivery={last}", "day")), default=None)
    same_days = passed.where(F.col("day") >= F.lit(first_day).cast("date"))
    return passed.select(columns).union(not_yet_passed(held, same_days).select(columns))
