"""Reports that follow market observations over sources, fetches and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.audits import latest_observations
from tidemark.schemas import STAMP_COLUMN

OBSERVATION = ["item_id", "quality", "location", "timestamp"]
POINT = ["item_id", "location", "event_timestamp"]


def source_overlap(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Which points the feed's and the dump's mart rows hold, and how their amounts differ.

    A point is an item, market and six-hour time with nulls equal.  Amounts are
    summed over the qualities of each source's latest observations.
    """
    rows = latest_observations(feed).withColumn("feed", F.lit(True)).union(latest_observations(dump).withColumn("feed", F.lit(False)))
    total = lambda column, of_feed: F.sum(F.when(F.col("feed") == of_feed, F.col(column)))
    sums = rows.groupBy(*POINT).agg(
        F.bool_or("feed").alias("in_feed"),
        F.bool_or(~F.col("feed")).alias("in_dump"),
        total("item_amount", True).alias("feed_amount"),
        total("item_amount", False).alias("dump_amount"),
        total("silver_count", True).alias("feed_silver"),
        total("silver_count", False).alias("dump_silver"),
    )
    return sums.select(
        *POINT, "in_feed", "in_dump",
        "feed_amount", "dump_amount", (F.col("feed_amount") - F.col("dump_amount")).alias("amount_diff"),
        "feed_silver", "dump_silver", (F.col("feed_silver") - F.col("dump_silver")).alias("silver_diff"),
    )


def observation_versions(staged: DataFrame) -> DataFrame:
    """The version history of every observation over the run stamps that returned it.

    Neighbouring stamps with equal count and price (nulls equal) are one
    version.  The window runs over one observation's stamps, of which there are
    as many as runs that asked for its day.
    """
    state = F.max(F.struct("item_count", "avg_price")).alias("state")
    states = staged.groupBy(*OBSERVATION, STAMP_COLUMN).agg(state)
    in_time = Window.partitionBy(*OBSERVATION).orderBy(STAMP_COLUMN)
    changed = F.coalesce(~F.col("state").eqNullSafe(F.lag("state").over(in_time)), F.lit(True))
    numbered = states.withColumn("changed", changed.cast("int")).withColumn("version_no", F.sum("changed").over(in_time).cast("int"))
    versions = numbered.groupBy(*OBSERVATION, "version_no").agg(
        F.first("state").alias("state"), F.min(STAMP_COLUMN).alias("valid_from"), F.count(F.lit(1)).alias("n_stamps")
    )
    following = Window.partitionBy(*OBSERVATION).orderBy("version_no")
    return versions.select(
        *OBSERVATION, "version_no", "state.item_count", "state.avg_price", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"), "n_stamps",
    )


def latest_prices(staged: DataFrame) -> DataFrame:
    """One row per observation, with the amount and price of its latest stamp (then the greatest)."""
    best = F.max(F.struct(STAMP_COLUMN, "item_count", "avg_price")).alias("best")
    return staged.groupBy(*OBSERVATION).agg(best).select(*OBSERVATION, "best.item_count", "best.avg_price")


def prices_in_gold(staged: DataFrame, gold_series: DataFrame) -> DataFrame:
    """Every observation's latest price with the gold price last known when its point began.

    The gold price is looked up once for each distinct time, within its day; what
    was last known before a day is found from one row per day.
    """
    gold = gold_series.where("price is not null").select(F.col("hour").alias("at"), F.struct("hour", "price").alias("gold"))
    asked = staged.select(F.col("timestamp").alias("at")).where("at is not null").distinct()
    times = gold.union(asked.select("at", F.lit(None).cast(gold.schema["gold"].dataType))).withColumn("day", F.to_date("at"))
    days = times.groupBy("day").agg(F.max("gold").alias("gold"))
    before = F.max("gold").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    known = F.coalesce(F.max("gold").over(Window.partitionBy("day").orderBy("at")), F.col("before"))
    times = times.join(days.select("day", before.alias("before")), "day").select("at", known.alias("gold"))
    prices = times.groupBy(F.col("at").alias("timestamp")).agg(F.max("gold").alias("gold"))
    in_gold: Column = F.col("avg_price") / F.when(F.col("gold.price") != 0, F.col("gold.price"))
    return latest_prices(staged).join(prices, "timestamp", "left").select(
        *OBSERVATION, "avg_price", F.col("gold.hour").alias("gold_hour"), F.col("gold.price").alias("gold_price"), in_gold.alias("price_in_gold")
    )
