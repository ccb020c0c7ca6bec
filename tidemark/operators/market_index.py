"""The price level of the whole market, and which item keys the feed has prices for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import dated_instant
from tidemark.operators.history import latest_prices
from tidemark.operators.json_feeds import flatten_history


def price_index(staged: DataFrame) -> DataFrame:
    """A weekly price index over the goods traded in both of two neighbouring weeks.

    A good is an item of one quality in all markets.  ``price_change`` is what the
    previous week's amounts cost now against then; ``price_index`` starts at 100.
    Each observation counts once, with its latest price; those without item, time,
    amount or price are left out.
    """
    traded = latest_prices(staged).where("item_id is not null and timestamp is not null and item_count > 0 and avg_price > 0")
    week = F.to_date(F.date_trunc("week", "timestamp")).alias("week")
    silver = F.col("item_count").cast("decimal(38,0)") * F.col("avg_price")
    goods = traded.groupBy("item_id", "quality", week).agg(F.sum("item_count").alias("amount"), F.sum(silver).cast("double").alias("silver"))
    # A good's last week before this one counts if no week of the market lies between.
    own = Window.partitionBy("item_id", "quality").orderBy("week")
    before = lambda c: F.lag(c).over(own).alias(f"last_{c}")
    goods = goods.select("*", before("week"), before("amount"), before("silver"))
    in_order = Window.orderBy("week")  # over weeks, which only the calendar adds to
    weeks = goods.select("week").distinct().withColumn("previous", F.lag("week").over(in_order))
    matched = F.col("last_week") == F.col("previous")
    totals = goods.join(weeks, "week").groupBy("week").agg(
        F.count(F.lit(1)).alias("n_goods"),
        F.count_if(matched).alias("n_matched"),
        F.sum(F.when(matched, F.col("last_amount") * F.col("silver") / F.col("amount"))).alias("now"),
        F.sum(F.when(matched, F.col("last_silver"))).alias("then"),
    )
    change = F.col("now") / F.col("then")
    steps = F.collect_list(F.coalesce("price_change", F.lit(1.0))).over(in_order)
    index = F.aggregate(steps, F.lit(100.0), lambda level, step: level * step)
    return totals.select("week", "n_goods", "n_matched", change.alias("price_change")).withColumn("price_index", index)


def key_answers(item_keys: DataFrame, responses: DataFrame) -> DataFrame:
    """How often each listed item key was asked for and answered, with how many points and up to when.

    A response answers a key that it asks for if it has a point of it; keys are
    compared exactly.  Series of other items are dropped before their points are
    unfolded.
    """
    keys = item_keys.select("item_id").dropna().distinct()
    asked = responses.select(F.explode(F.array_distinct(F.split("items", ","))).alias("item_id"))
    requests = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_requests"))
    points = flatten_history(responses.withColumn("asked", F.split("items", ",")), keep=["request_id"], asked="asked")
    per_point = points.groupBy("item_id", "location", "quality", "timestamp").agg(F.lit(1).alias("one"))
    found = per_point.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_points"), F.max(F.date_trunc("second", dated_instant("timestamp"))).alias("last_event"))
    answered = points.select("item_id", "request_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("n_answered"))
    report = keys.join(requests, "item_id", "left").join(answered, "item_id", "left").join(found, "item_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return report.select("item_id", count("n_requests"), count("n_answered"), count("n_points"), "last_event")
