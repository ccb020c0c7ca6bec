"""Which days the history feed was asked for, per item key, and what is left to ask."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import dated_instant, to_iso_text
from tidemark.operators.batching import DEFAULT_LIMIT, size_bounded_batches

# The first daily partition of the feed.
FIRST_DAY = dt.date(2024, 1, 1)


def covered_days(responses: DataFrame) -> DataFrame:
    """``items`` and the first and last whole UTC day (``from_day``, ``to_day``) of each response's window.

    A window runs from ``date`` through ``end_date``; responses without a whole day are left out.
    """
    start, end = dated_instant("date"), F.date_trunc("second", dated_instant("end_date"))
    first = F.date_add(F.to_date(start), F.when(start > F.date_trunc("day", start), 1).otherwise(0))
    last = F.date_sub(F.to_date(end + F.expr("INTERVAL 1 SECOND")), 1)
    return responses.select("items", first.alias("from_day"), last.alias("to_day")).where("from_day <= to_day")


def coverage_gaps(item_keys: DataFrame, responses: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Unbroken runs of days for which a listed item key was never requested.

    Returns ``item_id``, ``from_day``, ``to_day`` and ``n_days``, from ``first_day``
    through the last day that any response covers.  Null keys count as no key.

    Windows of one key are first reduced to one for each first day, so that a key's
    group is bounded by the calendar however often it was requested.
    """
    windows = covered_days(responses)
    last_day = windows.agg(F.max("to_day")).first()[0]
    keys = item_keys.select("item_id").dropna().distinct()
    if last_day is None or last_day < first_day:
        return keys.select("item_id", *[F.lit(first_day).alias(c) for c in ("from_day", "to_day")], F.lit(0).alias("n_days")).where("false")
    asked = windows.select(F.explode(F.split("items", ",")).alias("item_id"), "from_day", "to_day").where(F.col("to_day") >= F.lit(first_day))
    asked = asked.groupBy("item_id", "from_day").agg(F.max("to_day").alias("to_day")).join(keys, "item_id", "left_semi")
    # The day after the last one closes every key's last gap.
    end = F.lit(last_day + dt.timedelta(days=1))
    spans = asked.union(keys.select("item_id", end.alias("from_day"), end.alias("to_day")))
    earlier = Window.partitionBy("item_id").orderBy("from_day").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest(F.date_add(F.max("to_day").over(earlier), 1), F.lit(first_day))
    gaps = spans.select("item_id", begin.alias("from_day"), F.date_sub("from_day", 1).alias("to_day")).where("from_day <= to_day")
    return gaps.withColumn("n_days", F.datediff("to_day", "from_day") + 1)


def backfill_requests(item_keys: DataFrame, gaps: DataFrame, limit: int = DEFAULT_LIMIT, lookback_days: int = 1) -> DataFrame:
    """The requests that close all gaps: keys with the same gap, packed in list order.

    A batch closes after the key that takes its characters above ``limit``.
    Returns ``from_day``, ``to_day``, ``batch_no``, ``items``, ``n_keys``, ``key_chars`` and
    the window ``date`` to ``end_date``, which starts ``lookback_days`` early.
    """
    first = item_keys.dropna(subset=["item_id", "position"]).groupBy("item_id").agg(F.min("position").alias("position"))
    pairs = gaps.select("from_day", "to_day").distinct()  # no more than the calendar has
    pairs = pairs.withColumn("pair", F.row_number().over(Window.orderBy("from_day", "to_day")) - 1)
    width = (first.agg(F.max("position")).first()[0] or 0) + 2
    keys = gaps.join(first, "item_id").join(pairs, ["from_day", "to_day"])
    keys = keys.select("from_day", "to_day", "item_id", (F.col("pair") * width + F.col("position")).alias("position"))
    # One list of all keys, in which an overlong entry after each gap's keys closes its last batch.
    closing = pairs.select((F.col("pair") * width + width - 1).alias("position"), F.repeat(F.lit("-"), F.lit(limit + 1)).alias("item_id"))
    batches = size_bounded_batches(keys.select("position", "item_id").union(closing), limit).select("position", "batch_no")
    requests = keys.join(batches, "position").groupBy("from_day", "to_day", "batch_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "item_id"))), lambda k: k["item_id"]), ",").alias("items"),
        F.count(F.lit(1)).cast("int").alias("n_keys"),
        F.sum(F.length("item_id")).cast("long").alias("key_chars"),
    )
    return requests.select(
        "from_day", "to_day", F.row_number().over(Window.partitionBy("from_day", "to_day").orderBy("batch_no")).alias("batch_no"),
        "items", "n_keys", "key_chars",
        to_iso_text(F.date_sub("from_day", lookback_days).cast("timestamp")).alias("date"),
        to_iso_text(F.date_add("to_day", 1).cast("timestamp") - F.expr("INTERVAL 1 SECOND")).alias("end_date"),
    )
