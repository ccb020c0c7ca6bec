"""Reports over the feed, the dump and the mart.

Every report is one or two hash aggregations with partial (map-side)
aggregation, so a heavily repeated key is pre-reduced in each task before
the shuffle.  None of them sorts or collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import parse_instant
from tidemark.schemas import DUMP_HISTORY_COLUMNS, MART_COLUMNS, RAW_FEED_COLUMNS

OBSERVATION_KEY = ["item_id", "quality", "location", "event_timestamp"]


def latest_observations(mart: DataFrame) -> DataFrame:
    """The ingestion-log mart as a current view: one row per observation.

    An observation is ``(item_id, quality, location, event_timestamp)`` with
    nulls equal.  Its row is the one with the greatest ``ingestion_timestamp``,
    then the greatest ``item_amount``, then ``silver_count`` (nulls lowest);
    ``n_copies`` counts all its mart rows.  Expressed as ``max`` over a struct
    rather than a window, so copies are reduced before the shuffle.
    """
    best = F.max(F.struct("ingestion_timestamp", "item_amount", "silver_count")).alias("best")
    grouped = mart.groupBy(*OBSERVATION_KEY).agg(best, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        F.col("best.ingestion_timestamp").alias("ingestion_timestamp"),
        "event_timestamp",
        "item_id",
        "quality",
        "location",
        F.col("best.item_amount").alias("item_amount"),
        F.col("best.silver_count").alias("silver_count"),
        "n_copies",
    )


def feed_overlap_observations(staged: DataFrame) -> DataFrame:
    """Observations fetched under two or more run stamps.

    Per ``(item_id, quality, location, timestamp)``: ``n_rows``, ``n_stamps``,
    ``n_versions`` (distinct ``(item_count, avg_price)`` pairs, nulls equal),
    ``first_stamp`` and ``last_stamp``.
    """
    key = ["item_id", "quality", "location", "timestamp"]
    # An observation has few stamps and versions.  As sets they are counted with one
    # shuffle, before which every task drops the repeats it finds.
    found = staged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("ingestion_timestamp").alias("stamps"),
        F.collect_set(F.struct("item_count", "avg_price")).alias("versions"),
    )
    return found.where(F.size("stamps") >= 2).select(
        *key,
        "n_rows",
        F.size("stamps").cast("bigint").alias("n_stamps"),
        F.size("versions").cast("bigint").alias("n_versions"),
        F.array_min("stamps").alias("first_stamp"),
        F.array_max("stamps").alias("last_stamp"),
    )


def item_daily_prices(latest: DataFrame) -> DataFrame:
    """Daily volume, silver and average price per item, quality and market.

    Counts each observation once (input: :func:`latest_observations`).  Rows
    with a null item or event time are left out; amounts are summed over rows
    where both are known (0 when none); ``avg_price`` is silver per item as a
    double, null when no items traded.
    """
    both = F.col("item_amount").isNotNull() & F.col("silver_count").isNotNull()
    daily = (
        latest.where(F.col("item_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("item_id", "quality", "location", F.to_date("event_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.coalesce(F.sum(F.when(both, F.col("item_amount"))), F.lit(0)).cast("bigint").alias("item_amount"),
            F.coalesce(F.sum(F.when(both, F.col("silver_count"))), F.lit(0)).cast("bigint").alias("silver_count"),
        )
    )
    return daily.withColumn(
        "avg_price",
        F.when(F.col("item_amount") != 0, F.col("silver_count").cast("double") / F.col("item_amount")),
    )


def raw_batch_inventory(raw: DataFrame) -> DataFrame:
    """One row per landed batch (stamp text): size, event-time spread, distinct
    items and series, and rows that repeat another row of the batch exactly."""
    event = parse_instant("timestamp")
    # Level one collapses exact repeats; the batch totals are sums over it.
    whole_rows = raw.groupBy(*RAW_FEED_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        whole_rows.groupBy("ingestion_timestamp")
        .agg(
            F.sum("c").alias("rows"),
            F.count_distinct("item_id").alias("distinct_items"),
            F.count_distinct(F.struct("item_id", "location", "quality")).alias("distinct_series"),
            F.min(event).alias("min_event"),
            F.max(event).alias("max_event"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .select(
            "ingestion_timestamp",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_items").cast("bigint").alias("distinct_items"),
            F.col("distinct_series").cast("bigint").alias("distinct_series"),
            "min_event",
            "max_event",
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        )
    )


def dump_duplicate_ids(dump: DataFrame) -> DataFrame:
    """Record ids stored in two or more dump rows, with how many distinct versions they have."""
    per_version = dump.where(F.col("id").isNotNull()).groupBy(*DUMP_HISTORY_COLUMNS).agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_version.groupBy("id")
        .agg(F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def mart_day_summary(mart: DataFrame) -> DataFrame:
    """Per UTC day of ingestion: rows, distinct stamps, summed items and silver (0 when all null)."""
    return mart.select(*MART_COLUMNS).groupBy(F.to_date("ingestion_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ingestion_timestamp").alias("n_stamps"),
        F.coalesce(F.sum("item_amount"), F.lit(0)).cast("bigint").alias("item_amount"),
        F.coalesce(F.sum("silver_count"), F.lit(0)).cast("bigint").alias("silver_count"),
    )


def gold_daily_ohlc(hourly: DataFrame) -> DataFrame:
    """Daily open, high, low and close of the clean hourly gold series.

    ``open``/``close`` are the prices of the first and last priced hours of
    the UTC day; ``hours`` counts the hours present, ``priced_hours`` those
    with a price, and ``missing_hours`` the hours of the day absent from
    every response.
    """
    priced = F.col("price").isNotNull()
    return (
        hourly.groupBy(F.to_date("hour").alias("day"))
        .agg(
            F.min(F.when(priced, F.struct("hour", "price"))).alias("first"),
            F.max(F.when(priced, F.struct("hour", "price"))).alias("last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count(F.lit(1)).alias("hours"),
            F.count("price").alias("priced_hours"),
        )
        .select(
            "day",
            F.col("first.price").alias("open"),
            "high",
            "low",
            F.col("last.price").alias("close"),
            F.col("hours").cast("bigint").alias("hours"),
            F.col("priced_hours").cast("bigint").alias("priced_hours"),
            (F.lit(24) - F.col("hours")).cast("bigint").alias("missing_hours"),
        )
    )


# A batch whose newest point is older than this many hours before its stamp is a late backfill.
LATE_BATCH_HOURS = 48


def feed_batch_lateness(raw: DataFrame, late_hours: int = LATE_BATCH_HOURS) -> DataFrame:
    """Per landed batch: its stamp, the spread of event times it carries, and how
    many hours its newest point lags the stamp; ``is_late`` marks backfill runs
    whose newest point is more than ``late_hours`` older than the stamp."""
    event = parse_instant("timestamp")
    per_batch = raw.groupBy("ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(event).alias("first_event"),
        F.max(event).alias("last_event"),
    )
    stamp = parse_instant("ingestion_timestamp")
    lag = (F.unix_timestamp(stamp) - F.unix_timestamp("last_event")) / F.lit(3600.0)
    return per_batch.select(
        "ingestion_timestamp",
        F.col("rows").cast("bigint").alias("rows"),
        "first_event",
        "last_event",
        lag.alias("lag_hours"),
        (lag > late_hours).alias("is_late"),
    )


def item_price_changes(daily: DataFrame) -> DataFrame:
    """Day-over-day change of the average price of each item, quality and market.

    Input: :func:`item_daily_prices`.  ``prev_day``/``prev_avg_price`` come from
    the series' previous day with a price; ``change`` is the relative change (null
    on the first day or when either price is null or the previous is 0).
    The window is partitioned by series, so each window holds one series'
    days, bounded by the calendar.
    """
    series = Window.partitionBy("item_id", "quality", "location").orderBy("day")
    priced = F.when(F.col("avg_price").isNotNull(), F.struct("day", "avg_price"))
    previous = F.last(priced, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    return daily.select(
        "item_id",
        "quality",
        "location",
        "day",
        "avg_price",
        previous["day"].alias("prev_day"),
        previous["avg_price"].alias("prev_avg_price"),
    ).withColumn(
        "change",
        F.when(F.col("prev_avg_price") != 0, F.col("avg_price") / F.col("prev_avg_price") - 1.0),
    )


def market_price_spread(daily: DataFrame) -> DataFrame:
    """Per item, quality and day: how far average prices differ between markets.

    Input: :func:`item_daily_prices`.  Markets without a price that day are
    left out.  ``cheapest_market``/``dearest_market`` hold the lowest and
    highest average price (ties go to the smaller market text for the
    cheapest and the larger for the dearest); ``spread`` is the dearest price
    over the cheapest minus one (null when the cheapest is 0).  Only days
    priced in two or more markets give a row.
    """
    priced = daily.where(F.col("avg_price").isNotNull())
    per_day = priced.groupBy("item_id", "quality", "day").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.min(F.struct("avg_price", "location")).alias("low"),
        F.max(F.struct("avg_price", "location")).alias("high"),
    )
    return per_day.where(F.col("n_markets") >= 2).select(
        "item_id",
        "quality",
        "day",
        F.col("n_markets").cast("bigint").alias("n_markets"),
        F.col("low.location").alias("cheapest_market"),
        F.col("low.avg_price").alias("min_avg_price"),
        F.col("high.location").alias("dearest_market"),
        F.col("high.avg_price").alias("max_avg_price"),
        F.when(F.col("low.avg_price") != 0, F.col("high.avg_price") / F.col("low.avg_price") - 1.0).alias("spread"),
    )
