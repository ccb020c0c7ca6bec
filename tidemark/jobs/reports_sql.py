"""Expected-result SQL (DuckDB dialect) for the report jobs of :mod:`tidemark.jobs.reports`."""

from tidemark.jobs.feeds_sql import GOLD_HOURLY_SERIES_SQL
from tidemark.jobs.market_sql import MART_SQL, STAGED_FEED_SQL, _DUMP_ROWS_SQL

# One row per observation of the mart, from its latest ingestion, with its number of copies.
MART_LATEST_OBSERVATIONS_SQL = f"""
SELECT ingestion_timestamp, event_timestamp, item_id, quality, location, item_amount, silver_count, n_copies
FROM (
  SELECT *,
         row_number() OVER w AS rn,
         count(*) OVER (PARTITION BY item_id, quality, location, event_timestamp) AS n_copies
  FROM ({MART_SQL}) AS mart
  WINDOW w AS (PARTITION BY item_id, quality, location, event_timestamp
               ORDER BY ingestion_timestamp DESC NULLS LAST, item_amount DESC NULLS LAST,
                        silver_count DESC NULLS LAST)
) AS ranked
WHERE rn = 1
"""

# Daily volume, silver and average price per item, quality and market over the latest observations.
ITEM_DAILY_PRICES_SQL = f"""
SELECT item_id, quality, location, day, n_points, item_amount, silver_count,
       CASE WHEN item_amount <> 0 THEN silver_count / item_amount END AS avg_price
FROM (
  SELECT item_id, quality, location, CAST(event_timestamp AS DATE) AS day,
         count(*) AS n_points,
         CAST(coalesce(sum(CASE WHEN item_amount IS NOT NULL AND silver_count IS NOT NULL
                                THEN item_amount END), 0) AS BIGINT) AS item_amount,
         CAST(coalesce(sum(CASE WHEN item_amount IS NOT NULL AND silver_count IS NOT NULL
                                THEN silver_count END), 0) AS BIGINT) AS silver_count
  FROM ({MART_LATEST_OBSERVATIONS_SQL}) AS latest
  WHERE item_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY 1, 2, 3, 4
) AS daily
"""

# Rows, distinct stamps and summed amounts per ingestion day of the mart.
MART_DAY_SUMMARY_SQL = f"""
SELECT CAST(ingestion_timestamp AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT ingestion_timestamp) AS n_stamps,
       CAST(coalesce(sum(item_amount), 0) AS BIGINT) AS item_amount,
       CAST(coalesce(sum(silver_count), 0) AS BIGINT) AS silver_count
FROM ({MART_SQL}) AS mart
GROUP BY 1
"""


def _nullsafe(*cols: str) -> str:
    parts = [f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in cols]
    return " || '|' || ".join(parts)


# Observations of the staged feed present under two or more run stamps.
FEED_OVERLAP_OBSERVATIONS_SQL = f"""
SELECT item_id, quality, location, "timestamp",
       count(*) AS n_rows,
       count(DISTINCT ingestion_timestamp) AS n_stamps,
       count(DISTINCT {_nullsafe('item_count', 'avg_price')}) AS n_versions,
       min(ingestion_timestamp) AS first_stamp,
       max(ingestion_timestamp) AS last_stamp
FROM ({STAGED_FEED_SQL}) AS staged
GROUP BY item_id, quality, location, "timestamp"
HAVING count(DISTINCT ingestion_timestamp) >= 2
"""

# Per raw batch: rows, distinct items and series, event-time spread and repeated rows.
RAW_BATCH_INVENTORY_SQL = f"""
SELECT b.ingestion_timestamp, b.rows, b.distinct_items, b.distinct_series, b.min_event, b.max_event,
       b.rows - d.distinct_rows AS repeated_rows
FROM (
  SELECT ingestion_timestamp, count(*) AS rows,
         count(DISTINCT item_id) AS distinct_items,
         count(DISTINCT {_nullsafe('item_id', 'location', 'quality')}) AS distinct_series,
         min(TRY_CAST("timestamp" AS TIMESTAMP)) AS min_event,
         max(TRY_CAST("timestamp" AS TIMESTAMP)) AS max_event
  FROM history_raw GROUP BY ingestion_timestamp
) AS b
JOIN (
  SELECT ingestion_timestamp, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM history_raw) AS u GROUP BY ingestion_timestamp
) AS d USING (ingestion_timestamp)
"""

# Dump ids stored in two or more rows, with their number of distinct versions.
DUMP_DUPLICATE_IDS_SQL = f"""
SELECT r.id, r.n_rows, v.n_versions
FROM (SELECT id, count(*) AS n_rows FROM ({_DUMP_ROWS_SQL}) AS d WHERE id IS NOT NULL
      GROUP BY id HAVING count(*) >= 2) AS r
JOIN (SELECT id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM ({_DUMP_ROWS_SQL}) AS d WHERE id IS NOT NULL) AS u
      GROUP BY id) AS v USING (id)
"""

# Daily open, high, low and close of the clean hourly gold series.
GOLD_DAILY_OHLC_SQL = f"""
SELECT CAST(hour AS DATE) AS day,
       arg_min(price, hour) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, hour) FILTER (WHERE price IS NOT NULL) AS close,
       count(*) AS hours, count(price) AS priced_hours, 24 - count(*) AS missing_hours
FROM ({GOLD_HOURLY_SERIES_SQL}) AS g
GROUP BY 1
"""

# Lag of each raw batch's newest point behind its stamp, late backfills flagged.
FEED_BATCH_LATENESS_SQL = """
SELECT ingestion_timestamp, rows, first_event, last_event, lag_hours, lag_hours > 48 AS is_late
FROM (
  SELECT ingestion_timestamp, count(*) AS rows,
         min(TRY_CAST("timestamp" AS TIMESTAMP)) AS first_event,
         max(TRY_CAST("timestamp" AS TIMESTAMP)) AS last_event,
         (epoch(CAST(ingestion_timestamp AS TIMESTAMP)) - epoch(max(TRY_CAST("timestamp" AS TIMESTAMP)))) / 3600.0
           AS lag_hours
  FROM history_raw GROUP BY ingestion_timestamp
) AS b
"""

# Day-over-day change of each series' average price.
ITEM_PRICE_CHANGES_SQL = f"""
SELECT item_id, quality, location, day, avg_price, prev_day, prev_avg_price,
       CASE WHEN prev_avg_price <> 0 THEN avg_price / prev_avg_price - 1.0 END AS change
FROM (
  SELECT item_id, quality, location, day, avg_price,
         last_value(CASE WHEN avg_price IS NOT NULL THEN day END IGNORE NULLS) OVER w AS prev_day,
         last_value(avg_price IGNORE NULLS) OVER w AS prev_avg_price
  FROM ({ITEM_DAILY_PRICES_SQL}) AS d
  WINDOW w AS (PARTITION BY item_id, quality, location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) AS c
"""

# Cheapest and dearest market per item, quality and day, and the spread between them.
MARKET_PRICE_SPREAD_SQL = f"""
SELECT item_id, quality, day, n_markets,
       arg_min(location, (avg_price, location)) AS cheapest_market, min(avg_price) AS min_avg_price,
       arg_max(location, (avg_price, location)) AS dearest_market, max(avg_price) AS max_avg_price,
       CASE WHEN min(avg_price) <> 0 THEN max(avg_price) / min(avg_price) - 1.0 END AS spread
FROM (
  SELECT *, count(*) OVER (PARTITION BY item_id, quality, day) AS n_markets
  FROM ({ITEM_DAILY_PRICES_SQL}) AS d WHERE avg_price IS NOT NULL
) AS p
WHERE n_markets >= 2
GROUP BY item_id, quality, day, n_markets
"""

# The gold price last known at the time of every observation.
ITEM_PRICES_IN_GOLD_SQL = f"""
SELECT s.item_id, s.quality, s.location, s."timestamp", s.avg_price, g.hour AS gold_hour, g.price AS gold_price,
       CASE WHEN g.price <> 0 THEN s.avg_price / g.price END AS price_in_gold
FROM (
  SELECT * FROM ({STAGED_FEED_SQL})
  QUALIFY row_number() OVER (PARTITION BY item_id, quality, location, "timestamp"
    ORDER BY ingestion_timestamp DESC NULLS LAST, item_count DESC NULLS LAST, avg_price DESC NULLS LAST) = 1) AS s
ASOF LEFT JOIN (SELECT * FROM ({GOLD_HOURLY_SERIES_SQL}) WHERE price IS NOT NULL) AS g ON s."timestamp" >= g.hour
"""

# Runs of equal states of an observation over the stamps that returned it.
OBSERVATION_VERSIONS_SQL = f"""
WITH states AS (
  SELECT * FROM ({STAGED_FEED_SQL})
  QUALIFY row_number() OVER (PARTITION BY item_id, quality, location, "timestamp", ingestion_timestamp
    ORDER BY item_count DESC NULLS LAST, avg_price DESC NULLS LAST) = 1),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND item_count IS NOT DISTINCT FROM lag(item_count) OVER w
                  AND avg_price IS NOT DISTINCT FROM lag(avg_price) OVER w THEN 0 ELSE 1 END AS changed
  FROM states WINDOW w AS (PARTITION BY item_id, quality, location, "timestamp" ORDER BY ingestion_timestamp)),
numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY item_id, quality, location, "timestamp" ORDER BY ingestion_timestamp) AS INTEGER) AS version_no
  FROM changes)
SELECT item_id, quality, location, "timestamp", version_no, item_count, avg_price, min(ingestion_timestamp) AS valid_from,
       lead(min(ingestion_timestamp)) OVER (PARTITION BY item_id, quality, location, "timestamp" ORDER BY version_no) AS valid_to,
       count(*) AS n_stamps
FROM numbered GROUP BY item_id, quality, location, "timestamp", version_no, item_count, avg_price
"""

# Weekly price level: the previous week's amounts of goods traded in both weeks, at either week's prices.
MARKET_PRICE_INDEX_SQL = f"""
WITH latest AS (
  SELECT * FROM ({STAGED_FEED_SQL})
  QUALIFY row_number() OVER (PARTITION BY item_id, quality, location, "timestamp"
    ORDER BY ingestion_timestamp DESC NULLS LAST, item_count DESC NULLS LAST, avg_price DESC NULLS LAST) = 1
),
goods AS (
  SELECT item_id, quality, CAST(date_trunc('week', "timestamp") AS DATE) AS week, sum(item_count) AS amount, sum(item_count * avg_price) AS silver
  FROM latest WHERE item_id IS NOT NULL AND "timestamp" IS NOT NULL AND item_count > 0 AND avg_price > 0 GROUP BY ALL
),
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS before, n_goods FROM (SELECT week, count(*) AS n_goods FROM goods GROUP BY week) AS w),
changes AS (
  SELECT w.week, any_value(w.n_goods) AS n_goods, count(b.week) AS n_matched, sum(b.amount * (g.silver / g.amount)) / sum(b.silver) AS price_change
  FROM weeks AS w JOIN goods AS g ON g.week = w.week
  LEFT JOIN goods AS b ON b.week = w.before AND b.item_id = g.item_id AND b.quality IS NOT DISTINCT FROM g.quality
  GROUP BY w.week
)
SELECT week, n_goods, n_matched, price_change, 100 * product(coalesce(price_change, 1)) OVER (ORDER BY week) AS price_index FROM changes
"""
