"""Expected-result SQL (DuckDB dialect) for the feed jobs of :mod:`tidemark.jobs.feeds`."""

_HISTORY_BODY = (
    '[{"location": "VARCHAR", "item_id": "VARCHAR", "quality": "BIGINT", '
    '"data": [{"item_count": "BIGINT", "avg_price": "BIGINT", "timestamp": "VARCHAR"}]}]'
)
_GOLD_BODY = '[{"price": "BIGINT", "timestamp": "VARCHAR"}]'

# Item keys in position order, packed into batches closing after the key that takes
# the running length above 3500 (the total restarts after each batch).
SIZE_BOUNDED_BATCHES_SQL = """
WITH RECURSIVE keys AS (
  SELECT row_number() OVER (ORDER BY position) AS rn, position, item_id, length(item_id) AS len
  FROM item_keys
),
walk AS (
  SELECT rn, position, item_id, 1 AS batch_no, len AS total FROM keys WHERE rn = 1
  UNION ALL
  SELECT k.rn, k.position, k.item_id,
         CASE WHEN w.total > 3500 THEN w.batch_no + 1 ELSE w.batch_no END,
         CASE WHEN w.total > 3500 THEN k.len ELSE w.total + k.len END
  FROM walk AS w JOIN keys AS k ON k.rn = w.rn + 1
)
SELECT position, item_id, CAST(batch_no AS INTEGER) AS batch_no FROM walk
"""

# One request per batch for the run window 2024-01-10 .. 2024-01-11.
FEED_REQUEST_PLAN_SQL = f"""
SELECT batch_no, string_agg(item_id, ',' ORDER BY position) AS items,
       CAST(count(*) AS INTEGER) AS n_keys, CAST(sum(length(item_id)) AS BIGINT) AS key_chars,
       '2024-01-09T00:00:00' AS date, '2024-01-10T23:59:59' AS end_date
FROM ({SIZE_BOUNDED_BATCHES_SQL}) AS b
GROUP BY batch_no
"""


def _history_points(lead: str) -> str:
    return f"""
SELECT series.{lead}, p.item_count, p.avg_price, p."timestamp",
       series.s.location, series.s.item_id, series.s.quality
FROM (SELECT {lead}, unnest(from_json(body, '{_HISTORY_BODY}')) AS s FROM feed_responses) AS series,
     unnest(series.s.data) AS u(p)
"""


# One row per price point of every history body, with the response's request id.
JSON_FLATTEN_NESTED_SQL = _history_points("request_id")

_HISTORY_ROWS = f"""
SELECT item_count, avg_price, "timestamp", location, item_id, quality, ingestion_timestamp
FROM ({_history_points("ingestion_timestamp")}) AS h
"""

# The raw zone after landing every history response by its run stamp.
HISTORY_FEED_INGEST_SQL = _HISTORY_ROWS

# Every flattened history point landed under the single stamp 2024-02-01T06:00:00Z.
LAND_BATCH_SQL = f"""
SELECT item_count, avg_price, "timestamp", location, item_id, quality,
       '2024-02-01T06:00:00Z' AS ingestion_timestamp
FROM ({_HISTORY_ROWS}) AS h
"""

_GOLD_POINTS = f"""
SELECT g.request_id, g.ingestion_timestamp, g.p.price AS price, g.p."timestamp" AS "timestamp"
FROM (SELECT request_id, ingestion_timestamp, unnest(from_json(body, '{_GOLD_BODY}')) AS p
      FROM gold_responses) AS g
"""

# One row per point of every gold body, time as given.
JSON_FLATTEN_RECORDS_SQL = f'SELECT request_id, price, "timestamp" FROM ({_GOLD_POINTS}) AS g'

# Typed gold points of every response.
GOLD_FEED_INGEST_SQL = f"""
SELECT request_id, ingestion_timestamp, price,
       date_trunc('second', CAST("timestamp" AS TIMESTAMP)) AS "timestamp"
FROM ({_GOLD_POINTS}) AS g
"""

# One price per hour: latest response (then larger request id) with a non-null price.
GOLD_HOURLY_SERIES_SQL = f"""
SELECT "timestamp" AS hour,
       arg_max(price, {{'stamp': CAST(ingestion_timestamp AS TIMESTAMP), 'request_id': request_id}})
         FILTER (WHERE price IS NOT NULL) AS price,
       count(DISTINCT request_id) AS n_responses
FROM ({GOLD_FEED_INGEST_SQL}) AS g
WHERE "timestamp" IS NOT NULL
GROUP BY 1
"""

_CAST_HISTORY_ROWS = f"""
SELECT CAST(item_count AS BIGINT) AS item_count, CAST(avg_price AS BIGINT) AS avg_price,
       date_trunc('second', CAST("timestamp" AS TIMESTAMP)) AS "timestamp",
       location, item_id, quality, CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp
FROM ({_HISTORY_ROWS}) AS h
"""

# Null counts of every required staging column over the landed and cast history points.
DATA_CONTRACT_SQL = f"""
SELECT column_name, true AS present, null_rows FROM (
  SELECT 1 AS ord, 'item_count' AS column_name, count(*) - count(item_count) AS null_rows FROM ({_CAST_HISTORY_ROWS}) t
  UNION ALL SELECT 2, 'avg_price', count(*) - count(avg_price) FROM ({_CAST_HISTORY_ROWS}) t
  UNION ALL SELECT 3, 'timestamp', count(*) - count("timestamp") FROM ({_CAST_HISTORY_ROWS}) t
  UNION ALL SELECT 4, 'location', count(*) - count(location) FROM ({_CAST_HISTORY_ROWS}) t
  UNION ALL SELECT 5, 'item_id', count(*) - count(item_id) FROM ({_CAST_HISTORY_ROWS}) t
  UNION ALL SELECT 6, 'quality', count(*) - count(quality) FROM ({_CAST_HISTORY_ROWS}) t
  UNION ALL SELECT 7, 'ingestion_timestamp', count(*) - count(ingestion_timestamp) FROM ({_CAST_HISTORY_ROWS}) t
) AS r
"""

_LOOSE_BODY = _HISTORY_BODY.replace("BIGINT", "VARCHAR")
# Every history point in staging types, unconvertible values null, with the names of its null columns.
STAGE_WITH_QUARANTINE_SQL = f"""
SELECT *, list_filter([CASE WHEN item_count IS NULL THEN 'item_count' END, CASE WHEN avg_price IS NULL THEN 'avg_price' END,
  CASE WHEN "timestamp" IS NULL THEN 'timestamp' END, CASE WHEN location IS NULL THEN 'location' END,
  CASE WHEN item_id IS NULL THEN 'item_id' END, CASE WHEN quality IS NULL THEN 'quality' END,
  CASE WHEN ingestion_timestamp IS NULL THEN 'ingestion_timestamp' END], lambda x: x IS NOT NULL) AS broken
FROM (
  SELECT TRY_CAST(item_count AS BIGINT) AS item_count, TRY_CAST(avg_price AS BIGINT) AS avg_price,
         date_trunc('second', TRY_CAST("timestamp" AS TIMESTAMP)) AS "timestamp", location, item_id,
         TRY_CAST(quality AS BIGINT) AS quality, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp
  FROM ({_HISTORY_ROWS.replace(_HISTORY_BODY, _LOOSE_BODY)}) AS h
) AS typed
"""

# Days from 2024-01-01 on which no response covers a listed key, in unbroken runs.
FEED_COVERAGE_GAPS_SQL = """
WITH windows AS (SELECT string_split(items, ',') AS keys, CAST(date AS TIMESTAMP) AS a, CAST(end_date AS TIMESTAMP) AS b FROM feed_responses),
days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) AS r(d)),
covered AS (SELECT DISTINCT unnest(keys) AS item_id, day FROM windows JOIN days ON day >= a AND day + INTERVAL 86399 SECOND <= b),
missing AS (
  SELECT item_id, day FROM (SELECT DISTINCT item_id FROM item_keys WHERE item_id IS NOT NULL) AS k, days
  WHERE day >= DATE '2024-01-01' AND day <= (SELECT max(day) FROM covered)
  EXCEPT SELECT item_id, day FROM covered
)
SELECT item_id, min(day) AS from_day, max(day) AS to_day, CAST(count(*) AS INTEGER) AS n_days
FROM (SELECT item_id, day, day - CAST(row_number() OVER (PARTITION BY item_id ORDER BY day) AS INTEGER) AS run FROM missing) AS m
GROUP BY item_id, run
"""

# Requests, answering requests, distinct points and newest point of every listed key.
ITEM_KEY_ANSWERS_SQL = f"""
WITH asked AS (SELECT DISTINCT request_id, unnest(string_split(items, ',')) AS item_id FROM feed_responses),
points AS (SELECT p.* FROM ({JSON_FLATTEN_NESTED_SQL}) AS p JOIN asked AS a ON a.request_id = p.request_id AND a.item_id = p.item_id)
SELECT k.item_id,
       (SELECT count(*) FROM asked AS a WHERE a.item_id = k.item_id) AS n_requests,
       (SELECT count(DISTINCT request_id) FROM points AS p WHERE p.item_id = k.item_id) AS n_answered,
       (SELECT count(DISTINCT row(location, quality, "timestamp")) FROM points AS p WHERE p.item_id = k.item_id) AS n_points,
       (SELECT date_trunc('second', max(TRY_CAST("timestamp" AS TIMESTAMP))) FROM points AS p WHERE p.item_id = k.item_id) AS last_event
FROM (SELECT DISTINCT item_id FROM item_keys WHERE item_id IS NOT NULL) AS k
"""
