"""Expected-result SQL (DuckDB dialect) for the feed, dump and mart jobs.

Each constant states what one job of :mod:`tidemark.jobs.market` returns,
written directly over the input tables (``history_raw``, ``dump_lines``) as
views.  The test suite runs them in DuckDB and compares the results with the
Spark jobs; they are tests, not part of any job.
"""

# The raw feed cast to staging types (every row, repeats kept).
STAGED_FEED_SQL = """
SELECT CAST(item_count AS BIGINT) AS item_count,
       CAST(avg_price AS BIGINT) AS avg_price,
       date_trunc('second', CAST("timestamp" AS TIMESTAMP)) AS "timestamp",
       CAST(location AS VARCHAR) AS location,
       CAST(item_id AS VARCHAR) AS item_id,
       CAST(quality AS BIGINT) AS quality,
       CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp
FROM history_raw
"""

# Raw rows of batches stamped strictly after 2024-02-15T00:00:00Z.
NEW_BATCHES_SQL = """
SELECT * FROM history_raw
WHERE CAST(ingestion_timestamp AS TIMESTAMP) > TIMESTAMP '2024-02-15 00:00:00'
"""

# Newest stamp of the cast feed, or the floor 0001-01-01 00:00:00.
HIGH_WATERMARK_SQL = f"""
SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '0001-01-01 00:00:00') AS watermark
FROM ({STAGED_FEED_SQL}) AS staged
"""

# Cast rows of the run window 2024-02-01 .. 2024-02-08 widened by one day, end exclusive.
LOOKBACK_WINDOW_SQL = f"""
SELECT * FROM ({STAGED_FEED_SQL}) AS staged
WHERE "timestamp" >= TIMESTAMP '2024-01-31 00:00:00' AND "timestamp" < TIMESTAMP '2024-02-08 00:00:00'
"""

# Cast feed rows in mart columns.
CONFORMED_FEED_SQL = f"""
SELECT ingestion_timestamp, "timestamp" AS event_timestamp, item_id, quality, location,
       item_count AS item_amount, item_count * avg_price AS silver_count
FROM ({STAGED_FEED_SQL}) AS staged
"""

# Lines inserting into market_history.
MARKET_HISTORY_LINES_SQL = """
SELECT line_id, value FROM dump_lines
WHERE starts_with(value, 'INSERT INTO `market_history`')
"""

# One row per tuple of those lines with its raw field tokens.
_DUMP_TOKENS_SQL = f"""
SELECT line_id, tuple_no,
       regexp_extract_all(tuple_text, '(?:''(?:[^''\\\\]|\\\\.)*'')+|[^,'']+', 0) AS tokens
FROM (
  SELECT line_id,
         unnest(range(1, len(tuples) + 1)) AS tuple_no,
         unnest(tuples) AS tuple_text
  FROM (
    SELECT line_id,
           regexp_extract_all(substr(value, strpos(value, 'VALUES') + 6),
                              '\\(((?:[^''()]|''(?:[^''\\\\]|\\\\.)*'')*)\\)', 1) AS tuples
    FROM ({MARKET_HISTORY_LINES_SQL}) AS lines
  ) AS per_line
) AS per_tuple
"""

_UNQUOTE = (
    "CASE WHEN {x} = 'NULL' THEN NULL "
    "WHEN starts_with({x}, '''') THEN regexp_replace(substr({x}, 2, length({x}) - 2), "
    "'(?s)\\\\(.)|''('')', '\\1\\2', 'g') ELSE {x} END"
)

# Unquoted text fields of every market_history tuple.
DUMP_EXPLODE_ROWS_SQL = f"""
SELECT line_id, CAST(tuple_no AS INTEGER) AS tuple_no,
       list_transform(tokens, lambda x: {_UNQUOTE.format(x="x")}) AS fields
FROM ({_DUMP_TOKENS_SQL}) AS t
"""


def _whole(x: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {kind}) END"


_F = [_UNQUOTE.format(x=f"tokens[{i}]") for i in range(1, 9)]

# market_history tuples with the eight fields named and typed; bad text becomes null.
DUMP_TYPED_COLUMNS_SQL = f"""
SELECT line_id, CAST(tuple_no AS INTEGER) AS tuple_no,
       {_whole(_F[0], 'BIGINT')} AS id,
       {_whole(_F[1], 'BIGINT')} AS item_amount,
       {_whole(_F[2], 'BIGINT')} AS silver_amount,
       {_F[3]} AS item_id,
       {_whole(_F[4], 'INTEGER')} AS location,
       {_whole(_F[5], 'INTEGER')} AS quality,
       try_strptime({_F[6]}, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       {_whole(_F[7], 'INTEGER')} AS aggregation
FROM ({_DUMP_TOKENS_SQL}) AS t
WHERE CASE WHEN len(tokens) <> 8 THEN error('dump tuple without 8 fields') ELSE true END
"""

_DUMP_ROWS_SQL = f"""
SELECT id, item_amount, silver_amount, item_id, location, quality, "timestamp", aggregation
FROM ({DUMP_TYPED_COLUMNS_SQL}) AS typed
"""

# The staged dump table: every market_history tuple, typed.
DUMP_TO_TABLE_SQL = _DUMP_ROWS_SQL

# Typed dump rows aggregated at six hours.
GRANULARITY_FILTER_SQL = f"SELECT * FROM ({_DUMP_ROWS_SQL}) AS d WHERE aggregation = 6"

# Distinct six-hour observations (id and aggregation dropped).
DISTINCT_OBSERVATIONS_SQL = f"""
SELECT DISTINCT item_amount, silver_amount, item_id, location, quality, "timestamp"
FROM ({GRANULARITY_FILTER_SQL}) AS g
"""

# All typed dump rows in mart columns with the dump stamp.
CONFORMED_DUMP_SQL = f"""
SELECT TIMESTAMP '2020-08-29 11:11:11' AS ingestion_timestamp, "timestamp" AS event_timestamp,
       item_id, CAST(quality AS BIGINT) AS quality, CAST(location AS VARCHAR) AS location,
       item_amount, silver_amount AS silver_count
FROM ({_DUMP_ROWS_SQL}) AS d
"""

# Conformed feed rows followed by conformed dump rows.
UNION_ALL_SOURCES_SQL = f"""
{CONFORMED_FEED_SQL}
UNION ALL
{CONFORMED_DUMP_SQL}
"""

# The mart: every cast feed row plus the distinct six-hour dump rows.
MART_SQL = f"""
{CONFORMED_FEED_SQL}
UNION ALL
SELECT TIMESTAMP '2020-08-29 11:11:11', "timestamp", item_id, CAST(quality AS BIGINT),
       CAST(location AS VARCHAR), item_amount, silver_amount
FROM ({DISTINCT_OBSERVATIONS_SQL}) AS o
"""

# One row: the mart's newest stamp.
WATERMARK_TABLE_SQL = f"""
SELECT max(ingestion_timestamp) AS ingestion_timestamp FROM ({MART_SQL}) AS mart
WHERE ingestion_timestamp IS NOT NULL
"""
