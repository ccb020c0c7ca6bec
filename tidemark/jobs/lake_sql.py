"""Expected-result SQL (DuckDB dialect) for the listing jobs of :mod:`tidemark.jobs.lake`."""

_SEGMENTS = "list_filter(string_split(path, '/'), lambda s: contains(s, '='))"
_LAST_SEGMENTS = (
    f"list_filter({_SEGMENTS}, lambda s, i: NOT list_contains("
    f"list_transform(({_SEGMENTS})[i + 1:], lambda t: split_part(t, '=', 1)), split_part(s, '=', 1)))"
)

# Every listed path with a map of its key=value folder segments (last occurrence wins).
PARTITION_PATH_KEYS_SQL = f"""
SELECT path,
       map_from_entries(list_transform({_LAST_SEGMENTS},
         lambda s: {{'k': split_part(s, '=', 1), 'v': substr(s, strpos(s, '=') + 1)}})) AS keys
FROM lake_files
"""

# Every listed path with the value of its ingestion_timestamp folder, or null.
PARTITION_PATH_KEY_LOOKUP_SQL = f"""
SELECT path,
       (list_transform(list_filter({_SEGMENTS}, lambda s: split_part(s, '=', 1) = 'ingestion_timestamp'),
                       lambda s: substr(s, strpos(s, '=') + 1)))[-1] AS value
FROM lake_files
"""

# Non-empty staged feed files (the wildcard's * also matches /).
FILE_INVENTORY_SQL = r"""
SELECT path, length FROM lake_files
WHERE regexp_full_match(path, 'staging/history_stage/ingestion_timestamp=.*/.*\.parquet', 's') AND length > 0
"""

# Files, bytes, empty files and newest change per dataset folder and partition.
LAKE_PARTITION_INVENTORY_SQL = """
SELECT dataset, "partition", count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE length = 0) AS empty_files,
       CAST(max(modification_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS latest
FROM (
  SELECT length, modification_time,
         CASE WHEN k = 0 THEN array_to_string(folders, '/')
              ELSE array_to_string(folders[1:k - 1], '/') END AS dataset,
         CASE WHEN k = 0 THEN '' ELSE array_to_string(folders[k:], '/') END AS "partition"
  FROM (
    SELECT length, modification_time, folders,
           coalesce(list_position(list_transform(folders, lambda s: contains(s, '=')), true), 0) AS k
    FROM (SELECT length, modification_time,
                 string_split(coalesce(regexp_extract(path, '^(.*)/[^/]*$', 1), ''), '/') AS folders
          FROM lake_files) AS f
  ) AS g
) AS h
GROUP BY dataset, "partition"
"""

_STAMP = (
    "TRY_CAST(replace(replace((list_transform(list_filter("
    + _SEGMENTS
    + ", lambda s: split_part(s, '=', 1) = 'ingestion_timestamp'), lambda s: substr(s, strpos(s, '=') + 1)))[-1],"
    " '%3A', ':'), '%3a', ':') AS TIMESTAMP)"
)

# Raw feed files whose stamp folder is newer than the newest staged stamp folder.
RAW_NEW_BATCH_FILES_SQL = rf"""
SELECT path, length, {_STAMP} AS stamp
FROM lake_files
WHERE regexp_full_match(path, 'raw/history_feed/ingestion_timestamp=.*/.*\.parquet', 's')
  AND {_STAMP} > (
    SELECT coalesce(max({_STAMP}), TIMESTAMP '0001-01-01 00:00:00') FROM lake_files
    WHERE regexp_full_match(path, 'staging/history_stage/ingestion_timestamp=.*/.*\.parquet', 's'))
"""

# Files, rows and bytes per run stamp in the raw and the staged zone.
STAMP_PARTITION_HEALTH_SQL = """
SELECT *, CASE WHEN staged_files = 0 THEN 'missing' WHEN raw_files = 0 THEN 'orphan' WHEN staged_rows < raw_rows THEN 'partial'
               WHEN staged_rows > raw_rows THEN 'repeated' ELSE 'complete' END AS finding
FROM (
  SELECT stamp,
         count(*) FILTER (zone = 'raw') AS raw_files,
         CAST(coalesce(sum(row_count) FILTER (zone = 'raw'), 0) AS BIGINT) AS raw_rows,
         CAST(coalesce(sum(length) FILTER (zone = 'raw'), 0) AS BIGINT) AS raw_bytes,
         count(*) FILTER (zone = 'staged') AS staged_files,
         CAST(coalesce(sum(row_count) FILTER (zone = 'staged'), 0) AS BIGINT) AS staged_rows,
         CAST(coalesce(sum(length) FILTER (zone = 'staged'), 0) AS BIGINT) AS staged_bytes
  FROM (
    SELECT *, TRY_CAST(replace(regexp_extract(path, 'ingestion_timestamp=([^/]*)/', 1), '%3A', ':') AS TIMESTAMP) AS stamp,
           CASE WHEN path GLOB 'raw/history_feed/ingestion_timestamp=*/*.parquet' THEN 'raw'
                WHEN path GLOB 'staging/history_stage/ingestion_timestamp=*/*.parquet' THEN 'staged' END AS zone
    FROM batch_files)
  WHERE stamp IS NOT NULL AND zone IS NOT NULL
  GROUP BY stamp)
"""
