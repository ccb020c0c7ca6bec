"""Expected-result SQL (DuckDB dialect) for the sink jobs of :mod:`tidemark.jobs.files`."""

# The raw feed read back after two replacing writes: one copy.
PARQUET_OVERWRITE_SINK_SQL = "SELECT * FROM history_raw"

# people read back after two appending writes: every row twice.
APPEND_SINK_SQL = "SELECT * FROM people UNION ALL SELECT * FROM people"

# people read back from gender=/state= folders.
PARTITIONED_SINK_SQL = "SELECT full_name, birthdate, gender, state, income FROM people"

# The table after its second query: people with an income of at least 100000.
REPLACE_TABLE_AS_SQL = "SELECT * FROM people WHERE income >= 100000"
