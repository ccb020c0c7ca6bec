"""tidemark: incremental ELT for market price history on Apache Spark.

The package turns SQL dump files and nested JSON price feeds into typed
tables, lands them as partitioned Parquet, checks them against a data
contract, loads and exports catalog tables, and maintains a day-partitioned
mart that can be rebuilt in full or refreshed incrementally.

Every operator is a plain function over DataFrames; the jobs in
:mod:`tidemark.plans` and :mod:`tidemark.jobs` wire them to storage.
"""

__version__ = "0.1.0"
