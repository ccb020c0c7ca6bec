"""Reading lake files: dump text, partitioned Parquet and CSV, schema-merged files."""
