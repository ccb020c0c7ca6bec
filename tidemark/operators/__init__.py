"""Row-level and relational operators: plain functions from DataFrames to DataFrames."""
