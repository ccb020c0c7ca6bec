"""Small relational helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows of ``df`` (no order is implied); ``n = 0`` keeps only the schema.

    Spark stops reading once ``n`` rows are found, and a zero limit removes
    the branch from the plan altogether.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return df.limit(n)
