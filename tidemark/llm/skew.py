"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = 16


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` with each key's left rows dealt over ``SPLITS`` tasks by ``spread_by``.

    ``right`` must be narrow and hold one row per key: it is repeated for each split.
    """
    split = F.pmod(F.xxhash64(spread_by), F.lit(SPLITS)).cast("int")
    copies = right.withColumn("_split", F.explode(F.array(*[F.lit(i) for i in range(SPLITS)])))
    return left.withColumn("_split", split).join(copies, [key, "_split"], how).drop("_split")
