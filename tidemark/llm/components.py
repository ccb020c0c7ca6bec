"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for all nodes of ``links`` (``a``, ``b``: longs).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step is
    an aggregation and a join; the links are stored between steps.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{turn}")
        pairs = spark.read.parquet(f"{folder}/{turn}")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
        before, turn = now, turn + 1
        pairs = link_smaller(link_larger(pairs))


def link_larger(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    around = pairs.union(pairs.select("b", "a"))
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def link_smaller(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (``a`` is above ``b``)."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    others = pairs.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).union(others).distinct()
