"""What changed between two copies of a table, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task compares, about.
TASK_ROWS = 250_000


def change_set(older: DataFrame, newer: DataFrame, key: str = "id", task_rows: int = TASK_ROWS) -> DataFrame:
    """How the records of ``newer`` differ from those of ``older``; both have the same columns.

    A record's content is the set of its distinct rows, with nulls equal.  Returns
    ``key``, ``change`` (``added``, ``removed``, ``changed`` or ``unchanged``) and
    ``changed_columns``: in column order, those whose set of values differs.

    Rows are counted, then dealt out once by ``key`` to as many tasks as ``task_rows``
    asks for, so that a task's memory doesn't grow with the tables.  Only columns of
    records that changed are compared one by one.
    """
    columns = [c for c in older.columns if c != key]
    held = lambda rows, new: rows.select(key, *columns, F.lit(not new).alias("_old"), F.lit(new).alias("_new"))
    sides = [F.bool_or(side).alias(side) for side in ("_old", "_new")]
    tasks = max(1, -(-(older.count() + newer.count()) // task_rows))
    rows = held(older, False).union(held(newer, True)).repartition(tasks, key).groupBy(key, *columns).agg(*sides)

    record = Window.partitionBy(key)
    old, new, same = (F.bool_or("_old").over(record), F.bool_or("_new").over(record), F.bool_and(F.col("_old") & F.col("_new")).over(record))
    change = F.when(~old, "added").when(~new, "removed").when(same, "unchanged").otherwise("changed")
    values = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    none = F.array(F.struct(F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("value")))
    compared = rows.withColumn("change", change).select(key, "change", "_old", "_new", F.inline(F.when(F.col("change") == "changed", values).otherwise(none)))
    differing = F.when(F.col("_old") != F.col("_new"), F.col("place"))  # null places are left out of the set
    records = compared.groupBy(key, "change", "place", "value").agg(*sides).groupBy(key, "change").agg(F.sort_array(F.collect_set(differing)).alias("places"))
    named = F.transform("places", lambda place: F.element_at(F.array(*map(F.lit, columns)), place + 1))
    return records.select(key, "change", named.alias("changed_columns"))
