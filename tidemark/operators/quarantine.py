"""Telling feed points that keep the staging contract from those that break it, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from tidemark.functions.times import dated_instant
from tidemark.schemas import STAGED_FEED, STAMP_COLUMN, without

# A history body with every value as text, so that a value of the wrong type is seen as given.
LOOSE_BODY = "array<struct<location string, item_id string, quality string, data array<struct<item_count string, avg_price string, timestamp string>>>>"


# Quarantined points as stored: typed values, faults and the values as given, in folders by the stamp's text.
QUARANTINED = StructType([
    *without(STAGED_FEED, STAMP_COLUMN).fields,
    StructField("stamp", TimestampType()),
    StructField("broken", ArrayType(StringType())),
    StructField("given", StructType([StructField(name, StringType()) for name in STAGED_FEED.fieldNames()])),
    StructField(STAMP_COLUMN, StringType()),
])


def loose_history_rows(responses: DataFrame) -> DataFrame:
    """Every price point of every response in raw feed columns, all as text.

    A body that isn't JSON fails the job.
    """
    series = responses.select("ingestion_timestamp", F.inline(F.from_json("body", LOOSE_BODY, {"mode": "FAILFAST"})))
    points = series.select("ingestion_timestamp", "location", "item_id", "quality", F.inline("data"))
    return points.select(*STAGED_FEED.fieldNames())


def judge_points(raw: DataFrame) -> DataFrame:
    """Raw feed rows in staging types, with what is wrong with them.

    A value is bad if it is null or can't take its type; it becomes null and its
    column is named in ``broken``, in column order.  ``given`` keeps all values as
    they came.
    """
    typed = {}
    for field in STAGED_FEED.fields:
        value = F.col(field.name)
        if field.dataType.typeName() == "timestamp":
            value = dated_instant(value)
            typed[field.name] = F.date_trunc("second", value) if field.name == "timestamp" else value
        else:
            typed[field.name] = value.try_cast(field.dataType)
    broken = F.filter(F.array(*[F.when(value.isNull(), name) for name, value in typed.items()]), lambda name: name.isNotNull())
    given = F.struct(*[F.col(name).cast("string").alias(name) for name in typed])
    return raw.select(*[value.alias(name) for name, value in typed.items()], broken.alias("broken"), given.alias("given"))
