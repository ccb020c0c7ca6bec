"""Column sets and schemas at the pipeline's boundaries."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw feed rows as landed: one row per returned 6-hour point.
RAW_FEED = StructType(
    [
        StructField("item_count", LongType()),
        StructField("avg_price", LongType()),
        StructField("timestamp", StringType()),
        StructField("location", StringType()),
        StructField("item_id", StringType()),
        StructField("quality", LongType()),
        StructField("ingestion_timestamp", StringType()),
    ]
)
RAW_FEED_COLUMNS = [f.name for f in RAW_FEED.fields]
STAMP_COLUMN = "ingestion_timestamp"

# Staged feed rows: typed, validated, partitioned by run stamp.
STAGED_FEED = StructType(
    [
        StructField("item_count", LongType()),
        StructField("avg_price", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("location", StringType()),
        StructField("item_id", StringType()),
        StructField("quality", LongType()),
        StructField("ingestion_timestamp", TimestampType()),
    ]
)
STAGED_FEED_COLUMNS = [f.name for f in STAGED_FEED.fields]

# Typed rows of the market-history table of a SQL dump, by tuple position.
DUMP_HISTORY = StructType(
    [
        StructField("id", LongType()),
        StructField("item_amount", LongType()),
        StructField("silver_amount", LongType()),
        StructField("item_id", StringType()),
        StructField("location", IntegerType()),
        StructField("quality", IntegerType()),
        StructField("timestamp", TimestampType()),
        StructField("aggregation", IntegerType()),
    ]
)
DUMP_HISTORY_COLUMNS = [f.name for f in DUMP_HISTORY.fields]

# The price-history mart: an ingestion log of both sources.
MART = StructType(
    [
        StructField("ingestion_timestamp", TimestampType()),
        StructField("event_timestamp", TimestampType()),
        StructField("item_id", StringType()),
        StructField("quality", LongType()),
        StructField("location", StringType()),
        StructField("item_amount", LongType()),
        StructField("silver_count", LongType()),
    ]
)
MART_COLUMNS = [f.name for f in MART.fields]
MART_DAY_COLUMN = "ingestion_date"

# One series of a history-feed response body.
HISTORY_BODY = ArrayType(
    StructType(
        [
            StructField("location", StringType()),
            StructField("item_id", StringType()),
            StructField("quality", LongType()),
            StructField(
                "data",
                ArrayType(
                    StructType(
                        [
                            StructField("item_count", LongType()),
                            StructField("avg_price", LongType()),
                            StructField("timestamp", StringType()),
                        ]
                    )
                ),
            ),
        ]
    )
)

# A gold-price response body: a flat array of hourly points.
GOLD_BODY = ArrayType(
    StructType([StructField("price", LongType()), StructField("timestamp", StringType())])
)

PEOPLE = StructType(
    [
        StructField("full_name", StringType()),
        StructField("birthdate", DateType()),
        StructField("gender", StringType()),
        StructField("state", StringType()),
        StructField("income", LongType()),
    ]
)
PEOPLE_COLUMNS = [f.name for f in PEOPLE.fields]


def without(schema: StructType, *names: str) -> StructType:
    """``schema`` minus the named fields."""
    return StructType([f for f in schema.fields if f.name not in names])
