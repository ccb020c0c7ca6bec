"""Flattening price-feed JSON bodies into rows with built-in JSON functions.

A history body is an array of series ``{location, item_id, quality, data}``
whose ``data`` holds the price points; a gold body is a flat array of
``{price, timestamp}`` points.  ``from_json`` parses each body once with a
fixed schema and ``inline`` turns arrays into rows, so parsing runs in the
JVM with no Python worker.  A JSON number given where text is expected
(``"location": 301``) comes out as its decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import parse_instant
from tidemark.schemas import GOLD_BODY, HISTORY_BODY

POINT_COLUMNS = ["item_count", "avg_price", "timestamp", "location", "item_id", "quality"]

# A body that is not valid JSON of the expected shape fails the job instead of
# silently contributing no rows.
STRICT_JSON = {"mode": "FAILFAST"}


def flatten_history(
    responses: DataFrame, keep: list[str] | None = None, body: str = "body", asked: str | None = None
) -> DataFrame:
    """One row per ``data`` element of every series of every body.

    Series fields are repeated on each of their points; a series with an
    empty or missing ``data`` gives no row; repeated series give repeated
    rows.  ``keep`` columns of the response (such as ``request_id``) lead.  With
    ``asked``, an array column, only series of the items in it are unfolded.
    """
    keep = keep or []
    parsed = F.from_json(F.col(body), HISTORY_BODY, STRICT_JSON)
    if asked:
        parsed = F.filter(parsed, lambda s: F.array_contains(F.col(asked), s["item_id"]))
    series = responses.select(*keep, F.inline(parsed))
    points = series.select(
        *keep, "location", "item_id", "quality", F.inline("data")
    )
    return points.select(*keep, *POINT_COLUMNS)


def flatten_gold(responses: DataFrame, keep: list[str] | None = None, body: str = "body") -> DataFrame:
    """One row per element of every gold body: ``price`` and ``timestamp`` (text as given)."""
    keep = keep or []
    return responses.select(*keep, F.inline(F.from_json(F.col(body), GOLD_BODY, STRICT_JSON))).select(
        *keep, "price", "timestamp"
    )


def gold_points(responses: DataFrame) -> DataFrame:
    """Typed gold points: request id and stamp of the response, price and UTC instant."""
    flat = flatten_gold(responses, keep=["request_id", "ingestion_timestamp"])
    return flat.select(
        "request_id",
        "ingestion_timestamp",
        "price",
        F.date_trunc("second", parse_instant("timestamp")).alias("timestamp"),
    )


def gold_hourly_series(points: DataFrame) -> DataFrame:
    """One clean price per hour from overlapping gold responses.

    For every distinct hour: the non-null price from the response with the
    latest stamp (ties to the larger ``request_id``), null when every copy is
    null; ``n_responses`` counts the responses holding the hour.  Missing
    hours are not filled in.  A ``max`` over a struct keeps the choice a
    partial aggregate.
    """
    ranked = F.when(
        F.col("price").isNotNull(),
        F.struct(parse_instant("ingestion_timestamp").alias("stamp"), F.col("request_id"), F.col("price")),
    )
    return (
        points.where(F.col("timestamp").isNotNull())
        .groupBy(F.col("timestamp").alias("hour"))
        .agg(F.max(ranked).alias("best"), F.count_distinct("request_id").alias("n_responses"))
        .select("hour", F.col("best.price").alias("price"), F.col("n_responses").cast("bigint").alias("n_responses"))
    )
