"""Serving-layer views of the lake's tables for downstream consumers."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
)

from lakeprep.functions.dates import parse_iso_timestamp, to_utc_date
from lakeprep.vocabulary import DATE, EVENT_TIME, TAGS

DEFAULT_SINCE = datetime.date(2025, 1, 1)


def daily_volumes(
    curated: DataFrame, since: datetime.date = DEFAULT_SINCE
) -> DataFrame:
    """Return curated daily volumes on or after ``since``. Earlier partitions are pruned."""
    return curated.filter(col(DATE) >= since).select(DATE, "source", "row_count")


def latest_volumes(
    curated: DataFrame, since: datetime.date = DEFAULT_SINCE, limit: int = 100
) -> DataFrame:
    """Return daily volumes by descending date and row count, up to ``limit`` rows in total."""
    sort_cols = (desc(DATE), desc("row_count"), asc_nulls_last("source"))
    return daily_volumes(curated, since).orderBy(*sort_cols).limit(limit)


def preview(df: DataFrame, limit: int = 50) -> DataFrame:
    """Return up to ``limit`` arbitrary rows. Spark stops scanning once it has enough."""
    return df.limit(limit)


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten events into a parsed timestamp, the payload fields and a flag for each known tag."""
    tag_flags = [
        coalesce(array_contains("payload.tags", tag), lit(False)).alias(f"is_{tag}")
        for tag in TAGS
    ]
    return events.select(
        "ingest_no",
        "event_id",
        parse_iso_timestamp(col(EVENT_TIME)).alias("event_time"),
        "source",
        "message",
        "payload.region",
        "payload.sku",
        "payload.amount",
        "payload.nested.note",
        *tag_flags,
    ).withColumn(DATE, to_utc_date(col("event_time")))
