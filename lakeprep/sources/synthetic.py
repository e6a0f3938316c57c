"""Synthetic event generation at any scale, for seeding and load-testing a new lake."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, format_string, lit, pmod, struct

from lakeprep import vocabulary as V
from lakeprep.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_to_date
from lakeprep.functions.draws import SeededRandom

DEFAULT_ROWS = 500
DEFAULT_START = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
_ROWS_PER_TASK = 1_000_000


def generate_events(
    spark: SparkSession,
    num_rows: int = DEFAULT_ROWS,
    *,
    seed: int = 0,
    start: datetime.datetime = DEFAULT_START,
    end: datetime.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` events with sequential ids and independent, uniformly random values.

    Timestamps are whole seconds from ``start`` to ``end`` (default: now), inclusive. Naive
    datetimes are treated as UTC. The output is deterministic and independent of ``partitions``.
    """
    start_epoch = _to_epoch_seconds(start)
    end_epoch = _to_epoch_seconds(end or datetime.datetime.now(datetime.UTC))
    if num_rows < 0 or start_epoch > end_epoch:
        raise ValueError(
            "the row count must not be negative, nor the end before the start"
        )
    num_partitions = partitions or max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    rng = SeededRandom(seed, col("id"))
    cents = rng.integer("amount", *(round(100 * bound) for bound in V.AMOUNT_RANGE))
    blob_number = rng.integer("blob", *V.BLOB_NUMBER_RANGE)
    payload = struct(
        rng.choice("region", (*V.REGIONS, None)).alias("region"),
        format_string(V.SKU_FORMAT, rng.integer("sku", *V.SKU_RANGE)).alias("sku"),
        (cents / 100).alias("amount"),
        rng.subset("tags", V.TAGS, rng.integer("tag count", 0, V.MAX_TAGS)).alias(
            "tags"
        ),
    )
    return spark.range(0, num_rows, numPartitions=num_partitions).select(
        format_string(V.EVENT_ID_FORMAT, "id").alias("event_id"),
        _format_iso_timestamp(rng.integer("time", start_epoch, end_epoch)).alias(
            V.EVENT_TIME_ALIAS
        ),
        rng.choice("source", V.SOURCES).alias("source"),
        rng.choice("message", V.MESSAGES).alias("message"),
        payload.alias("payload"),
        format_string(V.BLOB_FORMAT, blob_number).alias("raw_blob"),
    )


def _to_epoch_seconds(timestamp: datetime.datetime) -> int:
    return int(timestamp.replace(tzinfo=timestamp.tzinfo or datetime.UTC).timestamp())


def _format_iso_timestamp(epoch_seconds: Column) -> Column:
    second_of_day = pmod(epoch_seconds, lit(SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string(
        "%sT%02d:%02d:%02d+00:00",
        epoch_to_date(epoch_seconds).cast("string"),
        *time_parts,
    )
