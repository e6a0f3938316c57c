"""Streaming metrics whose state is small enough for Spark's built-in state store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from lakeprep.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    to_utc_date,
)
from lakeprep.operators.staging import with_event_time
from lakeprep.plans.increments import upsert_groups
from lakeprep.sources import files
from lakeprep.streaming.runner import start_aggregate, configure_stream_writer
from lakeprep.vocabulary import DATE

STATE_PARTITIONS = 4


def count_message_windows(
    events: DataFrame,
    counts_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_hours_early: int = 1,
    max_hours_late: int = 24,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> list[StreamingQuery]:
    """Count on-time events per message in one-hour windows that slide every 30 minutes.

    Rows that arrive more than ``max_hours_early`` before or ``max_hours_late`` after their event
    time, or have none, go to ``quarantine_path``, so a bad clock never advances the watermark.
    Events must be delivered in arrival order. An on-time row then lags the latest event by at most
    the sum of the two limits, so the watermark evicts old windows without dropping rows.
    """
    micros_per_hour = SECONDS_PER_HOUR * MICROS_PER_SECOND
    delay = micros_between(col("time"), col("arrived_at"))
    is_on_time = delay.between(
        -max_hours_early * micros_per_hour, max_hours_late * micros_per_hour
    ).eqNullSafe(True)
    timestamped = with_event_time(events)
    window_counts = (
        timestamped.filter(is_on_time)
        .withWatermark("time", f"{max_hours_early + max_hours_late} hours")
        .groupBy(window("time", "1 hour", "30 minutes"), "message")
        .agg(count("*").alias("row_count"))
        .select(col("window.start").alias("window_start"), "message", "row_count")
        .withColumn(DATE, to_utc_date(col("window_start")))
    )

    def upsert_counts(updated_counts: DataFrame) -> None:
        upsert_groups(updated_counts, counts_path, ["window_start", "message"])

    quarantine_writer = (
        timestamped.filter(~is_on_time).drop("time").writeStream.format("parquet")
    )
    return [
        start_aggregate(
            window_counts,
            files.join(checkpoint, "counts"),
            upsert_counts,
            trigger_interval,
            state_partitions,
        ),
        configure_stream_writer(
            quarantine_writer, files.join(checkpoint, "set_aside"), trigger_interval
        ).start(quarantine_path),
    ]
