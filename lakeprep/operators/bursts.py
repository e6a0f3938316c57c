"""Sessionize rate-limit warnings into bursts separated by inactivity gaps.

A burst is an interval with a row count. Merging bursts is equivalent to sessionizing their rows,
so late-arriving rows can be merged into stored bursts without retaining the original rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lakeprep.functions.dates import MICROS_PER_SECOND, micros_between, to_time_bucket
from lakeprep.operators.staging import with_event_time
from lakeprep.vocabulary import EVENT_TIME

BURST_KEYS = ("source", "region")
MAX_PAUSE_SECONDS = 300


def filter_rate_limit_warnings(events: DataFrame) -> DataFrame:
    """Return the source, region and ``time`` of rate-limit warnings with a parseable event time."""
    warnings = events.filter(col("message") == "rate_limit_near")
    parsed = with_event_time(warnings.select("source", "payload.region", EVENT_TIME))
    return parsed.drop(EVENT_TIME).dropna(subset="time")


def build_partial_bursts(
    warnings: DataFrame, max_gap: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Aggregate warnings into one partial burst per key and time bucket of ``max_gap`` seconds.

    A bucket cannot contain a longer gap. The number of partial bursts per key is bounded by the
    time range, regardless of the number of warnings.
    """
    bucket = to_time_bucket(col("time"), max_gap).alias("slot")
    partial_bursts = warnings.groupBy(*BURST_KEYS, bucket).agg(
        F.min("time").alias("burst_start"),
        F.max("time").alias("burst_end"),
        count("*").alias("row_count"),
    )
    return partial_bursts.drop("slot")


def merge_bursts(bursts: DataFrame, max_gap: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """Merge bursts that overlap or are at most ``max_gap`` seconds apart.

    All columns other than the keys and the interval bounds are summed.
    """
    bound_cols = ("burst_start", "burst_end")
    window = Window.partitionBy(*BURST_KEYS).orderBy(*bound_cols)
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        micros_between(prev_max_end, col("burst_start")) <= max_gap * MICROS_PER_SECOND
    )
    sum_cols = [
        name for name in bursts.columns if name not in (*BURST_KEYS, *bound_cols)
    ]
    return (
        bursts.withColumn("opens", when(within_gap, 0).otherwise(1))
        .withColumn("burst", F.sum("opens").over(window))
        .groupBy(*BURST_KEYS, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("burst")
    )
