"""Detect data loss, late arrivals and missing deliveries in staged events.

Each check first aggregates the events to one row per day, hour or block of ids. Subsequent window
partitions are therefore bounded by the time or id range, regardless of a source's event volume.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    conv,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    getbit,
    greatest,
    inline,
    lead,
    lit,
    right,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from lakeprep.functions.columns import matches
from lakeprep.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    seconds_between,
    to_time_bucket,
    to_utc_date,
)
from lakeprep.operators.skew import percentile_of_ranks, with_previous, with_value_ranks
from lakeprep.operators.staging import with_event_time
from lakeprep.vocabulary import DATE, EVENT_ID_PATTERN, EVENT_TIME

_ID_DIGITS = 8
_WORD_BITS = 64
# Split the 2^32 possible counters into at most 65,536 blocks of 65,536 counters each.
_ID_BLOCK_BITS = 16


def detect_event_id_gaps(events: DataFrame) -> DataFrame:
    """Find the ranges of counters missing from well-formed, sequential event ids.

    Counters are shuffled as 64-bit bitmaps, and only the boundaries of contiguous runs are sorted.
    """
    event_id = col("event_id")
    counter = col("counter")
    bits = col("bits")
    hex_digits = right(event_id, lit(_ID_DIGITS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (counter % _WORD_BITS).cast("int")
    )
    bitmaps = (
        events.filter(matches(event_id, EVENT_ID_PATTERN))
        .select(conv(hex_digits, 16, 10).cast("long").alias("counter"))
        .groupBy((counter - counter % _WORD_BITS).alias("base"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    ends = bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    offset = col("place")
    boundaries = (
        bitmaps.withColumn("place", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter(getbit(starts.bitwiseOR(ends), offset) == 1)
        .select(
            (col("base") + offset).alias("counter"),
            (getbit(starts, offset) == 1).alias("starts"),
        )
    )
    block = shiftright(counter, _ID_BLOCK_BITS)
    previous = col("previous")
    return (
        with_previous(boundaries, [], ["counter"], block, counter, "previous")
        .filter(col("starts") & (counter - previous > 1))
        .select(
            (previous + 1).alias("first_missing"),
            (counter - 1).alias("last_missing"),
            (counter - previous - 1).alias("missing_count"),
        )
    )


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Compute arrival delay statistics, with exact percentiles, per source and arrival date."""
    group_cols = ["source", "arrival_date"]
    arrived_at = col("arrived_at")
    event_time = col("time")
    delay = col("delay")
    delay_counts = (
        with_event_time(events.select("source", arrived_at, EVENT_TIME))
        .dropna(subset="time")
        .groupBy(
            "source",
            to_utc_date(arrived_at).alias("arrival_date"),
            seconds_between(event_time, arrived_at).alias("delay"),
            (to_utc_date(event_time) < to_utc_date(arrived_at)).alias("earlier_date"),
        )
        .agg(count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        with_value_ranks(delay_counts, group_cols, "delay", "rows")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(delay < 0).alias("early_count"),
            count_rows_where(col("earlier_date")).alias("earlier_date_count"),
            percentile_of_ranks("delay", 50).alias("p50_seconds"),
            percentile_of_ranks("delay", 95).alias("p95_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def compute_lookback_coverage(staged: DataFrame) -> DataFrame:
    """Compute the fraction of each source's dated rows covered by an N-day refresh lookback.

    Returns one row per source and observed ``days_late`` value; early arrivals count as 0.
    """
    days_late = datediff(to_utc_date(col("arrived_at")), DATE)
    counts = (
        staged.filter(col(DATE).isNotNull())
        .groupBy("source", greatest(days_late, lit(0)).alias("days_late"))
        .agg(count("*").alias("row_count"))
    )
    source_window = Window.partitionBy("source")
    covered = F.sum("row_count").over(source_window.orderBy("days_late"))
    total = F.sum("row_count").over(source_window)
    return counts.withColumns(
        {"missed_rows": total - covered, "caught_share": covered / total}
    )


def daily_counts(
    staged: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Count rows per non-null source and date in the inclusive range, omitting empty days."""
    filtered = staged.filter(
        col("source").isNotNull() & col(DATE).between(start_date, end_date)
    )
    return filtered.groupBy("source", DATE).agg(count("*").alias("row_count"))


def detect_silent_days(
    staged: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Find runs of days in the inclusive range on which an otherwise active source has no rows."""
    window = Window.partitionBy("source").orderBy(DATE)
    active_days = daily_counts(staged, start_date, end_date).withColumns(
        {"previous": F.lag(DATE).over(window), "next": lead(DATE).over(window)}
    )
    gap_before = struct(
        coalesce(date_add("previous", 1), lit(start_date)).alias("first_day"),
        date_sub(DATE, 1).alias("last_day"),
    )
    gap_after = struct(
        date_add(DATE, 1).alias("first_day"), lit(end_date).alias("last_day")
    )
    return (
        active_days.select(
            "source", inline(array(gap_before, when(col("next").isNull(), gap_after)))
        )
        .withColumn("day_count", datediff("last_day", "first_day") + 1)
        .filter(col("day_count") > 0)
    )


def detect_volume_anomalies(
    staged: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    weeks: int = 4,
    factor: float = 2,
    min_difference: int = 10,
) -> DataFrame:
    """Find days in the inclusive range when a source's volume is ``high`` or ``low`` by ``factor``.

    The baseline is the median for the same weekday over the preceding ``weeks``, counting days
    without rows as zero. Differences below ``min_difference`` are ignored as noise.
    """
    counts = daily_counts(
        staged, start_date - datetime.timedelta(weeks=weeks), end_date
    )
    # Each count is the observed value for its own day and a baseline input for the following weeks.
    exploded = counts.withColumn("week", explode(sequence(lit(0), lit(weeks))))
    counts_by_lag = [
        F.sum(when(col("week") == lag, col("row_count")).otherwise(0))
        for lag in range(weeks + 1)
    ]
    prior_counts = sort_array(array(*counts_by_lag[1:]))
    stats = exploded.groupBy("source", date_add(DATE, col("week") * 7).alias(DATE)).agg(
        counts_by_lag[0].alias("row_count"),
        ((prior_counts[(weeks - 1) // 2] + prior_counts[weeks // 2]) / 2).alias(
            "baseline"
        ),
    )
    actual = col("row_count")
    baseline = col("baseline")
    direction = when(actual > baseline * factor, "high").when(
        actual * factor < baseline, "low"
    )
    return (
        stats.filter(
            col(DATE).between(start_date, end_date)
            & (F.abs(actual - baseline) >= min_difference)
        )
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )


def detect_heartbeat_gaps(
    events: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    max_gap: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find each source's heartbeat gaps longer than ``max_gap`` seconds in the inclusive range.

    Such a gap cannot fit within a time bucket of that length, so only the first and last heartbeat
    of each bucket are compared.
    """
    event_time = col("time")
    heartbeats = events.filter(col("message") == "heartbeat").select(
        "source", EVENT_TIME
    )
    buckets = (
        with_event_time(heartbeats)
        .filter(to_utc_date(event_time).between(start_date, end_date))
        .groupBy("source", to_time_bucket(event_time, max_gap).alias("slot"))
        .agg(F.min(event_time).alias("gap_end"), F.max(event_time).alias("last_beat"))
    )
    start, end = col("gap_start"), col("gap_end")
    window = Window.partitionBy("source").orderBy("slot")
    return (
        buckets.withColumn("gap_start", F.lag("last_beat").over(window))
        .filter(micros_between(start, end) > max_gap * MICROS_PER_SECOND)
        .select("source", start, end, seconds_between(start, end).alias("gap_seconds"))
    )
