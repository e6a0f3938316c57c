"""Jobs that monitor source completeness, timeliness and volume."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeprep.functions.columns import prevent_filter_pushdown
from lakeprep.functions.dates import parse_iso_date
from lakeprep.operators import monitoring
from lakeprep.operators.forecasting import backtest_forecast
from lakeprep.queries import sql
from lakeprep.queries.inputs import FIRST_DAY, LAST_DAY, table


def find_event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in the event id sequence."""
    return monitoring.detect_event_id_gaps(table(spark, data_dir, "app_events"))


FIND_EVENT_ID_GAPS_SQL = """
WITH counters AS (
    SELECT DISTINCT CAST('0x' || event_id[5:] AS BIGINT) AS counter
    FROM app_events WHERE regexp_full_match(event_id, 'evt-[0-9a-f]{8}')
)
SELECT lag(counter) OVER (ORDER BY counter) + 1 AS first_missing, counter - 1 AS last_missing,
       counter - first_missing AS missing_count
FROM counters QUALIFY missing_count > 0
"""


def measure_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay per source and day to help size the refresh lookback window."""
    return monitoring.compute_arrival_delays(table(spark, data_dir, "app_events"))


MEASURE_ARRIVAL_DELAY_SQL = f"""
WITH delays AS (
    SELECT source, dt, CAST({sql.to_utc_timestamp("arrived_at")} AS DATE) AS arrival_date,
           CAST(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6) AS BIGINT) AS delay
    FROM {sql.EVENTS} WHERE event_time IS NOT NULL
)
SELECT source, arrival_date, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (dt < arrival_date) AS earlier_date_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM delays GROUP BY source, arrival_date
"""


def plan_refresh_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a daily refresh would miss, per source and lookback window in days."""
    return monitoring.compute_lookback_coverage(_read_dated_sources(spark, data_dir))


PLAN_REFRESH_LOOKBACK_SQL = f"""
SELECT source, days_late, count(*) AS row_count,
       CAST(sum(count(*)) OVER whole - sum(count(*)) OVER so_far AS BIGINT) AS missed_rows,
       sum(count(*)) OVER so_far / sum(count(*)) OVER whole AS caught_share
FROM (
    SELECT source,
           CAST(greatest(CAST({sql.to_utc_timestamp("arrived_at")} AS DATE) - dt, 0) AS INTEGER) AS days_late
    FROM {sql.EVENTS} WHERE dt IS NOT NULL
)
GROUP BY source, days_late
WINDOW whole AS (PARTITION BY source), so_far AS (PARTITION BY source ORDER BY days_late)
"""


def find_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a source has no events."""
    return monitoring.detect_silent_days(
        _read_dated_sources(spark, data_dir), FIRST_DAY, LAST_DAY
    )


CALENDAR_COUNTS_SQL = f"""
WITH counts AS (
    SELECT source, dt, count(*) AS n FROM {sql.EVENTS}
    WHERE source IS NOT NULL AND dt BETWEEN DATE '2024-12-01' AND DATE '2025-02-28' GROUP BY ALL
),
calendar AS (
    SELECT source, DATE '2024-12-01' + CAST(unnest(range(90)) AS INTEGER) AS dt
    FROM (SELECT DISTINCT source FROM counts)
)
SELECT source, dt, coalesce(n, 0) AS row_count FROM calendar LEFT JOIN counts USING (source, dt)
"""

FIND_SILENT_DAYS_SQL = f"""
SELECT source, min(dt) AS first_day, max(dt) AS last_day, CAST(count(*) AS INTEGER) AS day_count
FROM (
    SELECT *, dt - CAST(row_number() OVER (PARTITION BY source ORDER BY dt) AS INTEGER) AS run
    FROM ({CALENDAR_COUNTS_SQL}) WHERE row_count = 0
)
GROUP BY source, run
"""


def flag_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a source's volume is over twice or under half its day-of-week baseline."""
    evaluation_start = FIRST_DAY + datetime.timedelta(weeks=4)
    return monitoring.detect_volume_anomalies(
        _read_dated_sources(spark, data_dir), evaluation_start, LAST_DAY
    )


FLAG_VOLUME_ANOMALIES_SQL = f"""
SELECT *, CASE WHEN row_count > 2 * baseline THEN 'high'
               WHEN row_count < baseline / 2 THEN 'low' END AS direction
FROM (
    SELECT *, median(CAST(row_count AS DOUBLE)) OVER (
        PARTITION BY source, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM ({CALENDAR_COUNTS_SQL})
)
WHERE dt >= DATE '2024-12-29' AND direction IS NOT NULL AND abs(row_count - baseline) >= 10
"""


def find_heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages from gaps of more than an hour between a source's heartbeats."""
    return monitoring.detect_heartbeat_gaps(
        table(spark, data_dir, "app_events"), FIRST_DAY, LAST_DAY
    )


FIND_HEARTBEAT_GAPS_SQL = f"""
SELECT source, lag(event_time) OVER (PARTITION BY source ORDER BY event_time) AS gap_start,
       event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM {sql.EVENTS}
WHERE message = 'heartbeat' AND dt BETWEEN DATE '2024-12-01' AND DATE '2025-02-28'
QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
"""


def forecast_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each source's volume forecast against actuals, holding out the last two weeks."""
    training_end = LAST_DAY - datetime.timedelta(weeks=2)
    return backtest_forecast(
        _read_dated_sources(spark, data_dir), FIRST_DAY, training_end, days_ahead=14
    )


def _read_dated_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    event_date = prevent_filter_pushdown(parse_iso_date(col("event_ts"))).alias("dt")
    return table(spark, data_dir, "app_events").select(
        "source", "arrived_at", event_date
    )
