"""Streaming jobs, backfilled from the landing tables and restarted after each input batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_micros

from lakeprep.functions.schemas import conform_to_schema
from lakeprep.plans.lake import Lake
from lakeprep.queries import sql
from lakeprep.queries.full_refresh import (
    CURATED_EVENTS_SCHEMA,
    STAGED_EVENT_LINES_SCHEMA,
)
from lakeprep.queries.inputs import BUCKET, create_scratch_lake, table
from lakeprep.sources.raw import write_lines
from lakeprep.sources.zones import read_with_schema, read_zone
from lakeprep.streaming import arrivals, monitors, tables
from lakeprep.streaming.replay import (
    StartedQueries,
    deliveries,
    replay,
    await_termination,
)
from lakeprep.vocabulary import CORRUPT_RECORD, DATE


def stage_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage event files as they land under the raw prefix."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    for batch_index, batch_df in enumerate(deliveries(lines, col("upload_id"))):
        write_lines(batch_df, lake.raw_key(f"events/drop-{batch_index}"))
        await_termination(
            arrivals.stage_arrivals(
                spark, lake.raw, lake.staging, lake.folder("checkpoint")
            )
        )
    return read_with_schema(spark, lake.staging, STAGED_EVENT_LINES_SCHEMA).select(
        "event_id",
        "event_ts",
        "source",
        "message",
        "payload.sku",
        col(CORRUPT_RECORD).alias("corrupt_record"),
        "dt",
    )


STAGE_ON_ARRIVAL_SQL = f"""
SELECT event_id, event_ts, source, message, doc ->> '$.payload.sku' AS sku, corrupt_record, dt
FROM {sql.EVENT_LINES}
"""


def restage_on_reupload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync staging with the latest upload of each object key, and count rows per key and date."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    _backfill(
        lake,
        table(spark, data_dir, "uploads"),
        "uploaded_at",
        lambda uploads, checkpoint: arrivals.restage_reuploads(
            uploads, lines, lake.staging, checkpoint
        ),
    )
    grouped = read_zone(spark, lake.staging).groupBy("object_key", "dt", "upload_id")
    return grouped.agg(count("*").alias("row_count"))


RESTAGE_ON_REUPLOAD_SQL = f"""
SELECT object_key, dt, upload_id, count(*) AS row_count
FROM {sql.EVENT_LINES} JOIN {sql.LATEST_UPLOADS} USING (upload_id) GROUP BY ALL
"""


def stream_announced_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each upload once when its notification arrives, and count its rows per date."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    _backfill(
        lake,
        table(spark, data_dir, "object_notices"),
        "noticed_at",
        lambda notifications, checkpoint: arrivals.stage_notified_uploads(
            notifications, lines, BUCKET, lake.staging, checkpoint
        ),
    )
    grouped = read_zone(spark, lake.staging).groupBy("upload_id", "dt")
    return grouped.agg(count("*").alias("row_count"))


STREAM_ANNOUNCED_UPLOADS_SQL = f"""
SELECT upload_id, dt, count(*) AS row_count FROM {sql.EVENT_LINES}
WHERE upload_id IN (SELECT upload_id FROM {sql.OBJECT_CREATED_NOTIFICATIONS}) GROUP BY ALL
"""


def stream_curated_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary from the event stream, with exact distinct counts."""
    lake = create_scratch_lake(spark)
    _backfill(
        lake,
        table(spark, data_dir, "app_events").select(
            "arrived_at", "event_id", "event_ts", "source"
        ),
        "arrived_at",
        lambda events, checkpoint: tables.start_curated_updates(
            events.drop("arrived_at"), lake.staging, lake.curated, checkpoint
        ),
    )
    return conform_to_schema(read_zone(spark, lake.curated), CURATED_EVENTS_SCHEMA)


STREAM_CURATED_VOLUMES_SQL = sql.curated(sql.EVENTS)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream into staging, dropping retries but keeping corrections."""
    lake = create_scratch_lake(spark)
    _backfill(
        lake,
        table(spark, data_dir, "app_events"),
        "arrived_at",
        lambda events, checkpoint: tables.deduplicate_events(
            events, lake.staging, lake.folder("without_id"), checkpoint
        ),
    )
    return read_zone(spark, lake.staging).select(*tables.EVENT_DEDUP_KEYS, "dt")


STREAM_DROP_RETRIES_SQL = f"""
SELECT DISTINCT event_id, event_ts, source, message, payload.sku, payload.amount AS amount, dt
FROM {sql.EVENTS} WHERE event_id IS NOT NULL
"""


def stream_message_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time events per message in sliding one-hour windows."""
    lake = create_scratch_lake(spark)
    counts_path = lake.folder("message_windows")
    _backfill(
        lake,
        table(spark, data_dir, "app_events"),
        "arrived_at",
        lambda events, checkpoint: monitors.count_message_windows(
            events, counts_path, lake.folder("not_on_time"), checkpoint
        ),
    )
    return read_zone(spark, counts_path).drop("dt")


STREAM_MESSAGE_WINDOWS_SQL = f"""
SELECT window_start, message, count(*) AS row_count
FROM (
    SELECT message,
           time_bucket(INTERVAL 30 MINUTE, event_time) - to_minutes(unnest([0, 30])) AS window_start
    FROM {sql.EVENTS}
    WHERE {sql.to_utc_timestamp("arrived_at")}
          BETWEEN event_time - INTERVAL 1 HOUR AND event_time + INTERVAL 24 HOUR
)
GROUP BY ALL
"""


def stream_rate_limit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream's rate-limit warnings into bursts per source and region."""
    lake = create_scratch_lake(spark)
    bursts_path = lake.folder("bursts")
    _backfill(
        lake,
        table(spark, data_dir, "app_events").drop("raw_blob"),
        "arrived_at",
        lambda events, checkpoint: tables.track_bursts(events, bursts_path, checkpoint),
    )
    return read_zone(spark, bursts_path).drop("dt")


STREAM_RATE_LIMIT_BURSTS_SQL = f"""
WITH warnings AS (
    SELECT source, payload.region, event_time,
           event_time - INTERVAL 300 SECOND > lag(event_time)
               OVER (PARTITION BY source, payload.region ORDER BY event_time) AS opens
    FROM {sql.EVENTS} WHERE message = 'rate_limit_near' AND event_time IS NOT NULL
)
SELECT source, region, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(*) AS row_count
FROM (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY source, region ORDER BY event_time) AS burst
    FROM warnings
)
GROUP BY source, region, burst
"""


def stream_match_failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment in the stream to its most likely order, whichever arrives first."""
    lake = create_scratch_lake(spark)
    matches_path = lake.folder("payment_matches")
    _backfill(
        lake,
        table(spark, data_dir, "app_events").drop("raw_blob"),
        "arrived_at",
        lambda events, checkpoint: tables.match_payments(
            events, lake.folder("payments"), matches_path, checkpoint
        ),
    )
    return tables.read_current_matches(spark, matches_path).drop("order_time", "dt")


STREAM_MATCH_FAILED_PAYMENTS_SQL = f"""
WITH timed AS (
    SELECT DISTINCT ingest_no, event_id, message, payload.sku, amount,
           epoch_us(event_time) AS micros
    FROM {sql.EVENTS} WHERE event_time IS NOT NULL
)
SELECT f.ingest_no, f.event_id, o.ingest_no AS order_ingest_no,
       (f.micros - o.micros) // 1000000 AS wait_seconds
FROM (FROM timed WHERE message = 'payment_failed') f
LEFT JOIN (FROM timed WHERE message = 'order_created') o
       ON o.sku = f.sku AND o.amount = f.amount AND f.micros - o.micros BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY f.ingest_no ORDER BY o.micros DESC, o.ingest_no DESC) = 1
"""


def stream_new_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each top-level key first appears in each feed, per JSON type."""
    lake = create_scratch_lake(spark)
    registry_path = lake.folder("key_register")
    _backfill(
        lake,
        table(spark, data_dir, "feed_lines"),
        "landed_at",
        lambda lines, checkpoint: tables.register_feed_keys(
            lines, registry_path, checkpoint
        ),
    )
    return read_zone(spark, registry_path).drop(DATE)


STREAM_NEW_FEED_KEYS_SQL = f"""
SELECT feed, json_key,
       CASE coalesce(json_type(value), 'NULL') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS kind,
       count(*) AS line_count, {sql.to_utc_timestamp("min(landed_at)")} AS first_landed_at,
       first(line_id ORDER BY landed_at, line_id) AS first_line_id,
       {sql.to_utc_timestamp("max(landed_at)")} AS last_landed_at
FROM (
    SELECT feed, line_id, landed_at, unnest(json_keys(doc)) AS json_key,
           unnest(json_extract(doc, '$.*')) AS value
    FROM {sql.parse_json_lines("feed_lines")} WHERE doc IS NOT NULL
)
GROUP BY 1, 2, 3
"""


def _backfill(
    lake: Lake,
    df: DataFrame,
    time_column: str,
    start_job: Callable[[DataFrame, str], StartedQueries],
) -> None:
    """Replay ``df`` in ``time_column`` order through ``start_job(stream, checkpoint)``."""
    checkpoint = lake.folder("checkpoint")
    sort_key = unix_micros(time_column)
    replay(
        df, sort_key, lake.folder("inbox"), lambda stream: start_job(stream, checkpoint)
    )
