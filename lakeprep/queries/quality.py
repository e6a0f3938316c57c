"""Data quality jobs: schema inference, drift, malformed lines, rule violations and duplicates."""

import datetime
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    to_json,
    transform,
    when,
)

from lakeprep.operators import discovery, free_text, quality, uploads
from lakeprep.operators.staging import EVENT_TIME_FIELD
from lakeprep.plans import refresh, validation
from lakeprep.queries import sql
from lakeprep.queries.inputs import BUCKET, CUTOFF, create_scratch_lake, staged, table
from lakeprep.sources.raw import NoInputError, write_lines
from lakeprep.sources.zones import read_with_schema, read_zone
from lakeprep.vocabulary import CORRUPT_RECORD, LOAD_ID, RESCUED

EVENT_SCHEMA = """event_id string, timestamp string, source string, message string, raw_blob string,
    payload struct<region: string, sku: string, amount: double, tags: array<string>,
                   nested: struct<note: string>>"""


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's nested fields, with their data types, presence counts and null counts."""
    return discovery.infer_schemas(table(spark, data_dir, "feed_lines"))


INFER_FEED_SCHEMAS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT feed, CAST(NULL AS VARCHAR) AS path, doc AS value, 'OBJECT' AS kind
    FROM {sql.parse_json_lines("feed_lines")} WHERE doc IS NOT NULL
    UNION ALL
    SELECT feed, concat_ws('.', path, key), child, coalesce(json_type(child), 'NULL')
    FROM (
        SELECT feed, path, unnest(json_keys(value)) AS key,
               unnest(json_extract(value, '$.*')) AS child
        FROM members WHERE kind = 'OBJECT'
    )
),
paths AS (
    SELECT feed, path, count(*) AS present_count, count(*) FILTER (kind = 'NULL') AS null_count,
           CASE WHEN bool_and(kind = 'NULL') THEN 'string'
                WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
                WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
                WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
                WHEN bool_and(kind = 'NULL' OR kind IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(CAST(value AS VARCHAR) AS BIGINT) IS NOT NULL)
                     THEN 'bigint'
                WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM members WHERE path IS NOT NULL GROUP BY feed, path
),
reachable AS (
    SELECT * FROM paths p WHERE NOT EXISTS (
        FROM paths a WHERE a.feed = p.feed AND a.data_type <> 'struct'
                       AND starts_with(p.path, a.path || '.'))
)
SELECT feed, path, data_type, present_count, null_count FROM reachable p
WHERE data_type <> 'struct' OR EXISTS (
    FROM reachable b WHERE b.feed = p.feed AND b.data_type <> 'struct'
                       AND starts_with(b.path, p.path || '.'))
"""


def track_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event lines per day in which each field is populated, null or missing."""
    return discovery.compute_field_drift(table(spark, data_dir, "event_lines"))


TRACK_FIELD_DRIFT_SQL = f"""
WITH objects AS (SELECT dt, doc FROM {sql.EVENT_LINES} WHERE doc IS NOT NULL),
members AS (
    SELECT dt, unnest(json_keys(doc)) AS path, unnest(json_extract(doc, '$.*')) AS value
    FROM objects
    UNION ALL
    SELECT dt, 'payload.' || unnest(json_keys(doc, '$.payload')),
           unnest(json_extract(doc, '$.payload.*'))
    FROM objects WHERE json_type(doc, '$.payload') = 'OBJECT'
),
grid AS (
    SELECT dt, count(*) AS lines, unnest((SELECT list(DISTINCT path) FROM members)) AS path
    FROM objects GROUP BY dt
)
SELECT g.dt, g.path, count(*) FILTER (json_type(m.value) <> 'NULL') AS value_count,
       count(m.path) - value_count AS null_count, g.lines - count(m.path) AS absent_count
FROM grid g LEFT JOIN members m ON m.dt IS NOT DISTINCT FROM g.dt AND m.path = g.path
GROUP BY g.dt, g.path, g.lines
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid event lines and return quarantined ones with their origin and reject reason."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    rejected = validation.stage_with_quarantine(
        lines, lake.staging, lake.folder("quarantine")
    )
    return rejected.select("upload_id", "line_no", "reason", "line")


QUARANTINE_BAD_LINES_SQL = f"""
SELECT upload_id, line_no,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(event_id, '') = '' THEN 'missing_id'
            WHEN dt IS NULL OR json_type(doc, '$.timestamp') <> 'VARCHAR' THEN 'bad_time'
            WHEN json_type(doc, '$.payload.amount') <> 'NULL' AND amount IS NULL THEN 'bad_amount'
       END AS reason, line
FROM {sql.EVENT_LINES} WHERE reason IS NOT NULL
"""


def release_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined lines that pass without the event id rule; return each line's status."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    quarantine_path = lake.folder("quarantine")
    validation.stage_with_quarantine(lines, lake.staging, quarantine_path)
    relaxed_rules = [rule for rule in quality.LINE_RULES if rule != "missing_id"]
    for _ in range(2):
        validation.release_lines(spark, quarantine_path, lake.staging, relaxed_rules)

    schema = f"""upload_id bigint, line_no bigint, {LOAD_ID} string, dt date, source string,
        payload struct<sku: string>"""
    status = when(col(LOAD_ID).isNull(), "staged").otherwise("released").alias("status")
    accepted = read_with_schema(spark, lake.staging, schema).select(
        "upload_id", "line_no", status, "dt", "source", "payload.sku"
    )
    quarantined = read_zone(spark, quarantine_path).select(
        "upload_id", "line_no", lit("quarantined").alias("status"), "reason"
    )
    return quarantined.unionByName(accepted, allowMissingColumns=True)


RELEASE_QUARANTINED_LINES_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN dt IS NULL OR json_type(doc, '$.timestamp') <> 'VARCHAR' THEN 'bad_time'
                   WHEN json_type(doc, '$.payload.amount') <> 'NULL' AND amount IS NULL
                   THEN 'bad_amount' END AS reason
    FROM {sql.EVENT_LINES}
)
SELECT upload_id, line_no,
       CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN coalesce(event_id, '') = '' THEN 'released' ELSE 'staged' END AS status,
       reason, CASE WHEN reason IS NULL THEN dt END AS dt,
       CASE WHEN reason IS NULL THEN source END AS source,
       CASE WHEN reason IS NULL THEN doc ->> '$.payload.sku' END AS sku
FROM judged
"""


def rescue_misfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage event lines with a fixed schema and return their parsed fields and rescued data."""
    lake = create_scratch_lake(spark)
    rescued = col(RESCUED)
    lines = table(spark, data_dir, "event_lines").select("upload_id", "line_no", "line")
    validation.stage_with_schema(lines, lake.staging, EVENT_SCHEMA)
    json_members = transform(
        rescued,
        lambda entry: concat_ws(
            ":", to_json(entry["path"].cast("variant")), entry["value"]
        ),
    )
    parsed_records = read_zone(spark, lake.staging).filter(col(CORRUPT_RECORD).isNull())
    return parsed_records.select(
        "upload_id",
        "line_no",
        "event_id",
        "source",
        "message",
        "payload.sku",
        "payload.amount",
        "dt",
        array_join(rescued["path"], ",").alias("rescued_paths"),
        concat(lit("{"), array_join(json_members, ","), lit("}")).alias("rescued_json"),
    )


def check_event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that fail each validation rule, per arrival date."""
    return quality.check_rules(table(spark, data_dir, "app_events"))


CHECK_EVENT_RULES_SQL = f"""
WITH verdicts AS (
    SELECT CAST({sql.to_utc_timestamp("arrived_at")} AS DATE) AS arrival_date, unnest([
        {{rule: 'event_id', ok: regexp_full_match(event_id, 'evt-[0-9a-f]{{8}}')}},
        {{rule: 'event_ts', ok: dt IS NOT NULL}},
        {{rule: 'source', ok:
            source IN ('api', 'mobile', 'batch', 'partner_feed', 'syslog_bridge')}},
        {{rule: 'message', ok: message IS NULL OR message IN ('heartbeat', 'order_created',
            'payment_failed', 'inventory_sync', 'rate_limit_near', 'unknown_payload_shape')}},
        {{rule: 'region', ok: payload.region IS NULL
            OR payload.region IN ('us-east-1', 'eu-west-1', 'ap-south-1')}},
        {{rule: 'sku', ok: regexp_full_match(payload.sku, 'SKU-[1-9][0-9]{{3}}')}},
        {{rule: 'amount', ok: amount BETWEEN 0.5 AND 500}},
        {{rule: 'tags', ok: len(payload.tags) <= 3 AND len(payload.tags) =
            len(list_intersect(payload.tags, ['trial', 'vip', 'repeat', 'new']))}}
    ], recursive := true)
    FROM {sql.EVENTS}
)
SELECT arrival_date, rule, count(*) AS checked, count(*) FILTER (ok IS NOT TRUE) AS failed
FROM verdicts GROUP BY arrival_date, rule
"""


def profile_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event string fields: completeness, cardinality, max length and most common value."""
    return quality.profile_fields(table(spark, data_dir, "app_events"))


PROFILE_EVENT_FIELDS_SQL = """
WITH counts AS (
    SELECT field, value, count(*) AS n FROM (
        SELECT unnest(['event_id', 'event_ts', 'source', 'message', 'raw_blob', 'payload.region',
                       'payload.sku', 'payload.nested.note']) AS field,
               unnest([event_id, event_ts, source, message, raw_blob, payload.region,
                       payload.sku, payload.nested.note]) AS value
        FROM app_events
    ) GROUP BY field, value
)
SELECT field, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_count,
       count(value) AS distinct_count, CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts GROUP BY field
"""


def report_repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids, distinguishing redeliveries from retries and corrections."""
    return quality.find_duplicate_event_ids(staged(spark, data_dir))


REPORT_REPEATED_EVENT_IDS_SQL = f"""
SELECT event_id, count(*) AS row_count, count(DISTINCT ingest_no) AS delivery_count,
       count(DISTINCT row(event_ts, source, message, payload.sku, payload.amount)) AS variant_count,
       count(DISTINCT dt) AS date_count, {sql.to_utc_timestamp("min(arrived_at)")} AS first_arrived_at,
       {sql.to_utc_timestamp("max(arrived_at)")} AS last_arrived_at
FROM {sql.EVENTS} WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""


def parse_blob_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``key=value`` pairs from event free text and aggregate them by message and key."""
    return free_text.extract_key_value_pairs(table(spark, data_dir, "app_events"))


PARSE_BLOB_PAIRS_SQL = r"""
WITH tokens AS (
    SELECT message, unnest(regexp_split_to_array(raw_blob, '[ \t\n\r\f\v]+')) AS token
    FROM app_events
),
pairs AS (
    SELECT message, split_part(token, '=', 1) AS pair_key, token[strpos(token, '=') + 1:] AS value,
           CASE WHEN regexp_full_match(value, '-?[0-9]{1,9}') THEN CAST(value AS BIGINT)
           END AS number
    FROM tokens WHERE regexp_matches(token, '^[a-z_]+=.')
)
SELECT message, pair_key, count(*) AS pair_count, count(DISTINCT value) AS distinct_values,
       count(number) AS integer_count, min(number) AS min_value, max(number) AS max_value,
       CAST(sum(number) AS BIGINT) AS sum_value
FROM pairs GROUP BY message, pair_key
"""


def mine_blob_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring patterns from event free text and count them per source."""
    return free_text.mine_patterns(table(spark, data_dir, "app_events"))


def audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploads against lines and notifications for truncation or missing notifications."""
    tables = (
        table(spark, data_dir, name)
        for name in ("uploads", "event_lines", "object_notices")
    )
    return uploads.audit_uploads(*tables, BUCKET)


AUDIT_UPLOADS_SQL = f"""
SELECT upload_id, object_key, count(line) AS line_count,
       CAST(coalesce(sum(strlen(line) + 1), 0) AS BIGINT) AS byte_count,
       byte_count = size_bytes AS complete,
       (SELECT count(DISTINCT notice_id) FROM {sql.OBJECT_CREATED_NOTIFICATIONS} n
        WHERE n.upload_id = u.upload_id) AS notice_count,
       upload_id IN (SELECT upload_id FROM {sql.LATEST_UPLOADS}) AS is_current
FROM uploads u LEFT JOIN event_lines USING (upload_id) GROUP BY upload_id, object_key, size_bytes
"""


def diff_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines kept, added and removed each time a raw file was overwritten."""
    lines = table(spark, data_dir, "event_lines")
    return uploads.diff_reuploads(table(spark, data_dir, "uploads"), lines)


DIFF_REUPLOADS_SQL = """
WITH replacements AS (
    SELECT upload_id, object_key,
           lag(upload_id) OVER (PARTITION BY object_key ORDER BY uploaded_at, upload_id)
               AS previous_upload_id
    FROM uploads QUALIFY previous_upload_id IS NOT NULL
),
texts AS (
    SELECT r.upload_id, r.object_key, r.previous_upload_id,
           count(*) FILTER (l.upload_id = r.upload_id) AS n,
           count(*) FILTER (l.upload_id = r.previous_upload_id) AS p
    FROM (SELECT *, unnest([upload_id, previous_upload_id]) AS side FROM replacements) r
    LEFT JOIN event_lines l ON l.upload_id = r.side
    GROUP BY r.upload_id, r.object_key, r.previous_upload_id, l.line
)
SELECT upload_id, object_key, previous_upload_id, CAST(sum(least(n, p)) AS BIGINT) AS lines_kept,
       CAST(sum(greatest(n - p, 0)) AS BIGINT) AS lines_added,
       CAST(sum(greatest(p - n, 0)) AS BIGINT) AS lines_removed
FROM texts GROUP BY ALL
"""


def reconcile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile zone row counts where staging lags raw and curated lags staging by a week."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    all_uploads = table(spark, data_dir, "uploads")
    uploaded_at = col("uploaded_at")
    staging_cutoff = CUTOFF + datetime.timedelta(weeks=1)

    def land_uploads(key: str, condition: Column) -> None:
        write_lines(
            uploads.join_upload_lines(lines, all_uploads.filter(condition)),
            lake.raw_key(key),
        )

    land_uploads("curated", uploaded_at < CUTOFF)
    with suppress(NoInputError):
        refresh.stage(spark, lake.raw, lake.staging, declared=EVENT_TIME_FIELD)
        refresh.curate(spark, lake.staging, lake.curated)
    land_uploads("staged", (uploaded_at >= CUTOFF) & (uploaded_at < staging_cutoff))
    with suppress(NoInputError):
        refresh.stage(spark, lake.raw, lake.staging, declared=EVENT_TIME_FIELD)
    land_uploads("landed", uploaded_at >= staging_cutoff)
    return validation.reconcile(spark, lake, EVENT_TIME_FIELD)


RECONCILE_ZONES_SQL = f"""
SELECT dt, source, count(*) AS raw_rows,
       count(*) FILTER (uploaded_at < TIMESTAMPTZ '2025-02-22 00:00:00+00') AS staging_rows,
       count(*) FILTER (uploaded_at < {sql.CUTOFF}) AS curated_rows,
       CASE WHEN raw_rows <> staging_rows THEN 'staging_behind'
            WHEN staging_rows <> curated_rows THEN 'curated_behind' ELSE 'ok' END AS status
FROM {sql.EVENT_LINES} JOIN uploads USING (upload_id) GROUP BY dt, source
"""
