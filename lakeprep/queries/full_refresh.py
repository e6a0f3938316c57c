"""Full refreshes of the staging and curated zones for each dataset type."""

import datetime
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from lakeprep.functions.columns import parse_double
from lakeprep.functions.dates import parse_iso_date
from lakeprep.functions.schemas import conform_to_schema
from lakeprep.operators.parsing import parse_lines
from lakeprep.operators.staging import EVENT_TIME_FIELD
from lakeprep.operators.uploads import (
    get_first_uploads,
    get_latest_uploads,
    join_upload_lines,
)
from lakeprep.plans import publishing, refresh
from lakeprep.plans.feeds import read_feed_summaries, refresh_feeds
from lakeprep.plans.lake import Lake
from lakeprep.queries import sql
from lakeprep.queries.ingestion import ARRAY_OBJECTS_SQL
from lakeprep.queries.inputs import (
    RUN_DATE,
    is_before_cutoff,
    create_scratch_database,
    create_scratch_lake,
    staged,
    table,
)
from lakeprep.session import SPARK_ERRORS
from lakeprep.sources.raw import to_json_lines, write_lines, write_raw
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zones import read_with_schema, read_zone, write_zone
from lakeprep.vocabulary import CORRUPT_RECORD

CURATED_EVENTS_SCHEMA = (
    "dt date, source string, row_count bigint, distinct_event_id bigint"
)
CURATED_RECORDS_SCHEMA = (
    "dt date, name string, fall string, row_count bigint, distinct_id bigint"
)
STAGED_EVENT_LINES_SCHEMA = f"""event_id string, event_ts string, source string, message string,
    payload struct<region: string, sku: string, amount: variant, tags: array<string>,
                   nested: struct<note: string>>,
    raw_blob string, {CORRUPT_RECORD} string, dt date"""


def stage_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw event lines partitioned by ``timestamp`` date, keeping malformed records."""
    lake = create_scratch_lake(spark)
    write_lines(table(spark, data_dir, "event_lines"), lake.raw_key("events"))
    refresh.stage(spark, lake.raw, lake.staging, declared=EVENT_TIME_FIELD)
    return read_with_schema(spark, lake.staging, STAGED_EVENT_LINES_SCHEMA).select(
        "event_id",
        "event_ts",
        "source",
        "message",
        "payload.region",
        "payload.sku",
        parse_double(col("payload.amount")).alias("amount"),
        array_size("payload.tags").alias("tag_count"),
        "payload.nested.note",
        "raw_blob",
        col(CORRUPT_RECORD).alias("corrupt_record"),
        "dt",
    )


STAGE_EVENT_LINES_SQL = f"""
SELECT event_id, event_ts, source, message, doc ->> '$.payload.region' AS region,
       doc ->> '$.payload.sku' AS sku, amount,
       CASE WHEN json_type(doc, '$.payload.tags') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.payload.tags') AS INTEGER) END AS tag_count,
       doc ->> '$.payload.nested.note' AS note, doc ->> '$.raw_blob' AS raw_blob, corrupt_record, dt
FROM {sql.EVENT_LINES}
"""


def stage_yearly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage records that have no timestamp, deriving the partition date from ``year``."""
    schema = """ingest_no bigint, id string, name string, fall string, year string, mass string,
        site struct<lat: double>, dt date"""
    records = conform_to_schema(
        _land_and_stage(table(spark, data_dir, "yearly_records")), schema
    )
    return records.select(
        "ingest_no", "id", "name", "fall", "year", "mass", "site.lat", "dt"
    )


STAGE_YEARLY_RECORDS_SQL = f"""
SELECT ingest_no, id, name, fall, "year", mass, site.lat, dt FROM {sql.RECORDS}
"""


def stage_undated_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage undated rows on two consecutive run dates; the second run overwrites the first."""
    run_dates = (RUN_DATE - datetime.timedelta(days=1), RUN_DATE)
    stock = _land_and_stage(table(spark, data_dir, "stock_counts"), run_dates)
    return conform_to_schema(
        stock, "sku string, source string, region string, on_hand bigint, dt date"
    )


STAGE_UNDATED_STOCK_SQL = """
SELECT sku, source, region, on_hand, DATE '2025-03-01' AS dt FROM stock_counts
"""


def stage_epoch_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage pings by ``event_ts`` (epoch seconds), which takes precedence over ``timestamp``."""
    schema = "id bigint, event_ts bigint, timestamp string, source string, message string, dt date"
    return conform_to_schema(
        _land_and_stage(table(spark, data_dir, "gateway_pings")), schema
    )


STAGE_EPOCH_PINGS_SQL = f"""
SELECT id, event_ts, "timestamp", source, message, {sql.epoch_to_date("event_ts")} AS dt
FROM gateway_pings
"""


def curate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged events into row and distinct event counts per date and source."""
    return conform_to_schema(
        _store_and_curate(staged(spark, data_dir)), CURATED_EVENTS_SCHEMA
    )


CURATE_EVENTS_SQL = sql.curated(sql.EVENTS)


def curate_yearly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged records into row and distinct ID counts per date, name and ``fall``."""
    return conform_to_schema(
        _store_and_curate(staged(spark, data_dir, "yearly_records")),
        CURATED_RECORDS_SCHEMA,
    )


CURATE_YEARLY_RECORDS_SQL = f"""
SELECT dt, name, fall, count(*) AS row_count, count(DISTINCT id) AS distinct_id
FROM {sql.RECORDS} GROUP BY dt, name, fall
"""


def curate_undated_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a dataset with no ID column into row counts only."""
    curated = _store_and_curate(staged(spark, data_dir, "stock_counts"))
    return curated.select("dt", *curated.drop("dt").columns)


CURATE_UNDATED_STOCK_SQL = """
SELECT DATE '2025-03-01' AS dt, source, count(*) AS row_count FROM stock_counts GROUP BY source
"""


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage, curate and register the event lines, and read the curated table by name."""
    lake = create_scratch_lake(spark)
    database = create_scratch_database(spark, lake)
    lines = table(spark, data_dir, "event_lines")
    refresh.refresh_lake(
        spark, lake, lines, database=database, declared=EVENT_TIME_FIELD
    )
    return _conform_curated(spark.table(f"{database}.curated"), CURATED_EVENTS_SCHEMA)


REFRESH_LAKE_SQL = sql.curated(sql.EVENT_LINES)


def refresh_lake_from_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from downloaded JSON arrays, deriving partition dates from ``year``."""
    lake = create_scratch_lake(spark)
    database = create_scratch_database(spark, lake)
    json_arrays = table(spark, data_dir, "record_arrays")
    lines = refresh.lines_from_arrays(json_arrays, lake.folder("quarantine"))
    refresh.refresh_lake(spark, lake, lines, key="records", database=database)
    return _conform_curated(spark.table(f"{database}.curated"), CURATED_RECORDS_SCHEMA)


REFRESH_LAKE_FROM_ARRAYS_SQL = f"""
SELECT {sql.year_to_date("(doc ->> '$.year')")} AS dt, doc ->> '$.name' AS name,
       doc ->> '$.fall' AS fall, count(*) AS row_count,
       count(DISTINCT doc ->> '$.id') AS distinct_id
FROM ({ARRAY_OBJECTS_SQL}) GROUP BY ALL
"""


def refresh_mixed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from a raw zone that mixes events and records; the event rules apply to both."""
    lake = create_scratch_lake(spark)
    write_lines(table(spark, data_dir, "event_lines"), lake.raw_key("events"))
    write_raw(table(spark, data_dir, "yearly_records"), lake.raw_key("records"))
    refresh.refresh_lake(spark, lake)
    schema = """dt date, source string, name string, fall string, row_count bigint,
        distinct_event_id bigint"""
    return _conform_curated(read_zone(spark, lake.curated), schema)


REFRESH_MIXED_ZONE_SQL = f"""
SELECT dt, source, name, fall, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id
FROM (
    SELECT dt, source, event_id FROM {sql.EVENT_LINES}
    UNION ALL BY NAME SELECT name, fall FROM yearly_records
)
GROUP BY dt, source, name, fall
"""


def refresh_after_reupload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from each object key's first upload, then again after the latest overwrites it."""
    lake = create_scratch_lake(spark)
    database = create_scratch_database(spark, lake)
    uploads = table(spark, data_dir, "uploads")
    lines = table(spark, data_dir, "event_lines")
    first_uploads = get_first_uploads(uploads)
    latest_uploads = get_latest_uploads(uploads)
    for batch in (
        first_uploads,
        latest_uploads.join(first_uploads, "upload_id", "left_anti"),
    ):
        refresh.land_uploads(lines, batch, lake.raw)
        refresh.refresh_lake(spark, lake, database=database, declared=EVENT_TIME_FIELD)
    return _conform_curated(spark.table(f"{database}.curated"), CURATED_EVENTS_SCHEMA)


REFRESH_AFTER_REUPLOAD_SQL = sql.curated(
    f"{sql.EVENT_LINES} JOIN {sql.LATEST_UPLOADS} USING (upload_id)"
)


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after staging, then resume it, reporting both zones' row counts each time."""
    lake = create_scratch_lake(spark)
    events = table(spark, data_dir, "app_events")
    initial_events = events.filter(is_before_cutoff())
    if not initial_events.isEmpty():
        refresh.refresh_lake(
            spark, lake, to_json_lines(initial_events), schema=events.schema
        )
    try:
        refresh.refresh_lake(
            spark,
            lake,
            to_json_lines(events),
            schema=events.schema,
            should_stop=lambda step: step == "curate",
        )
    except refresh.RefreshFailed as exc:
        if exc.step != "curate":
            raise
        remaining_steps = exc.remaining
    stopped_counts = materialize(
        _count_rows_per_date(spark, lake, "stopped"), "stopped"
    )
    refresh.refresh_lake(spark, lake, steps=remaining_steps)
    return stopped_counts.union(_count_rows_per_date(spark, lake, "resumed"))


RESUME_STOPPED_REFRESH_SQL = f"""
SELECT phase, dt, count(*) AS staging_rows,
       count(*) FILTER (phase = 'resumed' OR arrived_at < {sql.CUTOFF}) AS curated_rows
FROM (SELECT dt, arrived_at, unnest(['stopped', 'resumed']) AS phase FROM {sql.EVENTS})
GROUP BY phase, dt
"""


def publish_audited_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pre-cutoff lines, fail a full refresh during staging, then publish all lines.

    Return each run's audit counts with the row totals of both published tables after that run.
    """
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    database = create_scratch_database(spark, lake)

    def publish(source_df: DataFrame, **options) -> None:
        publishing.publish_refresh(
            spark,
            lake,
            database,
            source_df,
            declared=EVENT_TIME_FIELD,
            allow_empty=True,
            **options,
        )

    def snapshot_counts(run_no: int) -> DataFrame:
        totals_sql = f"""SELECT {run_no} AS run_no,
            (SELECT count(*) FROM {database}.staging) AS staging_rows,
            (SELECT coalesce(sum(row_count), 0) FROM {database}.curated) AS curated_rows"""
        return materialize(spark.sql(totals_sql), "served")

    publish(
        join_upload_lines(
            lines,
            table(spark, data_dir, "uploads").filter(is_before_cutoff("uploaded_at")),
        )
    )
    snapshots = [snapshot_counts(1)]
    # Force the second run's write to fail on rows with the latest date or a null date.
    max_date_df = parse_lines(lines, EVENT_TIME_FIELD).agg(
        F.max(parse_iso_date(col("timestamp")))
    )
    with suppress(*SPARK_ERRORS):
        publish(lines, require=col("dt") < max_date_df.first()[0])
    snapshots.append(snapshot_counts(2))
    publish(lines)
    runs = publishing.read_runs(spark, lake).drop("curated_rows", "error")
    return runs.join(
        reduce(DataFrame.union, [*snapshots, snapshot_counts(3)]), "run_no"
    )


PUBLISH_AUDITED_REFRESH_SQL = rf"""
WITH judged AS (
    SELECT upload_id, CASE WHEN doc IS NULL THEN 'corrupt' WHEN dt IS NULL THEN 'undated'
                           ELSE 'dated' END AS fate
    FROM {sql.EVENT_LINES}
    UNION ALL SELECT upload_id, 'blank' FROM event_lines WHERE NOT regexp_matches(line, '[^ \t]')
), counted AS (
    SELECT run_no, count(fate) AS landed_lines, count(*) FILTER (fate = 'blank') AS blank_lines,
           count(*) FILTER (fate = 'corrupt') AS corrupt_rows,
           count(*) FILTER (fate = 'undated') AS undated_rows,
           count(*) FILTER (fate = 'dated') AS dated_rows,
           landed_lines - blank_lines AS staging_rows, staging_rows AS curated_rows
    FROM (VALUES (1), (3)) AS runs(run_no) LEFT JOIN (
        SELECT 3 AS run_no, fate FROM judged UNION ALL
        SELECT 1, fate FROM judged JOIN uploads USING (upload_id) WHERE uploaded_at < {sql.CUTOFF}
    ) USING (run_no)
    GROUP BY run_no
)
SELECT run_no, 'published' AS status, * EXCLUDE (run_no) FROM counted
UNION ALL BY NAME
SELECT 2 AS run_no, 'failed' AS status, staging_rows, curated_rows
FROM counted WHERE counted.run_no = 1
"""


def refresh_each_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and curate each feed according to its own schema, and return all feed summaries."""
    lake = create_scratch_lake(spark)
    refresh_feeds(table(spark, data_dir, "feed_lines"), lake, RUN_DATE)
    return read_feed_summaries(spark, lake)


REFRESH_EACH_FEED_SQL = f"""
WITH lines AS {sql.parse_json_lines("feed_lines")},
feed_keys AS (
    SELECT feed, list(DISTINCT key) AS keys
    FROM (SELECT feed, unnest(json_keys(doc)) AS key FROM lines) GROUP BY feed
),
ruled AS (
    SELECT feed, doc,
           coalesce([k FOR k IN ['event_ts', 'timestamp', 'year'] IF list_contains(keys, k)][1],
                    'run_date') AS time_rule,
           [k FOR k IN ['event_id', 'id'] IF list_contains(keys, k)][1] AS id_key
    FROM lines LEFT JOIN feed_keys USING (feed)
),
timed AS (
    SELECT *, doc ->> time_rule AS time_text,
           bool_and(coalesce(json_type(doc, time_rule), 'NULL')
                    IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
               OVER (PARTITION BY feed) AS all_numbers
    FROM ruled
)
SELECT feed, time_rule,
       CASE WHEN time_rule = 'run_date' THEN DATE '2025-03-01'
            WHEN time_rule = 'year' THEN {sql.year_to_date("time_text")}
            WHEN all_numbers THEN {sql.epoch_to_date("TRY_CAST(time_text AS DOUBLE)")}
            ELSE {sql.iso_date("time_text")} END AS dt,
       doc ->> '$.source' AS source, doc ->> '$.name' AS name, doc ->> '$.fall' AS fall,
       count(*) AS row_count,
       CASE WHEN count(id_key) > 0 THEN count(DISTINCT doc ->> id_key) END AS distinct_count
FROM timed GROUP BY ALL
"""


def _land_and_stage(
    df: DataFrame, run_dates: tuple[datetime.date, ...] = (RUN_DATE,)
) -> DataFrame:
    spark = df.sparkSession
    lake = create_scratch_lake(spark)
    write_raw(df, lake.raw_key("rows"))
    for run_date in run_dates:
        refresh.stage(spark, lake.raw, lake.staging, run_date)
    return read_zone(spark, lake.staging)


def _store_and_curate(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    lake = create_scratch_lake(spark)
    write_zone(df, lake.staging)
    refresh.curate(spark, lake.staging, lake.curated)
    return read_zone(spark, lake.curated)


def _conform_curated(curated: DataFrame, schema: str) -> DataFrame:
    """Conform the summary to ``schema``; the distinct count is 0 if no line had the ID field."""
    conformed = conform_to_schema(curated, schema)
    return conformed.fillna(0, conformed.columns[-1])


def _count_rows_per_date(spark: SparkSession, lake: Lake, phase: str) -> DataFrame:
    staging_df = read_zone(spark, lake.staging).select("dt", lit(1).alias("staged"))
    curated_df = read_zone(spark, lake.curated, CURATED_EVENTS_SCHEMA).select(
        "dt", "row_count"
    )
    return (
        staging_df.unionByName(curated_df, allowMissingColumns=True)
        .groupBy(lit(phase).alias("phase"), "dt")
        .agg(
            count("staged").alias("staging_rows"),
            coalesce(F.sum("row_count"), lit(0)).alias("curated_rows"),
        )
    )
