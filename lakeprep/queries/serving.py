"""Jobs that register zones as catalog tables, query them and export results downstream."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from lakeprep.functions.json_text import to_json_text
from lakeprep.operators import serving
from lakeprep.operators.curation import summarize
from lakeprep.operators.sampling import sample_by_key
from lakeprep.operators.skew import join_lookup
from lakeprep.operators.staging import EVENT_TIME_FIELD
from lakeprep.operators.uploads import (
    get_first_uploads,
    get_latest_uploads,
    join_upload_lines,
)
from lakeprep.plans import feeds, handoffs, lookups, refresh
from lakeprep.plans.lake import Lake
from lakeprep.plans.serving import export_query, run_statements
from lakeprep.queries import sql
from lakeprep.queries.inputs import (
    is_before_cutoff,
    iter_monthly_loads,
    create_scratch_database,
    create_scratch_lake,
    staged,
    table,
)
from lakeprep.session import settings, run_concurrently
from lakeprep.sources import catalog
from lakeprep.sources.exports import read_csv, write_csv
from lakeprep.sources.loads import append_load
from lakeprep.sources.raw import write_lines
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zones import WRITE_SETTINGS, cluster_by, read_zone, write_zone

EXPORTED_WEEK = (datetime.date(2025, 1, 13), datetime.date(2025, 1, 19))

# Typical ad hoc analyst queries, in Spark SQL.
ANALYST_STATEMENTS = {
    "tables": "SHOW TABLES",
    "monthly_volumes": """
        SELECT trunc(dt, 'month') AS month, source, sum(row_count) AS row_count
        FROM curated_events GROUP BY ALL""",
    "negative_amounts": """
        SELECT dt, event_id, source, payload FROM staging_events WHERE payload.amount < 0""",
    "undated_share": """
        SELECT source, count_if(dt IS NULL) / count(*) AS share
        FROM staging_events GROUP BY source""",
    "falls_by_century": """
        SELECT year(dt) div 100 * 100 AS century, fall, sum(row_count) AS row_count
        FROM curated_records GROUP BY ALL""",
    "kinds_by_hemisphere": """
        SELECT kind, site.lat >= 0 AS northern, count(DISTINCT id) AS entries
        FROM staging_records GROUP BY ALL""",
}


def register_zone_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging partitions in the catalog before and after the zone is overwritten."""
    lake = create_scratch_lake(spark)
    table_name = f"{create_scratch_database(spark, lake)}.staging"
    events = staged(spark, data_dir)
    event_date = col("dt")
    snapshots = (
        events.filter(is_before_cutoff()),
        events.filter(event_date.isNull() | (event_date >= serving.DEFAULT_SINCE)),
    )
    listings = []
    for round_no, snapshot in enumerate(snapshots, start=1):
        write_zone(snapshot, lake.staging)
        catalog.register_table(spark, table_name, lake.staging)
        counts = spark.table(table_name).groupBy("dt").count()
        partitions = join_lookup(
            catalog.list_partitions(spark, table_name), counts, ["dt"], "left"
        ).select(
            lit(round_no).alias("round_no"),
            "dt",
            coalesce("count", lit(0)).alias("row_count"),
        )
        listings.append(materialize(partitions, "partitions"))
    return listings[0].union(listings[1])


REGISTER_ZONE_PARTITIONS_SQL = f"""
WITH events AS {sql.EVENTS}
SELECT 1 AS round_no, dt, count(*) AS row_count
FROM events WHERE arrived_at < {sql.CUTOFF} GROUP BY dt
UNION ALL
SELECT 2, dt, count(*) FROM events WHERE dt IS NULL OR dt >= DATE '2025-01-01' GROUP BY dt
"""


def list_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the event and stock zones and list their tables with row and partition counts."""
    _, database = _build_and_register_tables(
        spark, data_dir, events="app_events", stock="stock_counts"
    )
    return catalog.get_table_stats(spark, database)


LIST_LAKE_TABLES_SQL = f"""
WITH staging_events AS (SELECT dt, source FROM {sql.EVENTS}),
staging_stock AS (SELECT DATE '2025-03-01' AS dt, source FROM stock_counts),
zones AS (
    SELECT 'staging_events' AS table_name, dt FROM staging_events
    UNION ALL SELECT 'curated_events', dt FROM (SELECT DISTINCT * FROM staging_events)
    UNION ALL SELECT 'staging_stock', dt FROM staging_stock
    UNION ALL SELECT 'curated_stock', dt FROM (SELECT DISTINCT * FROM staging_stock)
)
SELECT table_name, count(*) AS row_count, count(DISTINCT [dt]) AS partition_count
FROM zones GROUP BY table_name
"""


def latest_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 rows of daily source volumes from the registered curated table."""
    _, database = _build_and_register_curated(spark, data_dir)
    return serving.latest_volumes(spark.table(f"{database}.curated"))


LATEST_DAILY_VOLUMES_SQL = f"""
SELECT dt, source, count(*) AS row_count FROM {sql.EVENTS}
WHERE dt >= DATE '2025-01-01' GROUP BY dt, source
ORDER BY dt DESC, row_count DESC, source NULLS LAST LIMIT 100
"""


def export_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered curated table for daily volumes since 2025 and export them as CSV."""
    lake, database = _build_and_register_curated(spark, data_dir)
    statement = "SELECT dt, source, row_count FROM curated WHERE dt >= :since"
    path = lake.result("daily_volumes")
    return export_query(
        spark, statement, path, database, {"since": serving.DEFAULT_SINCE}
    )


EXPORT_DAILY_VOLUMES_SQL = f"""
SELECT dt, source, count(*) AS row_count FROM {sql.EVENTS}
WHERE dt >= DATE '2025-01-01' GROUP BY dt, source
"""


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 arbitrary rows from the registered staging table, with the payload flattened."""
    lake = create_scratch_lake(spark)
    table_name = f"{create_scratch_database(spark, lake)}.staging"
    write_zone(staged(spark, data_dir), lake.staging)
    catalog.register_table(spark, table_name, lake.staging)
    flat_events = spark.table(table_name).select(
        "ingest_no",
        "arrived_at",
        "event_id",
        "event_ts",
        "source",
        "message",
        "payload.region",
        "payload.sku",
        "payload.amount",
        array_size("payload.tags").alias("tag_count"),
        "payload.nested.note",
        "raw_blob",
        "dt",
    )
    return serving.preview(flat_events)


def run_ad_hoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst SQL statements against the event and record zones and report on each."""
    lake, database = _build_and_register_tables(
        spark, data_dir, events="app_events", records="yearly_records"
    )
    return run_statements(spark, ANALYST_STATEMENTS, lake, database)


def export_staging_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one week of the staging zone as CSV, with the payload serialized to JSON."""
    lake = create_scratch_lake(spark)
    write_zone(staged(spark, data_dir), lake.staging)
    week_events = read_zone(spark, lake.staging).filter(
        col("dt").between(*EXPORTED_WEEK)
    )
    payload_json = to_json_text(col("payload")).alias("payload_json")
    flat_events = week_events.select(
        "ingest_no", "dt", "event_id", "source", "message", payload_json, "raw_blob"
    )
    path = lake.result("staging_week")
    return read_csv(spark, path, write_csv(flat_events, path))


def export_curated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export curated data for the initial uploads, then only changes from the latest per key."""
    lake = create_scratch_lake(spark)
    uploads = table(spark, data_dir, "uploads")
    lines = table(spark, data_dir, "event_lines")
    declared_schema = f"{EVENT_TIME_FIELD}, source string, event_id string"
    initial_uploads = get_first_uploads(uploads).filter(is_before_cutoff("uploaded_at"))
    for batch in (initial_uploads, get_latest_uploads(uploads)):
        write_lines(join_upload_lines(lines, batch), lake.raw_key("events"))
        refresh.stage(
            spark, lake.raw, lake.staging, declared=declared_schema, allow_empty=True
        )
        refresh.curate(spark, lake.staging, lake.curated)
        changes = handoffs.export_changes(
            spark, lake.curated, lake.result("curated_changes")
        )
    return changes.select("dt", *changes.drop("dt").columns)


EXPORT_CURATED_CHANGES_SQL = f"""
WITH old AS ({sql.curated(f"{sql.EVENT_LINES} JOIN {sql.FIRST_UPLOADS_BEFORE_CUTOFF} USING (upload_id)")}),
new AS ({sql.curated(f"{sql.EVENT_LINES} JOIN {sql.LATEST_UPLOADS} USING (upload_id)")})
SELECT coalesce(old.dt, new.dt) AS dt, coalesce(old.source, new.source) AS source,
       CASE WHEN old.row_count IS NULL THEN 'insert' WHEN new.row_count IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       old.row_count AS old_row_count, new.row_count AS new_row_count,
       old.distinct_event_id AS old_distinct_event_id,
       new.distinct_event_id AS new_distinct_event_id
FROM old FULL JOIN new
    ON old.dt IS NOT DISTINCT FROM new.dt AND old.source IS NOT DISTINCT FROM new.source
WHERE old.row_count IS DISTINCT FROM new.row_count
   OR old.distinct_event_id IS DISTINCT FROM new.distinct_event_id
"""


def lookup_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all staged rows for each erasure request in a zone clustered by event id."""
    lake = create_scratch_lake(spark)
    cluster_by(spark, lake.staging, "event_id")
    for load_id, batch in iter_monthly_loads(staged(spark, data_dir), "arrived_at"):
        append_load(batch, lake.staging, load_id)
    requests = table(spark, data_dir, "erasure_requests").select(
        "request_id", "event_id"
    )
    fields = "ingest_no event_ts source message raw_blob payload.sku payload.amount dt".split()
    return lookups.look_up(requests.distinct(), lake.staging).select(
        "request_id",
        "event_id",
        col("row").isNotNull().alias("found"),
        *(f"row.{name}" for name in fields),
    )


LOOKUP_EVENTS_BY_ID_SQL = f"""
SELECT request_id, asked.event_id, ingest_no IS NOT NULL AS found, ingest_no, event_ts, source,
       message, raw_blob, payload.sku, payload.amount, dt
FROM (SELECT DISTINCT request_id, event_id FROM erasure_requests) AS asked
LEFT JOIN {sql.EVENTS} AS events ON nullif(asked.event_id, '') = events.event_id
"""


def flatten_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as a flat, typed table for reporting tools."""
    path = create_scratch_lake(spark).folder("flat_events")
    write_zone(serving.flatten_events(table(spark, data_dir, "app_events")), path)
    return read_zone(spark, path)


FLATTEN_EVENT_TABLE_SQL = f"""
SELECT ingest_no, event_id, event_time, source, message, payload.region, payload.sku,
       payload.amount AS amount, payload.nested.note,
       coalesce(list_contains(payload.tags, 'trial'), false) AS is_trial,
       coalesce(list_contains(payload.tags, 'vip'), false) AS is_vip,
       coalesce(list_contains(payload.tags, 'repeat'), false) AS is_repeat,
       coalesce(list_contains(payload.tags, 'new'), false) AS is_new, dt
FROM {sql.EVENTS}
"""


def unnest_feeds_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed as flat tables, with a child table per array, and return all their values."""
    lake = create_scratch_lake(spark)
    tables = feeds.unnest_feeds(
        table(spark, data_dir, "feed_lines"), lake.folder("tables")
    )
    return feeds.export_cells(spark, tables, lake.folder("cells"))


UNNEST_FEEDS_TO_TABLES_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT feed, line_id, '' AS table_path, CAST(NULL AS VARCHAR) AS path,
           CAST(NULL AS VARCHAR) AS positions, doc AS value
    FROM {sql.parse_json_lines("feed_lines")} WHERE doc IS NOT NULL
    UNION ALL
    SELECT feed, line_id, if(key IS NULL, path || '[]', table_path),
           if(key IS NULL, path || '[]', concat_ws('.', path, key)),
           if(key IS NULL, concat_ws('.', positions, place - 1), positions), child
    FROM (
        SELECT *, unnest(keys) AS key, unnest(children) AS child,
               generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_keys(value) AS keys,
                   if(json_type(value) = 'OBJECT', json_extract(value, '$.*'),
                      json_extract(value, '$[*]')) AS children
            FROM nodes
        )
    )
)
SELECT feed, line_id, table_path, path, coalesce(positions, '') AS positions,
       CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END AS text_value,
       CASE WHEN kind NOT IN ('VARCHAR', 'BOOLEAN') THEN CAST(value AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'BOOLEAN' THEN CAST(value AS BOOLEAN) END AS boolean_value
FROM (SELECT *, json_type(value) AS kind FROM nodes)
WHERE kind NOT IN ('NULL', 'OBJECT', 'ARRAY')
"""


def sample_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for a deterministic 1% sample of event ids."""
    events = table(spark, data_dir, "app_events")
    return sample_by_key(
        events.select("ingest_no", "event_id", "event_ts", "source", "message")
    )


def _build_and_register_tables(
    spark: SparkSession, data_dir: str, **datasets: str
) -> tuple[Lake, str]:
    """Stage, curate and register landing tables in one new database, under the given names."""
    root_lake = create_scratch_lake(spark)
    database = create_scratch_database(spark, root_lake)

    def build_and_register(dataset: str) -> None:
        lake = Lake(root_lake.folder(dataset))
        write_zone(staged(spark, data_dir, datasets[dataset]), lake.staging)
        refresh.curate(spark, lake.staging, lake.curated)
        refresh.register(spark, lake, database, dataset)

    with settings(spark, WRITE_SETTINGS):
        run_concurrently(spark, build_and_register, datasets)
    return root_lake, database


def _build_and_register_curated(spark: SparkSession, data_dir: str) -> tuple[Lake, str]:
    """Write the daily event summary and register it as ``curated`` in a new database."""
    lake = create_scratch_lake(spark)
    database = create_scratch_database(spark, lake)
    write_zone(summarize(staged(spark, data_dir)), lake.curated)
    catalog.register_table(spark, f"{database}.curated", lake.curated)
    return lake, database
