"""Incremental load and table maintenance queries."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    when,
)

from lakeprep.functions.columns import parse_double
from lakeprep.functions.dates import (
    parse_iso_date,
    month_start,
    parse_fallback_date,
    week_start,
)
from lakeprep.operators.skew import join_lookup
from lakeprep.operators.uploads import get_first_uploads, get_latest_uploads
from lakeprep.plans import (
    distinct_counts,
    increments,
    maintenance,
    refresh,
    sync,
    warehouse,
)
from lakeprep.plans.lake import Lake
from lakeprep.queries import sql
from lakeprep.queries.inputs import (
    LAST_DAY,
    RUN_DATE,
    is_before_cutoff,
    iter_monthly_loads,
    create_scratch_database,
    create_scratch_lake,
    staged,
    table,
)
from lakeprep.sources.loads import append_load
from lakeprep.sources.raw import to_json_lines, file_name, write_files
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zones import (
    cluster_by,
    create_empty_df,
    is_in_dates,
    read_with_schema,
    read_zone,
    write_zone,
)
from lakeprep.vocabulary import LOAD_ID, RAW_FILE

RETENTION_DAYS = 60
UPSERT_BUCKETS = 4
EXPIRY_REPORT_SCHEMA = """dt date, expired boolean, rows_before bigint, rows_after bigint,
    curated_rows bigint"""


def append_drifted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly loads with schema drift, and count non-null values in the added fields."""
    lake = create_scratch_lake(spark)
    lines = table(spark, data_dir, "event_lines")
    for load_id, uploads in iter_monthly_loads(
        table(spark, data_dir, "uploads"), "uploaded_at"
    ):
        increments.append_uploads(lines, uploads, lake.staging, load_id)
    schema = """schema_rev string, retry string, dt date,
        payload struct<amount: variant, currency: string, device: struct<os: string>>"""
    return (
        read_with_schema(spark, lake.staging, schema)
        .groupBy("dt")
        .agg(
            count("*").alias("row_count"),
            count("schema_rev").alias("with_schema_rev"),
            count("retry").alias("with_retry"),
            count("payload.currency").alias("with_currency"),
            count("payload.device.os").alias("with_device_os"),
            F.sum(parse_double(col("payload.amount"))).alias("amount_sum"),
        )
    )


APPEND_DRIFTED_UPLOADS_SQL = f"""
SELECT dt, count(*) AS row_count, count(doc ->> '$.schema_rev') AS with_schema_rev,
       count(doc ->> '$.retry') AS with_retry, count(doc ->> '$.payload.currency') AS with_currency,
       count(doc ->> '$.payload.device.os') AS with_device_os, sum(amount) AS amount_sum
FROM {sql.EVENT_LINES} JOIN uploads USING (upload_id) GROUP BY dt
"""


def sync_changed_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pre-cutoff raw files, then incrementally sync only new or overwritten files."""
    lake = create_scratch_lake(spark)
    uploads = table(spark, data_dir, "uploads")
    lines = table(spark, data_dir, "event_lines")
    file_name_col = file_name(col("object_key"))
    first_uploads = get_first_uploads(uploads).filter(is_before_cutoff("uploaded_at"))
    latest_uploads = get_latest_uploads(uploads)
    for batch in (
        first_uploads,
        latest_uploads.join(first_uploads, "upload_id", "left_anti"),
    ):
        file_names = batch.select("upload_id", file_name_col.alias(RAW_FILE))
        # Add a blank line to each file so that empty uploads are also written.
        contents = join_lookup(lines, file_names, ["upload_id"]).unionByName(
            file_names, True
        )
        write_files(contents, lake.raw, order="line_no")
        sync_states = sync.sync_raw(spark, lake.raw, lake.staging)

    file_state = lit("kept") if set(sync_states) <= {"kept"} else col("state")
    manifest = sync.read_manifest(spark, lake.staging).join(
        latest_uploads.withColumn(RAW_FILE, file_name_col), RAW_FILE
    )
    manifest = manifest.select(RAW_FILE, "object_key", file_state.alias("file_state"))
    schema = (
        f"{RAW_FILE} string, event_id string, source string, message string, dt date"
    )
    events = join_lookup(
        read_with_schema(spark, lake.staging, schema), manifest, [RAW_FILE]
    )
    return events.select(
        "object_key", "file_state", "event_id", "source", "message", "dt"
    )


SYNC_CHANGED_RAW_FILES_SQL = f"""
SELECT object_key,
       CASE WHEN early.upload_id IS NULL THEN 'new'
            WHEN early.upload_id = lines.upload_id THEN 'kept' ELSE 'replaced' END AS file_state,
       event_id, source, message, dt
FROM {sql.EVENT_LINES} AS lines JOIN {sql.LATEST_UPLOADS} USING (upload_id)
LEFT JOIN {sql.FIRST_UPLOADS_BEFORE_CUTOFF} AS early USING (object_key)
"""


def merge_exact_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge load bitmaps into exact distinct events per source by day, week, month and all time."""
    state = distinct_counts.CountState(create_scratch_lake(spark).folder("counts"))
    for load_id, batch in iter_monthly_loads(staged(spark, data_dir), "arrived_at"):
        distinct_counts.add_load(batch, state, load_id)
    day = col("dt")
    null_date = lit(None).cast("date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": null_date,
    }
    groupings = (
        [lit(period).alias("period"), start.alias("period_start"), "source"]
        for period, start in period_starts.items()
    )
    return reduce(
        DataFrame.union,
        (distinct_counts.roll_up(spark, state, group_cols) for group_cols in groupings),
    )


MERGE_EXACT_DISTINCTS_SQL = f"""
SELECT period, period_start, source, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_event_id
FROM (
    SELECT source, event_id, unnest(['day', 'week', 'month', 'all']) AS period,
           unnest(CAST([dt, date_trunc('week', dt), date_trunc('month', dt), NULL] AS DATE[]))
               AS period_start
    FROM {sql.EVENTS}
)
GROUP BY ALL
"""


def restage_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late arrivals to staging twice to simulate a retry, and report changed partitions."""
    lake = create_scratch_lake(spark)
    events = staged(spark, data_dir)
    write_zone(events.filter(is_before_cutoff()), lake.staging)
    files_before = materialize(
        maintenance.list_data_files(spark, lake.staging), "files"
    )
    for _ in range(2):
        append_load(events.filter(~is_before_cutoff()), lake.staging, "increment")

    files_after = maintenance.list_data_files(spark, lake.staging)
    old_count, new_count = col("old"), col("new")
    return (
        files_before.select("dt", "file", col("rows").alias("old"))
        .unionByName(
            files_after.select("dt", "file", col("rows").alias("new")),
            allowMissingColumns=True,
        )
        .groupBy("dt", "file")
        .agg(F.sum(old_count).alias("old"), F.sum(new_count).alias("new"))
        .groupBy("dt")
        .agg(
            coalesce(F.sum(old_count), lit(0)).alias("rows_before"),
            coalesce(F.sum(when(old_count.isNull(), new_count)), lit(0)).alias(
                "rows_added"
            ),
            F.sum(new_count).alias("row_count"),
            F.max(old_count.isNull() | new_count.isNull()).alias("touched"),
        )
    )


RESTAGE_LATE_DATES_SQL = f"""
SELECT dt, count(*) FILTER (arrived_at < {sql.CUTOFF}) AS rows_before,
       count(*) FILTER (arrived_at >= {sql.CUTOFF}) AS rows_added, count(*) AS row_count,
       bool_or(arrived_at >= {sql.CUTOFF}) AS touched
FROM {sql.EVENTS} GROUP BY dt
"""


def merge_curated_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge post-cutoff events into the curated zone, and report the merge action per group."""
    lake = create_scratch_lake(spark)
    events = staged(spark, data_dir)
    input_cols = ("dt", "source", "event_id")
    for load_id, load_filter in (
        ("first", is_before_cutoff()),
        ("increment", ~is_before_cutoff()),
    ):
        batch = events.filter(load_filter).select(*input_cols)
        increments.merge_increment(batch, lake.staging, lake.curated, load_id)

    is_new = col(LOAD_ID) == "increment"
    action = (
        when(F.min(is_new), "inserted").when(F.max(is_new), "updated").otherwise("kept")
    )
    actions = (
        read_zone(spark, lake.staging)
        .groupBy("dt", "source")
        .agg(action.alias("action"))
    )
    return join_lookup(
        read_zone(spark, lake.curated), actions, ["dt", "source"], "left"
    ).select("dt", "source", "row_count", "distinct_event_id", "action")


MERGE_CURATED_INCREMENT_SQL = f"""
SELECT dt, source, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id,
       CASE WHEN min(arrived_at) >= {sql.CUTOFF} THEN 'inserted'
            WHEN max(arrived_at) < {sql.CUTOFF} THEN 'kept' ELSE 'updated' END AS action
FROM {sql.EVENTS} GROUP BY dt, source
"""


def recurate_lagging_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest events to staging and recompute only the stale curated partitions."""
    lake = create_scratch_lake(spark)
    events = staged(spark, data_dir).select("arrived_at", "event_id", "source", "dt")
    is_initial_load = col("arrived_at") < datetime.datetime.combine(
        LAST_DAY, datetime.time(), datetime.UTC
    )
    write_zone(events.filter(is_initial_load), lake.staging)
    refresh.curate(spark, lake.staging, lake.curated)
    append_load(events.filter(~is_initial_load), lake.staging, "increment")
    recomputed_dates = increments.recurate_lagging(spark, lake.staging, lake.curated)
    return read_zone(spark, lake.curated).select(
        "dt",
        "source",
        "row_count",
        "distinct_event_id",
        is_in_dates(recomputed_dates).alias("redone"),
    )


RECURATE_LAGGING_DATES_SQL = f"""
SELECT dt, source, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id,
       max(max(arrived_at)) OVER (PARTITION BY dt) >= TIMESTAMPTZ '2025-02-28 00:00:00+00' AS redone
FROM {sql.EVENTS} GROUP BY dt, source
"""


def recover_undated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move undated events to their date partitions when ``event_ts`` matches a fallback format."""
    lake = create_scratch_lake(spark)
    write_zone(staged(spark, data_dir), lake.staging)
    event_ts = col("event_ts")
    maintenance.redate_undated(
        spark, lake.staging, parse_fallback_date(event_ts), "recovery"
    )
    is_recovered = col("dt").isNotNull() & parse_iso_date(event_ts).isNull()
    return (
        read_zone(spark, lake.staging)
        .groupBy("dt")
        .agg(
            count("*").alias("row_count"),
            count_if(is_recovered).alias("recovered_rows"),
        )
    )


RECOVER_UNDATED_EVENTS_SQL = rf"""
SELECT coalesce(dt, salvaged) AS dt, count(*) AS row_count,
       count(*) FILTER (dt IS NULL AND salvaged IS NOT NULL) AS recovered_rows
FROM (
    SELECT dt, trim(event_ts, ' ') AS text, CAST(CASE
        WHEN regexp_full_match(text, '\d{{10}}') THEN epoch_ms(TRY_CAST(text AS BIGINT) * 1000)
        WHEN regexp_full_match(text, '\d{{13}}') THEN epoch_ms(TRY_CAST(text AS BIGINT))
        WHEN regexp_full_match(text, '\d\d/\d\d/\d{{4}}') THEN try_strptime(text, '%m/%d/%Y')
    END AS DATE) AS salvaged
    FROM {sql.EVENTS}
)
GROUP BY 1
"""


def upsert_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly loads into a table that holds the latest version of each event."""
    lake = create_scratch_lake(spark)
    current_path = lake.folder("current_events")
    missing_id_path = lake.folder("without_id")
    for load_id, batch in iter_monthly_loads(staged(spark, data_dir), "arrived_at"):
        increments.upsert_latest(
            batch, current_path, missing_id_path, load_id, buckets=UPSERT_BUCKETS
        )
    return read_zone(spark, current_path).select(
        "event_id",
        "ingest_no",
        "arrived_at",
        "event_ts",
        "source",
        "message",
        "payload.amount",
        "dt",
    )


UPSERT_EVENTS_BY_ID_SQL = f"""
SELECT event_id, ingest_no, {sql.to_utc_timestamp("e.arrived_at")} AS arrived_at, event_ts, source, message,
       payload.amount AS amount, dt
FROM {sql.EVENTS} e WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY e.arrived_at DESC, ingest_no DESC) = 1
"""


def track_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two loads of fetched records into an SCD Type 2 history table keyed by ID."""
    history_path = create_scratch_lake(spark).folder("record_history")
    records = table(spark, data_dir, "yearly_records")
    is_initial_load = is_before_cutoff("fetched_at")
    increments.merge_history(records.filter(is_initial_load), history_path, "first")
    increments.merge_history(
        records.filter(~is_initial_load), history_path, "increment"
    )
    return read_zone(spark, history_path).drop("dt")


TRACK_RECORD_HISTORY_SQL = f"""
WITH fetches AS (
    SELECT id, name, fall, "year", mass, {sql.to_utc_timestamp("fetched_at")} AS valid_from
    FROM yearly_records WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY ingest_no DESC) = 1
),
changes AS (
    SELECT * FROM fetches
    QUALIFY lag([name, fall, "year", mass]) OVER (PARTITION BY id ORDER BY valid_from)
            IS DISTINCT FROM [name, fall, "year", mass]
)
SELECT id, CAST(row_number() OVER versions AS INTEGER) AS version_no, name, fall, "year", mass,
       valid_from, lead(valid_from) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY valid_from)
"""


def load_event_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema month by month, replay the last load, and join facts to dimensions."""
    lake = create_scratch_lake(spark)
    event_warehouse = warehouse.Warehouse(lake.folder("star"))
    database = create_scratch_database(spark, lake)
    monthly_batches = [
        batch for _, batch in iter_monthly_loads(staged(spark, data_dir), "arrived_at")
    ]
    for batch in [*monthly_batches, monthly_batches[-1]]:
        warehouse.load_events(batch, event_warehouse)
    warehouse.register_warehouse(spark, event_warehouse, database)
    return warehouse.denormalize_facts(spark, database)


DELIVERED_EVENTS_SQL = f"""
SELECT DISTINCT ingest_no, event_id, dt, payload.amount AS amount, source, message,
       payload.region, payload.sku
FROM {sql.EVENTS}
"""


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by monthly loads, and report statistics per partition."""
    lake = create_scratch_lake(spark)
    for load_id, batch in iter_monthly_loads(staged(spark, data_dir), "arrived_at"):
        append_load(batch, lake.staging, load_id)
    files_before = (
        maintenance.list_data_files(spark, lake.staging).groupBy("dt").count()
    )
    files_before = materialize(
        files_before.withColumnRenamed("count", "files_before"), "files"
    )
    maintenance.compact_zone(spark, lake.staging)

    files_after = maintenance.list_data_files(spark, lake.staging).groupBy("dt").count()
    partition_stats = (
        read_zone(spark, lake.staging)
        .groupBy("dt")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingest_no").alias("distinct_ingest_no"),
            coalesce(F.sum(octet_length("raw_blob")), lit(0)).alias("blob_bytes"),
        )
    )
    report = join_lookup(partition_stats, files_before, ["dt"], "left")
    return join_lookup(
        report, files_after.withColumnRenamed("count", "files_after"), ["dt"]
    )


def erase_requested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events listed in erasure requests, and report remaining counts per date and source."""
    lake = create_scratch_lake(spark)
    group_cols = ["dt", "source"]
    cluster_by(spark, lake.staging, "event_id")
    write_zone(staged(spark, data_dir), lake.staging)
    refresh.curate(spark, lake.staging, lake.curated)

    def count_rows_per_group(alias: str) -> DataFrame:
        return (
            read_zone(spark, lake.staging)
            .groupBy(*group_cols)
            .agg(count("*").alias(alias))
        )

    def list_stored_files() -> DataFrame:
        staging_files, curated_files = (
            maintenance.list_data_files(spark, zone)
            for zone in (lake.staging, lake.curated)
        )
        return staging_files.union(curated_files).select("dt", "file")

    counts_before = materialize(count_rows_per_group("rows_before"), "groups")
    files_before = materialize(list_stored_files(), "files")

    maintenance.erase_events(
        table(spark, data_dir, "erasure_requests"), lake.staging, lake.curated
    )

    changed_files = (
        files_before.union(list_stored_files())
        .groupBy("dt", "file")
        .count()
        .filter("count = 1")
    )
    changed_dates = changed_files.select("dt", lit(True).alias("touched")).distinct()
    report = join_lookup(
        counts_before, count_rows_per_group("staging_rows"), group_cols, "left"
    )
    report = join_lookup(report, read_zone(spark, lake.curated), group_cols, "left")
    report = join_lookup(report, changed_dates, ["dt"], "left")
    rows_erased = (col("rows_before") - col("staging_rows")).alias("rows_erased")
    return report.fillna({"staging_rows": 0, "touched": False}).select(
        *group_cols,
        rows_erased,
        "staging_rows",
        "row_count",
        "distinct_event_id",
        "touched",
    )


ERASE_REQUESTED_EVENTS_SQL = f"""
WITH marked AS (
    SELECT dt, source, event_id,
           coalesce(event_id IN (SELECT event_id FROM erasure_requests WHERE event_id <> ''), false)
               AS erased
    FROM {sql.EVENTS}
), groups AS (
    SELECT dt, source, count(*) FILTER (erased) AS rows_erased,
           count(*) FILTER (NOT erased) AS staging_rows,
           count(DISTINCT event_id) FILTER (NOT erased) AS ids
    FROM marked GROUP BY dt, source
)
SELECT dt, source, rows_erased, staging_rows, nullif(staging_rows, 0) AS row_count,
       CASE WHEN staging_rows > 0 THEN ids END AS distinct_event_id,
       max(rows_erased) OVER (PARTITION BY dt) > 0 AS touched
FROM groups
"""


def expire_old_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staging partitions past the 60-day retention period, keeping their curated counts."""
    lake = Lake(create_scratch_lake(spark).root, managed_staging=True)
    database = create_scratch_database(spark, lake)
    events = table(spark, data_dir, "app_events")
    if events.isEmpty():
        return create_empty_df(spark, EXPIRY_REPORT_SCHEMA)
    refresh.refresh_lake(
        spark, lake, to_json_lines(events), database=database, schema=events.schema
    )
    table_name = f"{database}.staging"
    counts_before = (
        spark.table(table_name).groupBy("dt").agg(count("*").alias("rows_before"))
    )
    counts_before = materialize(counts_before, "dates")

    expired_dates = maintenance.expire_dates(
        spark, table_name, RETENTION_DAYS, RUN_DATE
    )

    counts_after = (
        spark.table(table_name).groupBy("dt").agg(count("*").alias("rows_after"))
    )
    curated_counts = (
        read_zone(spark, lake.curated)
        .groupBy("dt")
        .agg(F.sum("row_count").alias("curated_rows"))
    )
    report = join_lookup(
        join_lookup(counts_before, counts_after, ["dt"], "left"),
        curated_counts,
        ["dt"],
        "left",
    )
    return report.fillna(0).select(
        "dt",
        is_in_dates(expired_dates).alias("expired"),
        "rows_before",
        "rows_after",
        "curated_rows",
    )


EXPIRE_OLD_DATES_SQL = f"""
SELECT dt, coalesce(dt < DATE '2024-12-31', false) AS expired, count(*) AS rows_before,
       count(*) FILTER (dt IS NULL OR dt >= DATE '2024-12-31') AS rows_after,
       count(*) AS curated_rows
FROM {sql.EVENTS} GROUP BY dt
"""
