"""Jobs that ingest data into the raw zone."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    format_string,
    regexp_extract,
)

from lakeprep.operators.drift import draw_drift_flags, inject_drift
from lakeprep.operators.parsing import parse_lines
from lakeprep.plans.lake import Lake
from lakeprep.plans.refresh import lines_from_array_files, lines_from_arrays
from lakeprep.queries.inputs import create_scratch_lake, table
from lakeprep.sources.raw import read_lines, write_files, write_lines, write_raw
from lakeprep.sources.scratch import materialize
from lakeprep.sources.synthetic import generate_events
from lakeprep.vocabulary import RAW_FILE

SEED = 42


def land_events_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as JSON lines to one raw key twice; the second write overwrites the first."""
    events = table(spark, data_dir, "app_events")
    path = create_scratch_lake(spark).raw_key("events")
    write_raw(events, path)
    write_raw(events, path)
    return parse_lines(
        read_lines(spark, path), events.drop("arrived_at").schema
    ).select(
        "ingest_no",
        "event_id",
        "event_ts",
        "source",
        "message",
        col("payload").isNotNull().alias("has_payload"),
        "payload.region",
        "payload.sku",
        "payload.amount",
        array_size("payload.tags").alias("tag_count"),
        "payload.nested.note",
        "raw_blob",
    )


LAND_EVENTS_AS_JSON_SQL = """
SELECT ingest_no, event_id, event_ts, source, message, payload IS NOT NULL AS has_payload,
       payload.region, payload.sku, payload.amount, CAST(len(payload.tags) AS INTEGER) AS tag_count,
       payload.nested.note, raw_blob
FROM app_events
"""


def split_record_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode downloaded JSON arrays into JSON lines, deriving missing ids from array position."""
    lake = create_scratch_lake(spark)
    bodies = table(spark, data_dir, "record_arrays").select("download_id", "body")
    return _land_and_read_records(
        lines_from_arrays(bodies, lake.folder("quarantine")), lake
    )


def split_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split JSON arrays like ``split_record_arrays``, but from files read in byte ranges."""
    lake = create_scratch_lake(spark)
    file_name = format_string("%d.json", "download_id").alias(RAW_FILE)
    bodies = table(spark, data_dir, "record_arrays").select(
        file_name, col("body").alias("line")
    )
    write_files(bodies, lake.folder("downloads"), order=RAW_FILE)
    lines = lines_from_array_files(
        spark, lake.folder("downloads"), lake.folder("quarantine")
    )
    download_id = (
        regexp_extract("file", r"(-?\d+)\.json$", 1).cast("long").alias("download_id")
    )
    return _land_and_read_records(
        lines.select(download_id, col("position").cast("int"), "line"), lake
    )


def _land_and_read_records(lines: DataFrame, lake: Lake) -> DataFrame:
    lines = materialize(lines, "objects")
    write_lines(lines, lake.raw_key("records"))
    schema = "_ingest_id string, id string, name string, fall string, year string, mass string"
    records = parse_lines(lines, schema).withColumnRenamed("_ingest_id", "ingest_id")
    return records.select(
        "download_id", "position", "ingest_id", "id", "name", "fall", "year", "mass"
    )


ARRAY_OBJECTS_SQL = """
SELECT download_id, CAST(generate_subscripts(objects, 1) - 1 AS INTEGER) AS position,
       unnest(objects) AS doc
FROM (
    SELECT download_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
                        THEN json_extract(body, '$[*]') END END AS objects
    FROM record_arrays
)
WHERE list_bool_and([coalesce(json_type(o), '') = 'OBJECT' FOR o IN objects])
"""

SPLIT_RECORD_ARRAYS_SQL = f"""
SELECT download_id, position,
       CASE WHEN list_contains(json_keys(doc), '_ingest_id') THEN doc ->> '$._ingest_id'
            ELSE printf('nasa-%05d', position) END AS ingest_id,
       doc ->> '$.id' AS id, doc ->> '$.name' AS name, doc ->> '$.fall' AS fall,
       doc ->> '$.year' AS "year", doc ->> '$.mass' AS mass
FROM ({ARRAY_OBJECTS_SQL})
"""

SPLIT_ARRAY_FILES_SQL = SPLIT_RECORD_ARRAYS_SQL


def generate_synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one synthetic event per ``app_events`` row, dated January through February 2025."""
    events = generate_events(
        spark,
        table(spark, data_dir, "app_events").count(),
        seed=SEED,
        start=datetime.datetime(2025, 1, 1),
        end=datetime.datetime(2025, 2, 28, 23, 59, 59),
    )
    path = create_scratch_lake(spark).raw_key("events")
    write_raw(events, path)
    return parse_lines(read_lines(spark, path), events.schema.toNullable()).select(
        "event_id",
        "timestamp",
        "source",
        "message",
        "payload.region",
        "payload.sku",
        "payload.amount",
        array_join("payload.tags", ",").alias("tags"),
        "raw_blob",
    )


def inject_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land events with keys randomly dropped or added, and return each delivery's drift flags."""
    path = create_scratch_lake(spark).raw_key("events")
    write_lines(
        inject_drift(table(spark, data_dir, "app_events"), "ingest_no", SEED), path
    )
    schema = """ingest_no bigint, message string,
        payload struct<region: string, nested: struct<note: string>>"""
    drift_flags = [
        flag.alias(name) for name, flag in draw_drift_flags("ingest_no", SEED).items()
    ]
    return parse_lines(read_lines(spark, path), schema).select(
        "ingest_no", *drift_flags, "payload.region", "payload.nested.note", "message"
    )
