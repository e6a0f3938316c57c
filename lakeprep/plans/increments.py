"""Merge incremental loads into stored tables, at a cost proportional to the affected partitions.

Each job is safe to interrupt at any point and retry with the same load.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from lakeprep.functions.dates import to_utc_date
from lakeprep.operators.curation import summarize
from lakeprep.operators.lookup import filter_by_key_ranges
from lakeprep.operators.orders import ARRIVAL_ORDER
from lakeprep.operators.records import extend_history, filter_records_with_id
from lakeprep.operators.skew import (
    join_lookup,
    latest_per_key,
    prefilter_by_keys,
    split_by_keys,
)
from lakeprep.operators.staging import stage_lines
from lakeprep.operators.uploads import join_upload_lines
from lakeprep.plans.refresh import curate
from lakeprep.sources import files, loads, zones
from lakeprep.sources.scratch import materialized
from lakeprep.sources.zones import Dates
from lakeprep.vocabulary import DATE, LOAD_ID

_REBUILD_MARKER = "_curated_rebuilt_for"


@contextmanager
def fetched_lines(lines: DataFrame, uploads: DataFrame) -> Iterator[DataFrame]:
    """Yield the uploads' lines, temporarily materialized because staging reads them several times.

    Filtering on the ``upload_id`` range lets the scan skip files that contain only other uploads.
    """
    min_id, max_id = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
    candidates = lines.filter(col("upload_id").between(min_id, max_id))
    with materialized(join_upload_lines(candidates, uploads), "lines") as upload_lines:
        yield upload_lines


def append_uploads(
    lines: DataFrame, uploads: DataFrame, staging: str, load_id: str
) -> None:
    """Append the uploads' lines to staging as a single load, keeping each row's ``upload_id``."""
    if loads.begin_load(lines.sparkSession, staging, load_id):
        with fetched_lines(lines, uploads.select("upload_id")) as upload_lines:
            loads.append_load(stage_lines(upload_lines), staging, load_id)


def recurate_dates(
    spark: SparkSession, staging: str, curated: str, dates: Dates
) -> None:
    """Recompute the curated partitions for ``dates`` from staging, leaving the others untouched.

    If a new staging column changes the summary schema, all partitions are rebuilt.
    """
    files.require_disjoint_paths(spark, staging, curated)
    summary = summarize(zones.read_dates(spark, staging, dates))
    if not _matches_stored_schema(summary, curated):
        curate(spark, staging, curated)
        return
    zones.overwrite_date_partitions(zones.rebalance_by_date(summary), curated)
    for date in set(dates) & _emptied_in_staging_only(spark, staging, curated):
        zones.truncate_date(spark, curated, date)


def recurate_lagging(spark: SparkSession, staging: str, curated: str) -> Dates:
    """Recompute curated partitions whose row counts differ from staging and return their dates.

    Counting staging rows reads only Parquet footers, so this can catch up after any number of
    appends without knowing which partitions they affected. Dates that have expired from staging
    keep their curated history. Changes that preserve a partition's row count are not detected.
    """
    staging_counts = zones.read_zone(spark, staging).groupBy(DATE).count()
    if zones.zone_schema(spark, curated) is not None:
        curated_counts = (
            zones.read_zone(spark, curated).groupBy(DATE).agg(F.sum("row_count"))
        )
        staging_counts = staging_counts.subtract(curated_counts)
    stale_dates = [
        *zones.get_distinct_dates(staging_counts),
        *_emptied_in_staging_only(spark, staging, curated),
    ]
    if stale_dates:
        recurate_dates(spark, staging, curated, stale_dates)
    return stale_dates


def merge_increment(
    staged: DataFrame, staging: str, curated: str, load_id: str
) -> None:
    """Append a load to staging and recompute the affected curated partitions.

    Distinct counts aren't additive, so they are recomputed from the id column in staging.
    The result matches a full refresh, even for ids that appeared in an earlier load.
    """
    spark = staged.sparkSession
    if loads.begin_load(spark, curated, load_id):
        loads.append_load(staged, staging, load_id)
        recurate_dates(spark, staging, curated, zones.get_distinct_dates(staged))
        loads.commit_load(spark, curated, load_id)


def add_increment(staged: DataFrame, staging: str, curated: str, load_id: str) -> None:
    """Like ``merge_increment``, but for loads that are small relative to the affected partitions.

    Computes only the delta: the load's row count and the ids that are new to each group.
    Curated must be in sync with staging, so an interrupted load must complete before the next one.
    """
    spark = staged.sparkSession
    if not loads.begin_load(spark, curated, load_id):
        return
    loads.append_load(staged, staging, load_id)
    dates = zones.get_distinct_dates(staged)
    staging_df = zones.read_dates(spark, staging, dates)
    summary = summarize(staging_df)
    # A rebuild already includes this load, so a retry must rebuild again to avoid double-counting.
    marker_path = files.join(staging, _REBUILD_MARKER)
    if (
        not _matches_stored_schema(summary, curated)
        or files.read_marker(spark, marker_path) == load_id
    ):
        files.write_marker(spark, marker_path, load_id)
        curate(spark, staging, curated)
        loads.commit_load(spark, curated, load_id)
        return
    first_count_idx = summary.columns.index("row_count")
    group_cols = summary.columns[:first_count_idx]
    count_cols = summary.columns[first_count_idx:]
    id_cols = [name.removeprefix("distinct_") for name in count_cols[1:]]

    is_current_load = col(LOAD_ID).eqNullSafe(load_id)
    incoming = staging_df.filter(is_current_load).select(*group_cols, *id_cols)
    existing = prefilter_by_keys(
        staging_df.filter(~is_current_load).select(*incoming.columns),
        incoming,
        incoming.columns,
    )
    combined = incoming.withColumn("_own", lit(1)).union(
        existing.withColumn("_own", lit(0))
    )
    id_counts = combined.groupBy(*incoming.columns)
    id_counts = id_counts.agg(F.sum("_own").alias("_rows"), F.min("_own").alias("_new"))
    new_id_flags = [
        when(col(name).isNotNull(), col("_new")).otherwise(0) for name in id_cols
    ]
    deltas = (
        id_counts.filter("_rows > 0")
        .select(*group_cols, "_rows", *new_id_flags)
        .toDF(*group_cols, *count_cols)
    )
    totals = deltas.unionByName(zones.read_dates(spark, curated, dates)).groupBy(
        *group_cols
    )
    totals = totals.agg(*(F.sum(name).alias(name) for name in count_cols))
    loads.rewrite_dates(totals, curated, dates, load_id)


def upsert_groups(updates: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Upsert rows by ``keys``. Assumes that a key never moves between date partitions."""
    spark = updates.sparkSession
    loads.resume_rewrite(spark, path)
    with materialized(updates, "updates") as updates:
        dates = zones.get_distinct_dates(updates)
        existing = zones.read_dates(spark, path, dates, if_missing=updates.schema)
        unchanged = join_lookup(existing, updates.select(*keys), keys, "left_anti")
        loads.rewrite_dates(unchanged.unionByName(updates), path, dates)


def upsert_latest(
    staged: DataFrame,
    path: str,
    quarantine_path: str,
    load_id: str,
    key: str = "event_id",
    order: Sequence[str] = ARRIVAL_ORDER,
    buckets: int | None = None,
) -> None:
    """Upsert a load, keeping the latest row per ``key`` by ``order`` across all loads.

    An update may move a row to another date, so all partitions are searched. The table is clustered
    by key, so the scan skips data outside the load's key ranges. Partitions with superseded rows
    are rewritten, and the latest rows are appended. Loads may arrive in any order. Rows with a null
    key go to ``quarantine_path``. Full rows are shuffled only for keys that may have several
    versions.

    The first load may split each date into ``buckets``, so replacing a row rewrites only its bucket.
    """
    spark = staged.sparkSession
    if not loads.begin_load(spark, path, load_id):
        return
    loads.write_side_output(staged.filter(col(key).isNull()), quarantine_path, load_id)

    incoming = staged.filter(col(key).isNotNull())
    version = struct(*order)
    zones.cluster_by(spark, path, key, buckets)
    existing = filter_by_key_ranges(
        zones.read_zone(spark, path, if_missing=staged.schema), incoming, key
    )
    existing = prefilter_by_keys(existing.select(key, DATE, *order), incoming, [key])
    existing = existing.select(key, DATE, version.alias("_held"))
    incoming_versions = incoming.groupBy(key).agg(
        F.max(version).alias("_offered"), count("*").alias("_rows")
    )
    conflict_keys = incoming_versions.join(existing, key, "left").filter(
        "_rows > 1 OR _held IS NOT NULL"
    )
    # ``replaced`` is null for keys that are duplicated within the load but not yet in the table.
    conflict_keys = conflict_keys.select(
        key, DATE, (col("_offered") > col("_held")).alias("replaced")
    )
    with materialized(conflict_keys, "known-keys") as conflict_keys:
        loads.remove_rows(conflict_keys.filter("replaced"), path, key)
        stale_keys = conflict_keys.filter("NOT replaced").select(key)
        conflict_rows, unique_rows = split_by_keys(incoming, conflict_keys, [key])
        latest_rows = latest_per_key(conflict_rows, [key], order).join(
            stale_keys, key, "left_anti"
        )
        loads.append_load(latest_rows.unionByName(unique_rows), path, load_id)


def merge_history(records: DataFrame, path: str, load_id: str) -> None:
    """Merge fetched records into an SCD Type 2 history. Loads must arrive in chronological order.

    Closed versions are partitioned by their ``valid_to`` date and current versions are in the null
    partition, so a load never reads or rewrites versions closed on earlier days.
    """
    spark = records.sparkSession
    if not loads.begin_load(spark, path, load_id):
        return
    current_versions = None
    if zones.zone_schema(spark, path) is not None:
        current_versions = zones.read_dates(spark, path, [None])
        _validate_load_order(records, current_versions, load_id)
    versions = extend_history(current_versions, records).withColumn(
        DATE, to_utc_date(col("valid_to"))
    )
    fetch_dates = zones.get_distinct_dates(records, to_utc_date(col("fetched_at")))
    closed_versions = zones.read_dates(
        spark, path, fetch_dates, if_missing=versions.schema
    )
    loads.rewrite_dates(
        versions.unionByName(closed_versions), path, [*fetch_dates, None], load_id
    )


def _matches_stored_schema(summary: DataFrame, curated: str) -> bool:
    stored_schema = zones.zone_schema(summary.sparkSession, curated)
    summary_types = {field.name: field.dataType for field in summary.schema}
    return stored_schema is not None and summary_types == {
        field.name: field.dataType for field in stored_schema
    }


def _emptied_in_staging_only(
    spark: SparkSession, staging: str, curated: str
) -> set[str | None]:
    empty_dates = set(zones.list_empty_dates(spark, staging))
    return (
        empty_dates & set(zones.list_stored_dates(spark, curated))
        if empty_dates
        else empty_dates
    )


def _validate_load_order(
    records: DataFrame, current_versions: DataFrame, load_id: str
) -> None:
    max_valid_from = current_versions.agg(F.max("valid_from")).scalar()
    if (
        not filter_records_with_id(records)
        .filter(col("fetched_at") <= max_valid_from)
        .isEmpty()
    ):
        raise ValueError(
            f"the load {load_id} reaches back before versions that are already stored"
        )
