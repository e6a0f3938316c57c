"""Zone maintenance: file compaction, date backfills, event erasure and retention."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lakeprep.functions.columns import column
from lakeprep.operators.curation import summarize
from lakeprep.operators.lookup import filter_by_keys
from lakeprep.operators.skew import join_lookup
from lakeprep.session import settings
from lakeprep.sources import catalog, files, loads, zones
from lakeprep.sources.clustering import Clustering
from lakeprep.sources.scratch import materialized
from lakeprep.sources.zones import Dates
from lakeprep.vocabulary import DATE

TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_ROWS_PER_FILE = 100_000
# Duplicate rows compress to almost nothing, so file size alone wouldn't bound the work per task.
MAX_ROWS_PER_FILE = 5_000_000

_REDATED_DIR = "_redated"
# A task that writes one file can stream its rows. By default, Spark would first sort them by date.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``dt``, ``file``, ``bytes`` and ``rows`` per data file, reading no data columns."""
    file_cols = (
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("bytes"),
    )
    return (
        zones.read_zone(spark, path)
        .groupBy(DATE, *file_cols)
        .agg(count("*").alias("rows"))
    )


def compact_zone(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    min_rows: int = MIN_ROWS_PER_FILE,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> Dates:
    """Compact the partitions that have too many files for their size, and return their dates.

    A partition's target file count is derived from ``target_bytes`` and ``max_rows``, capped so
    that no file has fewer than ``min_rows`` rows unless it is the only one. In a bucketed zone,
    this applies per bucket. Rows, schema and partitioning are unchanged.
    """
    loads.resume_rewrite(spark, path)
    clustering = Clustering.of(spark, path)
    bucket_bytes, bucket_rows = (
        F.sum(name) / clustering.buckets for name in ("bytes", "rows")
    )
    files_by_size = ceil(greatest(bucket_bytes / target_bytes, bucket_rows / max_rows))
    target_files = (
        greatest(least(files_by_size, floor(bucket_rows / min_rows)), lit(1))
        * clustering.buckets
    )
    # One row per date, with a running total that numbers the output files across all dates.
    plan = (
        list_data_files(spark, path)
        .groupBy(DATE)
        .agg(count("*").alias("present"), target_files.alias("_files"))
        .filter("_files < present")
        .select(
            DATE, "_files", F.sum("_files").over(Window.orderBy(DATE)).alias("_end")
        )
    )
    with materialized(plan, "compaction") as plan:
        files_per_date = dict(plan.select(col(DATE).cast("string"), "_files").collect())

        def repartition_by_file(df: DataFrame) -> DataFrame:
            # Hashing a row's file position spreads duplicates evenly and is stable across retries.
            salt = xxhash64("_metadata.file_path", "_metadata.row_index")
            salt = shiftright(salt, 16) * clustering.buckets + clustering.bucket(df)
            salted = join_lookup(df.withColumn("_place", salt), plan, [DATE])
            partition_id = (col("_end") - 1 - pmod("_place", "_files")).cast("int")
            return salted.repartitionById(
                sum(files_per_date.values()), partition_id
            ).select(*map(column, df.columns))

        dates = list(files_per_date)
        df = zones.read_dates(spark, path, dates, exact=True)
        with settings(spark, _UNSORTED_WRITES):
            loads.rewrite_dates(df, path, dates, arrange=repartition_by_file)
    return dates


def redate_undated(
    spark: SparkSession, path: str, date_expr: Column, load_id: str
) -> None:
    """Move undated rows to the partition given by ``date_expr``, where it is not null.

    Idempotent per ``load_id``. Only the undated partition is rewritten. Moved rows are written to a
    side output before being appended, so an interrupted run can recover them. A full refresh undoes
    the move.
    """
    rewrite_id = f"{load_id}.taken"
    side_output_path = files.join(path, _REDATED_DIR)
    if loads.begin_load(spark, path, rewrite_id):
        undated = zones.read_dates(spark, path, [None], exact=True).withColumn(
            DATE, date_expr
        )
        loads.write_side_output(
            undated.filter(col(DATE).isNotNull()), side_output_path, load_id
        )
        loads.rewrite_dates(
            undated.filter(col(DATE).isNull()), path, [None], rewrite_id
        )
    _finish_moves(spark, path)


def _finish_moves(spark: SparkSession, path: str) -> None:
    """Append the rows removed from the undated partition, then truncate the side outputs."""
    side_output_path = files.join(path, _REDATED_DIR)
    for load_id in loads.list_side_output_ids(spark, side_output_path):
        folder = loads.side_output_folder(side_output_path, load_id)
        if loads.has_data(spark, folder):
            rewrite_committed = not loads.begin_load(spark, path, f"{load_id}.taken")
            if rewrite_committed and loads.begin_load(spark, path, load_id):
                loads.append_load(spark.read.parquet(folder), path, load_id)
            zones.truncate_folder(spark, folder)


def erase_events(
    requests: DataFrame, staging: str, curated: str, key: str = "event_id"
) -> Dates:
    """Delete rows matching ``requests`` on ``key``, update curated, and return the affected dates.

    Null, empty and unknown ids are ignored, and other partitions are untouched. Curated is
    rewritten first, so a retry can still find the affected dates in staging. Orphaned data from
    interrupted jobs is truncated in both zones, so no file there retains an erased row. If staging
    is clustered by the key, finding the dates of a few ids scans little data.
    """
    spark = requests.sparkSession
    files.require_disjoint_paths(spark, staging, curated)
    _finish_moves(spark, staging)
    for path in (curated, staging):
        loads.truncate_orphaned_data(spark, path)
    staged_keys = zones.read_zone(spark, staging).select(key, DATE)
    with (
        materialized(
            requests.select(key).filter(col(key) != "").distinct(), "ids"
        ) as ids,
        materialized(
            filter_by_keys(staged_keys, ids, key).distinct(), "found"
        ) as matches,
    ):
        dates = zones.get_distinct_dates(matches)
        existing = zones.read_dates(spark, staging, dates, exact=True)
        remaining = join_lookup(existing, matches.select(key), [key], "left_anti")
        loads.rewrite_dates(summarize(remaining), curated, dates)
        loads.remove_rows(matches, staging, key)
    return dates


def expire_dates(
    spark: SparkSession,
    table: str,
    retention_days: int,
    run_date: datetime.date | None = None,
) -> Dates:
    """Drop the partitions more than ``retention_days`` before the run date, and return their dates.

    Undated rows are retained. The table must be managed, as staging is with ``managed_staging``:
    the catalog then deletes the files it owns, so this job never deletes a caller-supplied path.
    """
    if retention_days < 0:
        raise ValueError("the retention must not be negative")
    if not catalog.is_managed(spark, table):
        raise ValueError(
            f"the catalog doesn't own the files of {table}, so it can't expire them"
        )
    run_date = run_date or datetime.datetime.now(datetime.UTC).date()
    cutoff = run_date - datetime.timedelta(days=retention_days)
    catalog.sync_partitions(spark, table)
    expired_partitions = catalog.list_partitions(spark, table).filter(
        col(DATE) < cutoff
    )
    expired_dates = sorted(zones.get_distinct_dates(expired_partitions))
    catalog.drop_partitions(spark, table, expired_dates)
    return expired_dates
