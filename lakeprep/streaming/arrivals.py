"""Streaming ingestion into staging from new raw files, upload notifications and re-uploads.

These jobs use no watermark: late rows are written to their own date partition, however old.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, max_by, struct
from pyspark.sql.types import ArrayType, DateType, StructType
from pyspark.sql.streaming import StreamingQuery

from lakeprep.operators.skew import prefilter_by_keys
from lakeprep.operators.staging import EVENT_TIME_FIELD, stage_lines
from lakeprep.operators.uploads import (
    UPLOAD_ORDER,
    is_raw_file_notification,
    get_latest_uploads,
)
from lakeprep.plans.increments import append_uploads, fetched_lines
from lakeprep.plans.sync import sync_raw
from lakeprep.sources import files, loads, zones
from lakeprep.sources.scratch import materialized
from lakeprep.streaming.batch_log import BatchLog
from lakeprep.streaming.runner import start_batch_loads, configure_stream_writer, watch
from lakeprep.vocabulary import DATE


def stage_arrivals(
    spark: SparkSession,
    raw_path: str,
    staging_path: str,
    checkpoint_path: str,
    declared: StructType | str = EVENT_TIME_FIELD,
    run_date: datetime.date | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the lines of each new file under ``raw_path`` to staging, exactly once.

    The schema is inferred per micro-batch and merged into staging, so new fields need no restart.
    Files overwritten in place are not reprocessed; use ``start_raw_sync`` for that.
    """
    files.require_disjoint_paths(spark, raw_path, staging_path)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        loads.append_load(
            stage_lines(batch_df, declared, run_date), staging_path, load_id
        )

    lines_df = watch(spark, files_per_batch).text(raw_path).toDF("line")
    return start_batch_loads(lines_df, checkpoint_path, process_batch, every)


def start_raw_sync(
    spark: SparkSession,
    raw_path: str,
    staging_path: str,
    checkpoint_path: str,
    every: str,
    declared: StructType | str = EVENT_TIME_FIELD,
    run_date: datetime.date | None = None,
) -> StreamingQuery:
    """Run ``sync_raw`` on each trigger, so that file overwrites and deletes also reach staging.

    The stream is only a timer. Sync state is stored alongside staging, not in the checkpoint.
    """
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_df.writeStream.foreachBatch(
        lambda *_: sync_raw(spark, raw_path, staging_path, declared, run_date)
    )
    return configure_stream_writer(writer, checkpoint_path, every).start()


def stage_notified_uploads(
    notifications_df: DataFrame,
    lines_df: DataFrame,
    bucket: str,
    staging_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stage each upload's lines on its first notification, ignoring duplicate notifications."""
    upload_ids_df = (
        notifications_df.filter(is_raw_file_notification(bucket))
        .select("upload_id")
        .dropna()
    )
    upload_log = BatchLog(
        files.join(checkpoint_path, "announced"), upload_ids_df.schema
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        processed_df = prefilter_by_keys(
            upload_log.before(batch_df.sparkSession, load_id), batch_df, ["upload_id"]
        )
        with materialized(
            batch_df.distinct().join(processed_df, "upload_id", "left_anti"), "uploads"
        ) as new_uploads_df:
            upload_log.add(new_uploads_df, load_id)
            append_uploads(lines_df, new_uploads_df, staging_path, load_id)

    return start_batch_loads(upload_ids_df, checkpoint_path, process_batch, every)


def restage_reuploads(
    uploads_df: DataFrame,
    lines_df: DataFrame,
    staging_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of uploads into staging, keeping only the latest upload per object key.

    A log records each staged version and its date partitions, so a re-upload rewrites only those
    partitions without scanning staging, and an older version that arrives late is ignored.
    If staging is bucketed by ``upload_id``, only one bucket per affected date is rewritten.
    """
    versions_df = uploads_df.select("object_key", *UPLOAD_ORDER)
    log_schema = StructType(list(versions_df.schema)).add(
        "dates", ArrayType(DateType())
    )
    version_log = BatchLog(files.join(checkpoint_path, "versions"), log_schema)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        if not loads.begin_load(spark, staging_path, load_id):
            return
        history_df = prefilter_by_keys(
            version_log.before(spark, load_id), batch_df, ["object_key"]
        )
        with (
            materialized(
                _get_newer_versions(batch_df, history_df), "uploads"
            ) as updates_df,
            fetched_lines(
                lines_df, updates_df.select("upload_id", "object_key")
            ) as new_lines_df,
        ):
            staged_df = stage_lines(new_lines_df)
            version_log.add(
                updates_df.join(
                    _collect_dates_per_upload(staged_df), "upload_id", "left"
                ),
                load_id,
            )
            superseded_df = updates_df.select(
                "held.upload_id", explode("held_dates").alias(DATE)
            )
            loads.remove_rows(superseded_df, staging_path, "upload_id")
            loads.append_load(staged_df, staging_path, load_id)

    return start_batch_loads(versions_df, checkpoint_path, process_batch, every)


def _get_newer_versions(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the batch's latest upload per key, if newer than any staged version (``held``)."""
    version = struct(*UPLOAD_ORDER)
    current_versions_df = history_df.groupBy("object_key").agg(
        F.max(version).alias("held"), max_by("dates", version).alias("held_dates")
    )
    candidates_df = get_latest_uploads(batch_df).join(
        current_versions_df, "object_key", "left"
    )
    return candidates_df.filter(col("held").isNull() | (version > col("held")))


def _collect_dates_per_upload(staged_df: DataFrame) -> DataFrame:
    # Wrap each date in a struct, because collect_list would otherwise drop the null date.
    dates = collect_list(struct(DATE))[DATE].alias("dates")
    return (
        staged_df.select("upload_id", DATE).distinct().groupBy("upload_id").agg(dates)
    )
