"""Operators for versioned raw file uploads, their lines and their storage notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from lakeprep.functions.dates import SECONDS_PER_HOUR, to_time_bucket
from lakeprep.operators.skew import join_lookup, latest_per_key, with_previous

UPLOAD_ORDER = ("uploaded_at", "upload_id")
CREATED = "Object Created"
RAW_PREFIX = "raw/"


def is_raw_file_notification(bucket: str) -> Column:
    """Return a predicate matching object-created notifications for the raw zone of ``bucket``."""
    return (
        (col("detail_type") == CREATED)
        & (col("bucket") == bucket)
        & col("object_key").startswith(RAW_PREFIX)
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each object key."""
    return latest_per_key(
        uploads.select("object_key", *UPLOAD_ORDER), ["object_key"], UPLOAD_ORDER
    )


def get_first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload for each object key."""
    first_upload = F.min(struct(*UPLOAD_ORDER)).alias("first")
    return (
        uploads.groupBy("object_key").agg(first_upload).select("object_key", "first.*")
    )


def join_upload_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the lines of the given uploads, joined to the upload columns on ``upload_id``."""
    return join_lookup(lines.select("upload_id", "line"), uploads, ["upload_id"])


def audit_uploads(
    uploads: DataFrame, lines: DataFrame, notifications: DataFrame, bucket: str
) -> DataFrame:
    """Report each upload's completeness, notification count and whether it is still current."""
    sizes = lines.groupBy("upload_id").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line") + 1).alias("byte_count"),
    )
    notification_counts = (
        notifications.filter(is_raw_file_notification(bucket))
        .groupBy("upload_id")
        .agg(count_distinct("notice_id").alias("notice_count"))
    )
    latest_uploads = get_latest_uploads(uploads).select(
        "upload_id", lit(True).alias("is_current")
    )
    return (
        uploads.join(sizes, "upload_id", "left")
        .join(notification_counts, "upload_id", "left")
        .join(latest_uploads, "upload_id", "left")
        .fillna(
            {"line_count": 0, "byte_count": 0, "notice_count": 0, "is_current": False}
        )
        .select(
            "upload_id",
            "object_key",
            "line_count",
            "byte_count",
            (col("byte_count") == col("size_bytes")).alias("complete"),
            "notice_count",
            "is_current",
        )
    )


def diff_reuploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines kept, added and removed since each upload's previous version, ignoring order."""
    hour_bucket = to_time_bucket(col("uploaded_at"), SECONDS_PER_HOUR)
    reuploads = (
        with_previous(
            uploads,
            ["object_key"],
            UPLOAD_ORDER,
            hour_bucket,
            col("upload_id"),
            "previous_upload_id",
        )
        .filter(col("previous_upload_id").isNotNull())
        .select("upload_id", "object_key", "previous_upload_id")
    )
    # Each upload is in at most two comparisons: once as the new version and once as the old.
    comparison_uploads = reuploads.select(
        col("upload_id").alias("comparison"),
        explode(array("upload_id", "previous_upload_id")).alias("upload_id"),
    )
    # Compare SHA-256 digests instead of full lines to reduce shuffle size.
    digests = lines.select("upload_id", unhex(sha2("line", 256)).alias("digest"))
    is_new = col("upload_id") == col("comparison")
    digest_counts = (
        join_lookup(digests, comparison_uploads, ["upload_id"])
        .groupBy("comparison", "digest")
        .agg(count_if(is_new).alias("new"), count_if(~is_new).alias("old"))
    )
    unchanged_count = least("new", "old")
    diff_counts = digest_counts.groupBy(col("comparison").alias("upload_id")).agg(
        F.sum(unchanged_count).alias("lines_kept"),
        F.sum(col("new") - unchanged_count).alias("lines_added"),
        F.sum(col("old") - unchanged_count).alias("lines_removed"),
    )
    return reuploads.join(diff_counts, "upload_id", "left").fillna(
        0, diff_counts.columns[1:]
    )
