"""Incrementally sync staging with a raw zone whose files are added, overwritten or removed.

A manifest stored with staging records each staged file's size, modification time and partition
dates, and each row records its source file. A run diffs the manifest against a listing of raw,
deletes the rows of changed files from the affected partitions, and appends their current rows.

Before modifying staging, a run marks the changed files as pending, with their old and new dates.
If it is interrupted, the next run treats them as changed again, regardless of their current state.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakeprep.operators.staging import EVENT_TIME_FIELD, stage_lines
from lakeprep.sources import files, loads, zones
from lakeprep.sources.generations import GenerationStore
from lakeprep.sources.raw import list_files, read_listed_files
from lakeprep.sources.scratch import materialized
from lakeprep.vocabulary import DATE, RAW_FILE

_MANIFEST_SCHEMA = (
    f"{RAW_FILE} string, size long, modified timestamp, dates array<date>, state string"
)


def sync_raw(
    spark: SparkSession,
    raw: str,
    staging: str,
    declared: StructType | str = EVENT_TIME_FIELD,
    run_date: datetime.date | None = None,
) -> dict[str, int]:
    """Update staging incrementally, reading only the changed files under ``raw``.

    Returns file counts by state: ``new``, ``replaced``, ``removed`` and ``kept``. A file counts as
    replaced if its size or modification time differs, even if it is older, and as removed if it is
    empty. Nothing is written if no file has changed.

    The resulting rows match a full refresh. The first run therefore also replaces data written by
    other jobs, and a later full refresh resets the sync state.
    """
    files.require_disjoint_paths(spark, raw, staging)
    loads.resume_rewrite(spark, staging)
    manifest_store = _manifest_generations(spark, staging)
    manifest = manifest_store.load()
    manifest = (
        _build_placeholder_manifest(spark, staging) if manifest is None else manifest
    )
    with materialized(
        _diff_against_manifest(list_files(spark, raw), manifest), "files"
    ) as file_diff:
        state_counts = dict(file_diff.groupBy("state").count().collect())
        if (
            set(state_counts) <= {"kept"}
            and zones.zone_schema(spark, staging) is not None
        ):
            return state_counts
        changed = file_diff.filter("state != 'kept'")
        with materialized(
            read_listed_files(changed.filter("state != 'removed'"), raw), "lines"
        ) as lines:
            staged = stage_lines(lines, declared, run_date)
            manifest_store.store(_build_pending_manifest(file_diff, staged))
            stale_file_dates = changed.select(RAW_FILE, explode("dates").alias(DATE))
            loads.remove_rows(stale_file_dates, staging, RAW_FILE)
            loads.append_load(staged, staging, f"sync-{uuid.uuid4().hex}")
    manifest_store.store(manifest_store.load().select(RAW_FILE, "next.*", "state"))
    return state_counts


def read_manifest(spark: SparkSession, staging: str) -> DataFrame:
    """Return the manifest, with each raw file's ``state`` as of the last run that made changes."""
    manifest = _manifest_generations(spark, staging).load()
    return (
        zones.create_empty_df(spark, _MANIFEST_SCHEMA)
        if manifest is None
        else manifest.drop("next")
    )


def _manifest_generations(spark: SparkSession, staging: str) -> GenerationStore:
    return GenerationStore(spark, files.join(staging, "_raw_files"))


def _build_placeholder_manifest(spark: SparkSession, staging: str) -> DataFrame:
    """Build a manifest that maps all existing rows to a null file name, which no listing has."""
    dates = zones.list_stored_dates(spark, staging)
    entry = spark.range(int(bool(dates))).select(
        lit(dates).cast("array<date>").alias("dates")
    )
    return zones.create_empty_df(spark, _MANIFEST_SCHEMA).unionByName(
        entry, allowMissingColumns=True
    )


def _diff_against_manifest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each current or removed file with its ``state`` and the ``dates`` of its staged rows."""
    version = struct("size", "modified")
    stored_version = col("held")
    manifest = manifest.filter(col("size").isNotNull() | col("dates").isNotNull())
    manifest = manifest.select(RAW_FILE, version.alias("held"), "dates")
    state = when(col("size").isNull(), "removed").when(stored_version.isNull(), "new")
    state = state.when(stored_version == version, "kept").otherwise("replaced")
    return (
        listing.join(manifest, RAW_FILE, "full").withColumn("state", state).drop("held")
    )


def _build_pending_manifest(file_diff: DataFrame, staged: DataFrame) -> DataFrame:
    """Build the manifest for a sync in progress, with each entry's final values in ``next``."""
    # Wrap the dates in structs, because collect_set would otherwise drop the null date.
    new_dates = collect_set(struct(DATE))[DATE].alias("new_dates")
    is_unchanged = col("state") == "kept"
    empty_dates = array().cast("array<date>")
    final_dates = (
        when(is_unchanged, col("dates")).otherwise(col("new_dates")).alias("dates")
    )
    return file_diff.join(
        staged.groupBy(RAW_FILE).agg(new_dates), RAW_FILE, "left"
    ).select(
        RAW_FILE,
        when(is_unchanged, col("size")).alias("size"),
        "modified",
        array_union(
            coalesce("dates", empty_dates), coalesce("new_dates", empty_dates)
        ).alias("dates"),
        "state",
        struct("size", "modified", final_dates).alias("next"),
    )
