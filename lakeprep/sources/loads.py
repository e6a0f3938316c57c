"""Idempotent zone writes, so that a job can be interrupted at any point and safely rerun.

Parquet folders have no transactions, so recovery relies on two kinds of marker file:

* ``_loads/started/<id>`` and ``_loads/finished/<id>`` track the state of each load. A committed
  load is skipped, and an uncommitted one is rolled back before it is retried.
* ``_rewrite.json`` points to a complete staged copy of the new partition contents. If the rewrite
  is interrupted, the next job on the zone replays it from that copy.

A crash while writing a marker leaves it empty, so recovery tolerates an empty marker at each step.
Concurrent writers to the same zone are not supported.
"""

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType, VariantType

from lakeprep.functions.long_integers import (
    find_precision_loss_paths,
    to_lossless_schema,
)
from lakeprep.functions.schemas import (
    conform_to_schema,
    align_field_names,
    apply_field_names,
    widen_type,
    with_string_labels,
)
from lakeprep.operators.skew import join_lookup
from lakeprep.session import settings, get_small_scan_settings
from lakeprep.sources import files, zones
from lakeprep.sources.clustering import Clustering
from lakeprep.sources.zones import Dates
from lakeprep.vocabulary import LOAD_ID

_LOADS_FOLDER = "_loads"
_STARTED = "started"
_FINISHED = "finished"
_REWRITE_PLAN_FILE = "_rewrite.json"
_REWRITES_FOLDER = "_rewrites"
# Prefixes of the folders where Spark's writers stage files before committing them.
_UNCOMMITTED_PREFIXES = ("_temporary", ".spark-staging-")
_BROADCAST_KEYS = 500_000

LayoutTransform = Callable[[DataFrame], DataFrame]


def begin_load(spark: SparkSession, path: str, load_id: str) -> bool:
    """Recover from any interrupted run and return whether the load still needs to run.

    A job that computes its load from the zone must call this before reading the zone.
    """
    resume_rewrite(spark, path)
    if files.exists(spark, _marker(path, _FINISHED, load_id)):
        return False
    started_marker = _marker(path, _STARTED, load_id)
    if files.read_marker(spark, started_marker):
        is_current_load = col(LOAD_ID).eqNullSafe(load_id)
        dates = zones.get_distinct_dates(
            zones.read_zone(spark, path).filter(is_current_load)
        )
        rewrite_dates(
            zones.read_dates(spark, path, dates, exact=True).filter(~is_current_load),
            path,
            dates,
        )
        files.write_marker(spark, started_marker, "")
    return True


def commit_load(spark: SparkSession, path: str, load_id: str) -> None:
    """Mark a load as finished so that later runs skip it."""
    files.write_marker(spark, _marker(path, _FINISHED, load_id), "")


def append_load(df: DataFrame, path: str, load_id: str) -> None:
    """Append rows with a ``dt`` column exactly once per ``load_id``, widening the schema as needed.

    Existing data files are not rewritten, even when a field changes type.
    """
    spark = df.sparkSession
    if not begin_load(spark, path, load_id):
        return
    df = df.withColumn(LOAD_ID, lit(load_id))
    existing_schema = zones.zone_schema(spark, path, exact=True)
    if existing_schema is not None:
        df = apply_field_names(df, align_field_names(df.schema, existing_schema))
        df = conform_to_schema(df, _widen_schema(existing_schema, df, path))
    zones.merge_stored_schema(spark, path, df.schema)
    files.write_marker(spark, _marker(path, _STARTED, load_id), load_id)
    zones.append_rows(df, path)
    commit_load(spark, path, load_id)


def rewrite_dates(
    df: DataFrame,
    path: str,
    dates: Dates,
    load_id: str | None = None,
    arrange: LayoutTransform | None = None,
) -> None:
    """Overwrite the partitions for ``dates`` with ``df``, which may be read from the same zone.

    Dates with no rows in ``df`` are truncated. If ``load_id`` is given, the load is committed
    together with the rewrite. ``arrange`` controls how rows are distributed across files.
    """
    spark = df.sparkSession
    if not dates:
        if zones.zone_schema(spark, path) is None:
            zones.merge_stored_schema(spark, path, df.schema)
        return
    _rewrite(
        df, path, zones.list_stored_partitions(spark, path, dates), load_id, arrange
    )


def remove_rows(deletes_df: DataFrame, path: str, key: str) -> None:
    """Delete rows by key. ``deletes_df`` must list each ``key`` with every ``dt`` it appears in.

    Only those dates are rewritten, or only the affected buckets if the zone is bucketed by ``key``.
    In that case the keys are broadcast, if few enough, to avoid shuffling the remaining rows.
    Matching is null-safe, and a key column missing from the zone is treated as all nulls.
    """
    spark = deletes_df.sparkSession
    clustering = Clustering.of(spark, path)
    is_bucketed_by_key = clustering.is_bucketed and clustering.key == key
    if is_bucketed_by_key:
        parts = zones.get_target_partitions(deletes_df, path)
        parts = [part for part in parts if files.exists(spark, files.join(path, part))]
    else:
        parts = zones.list_stored_partitions(
            spark, path, zones.get_distinct_dates(deletes_df)
        )
    if not parts:
        return
    existing_df = zones.read_partitions(spark, path, parts)
    if key not in existing_df.columns:
        existing_df = existing_df.withColumn(
            key, lit(None).cast(deletes_df.schema[key].dataType)
        )
    keys_df = deletes_df.select(key)
    if is_bucketed_by_key and keys_df.count() <= _BROADCAST_KEYS:
        remaining_df = join_lookup(existing_df, broadcast(keys_df), [key], "left_anti")
        _rewrite(remaining_df, path, parts, arrange=lambda df: df)
    else:
        _rewrite(join_lookup(existing_df, keys_df, [key], "left_anti"), path, parts)


def resume_rewrite(spark: SparkSession, path: str) -> None:
    """Complete an interrupted ``rewrite_dates``, if there is one."""
    plan = files.read_marker(spark, files.join(path, _REWRITE_PLAN_FILE))
    if plan:
        _commit_rewrite(spark, path, json.loads(plan))


def truncate_orphaned_data(spark: SparkSession, path: str) -> None:
    """Truncate the temporary folders that interrupted jobs have left inside a zone."""
    resume_rewrite(spark, path)
    for name in files.list_child_names(spark, path):
        if name.startswith((_REWRITES_FOLDER, *_UNCOMMITTED_PREFIXES)) and has_data(
            spark, files.join(path, name)
        ):
            zones.truncate_folder(spark, files.join(path, name))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything other than a ``_SUCCESS`` marker."""
    return bool(set(files.list_child_names(spark, folder)) - {"_SUCCESS"})


def side_output_folder(path: str, load_id: str) -> str:
    """Return the side output folder for a load under ``path``."""
    return files.join(path, f"load={_validate_load_id(load_id)}")


def write_side_output(df: DataFrame, path: str, load_id: str) -> DataFrame:
    """Write ``df`` to the load's side output folder, overwriting any previous attempt.

    Returns a DataFrame that reads the written files.
    """
    folder = side_output_folder(path, load_id)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def list_side_output_ids(spark: SparkSession, path: str) -> list[str]:
    """List the ids of the loads that have a side output folder under ``path``."""
    names = files.list_child_names(spark, path)
    return [name.removeprefix("load=") for name in names if name.startswith("load=")]


def _widen_schema(existing_schema: StructType, df: DataFrame, path: str) -> StructType:
    """Return a schema that losslessly represents the values in both the zone and ``df``."""
    spark = df.sparkSession
    widened_schema = widen_type(existing_schema, df.schema)
    lossy_paths = find_precision_loss_paths(lambda: df, df.schema, widened_schema)
    lossy_paths |= find_precision_loss_paths(
        lambda: zones.read_zone(spark, path, exact=True),
        existing_schema,
        widened_schema,
    )
    return with_string_labels(
        to_lossless_schema(widened_schema, lossy_paths), (VariantType,)
    )


def _rewrite(
    df: DataFrame,
    path: str,
    parts: list[str],
    load_id: str | None = None,
    arrange: LayoutTransform | None = None,
) -> None:
    spark = df.sparkSession
    with files.work_folder(
        spark, files.join(path, _REWRITES_FOLDER), "rows"
    ) as temp_path:
        with settings(spark, get_small_scan_settings(spark)):
            df.write.mode("append").parquet(temp_path)
        plan = {
            "copy": temp_path.rpartition("/")[2],
            "schema": df.schema.jsonValue(),
            "parts": parts,
            "load_id": load_id,
        }
        files.write_marker(
            spark, files.join(path, _REWRITE_PLAN_FILE), json.dumps(plan)
        )
        _commit_rewrite(spark, path, plan, arrange)


def _commit_rewrite(
    spark: SparkSession, path: str, plan: dict, arrange: LayoutTransform | None = None
) -> None:
    schema = StructType.fromJson(plan["schema"])
    df = spark.read.schema(schema).parquet(
        files.join(path, _REWRITES_FOLDER, plan["copy"])
    )
    zones.overwrite_parts(
        arrange(df) if arrange else zones.spread_by_part(df, path), path
    )
    for part in set(plan["parts"]) - set(zones.get_target_partitions(df, path)):
        zones.truncate_partition(spark, path, part)
    if plan["load_id"] is not None:
        commit_load(spark, path, plan["load_id"])
    files.write_marker(spark, files.join(path, _REWRITE_PLAN_FILE), "")


def _marker(path: str, state: str, load_id: str) -> str:
    return files.join(path, _LOADS_FOLDER, state, _validate_load_id(load_id))


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
        raise ValueError(
            f"a load id may hold letters, digits, '_', '.' and '-', not {load_id!r}"
        )
    return load_id
