"""Export changes to the curated zone incrementally, so downstream consumers avoid full reloads.

Each consumer has a folder of numbered CSV exports and a snapshot of the curated zone as of the
latest one. An export is committed once the snapshot is updated. An export interrupted before that
is rewritten under the same number, so applying committed exports in order never misses a change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from lakeprep.functions.columns import column
from lakeprep.functions.schemas import (
    conform_to_schema,
    cast_variants_to_string,
    widen_type,
)
from lakeprep.sources import files
from lakeprep.sources.exports import read_csv, write_csv
from lakeprep.sources.generations import GenerationStore
from lakeprep.sources.zones import create_empty_df, read_zone


def export_changes(spark: SparkSession, curated: str, export_root: str) -> DataFrame:
    """Export the curated changes since the last handoff and return them as read back from CSV.

    The first handoff exports every group as an insert. The curated zone is not modified.
    """
    files.require_disjoint_paths(spark, curated, export_root)
    snapshots = _state_generations(spark, export_root)
    current_df = read_zone(spark, curated)
    previous_df = snapshots.load()
    generation = snapshots.begin()
    current_df.write.mode("overwrite").parquet(snapshots.folder(generation))
    current_df = spark.read.schema(current_df.schema).parquet(
        snapshots.folder(generation)
    )
    path = handoff_folder(export_root, generation)
    schema = write_csv(
        changes(
            (
                create_empty_df(spark, current_df.schema)
                if previous_df is None
                else previous_df
            ),
            current_df,
        ),
        path,
    )
    snapshots.commit(generation)
    return read_csv(spark, path, schema)


def get_last_handoff(spark: SparkSession, export_root: str) -> int:
    """Return the number of the last committed export, starting at 1, or 0 if there is none."""
    return _state_generations(spark, export_root).current()


def handoff_folder(export_root: str, generation: int) -> str:
    """Return the output folder of the given export."""
    return files.join(export_root, f"{generation:08d}")


def changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two summaries and return the changed groups with their ``change_type`` and counts.

    ``change_type`` is ``insert``, ``update`` or ``delete``, and each count has an ``old_`` and a
    ``new_`` column. Comparisons are null-safe. To keep the diff valid across schema changes, a
    missing dimension is treated as null and one whose type changed is compared as a string.
    """
    schema = widen_type(new_df.schema, old_df.schema)
    count_cols = [
        name
        for name in schema.names
        if name == "row_count" or name.startswith("distinct_")
    ]
    group_cols = [column(name) for name in schema.names if name not in count_cols]
    old_df, new_df = (
        cast_variants_to_string(conform_to_schema(df, schema)).select(
            *group_cols, struct(*count_cols).alias(side)
        )
        for side, df in (("_old", old_df), ("_new", new_df))
    )
    paired = old_df.unionByName(new_df, allowMissingColumns=True).groupBy(group_cols)
    paired = paired.agg(*(F.max(side).alias(side) for side in ("_old", "_new")))
    change_type = (
        when(isnull("_old"), "insert")
        .when(isnull("_new"), "delete")
        .otherwise("update")
    )
    changed = paired.filter(~col("_old").eqNullSafe(col("_new")))
    return changed.select(
        *group_cols,
        change_type.alias("change_type"),
        *_before_after_columns(count_cols),
    )


def _before_after_columns(count_cols: Sequence[str]) -> list:
    sides = ("old", "new")
    return [
        col(f"_{side}")[name].alias(f"{side}_{name}")
        for name in count_cols
        for side in sides
    ]


def _state_generations(spark: SparkSession, export_root: str) -> GenerationStore:
    return GenerationStore(spark, files.join(export_root, "_state"))
