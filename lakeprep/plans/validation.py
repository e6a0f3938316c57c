"""Data quality jobs: quarantine, schema enforcement and row count reconciliation across zones."""

import datetime
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from lakeprep.functions.schemas import conform_to_schema
from lakeprep.operators.parsing import enforce_schema
from lakeprep.operators.quality import LINE_RULES, with_rejection_reason
from lakeprep.operators.staging import stage_lines, to_staging
from lakeprep.plans.lake import Lake
from lakeprep.sources import files, loads
from lakeprep.sources.raw import read_raw
from lakeprep.sources.scratch import cached, materialized
from lakeprep.sources.zones import read_zone, write_zone
from lakeprep.vocabulary import DATE

_RELEASED_DIR = "_released"


def stage_with_quarantine(
    lines: DataFrame, staging: str, quarantine: str, rules: Sequence[str] = LINE_RULES
) -> DataFrame:
    """Overwrite staging with the lines that pass the ``rules``, and the quarantine with the rest.

    A rejected line keeps its text and lineage columns, and gets a ``reason``. Returns the stored
    contents of the quarantine, which is a zone of undated rows.
    """
    spark = lines.sparkSession
    files.require_disjoint_paths(spark, staging, quarantine)
    is_valid = col("reason").isNull()
    with cached(with_rejection_reason(lines, rules)) as checked:
        write_zone(
            checked.filter(~is_valid).withColumn(DATE, lit(None).cast("date")),
            quarantine,
        )
        write_zone(stage_lines(checked.filter(is_valid).drop("reason")), staging)
    return read_zone(spark, quarantine).drop(DATE)


def stage_with_schema(
    lines: DataFrame,
    staging: str,
    schema: StructType | str,
    run_date: datetime.date | None = None,
) -> None:
    """Overwrite staging with all non-blank lines, enforcing the declared schema.

    This prevents schema drift without losing data: nonconforming values are stored in the row's
    ``_rescued`` column (see ``enforce_schema``). Other input columns are preserved.
    """
    write_zone(to_staging(enforce_schema(lines, schema), run_date), staging)


def release_lines(
    spark: SparkSession, quarantine: str, staging: str, rules: Sequence[str]
) -> None:
    """Revalidate quarantined lines against ``rules``, and append those that pass to staging.

    Valid lines are written to a side output, and their release is committed when the quarantine is
    rewritten without them. Every run appends all outstanding committed releases, so an interrupted
    or repeated run never loses or duplicates a line, even if the rules change.
    """
    loads.resume_rewrite(spark, quarantine)
    side_output_path = files.join(quarantine, _RELEASED_DIR)
    release_id = f"release-{uuid.uuid4().hex}"
    quarantined = read_zone(spark, quarantine).withColumnRenamed("reason", "_earlier")
    with materialized(with_rejection_reason(quarantined, rules), "judged") as checked:
        if not checked.filter(~col("reason").eqNullSafe(col("_earlier"))).isEmpty():
            valid = checked.filter("reason IS NULL").drop("reason", "_earlier", DATE)
            loads.write_side_output(valid, side_output_path, release_id)
            rejected = checked.filter("reason IS NOT NULL").drop("_earlier")
            loads.rewrite_dates(rejected, quarantine, [None], release_id)
    for load_id in loads.list_side_output_ids(spark, side_output_path):
        rewrite_committed = not loads.begin_load(spark, quarantine, load_id)
        if rewrite_committed and loads.begin_load(spark, staging, load_id):
            released = spark.read.parquet(
                loads.side_output_folder(side_output_path, load_id)
            )
            loads.append_load(stage_lines(released), staging, load_id)


def reconcile(
    spark: SparkSession, lake: Lake, declared: StructType | str | None = None
) -> DataFrame:
    """Compare row counts per date and source in raw, staging and curated, and flag stale zones.

    Each zone is counted independently, and nothing is written. Downstream zones need not exist yet.
    ``declared`` must match the value used to build staging.
    """
    key_schema = f"{DATE} date, source string"
    summary_schema = f"{key_schema}, row_count bigint"
    raw_df = read_raw(spark, lake.raw, declared=declared)
    counts = [
        conform_to_schema(to_staging(raw_df), key_schema).withColumn("raw", lit(1)),
        conform_to_schema(
            read_zone(spark, lake.staging, key_schema), key_schema
        ).withColumn("staging", lit(1)),
        conform_to_schema(
            read_zone(spark, lake.curated, summary_schema), summary_schema
        ).toDF(DATE, "source", "curated"),
    ]
    zone_names = ("raw", "staging", "curated")
    raw_rows, staging_rows, curated_rows = (col(f"{name}_rows") for name in zone_names)
    status = when(raw_rows != staging_rows, "staging_behind").when(
        staging_rows != curated_rows, "curated_behind"
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
        .groupBy(DATE, "source")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(f"{name}_rows")
                for name in zone_names
            )
        )
        .withColumn("status", status.otherwise("ok"))
    )
