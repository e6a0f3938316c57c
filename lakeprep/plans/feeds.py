"""Refresh or flatten multiple independent feeds in one run, each with its own schema."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from lakeprep.functions.columns import column, to_safe_folder_name
from lakeprep.functions.json_text import is_blank
from lakeprep.functions.schemas import conform_to_schema
from lakeprep.operators import unnesting
from lakeprep.operators.discovery import parse_json_objects
from lakeprep.operators.parsing import INFERENCE_SETTINGS
from lakeprep.operators.staging import time_rule, to_staging
from lakeprep.plans.lake import Lake
from lakeprep.plans.refresh import curate
from lakeprep.session import settings, run_concurrently
from lakeprep.sources import files, raw, zones
from lakeprep.sources.scratch import temporary_folder
from lakeprep.vocabulary import DATE, DIMENSIONS, ID_COLUMNS

SUMMARY_SCHEMA = """feed string, time_rule string, dt date, source string, name string, fall string,
    row_count bigint, distinct_count bigint"""
_SUMMARIES_DIR = "summaries"


@dataclass(frozen=True)
class FeedZones:
    """A feed's zone paths and the rule used to derive its partition dates."""

    feed: str
    time_rule: str
    staging: str
    curated: str


def refresh_feeds(
    lines: DataFrame, lake: Lake, run_date: datetime.date | None = None
) -> list[FeedZones]:
    """Load each ``feed`` in ``lines`` into its own raw, staging and curated zones.

    The lines are partitioned by feed in one pass, so each job reads only its own feed. Each job can
    use the whole cluster, and the largest starts first. Jobs also write their curated rows with a
    common schema for ``read_feed_summaries``.
    """
    spark = lines.sparkSession
    run_date = run_date or datetime.datetime.now(datetime.UTC).date()
    lines = lines.filter(~is_blank(col("line")))
    raw.write_lines_by_key(lines, lake.raw, "feed")
    feed_counts = (
        lines.groupBy("feed")
        .count()
        .withColumn("folder", to_safe_folder_name(col("feed")))
    )

    def refresh_feed(feed: Row) -> FeedZones:
        raw_df = raw.read_raw(spark, raw.key_folder(lake.raw, feed.folder))
        staging = lake.folder("staging", feed.folder)
        curated = lake.folder("curated", feed.folder)
        zones.write_zone(to_staging(raw_df, run_date), staging)
        curate(spark, staging, curated)
        feed_zones = FeedZones(feed.feed, time_rule(raw_df.columns), staging, curated)
        _read_summary(spark, feed_zones).write.parquet(
            lake.folder(_SUMMARIES_DIR, feed.folder), mode="overwrite"
        )
        return feed_zones

    sorted_feeds = sorted(feed_counts.collect(), key=lambda feed: -feed["count"])
    # Apply for the whole run so that no job restores a setting that a concurrent job relies on.
    shared_settings = (
        INFERENCE_SETTINGS | zones.WRITE_SETTINGS | zones.listing_settings(spark)
    )
    with settings(spark, shared_settings):
        return run_concurrently(spark, refresh_feed, sorted_feeds)


def read_feed_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the curated rows of all refreshed feeds in a single scan."""
    path = lake.folder(_SUMMARIES_DIR)
    if not files.exists(spark, path):
        return zones.create_empty_df(spark, SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path, recursiveFileLookup=True)


def unnest_feeds(
    lines: DataFrame, root: str, max_paths: int = unnesting.MAX_PATHS
) -> list[str]:
    """Write each feed's main and child tables to ``root/<feed>/<table>`` and return the paths.

    The lines are parsed and partitioned by feed in one pass, so each table's job reads only its own
    feed without reparsing. A rerun overwrites the tables it discovers; tables for arrays that are
    no longer in the input are left unchanged.
    """
    spark = lines.sparkSession
    folder_col = to_safe_folder_name(col("feed")).alias("folder")
    parsed = parse_json_objects(lines).select("line_id", "feed", "document")

    with temporary_folder(spark, "feeds") as temp_dir:
        parsed.select("*", folder_col).write.parquet(
            temp_dir, mode="append", partitionBy="folder"
        )
        documents = spark.read.schema(parsed.schema).parquet(temp_dir)
        tables = unnesting.plan_tables(documents, max_paths)
        folder_by_feed = dict(
            documents.select("feed").distinct().select("feed", folder_col).collect()
        )

        def write_table(table: unnesting.FlatTable) -> str:
            partition_path = files.join(
                temp_dir, f"folder={folder_by_feed[table.feed]}"
            )
            feed_documents = spark.read.schema(parsed.schema).parquet(partition_path)
            path = files.join(root, folder_by_feed[table.feed], table.name)
            unnesting.extract_table_rows(feed_documents, table).write.parquet(
                path, mode="overwrite"
            )
            return path

        return run_concurrently(spark, write_table, tables)


def export_cells(spark: SparkSession, table_paths: list[str], path: str) -> DataFrame:
    """Unpivot flattened tables into one long-format table in a new folder and return it.

    This gives all tables a common schema, so they can be searched or compared in a single scan.
    """

    def export_table(indexed_path: tuple[int, str]) -> None:
        index, table_path = indexed_path
        unnesting.unpivot_to_cells(spark.read.parquet(table_path)).write.parquet(
            files.join(path, str(index))
        )

    if not table_paths:
        return zones.create_empty_df(spark, unnesting.CELLS_SCHEMA)
    run_concurrently(spark, export_table, enumerate(table_paths))
    return spark.read.schema(unnesting.CELLS_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )


def _read_summary(spark: SparkSession, feed_zones: FeedZones) -> DataFrame:
    curated_df = zones.read_zone(spark, feed_zones.curated)

    def first_existing_column(*names: str) -> Column:
        return next(
            (column(name) for name in names if name in curated_df.columns), lit(None)
        )

    summary = curated_df.select(
        lit(feed_zones.feed).alias("feed"),
        lit(feed_zones.time_rule).alias("time_rule"),
        DATE,
        *(first_existing_column(name).alias(name) for name in DIMENSIONS),
        "row_count",
        first_existing_column(*(f"distinct_{name}" for name in ID_COLUMNS)).alias(
            "distinct_count"
        ),
    )
    return conform_to_schema(summary, SUMMARY_SCHEMA)
