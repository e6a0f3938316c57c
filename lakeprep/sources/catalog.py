"""Register zones as tables and views in the session catalog."""

import json
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, substring_index
from pyspark.sql.types import StructType

from lakeprep.functions import versions
from lakeprep.functions.columns import quote
from lakeprep.functions.conversions import literal
from lakeprep.session import settings, disable_variable_substitution
from lakeprep.sources import files, zones
from lakeprep.sources.clustering import BUCKET, Clustering
from lakeprep.vocabulary import DATE


def table_identifier(name: str) -> str:
    """Quote a name such as ``database.table`` for use in SQL."""
    return ".".join(map(quote, name.split(".")))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it doesn't exist, storing its managed tables under ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {_path_literal(spark, location)}"
    )


def is_managed(spark: SparkSession, name: str) -> bool:
    """Return whether the table is managed, so dropping it or a partition also deletes the files."""
    return spark.catalog.getTable(table_identifier(name)).tableType == "MANAGED"


def table_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location, or an empty string for a view."""
    details = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table_identifier(name)} AS JSON").first()[0]
    )
    return (
        files.qualify_path(spark, unquote(details["location"]))
        if "location" in details
        else ""
    )


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the zone at ``path`` as a table, or sync the existing table. No data is modified.

    The schema and partitions come from the files. If the schema is unchanged, the table is kept
    and only its partitions are added or dropped. If a field has changed type or the zone is
    bucketed, the files are registered as the backing table ``<name>_files``, and ``name`` is a
    view that exposes only the logical fields.
    """
    stored_schema = zones.stored_schema(spark, path)
    if stored_schema is None:
        raise FileNotFoundError(f"there is no zone at {path}")
    table = table_identifier(name)
    backing_table = f"{name}_files"
    if versions.has_versions(stored_schema) or Clustering.of(spark, path).is_bucketed:
        _register_files(spark, backing_table, path, stored_schema)
        _drop_if_exists(spark, name)
        select_list = ", ".join(versions.build_select_list(stored_schema))
        with disable_variable_substitution(spark, select_list):
            spark.sql(
                f"CREATE VIEW {table} AS SELECT {select_list} FROM {table_identifier(backing_table)}"
            )
        return
    if spark.catalog.tableExists(table) and not table_location(spark, name):
        _drop_if_exists(spark, name)
        _drop_if_exists(spark, backing_table)
    schema = (
        zones.discover_schema(spark, path)
        if zones.list_stored_dates(spark, path)
        else stored_schema
    )
    _register_files(spark, name, path, versions.to_read_schema(schema))


def point_views(
    spark: SparkSession, switch_view: str, targets: Mapping[str, str]
) -> None:
    """Point each view at its target table, switching all of them in a single catalog update.

    That update alters ``switch_view``, a union of the targets with a separate struct column for
    each. Every view expands its own struct and evolves with its schema. The optimizer removes the
    indirection, so a query scans one table with the usual column and partition pruning.
    """

    def build_union_branch(name: str) -> str:
        structs = (
            f"{'struct(*)' if view == name else 'NULL'} AS {quote(view)}"
            for view in targets
        )
        table = table_identifier(targets[name])
        return f"SELECT {literal(name)} AS name, {', '.join(structs)} FROM {table}"

    _create_or_alter_view(
        spark, switch_view, " UNION ALL ".join(map(build_union_branch, targets))
    )
    for name in targets:
        source_sql = f"{table_identifier(switch_view)} WHERE name = {literal(name)}"
        _create_or_alter_view(spark, name, f"SELECT {quote(name)}.* FROM {source_sql}")


def register_folder(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register an unpartitioned Parquet folder as a table, or refresh it to pick up new files."""
    files.make_folder(spark, path)
    _create_external_table(spark, name, path, schema)
    spark.catalog.refreshTable(table_identifier(name))


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view with schema evolution, or alter it in place so that it stays available."""
    view = table_identifier(name)
    if spark.catalog.tableExists(view) and not table_location(spark, name):
        spark.sql(f"ALTER VIEW {view} AS {query}")
        spark.sql(f"ALTER VIEW {view} WITH SCHEMA EVOLUTION")
    else:
        _drop_if_exists(spark, name)
        spark.sql(f"CREATE VIEW {view} WITH SCHEMA EVOLUTION AS {query}")


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a view or an external table if it exists."""
    table = table_identifier(name)
    if not spark.catalog.tableExists(table):
        return
    if is_managed(spark, name):
        raise ValueError(
            f"{name} is a managed table; replacing it would delete its data"
        )
    spark.sql(f"DROP {'TABLE' if table_location(spark, name) else 'VIEW'} {table}")


def _create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_clause: str = "",
) -> None:
    table = table_identifier(name)
    if spark.catalog.tableExists(table):
        same_schema = spark.table(table).schema.simpleString() == schema.simpleString()
        if not same_schema or table_location(spark, name) != files.qualify_path(
            spark, path
        ):
            _drop_if_exists(spark, name)
    with disable_variable_substitution(spark, schema_ddl := schema.toDDL()):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet "
            f"{partition_clause} LOCATION {_path_literal(spark, path)}"
        )


def _register_files(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    partition_columns = DATE
    if Clustering.of(spark, path).is_bucketed:
        schema = StructType(list(schema)).add(BUCKET, "integer")
        partition_columns = f"{DATE}, {BUCKET}"
    _create_external_table(
        spark, name, path, schema, f"PARTITIONED BY ({partition_columns})"
    )
    sync_partitions(spark, name)
    drop_partitions(spark, name, zones.list_empty_dates(spark, path))


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Add new date partitions to the catalog, and drop those whose folder no longer exists."""
    with settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.sql(f"REPAIR TABLE {table_identifier(name)} SYNC PARTITIONS")


def drop_partitions(spark: SparkSession, name: str, dates: zones.Dates) -> None:
    """Drop date partitions from the catalog. Files are deleted only if the table is managed."""
    if dates:
        values = ("NULL" if date is None else f"'{date}'" for date in dates)
        partition_specs = ", ".join(f"PARTITION ({DATE} = {value})" for value in values)
        spark.sql(
            f"ALTER TABLE {table_identifier(name)} DROP IF EXISTS {partition_specs}"
        )


def write_managed_table(df: DataFrame, name: str) -> None:
    """Create or overwrite a zone as a managed table partitioned by date."""
    stored_schema = versions.evolve_schema(None, df.schema)
    writer = versions.to_storage_columns(
        zones.rebalance_by_date(df), stored_schema
    ).write.format("parquet")
    with settings(df.sparkSession, zones.WRITE_SETTINGS):
        writer.partitionBy(DATE).saveAsTable(table_identifier(name), mode="overwrite")
    zones.overwrite_stored_schema(
        df.sparkSession, table_location(df.sparkSession, name), stored_schema
    )


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the ``table_name`` of each table in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote(database)}").filter(~col("isTemporary"))
    return tables.select(lower("tableName").alias("table_name"))


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the ``dt`` of each partition in the catalog, with null for the undated partition."""
    partitions = spark.sql(f"SHOW PARTITIONS {table_identifier(name)}")
    return partitions.select(
        substring_index("partition", "=", -1).try_cast("date").alias(DATE)
    )


def get_table_stats(spark: SparkSession, database: str) -> DataFrame:
    """Return the ``row_count`` and the number of distinct dates for each table in a database."""
    tables = list_tables(spark, database)
    count_dfs = [tables.select("*", lit(0).alias("rows"), lit(0).alias("dates"))]
    for (name,) in tables.collect():
        table_df = spark.table(f"{quote(database)}.{quote(name)}")
        has_date_column = DATE in table_df.columns
        counts_by_date = table_df.groupBy([DATE] if has_date_column else []).count()
        count_dfs.append(
            counts_by_date.select(lit(name), "count", lit(int(has_date_column)))
        )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"), F.sum("dates").alias("partition_count"))
    )


def _path_literal(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
