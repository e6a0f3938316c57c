"""Event star schema: a date-partitioned fact table and dimensions with stable surrogate keys.

All tables are append-only, and only missing rows are inserted. Dimension members are loaded before
the facts that reference them. Loads are therefore idempotent without tracking any state: they can
be interrupted, rerun or contain overlapping data. Concurrent writers are not supported.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from lakeprep.operators.skew import join_lookup, prefilter_by_keys, with_running_total
from lakeprep.sources import catalog, files, zones
from lakeprep.sources.scratch import materialized
from lakeprep.vocabulary import DATE

# Maps each dimension to the event field that holds its value.
DIMENSION_FIELDS = {
    "source": "source",
    "message": "message",
    "region": "payload.region",
    "sku": "payload.sku",
}
FACT_TABLE = "fact_events"

# For key assignment, new members are split into 4,096 blocks by the top bits of their hash.
_BLOCK_SHIFT = 52


@dataclass(frozen=True)
class Warehouse:
    """Directory layout of the fact table and the dimension tables."""

    root: str

    @property
    def facts(self) -> str:
        """Path of the fact table: one row per delivered event, partitioned by date."""
        return files.join(self.root, FACT_TABLE)

    def dimension(self, name: str) -> str:
        """Return the path of a dimension table: one key per distinct value, including null."""
        return files.join(self.root, f"dim_{name}")


def load_events(staged: DataFrame, warehouse: Warehouse) -> None:
    """Load new staged events, deduplicated by ``ingest_no``, and their new dimension members.

    Rows with the same ``ingest_no`` are duplicates and share a date, so only the partitions for
    this load's dates are scanned.
    """
    spark = staged.sparkSession
    dimension_cols = [
        col(field).alias(name) for name, field in DIMENSION_FIELDS.items()
    ]
    events = staged.select(
        "ingest_no", "event_id", "payload.amount", *dimension_cols, DATE
    )
    existing = zones.read_dates(
        spark, warehouse.facts, zones.get_distinct_dates(events), "ingest_no bigint"
    )
    existing_keys = prefilter_by_keys(
        existing.select("ingest_no"), events, ["ingest_no"]
    )
    new_events = events.dropDuplicates(["ingest_no"]).join(
        existing_keys, "ingest_no", "left_anti"
    )
    with materialized(new_events, "facts") as facts:
        _add_members(facts, warehouse)
        for name in DIMENSION_FIELDS:
            facts = join_lookup(
                facts, read_members(spark, warehouse, name), [name]
            ).drop(name)
        zones.append_rows(facts, warehouse.facts)


def read_members(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """Read a dimension table, with the columns ``<name>_key`` and ``<name>``."""
    path = warehouse.dimension(name)
    schema = f"{name}_key bigint, {name} string"
    if not files.exists(spark, path):
        return zones.create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def register_warehouse(
    spark: SparkSession, warehouse: Warehouse, database: str
) -> None:
    """Register the ``fact_events`` and ``dim_<name>`` tables, or refresh them after a load."""
    for name in DIMENSION_FIELDS:
        schema = read_members(spark, warehouse, name).schema
        catalog.register_folder(
            spark, f"{database}.dim_{name}", warehouse.dimension(name), schema
        )
    catalog.register_table(spark, f"{database}.{FACT_TABLE}", warehouse.facts)


def denormalize_facts(spark: SparkSession, database: str) -> DataFrame:
    """Join the registered facts to their dimensions, returning each surrogate key and its value."""
    facts = spark.table(f"{database}.{FACT_TABLE}")
    columns = []
    for name in DIMENSION_FIELDS:
        facts = facts.join(spark.table(f"{database}.dim_{name}"), f"{name}_key")
        columns += [f"{name}_key", name]
    return facts.select("ingest_no", "event_id", DATE, "amount", *columns)


def _add_members(facts: DataFrame, warehouse: Warehouse) -> None:
    """Append new members, assigning sequential surrogate keys in one pass over all dimensions."""
    spark = facts.sparkSession
    member_cols = ["dimension", "value"]
    incoming = facts.unpivot([], list(DIMENSION_FIELDS), *member_cols).distinct()
    tables = (
        read_members(spark, warehouse, n).select("*", lit(n)) for n in DIMENSION_FIELDS
    )
    existing = reduce(DataFrame.union, tables).toDF("key", "value", "dimension")
    new_members = join_lookup(
        incoming, existing.select(*member_cols), member_cols, "left_anti"
    )
    new_members = new_members.withColumns({"hash": xxhash64("value"), "one": lit(1)})
    block = shiftright("hash", _BLOCK_SHIFT)
    with materialized(
        with_running_total(new_members, ["dimension"], "hash", block, "one"), "keys"
    ) as new_members:
        max_keys = dict(existing.groupBy("dimension").agg(F.max("key")).collect())
        for (name,) in new_members.select("dimension").distinct().collect():
            surrogate_key = col("running_total") + max_keys.get(name, 0)
            inserts = new_members.filter(col("dimension") == name).select(
                surrogate_key, "value"
            )
            zones.append_unpartitioned(
                inserts.toDF(f"{name}_key", name), warehouse.dimension(name)
            )
