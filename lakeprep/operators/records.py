"""Current state, change history and entity resolution for repeatedly fetched catalogue records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from lakeprep.functions.columns import matches
from lakeprep.functions.dates import SECONDS_PER_HOUR, to_time_bucket
from lakeprep.operators.components import connected_components
from lakeprep.operators.skew import (
    join_lookup,
    latest_per_key,
    median_of_ranks,
    with_previous,
    with_running_total,
    with_value_ranks,
)
from lakeprep.sources.scratch import materialize
from lakeprep.vocabulary import DATE

FETCH_ORDER = ("fetched_at", "ingest_no")
TRACKED_COLUMNS = ("name", "fall", "year", "mass")
_GRAMS = r"\d+(?:\.\d+)?"


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Return the records whose id is neither null nor empty."""
    return records.filter(col("id") != "")


def summarize_by_decade(staged: DataFrame) -> DataFrame:
    """Compute the count and exact median mass of the latest records by decade and ``fall``."""
    keys = ["decade", "fall"]
    year, mass = F.year(DATE), col("mass")
    versions = filter_records_with_id(staged).select(
        "id",
        *FETCH_ORDER,
        (year - year % 10).alias("decade"),
        "fall",
        when(matches(mass, _GRAMS), mass.cast("double")).alias("grams"),
    )
    mass_counts = (
        latest_per_key(versions, ["id"], FETCH_ORDER)
        .groupBy(*keys, "grams")
        .agg(count("*").alias("records"))
        .withColumn(
            "weighed", when(col("grams").isNotNull(), col("records")).otherwise(0)
        )
    )
    return (
        with_value_ranks(mass_counts, keys, "grams", "weighed")
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("weighed").alias("weighed_count"),
            median_of_ranks("grams").alias("median_mass"),
        )
    )


def extend_history(current: DataFrame | None, fetches: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from each id's ``current`` version and its later ``fetches``.

    A new version starts whenever a tracked column differs from the previous fetch. The output
    includes the current versions, with ``valid_to`` set on those that have been superseded.
    """
    valid_fetches = filter_records_with_id(fetches).select(
        "id", *FETCH_ORDER, *TRACKED_COLUMNS
    )
    # ``step`` is the version increment: 1 for a fetch, the full ``version_no`` for a stored row.
    versions = latest_per_key(
        valid_fetches, ["id", "fetched_at"], ["ingest_no"]
    ).select(
        "id",
        *TRACKED_COLUMNS,
        col("fetched_at").alias("valid_from"),
        lit(1).alias("step"),
    )
    if current is not None:
        stored = current.select(
            "id", *TRACKED_COLUMNS, "valid_from", col("version_no").alias("step")
        )
        versions = versions.unionByName(stored)

    valid_from = col("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    hour_bucket = to_time_bucket(valid_from, SECONDS_PER_HOUR)
    lagged = with_previous(
        versions, ["id"], [valid_from], hour_bucket, tracked_values, "before"
    )
    has_changed = ~tracked_values.eqNullSafe(col("before"))
    changes = materialize(lagged.filter(has_changed).drop("before"), "changes")
    numbered = with_running_total(changes, ["id"], "valid_from", hour_bucket, "step")
    return with_previous(
        numbered, ["id"], [valid_from.desc()], hour_bucket, valid_from, "valid_to"
    ).select(
        "id",
        col("running_total").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        valid_from,
        "valid_to",
    )


def link_records(records: DataFrame) -> DataFrame:
    """Cluster deliveries into catalogue entries by transitively matching on id or name.

    Names are trimmed and lowercased for comparison. Each id and name is represented by its lowest
    ``ingest_no``, so a delivery adds a single graph edge however common its id or name is. An
    entry that never changed adds no edges.
    """
    deliveries = records.select(
        "ingest_no",
        nullif(col("id"), lit("")).alias("id"),
        nullif(lower(trim("name")), lit("")).alias("name"),
    ).distinct()
    labelled = deliveries
    for key in ("id", "name"):
        min_ingest_no = F.min("ingest_no").alias(f"by_{key}")
        first_deliveries = deliveries.dropna(subset=key).groupBy(key).agg(min_ingest_no)
        labelled = join_lookup(labelled, first_deliveries, [key], "left")
    labelled = materialize(labelled.drop("id", "name"), "deliveries")

    roots = connected_components(labelled.select("by_id", "by_name"))
    nodes = labelled.withColumn("node", coalesce("by_id", "by_name", "ingest_no"))
    entries = join_lookup(nodes, roots, ["node"], "left").select(
        "ingest_no", "by_id", coalesce("root", "node").alias("entry_no")
    )
    entry_sizes = entries.groupBy("entry_no").agg(
        count("*").alias("entry_size"),
        count_if(col("by_id") == col("ingest_no")).alias("id_count"),
    )
    return join_lookup(entries, entry_sizes, ["entry_no"]).select(
        "ingest_no", "entry_no", "entry_size", "id_count"
    )
