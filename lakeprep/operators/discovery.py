"""Infer schemas from raw JSON and track schema drift over time."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from lakeprep.functions.columns import prevent_filter_pushdown
from lakeprep.functions.dates import parse_iso_date
from lakeprep.functions.json_text import (
    allow_duplicate_keys,
    json_fields,
    json_kind,
    starts_with_json_object,
    parse_json_strict,
)
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize
from lakeprep.vocabulary import DATE, EVENT_TIME_ALIAS

REGISTRY_KEYS = ("feed", "json_key", "kind")

# Number of nesting levels each Spark job flattens before its result is materialized.
_LEVELS_PER_JOB = 4


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Keep the lines that are JSON objects and parse them into the variant column ``document``."""
    allow_duplicate_keys(lines.sparkSession)
    line = col("line")
    document = prevent_filter_pushdown(parse_json_strict(line, VariantType()))
    parsed = lines.filter(starts_with_json_object(line)).withColumn(
        "document", document
    )
    return parsed.dropna(subset="document")


def infer_schemas(lines: DataFrame, dataset: str = "feed") -> DataFrame:
    """Infer each dataset's nested field paths, with their data types and occurrence counts.

    A single pass reduces lines with the same schema to one example and a count. Only the examples
    are then flattened, level by level, to arbitrary depth.
    """
    schema_examples = (
        parse_json_objects(lines)
        .groupBy(dataset, schema_of_variant("document").alias("shape"))
        .agg(any_value("document").alias("value"), count("*").alias("lines"))
        .select(dataset, array().cast("array<string>").alias("path"), "value", "lines")
    )
    kind = col("kind")
    paths = materialize(
        _flatten_objects(schema_examples)
        .groupBy(dataset, "path")
        .agg(
            _common_type(kind).alias("data_type"),
            F.sum("lines").alias("present_count"),
            F.sum(when(kind == "null", col("lines")).otherwise(0)).alias("null_count"),
        ),
        "paths",
    )

    # A path is a leaf if it isn't a struct but all its ancestors are.
    non_structs = paths.filter(col("data_type") != "struct")
    prefixes = transform("path", lambda _, depth: F.slice("path", 1, depth + 1))
    ancestors = non_structs.select(
        dataset, col("path").alias("own"), explode(prefixes).alias("path")
    )
    leaves = (
        join_lookup(
            ancestors,
            non_structs.select(dataset, "path"),
            [dataset, "path"],
            "left_semi",
        )
        .groupBy(dataset, col("own").alias("path"))
        .count()
        .filter("count = 1")
    )
    valid_paths = leaves.select(dataset, explode(prefixes).alias("path")).distinct()
    return paths.join(valid_paths, [dataset, "path"], "left_semi").withColumn(
        "path", array_join("path", ".")
    )


def compute_field_drift(lines: DataFrame, nested_key: str = "payload") -> DataFrame:
    """Count the lines per date in which each key is populated, null or absent.

    Covers top-level keys and those directly under ``nested_key``. Every date lists every key seen
    on any date, so a dropped key is reported as absent.
    """
    document = col("document")
    date = parse_iso_date(try_variant_get(document, f"$.{EVENT_TIME_ALIAS}", "string"))
    nested = try_variant_get(document, f"$.{nested_key}", "variant")
    key_sets = (
        parse_json_objects(lines)
        .groupBy(
            date.alias(DATE),
            concat(
                _variant_keys(document, ""), _variant_keys(nested, f"{nested_key}.")
            ).alias("keys"),
        )
        .agg(count("*").alias("lines"))
    )
    key_sets = materialize(key_sets, "key-sets")

    is_null = col("is_null")
    line_count = col("lines")
    observed = key_sets.select(DATE, line_count, inline("keys")).select(
        DATE,
        "path",
        when(~is_null, line_count).alias("values"),
        when(is_null, line_count).alias("nulls"),
    )
    # The collected list holds one line count per date, so the date range bounds its size.
    daily_totals = key_sets.groupBy(DATE).agg(F.sum(line_count).alias("lines"))
    daily_totals = daily_totals.agg(collect_list(struct(DATE, "lines"))).scalar()
    paths = observed.select("path").distinct()
    path_dates = paths.withColumn("dates", daily_totals).select("path", inline("dates"))
    value_count, null_count = (
        coalesce(F.sum(name), lit(0)) for name in ("values", "nulls")
    )
    return (
        path_dates.unionByName(observed, allowMissingColumns=True)
        .groupBy(DATE, "path")
        .agg(
            value_count.alias("value_count"),
            null_count.alias("null_count"),
            (F.sum(line_count) - value_count - null_count).alias("absent_count"),
        )
    )


def key_register(lines: DataFrame) -> DataFrame:
    """Return line counts and first/last-seen times per feed, top-level key and JSON type."""
    fields = parse_json_objects(lines).select(
        "feed",
        "landed_at",
        "line_id",
        explode(json_fields(col("document"))).alias("key", "value"),
    )
    entries = fields.select(
        "feed",
        col("key").alias("json_key"),
        json_kind(col("value")).alias("kind"),
        lit(1).alias("line_count"),
        col("landed_at").alias("first_landed_at"),
        col("line_id").alias("first_line_id"),
        col("landed_at").alias("last_landed_at"),
    )
    return merge_key_entries(entries)


def merge_key_entries(entries: DataFrame) -> DataFrame:
    """Merge key registry entries as if all their lines had been processed in one batch."""
    first_seen = F.min(struct("first_landed_at", "first_line_id"))
    return entries.groupBy(*REGISTRY_KEYS).agg(
        F.sum("line_count").alias("line_count"),
        first_seen["first_landed_at"].alias("first_landed_at"),
        first_seen["first_line_id"].alias("first_line_id"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def _flatten_objects(objects: DataFrame) -> DataFrame:
    """Flatten the objects in ``value`` to one row per nested field, with ``path`` and ``kind``."""
    passthrough_cols = [
        name for name in objects.columns if name not in ("path", "value")
    ]
    value = col("value")
    is_integer = schema_of_variant(value) == "BIGINT"
    results = []
    while True:
        levels = [objects]
        for _ in range(_LEVELS_PER_JOB):
            fields = levels[-1].select(
                *passthrough_cols,
                "path",
                explode(json_fields(value)).alias("key", "value"),
            )
            levels.append(fields.withColumn("path", array_append("path", col("key"))))
        deepest_level = levels[-1].withColumn("open", json_kind(value) == "object")
        flattened = reduce(
            DataFrame.union,
            [level.withColumn("open", lit(False)) for level in levels[1:-1]],
            deepest_level,
        )
        flattened = materialize(
            flattened.select(
                *passthrough_cols,
                "path",
                when(is_integer, "integer").otherwise(json_kind(value)).alias("kind"),
                when(col("open"), value).alias("value"),
            ),
            "members",
        )
        results.append(flattened.drop("value"))
        objects = flattened.filter(value.isNotNull()).drop("kind")
        if objects.isEmpty():
            return reduce(DataFrame.union, results)


def _common_type(kind: Column) -> Column:
    kinds = array_join(sort_array(collect_set(nullif(kind, lit("null")))), " ")
    return (
        when(kinds == "object", "struct")
        .when(kinds.isin("array", "boolean"), kinds)
        .when(kinds == "integer", "bigint")
        .when(kinds.isin("number", "integer number"), "double")
        .otherwise("string")
    )


def _variant_keys(value: Column, prefix: str) -> Column:
    """Return a variant's keys with a null flag for each, or an empty array for a non-object."""
    keys = transform(
        map_entries(json_fields(value)),
        lambda entry: struct(
            concat(lit(prefix), entry["key"]).alias("path"),
            is_variant_null(entry["value"]).alias("is_null"),
        ),
    )
    return coalesce(keys, array())
