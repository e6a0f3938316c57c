"""Flatten nested JSON with an unknown schema into joinable tables.

Each feed has a main table with one row per line, and one child table per array with one row per
element. Every row has a ``line_id``. In a child table, ``position_1`` onwards hold the zero-based
index in each enclosing array, outermost first. The join key to the parent table is ``line_id``
plus all but the last position column.

Each string, number or boolean path gets a typed column; mixed-type paths get one column per type.
Names are plain SQL identifiers. The original feed name and paths are stored in column metadata.
"""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    inline,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField

from lakeprep.functions.json_text import json_elements, json_fields, json_kind
from lakeprep.functions.schemas import as_schema

# A JSON path as a tuple of object keys, with ``None`` for each array level.
Path = tuple[str | None, ...]

CELLS_SCHEMA = """feed string, line_id bigint, table_path string, path string, positions string,
    text_value string, number_value double, boolean_value boolean"""
# Exceeding this limit suggests that object keys contain data and can't be mapped to columns.
MAX_PATHS = 100_000

_LEVELS_PER_JOB = 6
_KIND_OF_TYPE = {
    "string": "string",
    "bigint": "number",
    "double": "number",
    "boolean": "boolean",
}


@dataclass(frozen=True)
class FlatTable:
    """Definition of a flattened table. ``values`` maps column names to (JSON path, SQL type)."""

    feed: str
    name: str
    path: Path
    values: Mapping[str, tuple[Path, str]]


def plan_tables(documents: DataFrame, max_paths: int = MAX_PATHS) -> list[FlatTable]:
    """Infer the table definitions for each ``feed`` from the ``document`` variant column.

    Paths are deduplicated on the executors, so only distinct paths are collected to the driver.
    Raises ``ValueError`` if there are more than ``max_paths``.
    """
    kinds_by_feed: dict[str, dict[Path, set[str]]] = defaultdict(
        lambda: defaultdict(set)
    )
    for feed, path, kind in _collect_leaf_paths(documents, max_paths):
        kinds_by_feed[feed][path].add(kind)
    return [
        table
        for feed in sorted(kinds_by_feed)
        for table in _plan_feed_tables(feed, kinds_by_feed[feed])
    ]


def extract_table_rows(documents: DataFrame, table: FlatTable) -> DataFrame:
    """Extract the rows of ``table`` from its feed's documents without a shuffle."""
    df = documents.select("line_id", col("document").alias("value"))
    value, position_cols = col("value"), []
    for segment in table.path:
        if segment is None:
            element = posexplode(json_elements(value))
            name = _position_column_name(len(position_cols))
            df = df.select("line_id", *position_cols, element.alias(name, "value"))
            value = col("value")
            position_cols = [*position_cols, name]
        else:
            value = _get_variant_field(value, segment)

    value_cols = []
    for name, (path, sql_type) in table.values.items():
        leaf = value
        for key in path[len(table.path) :]:
            leaf = _get_variant_field(leaf, key)
        matches_type = json_kind(leaf) == _KIND_OF_TYPE[sql_type]
        typed_value = when(matches_type, try_variant_get(leaf, "$", sql_type))
        value_cols.append(typed_value.alias(name, metadata={"path": path_text(path)}))
    metadata = {"feed": table.feed, "table_path": path_text(table.path)}
    return df.select(
        col("line_id").alias("line_id", metadata=metadata), *position_cols, *value_cols
    )


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot a flattened table to ``CELLS_SCHEMA``, with one row per non-null value."""
    metadata = df.schema["line_id"].metadata
    value_fields = [field for field in df.schema if "path" in field.metadata]
    position_cols = df.columns[1 : len(df.columns) - len(value_fields)]

    def build_cell(field: StructField) -> Column:
        value = col(field.name)
        kind = _KIND_OF_TYPE[field.dataType.simpleString()]
        typed_values = (
            (value if kind == _KIND_OF_TYPE[sql_type] else lit(None)).cast(sql_type)
            for sql_type in ("string", "double", "boolean")
        )
        return when(
            value.isNotNull(), struct(lit(field.metadata["path"]), *typed_values)
        )

    cell_schema = (
        "path: string, text_value: string, number_value: double, boolean_value: boolean"
    )
    cells = array(*map(build_cell, value_fields)).cast(f"array<struct<{cell_schema}>>")
    return df.select(
        lit(metadata["feed"]).alias("feed"),
        "line_id",
        lit(metadata["table_path"]).alias("table_path"),
        concat_ws(".", *position_cols).alias("positions"),
        inline(array_compact(cells)),
    ).select(as_schema(CELLS_SCHEMA).names)


def path_text(path: Path) -> str:
    """Format a path as a string, e.g. ``route.stops[].seq``."""
    return "".join("[]" if segment is None else f".{segment}" for segment in path)[1:]


def _collect_leaf_paths(
    documents: DataFrame, max_paths: int
) -> set[tuple[str, Path, str]]:
    """Collect the distinct (feed, path, JSON kind) of all leaves, including empty containers."""
    value, child = col("value"), col("child")
    null_key = lit(None).cast("string").alias("key")
    children = coalesce(
        map_entries(json_fields(value)),
        transform(
            json_elements(value),
            lambda element: struct(null_key, element.alias("value")),
        ),
    )
    has_children = coalesce(array_size(children), lit(0)) > 0
    kind = when(schema_of_variant(value) == "BIGINT", "integer").otherwise(
        json_kind(value)
    )
    child_path = when(child.isNull(), col("path")).otherwise(
        array_append("path", child["key"])
    )

    root_path = array().cast("array<string>").alias("path")
    nodes = documents.select("feed", root_path, col("document").alias("value"))
    leaves = set()
    while True:
        for _ in range(_LEVELS_PER_JOB):
            nodes = nodes.withColumn("child", explode_outer(children)).select(
                "feed",
                child_path.alias("path"),
                coalesce(child["value"], value).alias("value"),
            )
        paths = nodes.select(
            "feed", "path", when(~has_children, kind).alias("kind")
        ).distinct()
        paths = paths.limit(max_paths + 1).collect()
        if len(leaves) + len(paths) > max_paths:
            raise ValueError(
                f"the feeds have over {max_paths} paths; some keys may be data"
            )
        leaves |= {(row.feed, tuple(row.path), row.kind) for row in paths if row.kind}
        if all(row.kind for row in paths):
            return leaves
        nodes = nodes.filter(has_children)


def _plan_feed_tables(
    feed: str, kinds_by_path: Mapping[Path, set[str]]
) -> list[FlatTable]:
    columns_by_table: dict[Path, dict[tuple[Path, str], str]] = {(): {}}
    for path in sorted(kinds_by_path, key=path_text):
        array_paths = [
            path[: i + 1] for i, segment in enumerate(path) if segment is None
        ]
        for array_path in (
            [*array_paths, (*path, None)]
            if "array" in kinds_by_path[path]
            else array_paths
        ):
            columns_by_table.setdefault(array_path, {})
        table_path = array_paths[-1] if array_paths else ()
        types = _sql_types(kinds_by_path[path])
        for sql_type in types:
            name = _path_to_identifier(path[len(table_path) :]) or "value"
            columns_by_table[table_path][path, sql_type] = (
                name if len(types) == 1 else f"{name}_{sql_type}"
            )

    table_names = _disambiguate_names(
        {path: _path_to_identifier(path) for path in columns_by_table if path}, {"main"}
    )
    tables = []
    for path, candidate_names in columns_by_table.items():
        key_cols = {"line_id", *map(_position_column_name, range(path.count(None)))}
        columns = {
            name: spec
            for spec, name in _disambiguate_names(candidate_names, key_cols).items()
        }
        tables.append(FlatTable(feed, table_names.get(path, "main"), path, columns))
    return tables


def _sql_types(kinds: set[str]) -> list[str]:
    """Map JSON kinds to SQL types. Integers widen to double only if mixed with other numbers."""
    type_by_kind = {"string": "string", "number": "double", "boolean": "boolean"}
    if "number" not in kinds:
        type_by_kind["integer"] = "bigint"
    return [sql_type for kind, sql_type in type_by_kind.items() if kind in kinds]


def _path_to_identifier(path: Path) -> str:
    name = "_".join(segment for segment in path if segment is not None)
    name = re.sub("[^a-z0-9_]", "_", name.lower())[-100:]
    return name if not path or name[:1].isalpha() else f"x{name}"


def _disambiguate_names[Item](
    candidate_names: Mapping[Item, str], reserved: set[str]
) -> dict[Item, str]:
    """Resolve collisions by appending the item's checksum to any reserved or duplicate name."""
    name_counts = Counter([*candidate_names.values(), *reserved])

    def checksum(item: Item) -> str:
        return hashlib.sha256(ascii(item).encode()).hexdigest()[:12]

    return {
        item: name if name_counts[name] == 1 else f"{name}_{checksum(item)}"
        for item, name in candidate_names.items()
    }


def _position_column_name(depth: int) -> str:
    return f"position_{depth + 1}"


def _get_variant_field(value: Column, key: str) -> Column:
    """Return field ``key`` as a variant, using a map lookup for keys JSON paths may not support."""
    if re.fullmatch(r"\w+", key):
        return try_variant_get(value, f"$.{key}", "variant")
    return try_element_at(json_fields(value), lit(key))
