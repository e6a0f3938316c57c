"""Convert downloaded JSON arrays to JSON Lines."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    json_object_keys,
    lit,
    posexplode,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeprep.functions.json_text import parse_json_strict
from lakeprep.vocabulary import INGEST_ID, INGEST_ID_FORMAT, INGEST_ID_PREFIX


def split_arrays(
    bodies: DataFrame,
    id_prefix: str = INGEST_ID_PREFIX,
    first_position: Column | int = 0,
) -> DataFrame:
    """Explode each ``body`` that is a valid JSON array of objects into one row per object.

    ``position`` starts at ``first_position``. ``line`` is the object as single-line JSON with all
    its keys. An ``_ingest_id`` is derived from the position unless that key exists, even as null.
    """
    body = col("body")
    objects = when(
        _is_object_array(body), parse_json_strict(body, ArrayType(StringType()))
    )
    elements = bodies.select("*", posexplode(objects).alias("position", "line")).drop(
        "body"
    )
    elements = elements.withColumn("position", col("position") + first_position)

    line = col("line")
    escaped_prefix = json.dumps(id_prefix)[1:-1]
    ingest_id = format_string(INGEST_ID_FORMAT, lit(escaped_prefix), "position")
    suffix = when(line == "{}", "}").otherwise(concat(lit(","), substr(line, lit(2))))
    line_with_id = concat(lit(f'{{"{INGEST_ID}":"'), ingest_id, lit('"'), suffix)
    has_id = line.contains(INGEST_ID) & array_contains(
        json_object_keys(line), INGEST_ID
    )
    return elements.withColumn("line", when(has_id, line).otherwise(line_with_id))


def find_rejected_bodies(bodies: DataFrame) -> DataFrame:
    """Return the bodies that ``split_arrays`` rejects, each with a ``reason``."""
    body = col("body")
    reason = (
        when(body.isNull() | ~body.rlike(r"\S"), "empty")
        .when(parse_json_strict(body, StringType()).isNull(), "malformed")
        .when(~body.rlike(r"\A\s*\["), "not_an_array")
        .otherwise("not_all_objects")
    )
    return bodies.filter(~_is_object_array(body)).withColumn("reason", reason)


def _is_object_array(body: Column) -> Column:
    objects = parse_json_strict(body, ArrayType(StructType()))
    return coalesce(forall(objects, lambda item: item.isNotNull()), lit(False))
