"""Strict JSON parsing, and serialization that can omit selected fields."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    ltrim,
    map_keys,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

# NaN and Infinity are still allowed because writers, including Spark, emit them for doubles.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# By default, Spark truncates timestamps to milliseconds and formats them in the session time zone.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Random keys prevent input from spoofing the envelope it is parsed in.
_VALUE_KEY = uuid.uuid4().hex[:16]
_END_KEY = uuid.uuid4().hex[:16]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as struct parsing does.

    Spark reads this setting at execution time, so it must stay set for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def starts_with_json_object(text: Column) -> Column:
    """Check whether ``text`` starts with an opening brace, ignoring leading whitespace."""
    return ltrim(text, lit(" \t\r\n")).startswith("{")


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, or return null.

    Plain ``from_json`` ignores trailing content, returns partial rows and accepts an object in
    place of an array. To prevent this, the text is parsed as the first of exactly two members of
    an envelope object, where trailing content causes a parse error or an extra member.
    """
    envelope_schema = StructType().add("members", MapType(StringType(), data_type))
    envelope_schema = envelope_schema.add("problem", "string")
    prefix = f'{{"members":{{"{_VALUE_KEY}":'
    suffix = f',"{_END_KEY}":null}}}}'
    wrapped = concat(lit(prefix), text, lit(suffix))
    parsed = from_json(
        wrapped,
        envelope_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "problem"},
    )

    def extract_value(envelope: Column) -> Column:
        has_expected_keys = map_keys(envelope["members"]) == array(
            lit(_VALUE_KEY), lit(_END_KEY)
        )
        return when(
            has_expected_keys & envelope["problem"].isNull(),
            envelope["members"][_VALUE_KEY],
        )

    # The one-element array lets the condition and the result share a single parse.
    return transform(array(parsed), extract_value)[0]


def json_fields(value: Column) -> Column:
    """Extract a variant's members as a map of variants, or null if it isn't an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_elements(value: Column) -> Column:
    """Extract a variant's elements as an array of variants, or null if it isn't an array."""
    return try_variant_get(value, "$", "array<variant>")


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type name.

    The name is one of ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``.
    """
    types_by_prefix = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    lookup = create_map(
        *(lit(part) for pair in types_by_prefix.items() for part in pair)
    )
    json_type = try_element_at(lookup, substring(schema_of_variant(value), 1, 4))
    return when(value.isNotNull(), coalesce(json_type, lit("number")))


def to_json_text(value: Column, keep_nulls: bool = True) -> Column:
    """Serialize a nested value as single-line JSON with full-precision UTC timestamps."""
    return to_json(
        value,
        {**LOSSLESS_TIMESTAMP_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()},
    )


def to_json_omitting_fields(row: Column, omit_when: Mapping[str, Column]) -> Column:
    """Serialize a struct as JSON, omitting each field path in ``omit_when`` if its condition holds.

    Other null fields are written explicitly, so readers can tell a missing key from a null value.
    The plan has a branch per combination, though each row evaluates one; keep ``omit_when`` small.
    """
    if not omit_when:
        return to_json_text(row)
    (path, condition), *remaining = omit_when.items()
    json_without_field = to_json_omitting_fields(row.dropFields(path), dict(remaining))
    return when(condition, json_without_field).otherwise(
        to_json_omitting_fields(row, dict(remaining))
    )
