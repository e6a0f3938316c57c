"""Parse JSON lines into typed rows without dropping a line because of a bad value.

An inferred schema preserves every value: a field with mixed JSON types becomes a variant, which
zones store as a string along with each value's JSON type. A value that doesn't match its declared
type is set to null and saved in the row's ``_rescued`` list. Only lines that aren't JSON objects
are treated as corrupt.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import schema_of_variant_agg, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeprep.functions import conversions as sql
from lakeprep.functions import long_integers
from lakeprep.functions.columns import quote
from lakeprep.functions.fitting import SchemaCoercer
from lakeprep.functions.json_text import (
    allow_duplicate_keys,
    is_blank,
    json_fields,
    starts_with_json_object,
    parse_json_strict,
)
from lakeprep.functions.schemas import (
    as_schema,
    merge_duplicate_fields,
    replaced,
    disambiguate_field_names,
    with_string_labels,
)
from lakeprep.session import settings
from lakeprep.vocabulary import CORRUPT_RECORD, LOAD_ID, RESCUED

# Without this, inference may merge keys that differ only in case and lose one of them.
INFERENCE_SETTINGS = {"spark.sql.caseSensitive": "true"}

# Parquet can't store an empty struct, so an object that is always {} gets this null field.
_PLACEHOLDER_FIELD = StructField("_empty", NullType())
_LONG_DIGITS = 18
_LONG_INTEGER = DecimalType(38, 0)
_WHOLE_FRACTION = r"\d+\.0+"


def infer_schema(lines: DataFrame) -> StructType:
    """Infer the merged schema of all JSON objects in the ``line`` column in one pass.

    Mixed numeric types widen to double unless that would round an integer; any other mix becomes a
    variant. ``""`` counts as a string and ``{}`` as an object. All-null fields become strings.
    Years and ids are integers or strings.
    """
    return replaced(_infer_schema(lines), NullType(), StringType())


def infer_load_schema(lines: DataFrame) -> StructType:
    """Infer a schema like ``infer_schema``, but for a single incremental load.

    Nulls and empty arrays carry no type information, and defaulting them to string would give the
    field mixed types across loads. They are omitted, or typed as void where omitting them would
    lose an array or object.
    """
    return StructType(
        [
            f
            for f in _drop_null_type_fields(_infer_schema(lines))
            if f.dataType != NullType()
        ]
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType | str | None = None,
    declared: StructType | str | None = None,
    infer: Callable[[DataFrame], StructType] = infer_schema,
) -> DataFrame:
    """Parse each non-blank ``line`` into one column per top-level key, keeping other columns.

    Uses ``schema`` if provided. Otherwise fields are inferred, except for the ``declared`` ones,
    which are included even if no line has them. String fields accept any value as text. If any
    other type is specified, a ``_rescued`` column is added, as in ``enforce_schema``.

    A line that isn't a single JSON object is never dropped. Its text goes to ``_corrupt_record``
    and its fields are null. For duplicate keys, the last value is used.
    """
    explicit_schema = as_schema(
        schema if schema is not None else declared or StructType()
    ).toNullable()
    inferred_schema = [] if schema is not None else infer(lines)
    target_schema = StructType(
        list(
            {
                field.name: field for field in [*inferred_schema, *explicit_schema]
            }.values()
        )
    )
    read_schema = replaced(target_schema, NullType(), StringType())
    coercer = SchemaCoercer(strict=False)

    # Most lines parse directly with the schema. The rest fall back to field-by-field parsing.
    typed = _drop_blank_lines(lines).withColumn(
        "_typed", parse_json_strict(F.col("line"), read_schema)
    )
    parsed = typed.withColumn("_members", when(F.col("_typed").isNull(), _members()))
    fallback_exprs = {
        f.name: f"try_cast(_members[{sql.literal(f.name)}] AS {sql.type_sql(f.dataType)})"
        for f in read_schema
    } | coercer.fields("_members", explicit_schema)
    resolved_schema = _resolve_name_conflicts(read_schema, lines)
    struct_exprs = ("_typed", sql.struct_sql("_members", fallback_exprs))
    coalesce_args = ", ".join(
        f"CAST({expr} AS {sql.type_sql(resolved_schema)})" for expr in struct_exprs
    )
    parsed = sql.select(parsed, "*", f"coalesce({coalesce_args}) AS _fields")

    fields = sql.fields_sql(
        "_fields.", resolved_schema, _resolve_name_conflicts(target_schema, lines)
    )
    if not all(coercer.takes_all(field.dataType) for field in explicit_schema):
        fields[RESCUED] = (
            f"if(_members IS NULL, NULL, {_rescued(coercer, explicit_schema)})"
        )
    return _select_output_columns(
        parsed, lines, fields, "_typed IS NULL AND _members IS NULL"
    )


def enforce_schema(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse like ``parse_lines``, but strictly enforce ``schema`` and rescue nonconforming values.

    Keys are case-sensitive, and null is valid for every type. A value of the wrong JSON type, such
    as a quoted number, is set to null without affecting the line's other fields. ``_rescued`` lists
    these values and those of all undeclared keys, each with its dotted ``path`` and its ``value``
    as JSON, sorted by path. It is null if there are none.
    """
    schema = as_schema(schema).toNullable()
    coercer = SchemaCoercer(strict=True)
    pairs = zip(
        _resolve_name_conflicts(schema, lines),
        coercer.fields("_members", schema).values(),
        strict=True,
    )
    fields = {
        field.name: f"CAST({expr} AS {sql.type_sql(field.dataType)})"
        for field, expr in pairs
    }
    parsed = _drop_blank_lines(lines).withColumn("_members", _members())
    fields[RESCUED] = _rescued(coercer, schema)
    return _select_output_columns(parsed, lines, fields, "_members IS NULL")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    allow_duplicate_keys(lines.sparkSession)
    return lines.filter(~is_blank(F.col("line")))


def _members() -> Column:
    return json_fields(parse_json_strict(F.col("line"), VariantType()))


def _rescued(coercer: SchemaCoercer, schema: StructType) -> str:
    mismatches_sql = f"array(sort_array({coercer.misfits('_members', schema)}))"
    return (
        f"transform({mismatches_sql}, _found -> if(size(_found) > 0, _found, NULL))[0]"
    )


def _resolve_name_conflicts(schema: StructType, lines: DataFrame) -> StructType:
    return disambiguate_field_names(
        schema, [*_passthrough_columns(lines), CORRUPT_RECORD, LOAD_ID, RESCUED]
    )


def _select_output_columns(
    parsed: DataFrame, lines: DataFrame, fields: dict, is_corrupt: str
) -> DataFrame:
    fields = fields | {CORRUPT_RECORD: f"if({is_corrupt}, line, NULL)"}
    return sql.select(
        parsed, *map(quote, _passthrough_columns(lines)), *sql.alias_fields(fields)
    )


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]


def _infer_schema(lines: DataFrame) -> StructType:
    line = F.col("line")
    schema, marked_schema = _infer_merged_schemas(
        lines,
        line,
        long_integers.mark_matching_numbers(line, long_integers.LONG_INTEGER_PATTERN),
    )
    long_int_paths = long_integers.find_marked_paths(marked_schema)
    decimal_paths = long_integers.find_paths_by_type(schema, _LONG_INTEGER)
    # A mix of 1 and 2.0 infers the same type as a 20-digit integer, so check the raw lines.
    fractional_paths = decimal_paths - long_int_paths
    if decimal_paths & long_int_paths:
        [marked_schema] = _infer_merged_schemas(
            lines, long_integers.mark_matching_numbers(line, _WHOLE_FRACTION)
        )
        fractional_paths |= decimal_paths & long_integers.find_marked_paths(
            marked_schema
        )
    schema = long_integers.replace_type_at_paths(schema, fractional_paths, DoubleType())
    schema = long_integers.to_lossless_schema(
        schema, long_int_paths & long_integers.find_paths_by_type(schema, DoubleType())
    )
    return with_string_labels(schema, instead_of=(FractionalType, *sql.NESTED_TYPES))


def _infer_merged_schemas(lines: DataFrame, *json_cols: Column) -> list[StructType]:
    """Infer a merged schema for each JSON column, all in a single pass."""
    allow_duplicate_keys(lines.sparkSession)
    variant_cols = {
        f"_{i}": parse_json_strict(col, VariantType())
        for i, col in enumerate(json_cols)
    }
    parsed = lines.filter(starts_with_json_object(F.col("line"))).withColumns(
        variant_cols
    )
    with settings(lines.sparkSession, INFERENCE_SETTINGS):
        [variant_schemas] = parsed.agg(
            *map(schema_of_variant_agg, variant_cols)
        ).collect()
    return list(map(_from_variant_schema, variant_schemas))


def _from_variant_schema(found: str) -> StructType:
    if found in ("VOID", "OBJECT<>"):
        return StructType()
    # A variant schema is valid DDL once OBJECT is replaced with STRUCT. Skip quoted keys.
    ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", found)
    return merge_duplicate_fields(_to_storable_type(DataType.fromDDL(ddl)))


def _to_storable_type(found: DataType) -> DataType:
    if isinstance(found, ArrayType):
        return ArrayType(_to_storable_type(found.elementType))
    if isinstance(found, StructType):
        fields = [
            StructField(field.name, _to_storable_type(field.dataType))
            for field in found
        ]
        return StructType(fields or [_PLACEHOLDER_FIELD])
    if isinstance(found, DecimalType):
        is_long_integer = found.scale == 0 and found.precision > _LONG_DIGITS
        return _LONG_INTEGER if is_long_integer else DoubleType()
    return found


def _drop_null_type_fields(found: DataType) -> DataType:
    if isinstance(found, ArrayType):
        return ArrayType(_drop_null_type_fields(found.elementType))
    if not isinstance(found, StructType):
        return found
    fields = [
        StructField(field.name, _drop_null_type_fields(field.dataType))
        for field in found
    ]
    return StructType(
        [field for field in fields if field.dataType != NullType()] or fields
    )
