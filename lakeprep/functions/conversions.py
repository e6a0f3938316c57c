"""SQL expression builders for casting between the types a JSON field can have.

They return SQL strings rather than Columns because the catalog views use the same casts.

A field with mixed JSON types is a variant. Casting it to string leaves strings unchanged and
serializes other values as canonical JSON: sorted keys, no null members and numbers in plain decimal
notation. A value's string form is therefore independent of any intermediate casts.
"""

import zlib

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeprep.functions.columns import quote
from lakeprep.session import disable_variable_substitution

NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# The last alternative consumes whole strings so their contents are never matched as members.
_NULL_MEMBER_PATTERN = rf",{_JSON_STRING_PATTERN}:null|{_JSON_STRING_PATTERN}:null,?|({_JSON_STRING_PATTERN})"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select(df: DataFrame, *expressions: str) -> DataFrame:
    """Run ``selectExpr`` without variable substitution, since field names come from the data."""
    with disable_variable_substitution(df.sparkSession, *expressions):
        return df.selectExpr(*expressions)


def type_sql(data_type: DataType) -> str:
    """Render a data type as SQL with all field names quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quote(f.name)}: {type_sql(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def add_case_suffix(name: str) -> str:
    """Append a checksum to disambiguate ``name`` from names that differ only in case."""
    return f"{name}_{zlib.crc32(name.encode()):08x}"


def strip_case_suffix(name: str) -> str:
    """Undo ``add_case_suffix`` if the checksum matches; otherwise return ``name`` unchanged."""
    key = name.rpartition("_")[0]
    return key if add_case_suffix(key) == name else name


def make_lambda_arg_name(expr: str) -> str:
    """Generate a lambda argument name that doesn't shadow any used in ``expr``."""
    return f"_item{zlib.crc32(expr.encode()):x}"


def members_sql(variant: str) -> str:
    """Build SQL that extracts a variant's members as a map, or null if it isn't an object."""
    return f"try_variant_get({variant}, '$', 'map<string,variant>')"


def member_sql(members: str, key: str) -> str:
    """Build SQL that looks up ``key`` in the map from ``members_sql``."""
    return f"{members}[{literal(key)}]"


def elements_sql(variant: str) -> str:
    """Build SQL that extracts a variant's elements, or null if it isn't an array."""
    return f"try_variant_get({variant}, '$', 'array<variant>')"


def kind_sql(variant: str) -> str:
    """Build SQL for a variant's JSON type name, or null for both SQL null and JSON null."""
    return f"""CASE substr(coalesce(schema_of_variant({variant}), 'VOID'), 1, 4)
        WHEN 'VOID' THEN NULL WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean'
        WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END"""


def variant_sql(text: str, json_type: str) -> str:
    """Build SQL that restores a variant from its text and JSON type. A null type means string."""
    parsed = f"if({json_type} != 'string', try_parse_json({text}), NULL)"
    return f"coalesce({parsed}, CAST({text} AS variant))"


def cast_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL that casts ``expr`` to ``target_type``, yielding null for incompatible values.

    Struct fields are matched by name, and missing fields are null. Strings are never parsed as
    arrays or objects, even if they contain JSON.
    """
    if source_type.simpleString() == target_type.simpleString():
        return expr
    item = make_lambda_arg_name(expr)
    typed_null = f"CAST(NULL AS {type_sql(target_type)})"
    match source_type, target_type:
        case (NullType(), _) | (_, NullType()):
            return typed_null
        case ArrayType(), ArrayType():
            element = cast_sql(item, source_type.elementType, target_type.elementType)
            return f"transform({expr}, {item} -> {element})"
        case VariantType(), ArrayType():
            return cast_sql(elements_sql(expr), ArrayType(source_type), target_type)
        case StructType(), StructType():
            return struct_sql(expr, fields_sql(f"{expr}.", source_type, target_type))
        case VariantType(), StructType():
            members = members_sql(expr)
            fields = {
                f.name: cast_sql(member_sql(members, f.name), source_type, f.dataType)
                for f in target_type
            }
            return struct_sql(members, fields)
        case StructType() | ArrayType() | MapType(), VariantType():
            with_original_keys = (
                f"CAST({expr} AS {type_sql(_restore_original_keys(source_type))})"
            )
            return f"parse_json(to_json({with_original_keys}, map('ignoreNullFields', 'true')))"
        case VariantType(), StringType():
            return _variant_to_string_sql(expr)
        case DoubleType(), StringType():
            return _double_to_string_sql(expr)
        case StructType() | ArrayType() | MapType(), StringType():
            return _variant_to_string_sql(cast_sql(expr, source_type, VariantType()))
        case (VariantType(), _) | (_, VariantType()):
            return f"try_cast({expr} AS {type_sql(target_type)})"
    is_nested = isinstance(source_type, NESTED_TYPES) or isinstance(
        target_type, NESTED_TYPES
    )
    return typed_null if is_nested else f"try_cast({expr} AS {type_sql(target_type)})"


def fields_sql(
    prefix: str, source_schema: StructType, target_schema: StructType
) -> dict[str, str]:
    """Map each target field name to SQL that casts the matching source field under ``prefix``."""
    source_types = {field.name: field.dataType for field in source_schema}
    return {
        f.name: cast_sql(
            prefix + quote(f.name), source_types.get(f.name, NullType()), f.dataType
        )
        for f in target_schema
    }


def alias_fields(fields: dict[str, str]) -> list[str]:
    """Build a select list that aliases each expression to its field name."""
    return [f"{expr} AS {quote(name)}" for name, expr in fields.items()]


def struct_sql(source: str, fields: dict[str, str]) -> str:
    """Build SQL for a struct of ``fields`` that is null when ``source`` is null."""
    return f"if({source} IS NULL, NULL, struct({', '.join(alias_fields(fields))}))"


def _variant_to_string_sql(expr: str) -> str:
    compact_json = (
        f"regexp_replace(to_json({expr}), {literal(_NULL_MEMBER_PATTERN)}, '$1')"
    )
    return f"""CASE substr(schema_of_variant({expr}), 1, 4)
        WHEN 'DOUB' THEN {_double_to_string_sql(f"CAST({expr} AS double)")}
        WHEN 'OBJE' THEN {compact_json} WHEN 'ARRA' THEN {compact_json} ELSE CAST({expr} AS string) END"""


def _double_to_string_sql(expr: str) -> str:
    """Build SQL that formats a double as a plain decimal without trailing zeros.

    Values that don't fit in ``decimal(38, 20)`` fall back to scientific notation.
    """
    as_decimal = f"try_cast({expr} AS decimal(38, 20))"
    formatted = f"CAST(CAST({as_decimal} AS variant) AS string)"
    return f"if(CAST({as_decimal} AS double) = {expr}, {formatted}, CAST({expr} AS string))"


def _restore_original_keys(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_restore_original_keys(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(strip_case_suffix(f.name), _restore_original_keys(f.dataType))
            for f in data_type
        ]
    )
