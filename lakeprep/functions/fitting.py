"""SQL expression builders that coerce JSON objects to a declared schema and report mismatches.

A value is compatible with a type that matches its JSON type and can represent it. Null is always
compatible. Objects map to structs, with each member validated individually. An array or map is
compatible only if all of its values are.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from lakeprep.functions import conversions as sql

MISMATCHES_TYPE = "array<struct<path: string, value: string>>"

_EMPTY_MISMATCHES_SQL = f"CAST(array() AS {MISMATCHES_TYPE})"


@dataclass(frozen=True)
class SchemaCoercer:
    """Builds SQL that coerces variants to declared types.

    Unless ``strict`` is set, string fields accept any value and undeclared keys are ignored.
    """

    strict: bool

    def value(self, variant: str, data_type: DataType) -> str:
        """Build SQL that casts a variant to ``data_type``, setting incompatible values to null."""
        item = sql.make_lambda_arg_name(variant)
        if isinstance(data_type, StructType):
            struct_expr = sql.struct_sql(item, self.fields(item, data_type))
            return f"transform(array({sql.members_sql(variant)}), {item} -> {struct_expr})[0]"
        cast_expr = sql.cast_sql(variant, VariantType(), data_type)
        return f"if({self._fits(variant, data_type)}, {cast_expr}, NULL)"

    def fields(self, members: str, schema: StructType) -> dict[str, str]:
        """Build the ``value`` expression for each schema field from a map of object members."""
        return {
            f.name: self.value(sql.member_sql(members, f.name), f.dataType)
            for f in schema
        }

    def misfits(self, members: str, schema: StructType, prefix: str = "") -> str:
        """Build SQL listing the dotted ``path`` and JSON ``value`` of members ``fields`` rejects."""
        mismatch_exprs = [
            self._misfits(sql.member_sql(members, f.name), f.dataType, prefix + f.name)
            for f in schema
        ]
        if self.strict:
            key = sql.make_lambda_arg_name(members)
            declared_keys = ", ".join(map(sql.literal, schema.names))
            undeclared_keys = (
                f"array_except(map_keys({members}), array({declared_keys}))"
            )
            entry = _mismatch_entry_sql(
                f"{sql.literal(prefix)} || {key}", f"{members}[{key}]"
            )
            mismatch_exprs.append(f"transform({undeclared_keys}, {key} -> {entry})")
        return f"concat({', '.join([_EMPTY_MISMATCHES_SQL, *mismatch_exprs])})"

    def takes_all(self, data_type: DataType) -> bool:
        """Check whether ``data_type`` accepts every value."""
        return (
            data_type == VariantType() or data_type == StringType() and not self.strict
        )

    def _misfits(self, variant: str, data_type: DataType, path: str) -> str:
        value_mismatch = f"array({_mismatch_entry_sql(sql.literal(path), variant)})"
        if not isinstance(data_type, StructType):
            return f"if({self._fits(variant, data_type)}, {_EMPTY_MISMATCHES_SQL}, {value_mismatch})"
        item = sql.make_lambda_arg_name(variant)
        nested_mismatches = self.misfits(item, data_type, f"{path}.")
        mismatches = f"if({item} IS NOT NULL, {nested_mismatches}, if({_is_null_sql(variant)}, {_EMPTY_MISMATCHES_SQL}, {value_mismatch}))"
        return (
            f"transform(array({sql.members_sql(variant)}), {item} -> {mismatches})[0]"
        )

    def _fits(self, variant: str, data_type: DataType) -> str:
        if self.takes_all(data_type):
            return "true"
        item = sql.make_lambda_arg_name(variant)
        json_type = sql.kind_sql(variant)
        cast_expr = f"try_cast({variant} AS {sql.type_sql(data_type)})"
        match data_type:
            case StructType():
                predicate = f"size({self._misfits(variant, data_type, '')}) = 0"
            case ArrayType(elementType=inner):
                predicate = f"forall({sql.elements_sql(variant)}, {item} -> {self._fits(item, inner)})"
            case MapType(valueType=inner):
                values = f"map_values({sql.members_sql(variant)})"
                predicate = f"forall({values}, {item} -> {self._fits(item, inner)})"
            case StringType() | BooleanType():
                predicate = f"schema_of_variant({variant}) = '{data_type.simpleString().upper()}'"
            case DoubleType() | FloatType():
                predicate = f"{json_type} = 'number'"
            case NumericType():
                predicate = f"{json_type} = 'number' AND {cast_expr} = try_cast({variant} AS double)"
            case _:
                predicate = f"{json_type} = 'string' AND {cast_expr} IS NOT NULL"
        return f"(({predicate}) IS TRUE OR {_is_null_sql(variant)})"


def _is_null_sql(variant: str) -> str:
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def _mismatch_entry_sql(path: str, variant: str) -> str:
    return f"named_struct('path', {path}, 'value', to_json({variant}))"
