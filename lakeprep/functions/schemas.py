"""Helpers for merging drifted schemas and conforming DataFrames to a target schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeprep.functions.columns import column
from lakeprep.functions.conversions import (
    alias_fields,
    fields_sql,
    select,
    add_case_suffix,
)
from lakeprep.vocabulary import ID_COLUMNS, KNOWN_KEYS, YEAR

# These columns are categorical rather than numeric, so values are compared and counted verbatim.
_LABEL_COLUMNS = (YEAR, *ID_COLUMNS)


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def widen_type(stored: DataType, incoming: DataType) -> DataType:
    """Return the narrowest common type, as JSON schema inference would for the combined data.

    Structs are merged, mixed numeric types widen to double and other conflicts become variants.
    Field matching is case-sensitive, like JSON keys.
    """
    if (
        isinstance(incoming, NullType)
        or stored.simpleString() == incoming.simpleString()
    ):
        return stored
    if isinstance(stored, NullType):
        return incoming
    if _both_instances_of(StructType, stored, incoming):
        return merge_duplicate_fields(StructType([*stored, *incoming]))
    if _both_instances_of(ArrayType, stored, incoming):
        return ArrayType(widen_type(stored.elementType, incoming.elementType))
    if _both_instances_of(IntegralType, stored, incoming):
        return LongType()
    if _both_instances_of(NumericType, stored, incoming):
        is_integral = {stored, incoming} == {LongType(), DecimalType(38, 0)}
        return DecimalType(38, 0) if is_integral else DoubleType()
    return VariantType()


def replaced(data_type: DataType, old_type: DataType, new_type: DataType) -> DataType:
    """Recursively replace ``old_type`` with ``new_type`` in structs and arrays."""
    if isinstance(data_type, ArrayType):
        return ArrayType(replaced(data_type.elementType, old_type, new_type))
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, replaced(f.dataType, old_type, new_type))
            for f in data_type
        ]
        return StructType(fields)
    return new_type if data_type == old_type else data_type


def with_string_labels(schema: StructType, instead_of: tuple[type, ...]) -> StructType:
    """Change year and id fields to strings if their type is one of ``instead_of``."""
    names_to_cast = [
        f.name
        for f in schema
        if f.name in _LABEL_COLUMNS and isinstance(f.dataType, instead_of)
    ]
    return StructType(
        [
            StructField(f.name, StringType()) if f.name in names_to_cast else f
            for f in schema
        ]
    )


def merge_duplicate_fields(data_type: DataType) -> DataType:
    """Recursively merge fields that share a name, widening their types."""
    if isinstance(data_type, ArrayType):
        return ArrayType(merge_duplicate_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    field_types: dict[str, DataType] = {}
    for field in data_type:
        field_type = merge_duplicate_fields(field.dataType)
        field_types[field.name] = widen_type(
            field_types.get(field.name, field_type), field_type
        )
    return StructType(
        [StructField(name, field_type) for name, field_type in field_types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Project and cast ``df`` to ``schema``, including nested fields. Missing fields are null."""
    return select(df, *alias_fields(fields_sql("", df.schema, as_schema(schema))))


def cast_variants_to_string(df: DataFrame) -> DataFrame:
    """Cast all variants to strings so they can be compared and grouped."""
    target_schema = replaced(df.schema, VariantType(), StringType())
    return (
        df
        if target_schema.simpleString() == df.schema.simpleString()
        else conform_to_schema(df, target_schema)
    )


def disambiguate_field_names(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    """Rename fields that collide case-insensitively with ``reserved_names`` or with each other.

    JSON keys are case-sensitive but Spark columns are not. Given ``source`` and ``Source``, the
    lowercase field keeps its name. A non-lowercase form of a known key is renamed even without a
    collision, so its name doesn't depend on the other records in the batch.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in reserved_names}
    name_mapping = {}
    for name in sorted(data_type.names, key=lambda name: (name != name.lower(), name)):
        has_collision = (
            name.lower() in used_names
            or name != name.lower()
            and name.lower() in KNOWN_KEYS
        )
        name_mapping[name] = add_case_suffix(name) if has_collision else name
        used_names.add(name.lower())
    return StructType(
        [
            StructField(name_mapping[f.name], disambiguate_field_names(f.dataType))
            for f in data_type
        ]
    )


def align_field_names(incoming: DataType, stored: DataType | None) -> DataType:
    """Rename the fields of ``incoming`` to the names ``stored`` uses for the same JSON keys.

    A new key that differs from a stored key only in case gets a checksum suffix.
    """
    if _both_instances_of(ArrayType, incoming, stored):
        return ArrayType(align_field_names(incoming.elementType, stored.elementType))
    if not _both_instances_of(StructType, incoming, stored):
        return incoming
    stored_types = _get_field_types(stored)
    used_names = {name.lower() for name in stored_types}
    suffixed_to_stored = {add_case_suffix(name): name for name in stored_types}
    fields = []
    for field in incoming:
        name = (
            field.name
            if field.name in stored_types
            else suffixed_to_stored.get(field.name, field.name)
        )
        if name not in stored_types and (
            name.lower() in used_names or add_case_suffix(name) in stored_types
        ):
            name = add_case_suffix(name)
        fields.append(
            StructField(name, align_field_names(field.dataType, stored_types.get(name)))
        )
    return StructType(fields)


def apply_field_names(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns and nested fields to match ``schema``, which must differ only in names."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    pairs = zip(df.columns, schema, strict=True)
    return df.select(
        *(column(name).cast(field.dataType).alias(field.name) for name, field in pairs)
    )


def _both_instances_of(type_class: type, first: DataType, second: DataType) -> bool:
    return isinstance(first, type_class) and isinstance(second, type_class)


def _get_field_types(struct: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in struct}
