"""Map a table's logical fields to the physical Parquet columns that store them.

Parquet can't read a numeric column as a string, but it reads a missing column as null. So widening
a field's type adds a new *version*, a column such as ``amount__v2``, which new files write to. One
*storage* schema is thus compatible with all files, and readers see a single field: the latest
non-null version, cast to the widest type.

A field with mixed JSON types is stored as a string, which any tool can read. A companion column,
such as ``amount__kind``, records each value's original type, so an *exact* read returns variants.

Column names are only a convention. A column's metadata alone determines its field, both in the
storage schema and in the file footers, and a column gets a different name if its default collides.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeprep.functions import conversions as sql
from lakeprep.functions.columns import column, quote
from lakeprep.functions.schemas import replaced

# Column metadata keys. A column without them is version 1 of the field with the same name.
_FIELD = "lakeprep.field"
_VERSION = "lakeprep.version"
_HOLDS_KINDS = "lakeprep.kinds"
_TEXT, _MIXED = StringType(), VariantType()


@dataclass
class _FieldVersion:
    values: StructField | None = None
    kinds: StructField | None = None


def evolve_schema(stored: DataType | None, incoming: DataType) -> DataType:
    """Extend the storage type to accommodate the ``incoming`` type. Columns are never dropped."""
    if isinstance(incoming, ArrayType):
        element_type = None if stored is None else stored.elementType
        return ArrayType(evolve_schema(element_type, incoming.elementType))
    if not isinstance(incoming, StructType):
        return _TEXT if incoming == _MIXED else incoming
    columns = {field.name: field for field in stored or []}
    field_versions = _get_field_versions(stored or [])

    def add_column(
        field_name: str, version: int, suffix: str, data_type: DataType, kinds: bool
    ) -> None:
        other_names = [name for name in incoming.names if name != field_name]
        name, used_names = field_name + suffix, {
            name.lower() for name in [*columns, *other_names]
        }
        while name.lower() in used_names:
            name += "_"
        metadata = {_FIELD: field_name, _VERSION: version, _HOLDS_KINDS: kinds}
        columns[name] = StructField(
            name, data_type, metadata={} if name == field_name else metadata
        )

    for field in incoming:
        versions = field_versions.get(field.name, [])
        latest, version = versions[-1] if versions else _FieldVersion(), len(versions)
        if versions and _fits(latest.values.dataType, field.dataType):
            name, evolved_type = latest.values.name, evolve_schema(
                latest.values.dataType, field.dataType
            )
            columns[name] = StructField(
                name, evolved_type, metadata=latest.values.metadata
            )
        else:
            latest, version = _FieldVersion(), version + 1
            suffix = f"__v{version}" if versions else ""
            add_column(
                field.name,
                version,
                suffix,
                evolve_schema(None, field.dataType),
                kinds=False,
            )
        if _is_mixed(field.dataType) and latest.kinds is None:
            add_column(
                field.name,
                version,
                "__kind",
                evolve_schema(None, field.dataType),
                kinds=True,
            )
    return StructType(list(columns.values()))


def to_storage_columns(df: DataFrame, stored: StructType) -> DataFrame:
    """Map each field to its latest storage columns. ``stored`` must already accommodate ``df``."""
    columns = _build_write_columns("", stored, df.schema)
    if StructType([col for col, _ in columns]) == df.schema.toNullable():
        return df
    df = sql.select(df, *sql.alias_fields({col.name: expr for col, expr in columns}))
    # The cast is needed to write the metadata of nested columns to the files.
    cast_columns = ((column(col.name).cast(col.dataType), col) for col, _ in columns)
    return df.select(
        [expr.alias(col.name, metadata=col.metadata) for expr, col in cast_columns]
    )


def to_read_schema(stored: DataType, exact: bool = False) -> DataType:
    """Return the type exposed to readers. Mixed fields are strings, or variants if ``exact``."""
    if isinstance(stored, ArrayType):
        return ArrayType(to_read_schema(stored.elementType, exact))
    if not isinstance(stored, StructType):
        return stored
    field_versions = _get_field_versions(stored).items()
    fields = [
        StructField(name, _get_read_type(versions[-1], exact))
        for name, versions in field_versions
    ]
    # A NullType field is only a placeholder that keeps its struct from being empty.
    return StructType(
        [field for field in fields if field.dataType != NullType()] or fields
    )


def has_versions(stored: DataType) -> bool:
    """Return whether any field, at any depth, has values in a column with a different name."""
    if isinstance(stored, ArrayType):
        return has_versions(stored.elementType)
    return isinstance(stored, StructType) and any(
        version.values.name != name or has_versions(version.values.dataType)
        for name, versions in _get_field_versions(stored).items()
        for version in versions
    )


def build_select_list(stored: StructType, exact: bool = False) -> list[str]:
    """Build the SQL expressions that project storage columns onto the read schema."""
    return sql.alias_fields(_merged("", stored, exact))


def get_latest_column(stored: StructType, field_name: str | None) -> StructField | None:
    """Return the column that a field's new values are written to, or None for an unknown field."""
    field_versions = _get_field_versions(stored)
    return (
        field_versions[field_name][-1].values if field_name in field_versions else None
    )


def _get_field_versions(stored: StructType) -> dict[str, list[_FieldVersion]]:
    """Return each field's versions, oldest first."""
    field_versions: dict[str, dict[int, _FieldVersion]] = {}
    for col in stored:
        versions = field_versions.setdefault(col.metadata.get(_FIELD, col.name), {})
        version = versions.setdefault(col.metadata.get(_VERSION, 1), _FieldVersion())
        if col.metadata.get(_HOLDS_KINDS):
            version.kinds = col
        else:
            version.values = col
    return {
        name: [versions[n] for n in sorted(versions)]
        for name, versions in field_versions.items()
    }


def _is_mixed(data_type: DataType) -> bool:
    is_array = isinstance(data_type, ArrayType)
    return _is_mixed(data_type.elementType) if is_array else data_type == _MIXED


def _fits(stored: DataType, incoming: DataType) -> bool:
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return _fits(stored.elementType, incoming.elementType)
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        return True
    return (
        stored.simpleString()
        == (_TEXT if incoming == _MIXED else incoming).simpleString()
    )


def _build_write_columns(
    prefix: str, stored: StructType, incoming: StructType
) -> list[tuple[StructField, str]]:
    """Return the (storage column, SQL expression) pairs that write the ``incoming`` fields."""
    field_versions = _get_field_versions(stored)
    columns = []
    for field in incoming:
        latest = field_versions[field.name][-1]
        value = prefix + quote(field.name)
        for col in (
            [latest.values, latest.kinds]
            if _is_mixed(field.dataType)
            else [latest.values]
        ):
            data_type, expr = _write(
                value, col.dataType, field.dataType, col is latest.kinds
            )
            columns.append(
                (StructField(col.name, data_type, metadata=col.metadata), expr)
            )
    return columns


def _write(
    value: str, stored: DataType, incoming: DataType, kinds: bool
) -> tuple[DataType, str]:
    if isinstance(incoming, ArrayType):
        item = sql.make_lambda_arg_name(value)
        element_type, expr = _write(
            item, stored.elementType, incoming.elementType, kinds
        )
        transform_expr = f"transform({value}, {item} -> {expr})"
        return ArrayType(element_type), value if expr == item else transform_expr
    if isinstance(incoming, StructType):
        columns = _build_write_columns(f"{value}.", stored, incoming)
        write_type = StructType([col for col, _ in columns])
        struct_expr = sql.struct_sql(value, {col.name: expr for col, expr in columns})
        return write_type, (
            value
            if write_type.simpleString() == incoming.simpleString()
            else struct_expr
        )
    return stored, (
        sql.kind_sql(value) if kinds else sql.cast_sql(value, incoming, stored)
    )


def _get_read_type(version: _FieldVersion, exact: bool) -> DataType:
    if exact and version.kinds is not None:
        return replaced(version.values.dataType, _TEXT, _MIXED)
    return to_read_schema(version.values.dataType, exact)


def _merged(prefix: str, stored: StructType, exact: bool) -> dict[str, str]:
    def read_version(version: _FieldVersion, exact: bool) -> str:
        kinds = prefix + quote(version.kinds.name) if exact and version.kinds else None
        return _read(
            prefix + quote(version.values.name), kinds, version.values.dataType, exact
        )

    field_versions = _get_field_versions(stored)
    field_exprs = {}
    for field in to_read_schema(stored, exact):
        latest, *older = reversed(field_versions[field.name])
        exprs = [read_version(latest, exact)] + [
            sql.cast_sql(
                read_version(version, True),
                _get_read_type(version, True),
                field.dataType,
            )
            for version in older
        ]
        field_exprs[field.name] = f"coalesce({', '.join(exprs)})" if older else exprs[0]
    return field_exprs


def _read(value: str, kinds: str | None, stored: DataType, exact: bool) -> str:
    item = sql.make_lambda_arg_name(value)
    if kinds and isinstance(stored, ArrayType):
        expr = _read(item, f"{item}_kind", stored.elementType, exact)
        return f"zip_with({value}, coalesce({kinds}, array()), ({item}, {item}_kind) -> {expr})"
    if kinds:
        return sql.variant_sql(value, kinds)
    if to_read_schema(stored, exact).simpleString() == stored.simpleString():
        return value
    if isinstance(stored, ArrayType):
        return f"transform({value}, {item} -> {_read(item, None, stored.elementType, exact)})"
    return sql.struct_sql(value, _merged(f"{value}.", stored, exact))
