"""Detect fields with integers that would lose precision as doubles.

A field that mixes integers and fractional numbers is inferred as a double. If it contains a *long
integer* (one a double could round), it is stored as a variant instead to preserve every digit.
Event time fields are exempt: they must stay numeric for date parsing, and no valid date has an
epoch value that large.

A *path* is the tuple of keys leading to a field, with ``None`` denoting array elements.
"""

from collections.abc import Callable, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, regexp_replace, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from lakeprep.functions import conversions as sql
from lakeprep.functions.columns import quote
from lakeprep.vocabulary import EVENT_TIME, EVENT_TIME_ALIAS

# Long integers range from just under 2**53 up to Spark's maximum precision of 38 digits.
LONG_INTEGER_THRESHOLD = 9 * 10**15
LONG_INTEGER_PATTERN = r"9\d{15}|\d{17,38}"

Path = tuple[str | None, ...]


def find_paths_by_type(data_type: DataType, *target_types: DataType) -> set[Path]:
    """Recursively find the paths to values whose type is in ``target_types``."""
    if isinstance(data_type, ArrayType):
        return {
            (None, *path)
            for path in find_paths_by_type(data_type.elementType, *target_types)
        }
    if isinstance(data_type, StructType):
        return {
            (f.name, *path)
            for f in data_type
            for path in find_paths_by_type(f.dataType, *target_types)
        }
    return {()} if data_type in target_types else set()


def replace_type_at_paths(
    data_type: DataType, paths: Set[Path], new_type: DataType, current_path: Path = ()
) -> DataType:
    """Replace the type at each of ``paths`` with ``new_type``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(
            replace_type_at_paths(
                data_type.elementType, paths, new_type, (*current_path, None)
            )
        )
    if isinstance(data_type, StructType):
        field_types = {
            f.name: replace_type_at_paths(
                f.dataType, paths, new_type, (*current_path, f.name)
            )
            for f in data_type
        }
        return StructType(
            [StructField(name, field_type) for name, field_type in field_types.items()]
        )
    return new_type if current_path in paths else data_type


def to_lossless_schema(schema: StructType, paths: Set[Path]) -> StructType:
    """Use variants for ``paths`` that mix long integers and fractions, except event time fields."""
    return replace_type_at_paths(
        schema, paths - {(EVENT_TIME,), (EVENT_TIME_ALIAS,)}, VariantType()
    )


def mark_matching_numbers(line: Column, digits_pattern: str) -> Column:
    """Replace JSON numbers matching ``digits_pattern`` with ``true``; return null if none match."""
    number_pattern = rf"([:,\[])\s*+-?(?:{digits_pattern})(?=\s*+[,\]}}])"
    return when(
        line.rlike(number_pattern), regexp_replace(line, number_pattern, "$1true")
    )


def find_marked_paths(schema: StructType) -> set[Path]:
    """Find the paths that may hold a marker in the schema of ``mark_matching_numbers`` output."""
    return find_paths_by_type(schema, BooleanType(), VariantType())


def find_precision_loss_paths(
    read_fn: Callable[[], DataFrame], schema: StructType, widened_schema: StructType
) -> set[Path]:
    """Find the paths in ``schema`` that hold long integers but are doubles in ``widened_schema``.

    The data is read only if the schemas have candidate paths, and is filtered on those fields.
    """
    integer_paths = find_paths_by_type(schema, LongType(), DecimalType(38, 0))
    paths_by_alias = {
        f"_{i}": path
        for i, path in enumerate(
            integer_paths & find_paths_by_type(widened_schema, DoubleType())
        )
    }
    if not paths_by_alias:
        return set()
    predicates = {
        alias: _has_long_integer_sql(quote(path[0]), path[1:])
        for alias, path in paths_by_alias.items()
    }
    flags_df = sql.select(read_fn(), *sql.alias_fields(predicates)).filter(
        " OR ".join(paths_by_alias)
    )
    flags_row = flags_df.agg(*map(bool_or, paths_by_alias)).first()
    return {
        path
        for path, has_long_integer in zip(paths_by_alias.values(), flags_row)
        if has_long_integer
    }


def _has_long_integer_sql(expr: str, path: Path) -> str:
    if not path:
        return f"({expr} >= {LONG_INTEGER_THRESHOLD} OR {expr} <= -{LONG_INTEGER_THRESHOLD})"
    if path[0] is not None:
        return _has_long_integer_sql(f"{expr}.{quote(path[0])}", path[1:])
    item = sql.make_lambda_arg_name(expr)
    return f"exists({expr}, {item} -> {_has_long_integer_sql(item, path[1:])})"
