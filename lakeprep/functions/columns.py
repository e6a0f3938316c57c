"""Column helpers for identifiers, strings and numbers from unvalidated input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_replace,
    right,
    schema_of_variant,
    sha2,
    when,
)

DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"


def quote(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return col(quote(name))


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, reject a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a filter pushdown barrier, for use as a new top-level column.

    Pushdown inlines the expression into every comparison, which is expensive for parsing. Select
    nested fields first, because the barrier also blocks nested column pruning.
    """
    return explode(array(value))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_double(value: Column) -> Column:
    """Parse numbers and decimal strings as doubles, returning null for invalid values."""
    text = value.cast("string")
    value_type = schema_of_variant(value.cast("variant"))
    return when(
        matches(text, DECIMAL_PATTERN) | (value_type == "DOUBLE"), text.cast("double")
    )


def to_safe_folder_name(text: Column) -> Column:
    """Convert ``text`` to a short, unique ASCII name that is valid on any file system.

    Simple lowercase names are unchanged. Others are sanitized and suffixed with a hash of the input.
    """
    sanitized = right(regexp_replace(text, "[^A-Za-z0-9_.-]", "_"), lit(80))
    digest = left(sha2(text, 256), lit(32))
    is_safe = matches(text, "[a-z0-9][a-z0-9_-]{0,79}")
    return when(is_safe, text).otherwise(concat(lit("x"), sanitized, lit("."), digest))
