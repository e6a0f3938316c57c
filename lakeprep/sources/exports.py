"""CSV exports for external tools, written to round-trip without data loss.

The files follow RFC 4180. Null is written as an empty field and an empty string as ``""``.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeprep.functions.columns import column
from lakeprep.functions.conversions import NESTED_TYPES
from lakeprep.functions.json_text import LOSSLESS_TIMESTAMP_OPTIONS, to_json_text
from lakeprep.functions.schemas import as_schema

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    **LOSSLESS_TIMESTAMP_OPTIONS,
}
_CSV_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def write_csv(df: DataFrame, path: str) -> StructType:
    """Overwrite ``path`` with ``df`` as CSV, and return the schema needed to read it back.

    Nested values are encoded as JSON and binary as hex. Duplicate column names get a numeric suffix.
    """
    df = df.toDF(*_make_names_unique(df.columns))
    csv_df = df.select(
        [_to_csv_value(column(f.name), f.dataType).alias(f.name) for f in df.schema]
    )
    options = {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if len(csv_df.columns) == 1:
        # A null in a single-column file would be an empty line, which CSV readers skip.
        options["nullValue"] = '""'
    csv_df.write.mode("overwrite").options(**options).csv(path)
    return csv_df.schema


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    schema = as_schema(schema)
    # Spark also reads "" as null unless nullValue is a string that never occurs in the data.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)


def _to_csv_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NESTED_TYPES):
        return to_json_text(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value if isinstance(data_type, _CSV_TYPES) else value.cast("string")


def _make_names_unique(names: list[str]) -> list[str]:
    unique_names, seen = [], set()
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
        seen.add(candidate.lower())
    return unique_names
