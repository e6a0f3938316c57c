"""Test helpers for building small DataFrames and comparing results."""

import contextlib
import datetime
import io
import json
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lakeprep.functions.schemas import as_schema


def data_dir(scale: str) -> str:
    """Return the landing table directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    struct = as_schema(schema)
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(struct.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lines(spark: SparkSession, *items: dict | str) -> DataFrame:
    """Create a DataFrame of JSON lines, serializing dicts and leaving strings unchanged."""
    json_lines = [item if isinstance(item, str) else json.dumps(item) for item in items]
    return make_df(spark, "line string", json_lines)


def write_json_lines(path: str | Path, *items: dict | str) -> None:
    """Write a JSON Lines file, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    json_lines = (item if isinstance(item, str) else json.dumps(item) for item in items)
    Path(path).write_text("".join(f"{line}\n" for line in json_lines), encoding="utf-8")


def list_parquet_files(path: str) -> set[str]:
    """Return a zone's Parquet file paths, relative to the zone root."""
    return {str(file.relative_to(path)) for file in Path(path).glob("dt=*/*.parquet")}


def day(text: str) -> datetime.date:
    """Parse an ISO 8601 date string."""
    return datetime.date.fromisoformat(text)


def utc_datetime(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp string and set its time zone to UTC."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, which is final once the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def rows_of(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, converting timestamps to naive UTC datetimes."""
    table = rows.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order affects the result.
    """
    actual, expected = (
        Counter(
            rows_of(rows)
            if isinstance(rows, DataFrame)
            else map(_normalize_value, rows)
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    mismatches = [
        pair for pair in zip(extra, missing) if not all(map(_is_close, *pair))
    ]
    assert len(extra) == len(missing) and not mismatches, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}; first difference {mismatches[:1]}"
    )


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame's columns and rows match DuckDB's result for ``query``."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(query)
        assert result_df.columns == [
            description[0] for description in cursor.description
        ]
        assert_same_rows(result_df, cursor.fetchall())


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return math.nan
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return first is second or math.isclose(
            first, second, rel_tol=1e-9, abs_tol=1e-9
        )
    return first == second
