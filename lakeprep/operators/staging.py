"""Prepare raw rows for staging with a standard event time column and a partition date."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, NumericType, StructType, TimestampType

from lakeprep.functions.columns import column, prevent_filter_pushdown
from lakeprep.functions.conversions import add_case_suffix
from lakeprep.functions.dates import (
    epoch_to_date,
    parse_iso_date,
    parse_iso_timestamp,
    to_utc_date,
    parse_year_date,
)
from lakeprep.operators.parsing import infer_load_schema, parse_lines
from lakeprep.vocabulary import DATE, EVENT_TIME, EVENT_TIME_ALIAS, YEAR

RUN_DATE = "run_date"
EVENT_TIME_FIELD = f"{EVENT_TIME_ALIAS} string"


def time_rule(columns: list[str]) -> str:
    """Return the partition date's source column (case-sensitive), falling back to ``run_date``."""
    return next(
        (name for name in (EVENT_TIME, EVENT_TIME_ALIAS, YEAR) if name in columns),
        RUN_DATE,
    )


def normalize_time_column(df: DataFrame) -> DataFrame:
    """Rename ``timestamp`` to ``event_ts``, unless the dataset has both."""
    if time_rule(df.columns) != EVENT_TIME_ALIAS:
        return df
    names = _rename_conflicting_columns(df.columns, EVENT_TIME)
    return df.toDF(
        *(EVENT_TIME if name == EVENT_TIME_ALIAS else name for name in names)
    )


def with_partition_date(
    df: DataFrame, run_date: datetime.date | None = None
) -> DataFrame:
    """Derive ``dt`` from the event time, falling back to the year and then the run date.

    The run date defaults to today in UTC. The source column is chosen once for the whole dataset.
    Rows where it is missing or unparseable are kept with a null date. Any existing ``dt`` column
    is overwritten.
    """
    source_col = time_rule(df.columns)
    if source_col == RUN_DATE:
        date = lit(run_date or datetime.datetime.now(datetime.UTC).date())
    elif source_col == YEAR:
        date = parse_year_date(column(source_col))
    else:
        date = _event_date(column(source_col), df.schema[source_col].dataType)
    return df.toDF(*_rename_conflicting_columns(df.columns, DATE)).withColumn(
        DATE, date
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``time``, the timestamp parsed from ``event_ts``, or null if it is unparseable."""
    return events.withColumn(
        "time", prevent_filter_pushdown(parse_iso_timestamp(col(EVENT_TIME)))
    )


def to_staging(df: DataFrame, run_date: datetime.date | None = None) -> DataFrame:
    """Normalize the time column and add ``dt``, preserving every raw row and field."""
    return with_partition_date(normalize_time_column(df), run_date)


def stage_lines(
    lines: DataFrame,
    declared: StructType | str = EVENT_TIME_FIELD,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Parse and stage one incremental load, independently of the dataset's other loads.

    All fields with a value are kept. ``declared`` lists the dataset's known fields, especially its
    time field, so that a load missing that field doesn't derive its partition date differently.
    """
    return to_staging(
        parse_lines(lines, declared=declared, infer=infer_load_schema), run_date
    )


def _event_date(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return epoch_to_date(value)
    if isinstance(data_type, TimestampType):
        return to_utc_date(value)
    return parse_iso_date(value.cast("string"))


def _rename_conflicting_columns(columns: list[str], name: str) -> list[str]:
    """Suffix column names that differ from ``name`` only in case, to avoid ambiguity in Spark."""
    return [
        add_case_suffix(c) if c != name and c.lower() == name else c for c in columns
    ]
