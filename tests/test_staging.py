"""Partition dates and summary aggregations are derived from the columns a dataset contains."""

import datetime
from itertools import combinations

import pytest

from lakeprep.operators.curation import summarize
from lakeprep.operators.staging import stage_lines, to_staging
from tests.support import assert_same_rows, day, make_df, utc_datetime, lines, rows_of

RUN_DATE = day("2025-03-01")
TIMES = {
    "event_ts": "2021-01-01T12:00:00Z",
    "timestamp": "2022-02-02T12:00:00Z",
    "year": "1984",
}
DATES = {
    "event_ts": day("2021-01-01"),
    "timestamp": day("2022-02-02"),
    "year": day("1984-01-01"),
}


def subsets(names):
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]


@pytest.mark.parametrize("present", subsets(list(TIMES)), ids="+".join)
def test_partition_date_uses_highest_priority_time_column(spark, present):
    schema = ", ".join(["n int", *(f"{name} string" for name in present)])
    staged_df = to_staging(
        make_df(spark, schema, [(1, *(TIMES[name] for name in present))]), RUN_DATE
    )
    renamed_columns = [
        "event_ts" if name == "timestamp" and "event_ts" not in present else name
        for name in present
    ]
    assert staged_df.columns == ["n", *renamed_columns, "dt"]
    expected_date = DATES[present[0]] if present else RUN_DATE
    assert rows_of(staged_df) == [
        (1, *(TIMES[name] for name in present), expected_date)
    ]


def test_null_event_time_does_not_fall_back_to_other_columns(spark):
    df = make_df(
        spark,
        "event_ts string, timestamp string, year string",
        [(None, "2025-01-01", "1984")],
    )
    assert rows_of(to_staging(df).select("dt")) == [(None,)]


def test_column_matching_is_case_sensitive_and_input_dt_is_overwritten(spark):
    df = make_df(spark, "Timestamp string, dt string", [("2025-01-01", "week 3")])
    assert rows_of(to_staging(df, RUN_DATE)) == [("2025-01-01", RUN_DATE)]


def test_preserves_columns_differing_from_reserved_names_only_by_case(spark):
    staged_df = to_staging(
        make_df(spark, "timestamp string, Event_TS int, DT int", [("2025-01-01", 1, 2)])
    )
    assert (staged_df.columns[0], staged_df.columns[-1]) == ("event_ts", "dt")
    assert rows_of(staged_df) == [("2025-01-01", 1, 2, day("2025-01-01"))]


def test_run_date_defaults_to_today_in_utc(spark):
    date_before = datetime.datetime.now(datetime.UTC).date()
    [(_, partition_date)] = rows_of(to_staging(make_df(spark, "n int", [1])))
    assert date_before <= partition_date <= datetime.datetime.now(datetime.UTC).date()


@pytest.mark.parametrize(
    ("data_type", "value"),
    [
        ("timestamp", utc_datetime("2025-01-14 00:30:00")),
        ("timestamp_ntz", datetime.datetime(2025, 1, 14, 23, 30)),
        ("date", day("2025-01-14")),
        ("bigint", 1_736_847_012),
    ],
)
def test_typed_event_times_produce_utc_partition_dates(spark, data_type, value):
    staged_df = to_staging(make_df(spark, f"event_ts {data_type}", [value]))
    assert rows_of(staged_df.select("dt")) == [(day("2025-01-14"),)]


def test_stage_lines_leaves_partition_date_null_when_time_key_is_missing(spark):
    staged_df = stage_lines(lines(spark, {"year": 1984}), run_date=RUN_DATE)
    assert rows_of(staged_df.select("year", "event_ts", "dt")) == [(1984, None, None)]


@pytest.mark.parametrize(
    "dimensions", subsets(["source", "name", "fall"]), ids="+".join
)
def test_summary_groups_by_available_dimensions(spark, dimensions):
    schema = ", ".join(
        ["dt date", "other int", *(f"{name} string" for name in reversed(dimensions))]
    )
    blanks = ("",) * len(dimensions)
    nulls = (None,) * len(dimensions)
    summary_df = summarize(
        make_df(
            spark,
            schema,
            [(None, 1, *blanks), (None, 2, *blanks), (RUN_DATE, 3, *nulls)],
        )
    )
    assert summary_df.columns == ["dt", *dimensions, "row_count"]
    assert_same_rows(summary_df, [(None, *blanks, 2), (RUN_DATE, *nulls, 1)])


@pytest.mark.parametrize(
    ("present", "counts"),
    [
        ((), {}),
        (("id",), {"distinct_id": 2}),
        (("event_id",), {"distinct_event_id": 0}),
        (("event_id", "id"), {"distinct_event_id": 0}),
    ],
)
def test_summary_counts_distinct_non_null_values_of_one_id_column(
    spark, present, counts
):
    df = make_df(
        spark,
        "dt date, event_id string, id string",
        [(RUN_DATE, None, i) for i in ("a", "a", "", None)],
    )
    [summary] = summarize(df.select("dt", *present)).collect()
    assert summary.asDict() == {"dt": RUN_DATE, "row_count": 4, **counts}
