import datetime

import pytest
from pyspark.sql.functions import col, lit

from lakeprep.functions import dates
from lakeprep.session import settings
from tests.support import make_df, utc_datetime, rows_of

EXPECTED_TIMESTAMPS = {
    "2025-03-01T10:00:00+00:00": "2025-03-01 10:00:00",
    "2025-03-01 10:00:00": "2025-03-01 10:00:00",
    "  2025-03-01T10:00:00.25Z ": "2025-03-01 10:00:00.25",
    "2025-03-01T23:59:59.9999999": "2025-03-01 23:59:59.999999",
    "2025-03-01T23:30:00-05:00": "2025-03-02 04:30:00",
    "2025-03-01T00:30:00+09:00": "2025-02-28 15:30:00",
    "2025-03-01T00:30:00+0530": "2025-02-28 19:00:00",
    "2025-03-09 02:30:00": "2025-03-09 02:30:00",
    "1969-12-31T23:59:59.5Z": "1969-12-31 23:59:59.5",
    "9999-12-31T23:59:59.999999Z": "9999-12-31 23:59:59.999999",
    "2025-03-01": "2025-03-01 00:00:00",
    "2025-03": "2025-03-01 00:00:00",
    "2025": "2025-01-01 00:00:00",
    "2025-01-14T09:30": "2025-01-14 09:30:00",
    "2025-01-14T09:30-05:00": "2025-01-14 14:30:00",
}
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "now",
    "10:00:00",
    "03/01/2025",
    "1740823200",
    "17408",
    "2025-13",
    "2025-02-30T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T10:61:00",
    "2025-03-01T10:00:00+25:00",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01 10:00:00 PST",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_iso_strings_to_utc_timestamp_and_date(any_mode):
    input_df = make_df(
        any_mode, "text string", [*EXPECTED_TIMESTAMPS, *UNPARSEABLE_TIMESTAMPS]
    )
    text_col = col("text")
    actual = rows_of(
        input_df.select(
            text_col,
            dates.parse_iso_timestamp(text_col),
            dates.parse_iso_date(text_col),
        )
    )
    timestamps = {
        text: datetime.datetime.fromisoformat(utc)
        for text, utc in EXPECTED_TIMESTAMPS.items()
    }
    expected = [
        (text, timestamp, timestamp.date()) for text, timestamp in timestamps.items()
    ]
    assert actual == expected + [(text, None, None) for text in UNPARSEABLE_TIMESTAMPS]


def test_epoch_values_are_interpreted_as_seconds(any_mode):
    expected = {
        0: "1970-01-01",
        -1: "1969-12-31",
        86_399.9: "1970-01-01",
        1_740_823_200: "2025-03-01",
        253_402_300_799: "9999-12-31",
        1_740_823_200_000: None,
        float("inf"): None,
        None: None,
    }
    seconds_df = make_df(any_mode, "seconds double", list(expected))
    actual = rows_of(
        seconds_df.select(dates.epoch_to_date(col("seconds")).cast("string"))
    )
    assert [date for (date,) in actual] == list(expected.values())


def test_parses_bare_year_as_january_first_and_timestamp_as_date_prefix(any_mode):
    expected = {
        "1880": "1880-01-01",
        "1880-06-15T23:00:00.000-05:00": "1880-06-15",
        "1880-06-15 noon": "1880-06-15",
        "0860-01-01T00:00:00.000": "0860-01-01",
        **dict.fromkeys(
            ("1880-06-15", "1880-02-30T00", "860", "18800", " 1880", "1880.0", "", None)
        ),
    }
    years_df = make_df(any_mode, "year string", list(expected))
    actual = rows_of(years_df.select(dates.parse_year_date(col("year")).cast("string")))
    assert [date for (date,) in actual] == list(expected.values())


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = utc_datetime("2025-01-01 00:00:00.75")
    end_times = [
        start + datetime.timedelta(seconds=offset)
        for offset in (-1.5, -0.25, 0, 0.5, 1)
    ]
    result_df = make_df(spark, "end timestamp", end_times).select(
        dates.seconds_between(lit(start), col("end"))
    )
    assert rows_of(result_df) == [(-2,), (-1,), (0,), (0,), (1,)]
