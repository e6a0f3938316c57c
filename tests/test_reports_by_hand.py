"""Edge-case tests for reports, using small synthetic inputs and hand-computed results."""

import json

import pytest

from lakeprep.queries import analytics, monitoring, quality, serving
from tests import odd_tables
from tests.support import assert_same_rows, day, utc_datetime

JAN_1 = day("2025-01-01")
JAN_2 = day("2025-01-02")
NOON = utc_datetime("2025-01-01T12:00:00")
ORDER, FAILURE = "order_created", "payment_failed"


def event(event_id="e", time="2025-01-01", source="api", message=None, **more) -> tuple:
    """Build an ``app_events`` row. Keywords that don't map to a column become payload fields."""
    ingest_no = more.pop("number", 1)
    arrived_at = more.pop("arrived", NOON)
    raw_blob = more.pop("blob", None)
    return (
        ingest_no,
        arrived_at,
        event_id,
        time,
        source,
        message,
        more or None,
        raw_blob,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given events and tables, then runs a job on them."""

    def run_job(job, *events: tuple, **tables: list):
        for name, rows in {"app_events": events, **tables}.items():
            odd_tables.write_table(tmp_path, name, rows)
        return job(spark, str(tmp_path))

    return run_job


def test_audit_uploads(run):
    notice_fields = (NOON, "Object Created", "lake-main")
    result = run(
        quality.audit_uploads,
        uploads=[(1, "raw/a", NOON, 4), (2, "raw/a", NOON, 1)],
        event_lines=[(1, 1, "é"), (1, 2, ""), (9, 1, "unknown upload")],
        object_notices=[
            *[(7, *notice_fields, "raw/a", 1)] * 2,
            (8, *notice_fields, "raw_old/a", 2),
        ],
    )
    expected = [(1, "raw/a", 2, 4, True, 1, False), (2, "raw/a", 0, 0, False, 0, True)]
    assert_same_rows(result, expected)


def test_diff_reuploads(run):
    contents = {1: ["a", "a", "b"], 2: ["B", "a", "a", "a"]}
    result = run(
        quality.diff_reuploads,
        uploads=[(n, "k", NOON, 0) for n in (1, 2, 3)],
        event_lines=[
            (n, line_no, line)
            for n, lines in contents.items()
            for line_no, line in enumerate(lines)
        ],
    )
    assert_same_rows(result, [(2, "k", 1, 2, 2, 1), (3, "k", 2, 0, 0, 4)])


def test_infer_feed_schemas(run):
    records = [
        {
            "n": 1,
            "x": 1,
            "mixed": {"inner": 1},
            "deep": {"list": [{"a": 1}]},
            "empty": {},
        },
        {"n": None, "x": 1.0, "mixed": 2},
    ]
    lines = [
        (line_no, "f", NOON, json.dumps(record))
        for line_no, record in enumerate(records)
    ]
    assert_same_rows(
        run(quality.infer_feed_schemas, feed_lines=lines).drop("feed"),
        [
            ("n", "bigint", 2, 1),
            ("x", "double", 2, 0),
            ("mixed", "string", 2, 0),
            ("deep", "struct", 1, 0),
            ("deep.list", "array", 1, 0),
        ],
    )


def test_track_field_drift(run):
    json_lines = [
        '{"timestamp":"2025-01-01","payload":{"a":1,"a":null}}',
        '{"payload":null}',
    ]
    lines = [
        (1, line_no, text) for line_no, text in enumerate([*json_lines, '{},"b":1'])
    ]
    assert_same_rows(
        run(quality.track_field_drift, event_lines=lines),
        [
            *[(JAN_1, "timestamp", 1, 0, 0), (None, "timestamp", 0, 0, 1)],
            *[(JAN_1, "payload", 1, 0, 0), (None, "payload", 0, 1, 0)],
            *[(JAN_1, "payload.a", 0, 1, 0), (None, "payload.a", 0, 0, 1)],
        ],
    )


def test_check_event_rules(run):
    result = run(
        quality.check_event_rules,
        event("evt-0000000a", sku="SKU-1000", amount=0.5, tags=[]),
        event(
            "evt-0000000A",
            "2025-02-30",
            sku="SKU-0999",
            amount=500.0,
            tags=["vip", "vip"],
        ),
        event("evt-0000000a", source="API", message="Heartbeat"),
    )
    failure_counts = {"event_id": 1, "event_ts": 1, "source": 1, "message": 1}
    failure_counts |= {"region": 0, "sku": 2, "amount": 1, "tags": 2}
    assert_same_rows(
        result, [(JAN_1, rule, 3, count) for rule, count in failure_counts.items()]
    )


def test_profile_event_fields(run):
    events = [event(event_id) for event_id in ("b", "b", "B", "B", "", "😀😀", None)]
    result = run(quality.profile_event_fields, *events)
    result = result.filter("field IN ('event_id', 'payload.sku')")
    assert_same_rows(
        result,
        [
            ("event_id", 7, 1, 1, 4, 2, "B", 2),
            ("payload.sku", 7, 7, 0, 0, None, None, 0),
        ],
    )


def test_report_repeated_event_ids(run):
    last_arrival = utc_datetime("2025-01-03")
    result = run(
        quality.report_repeated_event_ids,
        *[event("")] * 2,
        event("", number=2),
        event("", "junk", number=3, arrived=last_arrival),
        event("single"),
        *[event(None)] * 2,
    )
    assert_same_rows(result, [("", 4, 3, 2, 1, NOON, last_arrival)])


def test_parse_blob_pairs(run):
    blob = "n=-5\tn=999999999 n=1000000000 n=-5 a_b=c=d N=1 empty= =x"
    assert_same_rows(
        run(quality.parse_blob_pairs, event(blob=blob), event()),
        [
            (None, "n", 4, 3, 3, -5, 999_999_999, 999_999_989),
            (None, "a_b", 1, 1, 0, *[None] * 3),
        ],
    )


def test_find_event_id_gaps(run):
    ids = [
        "evt-00000000",
        "evt-00000001",
        "evt-00000003",
        "evt-0000000A",
        "evt-ffffffff",
    ]
    assert_same_rows(
        run(monitoring.find_event_id_gaps, *map(event, ids * 2)),
        [(2, 2, 1), (4, 2**32 - 2, 2**32 - 5)],
    )


def test_find_silent_days(run):
    times = ["2024-12-02", "2024-12-03", "2025-02-28T23:59:59Z", "2024-11-30"]
    out_of_range_event = event(time="2025-03-01", source="late starter")
    assert_same_rows(
        run(
            monitoring.find_silent_days,
            out_of_range_event,
            *(event(time=time) for time in times),
        ),
        [
            ("api", day("2024-12-01"), day("2024-12-01"), 1),
            ("api", day("2024-12-04"), day("2025-02-27"), 86),
        ],
    )


def test_flag_volume_anomalies(run):
    counts = {
        ("ten more", "2025-02-28"): 10,
        ("nine more", "2025-02-28"): 9,
        ("drop", "2024-12-01"): 20,
        ("drop", "2024-12-08"): 21,
    }
    events = [
        event(time=time, source=source)
        for (source, time), n in counts.items()
        for _ in range(n)
    ]
    assert_same_rows(
        run(monitoring.flag_volume_anomalies, *events),
        [
            ("ten more", day("2025-02-28"), 10, 0.0, "high"),
            ("drop", day("2024-12-29"), 0, 10.0, "low"),
        ],
    )


def test_find_heartbeat_gaps(run):
    times = [
        "2025-01-01T23:00:00",
        "2025-01-02",
        "2025-01-02",
        "2025-01-02T02:00:00.5+01:00",
    ]
    assert_same_rows(
        run(
            monitoring.find_heartbeat_gaps,
            *(event(time=t, message="heartbeat") for t in times),
        ),
        [
            (
                "api",
                utc_datetime("2025-01-02"),
                utc_datetime("2025-01-02T01:00:00.5"),
                3600,
            )
        ],
    )


def test_measure_arrival_delay(run):
    times = [
        "2025-01-01T12:00:00.1",
        "2025-01-01T11:59:50",
        "2025-01-01",
        "2024-12-31T23:59:59",
    ]
    assert_same_rows(
        run(
            monitoring.measure_arrival_delay,
            *(event(time=time) for time in [*times, ""]),
        ),
        [("api", JAN_1, 4, 1, 1, 10, 43_201, 43_201)],
    )


def test_plan_refresh_lookback(run):
    times = ["2025-01-05", "2025-01-01", "2025-01-01", "2024-12-29", None]
    assert_same_rows(
        run(monitoring.plan_refresh_lookback, *(event(time=time) for time in times)),
        [("api", 0, 3, 1, 0.75), ("api", 3, 1, 0, 1.0)],
    )


def test_rollup_volumes(run):
    events = [event(), event(time="2025-01-31", source=None), event(None, "")]
    assert_same_rows(
        run(analytics.rollup_volumes, *events),
        [
            ("month_source", JAN_1, "api", 1, 1),
            ("month_source", JAN_1, None, 1, 1),
            ("month_source", None, "api", 1, 0),
            *[("month", JAN_1, None, 2, 1), ("month", None, None, 1, 0)],
            *[("source", None, "api", 2, 1), ("source", None, None, 1, 1)],
            ("total", None, None, 3, 1),
        ],
    )


def test_rolling_source_volumes(run):
    events = [
        event("a"),
        event("b"),
        event("a", "2025-01-07"),
        event(None, "2025-01-08"),
    ]
    assert_same_rows(
        run(analytics.rolling_source_volumes, *events).drop("source"),
        [(JAN_1, 2, 2, 2), (day("2025-01-07"), 1, 3, 2), (day("2025-01-08"), 1, 2, 1)],
    )


def test_pivot_daily_messages(run):
    messages = ["heartbeat", "heartbeat", "Heartbeat", "", None, FAILURE]
    assert_same_rows(
        run(
            analytics.pivot_daily_messages,
            *(event(message=message) for message in messages),
        ),
        [(JAN_1, "api", 2, 0, 1, 0, 0, 0, 2, 1, 6)],
    )


def test_curate_standard_sources(run):
    sources = ["Web", " Web ", "web", "api", "API", None]
    assert_same_rows(
        run(
            analytics.curate_standard_sources,
            *(event(source=source) for source in sources),
        ),
        [(JAN_1, "Web", 3, 1), (JAN_1, "API", 2, 1), (JAN_1, None, 1, 1)],
    )


def test_tag_breakdown(run):
    result = run(
        analytics.tag_breakdown,
        event(tags=["vip", "vip", "", None], amount=1.0),
        event(tags=["vip"], amount=float("inf")),
        event(tags=[None]),
        event(),
    )
    assert_same_rows(
        result.drop("message"),
        [("vip", 2, 0.5, 1.0), ("", 1, 0.25, 1.0), (None, 2, 0.5, None)],
    )


def test_daily_order_amounts(run):
    result = run(
        analytics.daily_order_amounts,
        event("a", "2025-01-02", message=ORDER, amount=99.0),
        event("a", message=ORDER, amount=-2.5, number=2),
        event("b", message=ORDER, amount=float("nan")),
        event(None, message=ORDER, amount=7.0),
    )
    assert_same_rows(result, [(JAN_1, None, 2, 1, -2.5, -2.5)])


def test_payment_failure_rates(run):
    result = run(
        analytics.payment_failure_rates,
        event("o", "2025-01-05", message=ORDER),
        *(event(event_id, "2024-12-30", message=FAILURE) for event_id in "ffg"),
        event("f", "2025-01-06", message=FAILURE),
        event("o", "2025-01-20", message=ORDER),
    )
    assert_same_rows(
        result.drop("source", "region"),
        [
            (day("2024-12-30"), 1, 2, 2.0, None),
            (day("2025-01-06"), 0, 1, None, 2.0),
            (day("2025-01-20"), 1, 0, 0.0, None),
        ],
    )


def test_top_skus_by_region(run):
    events = [event(message=ORDER, sku=sku) for sku in "abcdefghijkk"]
    result = run(
        analytics.top_skus_by_region, *events, event("other", message=ORDER, sku="k")
    )
    expected = [
        (1, "k", 2),
        *((rank, sku, 1) for rank, sku in enumerate("abcdefghi", 2)),
    ]
    assert_same_rows(result.drop("month", "region"), expected)


def test_match_stock_to_orders(run):
    result = run(
        analytics.match_stock_to_orders,
        *(event(event_id, message=ORDER, sku="both") for event_id in "aab"),
        event(None, message=ORDER, sku="ordered", region="eu"),
        stock_counts=[
            *[("both", "api", None, 5)] * 2,
            ("both", "api", "eu", -1),
            (None,) * 4,
        ],
    )
    assert_same_rows(
        result,
        [
            ("both", None, 2, 2, 10),
            ("both", "eu", 0, 1, -1),
            ("ordered", "eu", 0, 0, None),
        ],
    )


def test_summarize_records_by_decade(run):
    entries = [
        ("a", "1979", "500"),
        ("a", "1980", "1"),
        ("b", "1989-12-31T23:00:00-05:00", "2.5"),
        ("c", "1984", "1,5"),
        ("d", "1984-01-01", "7"),
        ("", "1984", "9"),
    ]
    records = [
        (index, NOON, record_id, None, "found", year, mass, None, None)
        for index, (record_id, year, mass) in enumerate(entries)
    ]
    assert_same_rows(
        run(analytics.summarize_records_by_decade, yearly_records=records),
        [(1980, "found", 3, 2, 1.75), (None, "found", 1, 1, 7.0)],
    )


def test_flatten_event_table(run):
    result = run(
        serving.flatten_event_table,
        event(time=" 2025-01-01 23:30:00.25-01:00", tags=["vip", None, "New"]),
        event(time="n/a", nested={"note": "n"}),
    )
    assert_same_rows(
        result.select(
            "event_time", "note", "is_trial", "is_vip", "is_repeat", "is_new", "dt"
        ),
        [
            (
                utc_datetime("2025-01-02T00:30:00.25"),
                None,
                False,
                True,
                False,
                False,
                JAN_2,
            ),
            (None, "n", False, False, False, False, None),
        ],
    )
