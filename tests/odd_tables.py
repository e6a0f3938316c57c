"""Small landing tables covering edge cases: ties, nulls, duplicates and boundary values.

All data, including the malformed lines, is synthetic.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeprep import vocabulary as V

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
PAYLOAD_TYPE = pa.struct(
    {
        "region": TEXT,
        "sku": TEXT,
        "amount": DOUBLE,
        "tags": pa.list_(TEXT),
        "nested": pa.struct({"note": TEXT}),
    }
)
SCHEMAS = {
    "app_events": {
        "ingest_no": LONG,
        "arrived_at": TIMESTAMP_TYPE,
        "event_id": TEXT,
        "event_ts": TEXT,
        "source": TEXT,
        "message": TEXT,
        "payload": PAYLOAD_TYPE,
        "raw_blob": TEXT,
    },
    "event_lines": {"upload_id": LONG, "line_no": LONG, "line": TEXT},
    "uploads": {
        "upload_id": LONG,
        "object_key": TEXT,
        "uploaded_at": TIMESTAMP_TYPE,
        "size_bytes": LONG,
    },
    "object_notices": {
        "notice_id": LONG,
        "noticed_at": TIMESTAMP_TYPE,
        "detail_type": TEXT,
        "bucket": TEXT,
        "object_key": TEXT,
        "upload_id": LONG,
    },
    "yearly_records": {
        "ingest_no": LONG,
        "fetched_at": TIMESTAMP_TYPE,
        **dict.fromkeys(("id", "name", "fall", "year", "mass", "kind"), TEXT),
        "site": pa.struct({"lat": DOUBLE, "lon": DOUBLE}),
    },
    "record_arrays": {"download_id": LONG, "fetched_at": TIMESTAMP_TYPE, "body": TEXT},
    "stock_counts": {"sku": TEXT, "source": TEXT, "region": TEXT, "on_hand": LONG},
    "gateway_pings": {
        "id": LONG,
        "event_ts": LONG,
        "timestamp": TEXT,
        "source": TEXT,
        "message": TEXT,
    },
    "feed_lines": {
        "line_id": LONG,
        "feed": TEXT,
        "landed_at": TIMESTAMP_TYPE,
        "line": TEXT,
    },
    "erasure_requests": {
        "request_id": LONG,
        "requested_at": TIMESTAMP_TYPE,
        "event_id": TEXT,
    },
}

# Boundary timestamps: the start of a month, a week, the retention window and the second load.
MIDNIGHTS = [
    datetime.datetime(*day, tzinfo=datetime.UTC)
    for day in (
        (2024, 12, 31),
        (2025, 1, 13),
        (2025, 1, 20),
        (2025, 2, 1),
        (2025, 2, 15),
    )
]
# Offsets from midnight in seconds, at and just past the five-minute and one-hour thresholds.
OFFSETS = (-3600, -300.5, -300, -0.001, 0, 0, 300, 600.25, 3600, 7200.001)
DELAYS = (-3601, -3600, -0.5, 0, 1, 90, 86_400, 86_401, 20 * 86_400)
UNPARSEABLE_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "01/14/2025",
    "2025-02-30T10:00:00Z",
    "1736847012",
    "10:00:00",
    "13/01/2025",
    " 1736847012000",
)
ANOMALOUS_TIMESTAMPS = (
    "1969-12-31T23:59:59.5Z",
    "2036-02-07 06:28:16",
    "2025",
    "2025-01-13T09:30",
)
SOURCES = ("api", "api", "api", "API", "mobile ", "", None, "kiosk_β")
MESSAGES = (*V.MESSAGES, *V.MESSAGES[:3], "rate_limit_near", "Heartbeat", "", None)
AMOUNTS = (0.5, 19.99, 19.99, 19.99, 500.0, -3.0, 0.0, 1e8, None)
NON_FINITE_VALUES = (float("nan"), float("inf"), float("-inf"))
TAG_LISTS = (
    None,
    [],
    [None],
    ["vip"],
    ["vip", "vip"],
    ["", "new", None],
    list(V.TAGS),
    ["trial", "new"],
)
BLOBS = (
    None,
    "",
    ' said "try, later" code=402\r\n\tcode=-7 code=1234567890 \\ ',
    "Key=1 k2=3 =4 a= a_b=x=y 📦 path=/v1?x=1",
    "tick 12 queue=0\x0blat_ms=007",
)
NON_OBJECT_LINES = (
    "",
    " \t",
    "plain text",
    '{"event_id": "evt-0000',
    '[{"event_id": "in-array", "year": 1999}]',
    '{"source": "api"} trailing',
    "{'source': 'api'}",
    "null",
    "42",
)
YEARS = (
    "1984",
    "1984-06-15T00:00:00.000",
    "1984-06-15",
    "0860",
    "884",
    "1984.0",
    "2003-02-30T00",
    "",
    None,
)


def write_all_tables(folder: Path, seed: int = 7) -> None:
    """Generate all landing tables and write them to ``folder``."""
    rng = random.Random(seed)
    tables = {
        "app_events": _generate_events(rng),
        **_generate_upload_tables(rng),
        "yearly_records": _generate_records(rng),
        "record_arrays": _generate_arrays(),
        "stock_counts": _generate_stock(rng),
        "gateway_pings": _generate_pings(rng),
        "feed_lines": _generate_feeds(rng),
        "erasure_requests": [
            (n, _random_timestamp(rng), _random_event_id(rng)) for n in range(12)
        ]
        * 2,
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet as the landing table ``name``."""
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return rng.choice(MIDNIGHTS) + datetime.timedelta(seconds=rng.choice(OFFSETS))


def _random_timestamp_string(
    rng: random.Random, timestamp: datetime.datetime
) -> str | None:
    tz = datetime.timezone(datetime.timedelta(hours=rng.choice((-5, 0, 9.5))))
    valid_strings = (
        timestamp.astimezone(tz).isoformat(),
        timestamp.replace(tzinfo=None).isoformat(" "),
        f" {timestamp.replace(tzinfo=None).isoformat()}Z ",
    )
    return rng.choice(
        valid_strings
        if rng.random() < 0.85
        else UNPARSEABLE_TIMESTAMPS + ANOMALOUS_TIMESTAMPS
    )


def _random_payload(rng: random.Random, amounts: tuple) -> dict | None:
    if rng.random() < 0.05:
        return None
    return {
        "region": rng.choice(("us-east-1", "us-east-1", "", None)),
        "sku": rng.choice(
            ("SKU-4417", "SKU-4417", "SKU-4417", "sku-4417", "SKU-0999", "", None)
        ),
        "amount": rng.choice(amounts),
        "tags": rng.choice(TAG_LISTS),
        "nested": rng.choice((None, {"note": None}, {"note": "a"})),
    }


def _random_event_id(rng: random.Random) -> str | None:
    edge_case_ids = (
        None,
        "",
        "EVT-00000001",
        "evt-00000001\n",
        "evt-ffffffff",
        "evt-0003ffff",
        "evt-00040001",
    )
    return (
        rng.choice(edge_case_ids)
        if rng.random() < 0.15
        else f"evt-{rng.randrange(400):08x}"
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for ingest_no in range(900):
        event_time = _random_timestamp(rng)
        arrived_at = event_time + datetime.timedelta(seconds=rng.choice(DELAYS))
        if rows and rng.random() < 0.1:
            rows.append((ingest_no, arrived_at, *rng.choice(rows)[2:]))
            continue
        source = rng.choice(SOURCES)
        message = rng.choice(MESSAGES)
        payload = _random_payload(rng, AMOUNTS + NON_FINITE_VALUES)
        blob = rng.choice(BLOBS)
        rows.append(
            (
                ingest_no,
                arrived_at,
                _random_event_id(rng),
                _random_timestamp_string(rng, event_time),
                source,
                message,
                payload,
                blob,
            )
        )
    return rows + rng.choices(rows, k=60)


def _random_event_line(rng: random.Random, schema_drift: bool) -> str:
    if rng.random() < 0.15:
        return rng.choice(NON_OBJECT_LINES)
    amounts = (
        *AMOUNTS,
        7,
        *(("12.50", "-3", "n/a", "1e3", True) if schema_drift else ()),
    )
    event = {
        "event_id": _random_event_id(rng),
        "timestamp": _random_timestamp_string(rng, _random_timestamp(rng)),
        "source": rng.choice(SOURCES),
        "message": rng.choice(MESSAGES),
        "payload": _random_payload(rng, amounts),
        "raw_blob": rng.choice(BLOBS),
        "retry": rng.choice((True, None)) if schema_drift else None,
    }
    if schema_drift and event["payload"]:
        event["payload"] |= {
            "currency": rng.choice(("crown", None)),
            "device": {"os": "a", "build": 1},
        }
    fields = [item for item in event.items() if rng.random() > 0.05]
    return json.dumps(
        dict(rng.sample(fields, len(fields))), ensure_ascii=rng.random() < 0.5
    )


def _generate_upload_tables(rng: random.Random) -> dict[str, list[tuple]]:
    object_keys = (
        "raw/a.jsonl",
        "raw/A.jsonl",
        "raw/ü b/_c=%.jsonl",
        "raw/" + "long/" * 80,
        "raw/emptied",
        "",
    )
    upload_times = [
        *MIDNIGHTS[::2],
        datetime.datetime(2025, 2, 22, tzinfo=datetime.UTC),
    ]
    uploads, lines, notices = [], [], []
    for upload_id in rng.sample(range(100), 30):
        uploaded_at = rng.choice(upload_times)
        file_lines = [
            _random_event_line(rng, uploaded_at.month == 2)
            for _ in range(rng.choice((0, 1, 12, 12)))
        ]
        file_lines += [
            line for *_, line in rng.sample(lines, min(len(lines), 3)) if file_lines
        ] + file_lines[:1]
        size_bytes = sum(len(text.encode()) + 1 for text in file_lines) + rng.choice(
            (0, 0, 9)
        )
        uploads.append((upload_id, rng.choice(object_keys), uploaded_at, size_bytes))
        lines += [
            (upload_id, line_no, text) for line_no, text in enumerate(file_lines, 1)
        ]
    uploads += [
        (100, "raw/emptied", upload_times[0], 1),
        (101, "raw/emptied", upload_times[-1], 0),
    ]
    lines += [
        (100, 1, '{"timestamp": "2001-01-01"}'),
        (999, 1, '{"source": "unknown upload"}'),
    ]
    for notice_id in range(70):
        detail_type = rng.choice(("Object Created",) * 5 + ("Object Deleted",))
        bucket = rng.choice(("lake-main",) * 5 + ("lake-mirror",))
        object_key = rng.choice(("raw/x",) * 5 + ("Raw/x", "raw_old/x"))
        upload_id = rng.choice([upload[0] for upload in uploads] + [None, 999, 12345])
        notices.append(
            (
                notice_id,
                _random_timestamp(rng),
                detail_type,
                bucket,
                object_key,
                upload_id,
            )
        )
    return {
        "uploads": uploads,
        "event_lines": lines,
        "object_notices": notices + notices[:9],
    }


def _generate_records(rng: random.Random) -> list[tuple]:
    rows = [
        (
            ingest_no,
            _random_timestamp(rng),
            rng.choice((None, "", "hot", "hot", *map(str, range(12)))),
            rng.choice((None, "", " ", "Çoosqua", " çoosqua ", "Çoosqua", "7")),
            rng.choice(("found", "found", "found", "Found", None)),
            rng.choice(YEARS[:1] * 9 + YEARS),
            rng.choice(("12", "12", "12", "0.5", "1,5", "trace", "-4", "7.", "", None)),
            rng.choice(("K5", None)),
            rng.choice((None, {"lat": None, "lon": 1.0}, {"lat": -40.661, "lon": 3.0})),
        )
        for ingest_no in range(300)
    ]
    return rows + rng.choices(rows, k=20)


def _generate_arrays() -> list[tuple]:
    objects = [
        {"id": 7, "name": 'A "b"\n', "year": 1984, "mass": "1,5", "site": {"lat": 1.5}},
        {"id": "7", "year": "1984-06-15T00:00:00.000", "_ingest_id": None, "fall": ""},
        {},
        {"_ingest_id": "own", "name": "_ingest_id", "year": None},
        {"site": {"_ingest_id": "nested"}, "name": "Çoosqua", "year": "1984-06-15"},
    ]
    valid_body = json.dumps(objects)
    bodies = (
        valid_body,
        json.dumps(objects * 2, indent=1, ensure_ascii=False),
        "[]",
        "",
        valid_body[:-9],
        valid_body + "]",
        '{"error": true}',
        '[{"id": "1"}, null]',
        '[{"id": "1"}, "{}"]',
        "too many requests",
    )
    return [
        (download_id, MIDNIGHTS[0], body) for download_id, body in enumerate(bodies)
    ]


def _generate_stock(rng: random.Random) -> list[tuple]:
    skus = ("SKU-4417", "SKU-1", "", None)
    regions = ("us-east-1", "", None)
    rows = [
        (
            rng.choice(skus),
            rng.choice(SOURCES),
            rng.choice(regions),
            rng.choice((None, -2, 40)),
        )
        for _ in range(60)
    ]
    return [*rows, (None,) * 4, (None,) * 4, ("SKU-2", "api", None, None)]


def _generate_pings(rng: random.Random) -> list[tuple]:
    epoch_seconds = (None, 0, -1, 86_399, 1_736_847_012, 1_736_847_012_000, -(2**63))
    return [
        (
            rng.choice((None, 1, 2)),
            rng.choice(epoch_seconds),
            "2025-01-14 09:30:12",
            rng.choice(SOURCES),
            None,
        )
        for _ in range(40)
    ]


def _generate_feeds(rng: random.Random) -> list[tuple]:
    deeply_nested = {"a": {"b": {"c": {"d": {"e": {"f": 1, "g": {}}}}}}}
    feeds = {
        "seconds": [
            {"event_ts": 86_400.5, "id": 1},
            {"event_ts": -1, "id": "1"},
            {"event_ts": None},
        ],
        "Seconds": [
            {"timestamp": 1_736_847_012, "name": "x"},
            {"timestamp": "2025-01-14", "fall": ""},
        ],
        "always null": [
            {"event_ts": None, "event_id": None, "id": 4, "year": "2000", "extras": {}}
        ],
        "years/ü": [
            {"year": 1984, "id": 6},
            {"year": "1950-06-15T00:00:00.000", "größe": [1]},
        ],
        "own_date": [
            {"Timestamp": "2025-01-01", "Source": "x", "dt": "week 1", "DT": 3}
        ],
        "cases": [
            {"source": "a", "ID": 1},
            {"Source": "b", "id": 2},
            {"source": "a", "Event_TS": 1, "timestamp": "2025-01-02"},
        ],
        "": [
            deeply_nested,
            {"a": {"b": None}, "mixed": {"x": 1}},
            {"mixed": 2, "big": 2**63, "whole": 1.0},
            {"only": {"empty": {}}},
        ],
        "no_objects": [],
    }
    lines = [
        (feed, json.dumps(row)) for feed, rows in feeds.items() for row in rows * 2
    ]
    lines += [
        (feed, text) for feed in ("own_date", "no_objects") for text in NON_OBJECT_LINES
    ]
    lines.append(("only_blank", " "))
    rng.shuffle(lines)
    return [
        (line_id, feed, _random_timestamp(rng), line)
        for line_id, (feed, line) in enumerate(lines)
    ]
