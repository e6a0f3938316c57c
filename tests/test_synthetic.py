"""Synthetic events, schema drift and samples are deterministic and have the expected distributions."""

import datetime
import json
import math
import re
from collections import Counter
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from lakeprep import vocabulary as V
from lakeprep.operators.drift import DriftRates, inject_drift
from lakeprep.operators.sampling import sample_by_key
from lakeprep.queries.ingestion import generate_synthetic_events, inject_schema_drift
from lakeprep.queries.serving import sample_staging_events
from lakeprep.sources.synthetic import generate_events
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    data_dir,
    make_df,
    utc_datetime,
    rows_of,
)

END = utc_datetime("2025-02-01")


def assert_proportion(count: int, total: int, probability: float) -> None:
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def assert_uniform(values: list, expected) -> None:
    counts = Counter(values)
    assert set(counts) == set(expected)
    for count in counts.values():
        assert_proportion(count, len(values), 1 / len(counts))


def assert_uniform_over_range(values: list[float], low: float, high: float) -> None:
    assert low <= min(values) and max(values) <= high
    assert abs(fmean(values) - (low + high) / 2) <= 5 * (high - low) / math.sqrt(
        12 * len(values)
    )


def test_generated_values_are_uniform_within_their_ranges(spark):
    input_dir = data_dir("sf0.01")
    events = generate_synthetic_events(spark, input_dir).collect()
    [(row_count,)] = (
        connect_duckdb(input_dir).execute("SELECT count(*) FROM app_events").fetchall()
    )
    assert sorted(e.event_id for e in events) == [
        f"evt-{index:08x}" for index in range(row_count)
    ]

    assert all(
        re.fullmatch(r"2025-0[12]-\d\dT\d\d:\d\d:\d\d\+00:00", e.timestamp)
        for e in events
    )
    epoch_seconds = [
        datetime.datetime.fromisoformat(e.timestamp).timestamp() for e in events
    ]
    assert_uniform_over_range(
        epoch_seconds,
        utc_datetime("2025-01-01").timestamp(),
        utc_datetime("2025-03-01").timestamp(),
    )
    assert_uniform_over_range([e.amount for e in events], 0.5, 500)
    assert all(round(e.amount, 2) == e.amount for e in events)
    assert_uniform_over_range(
        [int(e.sku.removeprefix("SKU-")) for e in events], 1000, 9999
    )
    assert_uniform_over_range(
        [int(e.raw_blob.removeprefix("unparsed tail ")) for e in events], 0, 1_000_000
    )

    pairs = [(source, message) for source in V.SOURCES for message in V.MESSAGES]
    assert_uniform([(e.source, e.message) for e in events], pairs)
    assert_uniform([e.region for e in events], [*V.REGIONS, None])
    tag_lists = [e.tags.split(",") if e.tags else [] for e in events]
    assert all(len(set(tags)) == len(tags) for tags in tag_lists)
    assert_uniform([len(tags) for tags in tag_lists], range(4))
    assert_uniform([tags[0] for tags in tag_lists if tags], V.TAGS)


def test_seed_determines_events_regardless_of_partition_count(spark):
    def make_events_df(seed, partitions):
        return generate_events(spark, 200, seed=seed, end=END, partitions=partitions)

    assert_same_rows(make_events_df(1, 1), make_events_df(1, 7))
    assert not set(rows_of(make_events_df(1, 1))) & set(rows_of(make_events_df(2, 1)))


def test_time_bounds_are_inclusive(spark):
    start = datetime.datetime(1969, 12, 31, 23, 59, 59)
    events_df = generate_events(
        spark, 50, start=start, end=utc_datetime("1970-01-01")
    ).select("timestamp")
    assert set(rows_of(events_df)) == {
        ("1969-12-31T23:59:59+00:00",),
        ("1970-01-01T00:00:00+00:00",),
    }
    with pytest.raises(ValueError):
        generate_events(spark, start=END, end=start)


def test_drift_removes_keys_rather_than_nulling_them(spark):
    schema = (
        "event_id string, message string, payload struct<region: string, sku: string>"
    )
    events_df = make_df(
        spark, schema, [("a", None, {"region": None, "sku": "s"}), ("b", "m", None)]
    )

    def collect_drifted_events(rate):
        rows = rows_of(inject_drift(events_df, rates=DriftRates(rate, rate, rate)))
        return [json.loads(line) for (line,) in rows]

    assert collect_drifted_events(0) == [
        {"event_id": "a", "message": None, "payload": {"region": None, "sku": "s"}},
        {"event_id": "b", "message": "m", "payload": None},
    ]
    with_payload, without_payload = collect_drifted_events(1)
    assert with_payload["payload"].pop("nested")["note"] in ("a", "b", None)
    assert (with_payload, without_payload) == (
        {"event_id": "a", "payload": {"sku": "s"}},
        {"event_id": "b", "payload": None},
    )


def test_drift_types_are_independent_and_preserve_other_values(spark):
    input_dir = data_dir("sf0.01")
    drifted_rows = inject_schema_drift(spark, input_dir).collect()
    original_rows = (
        connect_duckdb(input_dir)
        .execute(
            """SELECT ingest_no, payload IS NULL, payload.region, payload.nested.note, message
        FROM app_events"""
        )
        .fetchall()
    )
    assert Counter(row.ingest_no for row in drifted_rows) == Counter(
        row[0] for row in original_rows
    )

    distinct_rows = set(drifted_rows)
    originals_by_ingest_no = {row[0]: row[1:] for row in original_rows}
    assert len(distinct_rows) == len(originals_by_ingest_no)
    notes = []
    for row in distinct_rows:
        payload_is_null, region, note, message = originals_by_ingest_no[row.ingest_no]
        assert row.region == (None if row.region_dropped else region)
        assert row.message == (None if row.message_dropped else message)
        if row.nested_added and not payload_is_null:
            notes.append(row.note)
        else:
            assert row.note == note
    assert_uniform(notes, ("a", "b", None))

    rates = {"region_dropped": 0.08, "nested_added": 0.05, "message_dropped": 0.03}
    for flags in [*combinations(rates, 1), *combinations(rates, 2)]:
        flagged_count = sum(all(row[flag] for flag in flags) for row in distinct_rows)
        assert_proportion(
            flagged_count, len(distinct_rows), math.prod(rates[flag] for flag in flags)
        )


def test_sample_contains_all_rows_for_one_percent_of_ids(spark):
    input_dir = data_dir("sf0.01")
    sample = rows_of(sample_staging_events(spark, input_dir))
    all_rows = (
        connect_duckdb(input_dir)
        .execute(
            "SELECT ingest_no, event_id, event_ts, source, message FROM app_events"
        )
        .fetchall()
    )
    sampled_ids = {row[1] for row in sample}
    assert None not in sampled_ids
    assert_same_rows(sample, [row for row in all_rows if row[1] in sampled_ids])
    assert_proportion(len(sampled_ids), len({row[1] for row in all_rows}), 0.01)


def test_sampled_ids_are_retained_as_rate_or_table_grows(spark):
    def sample_ids(size, rate, seed=0):
        ids_df = spark.range(size).select(col("id").cast("string").alias("event_id"))
        return set(rows_of(sample_by_key(ids_df, rate=rate, seed=seed)))

    assert (
        sample_ids(500, 0)
        < sample_ids(500, 0.1)
        < sample_ids(1000, 0.1)
        < sample_ids(1000, 0.5)
    )
    assert sample_ids(500, 0.1) != sample_ids(500, 0.1, seed=1)
    assert len(sample_ids(500, 1)) == 500
