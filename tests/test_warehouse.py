"""The star schema stores each event once and keeps surrogate keys stable across loads and retries."""

from pathlib import Path

import pytest

from lakeprep.plans import warehouse
from lakeprep.plans.warehouse import DIMENSION_FIELDS, Warehouse
from lakeprep.queries.increments import DELIVERED_EVENTS_SQL, load_event_warehouse
from lakeprep.queries.inputs import create_scratch_database
from lakeprep.sources.zones import read_zone
from tests.interruptions import Interrupted, iter_crash_recoveries, interrupted_after
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    day,
    make_df,
    rows_of,
)

EVENTS_SCHEMA = """ingest_no bigint, event_id string, source string, message string,
    payload struct<region: string, sku: string, amount: double>, dt date"""
DIMENSION_KEYS = [f"{name}_key" for name in DIMENSION_FIELDS]
ONE, TWO = day("2025-01-01"), day("2025-01-02")
PAYLOAD = {"region": None, "sku": "s", "amount": 1.5}

FIRST_LOAD = [(1, "a", "api", "ping", PAYLOAD, ONE)] * 2 + [
    (2, "a", None, "ping", None, None)
]
SECOND_LOAD = [
    *FIRST_LOAD[1:],
    (3, "b", "API", "ping", PAYLOAD, ONE),
    (4, None, "", None, PAYLOAD, TWO),
]
EXPECTED_FACTS = [
    (1, "a", ONE, 1.5, "api", "ping", None, "s"),
    (2, "a", None, None, None, "ping", None, None),
    (3, "b", ONE, 1.5, "API", "ping", None, "s"),
    (4, None, TWO, 1.5, "", None, None, "s"),
]


def load(spark, rows):
    return lambda path: warehouse.load_events(
        make_df(spark, EVENTS_SCHEMA, rows), Warehouse(path)
    )


def members(spark, path):
    return {
        name: sorted(rows_of(warehouse.read_members(spark, Warehouse(path), name)))
        for name in DIMENSION_FIELDS
    }


def read_denormalized_facts(spark, lake, path):
    database = create_scratch_database(spark, lake)
    warehouse.register_warehouse(spark, Warehouse(path), database)
    return warehouse.denormalize_facts(spark, database)


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_facts_match_events_and_surrogate_keys_map_one_to_one_to_values(
    spark, odd_dir, tables
):
    input_dir = odd_dir if tables == "odd" else data_dir("sf0.001")
    facts_df = load_event_warehouse(spark, input_dir)
    assert_matches_sql(facts_df.drop(*DIMENSION_KEYS), DELIVERED_EVENTS_SQL, input_dir)
    for name in DIMENSION_FIELDS:
        keys, values = zip(*rows_of(facts_df.select(f"{name}_key", name).distinct()))
        assert sorted(keys) == list(range(1, len(set(values)) + 1))


def test_load_preserves_existing_keys_and_files_after_any_crash(
    spark, lake, tmp_path, monkeypatch
):
    baseline_dir = tmp_path / "prepared"
    for path in iter_crash_recoveries(
        monkeypatch, tmp_path, load(spark, FIRST_LOAD), load(spark, SECOND_LOAD)
    ):
        assert_same_rows(
            read_denormalized_facts(spark, lake, path).drop(*DIMENSION_KEYS),
            EXPECTED_FACTS,
        )
        assert [len(rows) for rows in members(spark, path).values()] == [4, 2, 1, 2]
        for file in baseline_dir.rglob("*.parquet"):
            assert (
                Path(path) / file.relative_to(baseline_dir)
            ).read_bytes() == file.read_bytes()


def test_another_load_can_run_between_crash_and_retry(spark, lake, monkeypatch):
    path = lake.folder("star")
    with interrupted_after(monkeypatch, 2), pytest.raises(Interrupted):
        load(spark, FIRST_LOAD)(path)
    load(spark, SECOND_LOAD[2:])(path)
    database = create_scratch_database(spark, lake)
    warehouse.register_warehouse(spark, Warehouse(path), database)
    assert_same_rows(
        warehouse.denormalize_facts(spark, database).drop(*DIMENSION_KEYS),
        EXPECTED_FACTS[2:],
    )

    load(spark, FIRST_LOAD)(path)
    warehouse.register_warehouse(spark, Warehouse(path), database)
    assert_same_rows(
        warehouse.denormalize_facts(spark, database).drop(*DIMENSION_KEYS),
        EXPECTED_FACTS,
    )


def test_empty_load_creates_empty_tables_with_normalized_fact_schema(spark, lake):
    path = lake.folder("star")
    load(spark, [])(path)
    assert read_denormalized_facts(spark, lake, path).isEmpty()
    facts_df = read_zone(spark, Warehouse(path).facts)
    assert facts_df.columns == [
        "ingest_no",
        "event_id",
        "amount",
        *DIMENSION_KEYS,
        "dt",
    ]
