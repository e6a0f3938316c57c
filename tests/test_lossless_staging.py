"""Staging never marks a JSON object as corrupt or loses a value. All test input is synthetic."""

import json
import os
import random
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import VariantVal

from lakeprep.functions.conversions import strip_case_suffix
from lakeprep.operators.parsing import enforce_schema, parse_lines
from lakeprep.operators.staging import EVENT_TIME_FIELD, stage_lines, to_staging
from lakeprep.plans import maintenance, refresh
from lakeprep.queries import full_refresh, quality, sql, streams
from lakeprep.sources import catalog, loads, zones
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    data_dir,
    lines,
    rows_of,
)

KEYS = ["a", "a", "b", "b", "A", "a__v2", "a__kind", "x.`y'", "${env:HOME}"]
SCALARS = [
    None,
    "",
    "text",
    "5",
    "1.5E3",
    '{"a":null}',
    True,
    0,
    -7,
    2.5,
    2.0,
    1e-7,
    1e300,
]
NUMBERS = [7, 9 * 10**15 - 1, 2**53 + 1, -(2**63), 2**70 + 1, 2.5, 2.0, 1e300]


def random_value(rng: random.Random, depth: int):
    value_type = rng.choice(["scalar", "list", "object"]) if depth else "scalar"
    if value_type == "list":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return (
        random_object(rng, depth - 1) if value_type == "object" else rng.choice(SCALARS)
    )


def random_object(rng: random.Random, depth: int) -> dict:
    return {
        key: random_value(rng, depth) for key in rng.choices(KEYS, k=rng.randrange(4))
    }


def essence(value):
    """Normalize a JSON or Spark value for comparison by type and content, dropping null fields."""
    if isinstance(value, VariantVal):
        return essence(value.toPython())
    if isinstance(value, Row | dict):
        fields = (value if isinstance(value, dict) else value.asDict()).items()
        normalized = {strip_case_suffix(key): essence(child) for key, child in fields}
        return {key: child for key, child in normalized.items() if child is not None}
    if isinstance(value, list):
        return list(map(essence, value))
    if isinstance(value, Decimal):
        value = int(value) if value == int(value) else float(value)
    return ("number", value) if type(value) in (int, float) else value


def collect_objects(df: DataFrame) -> list[dict]:
    return sorted(
        map(essence, df.drop("_load_id").collect()), key=lambda record: record["n"]
    )


@pytest.mark.parametrize("seed", range(int(os.environ.get("RANDOM_CASES", "4"))))
def test_random_objects_round_trip_through_refresh_and_incremental_loads(
    spark, lake, database, seed
):
    rng = random.Random(seed)
    records = [
        {"n": n} | random_object(rng, 3) | random_object(rng, 2) for n in range(8)
    ]
    refresh.refresh_lake(
        spark,
        lake,
        lines(spark, *records),
        steps=["land", "stage"],
        declared=EVENT_TIME_FIELD,
    )
    incremental_path = lake.folder("loaded")
    bounds = [0, *sorted(rng.sample(range(1, 8), 3)), 8]
    for start, end in zip(bounds, bounds[1:]):
        loads.append_load(
            stage_lines(lines(spark, *records[start:end])),
            incremental_path,
            f"load-{start}",
        )

    for path in (lake.staging, incremental_path):
        assert collect_objects(zones.read_zone(spark, path, exact=True)) == essence(
            records
        )
    catalog.create_database(spark, database, lake.warehouse)
    catalog.register_table(spark, f"{database}.loaded", incremental_path)
    stringified_records = collect_objects(zones.read_zone(spark, lake.staging))
    assert (
        collect_objects(zones.read_zone(spark, incremental_path)) == stringified_records
    )
    assert collect_objects(spark.table(f"{database}.loaded")) == stringified_records

    assert maintenance.compact_zone(spark, incremental_path) == [None]
    assert collect_objects(
        zones.read_zone(spark, incremental_path, exact=True)
    ) == essence(records)


def test_type_mismatch_does_not_affect_other_fields_in_staging_jobs(spark, tmp_path):
    base_record = {"event_id": "e", "timestamp": "2025-01-01", "source": "api"}
    overrides = [
        {"payload": {"sku": "S", "amount": 1.5, "tags": ["a"]}, "schema_rev": 1},
        {"payload": {"sku": "S", "amount": ""}},
        {
            "payload": {"sku": "", "amount": "1.5E3", "tags": "[1]"},
            "source": "",
            "message": "",
        },
        {"payload": {"amount": 1e300, "tags": [1, None]}, "schema_rev": "", "id": {}},
        {"payload": ""},
        {"payload": '{"sku": "quoted"}', "source__v2": 7, "message": 5},
    ]
    json_lines = [json.dumps(base_record | override) for override in overrides]
    line_numbers = list(range(len(json_lines)))
    table = pa.table(
        {"upload_id": line_numbers, "line_no": line_numbers, "line": json_lines}
    )
    pq.write_table(table, tmp_path / "event_lines.parquet")
    for job, reference_sql in [
        (full_refresh.stage_event_lines, full_refresh.STAGE_EVENT_LINES_SQL),
        (full_refresh.refresh_lake, full_refresh.REFRESH_LAKE_SQL),
        (streams.stage_on_arrival, streams.STAGE_ON_ARRIVAL_SQL),
    ]:
        assert_matches_sql(job(spark, str(tmp_path)), reference_sql, str(tmp_path))


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (0, 2, 1)], ids=["key first", "version first"]
)
def test_key_with_version_suffix_does_not_collide_with_versioned_column(
    spark, lake, database, order
):
    records = [{"source": 1}, {"source": 2, "source__v2": "other"}, {"source": "api"}]
    for index in order:
        loads.append_load(
            stage_lines(lines(spark, records[index])), lake.staging, f"load-{index}"
        )
    catalog.create_database(spark, database, lake.warehouse)
    catalog.register_table(spark, f"{database}.staging", lake.staging)
    expected = [("1", None), ("2", "other"), ("api", None)]
    for df in (
        zones.read_zone(spark, lake.staging),
        spark.table(f"{database}.staging"),
    ):
        assert_same_rows(df.select("source", "source__v2"), expected)

    os.remove(f"{lake.staging}/_schema.json")
    assert_same_rows(
        zones.read_zone(spark, lake.staging).select("source", "source__v2"), expected
    )


def test_large_integers_keep_full_precision(spark, lake):
    for index, value in enumerate([2**63 - 1, 2**70 + 1, "text"]):
        loads.append_load(
            stage_lines(lines(spark, {"v": value})), lake.staging, f"load-{index}"
        )
    expected = [(str(2**63 - 1),), (str(2**70 + 1),), ("text",)]
    assert_same_rows(zones.read_zone(spark, lake.staging).select("v"), expected)


def test_mixed_numeric_types_keep_precision_in_full_and_incremental_loads(spark, lake):
    pairs = {f"v{n}": pair for n, pair in enumerate(product(NUMBERS, repeat=2))}
    pairs["deep"] = [{"a.b": [1, 2**60 + 1], "c": 1}], [{"a.b": [0.5], "c": 0.5}]
    pairs["text"] = f"[{2**60 + 1}]", ""
    records = [{"n": n} | {key: pair[n] for key, pair in pairs.items()} for n in (0, 1)]
    loads.append_load(stage_lines(lines(spark, *records)), lake.staging, "all")
    incremental_path = lake.folder("loaded")
    for record in records:
        loads.append_load(
            stage_lines(lines(spark, record)), incremental_path, f"load-{record['n']}"
        )

    for path in (lake.staging, incremental_path):
        df = zones.read_zone(spark, path, exact=True)
        assert collect_objects(df) == essence(records)
        assert dict(df.dtypes)["deep"] == "array<struct<a.b:array<variant>,c:double>>"
    stringified_records = collect_objects(zones.read_zone(spark, lake.staging))
    assert (
        collect_objects(zones.read_zone(spark, incremental_path)) == stringified_records
    )


def test_out_of_range_epoch_does_not_affect_dates_of_other_rows(spark):
    df = to_staging(
        parse_lines(lines(spark, {"timestamp": 86400.5}, {"timestamp": 2**60 + 1}))
    )
    assert_same_rows(df.selectExpr("CAST(dt AS string)"), [("1970-01-02",), (None,)])


def test_random_objects_can_be_rebuilt_from_declared_fields_and_rescued_values(spark):
    rng = random.Random(0)
    records = [
        {"n": n} | random_object(rng, 3) | random_object(rng, 2) for n in range(2000)
    ]
    schema = "n int, a struct<a: double, b: array<string>>, b array<struct<a: int>>, A boolean"
    rebuilt = collect_objects(enforce_schema(lines(spark, *records), schema))
    assert all(any(key in record for record in rebuilt) for key in "abA")
    for record in rebuilt:
        for rescued in record.pop("_rescued", []):
            path = rescued["path"]
            value = essence(json.loads(rescued["value"]))
            parent, key = (
                (record["a"], path[2:]) if path.startswith("a.") else (record, path)
            )
            assert key not in parent
            parent |= {} if value is None else {key: value}
    assert rebuilt == essence(records)


def test_rescues_only_values_that_do_not_match_schema(spark):
    schema = "n tinyint, day date, p struct<amount: double, tags: array<string>>"
    valid_record = {
        "n": 2.0,
        "day": "2025-01-01",
        "p": {"amount": 1, "tags": ["a", None]},
    }
    cases = [
        (valid_record, None),
        ({"n": None, "p": None}, None),
        (valid_record | {"n": 2.5, "day": "soon"}, ("day", "n")),
        (valid_record | {"n": 300, "N": 1, "new": None}, ("N", "n", "new")),
        (
            {"p": {"amount": "1", "tags": ["a", 1], "x": {}}},
            ("p.amount", "p.tags", "p.x"),
        ),
        (valid_record | {"p": ""}, ("p",)),
    ]
    parsed_df = enforce_schema(
        lines(spark, *(record for record, _ in cases), "[1]", " "), schema
    )
    expected = [(paths, None) for _, paths in cases] + [(None, "[1]")]
    assert rows_of(parsed_df.select("_rescued.path", "_corrupt_record")) == expected


def test_declared_type_is_enforced_while_other_fields_are_inferred(spark):
    lines_df = lines(spark, {"event_ts": 5, "x": 1}, {"event_ts": "n/a", "x": 2})
    df = parse_lines(lines_df, declared="event_ts bigint").select(
        "event_ts", "x", "_rescued.value"
    )
    assert rows_of(df) == [(5, 1, None), (None, 2, ('"n/a"',))]


def test_rescue_job_matches_reference_implementation(spark, odd_dir):
    payload_schema = dict(
        region=str, sku=str, amount=float, tags=list, nested={"note": str}
    )
    schema = dict.fromkeys(
        ["event_id", "timestamp", "source", "message", "raw_blob"], str
    )

    def classify_fields(
        record: dict, schema: dict, prefix: str, valid: dict, rescued: dict
    ) -> None:
        for key, value in record.items():
            expected_type = schema.get(key)
            actual_type = float if type(value) is int else type(value)
            is_invalid_list = actual_type is list and any(
                not isinstance(item, str | None) for item in value
            )
            if isinstance(expected_type, dict) and actual_type is dict:
                classify_fields(value, expected_type, f"{prefix}{key}.", valid, rescued)
            else:
                is_valid = expected_type and (
                    value is None
                    or actual_type is expected_type
                    and not is_invalid_list
                )
                (valid if is_valid else rescued)[prefix + key] = value

    query = f"SELECT upload_id, line_no, dt, doc FROM {sql.EVENT_LINES} WHERE doc IS NOT NULL"
    for input_dir in (odd_dir, data_dir("sf0.01")):
        expected = {}
        for *line_key, date, line in (
            connect_duckdb(input_dir).execute(query).fetchall()
        ):
            classify_fields(
                json.loads(line),
                schema | {"payload": payload_schema},
                "",
                valid := {},
                rescued := {},
            )
            field_names = [
                "event_id",
                "source",
                "message",
                "payload.sku",
                "payload.amount",
            ]
            rescued_paths = ",".join(sorted(rescued)) or None
            expected[*line_key] = (
                *map(valid.get, field_names),
                date,
                rescued_paths,
                rescued or None,
            )
        rows = quality.rescue_misfit_values(spark, input_dir).collect()
        assert len(rows) == len(expected)
        assert {
            row[:2]: (*row[2:-1], json.loads(row[-1] or "null")) for row in rows
        } == expected


def test_nested_field_mapping_is_recoverable_from_parquet_footers(spark, lake):
    records = [
        {"n": 0, "p": [{"a": 1}]},
        {"n": 1, "p": [{"a": 2, "a__v2": 3}, {"a": "4"}]},
    ]
    for record in records:
        loads.append_load(
            stage_lines(lines(spark, record)), lake.staging, f"load-{record['n']}"
        )
    os.remove(f"{lake.staging}/_schema.json")
    assert collect_objects(zones.read_zone(spark, lake.staging, exact=True)) == essence(
        records
    )


def test_staging_handles_deep_and_wide_objects_and_internal_column_names(spark, lake):
    def nest_value(value, depth: int):
        return {"k": nest_value(value, depth - 1)} if depth else value

    internal_fields = dict.fromkeys(
        ["", "line", "_typed", "_members", "_fields", "_rescued", "_load_id"], 1
    )
    records = [
        {"n": 0, "deep": nest_value(1, 20), "wide": {f"k{n}": n for n in range(300)}}
        | internal_fields,
        {"n": 1, "deep": nest_value("one", 20), "wide": {"k0": "zero"}},
    ]
    for record in records:
        loads.append_load(
            stage_lines(lines(spark, record)), lake.staging, f"load-{record['n']}"
        )
    assert collect_objects(zones.read_zone(spark, lake.staging, exact=True)) == essence(
        records
    )
