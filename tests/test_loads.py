"""Appends and partition rewrites are idempotent across crashes and retries."""

import shutil
from itertools import permutations
from pathlib import Path

import pytest

from lakeprep.functions.schemas import cast_variants_to_string
from lakeprep.operators.curation import summarize
from lakeprep.operators.staging import stage_lines
from lakeprep.sources import catalog, loads, zones
from tests.interruptions import Interrupted, iter_crash_recoveries, interrupted_after
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    lines,
    list_parquet_files,
    rows_of,
)

ONE = day("2025-01-01")
TWO = day("2025-01-02")
THREE = day("2025-01-03")
SCHEMA = "n bigint, dt date"


def read_zone_rows(spark, path):
    return zones.read_zone(spark, path).select("n", "dt")


def test_append_is_idempotent_and_preserves_existing_files(spark, lake):
    zones.write_zone(make_df(spark, SCHEMA, [(1, ONE), (2, TWO)]), lake.staging)
    files_before = list_parquet_files(lake.staging)
    load_df = make_df(spark, SCHEMA, [(3, TWO), (3, TWO), (4, None)])
    loads.append_load(load_df, lake.staging, "late")
    files_after = list_parquet_files(lake.staging)
    loads.append_load(load_df, lake.staging, "late")
    assert files_before < files_after == list_parquet_files(lake.staging)
    assert_same_rows(
        read_zone_rows(spark, lake.staging),
        [(1, ONE), (2, TWO), (3, TWO), (3, TWO), (4, None)],
    )


@pytest.mark.parametrize("torn", [False, True], ids=["after a write", "in mid-write"])
def test_type_widening_append_recovers_from_crashes(spark, tmp_path, monkeypatch, torn):
    load_df = make_df(
        spark, "n string, dt date", [("x", TWO), ("x", TWO), ("y", THREE)]
    )

    def prepare(path):
        loads.append_load(make_df(spark, SCHEMA, [(1, ONE), (2, TWO)]), path, "first")

    def append(path):
        loads.append_load(load_df, path, "second")

    for path in iter_crash_recoveries(monkeypatch, tmp_path, prepare, append, torn):
        assert_same_rows(
            read_zone_rows(spark, path), [("1", ONE), ("2", TWO), *rows_of(load_df)]
        )


def test_append_does_not_commit_files_from_killed_job(spark, lake):
    loads.append_load(make_df(spark, SCHEMA, [(1, ONE)]), lake.staging, "first")
    [file] = list_parquet_files(lake.staging)
    orphan_dir = Path(
        lake.staging, "_temporary/0/task_202501010000_0001_m_000000/dt=2025-01-01"
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(Path(lake.staging, file), orphan_dir / "part-killed.parquet")
    loads.append_load(make_df(spark, SCHEMA, [(2, ONE)]), lake.staging, "second")
    assert_same_rows(read_zone_rows(spark, lake.staging), [(1, ONE), (2, ONE)])


def test_rewrite_overwrites_or_clears_only_target_partitions(spark, lake):
    zones.write_zone(
        make_df(spark, SCHEMA, [(1, ONE), (2, TWO), (3, None), (4, THREE)]),
        lake.staging,
    )
    unchanged_files = {
        file for file in list_parquet_files(lake.staging) if "01-03" in file
    }
    dates = ["2025-01-01", "2025-01-02", None]
    replacement_df = (
        zones.read_dates(spark, lake.staging, dates)
        .filter("n = 1")
        .selectExpr("n + 10 AS n", "dt")
    )
    loads.rewrite_dates(replacement_df, lake.staging, dates)
    assert_same_rows(spark.read.parquet(lake.staging), [(11, ONE), (4, THREE)])
    assert unchanged_files < list_parquet_files(lake.staging)
    assert not any(Path(lake.staging, "_rewrites").iterdir())


def test_resume_rewrite_restores_partition_deleted_mid_commit(spark, lake, monkeypatch):
    zones.write_zone(make_df(spark, SCHEMA, [(1, ONE), (2, ONE)]), lake.staging)
    replacement_df = zones.read_zone(spark, lake.staging).filter("n = 2")
    with interrupted_after(monkeypatch, 1), pytest.raises(Interrupted):
        loads.rewrite_dates(replacement_df, lake.staging, ["2025-01-01"])
    # Spark's commit deletes the partition directory before moving its replacement into place.
    shutil.rmtree(Path(lake.staging, "dt=2025-01-01"))
    loads.resume_rewrite(spark, lake.staging)
    assert rows_of(read_zone_rows(spark, lake.staging)) == [(2, ONE)]


def test_incremental_loads_with_schema_drift_match_full_load(spark, lake):
    base_record = {"timestamp": "2025-01-01"}
    batches = [
        [base_record | {"payload": None, "tags": []}],
        [base_record | {"tags": [1]}],
        [base_record | {"payload": {"amount": 1.5}}],
        [base_record | {"payload": {"amount": None}, "tags": []}],
        [
            base_record
            | {"payload": {"amount": None, "device": {"os": "a"}}, "retry": True}
        ],
        [base_record | {"payload": {"amount": "n/a"}}, "broken"],
    ]
    for index, batch in enumerate(batches):
        files_before = list_parquet_files(lake.staging)
        loads.append_load(
            stage_lines(lines(spark, *batch)), lake.staging, f"load-{index}"
        )
        assert files_before < list_parquet_files(lake.staging)

    full_load_df = stage_lines(
        lines(spark, *(record for batch in batches for record in batch))
    )
    full_load_df = cast_variants_to_string(full_load_df)
    catalog.create_database(spark, "drifted", lake.warehouse)
    for _ in range(2):
        catalog.register_table(spark, "drifted.staging", lake.staging)
    for stored_df in (
        zones.read_zone(spark, lake.staging),
        spark.table("drifted.staging"),
    ):
        assert stored_df.select(full_load_df.columns).dtypes == full_load_df.dtypes
        assert_same_rows(stored_df.select(full_load_df.columns), full_load_df)
    parquet_df = spark.read.parquet(lake.staging, mergeSchema=True)
    amounts_df = parquet_df.select("payload.amount", "payload.amount__v2").dropna(
        how="all"
    )
    assert_same_rows(amounts_df, [(1.5, None), (None, "n/a")])

    loads.rewrite_dates(
        zones.read_zone(spark, lake.staging), lake.staging, ["2025-01-01", None]
    )
    assert_same_rows(
        zones.read_zone(spark, lake.staging).select(full_load_df.columns), full_load_df
    )
    zones.write_zone(full_load_df, lake.staging)
    catalog.register_table(spark, "drifted.staging", lake.staging)
    assert rows_of(catalog.list_tables(spark, "drifted")) == [("staging",)]


def test_widening_nested_types_to_string_preserves_content(spark, lake):
    batches = [
        ("p array<struct<x: bigint>>, q struct<y: bigint>", ([{"x": 1}], {"y": 2})),
        ("p array<struct<x: string>>, q struct<y: double>", ([{"x": "a"}], {"y": 2.5})),
        ("p array<string>, q string", (["b"], "c")),
    ]
    for index, (schema, row) in enumerate(batches):
        load_df = make_df(spark, f"{schema}, dt date", [(*row, ONE)])
        loads.append_load(load_df, lake.staging, f"load-{index}")
    assert_same_rows(
        zones.read_zone(spark, lake.staging).select("p", "q"),
        [(['{"x":1}'], '{"y":2}'), (['{"x":"a"}'], '{"y":2.5}'), (["b"], "c")],
    )


def test_load_order_does_not_affect_column_names_or_ids(spark, tmp_path):
    base_record = {"timestamp": "2025-01-01"}
    batches = [
        [base_record | {"Source": "X", "id": 7}],
        [
            base_record | {"source": "api", "id": 1.5},
            base_record | {"source": "api", "id": 7},
        ],
        [base_record | {"source": "api", "id": "x"}],
    ]
    full_load_df = stage_lines(
        lines(spark, *(record for batch in batches for record in batch))
    )
    staged_dfs = [stage_lines(lines(spark, *batch)) for batch in batches]
    for run_no, order in enumerate(permutations(staged_dfs)):
        path = str(tmp_path / str(run_no))
        for index, load_df in enumerate(order):
            loads.append_load(load_df, path, f"load-{index}")
        stored_df = zones.read_zone(spark, path)
        assert_same_rows(stored_df.select(full_load_df.columns), full_load_df)
        assert_same_rows(summarize(stored_df), [(ONE, None, 1, 1), (ONE, "api", 3, 3)])


def test_unknown_keys_differing_in_case_get_separate_columns(spark, lake):
    for index, record in enumerate(
        [{"userId": 1}, {"userid": 2}, {"userId": 3, "userid": 4}]
    ):
        loads.append_load(
            stage_lines(lines(spark, record)), lake.staging, f"load-{index}"
        )
    stored_df = zones.read_zone(spark, lake.staging)
    user_ids_df = stored_df.select(
        [name for name in stored_df.columns if name.startswith("user")]
    )
    assert_same_rows(user_ids_df, [(1, None), (None, 2), (3, 4)])


@pytest.mark.parametrize("load_id", ["", "..", "a/b", "_x"])
def test_rejects_path_unsafe_load_ids(spark, lake, load_id):
    with pytest.raises(ValueError, match="load id"):
        loads.write_side_output(make_df(spark, SCHEMA, []), lake.staging, load_id)
