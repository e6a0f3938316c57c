"""Incremental jobs match a full load regardless of load order, retries and crashes."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif, when

from lakeprep.operators.curation import summarize
from lakeprep.plans import increments, maintenance
from lakeprep.queries import sql
from lakeprep.queries.increments import compact_staging
from lakeprep.sources import catalog, loads
from lakeprep.sources.zones import read_zone, list_stored_dates, write_zone
from tests.interruptions import Interrupted, iter_crash_recoveries, interrupted_after
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    make_df,
    utc_datetime,
    list_parquet_files,
    rows_of,
)

ONE = day("2025-01-01")
TWO = day("2025-01-02")
THREE = day("2025-01-03")
EVENTS_SCHEMA = "dt date, source string, event_id string"
VERSIONS_SCHEMA = (
    "event_id string, arrived_at bigint, ingest_no bigint, note string, dt date"
)
FETCHES_SCHEMA = """ingest_no bigint, fetched_at timestamp, id string, name string, fall string,
    year string, mass string"""


def test_merge_counts_distinct_ids_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    def make_merge_job(rows, load_id):
        return lambda path: increments.merge_increment(
            make_df(spark, EVENTS_SCHEMA, rows),
            f"{path}/staging",
            f"{path}/curated",
            load_id,
        )

    first_job = make_merge_job(
        [(ONE, "api", "a"), (TWO, "api", "b"), (TWO, None, "c")], "first"
    )
    second_job = make_merge_job(
        [(TWO, "api", "b"), (TWO, "api", None), (None, "", "d")], "second"
    )
    for path in iter_crash_recoveries(monkeypatch, tmp_path, first_job, second_job):
        expected = [
            ("api", 1, 1, ONE),
            ("api", 3, 1, TWO),
            (None, 1, 1, TWO),
            ("", 1, 1, None),
        ]
        assert_same_rows(read_zone(spark, f"{path}/curated"), expected)
        curated_files = list_parquet_files(f"{path}/curated")
        assert {
            file
            for file in list_parquet_files(f"{tmp_path}/prepared/curated")
            if "01-01" in file
        } < curated_files
        second_job(path)
        assert list_parquet_files(f"{path}/curated") == curated_files


@pytest.mark.parametrize(
    "column", ["note", "name"], ids=["same layout", "new dimension"]
)
def test_add_increment_matches_full_recompute_after_crash_recovery(
    spark, tmp_path, monkeypatch, column
):
    def make_increment_job(df, load_id):
        return lambda path: increments.add_increment(
            df, f"{path}/staging", f"{path}/curated", load_id
        )

    first_df = make_df(
        spark, EVENTS_SCHEMA, [(ONE, "api", "a"), (TWO, None, "b"), (None, "api", None)]
    )
    new_rows = [
        (ONE, "api", "a"),
        *[(ONE, "api", "c")] * 2,
        (ONE, None, "a"),
        (None, "api", None),
    ]
    second_df = make_df(spark, EVENTS_SCHEMA, new_rows).withColumn(column, lit("x"))
    for path in iter_crash_recoveries(
        monkeypatch,
        tmp_path,
        make_increment_job(first_df, "one"),
        make_increment_job(second_df, "two"),
    ):
        expected_df = summarize(read_zone(spark, f"{path}/staging"))
        assert_same_rows(
            read_zone(spark, f"{path}/curated").select(expected_df.columns), expected_df
        )


def test_erasure_skips_unaffected_partitions_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    rows = [(ONE, "api", "a"), (ONE, "api", "A"), (TWO, "api", "a"), (THREE, "api", "")]
    requests_df = make_df(spark, "event_id string", ["a", "a", "", None, "unknown"])

    def prepare(path):
        increments.merge_increment(
            make_df(spark, EVENTS_SCHEMA, rows), f"{path}/s", f"{path}/c", "first"
        )

    def erase(path):
        return maintenance.erase_events(requests_df, f"{path}/s", f"{path}/c")

    for path in iter_crash_recoveries(monkeypatch, tmp_path, prepare, erase):
        assert_same_rows(
            read_zone(spark, f"{path}/s").select("event_id"), [("A",), ("",)]
        )
        assert_same_rows(
            read_zone(spark, f"{path}/c"), [("api", 1, 1, ONE), ("api", 1, 1, THREE)]
        )
        for zone in "sc":
            files_before = list_parquet_files(f"{tmp_path}/prepared/{zone}")
            unchanged_files = files_before & list_parquet_files(f"{path}/{zone}")
            assert {file.split("/")[0] for file in unchanged_files} == {"dt=2025-01-03"}
    assert erase(path) == []


def test_new_dimension_triggers_full_summary_rebuild(spark, lake):
    increments.merge_increment(
        make_df(spark, "dt date, n int", [(ONE, 1)]), lake.staging, lake.curated, "a"
    )
    increments.merge_increment(
        make_df(spark, "dt date, source string", [(TWO, "x")]),
        lake.staging,
        lake.curated,
        "b",
    )
    assert_same_rows(spark.read.parquet(lake.curated), [(None, 1, ONE), ("x", 1, TWO)])


def test_recurate_rebuilds_only_stale_partitions_and_keeps_expired_history(spark, lake):
    write_zone(
        make_df(spark, EVENTS_SCHEMA, [(ONE, "api", "a"), (TWO, "api", "b")]),
        lake.staging,
    )
    assert set(increments.recurate_lagging(spark, lake.staging, lake.curated)) == {
        "2025-01-01",
        "2025-01-02",
    }
    write_zone(
        make_df(spark, EVENTS_SCHEMA, [(TWO, "api", "b"), (None, "api", "c")]),
        lake.staging,
    )
    files_before = list_parquet_files(lake.curated)
    assert increments.recurate_lagging(spark, lake.staging, lake.curated) == [None]
    assert increments.recurate_lagging(spark, lake.staging, lake.curated) == []
    assert files_before < list_parquet_files(lake.curated)
    assert_same_rows(
        read_zone(spark, lake.curated),
        [("api", 1, 1, date) for date in (ONE, TWO, None)],
    )


def test_recurate_counts_redated_rows_in_their_new_partition(spark, lake):
    write_zone(
        make_df(spark, EVENTS_SCHEMA, [(ONE, "api", "a"), (None, "api", "b")]),
        lake.staging,
    )
    increments.recurate_lagging(spark, lake.staging, lake.curated)
    files_before = {
        file for file in list_parquet_files(lake.staging) if "2025-01-01" in file
    }
    maintenance.redate_undated(spark, lake.staging, lit(ONE), "recovery")
    assert files_before < list_parquet_files(lake.staging)
    assert increments.recurate_lagging(spark, lake.staging, lake.curated) == [
        "2025-01-01",
        None,
    ]
    assert rows_of(read_zone(spark, lake.curated)) == [("api", 2, 2, ONE)]


def test_redating_recovers_from_crashes(spark, tmp_path, monkeypatch):
    def prepare(path):
        rows = [
            (ONE, "api", "a"),
            (None, "api", "b"),
            (None, "api", "b"),
            (None, "api", "c"),
        ]
        write_zone(make_df(spark, EVENTS_SCHEMA, rows), path)

    def redate(path):
        maintenance.redate_undated(
            spark, path, when(col("event_id") == "b", ONE), "recovery"
        )

    for path in iter_crash_recoveries(monkeypatch, tmp_path, prepare, redate):
        expected = [("a", ONE), ("b", ONE), ("b", ONE), ("c", None)]
        assert_same_rows(read_zone(spark, path).select("event_id", "dt"), expected)


EARLY_ROWS = [
    ("moves", 1, 1, "old", ONE),
    ("stays", 5, 2, "new", TWO),
    ("tie", 3, 3, "x", None),
    (None, 1, 4, "", TWO),
]
LATE_ROWS = [
    ("moves", 2, 5, None, THREE),
    ("stays", 4, 6, "old", ONE),
    ("tie", 3, 7, "y", TWO),
    ("", 1, 8, "", TWO),
]
EXPECTED_CURRENT_ROWS = [LATE_ROWS[0], EARLY_ROWS[1], LATE_ROWS[2], LATE_ROWS[3]]


def make_upsert_job(spark, rows, load_id):
    return lambda path: increments.upsert_latest(
        make_df(spark, VERSIONS_SCHEMA, rows),
        f"{path}/current",
        f"{path}/aside",
        load_id,
    )


def test_upsert_moves_updated_rows_across_partitions_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    for path in iter_crash_recoveries(
        monkeypatch,
        tmp_path,
        make_upsert_job(spark, EARLY_ROWS, "a"),
        make_upsert_job(spark, LATE_ROWS, "b"),
    ):
        assert_same_rows(
            read_zone(spark, f"{path}/current").drop("_load_id"), EXPECTED_CURRENT_ROWS
        )


def test_upserts_are_idempotent_and_order_independent(spark, lake):
    for rows, load_id in (
        (LATE_ROWS, "b"),
        (EARLY_ROWS, "a"),
        (LATE_ROWS, "renamed"),
        (EARLY_ROWS, "a"),
    ):
        make_upsert_job(spark, rows, load_id)(lake.root)
    assert_same_rows(
        read_zone(spark, lake.folder("current")).drop("_load_id"), EXPECTED_CURRENT_ROWS
    )
    assert_same_rows(
        spark.read.parquet(lake.folder("aside")).drop("load"), [EARLY_ROWS[3]]
    )


def make_fetches_df(spark, *rows):
    return make_df(
        spark,
        FETCHES_SCHEMA,
        [
            (n, utc_datetime(f"2025-01-01 {time}"), "x", name, *[None] * 3)
            for n, time, name in rows
        ],
    )


def test_history_merge_tracks_intraday_versions_across_loads(spark, lake):
    batches = [
        make_fetches_df(spark, (1, "01:00", "A"), (2, "01:30", "B"), (3, "02:00", "B")),
        make_fetches_df(
            spark, (4, "03:00", "B"), (5, "04:00", "lost tie"), (6, "04:00", None)
        ),
        make_fetches_df(spark, (7, "05:00", "A")),
    ]
    for index in (0, 1, 1, 2, 0):
        increments.merge_history(batches[index], lake.curated, f"load-{index}")
    times = [
        datetime.datetime(2025, 1, 1, *time)
        for time in ((1, 0), (1, 30), (4, 0), (5, 0))
    ]
    expected = list(zip(range(1, 5), ["A", "B", None, "A"], times, [*times[1:], None]))
    history_df = read_zone(spark, lake.curated).select(
        "version_no", "name", "valid_from", "valid_to"
    )
    assert_same_rows(history_df, expected)

    with pytest.raises(ValueError, match="reaches back"):
        increments.merge_history(
            make_fetches_df(spark, (8, "02:30", "C")), lake.curated, "out-of-order"
        )


def test_history_merge_recovers_from_crashes(spark, tmp_path, monkeypatch):
    def make_merge_job(row, load_id):
        return lambda path: increments.merge_history(
            make_fetches_df(spark, row), path, load_id
        )

    first_job = make_merge_job((1, "01:00", "A"), "first")
    second_job = make_merge_job((2, "02:00", "B"), "second")
    for path in iter_crash_recoveries(monkeypatch, tmp_path, first_job, second_job):
        history_df = read_zone(spark, path).select("version_no", "name", "dt")
        assert_same_rows(history_df, [(1, "A", ONE), (2, "B", None)])


def populate_zone(spark, path):
    for index in range(3):
        rows = [
            (n, date)
            for date, row_count in ((ONE, 40), (None, 2))
            for n in [7] * row_count
        ]
        loads.append_load(
            make_df(spark, "n int, dt date", rows + [(1, TWO)] * (index == 0)),
            path,
            f"load-{index}",
        )


def test_compaction_preserves_rows_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    def compact(path):
        maintenance.compact_zone(spark, path)

    for path in iter_crash_recoveries(
        monkeypatch, tmp_path, lambda path: populate_zone(spark, path), compact
    ):
        assert_same_rows(
            read_zone(spark, path), read_zone(spark, f"{tmp_path}/prepared")
        )
        assert len(list_parquet_files(path)) == 3
        assert {
            file
            for file in list_parquet_files(f"{tmp_path}/prepared")
            if "01-02" in file
        } < list_parquet_files(path)
        assert maintenance.compact_zone(spark, path) == []


@pytest.mark.parametrize(
    "limits",
    [{"target_bytes": 1, "min_rows": 60}, {"min_rows": 1, "max_rows": 60}],
    ids=str,
)
def test_compaction_splits_large_partition_of_identical_rows(spark, lake, limits):
    populate_zone(spark, lake.staging)
    maintenance.compact_zone(spark, lake.staging, **limits)
    file_stats = rows_of(
        maintenance.list_data_files(spark, lake.staging).select("dt", "rows")
    )
    split_row_counts = [row_count for date, row_count in file_stats if date == ONE]
    assert (
        len(split_row_counts) == 2
        and sum(split_row_counts) == 120
        and min(split_row_counts) > 30
    )
    assert sorted(row_count for date, row_count in file_stats if date != ONE) == [1, 6]


def test_compact_staging_merges_files_without_changing_data(spark, odd_dir):
    report_df = compact_staging(spark, odd_dir)
    expected = connect_duckdb(odd_dir).execute(
        f"""SELECT dt, count(*), count(DISTINCT ingest_no), coalesce(sum(strlen(raw_blob)), 0), 1
        FROM {sql.EVENTS} GROUP BY dt"""
    )
    assert_same_rows(report_df.drop("files_before"), expected.fetchall())
    assert not report_df.filter("files_before > 1").isEmpty()


def test_retention_drops_expired_partitions_from_storage_and_catalog(
    spark, lake, database
):
    catalog.create_database(spark, database, lake.warehouse)
    retained_rows = [(2, TWO), (3, None), (4, day("2036-01-01"))]
    catalog.write_managed_table(
        make_df(spark, "n int, dt date", [(1, ONE), *retained_rows]),
        f"{database}.staging",
    )
    location = str(Path(lake.warehouse, "staging"))
    files_before = list_parquet_files(location)

    assert maintenance.expire_dates(spark, f"{database}.staging", 1, THREE) == [
        "2025-01-01"
    ]
    assert_same_rows(spark.table(f"{database}.staging"), retained_rows)
    assert_same_rows(
        catalog.list_partitions(spark, f"{database}.staging"),
        [(date,) for _, date in retained_rows],
    )
    assert list_parquet_files(location) == {
        file for file in files_before if "2025-01-01" not in file
    }
    assert maintenance.expire_dates(spark, f"{database}.staging", 1, THREE) == []


def test_retention_rejects_external_tables(spark, lake):
    write_zone(make_df(spark, "n int, dt date", [(1, ONE)]), lake.staging)
    catalog.create_database(spark, "borrowed", lake.warehouse)
    catalog.register_table(spark, "borrowed.staging", lake.staging)
    with pytest.raises(ValueError, match="doesn't own"):
        maintenance.expire_dates(spark, "borrowed.staging", 0, THREE)
    assert list_stored_dates(spark, lake.staging) == ["2025-01-01"]


def test_erasure_purges_id_from_all_files_after_interrupted_redating_and_compaction(
    spark, lake, monkeypatch
):
    schema = "event_id string, wanted date, dt date"
    rows = [
        ("secret", ONE, None),
        ("secret", TWO, None),
        ("secret", None, ONE),
        ("b", TWO, None),
    ]
    for load_id in ("first", "second"):
        loads.append_load(make_df(spark, schema, rows), lake.staging, load_id)
    maintenance.redate_undated(
        spark, lake.staging, nullif("wanted", lit(TWO)), "finished"
    )
    with interrupted_after(monkeypatch, 1), pytest.raises(Interrupted):
        maintenance.redate_undated(spark, lake.staging, col("wanted"), "stopped")
    loads.resume_rewrite(spark, lake.staging)
    with interrupted_after(monkeypatch, 1), pytest.raises(Interrupted):
        maintenance.compact_zone(spark, lake.staging)
    # Simulate the uncommitted files left by a killed writer.
    make_df(spark, schema, rows).write.parquet(f"{lake.staging}/_temporary/7/task")

    requests_df = make_df(spark, "event_id string", ["secret"])
    maintenance.erase_events(requests_df, lake.staging, lake.curated)
    tables = (
        pq.ParquetFile(file).read() for file in Path(lake.staging).rglob("*.parquet")
    )
    assert [
        event_id for table in tables for event_id in table["event_id"].to_pylist()
    ] == ["b", "b"]
