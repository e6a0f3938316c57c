"""Tests for catalog registration, SQL execution and file exports."""

import csv
import json
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lakeprep.operators.serving import latest_volumes
from lakeprep.plans.serving import export_query, run_statements
from lakeprep.queries import serving, sql
from lakeprep.sources import catalog, loads
from lakeprep.sources.exports import read_csv, write_csv
from lakeprep.sources.zones import write_zone
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    make_df,
    utc_datetime,
    list_parquet_files,
    rows_of,
)

ONE, TWO = day("2025-01-01"), day("2025-01-02")


@pytest.fixture
def database(spark, lake) -> str:
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, lake.warehouse)
    return name


def test_register_table_syncs_partitions_and_schema_with_zone(
    spark, tmp_path, database
):
    table_name = f"{database}.staging"
    path = str(tmp_path / "it's a 100% zone")
    for schema, rows in (
        ("n int, dt date", [(1, ONE), (2, None)]),
        ("n int, dt date", [(3, TWO)]),
        ("`a b` string, dt date", [("x", None)]),
        ("n int, dt date", []),
    ):
        write_zone(make_df(spark, schema, rows), path)
        files_before = list_parquet_files(path)
        for _ in range(2):
            catalog.register_table(spark, table_name, path)
        assert_same_rows(spark.table(table_name), rows)
        assert_same_rows(
            catalog.list_partitions(spark, table_name), [(date,) for _, date in rows]
        )
        assert list_parquet_files(path) == files_before


def test_emptied_partitions_are_not_listed(spark, lake, database):
    table_name = f"{database}.staging"
    write_zone(
        make_df(spark, "n int, dt date", [(1, ONE), (2, TWO), (3, None)]), lake.staging
    )
    for emptied_dates, expected_partitions in (
        (["2025-01-01", None], [(TWO,)]),
        (["2025-01-02"], []),
    ):
        loads.rewrite_dates(
            make_df(spark, "n int, dt date", []), lake.staging, emptied_dates
        )
        catalog.register_table(spark, table_name, lake.staging)
        assert_same_rows(
            catalog.list_partitions(spark, table_name), expected_partitions
        )


def test_register_table_refuses_to_replace_managed_table(spark, lake, database):
    catalog.write_managed_table(
        make_df(spark, "n int, dt date", [(1, ONE)]), f"{database}.staging"
    )
    write_zone(make_df(spark, "n int, dt date", [(2, TWO)]), lake.staging)
    with pytest.raises(ValueError, match="managed"):
        catalog.register_table(spark, f"{database}.staging", lake.staging)
    assert rows_of(spark.table(f"{database}.staging")) == [(1, ONE)]


def test_dropping_database_preserves_zone_files(spark, lake, database):
    write_zone(make_df(spark, "n int, dt date", [(1, ONE)]), lake.staging)
    catalog.register_table(spark, f"{database}.staging", lake.staging)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert len(list_parquet_files(lake.staging)) == 1


def test_table_stats_exclude_temp_views_and_include_empty_tables(spark, lake, database):
    spark.range(1).createOrReplaceTempView("a_temporary_view")
    for name, rows in (("Filled", [(1, ONE), (2, ONE), (3, None)]), ("empty", [])):
        write_zone(make_df(spark, "n int, dt date", rows), lake.folder(name))
        catalog.register_table(spark, f"{database}.{name}", lake.folder(name))
    assert_same_rows(
        catalog.get_table_stats(spark, database), [("filled", 3, 2), ("empty", 0, 0)]
    )


def test_latest_volumes_applies_global_limit_and_deterministic_order(spark):
    rows = [
        (TWO, "b", 1),
        (ONE, "z", 9),
        (ONE, "B", 2),
        (ONE, "a", 2),
        (ONE, None, 2),
        (None, "x", 99),
    ]
    curated_df = make_df(spark, "dt date, source string, row_count long", rows[::-1])
    assert rows_of(latest_volumes(curated_df, ONE, limit=4)) == rows[:4]
    assert rows_of(latest_volumes(curated_df, TWO)) == rows[:1]


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, lake):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
        "\t",
        "é📦",
        "null",
    ]
    timestamp = utc_datetime("2025-01-01 00:00:00.000001")
    df = make_df(
        spark,
        "text string, at timestamp, x double",
        [(text, timestamp, 0.1) for text in texts],
    )
    assert_same_rows(read_csv(spark, lake.root, write_csv(df, lake.root)), df)

    actual = []
    for path in Path(lake.root).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual += [record["text"] for record in csv.DictReader(file)]
    assert Counter(actual) == Counter(text or "" for text in texts)


def test_single_column_csv_preserves_row_count(spark, lake):
    for schema, values in (("n int", [1, None]), ("text string", ["a", " ", "", None])):
        df = make_df(spark, schema, values)
        assert read_csv(spark, lake.root, write_csv(df, lake.root)).count() == len(
            values
        )


def test_export_handles_duplicate_column_names_and_non_csv_types(spark, lake):
    statement = "SELECT :n AS a, 2 AS A, named_struct('x', array(1)) AS s, X'00ff' AS b, NULL AS v"
    exported_df = export_query(spark, statement, lake.result("any"), args={"n": 1})
    assert exported_df.columns == ["a", "A_2", "s", "b", "v"]
    assert rows_of(exported_df) == [(1, 2, '{"x":[1]}', "00FF", None)]


def test_failed_statement_does_not_abort_remaining_statements(spark, lake, database):
    write_zone(make_df(spark, "n int, dt date", [(1, ONE), (0, TWO)]), lake.staging)
    catalog.register_table(spark, f"{database}.staging", lake.staging)
    statements = {
        "typo": "SELEC 1",
        "zero": "SELECT 1 / n AS x FROM staging",
        "crash": "SELECT reflect('java.lang.Integer', 'parseInt', concat('x', n)) FROM staging",
        "fine": "SELECT * FROM staging",
    }
    report_df = run_statements(spark, statements, lake, database)
    expected = [
        ("typo", "failed", None, None),
        ("zero", "failed", None, None),
        ("crash", "failed", None, None),
        ("fine", "succeeded", "n, dt", 2),
    ]
    assert_same_rows(report_df.drop("error"), expected)
    assert report_df.filter(col("error").isNotNull()).count() == 3
    assert spark.catalog.currentDatabase() == "default"


def test_write_statements_are_rejected_unless_allowed(spark, lake, database):
    write_zone(make_df(spark, "n int, dt date", [(1, ONE)]), lake.curated)
    catalog.register_table(spark, f"{database}.curated", lake.curated)
    writes = {
        "insert": "WITH one AS (SELECT * FROM curated) INSERT INTO curated SELECT * FROM one",
        "from_insert": "FROM curated INSERT INTO curated SELECT *",
        "script": "BEGIN DROP TABLE curated; END",
        "indirect": "EXECUTE IMMEDIATE 'DROP TABLE curated'",
        "drop": "/* SELECT */ DROP TABLE curated",
    }
    reads = {
        "show": "SHOW TABLES",
        "describe": "DESCRIBE curated",
        "all": "SELECT * FROM curated;",
    }
    report_df = run_statements(spark, writes | reads, lake, database).select(
        "name", "status"
    )
    expected = dict.fromkeys(writes, "failed") | dict.fromkeys(reads, "succeeded")
    assert dict(rows_of(report_df)) == expected
    assert spark.table(f"{database}.curated").count() == 1
    export_query(
        spark, writes["drop"], lake.result("drop"), database, allow_changes=True
    )
    assert not spark.catalog.tableExists(f"{database}.curated")


def test_all_analyst_statements_succeed(spark, odd_dir):
    report = {row.name: row for row in serving.run_ad_hoc_sql(spark, odd_dir).collect()}
    assert {name: row.status for name, row in report.items()} == dict.fromkeys(
        serving.ANALYST_STATEMENTS, "succeeded"
    )
    [(negative_count,)] = (
        connect_duckdb(odd_dir)
        .execute("SELECT count(*) FROM app_events WHERE payload.amount < 0")
        .fetchall()
    )
    assert report["negative_amounts"].row_count == negative_count > 0


def test_preview_returns_fifty_rows_from_staging(spark, odd_dir):
    events_cursor = connect_duckdb(odd_dir).execute(
        f"""SELECT ingest_no, {sql.to_utc_timestamp("arrived_at")}, event_id, event_ts, source, message,
        payload.region, payload.sku, len(payload.tags), payload.nested.note, raw_blob, dt
        FROM {sql.EVENTS}"""
    )
    preview_counts = Counter(
        rows_of(serving.preview_staging(spark, odd_dir).drop("amount"))
    )
    assert preview_counts.total() == 50
    assert preview_counts <= Counter(events_cursor.fetchall())


def test_exported_week_matches_staging(spark, odd_dir):
    def append_normalized_payload(row, payload):
        amount = payload and payload["amount"]
        return (
            *row,
            payload and payload | {"amount": None if amount is None else float(amount)},
        )

    columns = "ingest_no, dt, event_id, source, message, raw_blob"
    week_cursor = connect_duckdb(odd_dir).execute(
        f"""SELECT {columns}, payload FROM {sql.EVENTS}
        WHERE dt BETWEEN '2025-01-13' AND '2025-01-19'"""
    )
    exported_rows = rows_of(
        serving.export_staging_week(spark, odd_dir).selectExpr(
            *columns.split(", "), "payload_json"
        )
    )
    assert_same_rows(
        [
            append_normalized_payload(row[:-1], json.loads(row[-1] or "null"))
            for row in exported_rows
        ],
        week_cursor.fetchall(),
    )
