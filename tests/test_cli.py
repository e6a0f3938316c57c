"""Tests for the CLI, run in-process against the test Spark session."""

import json
from pathlib import Path

from lakeprep.cli import main
from lakeprep.sources.zones import read_zone
from tests.support import day, list_parquet_files, rows_of, write_json_lines


def test_generate_refresh_and_save_query_result_end_to_end(spark, lake):
    assert main(["refresh", lake.root, "--generate", "20"]) == 0
    query = "SELECT sum(row_count) AS n, sum(distinct_event_id) AS ids FROM curated"
    assert main(["sql", lake.root, query, "--name", "total", "--database", "cli"]) == 0
    [result_file] = Path(lake.result("total")).glob("*.csv")
    assert result_file.read_text() == "n,ids\n20,20\n"


def test_refresh_ingests_arrays_and_quarantines_invalid_files(spark, lake, tmp_path):
    write_json_lines(
        tmp_path / "downloads/good.json",
        json.dumps([{"id": 1, "year": 1984}], indent=1),
    )
    write_json_lines(tmp_path / "downloads/bad.json", {"error": True})
    downloads_dir = str(tmp_path / "downloads")
    assert (
        main(["refresh", lake.root, "--arrays", downloads_dir, "--key", "records"]) == 0
    )
    assert rows_of(read_zone(spark, lake.curated)) == [(1, 1, day("1984-01-01"))]
    [rejected] = spark.read.parquet(lake.folder("quarantine", "records")).collect()
    assert rejected.file.endswith("bad.json")


def test_individual_job_commands(spark, lake, capsys):
    for name in ("a", "b"):
        write_json_lines(
            f"{lake.raw}/{name}.jsonl", {"timestamp": "2025-01-01", "source": name}
        )
        assert main(["watch", lake.root]) == 0
    assert main(["compact", lake.staging]) == 0
    assert len(list_parquet_files(lake.staging)) == 1
    assert main(["curate", lake.staging, lake.curated]) == 0
    write_json_lines(f"{lake.raw}/c.jsonl", {"timestamp": "2025-01-01", "source": "c"})
    assert main(["stage", lake.raw, lake.staging]) == 0
    assert main(["reconcile", lake.root]) == 0
    assert "curated_behind" in capsys.readouterr().out


def test_failure_returns_exit_code_one_and_logs_failed_step(spark, lake, caplog):
    assert main(["refresh", lake.root]) == 1
    assert "failed at the step 'stage'" in caplog.text


def test_sync_and_lookup_reflect_overwritten_file(spark, lake, tmp_path):
    assert main(["cluster", lake.staging, "event_id"]) == 0
    for event_id in ("first", "second"):
        write_json_lines(
            f"{lake.raw}/events.jsonl",
            {"timestamp": "2025-01-01", "event_id": event_id},
        )
        assert main(["sync", lake.root]) == 0
    write_json_lines(tmp_path / "ids.txt", "first", "second")
    assert main(["lookup", lake.root, str(tmp_path / "ids.txt")]) == 0
    result_df = spark.read.csv(lake.result("lookup"), header=True, escape='"')
    assert rows_of(result_df.dropna().select("event_id")) == [("second",)]

    assert (
        main(
            [
                "stage",
                lake.raw,
                lake.staging,
                "--strict",
                "--schema",
                "timestamp string",
            ]
        )
        == 0
    )
    assert rows_of(read_zone(spark, lake.staging).select("_rescued.path")) == [
        (("event_id",),)
    ]


def test_release_publish_changes_and_rollback(spark, lake, database, capsys):
    publish_args = ["refresh", lake.root, "--publish", "--database", database]
    for row_count in ("2", "3"):
        assert main([*publish_args, "--generate", row_count]) == 0
    assert main(["changes", lake.root]) == 0
    assert "insert" in capsys.readouterr().out
    assert main(["rollback", lake.root, "--database", database]) == 0
    assert main(["sql", lake.root, "SELECT 1", "--database", database]) == 0
    assert spark.table(f"{database}.staging").count() == 2
