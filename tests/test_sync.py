"""Staging stays in sync as raw files are added, overwritten and removed. All data is synthetic."""

import os
import shutil
import time
from pathlib import Path

import pytest

from lakeprep.operators.staging import EVENT_TIME_FIELD, to_staging
from lakeprep.plans import refresh
from lakeprep.plans.sync import sync_raw, read_manifest
from lakeprep.session import SPARK_ERRORS
from lakeprep.sources import raw, zones
from lakeprep.streaming.arrivals import start_raw_sync
from tests.interruptions import Interrupted, iter_crash_recoveries
from tests.support import (
    assert_same_rows,
    make_df,
    list_parquet_files,
    write_json_lines,
)


def make_event(event_id: str, day: int | None) -> dict:
    return {"event_id": event_id, "timestamp": day and f"2025-01-0{day}"}


def assert_matches_full_refresh(spark, raw_path: str, staging_path: str) -> None:
    refreshed_df = to_staging(raw.read_raw(spark, raw_path, declared=EVENT_TIME_FIELD))
    assert_same_rows(
        zones.read_with_schema(spark, staging_path, refreshed_df.schema), refreshed_df
    )


def get_file_mtimes(path: str) -> dict:
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*")}


def test_sync_matches_full_refresh_for_all_change_types(spark, lake, tmp_path):
    raw_dir = Path(lake.raw)
    write_json_lines(raw_dir / "kept", make_event("k", 1))
    write_json_lines(
        raw_dir / "a b/[ü]%20*.json", make_event("a", 2), make_event("a", 2), "broken"
    )
    for name in ("same", "emptied", "removed", "restored"):
        write_json_lines(raw_dir / name, make_event(name, 3))
    assert sync_raw(spark, lake.raw, lake.staging) == {"new": 6}
    unaffected_files = {
        file for file in list_parquet_files(lake.staging) if "01-01" in file
    }

    write_json_lines(
        raw_dir / "a b/[ü]%20*.json", make_event("b", 4) | {"extra": {"x": 1}}
    )
    write_json_lines(raw_dir / "same", make_event("same", 3))
    write_json_lines(raw_dir / "emptied")
    os.remove(raw_dir / "removed")
    write_json_lines(raw_dir / "restored", make_event("RESTORED", 3))
    os.utime(raw_dir / "restored", (1000, 1000))
    write_json_lines(raw_dir / "deep/er/new", make_event("n", None))
    assert sync_raw(spark, lake.raw, lake.staging) == dict(
        kept=1, replaced=3, removed=2, new=1
    )
    assert_matches_full_refresh(spark, lake.raw, lake.staging)
    assert unaffected_files <= list_parquet_files(lake.staging)
    assert "2025-01-02" not in zones.list_stored_dates(spark, lake.staging)

    copied_root = shutil.copytree(lake.root, tmp_path / "else where")
    mtimes_before = get_file_mtimes(copied_root / "staging")
    assert sync_raw(spark, f"{copied_root}/raw", f"{copied_root}/staging") == {
        "kept": 5
    }
    assert get_file_mtimes(copied_root / "staging") == mtimes_before


def test_unchanged_files_are_not_opened(spark, lake):
    write_json_lines(f"{lake.raw}/unreadable.gz", "not compressed at all")
    write_json_lines(f"{lake.raw}/changed", "line")
    for file in Path(lake.raw).iterdir():
        os.utime(file, (1000, 1000))
    changed_files_df = raw.list_files(spark, lake.raw).filter("_raw_file = 'changed'")
    assert_same_rows(
        raw.read_listed_files(changed_files_df, lake.raw), [("changed", "line")]
    )


def test_sync_recovers_from_any_crash_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def prepare(root):
        write_json_lines(f"{root}/raw/kept", make_event("k", 1))
        write_json_lines(f"{root}/raw/replaced", make_event("old", 1))
        sync(root)
        write_json_lines(
            f"{root}/raw/replaced", make_event("new", 1), make_event("new", 2)
        )

    def sync(root):
        sync_raw(spark, f"{root}/raw", f"{root}/staging")

    for root in iter_crash_recoveries(monkeypatch, tmp_path, prepare, sync, torn=True):
        staged_df = zones.read_zone(spark, f"{root}/staging").select("event_id")
        assert_same_rows(staged_df, [("k",), ("new",), ("new",)])


def test_sync_reconciles_files_reverted_after_crash(spark, lake, monkeypatch):
    raw_dir = Path(lake.raw)
    original_append = zones.append_rows
    write_json_lines(raw_dir / "returns", make_event("r", 1))
    sync_raw(spark, lake.raw, lake.staging)

    def append_and_crash(*args):
        original_append(*args)
        raise Interrupted

    (raw_dir / "returns").rename(raw_dir / "_away")
    write_json_lines(raw_dir / "passing", make_event("p", 2))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(zones, "append_rows", append_and_crash)
        sync_raw(spark, lake.raw, lake.staging)
    (raw_dir / "_away").rename(raw_dir / "returns")
    os.remove(raw_dir / "passing")
    sync_raw(spark, lake.raw, lake.staging)
    assert_matches_full_refresh(spark, lake.raw, lake.staging)


def test_streaming_sync_updates_zone_created_by_full_refresh(spark, lake):
    write_json_lines(
        f"{lake.raw}/events", make_event("old", 1), make_event("undated", None)
    )
    refresh.stage(spark, lake.raw, lake.staging)
    write_json_lines(f"{lake.raw}/events", make_event("new", 2))
    query = start_raw_sync(
        spark, lake.raw, lake.staging, lake.folder("checkpoint"), "1 hour"
    )
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(0.2)
        assert query.exception() is None
    finally:
        query.stop()
    assert_matches_full_refresh(spark, lake.raw, lake.staging)
    assert read_manifest(spark, lake.staging).filter("state = 'new'").count() == 1


def test_rejects_missing_raw_zone_and_path_traversal(spark, lake):
    with pytest.raises(raw.NoInputError):
        sync_raw(spark, lake.raw, lake.staging)
    unsafe_path_df = make_df(
        spark, "_raw_file string, line string", [("../outside", "x")]
    )
    with pytest.raises(SPARK_ERRORS, match="no part of"):
        raw.write_files(unsafe_path_df, lake.raw, order="line")
